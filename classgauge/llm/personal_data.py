"""Redact personal data (PII) and the terms that could disclose it, using only DataFrame operations.

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers. Corpus counts
then measure how much each term in an entity's documents discloses about it, as in Sánchez and Batet, "C-sanitized:
a privacy model for document redaction and sanitization" (2016)::

    disclosure = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log(p(entity))

The score approaches 1 if the term only occurs with the entity and is 0 if the two are independent. To discount
chance co-occurrences, p(entity | term) is smoothed as if the term appeared in one extra, randomly drawn document.

Two optimisations reduce the number of entity-term pairs without changing any score: entities that occur in exactly
the same texts are scored as one group, and a pair is pruned if its document frequencies alone rule it out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.llm.spans import (
    SpanRule,
    mask_spans,
    to_code_points,
    slice_code_points,
    find_spans,
    let,
    map_regex_matches,
    empty_spans,
    replace_spans,
    span,
)
from classgauge.llm.tables import Materializer, scratch_tables, materialize
from classgauge.llm.words import text_or_empty

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = _TERM_CHAR_PATTERN + "+"
_STEM_LENGTH = 3
# To avoid skew, a text with more pairs than this is salted across several join keys, and so across several tasks.
_PAIRS_PER_SLICE = 50_000


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike(r"\A0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])\z"),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = _extract_digits(match)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(digits).between(14, 19) & (checksum % 10 == 0)


# Lookbehinds and possessive quantifiers do not change the matches; they keep matching linear on long alphanumeric runs.
ENTITY_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    SpanRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
)


def _generalise_term(term: Column) -> Column:
    """Return the generalised form of a term: its prefix followed by ``*``."""
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _extract_term_forms(text: Column) -> Column:
    """Return the distinct lower-case terms of a text and their generalised forms."""
    terms = F.transform(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)),
        lambda term: F.lower(term),
    )
    return let(
        terms,
        lambda bound_terms: F.array_union(
            bound_terms, F.transform(bound_terms, _generalise_term)
        ),
    )


def _extract_entity_keys(text: Column, entities: Column) -> Column:
    """Return one hash key per distinct entity in a text, after normalising case and number formatting."""

    def hash_entity(code_points: Column, entity: Column) -> Column:
        value = slice_code_points(code_points, entity["start"], entity["end"])
        canonical = F.when(
            entity["kind"].isin("card", "phone"), _extract_digits(value)
        ).otherwise(F.lower(value))
        return F.xxhash64(entity["kind"], canonical)

    return F.array_distinct(
        let(
            to_code_points(text),
            lambda code_points: F.transform(
                entities, lambda entity: hash_entity(code_points, entity)
            ),
        )
    )


def _exceeds_disclosure_limit(
    cooccurrences: Column, documents: int, max_disclosure: float
) -> Column:
    """Check whether disclosure exceeds the limit, given the document frequencies ``with_form`` and ``with_entity``."""
    p_entity = F.col("with_entity") / documents
    p_entity_given_form = (cooccurrences + p_entity) / (F.col("with_form") + 1)
    return F.log(p_entity_given_form / p_entity) > -max_disclosure * F.log(p_entity)


def _explode_entity_mentions(distinct: DataFrame) -> DataFrame:
    return distinct.select(
        "digest", "copies", "slices", F.explode("keys").alias("entity")
    )


def _count_entities(distinct: DataFrame) -> DataFrame:
    """Return each entity's document frequency and a ``group`` key shared by entities that occur in the same texts."""
    group_key = F.bit_xor(F.xxhash64("digest")).alias("group")
    return (
        _explode_entity_mentions(distinct)
        .groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), group_key)
    )


def _entity_groups_by_slice(
    distinct: DataFrame, entity_counts_df: DataFrame
) -> DataFrame:
    """Replicate each text's entity groups across all of its ``slice`` values for the salted join."""
    groups_df = (
        _explode_entity_mentions(distinct)
        .join(entity_counts_df, "entity")
        .select("digest", "slices", "group", "with_entity")
        .distinct()
    )
    return groups_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).drop("slices")


def _count_term_forms(texts_df: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return the document frequency of each term form over the whole corpus."""
    corpus_forms_df = texts_df.select(
        F.explode(_extract_term_forms(F.col("text"))).alias("form"),
        F.lit(1).alias("copies"),
    )
    attached_forms_df = distinct.select(F.explode("attached"), "copies")
    return (
        corpus_forms_df.union(attached_forms_df)
        .groupBy("form")
        .agg(F.sum("copies").alias("with_form"))
    )


def _split_forms_into_slices(distinct: DataFrame) -> DataFrame:
    """Explode the term forms of each ``distinct`` text and assign each to a ``slice`` by hash."""
    forms_df = distinct.select(
        "digest",
        "copies",
        "slices",
        F.explode(F.concat("forms", "attached")).alias("form"),
    )
    return forms_df.withColumn(
        "slice", F.pmod(F.xxhash64("form"), F.col("slices"))
    ).drop("slices")


def _deduplicate_texts(pii_docs_df: DataFrame) -> DataFrame:
    """Return one row per distinct text: ``copies``, entity ``keys``, ``forms`` and extra forms ``attached`` to entities."""
    text, entities = F.col("text"), F.col("entities")
    first_cols = (F.first(name).alias(name) for name in ("text", "entities"))
    distinct_df = pii_docs_df.groupBy("digest").agg(
        F.count("*").alias("copies"), *first_cols
    )
    distinct_df = distinct_df.withColumns(
        {
            "keys": _extract_entity_keys(text, entities),
            "forms": _extract_term_forms(text),
        }
    )
    attached_forms = F.array_except(
        _extract_term_forms(mask_spans(text, entities)), "forms"
    ).alias("attached")
    num_slices = F.ceil(
        F.size("keys").cast("bigint") * F.size("forms") / _PAIRS_PER_SLICE
    )
    return distinct_df.select(
        "digest",
        "copies",
        "keys",
        "forms",
        attached_forms,
        F.greatest(num_slices, F.lit(1)).alias("slices"),
    )


def _find_disclosing_forms(
    texts_df: DataFrame,
    pii_docs_df: DataFrame,
    max_disclosure: float,
    persist: Materializer,
) -> DataFrame:
    """Return, per text ``digest``, the sorted term forms that disclose one of its entities, as ``revealing``."""
    distinct_df = persist(_deduplicate_texts(pii_docs_df))
    num_documents = texts_df.count()
    entity_counts_df = persist(_count_entities(distinct_df))
    could_disclose = _exceeds_disclosure_limit(
        F.least("with_entity", "with_form"), num_documents, max_disclosure
    )
    # A form that is too frequent to disclose the most frequent entity cannot disclose any other, so prune it early.
    (max_entity_count,) = entity_counts_df.agg(F.max("with_entity")).first()
    form_counts_df = _count_term_forms(texts_df, distinct_df).withColumn(
        "with_entity", F.lit(max_entity_count).cast("bigint")
    )
    candidate_forms_df = persist(
        form_counts_df.filter(
            (F.col("with_form") <= F.col("with_entity")) | could_disclose
        ).drop("with_entity")
    )
    pairs_df = (
        _split_forms_into_slices(distinct_df)
        .join(candidate_forms_df, "form")
        .join(
            _entity_groups_by_slice(distinct_df, entity_counts_df), ["digest", "slice"]
        )
    )
    pairs_df = persist(pairs_df.filter(could_disclose).drop("slice"))

    pair_counts_df = pairs_df.groupBy("group", "form", "with_entity", "with_form").agg(
        F.sum("copies").alias("with_both")
    )
    disclosing_pairs_df = pair_counts_df.filter(
        _exceeds_disclosure_limit(F.col("with_both"), num_documents, max_disclosure)
    ).select("group", "form")
    matched_df = pairs_df.join(persist(disclosing_pairs_df), ["group", "form"])
    return matched_df.groupBy("digest").agg(
        F.sort_array(F.collect_set("form")).alias("revealing")
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check membership in a non-empty sorted array by binary search, since a long text may have many disclosing forms."""
    exponents = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.pow(2, exponent).cast("int")
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target

    return let(value, binary_search)


def _find_term_spans(text: Column, disclosing_forms: Column) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        term, rank = F.lower(match), len(ENTITY_RULES)
        can_generalise = (F.length(term) > _STEM_LENGTH) & ~_sorted_array_contains(
            _generalise_term(term), disclosing_forms
        )
        generalised_span = span(
            match, end, rank, "generalised", _generalise_term(match)
        )
        removed_span = span(match, end, rank + 1, "removed", F.lit("[REMOVED]"))
        return F.when(
            _sorted_array_contains(term, disclosing_forms),
            F.when(can_generalise, generalised_span).otherwise(removed_span),
        )

    return F.when(disclosing_forms.isNull(), empty_spans()).otherwise(
        let(
            text,
            lambda bound_text: map_regex_matches(bound_text, _TERM_PATTERN, to_span),
        )
    )


def sanitise(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Redact personal data, returning one row per input row: ``doc_id``, its ``spans`` and the sanitised ``text``.

    Entities are replaced with placeholders such as ``[EMAIL]``. A term is sanitised throughout a document if its
    disclosure score exceeds ``max_disclosure`` for any entity in that document, regardless of the distance between
    them. It is generalised to its prefix, or removed if the prefix also discloses too much. Documents without
    entities pass through unchanged and are never shuffled. No unsanitised copy is left in the shared folder.

    Null text is treated as empty, and long texts are not truncated. Ids are passed through and may be null
    or duplicated. Duplicate rows each count towards the probabilities.
    Other columns are ignored, and empty input produces empty output.
    """
    text, entities = F.col("text"), F.col("entities")
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    # Exploding a single-element array stops Spark from inlining the regex search into the filters below.
    scanned_df = texts_df.withColumn(
        "entities", F.explode(F.array(find_spans(text, ENTITY_RULES)))
    )
    term_spans = _find_term_spans(mask_spans(text, entities), F.col("revealing"))
    with scratch_tables() as persist:
        pii_docs_df = persist(
            scanned_df.filter(F.size("entities") > 0).withColumn(
                "digest", F.unhex(F.md5(text))
            )
        )
        annotated_df = pii_docs_df.join(
            persist(
                _find_disclosing_forms(texts_df, pii_docs_df, max_disclosure, persist)
            ),
            "digest",
            "left",
        )
        annotated_df = annotated_df.withColumn(
            "spans", F.sort_array(F.concat(entities, term_spans))
        )
        sanitised_df = materialize(
            annotated_df.select(
                "doc_id", "spans", replace_spans(text, F.col("spans")).alias("text")
            )
        )
    return sanitised_df.union(
        scanned_df.filter(F.size("entities") == 0).select(
            "doc_id", empty_spans(), "text"
        )
    )
