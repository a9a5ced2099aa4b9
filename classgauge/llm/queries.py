"""Queries that run each corpus operator on a full stored table and report counts and digests for comparing runs.

Each query takes a Spark session and the directory containing the tables defined in ``tables.SCHEMAS``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.llm import (
    alignment,
    language,
    mixing,
    near_duplicates,
    personal_data,
    phrases,
    pieces,
    quality,
    repeats,
    search,
    secret_scan,
    token_links,
)
from classgauge.llm.boosting import Forest
from classgauge.llm.byte_tokens import (
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)
from classgauge.llm.main_text import extract_main_text
from classgauge.llm.ngram_model import fit_ngram_model
from classgauge.llm.spans import SpanRule, let, listed, filter_spans_by_kind
from classgauge.llm.tables import StoredRows, read_table
from classgauge.llm.words import text_or_empty
from classgauge.runtime import session_settings
from classgauge.sources.store import ScratchFolder

SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"

# Alignment links use more memory than the text itself, and each task holds several arrays of that size.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix of 150% of the corpus, using at most two epochs.

    ``shards`` lists the shard assignments as comma-separated ``shard:first word:words`` entries.
    """
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    assignments = F.transform(
        "takes",
        lambda entry: F.concat_ws(
            ":", entry["shard"], entry["first_word"], entry["n_words"]
        ),
    )
    shards = F.array_join(assignments, ",").alias("shards")
    return mix.select(
        "document.doc_id", "size", "source_size", "target", "taken", shards
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document remains after removing duplicate substrings of 100 bytes or more."""
    deduplicated = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_report(docs: DataFrame) -> DataFrame:
    """Return each row's SentencePiece ``ids``, its token count, and digests of the ids and the decoded text."""
    return pieces.encode(
        docs, pieces.load_model(SENTENCEPIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again."""
    return token_report(read_table(spark, data_dir, "documents")).drop("ids")


def _build_span_report(detections: DataFrame, rules: Sequence[SpanRule]) -> DataFrame:
    spans = F.col("spans")
    kinds = [rule.kind for rule in rules]
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(listed(filter_spans_by_kind(spans, kinds)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain personal data (PII) or terms that reveal it."""
    return _build_span_report(
        personal_data.sanitise(read_table(spark, data_dir, "documents")),
        personal_data.ENTITY_RULES,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain credentials or high-entropy strings."""
    spans = let(text_or_empty(), secret_scan.secret_spans).alias("spans")
    return _build_span_report(
        read_table(spark, data_dir, "documents").select("doc_id", spans),
        secret_scan.PATTERN_RULES,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by inner product, of every fiftieth embedding."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"))
    index = search.VectorIndex(vectors)
    try:
        return index.top_k(vectors.filter(F.col("vec_id") % 50 == 0), 5)
    finally:
        index.discard()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Fit the quality model on the stored documents and labels."""
    return quality.fit_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality filter."""
    assessment = quality.assess_quality(quality_model(spark, data_dir)).alias("verdict")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", assessment)
        .select("doc_id", "verdict.*")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = language.predict_language(
        language.fit_language_model(docs.filter(~held_out))
    ).alias("guess")
    predictions_df = docs.select("doc_id", held_out.alias("held_out"), prediction)
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.rejected",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates, identified by the group's smallest id."""
    groups = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "document.doc_id",
        "n_shingles",
        F.col("representative.doc_id").alias("component_id"),
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained with 20% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    scratch = ScratchFolder(spark)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    try:
        model = fit_ngram_model(docs.filter(~held_out), scratch.path)
        scores = model.score(docs)
    finally:
        scratch.discard()
    scores = scores.withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("bigint")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus support of its links."""
    byte_level_tokenizer = load_byte_level_tokenizer(BYTE_LEVEL_MODEL)
    sentencepiece_tokenizer = load_sentencepiece_tokenizer(SENTENCEPIECE_MODEL)
    summariser = token_links.make_link_summariser(
        max(
            len(byte_level_tokenizer.token_bytes),
            len(sentencepiece_tokenizer.token_bytes),
        )
    )
    with session_settings(spark, _SMALL_BATCH_CONF):
        aligned = StoredRows(
            alignment.align_tokens(
                read_table(spark, data_dir, "documents"),
                byte_level_tokenizer,
                sentencepiece_tokenizer,
                summary=summariser,
            )
        )
        support = token_links.link_support(token_links.count_links(aligned.rows))
        with_support = aligned.rows.withColumns(
            {"support": support, "n_links": F.size("links").cast("bigint")}
        )
        report = with_support.select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "support.*", "groups_sha256"
        )
        return aligned.replaced_by(report).rows
