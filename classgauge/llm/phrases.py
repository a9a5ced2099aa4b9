"""Find each language's top collocations with a best-first branch-and-bound search.

A phrase with count ``a`` in a corpus of ``n`` words, split into parts with counts ``l`` and ``r``, scores
``floor(1000 * a * n / (l * r))``, minimised over all splits. Since ``a <= r``, the score is bounded by
``1000 * n / l`` for the count ``l`` of any prefix. Prefixes are extended one word at a time, highest bound first,
until no unexpanded prefix can reach or tie the lowest score in its language's top N.

The texts are scanned once. Hash-based counts, which never underestimate, identify the unigrams and bigrams that may
be frequent, and each block keeps only its distinct windows of such bigrams. The windows are never shuffled, and all
counts in the result are computed from their actual words rather than from hashes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    dense_ranks,
    hash_strings,
    to_list_array,
    hash_uint64,
)
from classgauge.llm.blocks import BLOCK_BYTES, with_corpus_counts
from classgauge.llm.language import UNDETERMINED
from classgauge.llm.tables import StoredRows
from classgauge.llm.words import split_words, text_or_empty
from classgauge.operators.ordering import top_n_per_group
from classgauge.runtime import checkpoint, session_settings

# Phrases never cross these punctuation marks and line breaks.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Each search iteration lowers the score bound required for expansion by this factor.
_FRONTIER_GROWTH_FACTOR = 32
# Size, in 64-bit words, of the Bloom filter of prefixes to extend in an iteration.
_FILTER_WORDS = 2**17
_WINDOWS_SCHEMA = "lang string, before string, words string, room int, weight bigint"
_PHRASE_KEY_COLUMNS = ["lang", "phrase"]


def _hash_unigrams_and_bigrams(texts: pa.Array) -> tuple:
    """Return the unigram then bigram hashes, each word's row and code, the bigram positions and the vocabulary."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    data = np.frombuffer(
        data.tobytes().translate(
            bytes.maketrans(_PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS))
        ),
        np.uint8,
    )
    starts = np.sort(np.append(offsets[:-1], np.flatnonzero(data == ord("\n"))))
    segment_ids, code, vocabulary = split_words(
        to_binary_array(data, starts).view(pa.large_string())
    )
    pairs = np.flatnonzero(segment_ids[:-1] == segment_ids[1:])
    hashes = hash_strings(vocabulary)[code]
    rows = (np.searchsorted(offsets, starts, "right") - 1)[segment_ids]
    return (
        np.append(hashes, hash_uint64(hash_uint64(hashes[pairs]) + hashes[pairs + 1])),
        rows,
        code,
        pairs,
        vocabulary,
    )


def _count_block_windows(
    docs, counts, _hashes, rows, code, pairs, vocabulary, min_count: int, longest: int
) -> pa.Table:
    """Count a block's distinct windows: the frequent bigrams chained from each word, and the one leading into it.

    Windows are sorted by length so that scans for long phrases can skip pages of short windows.
    """
    languages = docs["lang"].dictionary_encode()
    starts_frequent_bigram = np.zeros(len(code), bool)
    starts_frequent_bigram[pairs] = counts[len(code) :] >= min_count
    columns = []
    in_window = counts[: len(code)] >= min_count
    for offset in range(longest):
        columns.append(np.roll(code + 1, -offset) * in_window)
        in_window = in_window & np.roll(starts_frequent_bigram, -offset)
    previous_codes = (
        np.roll((code + 1) * starts_frequent_bigram, 1) * starts_frequent_bigram
    )

    ranks = dense_ranks(
        [languages.indices.to_numpy().astype(np.int64)[rows], previous_codes, *columns]
    )
    weights = np.bincount(ranks)
    unique_indices = np.empty_like(weights)
    unique_indices[ranks] = np.arange(len(ranks))
    word_codes = np.column_stack([column[unique_indices] for column in columns])
    previous_codes = previous_codes[unique_indices]
    window_lengths = np.count_nonzero(word_codes, axis=1)
    return pa.table(
        {
            "lang": docs["lang"].take(rows[unique_indices]),
            "before": vocabulary.take(
                pa.array(previous_codes - 1, mask=previous_codes == 0)
            ),
            "words": pc.binary_join(
                to_list_array(
                    window_lengths,
                    vocabulary.take(word_codes[word_codes > 0] - 1).cast(pa.string()),
                ),
                " ",
            ),
            "room": window_lengths,
            "weight": weights,
        }
    ).sort_by("room")


def _build_windows(
    docs: DataFrame, min_count: int, longest: int, block_bytes: int
) -> DataFrame:
    """Build a window per word occurrence, whose ``words`` cover any frequent phrase that starts there.

    ``room`` is the window length and ``before`` is the preceding word. Identical windows within a block are
    aggregated into one row, with their count in ``weight``. Infrequent words get an empty window.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
        text_or_empty(),
    )
    count_windows = partial(_count_block_windows, min_count=min_count, longest=longest)
    return with_corpus_counts(
        texts.toDF("lang", "text"),
        _hash_unigrams_and_bigrams,
        count_windows,
        _WINDOWS_SCHEMA,
        block_bytes,
    )


def exact_score(a: Column, total_words: Column, left: Column, right: Column) -> Column:
    """Compute ``floor(1000 * a * total_words / (left * right))`` in decimals, as the products may overflow 64 bits."""
    a, total_words, left, right = (
        count.cast("decimal(17, 0)") for count in (a, total_words, left, right)
    )
    return F.call_function(
        "div", a * total_words * F.lit(1000).cast("decimal(4, 0)"), left * right
    )


def _take_words(column_name: str, count: Column) -> Column:
    """Return the first ``count`` words of a column, or the last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col(column_name), F.lit(" "), count)


def _find_frequent_unigrams(windows: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent one-word phrases. ``heads`` holds prefix counts, and ``open`` is true until expansion."""
    totals = windows.groupBy("lang").agg(F.sum("weight").alias("n"))
    by_unigram = windows.filter("room > 0").groupBy(
        "lang", F.substring_index("words", " ", 1).alias("phrase")
    )
    frequent = (
        by_unigram.agg(F.sum("weight").alias("a"))
        .filter(F.col("a") >= min_count)
        .join(totals, "lang")
    )
    null_score_columns = dict.fromkeys(("score", "l", "r"), F.lit(None).cast("bigint"))
    return frequent.withColumns(
        {"heads": F.array("a"), "open": F.lit(True), **null_score_columns}
    )


def _rank_top_phrases(phrases: DataFrame, top: int) -> DataFrame:
    return top_n_per_group(
        phrases.filter(F.isnotnull("score")),
        ["lang"],
        [F.desc("score"), F.desc("a"), "phrase"],
        top,
    )


def _select_frontier(phrases: DataFrame, top: int) -> DataFrame:
    """Select open phrases whose upper bound meets the current top-N threshold. ``lead`` is the bounding count."""
    thresholds = (
        _rank_top_phrases(phrases, top)
        .filter(F.col("rank") == top)
        .select("lang", F.col("score").alias("floor"))
    )
    upper_bound = exact_score(F.lit(1), F.col("n"), F.col("lead"), F.lit(1))
    open_phrases = (
        phrases.filter("open")
        .withColumn("lead", F.array_max("heads"))
        .join(thresholds, "lang", "left")
    )
    return open_phrases.filter(upper_bound >= F.coalesce("floor", F.lit(0)))


def _with_suffixes(chosen: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the chosen phrases and their open suffixes, whose extensions supply the right-hand counts for scoring."""
    suffixes = chosen.withColumn(
        "kept", F.explode(F.sequence(F.lit(1), F.size("heads")))
    )
    suffixes = suffixes.select(
        "lang", _take_words("phrase", -F.col("kept")).alias("phrase")
    ).distinct()
    return (
        phrases.filter("open")
        .join(suffixes, _PHRASE_KEY_COLUMNS, "left_semi")
        .select(*_PHRASE_KEY_COLUMNS, "n", "heads")
    )


def _bloom_filter_position(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a phrase hash."""
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(key, F.lit(seed)))
        for seed in range(3)
    )
    return F.pmod(key, F.lit(_FILTER_WORDS)).cast("int"), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bit_masks
    )


def _build_bloom_filter(parents: DataFrame) -> Column:
    """Build a Bloom filter of the parent phrases, as a scalar subquery that returns a fixed-size array."""
    word_index, bit_mask = _bloom_filter_position(F.xxhash64(*_PHRASE_KEY_COLUMNS))
    word_masks = (
        parents.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    filter_words = np.zeros(_FILTER_WORDS, np.int64)
    filter_words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return parents.sparkSession.createDataFrame(
        pa.table({"marks": [filter_words]})
    ).scalar()


def _filter_candidate_windows(
    windows: DataFrame, marks: Column, sizes: range
) -> DataFrame:
    """Keep the windows that may extend a parent phrase, each with its smallest matching ``size``.

    Probing the Bloom filter ``marks`` avoids shuffling or joining the windows, but may give false positives.
    """
    keyed_windows = windows
    min_size = F.lit(None).cast("int")
    for size in reversed(sizes):
        key = F.when(
            F.col("room") >= size,
            F.xxhash64("lang", F.substring_index("words", " ", size - 1)),
        )
        keyed_windows, (word_index, bit_mask) = keyed_windows.withColumn(
            f"key_{size}", key
        ), _bloom_filter_position(F.col(f"key_{size}"))
        min_size = F.when(
            F.bitwise_not(F.get(marks, word_index)).bitwiseAND(bit_mask) == 0, size
        ).otherwise(min_size)
    # Spark would inline a deterministic expression into the filter below and hash every prefix many times.
    nondeterministic_size = F.when(F.spark_partition_id() >= 0, min_size).alias("size")
    return keyed_windows.select(*windows.columns, nondeterministic_size).filter(
        F.isnotnull("size")
    )


def _extensions(parents: DataFrame, windows: DataFrame, min_count: int) -> DataFrame:
    """Find frequent one-word extensions of the parents. ``enclosed`` flags those that always have the same neighbour.

    A phrase exists only after its prefixes are expanded, so each window extends at most one parent. A Bloom filter
    false positive on a parent's own prefix masks all of that parent's windows. Such parents are retried in another
    pass; the shortest parents never need a retry.
    """
    size = F.col("size")
    extended_size = F.size("heads") + 1
    bloom_filter = _build_bloom_filter(parents)
    min_size, max_size = parents.agg(F.min(extended_size), F.max(extended_size)).first()
    candidates = _filter_candidate_windows(
        windows.filter(F.col("room") >= min_size),
        bloom_filter,
        range(min_size, max_size + 1),
    )

    def is_non_null_constant(neighbour: Column) -> Column:
        fingerprint = F.when(neighbour.isNull(), 0).otherwise(
            F.xxhash64(neighbour).bitwiseOR(1)
        )
        return (F.min(fingerprint) == F.max(fingerprint)) & (F.max(fingerprint) != 0)

    with_next_word = F.when(size < F.col("room"), _take_words("words", size + 1))
    enclosed = (
        is_non_null_constant(F.col("before")) | is_non_null_constant(with_next_word)
    ).alias("enclosed")
    by_extension = candidates.groupBy(
        "lang", _take_words("words", size).alias("grown"), size
    )
    frequent = by_extension.agg(F.sum("weight").alias("a"), enclosed).filter(
        F.col("a") >= min_count
    )
    with_prefix_counts = frequent.withColumn(
        "phrase", _take_words("grown", size - 1)
    ).join(parents, _PHRASE_KEY_COLUMNS)
    extensions = with_prefix_counts.select(
        "lang", F.col("grown").alias("phrase"), "a", "n", "heads", "enclosed"
    )

    parent_windows = parents.withColumnRenamed("phrase", "words").withColumn(
        "room", F.size("heads")
    )
    masked_parents = _filter_candidate_windows(
        parent_windows, bloom_filter, range(min_size, max_size)
    ).withColumnRenamed("words", "phrase")
    if masked_parents.isEmpty():
        return extensions
    return extensions.union(
        _extensions(
            checkpoint(masked_parents.select(parents.columns)), windows, min_count
        )
    )


def _score_phrases(
    extensions: DataFrame, phrases: DataFrame, longest: int
) -> DataFrame:
    """Score new phrases by their lowest-scoring split. Those subsumed by a longer candidate stay open but unscored."""
    counts = (
        phrases.select(*_PHRASE_KEY_COLUMNS, "a")
        .union(extensions.select(*_PHRASE_KEY_COLUMNS, "a"))
        .toDF("lang", "rest", "r")
    )
    splits = extensions.select("*", F.posexplode("heads").alias("cut", "l"))
    splits = splits.withColumn(
        "rest", _take_words("phrase", F.col("cut") - F.size("heads"))
    ).join(counts, ["lang", "rest"])
    score = exact_score(*map(F.col, "anlr")).alias("score")
    min_splits = splits.groupBy(*extensions.columns).agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    can_extend = F.size("heads") + 1 < longest
    final_score = F.when(
        ~(can_extend & F.col("enclosed")), F.col("weakest.score")
    ).alias("score")
    prefix_counts = F.array_append("heads", F.col("a")).alias("heads")
    return min_splits.select(
        *_PHRASE_KEY_COLUMNS,
        "a",
        "n",
        prefix_counts,
        can_extend.alias("open"),
        final_score,
        "weakest.l",
        "weakest.r",
    )


def mine_phrases(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 100,
    longest: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top`` highest-scoring phrases for each language.

    The output columns are ``lang``, ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ASCII letters are lowercased, and phrases never cross punctuation or line breaks. Candidates have 2 to ``longest``
    words and occur at least ``min_count`` times, including overlaps. A candidate is dropped if a longer, equally
    frequent one contains it. Split ties go to the earliest split, and score ties to the higher count, then byte order.

    A null ``lang`` is treated as ``und`` and null text as empty. Texts are not truncated and rows are not
    deduplicated. Other columns, including ``doc_id``, are ignored. Languages without candidates, like empty input,
    produce no rows.
    """
    if min(top, min_count, longest - 1) < 1:
        raise ValueError(
            "The number and count of phrases must be at least 1, and their length at least 2."
        )
    windows = StoredRows(_build_windows(docs, min_count, longest, block_bytes))
    phrases = StoredRows(_find_frequent_unigrams(windows.rows, min_count))
    count_limit = 0
    # Enable window group limit pushdown up to this rank, so tasks apply the top-N limit before the shuffle.
    with session_settings(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    ):
        while (
            min_lead_count := (frontier := _select_frontier(phrases.rows, top))
            .agg(F.min("lead"))
            .first()[0]
        ):
            count_limit = max(count_limit, min_lead_count) * _FRONTIER_GROWTH_FACTOR
            parents = StoredRows(
                _with_suffixes(
                    frontier.filter(F.col("lead") <= float(count_limit)), phrases.rows
                )
            )
            extensions = StoredRows(_extensions(parents.rows, windows.rows, min_count))
            flagged = phrases.rows.join(
                parents.rows.select(
                    *_PHRASE_KEY_COLUMNS, F.lit(False).alias("stays_open")
                ),
                _PHRASE_KEY_COLUMNS,
                "left",
            )
            existing = flagged.withColumn(
                "open", F.coalesce("stays_open", "open")
            ).drop("stays_open")
            phrases = phrases.replaced_by(
                existing.unionByName(
                    _score_phrases(extensions.rows, phrases.rows, longest)
                )
            )
            parents.discard()
            extensions.discard()
        windows.discard()
        ranked = _rank_top_phrases(phrases.rows, top).withColumn(
            "rank", F.col("rank").cast("bigint")
        )
        return phrases.replaced_by(
            ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        ).rows
