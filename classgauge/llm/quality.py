"""Assess document quality with fixed rules and boosted trees over text statistics.

Scoring takes a single pass with no shuffle. The trees are fitted on a bounded sample of labelled documents,
with monotonic constraints so that more repetition, symbols, capitals or exclamations can never raise a score.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.llm.arrays import factorize, iter_text_slices
from classgauge.llm.boosting import Forest, fit_forest
from classgauge.llm.words import (
    STOP_WORDS,
    Tokens,
    split_lines,
    split_words,
    text_or_empty,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 20_000

# Character classes to count, keyed by statistic name.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
}
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Model features, as (numerator, denominator, monotonic constraint).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stop_words", "n_words", 1),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)


def _per_text_token_keys(tokens: Tokens) -> np.ndarray:
    """Return an integer key for each token that uniquely identifies its (text, token value) pair."""
    return tokens.row * len(tokens.vocabulary) + tokens.code


def _in_repeated_trigram(words: Tokens) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    ngram_ids = factorize(_per_text_token_keys(words)[:-2])
    for next_codes in (words.code[1:-1], words.code[2:]):
        ngram_ids = factorize(ngram_ids * len(words.vocabulary) + next_codes)
    in_same_text = words.row[:-2] == words.row[2:]
    starts = np.flatnonzero(
        in_same_text & (np.bincount(ngram_ids, in_same_text)[ngram_ids] > 1)
    )
    covered = np.zeros(len(words.code), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return covered


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, line and character counts over each full text. Texts must not be null."""
    words = split_words(texts)
    lines = split_lines(texts)

    def sum_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    normalised_words = pc.utf8_lower(pc.ascii_trim(words.vocabulary, ".,;:"))
    is_stop_word = pc.is_in(
        normalised_words, pa.array(list(STOP_WORDS), normalised_words.type)
    ).to_numpy(zero_copy_only=False)
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
            for text in texts
        ]
    )
    distinct_lines = np.unique(_per_text_token_keys(lines), return_index=True)[1]
    return {
        "n_words": sum_per_text(words.row),
        "word_chars": sum_per_text(
            words.row, pc.utf8_length(words.vocabulary).to_numpy()[words.code]
        ),
        "n_stop_words": sum_per_text(words.row[is_stop_word[words.code]]),
        "n_repeat_words": sum_per_text(words.row[_in_repeated_trigram(words)]),
        "n_lines": sum_per_text(lines.row),
        "n_dup_lines": sum_per_text(lines.row)
        - sum_per_text(lines.row[distinct_lines]),
        **{
            name: histograms[:, list(characters)].sum(axis=1)
            for name, characters in _COUNTED_CHARACTERS.items()
        },
    }


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator] if denominator else 1, 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Forest:
    """Fit the quality model on at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Rows with a null in either are ignored, and conflicting
    labels for a document resolve to the lowest. With no labelled documents, the model accepts everything.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = [
            row
            for batch in iter_text_slices(texts)
            for row in _build_feature_matrix(compute_text_statistics(batch))
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    deduplicated_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.select(
        "doc_id", "quality", extract_features(text_or_empty()).alias("features")
    )
    training_rows = sorted(
        examples.groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    return fit_forest(
        np.array([row.features for row in training_rows]).reshape(-1, len(FEATURES)),
        np.array([row.quality > 0 for row in training_rows], float),
        np.array([direction for _, _, direction in FEATURES]),
    )


def assess_quality(
    model: Forest, column: str = "text", min_score: float = 0.5
) -> Column:
    """Return a struct of the ``REPORTED_STATISTICS`` counts, ``base_failed``, ``kept`` and the model ``score``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts), or if
    more than ``MAX_REPEATED_PERCENT`` of its words are in repeated trigrams. It is kept if it passes these rules
    and scores at least ``min_score``. Texts are not truncated, and the result depends on no other row or column.
    """

    def assess_batch(texts: pa.Array) -> pa.StructArray:
        counts = compute_text_statistics(texts)
        word_counts = counts["n_words"]
        score = model.probability(_build_feature_matrix(counts))
        base_failed = (word_counts < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * word_counts
        )
        assessment = {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= min_score),
            "score": score,
        }
        return pa.record_batch(
            {name: counts[name] for name in REPORTED_STATISTICS} | assessment
        ).to_struct_array()

    @F.arrow_udf(
        "".join(f"{name} bigint, " for name in REPORTED_STATISTICS)
        + "base_failed boolean, kept boolean, score double"
    )
    def assess_quality_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [assess_batch(batch) for batch in iter_text_slices(texts)]
        )

    return assess_quality_udf(text_or_empty(column))


def filter_by_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns. Duplicate rows are kept or dropped together."""
    return docs.filter(assess_quality(model)["kept"])
