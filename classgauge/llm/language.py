"""Nearest-centroid language identification, with several TF-IDF centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. A language's centroids
are seeded by spherical k-means on a bounded sample and then recomputed from all its labelled documents, which
also provide the document frequencies and each centroid's rejection threshold. Model size depends only on
the number of languages, and prediction is a single pass with no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from classgauge.llm.arrays import sizes_to_offsets, run_start_mask, iter_text_slices
from classgauge.llm.words import text_or_empty
from classgauge.operators.ordering import top_n_per_group
from classgauge.runtime import collect_bounded

UNDETERMINED = "und"
MAX_MODEL_BYTES = 2**30
SEED_DOCUMENTS = 400

_BUCKET_BITS = 15
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8
_MAX_DEVIATIONS = 4


class _Vectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format, sorted by row. ``rows`` is the row count."""

    row: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    rows: int

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to L2-normalized TF-IDF vectors."""
        weights = (1 + np.log(self.value.astype(np.float32))) * idf[self.bucket]
        norms = np.sqrt(np.bincount(self.row, weights**2, self.rows)).astype(np.float32)
        return self._replace(value=weights / norms[self.row])

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector (rows) with each column of ``centroids``."""
        offsets = np.searchsorted(self.row, np.arange(self.rows + 1))
        row_slices = (slice(start, end) for start, end in zip(offsets, offsets[1:]))
        return np.array(
            [
                self.value[row_slice] @ centroids.take(self.bucket[row_slice], axis=0)
                for row_slice in row_slices
            ]
        )

    def add_to(self, sums: np.ndarray, columns: np.ndarray) -> None:
        """Add each vector to its assigned column of ``sums``, in place."""
        np.add.at(
            sums.reshape(-1),
            self.bucket * sums.shape[1] + columns[self.row],
            self.value.astype(sums.dtype),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Each column of ``centroids`` has a label in ``languages`` and a threshold in ``min_cosines``."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    min_cosines: np.ndarray


def _normalize_code_point(code_point: int) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for any other character."""
    return (
        ord(chr(code_point).lower()[0])
        if unicodedata.category(chr(code_point))[0] in "LM"
        else 0
    )


def _count_ngrams(texts: pa.Array) -> _Vectors:
    """Count the hashed character n-grams of each text, using 0 as the word boundary marker."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        "".join(f"{padding}{text}{padding}" for text in texts.to_pylist()).encode(
            "utf-32-le"
        ),
        np.uint32,
    )
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    lookup[lookup > 0] = [
        _normalize_code_point(code_point) for code_point in np.flatnonzero(lookup)
    ]
    normalized = lookup.take(code_points)
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS
    row_prefixes = np.repeat(
        row_prefixes, pc.utf8_length(texts).to_numpy() + 2 * len(padding)
    )
    keys = []
    hashes = np.zeros(len(normalized) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + normalized[offset:]) * _HASH_MULTIPLIER
        keys.append(row_prefixes[offset:] | hashes >> (32 - _BUCKET_BITS))
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[starts].astype(np.int64)
    counts = np.diff(starts, append=len(keys))
    # N-grams with no letters hash to bucket 0.
    has_letters = unique_keys % _NUM_BUCKETS > 0
    return _Vectors(
        unique_keys[has_letters] >> _BUCKET_BITS,
        unique_keys[has_letters] % _NUM_BUCKETS,
        counts[has_letters],
        len(texts),
    )


def _normalize_columns(sums: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-12), np.float32
    )


def _sum_over_documents(
    labelled_df: DataFrame, shape: tuple[int, ...], accumulate
) -> np.ndarray:
    """Sum an array over all documents: ``accumulate`` builds per-partition sums slice by slice, and Spark merges them."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            slices = list(iter_text_slices(batch["text"]))
            for texts, start in zip(
                slices, sizes_to_offsets([len(texts) for texts in slices])
            ):
                accumulate(sums, texts, batch["lang"].slice(start, len(texts)))
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "amount": sums.flat[cells]})

    cell_sums = (
        labelled_df.mapInArrow(sum_partition, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return total


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    def accumulate(sums: np.ndarray, texts: pa.Array, languages: pa.Array) -> None:
        sums += np.bincount(_count_ngrams(texts).bucket, minlength=_NUM_BUCKETS)

    return (
        1
        + np.log(
            (1 + num_docs)
            / (1 + _sum_over_documents(labelled_df, (_NUM_BUCKETS,), accumulate))
        )
    ).astype(np.float32)


def _spherical_k_means(batches: list[_Vectors], clusters: int) -> np.ndarray:
    """Run spherical k-means and return the unit-length centroids of the non-empty clusters as columns."""
    offsets = sizes_to_offsets([batch.rows for batch in batches])
    assignments = [
        (offset + np.arange(batch.rows)) % clusters
        for batch, offset in zip(batches, offsets)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((_NUM_BUCKETS, clusters))
        for batch, cluster_ids in zip(batches, assignments):
            batch.add_to(sums, cluster_ids)
        centroids = _normalize_columns(sums)
        assignments = [batch.cosines(centroids).argmax(axis=1) for batch in batches]
    return centroids[:, centroids.any(axis=0)]


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _fit_seed_model(
    labelled_df: DataFrame,
    lang_stats: list[Row],
    idf: np.ndarray,
    clusters: int,
    max_docs: int,
) -> LanguageModel:
    """Cluster up to ``max_docs`` hash-sampled documents per language. The lowest hash always passes the sampling filter."""

    def cluster_language(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("rank")["text"].combine_chunks()
        lang_centroids = _spherical_k_means(
            [_count_ngrams(batch).weighted(idf) for batch in iter_text_slices(texts)],
            clusters,
        )
        return pa.table(
            {"lang": sample["lang"][:1], "centroids": [lang_centroids.T.tobytes()]}
        )

    stats_df = labelled_df.sparkSession.createDataFrame(
        lang_stats, "lang string, documents bigint, lowest bigint"
    )
    is_sampled = (F.pmod(_sampling_hash(), F.col("documents")) < max_docs) | (
        _sampling_hash() == F.col("lowest")
    )
    candidates_df = labelled_df.join(F.broadcast(stats_df), "lang").filter(is_sampled)
    sample_df = top_n_per_group(
        candidates_df, ["lang"], [F.xxhash64("text"), "text"], max_docs
    )
    rows = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroids binary")
        .collect()
    )
    centroids_per_lang = [
        np.frombuffer(row.centroids, np.float32).reshape(-1, _NUM_BUCKETS)
        for row in rows
    ]
    languages = np.array(
        [
            row.lang
            for row, lang_centroids in zip(rows, centroids_per_lang)
            for _ in lang_centroids
        ],
        object,
    )
    centroids = _normalize_columns(
        np.concatenate([np.zeros((0, _NUM_BUCKETS)), *centroids_per_lang]).T
    )
    return LanguageModel(idf, languages, centroids, np.zeros(len(languages)))


def _refine_centroids(
    labelled_df: DataFrame, seed_model: LanguageModel
) -> LanguageModel:
    """Assign each document to its language's nearest seed, then recompute the centroids and rejection thresholds."""

    def accumulate(sums: np.ndarray, texts: pa.Array, languages: pa.Array) -> None:
        vectors = _count_ngrams(texts).weighted(seed_model.idf)
        is_same_lang = (
            languages.to_numpy(zero_copy_only=False)[:, None] == seed_model.languages
        )
        cosines = np.where(is_same_lang, vectors.cosines(seed_model.centroids), -1)
        vectors.add_to(sums, cosines.argmax(axis=1))
        for power in range(3):
            np.add.at(
                sums[_NUM_BUCKETS + power],
                cosines.argmax(axis=1),
                cosines.max(axis=1) ** power,
            )

    known_lang_df = labelled_df.filter(F.col("lang").isin(*set(seed_model.languages)))
    sums = _sum_over_documents(
        known_lang_df, (_NUM_BUCKETS + 3, len(seed_model.languages)), accumulate
    )
    mean, mean_square = sums[_NUM_BUCKETS + 1 :] / np.maximum(sums[_NUM_BUCKETS], 1)
    min_cosines = mean - _MAX_DEVIATIONS * np.sqrt(np.maximum(mean_square - mean**2, 0))
    return replace(
        seed_model,
        centroids=_normalize_columns(sums[:_NUM_BUCKETS]),
        min_cosines=min_cosines,
    )


def _text_if_has_letters(column: str) -> Column:
    return F.when(F.col(column).rlike(r"\p{L}"), text_or_empty(column)).otherwise("")


def fit_language_model(
    docs: DataFrame,
    clusters: int = 4,
    seed_documents: int = SEED_DOCUMENTS,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Fit up to ``clusters`` centroids per ``lang`` from ``text``. ``doc_id`` is only used to sample seed documents.

    Rows with a null language or no letters are ignored, as are other columns; duplicate rows all count.
    Empty input gives a model with no languages. Every task holds the full model, at 128 KB per centroid, so input
    with more languages than fit in ``max_model_bytes`` is rejected; the default limit is 2,048 languages.
    """
    labelled_df = docs.select(
        "doc_id", "lang", _text_if_has_letters("text").alias("text")
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL AND text <> ''")
    stats_df = labelled_df.groupBy("lang").agg(
        F.count("*").alias("documents"), F.min(_sampling_hash())
    )
    lang_stats = collect_bounded(
        stats_df, "languages", max_model_bytes // (4 * _NUM_BUCKETS * clusters)
    )
    idf = _compute_idf(labelled_df, sum(row.documents for row in lang_stats))
    seed_model = _fit_seed_model(labelled_df, lang_stats, idf, clusters, seed_documents)
    return (
        _refine_centroids(labelled_df, seed_model)
        if len(seed_model.languages)
        else seed_model
    )


def predict_language(model: LanguageModel, column: str = "text") -> Column:
    """Return a struct of the nearest centroid's ``lang``, its cosine similarity as ``score``, and a ``rejected`` flag.

    A text is rejected if it is much farther from the centroid than that centroid's training documents are.
    Ties go to the first language in code point order. Null texts, texts with no letters, and all texts under
    a model with no languages are labelled ``und`` and rejected with score 0. Texts are never truncated.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        cosines = np.clip(
            _count_ngrams(texts).weighted(model.idf).cosines(model.centroids), 0, 1
        )
        # Append a column for the undetermined language; it only outscores a centroid for texts with no letters.
        has_no_letters = pc.binary_length(texts).to_numpy() == 0
        cosines = np.column_stack(
            [cosines - has_no_letters[:, None], np.zeros(len(texts))]
        )
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1)
        language = pa.array(
            np.append(model.languages, UNDETERMINED)[nearest], pa.string()
        )
        rejected = score < np.append(model.min_cosines, np.inf)[nearest]
        return pa.record_batch(
            {"lang": language, "score": score, "rejected": rejected}
        ).to_struct_array()

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([predict(batch) for batch in iter_text_slices(texts)])

    return nearest_language(_text_if_has_letters(column))
