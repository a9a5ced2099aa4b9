"""An n-gram language model of a whole corpus, stored as a sharded Elias-Fano trie, and text scoring with it.

No word or n-gram is pruned, so the model grows with the corpus and is never loaded on a single node. The vocabulary
is hash-partitioned into files, and the trie is range-partitioned into shards with equal numbers of windows, so even
one word's n-grams may span many shards. To score a block of texts, its distinct windows are looked up in their
shards and the returned quantised probabilities are interpolated::

    p(word | context) = (count(context word) - d) / count(context) + backoff(context) * p(word | shorter context)
    backoff(context)  = d * successors(context) / count(context)
    p(word)           = (count(word) + 0.5) / (tokens + 0.5 * (distinct tokens + 1))

Tokens are a text's words, with A-Z lower-cased, plus one end-of-text token. Words are identified by 64-bit hashes.
"""

import json
import pickle
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classgauge.llm import blocks
from classgauge.llm.arrays import dense_ranks, hash_strings, sizes_to_offsets
from classgauge.llm.blocks import BLOCK_BYTES, Arrays, Requests, pack, unpack
from classgauge.llm.ngram_trie import (
    ShardCounts,
    Smoothing,
    Trie,
    load_arrays,
    write_arrays,
)
from classgauge.llm.tables import StoredRows
from classgauge.llm.words import Tokens, split_words, text_or_empty
from classgauge.operators.ordering import with_row_numbers
from classgauge.sources.files import Location

SHARD_TOKENS = 2**20
# Shard boundaries are broadcast to every task, so beyond this limit shards grow in size rather than in number.
MAX_SHARDS = 2**20

# Id 0 is padding or an unknown word. The boundary token ends a text and is also the context of its first word.
_BORDER, _FIRST_WORD = 1, 2
_SAMPLES_PER_SHARD = 64
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_BOUNDARY_NGRAMS_TYPE = (
    "array<struct<gram: array<bigint>, count: bigint, successors: bigint>>"
)


@dataclass(frozen=True)
class _ModelFiles:
    """File system and paths that tasks use to access a model's files."""

    system: fs.FileSystem
    root: str

    def vocabulary(self, part: int) -> tuple[fs.FileSystem, str]:
        return self.system, f"{self.root}/vocabulary/{part}.arrow"

    def shard(self, shard_id: int) -> tuple[fs.FileSystem, str]:
        return self.system, f"{self.root}/trie/{shard_id}.arrow"

    def shard_starts(self) -> tuple[fs.FileSystem, str]:
        return self.system, f"{self.root}/shard_starts.arrow"


def _assign_word_ids(
    files: _ModelFiles, parts: int, part: int, hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Assign and save word ids for one vocabulary partition. Frequent words get small ids, which compress well."""
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    ranks = np.argsort(np.argsort(-np.bincount(inverse, counts), kind="stable"))
    ids = _FIRST_WORD + ranks * parts + part
    write_arrays(*files.vocabulary(part), [unique_hashes, ids])
    return ids[inverse]


def _lookup_word_ids(
    files: _ModelFiles, parts: int, owner: int, hashes: np.ndarray, _counts: np.ndarray
) -> np.ndarray:
    known_hashes, ids = load_arrays(*files.vocabulary(owner % parts))
    return (
        pa.array(ids)
        .take(pc.index_in(hashes, pa.array(known_hashes)))
        .fill_null(0)
        .to_numpy()
    )


def _encode_blocks(
    text_blocks_df: DataFrame,
    num_partitions: int,
    get_word_ids: Callable[..., np.ndarray],
) -> StoredRows:
    """Encode text blocks as id blocks, laying out each text as a boundary token, its words, a boundary token and 0."""

    def tokenise_block(
        body: bytes,
    ) -> tuple[pa.RecordBatch, Tokens, np.ndarray, np.ndarray]:
        rows = blocks.unpack_text_block(body)
        words = split_words(pc.ascii_lower(rows["text"]))
        hashes = hash_strings(words.vocabulary).view(np.int64)
        return rows, words, hashes, np.argsort(hashes % num_partitions, kind="stable")

    def build_requests(body: bytes) -> Requests:
        _, words, hashes, sort_order = tokenise_block(body)
        return blocks.split_by_partition(
            hashes[sort_order] % num_partitions,
            np.column_stack([hashes, np.bincount(words.code)])[sort_order],
        )

    def handle_requests(partition_id: int, requests: Arrays) -> Arrays:
        return blocks.split_into_responses(
            get_word_ids(partition_id, *np.concatenate(requests).T), requests
        )

    def build_id_block(block_id: int, body: bytes, responses: Arrays) -> pa.Table:
        rows, words, _, sort_order = tokenise_block(body)
        offsets = sizes_to_offsets(np.bincount(words.row, minlength=len(rows)) + 3)
        ids = np.zeros(offsets[-1], np.int64)
        ids[offsets[:-1]] = ids[offsets[1:] - 2] = _BORDER
        ids[np.arange(len(words.row)) + 3 * words.row + 1] = blocks.concat_responses(
            responses
        )[np.argsort(sort_order)][words.code]
        return pa.table(
            {
                "block": [block_id],
                "body": [pickle.dumps((rows["doc_id"].to_pylist(), pack(ids)))],
            }
        )

    return StoredRows(
        blocks.query_partitions(
            text_blocks_df,
            num_partitions,
            build_requests,
            handle_requests,
            build_id_block,
            "block bigint, body binary",
        )
    )


def _sliding_windows(body: bytes, order: int) -> list[np.ndarray]:
    """Return the window starting at each position of an id block, as columns."""
    columns = [unpack(pickle.loads(body)[1])]
    for offset in range(1, order):
        columns.append(np.roll(columns[0], -offset) * (columns[-1] > 0))
    return columns


def _training_windows(body: bytes, order: int) -> list[np.ndarray]:
    """Return the windows that have a next token to predict, one per token."""
    columns = _sliding_windows(body, order)
    return [column[columns[1] > 0] for column in columns]


def _count_distinct_windows(
    columns: list[np.ndarray], weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the sorted distinct windows, with their occurrence counts as the last column."""
    ranks = dense_ranks(columns)
    counts = np.bincount(ranks, weights).astype(np.int64)
    row_by_rank = np.empty_like(counts)
    row_by_rank[ranks] = np.arange(len(ranks))
    return np.array([*(column[row_by_rank] for column in columns), counts]).T


def _split_by_shard(rows: np.ndarray, shard_starts: np.ndarray) -> Requests:
    """Split rows at the shard boundaries. The leading columns must hold windows in sorted order."""

    def to_sort_keys(windows: np.ndarray) -> np.ndarray:
        return (
            np.ascontiguousarray(windows, ">i8")
            .view(f"S{8 * windows.shape[1]}")
            .ravel()
        )

    offsets = np.r_[
        0,
        np.searchsorted(
            to_sort_keys(rows[:, : shard_starts.shape[1]]), to_sort_keys(shard_starts)
        ),
        len(rows),
    ]
    return (
        (shard_id, rows[offsets[shard_id] : offsets[shard_id + 1]])
        for shard_id in np.flatnonzero(np.diff(offsets)).tolist()
    )


def _shard_starts(id_blocks_df: DataFrame, order: int, shard_tokens: int) -> np.ndarray:
    """Pick the start window of each shard after the first by sampling. This only affects where n-grams are stored."""
    stride = max(shard_tokens // _SAMPLES_PER_SHARD, 1)

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for body in (body.as_py() for batch in batches for body in batch["body"]):
            offset = zlib.crc32(body) % stride
            samples = np.transpose(
                [column[offset::stride] for column in _training_windows(body, order)]
            )
            yield pa.record_batch(
                {"window": pa.array(samples.tolist(), pa.list_(pa.int64()))}
            )

    numbered_df = with_row_numbers(
        id_blocks_df.mapInArrow(sample_windows, "window array<bigint>"), [], ["window"]
    )
    samples_per_shard = F.greatest(
        F.lit(shard_tokens // stride), F.ceil(F.col("group_size") / MAX_SHARDS)
    )
    starts = (
        numbered_df.filter(F.col("position") % samples_per_shard == 0)
        .select("window")
        .toArrow()["window"]
    )
    return np.unique(
        pc.list_flatten(starts).to_numpy().astype(np.int64).reshape(-1, order), axis=0
    )


def _unpack_shard_counts(body: bytes) -> ShardCounts:
    rows = unpack(body)
    return ShardCounts(rows[:, :-1], rows[:, -1])


def _count_windows_by_shard(
    id_blocks_df: DataFrame, shard_starts: np.ndarray
) -> DataFrame:
    """Aggregate window counts (``body``), ``tokens``, ``distinct`` tokens and boundary n-grams (``borders``) per ``shard``."""
    starts_broadcast = id_blocks_df.sparkSession.sparkContext.broadcast(shard_starts)
    order = shard_starts.shape[1]

    def count_block_windows(body: bytes) -> Requests:
        window_counts = _count_distinct_windows(_training_windows(body, order))
        # The first shard must exist even if the second one begins with the lowest window.
        return [
            (0, window_counts[:0]),
            *_split_by_shard(window_counts, starts_broadcast.value),
        ]

    def merge_counts(shard_id: int, parts: Arrays) -> pa.Table:
        next_start = np.pad(
            starts_broadcast.value[shard_id : shard_id + 1], [(0, 0), (0, 1)]
        )
        *columns, weights = np.concatenate([*parts, next_start]).T
        rows = _count_distinct_windows(columns, weights)
        counts = ShardCounts(rows[:, :-1], rows[:, -1])
        boundary_ngrams = [
            {"gram": ngram, "count": n, "successors": s}
            for ngram, (n, s) in counts.border_totals().items()
        ]
        totals = {"tokens": counts.root.counts, "distinct": counts.root.successors}
        return pa.table(
            {
                "shard": [shard_id],
                "body": [pack(rows)],
                **totals,
                "borders": [boundary_ngrams],
            }
        )

    schema = f"shard bigint, body binary, tokens bigint, distinct bigint, borders {_BOUNDARY_NGRAMS_TYPE}"
    return blocks.scatter_to_partitions(
        id_blocks_df, len(shard_starts) + 1, count_block_windows, merge_counts, schema
    )


def _write_tries(
    shards_df: DataFrame, files: _ModelFiles, smoothing: Smoothing
) -> None:
    """Sum the counts of the few n-grams that span shards, then smooth, encode and write each shard on the executors."""
    sum_cols = (
        F.sum(name).over(Window.partitionBy("gram")).alias(name)
        for name in ("count", "successors")
    )
    summed_df = shards_df.select("shard", F.inline("borders")).select(
        "shard", F.struct("gram", *sum_cols).alias("total")
    )
    totals_df = summed_df.groupBy("shard").agg(F.collect_list("total").alias("totals"))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, body, shard_totals in zip(
                batch["shard"].to_pylist(), batch["body"], batch["totals"].to_pylist()
            ):
                counts = _unpack_shard_counts(body.as_py())
                counts.complete(
                    {
                        tuple(total["gram"]): (total["count"], total["successors"])
                        for total in shard_totals
                    }
                )
                Trie.of(counts, smoothing).save(*files.shard(shard_id))
            yield batch.select(["shard"])

    shards_df.select("shard", "body").join(totals_df, "shard").mapInArrow(
        write_shards, "shard bigint"
    ).count()


def _pack_documents(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    return blocks.pack_text_blocks(
        docs.select("doc_id", text_or_empty().alias("text")), block_bytes
    )


def fit_ngram_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> "NgramModel":
    """Count all n-grams of up to ``order`` tokens in ``docs`` and save the model to a new ``folder`` on shared storage.

    Null text is treated as empty and yields a single end-of-text token. Long texts are not truncated. Duplicate
    rows are each counted, ids may be null, and other columns are ignored. A model fitted on empty input assigns
    probability 1 to every token. Block and shard sizes do not affect scores.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            f"The order must be at least 2 and the discount between 0 and 1, not {order} and {discount}."
        )
    root = Location(docs.sparkSession, folder)
    if root.exists():
        raise FileExistsError(
            f"{root.path} exists already; a model needs a new folder."
        )
    files, (text_blocks_df, num_partitions) = _ModelFiles(
        *root.for_tasks()
    ), _pack_documents(docs, block_bytes)
    parts = min(num_partitions, MAX_SHARDS)
    id_blocks = _encode_blocks(
        text_blocks_df, parts, partial(_assign_word_ids, files, parts)
    )
    shard_starts = _shard_starts(id_blocks.rows, order, shard_tokens)
    shards = id_blocks.replaced_by(
        _count_windows_by_shard(id_blocks.rows, shard_starts)
    )
    num_tokens, num_distinct = (
        shards.rows.agg(F.sum("tokens"), F.sum("distinct")).fillna(0).first()
    )
    _write_tries(shards.rows, files, Smoothing(discount, num_tokens))
    shards.discard()

    empty = np.zeros(0, np.int64)
    if not num_tokens:
        Trie.of(
            ShardCounts(empty.reshape(0, order), empty), Smoothing(discount, 0)
        ).save(*files.shard(0))
    existing_files = files.system.get_file_info(
        fs.FileSelector(f"{files.root}/vocabulary", allow_not_found=True)
    )
    for path in {files.vocabulary(part)[1] for part in range(parts)}.difference(
        file.path for file in existing_files
    ):
        write_arrays(files.system, path, [empty, empty])
    write_arrays(*files.shard_starts(), [shard_starts.ravel()])
    metadata = {
        "order": order,
        "discount": discount,
        "tokens": num_tokens,
        "distinct_tokens": num_distinct,
        "parts": parts,
    }
    (root / "model.json").write_atomically(json.dumps(metadata).encode())
    return NgramModel(docs.sparkSession, folder)


class NgramModel:
    """An n-gram model loaded from a folder written by ``fit_ngram_model``, in this session or an earlier one."""

    def __init__(self, spark: SparkSession, folder: str):
        root = Location(spark, folder)
        if not (root / "model.json").exists():
            raise FileNotFoundError(
                f"No complete n-gram model is saved at {root.path}."
            )
        metadata = json.loads((root / "model.json").read_bytes())
        self.order = metadata["order"]
        self.tokens = metadata["tokens"]
        self.distinct_tokens = metadata["distinct_tokens"]
        self._parts = metadata["parts"]
        self._files, self._smoothing = _ModelFiles(*root.for_tasks()), Smoothing(
            metadata["discount"], self.tokens
        )
        self._shard_starts = (
            load_arrays(*self._files.shard_starts())[0].reshape(-1, self.order).copy()
        )

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return one materialised row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the text, ``base_score`` is its unigram log10 probability, and
        ``n_known`` counts in-vocabulary tokens. Null or empty text is scored as a single end-of-text token, and
        long texts are not truncated. Duplicate rows get equal scores, ``doc_id`` is passed through and may be
        null, other columns are ignored, and empty input produces empty output.

        If the input is larger than the training corpus, lookups against each model file are salted across tasks.
        """
        files = self._files
        order = self.order
        smoothing = self._smoothing
        starts_broadcast = docs.sparkSession.sparkContext.broadcast(self._shard_starts)
        num_shards = len(self._shard_starts) + 1
        unigram_denominator = self.tokens + 0.5 * (self.distinct_tokens + 1)
        text_blocks_df, num_partitions = _pack_documents(docs, block_bytes)
        num_salts = max(round(num_partitions / self._parts), 1)
        id_blocks = _encode_blocks(
            text_blocks_df,
            num_salts * self._parts,
            partial(_lookup_word_ids, files, self._parts),
        )

        def build_requests(body: bytes) -> Requests:
            salt = zlib.crc32(body) % num_salts
            requests = _split_by_shard(
                _count_distinct_windows(_sliding_windows(body, order))[:, :-1],
                starts_broadcast.value,
            )
            return (
                (salt * num_shards + shard_id, windows)
                for shard_id, windows in requests
            )

        def handle_requests(owner: int, requests: Arrays) -> Arrays:
            trie = Trie.open(*files.shard(owner % num_shards))
            return blocks.split_into_responses(
                trie.look_up(np.concatenate(requests)), requests
            )

        def score_block(_block_id: int, body: bytes, responses: Arrays) -> pa.Table:
            columns, (counts, *codes) = (
                _sliding_windows(body, order),
                np.concatenate(responses).T,
            )
            window_indices = dense_ranks(columns)
            boundaries = np.flatnonzero(columns[0] == _BORDER)
            probs = unigram_probs = (counts[window_indices] + 0.5) / unigram_denominator
            for backoff_codes, prob_codes in zip(codes[::2], codes[1::2]):
                window_indices = np.roll(window_indices, 1)
                probs = (
                    smoothing.table(0.0)[prob_codes[window_indices]]
                    + smoothing.table(1.0)[backoff_codes[window_indices]] * probs
                )
            token_metrics = {
                "n_known": np.sign(columns[0]),
                "base_score": np.log10(unigram_probs),
                "score": np.log10(probs),
            }
            token_metrics["n_known"] *= smoothing.tokens > 0
            doc_metrics = {
                name: np.add.reduceat(values, boundaries + 1)[::2]
                for name, values in token_metrics.items()
            }
            return pa.table(
                {
                    "doc_id": pickle.loads(body)[0],
                    "n_tokens": np.diff(boundaries)[::2],
                    **doc_metrics,
                }
            )

        schema = f"doc_id {dict(docs.dtypes)['doc_id']}, {_SCORES_SCHEMA}"
        return id_blocks.replaced_by(
            blocks.query_partitions(
                id_blocks.rows,
                num_salts * num_shards,
                build_requests,
                handle_requests,
                score_block,
                schema,
            )
        ).rows
