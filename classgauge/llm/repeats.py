"""Exact substring deduplication: remove every passage that occurs earlier in the corpus, using a suffix array.

Sorting suffixes moves many bytes per byte of text, so two lossless steps first prune input that can't affect
the result. First, each window of text is represented by an anchor, a substring chosen only by the window's
content (winnowing). A window whose anchor is unique in the corpus can't be a duplicate and is dropped.
Second, byte-identical passages are deduplicated before the sort, which also prevents skew from large groups
of duplicates. The distinct passages are then merged and filtered again with longer anchors. All remaining
repeats are found by the suffix sort in ``suffix_array``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    run_start_mask,
    hash_uint64,
)
from classgauge.llm.blocks import BLOCK_BYTES, with_corpus_counts
from classgauge.llm.suffix_array import find_repeated_prefixes
from classgauge.llm.tables import StoredRows, document_key

MIN_LENGTH = 8

_ANCHORS_PER_PASSAGE = 8
_MAX_PASSAGE_LENGTH = 4096
_WINDOW_BATCH_SIZE = 2**15


def _find_anchor_changes(
    uint64_view: np.ndarray, num_windows: int, num_candidates: int
) -> np.ndarray:
    """Return the window indices at which the anchor changes, and the positions of the new anchors.

    A window's anchor starts at the first of its ``num_candidates`` positions whose next eight bytes hash lowest.
    """
    changes = [np.zeros((2, 0), np.int64)]
    batch_offsets = np.arange(_WINDOW_BATCH_SIZE + num_candidates, dtype=np.uint32)
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        hashes = (
            uint64_view[
                start : min(start + _WINDOW_BATCH_SIZE, num_windows)
                + num_candidates
                - 1
            ]
            * GOLDEN_RATIO_64
            >> 48
        )
        rolling_min = hashes.astype(np.uint32) << 16 | batch_offsets[: len(hashes)]
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        change_indices = np.flatnonzero(run_start_mask(rolling_min))
        changes.append(
            start + np.array([change_indices, rolling_min[change_indices] & 0xFFFF])
        )
    changes = np.hstack(changes)
    return changes[:, run_start_mask(changes[1])]


def _find_anchor_runs(
    texts: pa.Array, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, anchor position, start and exclusive end of each run of windows sharing an anchor."""
    data, offsets = get_bytes_and_offsets(texts)
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    num_candidates = min(length - anchor_length + 1, _WINDOW_BATCH_SIZE)
    starts, positions = _find_anchor_changes(
        uint64_view, len(data) - length + 1, num_candidates
    )
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[row_indices + 1] - length + 1
    )
    starts = np.maximum(starts, offsets[row_indices])
    positions, starts, ends = (
        values[starts < ends] for values in (positions, starts, ends)
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_length, 8):
        hashes = hashes * GOLDEN_RATIO_64 + uint64_view[offset:][positions]
    return hash_uint64(hashes), positions, starts, ends


def _merge_runs_into_passages(
    rows: pa.RecordBatch, counts: np.ndarray, *runs: np.ndarray, length: int, cut: bool
) -> pa.Table:
    """Merge adjacent runs with repeated anchors into passages.

    ``cut`` enables content-defined chunking, so that duplicate text is split at the same boundaries.
    """
    data, offsets = get_bytes_and_offsets(rows["text"])
    hashes, positions, starts, ends = (values[counts > 1] for values in runs)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    is_content_boundary = (
        cut & run_start_mask(hashes) & (hashes % _ANCHORS_PER_PASSAGE == 0)
    )
    is_passage_start = (
        is_content_boundary
        | run_start_mask((starts - offsets[row_indices]) // _MAX_PASSAGE_LENGTH)
        | (starts != np.roll(ends, 1))
    )
    min_anchors = np.minimum.reduceat(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
        np.flatnonzero(is_passage_start),
    )
    min_anchors = min_anchors.astype(np.uint32)
    row_indices, starts, ends = (
        row_indices[is_passage_start],
        starts[is_passage_start],
        ends[np.roll(is_passage_start, -1)] + length - 1,
    )
    return pa.table(
        {
            "document": rows["document"].take(row_indices),
            "start": rows["start"].to_numpy()[row_indices]
            + starts
            - offsets[row_indices],
            "text": pa.array(
                [data[start:end].tobytes() for start, end in zip(starts, ends)],
                pa.binary(),
            ),
            "anchor": hashes[min_anchors].view(np.int64),
            "anchor_at": positions[min_anchors] - starts,
        }
    )


def _find_candidate_passages(
    passages: DataFrame,
    length: int,
    anchor_fraction: float,
    cut: bool,
    block_bytes: int,
) -> StoredRows:
    """Return the segments of ``passages`` whose windows have repeated anchors. No two segments share a window.

    The anchor length is ``anchor_fraction`` of the window length, in whole 64-bit words. Longer anchors produce
    fewer matches but are more numerous.
    """
    schema = f"document {dict(passages.dtypes)['document']}, start bigint, text binary, anchor bigint, anchor_at bigint"
    find_runs = partial(
        _find_anchor_runs,
        length=length,
        anchor_length=8 * max(int(anchor_fraction * length) // 8, 1),
    )
    merge_runs = partial(_merge_runs_into_passages, length=length, cut=cut)
    rows = passages.select("document", "start", "text")
    return StoredRows(
        with_corpus_counts(rows, find_runs, merge_runs, schema, block_bytes)
    )


def _merge_adjacent_passages(passages: DataFrame, length: int) -> DataFrame:
    """Merge passages with consecutive windows so that their overlapping bytes appear only once."""
    start = F.col("start")
    text = F.col("text")
    window_spec = Window.partitionBy("document").orderBy("start")
    is_continuation = start.eqNullSafe(
        F.lag(start + F.length(text) - length + 1).over(window_spec)
    )
    part = F.struct(
        start,
        F.when(is_continuation, F.substr(text, F.lit(length)))
        .otherwise(text)
        .alias("text"),
    ).alias("part")
    parts = passages.select(
        "document",
        part,
        F.max(F.when(~is_continuation, start)).over(window_spec).alias("start"),
    )
    merged_text = F.expr("listagg(part.text) WITHIN GROUP (ORDER BY part.start)")
    return parts.groupBy("document", "start").agg(merged_text.alias("text"))


def _find_repeated_spans(texts: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return sorted ``spans`` of repeated windows per ``document``, packed as ``start << 32 | end``. They may overlap."""
    start = F.col("start")
    end = F.col("start") + F.length("text")
    candidates = _find_candidate_passages(
        texts.withColumn("start", F.lit(0)), length, 2 / 3, True, block_bytes
    )
    first_occurrences = candidates.rows.groupBy("text").agg(
        F.min(F.struct("document", "start")).alias("first")
    )
    distinct_passages = StoredRows(first_occurrences.select("first.*", "text"))
    merged_passages = StoredRows(
        _merge_adjacent_passages(distinct_passages.rows, length)
    )
    refined_candidates = _find_candidate_passages(
        merged_passages.rows, length, 0.9, False, block_bytes
    )
    merged_passages.discard()

    sort_key = [
        F.col("document.unnamed"),
        F.coalesce("document.doc_id", F.lit(0)),
        F.col("document.text_hash"),
        start,
    ]
    null_id_flag, doc_id, text_hash, offset = (
        F.col("key")[index] for index in range(len(sort_key))
    )
    document = F.struct(
        null_id_flag == 1, F.when(null_id_flag == 0, doc_id), text_hash
    ).cast(dict(texts.dtypes)["document"])
    runs = find_repeated_prefixes(
        refined_candidates.rows, sort_key, length, block_bytes // 8
    )

    def pack_spans(rows: DataFrame, column_name: str) -> DataFrame:
        return rows.select(
            "document", (F.shiftleft("start", 32) + F.col("end")).alias(column_name)
        )

    span_bounds = {
        "start": offset + F.col("first"),
        "end": offset + F.col("last") + length,
    }
    spans = pack_spans(runs.withColumns({"document": document, **span_bounds}), "run")
    for column_name, passages in (
        ("passage", candidates),
        ("original", distinct_passages),
    ):
        spans = spans.unionByName(
            pack_spans(passages.rows.withColumn("end", end), column_name),
            allowMissingColumns=True,
        )
    duplicate_spans = F.array_except(
        F.collect_set("passage"), F.collect_set("original")
    )
    repeated_spans = F.sort_array(
        F.concat(duplicate_spans, F.collect_set("run"))
    ).alias("spans")
    result = refined_candidates.replaced_by(
        spans.groupBy("document").agg(repeated_spans)
    )
    candidates.discard()
    distinct_passages.discard()
    return result.rows


def _remove_spans(text: bytes, spans: np.ndarray) -> dict:
    """Merge the spans from ``_find_repeated_spans`` and remove them from the text."""
    if not len(spans):
        return {"removed": [], "kept": text}
    running_max_end = np.maximum.accumulate(spans & 0xFFFFFFFF)
    starts_new_span = spans >> 32 > np.append(-1, running_max_end)[:-1]
    starts = (spans[starts_new_span] >> 32).tolist()
    ends = running_max_end[np.roll(starts_new_span, -1)].tolist()
    return {
        "removed": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        "kept": b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ),
    }


def remove_repeats(
    docs: DataFrame, length: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from each UTF-8 text every byte covered by a ``length``-byte window that also occurs earlier.

    Earlier means in a document with a smaller integer ``doc_id``, or at a lower offset in the same document. Matches
    may overlap but never cross documents. Returns one row per row of ``docs``: ``doc_id``, the maximal ``removed``
    spans (byte ``start`` and exclusive ``end``) and the ``kept`` bytes, which may end mid-character.

    Null text is treated as empty, and long texts are sorted across multiple blocks. Rows with the same id and text
    are treated as one document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"Repeats must be at least {MIN_LENGTH} bytes long.")

    @F.arrow_udf("removed array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        rows = (
            _remove_spans(text.as_py(), text_spans.values.to_numpy())
            for text, text_spans in zip(texts, spans)
        )
        return pa.array(
            rows, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
        )

    texts = docs.select(
        document_key(),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    spans = _find_repeated_spans(texts, length, block_bytes)
    result = remove_spans_udf("text", F.coalesce("spans", F.array()))
    texts_with_spans = texts.join(spans, "document", "left")
    return texts_with_spans.select("document.doc_id", result.alias("cut")).select(
        "doc_id", "cut.*"
    )
