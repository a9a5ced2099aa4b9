"""Align the tokens of two tokenizers, A and B, by composing fragments of byte ranges.

Token boundaries shared by both tokenizers split a text into groups. A *fragment* holds the tokens that end in a
byte range and, for each tokenizer, the sizes of its open prefix, closed groups and open suffix; with no shared
boundary it is a single open part. Composing two fragments merges the suffix of the first with the prefix of the
second. Composition is associative, with the empty range as identity, so a long text can be split at arbitrary
offsets, tokenized by different tasks and combined with a tree reduction. A short text is a single range.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    get_bytes_and_offsets,
    split_by_size,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from classgauge.llm.blocks import iter_numbered_blocks
from classgauge.llm.byte_tokens import ByteTokenizer, Encoder, find_word_starts
from classgauge.llm.words import text_or_empty
from classgauge.runtime import checkpoint

RANGE_BYTES = 2**16
FAN_IN = 8
ALIGNMENT_COLUMNS = ("a_ids", "a_sizes", "b_ids", "b_sizes")

_BLOCK_BYTES = 16 * 2**20
_ALIGNMENT_SCHEMA = ", ".join(f"{column} array<int>" for column in ALIGNMENT_COLUMNS)
_FRAGMENT_TYPE = f"struct<{_ALIGNMENT_SCHEMA}, faithful boolean>"
_RANGE_COLUMNS = ("text", "skip", "span")

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


class AlignmentSummarizer(NamedTuple):
    """A transform that maps a batch of ``ALIGNMENT_COLUMNS`` row for row to the DDL schema in ``columns``."""

    of_batch: BatchTransform
    columns: str


def _identity(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch


def empty_fragment() -> Column:
    return F.struct(F.array(), F.lit([0]), F.array(), F.lit([0]), F.lit(True)).cast(
        _FRAGMENT_TYPE
    )


def compose(left: Column, right: Column) -> Column:
    """Merge the fragments of two adjacent ranges. The result is ``faithful`` if both were tokenized losslessly."""

    def merge_side(side: str) -> tuple[Column, Column]:
        left_sizes = left[f"{side}_sizes"]
        right_sizes = right[f"{side}_sizes"]
        merged_size = F.array(F.element_at(left_sizes, -1) + right_sizes[0])
        sizes = F.concat(
            F.slice(left_sizes, 1, F.size(left_sizes) - 1),
            merged_size,
            F.slice(right_sizes, 2, F.size(right_sizes)),
        )
        return F.concat(left[f"{side}_ids"], right[f"{side}_ids"]), sizes

    return F.struct(
        *merge_side("a"), *merge_side("b"), left["faithful"] & right["faithful"]
    ).cast(_FRAGMENT_TYPE)


def _select_range_tokens(
    token_ids: Sequence[np.ndarray],
    token_ends: Sequence[np.ndarray],
    range_starts: np.ndarray,
    range_ends: np.ndarray,
) -> Iterator:
    """Yield, for A and then B, the ids of the tokens that end in each byte range (start, end] and their group sizes."""
    boundary_counts = np.zeros(token_ends[0].max(initial=0) + 1, np.uint8)
    for side_ends in token_ends:
        boundary_counts[side_ends] += 1
    for side_ids, side_ends in zip(token_ids, token_ends):
        low, high = np.searchsorted(side_ends, [range_starts, range_ends], "right")
        row_ends = np.cumsum(high - low)
        selected = (
            slice(None)
            if row_ends[-1] == len(side_ids)
            else concat_ranges(low, high - low)
        )
        group_ends = np.flatnonzero(boundary_counts[side_ends[selected]] == 2) + 1
        cumulative_groups = np.searchsorted(group_ends, row_ends, "right")
        sizes = np.diff(
            np.insert(group_ends, cumulative_groups, row_ends), prepend=0
        ).astype(np.int32)
        yield from (
            to_list_array(high - low, side_ids[selected]),
            to_list_array(np.diff(cumulative_groups, prepend=0) + 1, sizes),
        )


def _build_block_fragments(
    block: pa.RecordBatch,
    tokenizers: Sequence[ByteTokenizer],
    encoders: Sequence[Encoder],
) -> Iterator[pa.RecordBatch]:
    data, offsets = get_bytes_and_offsets(block["text"])
    word_starts = find_word_starts(data, offsets)
    words = to_binary_array(data, word_starts).dictionary_encode()
    row_word_offsets = np.searchsorted(word_starts, offsets)
    encoded = [
        tokenizer.encode_words(encoder, words.dictionary)
        for tokenizer, encoder in zip(tokenizers, encoders)
    ]
    token_tables = [table for table, _ in encoded]
    is_word_lossless = np.all([lossless for _, lossless in encoded], axis=0)
    word_codes = words.indices.to_numpy()
    token_lengths = [tokenizer.lengths for tokenizer in tokenizers]

    for start, end in split_by_size(np.diff(offsets) + 1, SLICE_BYTES):
        rows, slice_codes = (
            block[start:end],
            word_codes[row_word_offsets[start] : row_word_offsets[end]],
        )
        slice_offsets = row_word_offsets[start : end + 1] - row_word_offsets[start]
        is_lossless = (
            np.diff(sizes_to_offsets(~is_word_lossless[slice_codes])[slice_offsets])
            == 0
        )
        slice_codes = slice_codes[np.repeat(is_lossless, np.diff(slice_offsets))]
        token_ids = [
            table.take(slice_codes).flatten().to_numpy() for table in token_tables
        ]
        token_ends = [
            np.cumsum(lengths[side_ids], dtype=np.int64)
            for lengths, side_ids in zip(token_lengths, token_ids)
        ]
        range_starts = (
            sizes_to_offsets(np.diff(offsets[start : end + 1]) * is_lossless)[:-1]
            + rows["skip"].to_numpy() * is_lossless
        )
        alignment_arrays = _select_range_tokens(
            token_ids,
            token_ends,
            range_starts,
            range_starts + rows["span"].to_numpy() * is_lossless,
        )
        fragments = pa.StructArray.from_arrays(
            [*alignment_arrays, is_lossless], [*ALIGNMENT_COLUMNS, "faithful"]
        )
        yield rows.drop_columns(list(_RANGE_COLUMNS)).append_column(
            "fragment", fragments
        )


def _build_fragments(
    ranges_df: DataFrame,
    tokenizers: Sequence[ByteTokenizer],
    postprocess: BatchTransform,
    schema: str,
) -> DataFrame:
    """Replace each range with its ``fragment``. A range is ``span`` bytes at offset ``skip`` of a word-aligned text."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for _, block in iter_numbered_blocks(batches, _BLOCK_BYTES):
            encoders = encoders or [tokenizer.open() for tokenizer in tokenizers]
            yield from map(
                postprocess, _build_block_fragments(block, tokenizers, encoders)
            )

    return ranges_df.mapInArrow(tokenize, schema)


def _extract_token_groups(fragments: pa.StructArray) -> pa.RecordBatch:
    """Convert full-text fragments to alignment columns. A text ends on a shared boundary, so its open suffix is empty."""
    lossless_indices = pc.if_else(
        fragments.field("faithful"), np.arange(len(fragments)), None
    )
    columns = []
    for side in "ab":
        ids, sizes = (
            fragments.field(f"{side}_{suffix}").take(lossless_indices)
            for suffix in ("ids", "sizes")
        )
        group_counts = sizes.value_lengths().fill_null(1).to_numpy() - 1
        flat_sizes = sizes.flatten().to_numpy()
        columns += [
            to_list_array(ids.value_lengths().fill_null(0), ids.flatten()),
            to_list_array(group_counts, flat_sizes[flat_sizes > 0]),
        ]
    return pa.record_batch(columns, ALIGNMENT_COLUMNS)


def _split_into_ranges(texts_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split each text into ranges (``part`` of ``parts``), with ``text`` padded to whole words. No word is split twice."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch[index : index + 1] for batch in batches for index in range(len(batch))
        ):
            data, _ = get_bytes_and_offsets(row["text"])
            word_offsets = np.append(find_word_starts(data, [0]), len(data))
            range_starts = np.arange(0, len(data), range_bytes)
            padded_starts, unique_indices = np.unique(
                word_offsets[np.searchsorted(word_offsets, range_starts, "right") - 1],
                return_index=True,
            )
            range_starts = range_starts[unique_indices]
            range_ends = np.append(range_starts[1:], len(data))
            padded_texts = [
                data[low:high].tobytes()
                for low, high in zip(
                    padded_starts,
                    word_offsets[np.searchsorted(word_offsets, range_ends)],
                )
            ]
            num_ranges = len(range_starts)
            columns = [
                np.arange(num_ranges),
                np.full(num_ranges, num_ranges),
                padded_texts,
                range_starts - padded_starts,
                range_ends - range_starts,
            ]
            keys = row.select(["doc_id", "row_no"]).take(np.zeros_like(range_starts))
            yield pa.record_batch(
                [*keys.columns, *columns],
                [*keys.column_names, "part", "parts", *_RANGE_COLUMNS],
            )

    numbered_df = texts_df.withColumn("row_no", F.monotonically_increasing_id())
    schema = f"{numbered_df.drop('text').schema.toDDL()}, part bigint, parts bigint, text binary, skip bigint, span bigint"
    # Checkpoint so the row numbers stay stable across downstream reads and task retries.
    return checkpoint(numbered_df.mapInArrow(split_texts, schema))


def _tree_reduce_fragments(
    fragments_df: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Compose each text's fragments, ``fan_in`` adjacent ones at a time. Fully merged texts skip later rounds."""
    if max_parts <= 1:
        return fragments_df.select("doc_id", "fragment")
    parent_keys = F.floor(F.col("part") / fan_in).alias("part"), F.ceil(
        F.col("parts") / fan_in
    ).alias("parts")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("part", "fragment")))[
        "fragment"
    ]
    pending_groups = fragments_df.filter("parts > 1").groupBy(
        "doc_id", "row_no", *parent_keys
    )
    composed_df = checkpoint(
        pending_groups.agg(
            F.aggregate(sorted_fragments, empty_fragment(), compose).alias("fragment")
        )
    )
    return _tree_reduce_fragments(composed_df, -(-max_parts // fan_in), fan_in).union(
        _tree_reduce_fragments(fragments_df.filter("parts = 1"), 1, fan_in)
    )


def align_tokens(
    docs_df: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    range_bytes: int = RANGE_BYTES,
    fan_in: int = FAN_IN,
    summary: AlignmentSummarizer = AlignmentSummarizer(_identity, _ALIGNMENT_SCHEMA),
) -> DataFrame:
    """Align two tokenizations, returning ``doc_id``, ``a_ids``, ``a_sizes``, ``b_ids`` and ``b_sizes`` per input row.

    Both tokenizers encode the text with a leading space. Group ``n`` takes the next ``a_sizes[n]`` and
    ``b_sizes[n]`` ids. A null or empty text, or one that either tokenizer cannot encode losslessly, gets four empty
    arrays. Only texts longer than ``range_bytes`` are shuffled; a span with no spaces stays in one task. ``doc_id``
    is passed through, so it may be null or duplicated. Other columns are ignored, and empty input gives empty output.

    The arrays are several times the size of the text. Pass a ``summary`` to replace them in the task that builds them.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError(
            "A range must hold at least one byte, and the tree must compose at least two at a time."
        )
    text = text_or_empty()
    text_bytes = F.octet_length("text")
    texts_df = docs_df.select(
        "doc_id",
        F.concat(F.when(text != "", " ").otherwise(""), text)
        .cast("binary")
        .alias("text"),
    )
    schema = f"{texts_df.select('doc_id').schema.toDDL()}, {summary.columns}"

    def finalize(batch: pa.RecordBatch) -> pa.RecordBatch:
        return summary.of_batch(_extract_token_groups(batch["fragment"])).add_column(
            0, "doc_id", batch["doc_id"]
        )

    single_range_df = texts_df.filter(text_bytes <= range_bytes).withColumns(
        {"skip": F.lit(0), "span": text_bytes}
    )
    short_aligned_df = _build_fragments(single_range_df, (a, b), finalize, schema)
    ranges_df = _split_into_ranges(
        texts_df.filter(text_bytes > range_bytes), range_bytes
    )
    max_parts, total_bytes = ranges_df.agg(F.max("parts"), F.sum("span")).first()
    if not max_parts:
        return short_aligned_df
    num_partitions = max(
        total_bytes // _BLOCK_BYTES,
        min(
            docs_df.sparkSession.sparkContext.defaultParallelism,
            total_bytes // range_bytes + 1,
        ),
    )
    fragment_schema = (
        f"{ranges_df.drop(*_RANGE_COLUMNS).schema.toDDL()}, fragment {_FRAGMENT_TYPE}"
    )
    fragments_df = checkpoint(
        _build_fragments(
            ranges_df.repartition(num_partitions, "row_no", "part"),
            (a, b),
            _identity,
            fragment_schema,
        )
    )
    return short_aligned_df.union(
        _tree_reduce_fragments(fragments_df, max_parts, fan_in).mapInArrow(
            lambda batches: map(finalize, batches), schema
        )
    )
