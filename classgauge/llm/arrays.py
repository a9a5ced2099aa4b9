"""Arrow and numpy array helpers used inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**19

# The SplitMix64 finalizer multipliers, and the odd integer nearest to 2**64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. The strings must be non-null."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges whose sizes sum to at most ``max_size``. An oversized row gets its own range."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole, non-null texts, small enough for their working arrays to fit in the CPU cache."""
    for start, end in split_by_size(
        pc.binary_length(texts).to_numpy() + 64, SLICE_BYTES
    ):
        yield texts[start:end]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split bytes at ``starts`` into a zero-copy Arrow binary array."""
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]
    )


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _dense_rank_values(values: np.ndarray) -> np.ndarray:
    """Dense-rank non-negative integers. If a value and its index fit in 63 bits, a plain sort replaces argsort."""
    index_bits = len(values).bit_length()
    if _max_bit_length(values) + index_bits > 63:
        order = values.argsort()
    else:
        order = (
            np.sort(values << index_bits | np.arange(len(values))) & 2**index_bits - 1
        )
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(run_start_mask(values[order])) - 1
    return ranks


def dense_ranks(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the 0-based lexicographic dense rank of each row of non-negative columns.

    Rows are first ranked by as many columns as fit in one machine word. Only groups whose rows
    differ in the remaining columns are ranked recursively.
    """
    packed_key, *remaining = columns
    if remaining and _max_bit_length(packed_key) + _max_bit_length(remaining[0]) > 63:
        packed_key = _dense_rank_values(packed_key)
    if remaining and _max_bit_length(packed_key) + _max_bit_length(remaining[0]) > 63:
        remaining[0] = _dense_rank_values(remaining[0])
    while (
        remaining and _max_bit_length(packed_key) + _max_bit_length(remaining[0]) <= 63
    ):
        packed_key = packed_key << _max_bit_length(remaining[0]) | remaining.pop(0)
    group_ids = _dense_rank_values(packed_key)
    if not remaining:
        return group_ids

    group_representatives = np.empty(group_ids.max() + 1, np.int64)
    is_resolved = np.ones(group_ids.max() + 1, np.int64)
    group_representatives[group_ids] = np.arange(len(group_ids))
    row_representatives = group_representatives[group_ids]
    is_resolved[
        group_ids[
            np.any(
                [column != column[row_representatives] for column in remaining], axis=0
            )
        ]
    ] = 0
    unresolved_rows = np.flatnonzero(is_resolved[group_ids] == 0)
    subgroup_ranks = dense_ranks(
        [column[unresolved_rows] for column in (group_ids, *remaining)]
    )
    refined_ranks = (
        sizes_to_offsets(is_resolved)[group_ids[unresolved_rows]] + subgroup_ranks
    )
    parent_groups = np.empty(subgroup_ranks.max(initial=-1) + 1, np.int64)
    parent_groups[subgroup_ranks] = group_ids[unresolved_rows]
    ranks = sizes_to_offsets(
        is_resolved + np.bincount(parent_groups, minlength=len(is_resolved))
    )[group_ids]
    ranks[unresolved_rows] = refined_ranks
    return ranks


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as 0-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(sizes, values) -> pa.ListArray:
    """Split flat ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
