"""A distributed, bounded-depth suffix sort using the difference-cover algorithm DC3.

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006):

1. Sort the triples at the sampled positions (those not divisible by 3) and name each by its rank.
2. Recurse on the string of names to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two positions reach sampled positions by a common shift of at most 2,
   so comparing them takes only a few symbols and one rank.
4. Compare adjacent prefixes on the same values to detect equal ones.

Suffixes are ordered by their first ``length`` symbols only, so the recursion depth is logarithmic in
``length`` and independent of the text size. No hashes are compared, so the result is exact.

The text stays partitioned into blocks, each with a stack of one packed array per level; 0 marks padding or an
incomplete prefix. Every sort is a sample sort across all blocks, and each block deduplicates its entries
before the shuffle.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.llm.arrays import (
    get_bytes_and_offsets,
    dense_ranks,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_true_runs,
)
from classgauge.llm.blocks import (
    Arrays,
    Requests,
    query_partitions,
    concat_responses,
    iter_numbered_blocks,
    pack,
    split_into_responses,
    unpack,
)
from classgauge.llm.tables import StoredRows

MAX_RANGES = 2**16

_SAMPLES_PER_RANGE = 32
_BYTE_BITS, _NAME_BITS, _RANK_BITS = 9, 63, 32
_ALIGNMENT = 9
# Base case of the recursion: prefixes this short are barely larger than a merge entry, so they are sorted directly.
_DIRECT_LENGTH = 12
# For each position modulo 3, the two shifts that lead to a sampled position.
_SHIFTS = ((1, 2), (0, 1), (0, 2))
# Which of its two ranks an entry (row) uses when compared with another (column): the one at their first common shift.
_COMMON_SAMPLE_INDEX = np.array(
    [
        [shifts.index(min({*shifts} & {*other})) for other in _SHIFTS]
        for shifts in _SHIFTS
    ]
)
_STATE_SCHEMA = "block bigint, body binary, entries bigint, sample array<binary>"

_Stack = list[bytes]


def _full_prefix_mask(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions that start ``length`` consecutive non-padding symbols."""
    mask, covered = symbols > 0, 1
    while covered < length:
        step = min(covered, length - covered)
        mask &= np.append(mask, np.zeros(step, bool))[step:]
        covered += step
    return mask


def _sampled_positions(size: int) -> np.ndarray:
    """Return positions 1, 4, 7... then 2, 5, 8..., terminating each run with the last position, which is padding."""
    return np.concatenate(
        [np.arange(1, size, 3), [size - 1], np.arange(2, size, 3), [size - 1]]
    )


def _pack_symbols(
    symbols: np.ndarray, positions: np.ndarray, count: int, bits: int
) -> Arrays:
    """Bit-pack the ``count`` symbols starting at each position into as few columns as possible."""
    columns = []
    for offset in range(count):
        next_symbols = symbols[offset:][positions].astype(np.int64, copy=False)
        columns.append(
            columns.pop() << bits | next_symbols
            if offset % (63 // bits)
            else next_symbols
        )
    return columns


def _stack_columns(columns: Arrays) -> np.ndarray:
    """Stack the columns into a column-major matrix, which matches the layout used for packing."""
    return np.array(columns).T


def _to_sort_keys(entries: np.ndarray) -> np.ndarray:
    """Encode each row as an order-preserving byte string."""
    return entries.astype(">i8", order="C").view(f"S{8 * entries.shape[1]}").ravel()


@dataclass(frozen=True)
class _DirectSort:
    """A stage that ranks the ``length``-symbol substrings at all or only sampled positions by direct comparison."""

    length: int
    bits: int
    sampled: bool

    reads = 1

    def wanted(self, symbols: np.ndarray) -> np.ndarray:
        mask = _full_prefix_mask(symbols, self.length)
        return mask[_sampled_positions(len(mask))] if self.sampled else mask

    def entries(self, indices: np.ndarray, symbols: np.ndarray) -> Arrays:
        positions = (
            _sampled_positions(len(symbols))[indices] if self.sampled else indices
        )
        return [
            np.zeros_like(indices),
            *_pack_symbols(symbols, positions, self.length, self.bits),
        ]

    def keys(self, entries: np.ndarray, residue: int, other_residue: int) -> np.ndarray:
        return _to_sort_keys(entries[:, 1:])

    def ranks(self, entries: np.ndarray) -> np.ndarray:
        return 1 + dense_ranks(entries.T)

    def pushed(self, stack: _Stack, packed_ranks: bytes) -> _Stack:
        return [*stack, packed_ranks] if self.sampled else [*stack[:-1], packed_ranks]


@dataclass(frozen=True)
class _MergeSort:
    """A stage that ranks all suffixes of a level by their first ``length`` symbols, given the sampled suffix ranks.

    An entry holds the position modulo 3, two symbols, the ranks at its two shifts, and the trailing
    symbols of the prefix, which the ranks may not cover.
    """

    length: int
    bits: int

    reads = 2

    @property
    def rank_length(self) -> int:
        """The number of triples a rank can cover without extending past the prefix at any shift."""
        return (self.length - 2) // 3

    @property
    def _first_rank(self) -> int:
        return 2 if 2 * self.bits <= 63 else 3

    def wanted(self, symbols: np.ndarray) -> np.ndarray:
        return _full_prefix_mask(symbols, self.length)

    def entries(
        self, indices: np.ndarray, symbols: np.ndarray, sampled_ranks: np.ndarray
    ) -> Arrays:
        residues = indices % 3
        covered = 3 * self.rank_length
        rank_by_position = np.zeros(len(symbols), np.int64)
        rank_by_position[_sampled_positions(len(symbols))] = sampled_ranks
        ranks = [
            rank_by_position[indices + shifts[residues]]
            for shifts in np.array(_SHIFTS).T
        ]
        tail = _pack_symbols(
            symbols, indices + covered, self.length - covered, self.bits
        )
        return [residues, *_pack_symbols(symbols, indices, 2, self.bits), *ranks, *tail]

    def keys(self, entries: np.ndarray, residue: int, other_residue: int) -> np.ndarray:
        return _to_sort_keys(
            np.delete(
                entries,
                [
                    0,
                    self._first_rank + 1 - _COMMON_SAMPLE_INDEX[residue, other_residue],
                ],
                axis=1,
            )
        )

    def ranks(self, entries: np.ndarray) -> np.ndarray:
        """Return 1-based dense ranks, so equal prefixes share a rank."""
        order = _merge_sort_order(self, entries)
        sorted_entries = entries[order]
        ranks = np.empty_like(order)
        ranks[order] = 1 + sizes_to_offsets(
            self._differ(sorted_entries[:-1], sorted_entries[1:])
        )
        return ranks

    def _differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def get_common_rank(entries: np.ndarray, others: np.ndarray) -> np.ndarray:
            return np.where(
                _COMMON_SAMPLE_INDEX[entries[:, 0], others[:, 0]],
                entries[:, rank_col + 1],
                entries[:, rank_col],
            )

        rank_col = self._first_rank
        symbols_differ = np.delete(
            left != right, [0, rank_col, rank_col + 1], axis=1
        ).any(axis=1)
        return symbols_differ | (
            get_common_rank(left, right) != get_common_rank(right, left)
        )

    def pushed(self, stack: _Stack, packed_ranks: bytes) -> _Stack:
        return [*stack[:-2], packed_ranks]


_SortStage = _DirectSort | _MergeSort


def _plan_sort_stages(length: int, bits: int) -> list[_SortStage]:
    """Return the sort stages that replace the string on top of each stack with its suffix ranks."""
    merge_stage = _MergeSort(length, bits)
    if length <= _DIRECT_LENGTH:
        return [_DirectSort(length, bits, sampled=False)]
    if bits == _BYTE_BITS:
        # Byte triples pack into order-preserving integers, so each block names them locally without a global sort.
        return [*_plan_sort_stages(merge_stage.rank_length, 3 * bits), merge_stage]
    return [
        _DirectSort(3, bits, sampled=True),
        *_plan_sort_stages(merge_stage.rank_length, _NAME_BITS),
        merge_stage,
    ]


def _build_initial_stack(batch: pa.RecordBatch, is_recursive: bool) -> _Stack:
    """Build a block's stack: string keys, start offsets, byte values plus one and, if recursive, the packed triples.

    Padding aligns every anchor to a multiple of the sampling period, so similar strings produce the same entries.
    """
    keys = batch["key"].flatten().to_numpy().reshape(len(batch), -1)
    order = np.lexsort(keys.T[::-1])
    data, offsets = get_bytes_and_offsets(batch["text"].take(order))
    sizes = np.diff(offsets)
    left_padding = -batch["anchor_at"].to_numpy()[order] % _ALIGNMENT
    padded_offsets = sizes_to_offsets(
        ((left_padding + sizes) // _ALIGNMENT + 1) * _ALIGNMENT
    )
    symbols = np.zeros(padded_offsets[-1], np.int16)
    starts = padded_offsets[:-1] + left_padding
    symbols[concat_ranges(starts, sizes)] = data.astype(np.int16) + 1
    stack = [keys[order], starts, symbols]
    if is_recursive:
        positions = _sampled_positions(len(symbols))
        (triples,) = _pack_symbols(np.pad(symbols, (0, 2)), positions, 3, _BYTE_BITS)
        stack.append(
            triples.astype(np.int32) * _full_prefix_mask(symbols, 3)[positions]
        )
    return list(map(pack, stack))


def _peek_arrays(stack: _Stack, count: int) -> Arrays:
    return list(map(unpack, stack[-count:]))


def _first_occurrence_indices(local_ranks: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct entry in a block, in rank order."""
    first_indices = np.full(local_ranks.max(initial=0) + 1, len(local_ranks))
    np.minimum.at(first_indices, local_ranks, np.arange(len(local_ranks)))
    return first_indices[1:]


def _sort_block(
    stage: _SortStage, block_id: int, stack: _Stack, range_size: int
) -> pa.Table:
    """Build a block's state: its stack with each position's local rank on top, and a sample of its distinct entries."""
    levels = _peek_arrays(stack, stage.reads)
    mask = stage.wanted(levels[0])
    entries = stage.entries(np.flatnonzero(mask), *levels)
    local_ranks = np.zeros(len(mask), np.int32)
    local_ranks[mask] = 1 + dense_ranks(entries)
    first_indices = _first_occurrence_indices(local_ranks[mask])
    sample_indices = np.random.default_rng(block_id).choice(
        first_indices, -(-len(first_indices) * _SAMPLES_PER_RANGE // range_size)
    )
    sample = [
        row.tobytes()
        for row in np.column_stack([column[sample_indices] for column in entries])
    ]
    state = {
        "block": block_id,
        "body": pickle.dumps([*stack, pack(local_ranks)]),
        "entries": len(first_indices),
        "sample": sample,
    }
    return pa.Table.from_pylist([state])


def _merge_sort_order(stage: _SortStage, entries: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``entries``, by sorting each residue class and merging the classes pairwise."""
    by_residue = {}
    positions = np.zeros(len(entries), np.int64)
    for residue in np.flatnonzero(np.bincount(entries[:, 0])):
        indices = np.flatnonzero(entries[:, 0] == residue)
        by_residue[residue] = indices[
            np.argsort(stage.keys(entries[indices], residue, residue), kind="stable")
        ]
        positions[by_residue[residue]] = np.arange(len(indices))
    for left, right in combinations(by_residue, 2):
        keys = [
            stage.keys(entries[by_residue[left]], left, right),
            stage.keys(entries[by_residue[right]], right, left),
        ]
        from_right = np.argsort(np.concatenate(keys), kind="stable") >= len(
            by_residue[left]
        )
        positions[by_residue[left]] += np.cumsum(from_right)[~from_right]
        positions[by_residue[right]] += np.cumsum(~from_right)[from_right]
    order = np.empty_like(positions)
    order[positions] = np.arange(len(positions))
    return order


def _compute_range_bounds(
    stage: _SortStage, state: DataFrame, range_size: int
) -> np.ndarray:
    """Return splitters that partition the entries into at most ``MAX_RANGES`` ranges of similar size."""
    num_ranges = min(
        1 + (state.agg(F.sum("entries")).first()[0] or 0) // range_size, MAX_RANGES
    )
    if num_ranges == 1:
        return np.zeros((0, 1), np.int64)
    sample_df = state.select("block", F.explode("sample").alias("entry")).orderBy(
        F.xxhash64("block", "entry")
    )
    sample = (
        sample_df.limit(num_ranges * _SAMPLES_PER_RANGE)
        .select("entry")
        .toArrow()["entry"]
        .combine_chunks()
    )
    entries = get_bytes_and_offsets(sample)[0].view(np.int64).reshape(len(sample), -1)
    return entries[
        _merge_sort_order(stage, entries)[
            np.arange(1, num_ranges) * len(entries) // num_ranges
        ]
    ]


def _split_by_range(
    stage: _SortStage, entries: np.ndarray, splitters: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Split a block's sorted entries into runs within a single range, yielding each run's range id and slice."""
    residue_offsets = np.searchsorted(entries[:, 0], range(4))
    for residue in np.flatnonzero(np.diff(residue_offsets)):
        start, end = residue_offsets[residue : residue + 2]
        bounds = [[start, end]]
        for other_residue in np.unique(splitters[:, 0]):
            splitter_keys = stage.keys(
                splitters[splitters[:, 0] == other_residue], other_residue, residue
            )
            bounds.append(
                start
                + np.searchsorted(
                    stage.keys(entries[start:end], residue, other_residue),
                    splitter_keys,
                )
            )
        bounds = np.sort(np.concatenate(bounds))
        yield from (
            (int(range_id), slice(*bounds[range_id : range_id + 2]))
            for range_id in np.flatnonzero(np.diff(bounds))
        )


def _run_sort_stage(
    state: DataFrame, stage: _SortStage, next_stage: _SortStage, range_size: int
) -> DataFrame:
    """Complete ``stage`` across all blocks, then run the local sort of ``next_stage`` within each block."""
    splitters = state.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(stage, state, range_size)
    )

    def build_requests(body: bytes) -> Requests:
        *levels, local_ranks = _peek_arrays(pickle.loads(body), stage.reads + 1)
        entries = _stack_columns(
            stage.entries(_first_occurrence_indices(local_ranks), *levels)
        )
        return (
            (range_id, entries[run])
            for range_id, run in _split_by_range(stage, entries, splitters.value)
        )

    def handle_requests(range_id: int, requests: Arrays) -> Arrays:
        return split_into_responses(
            range_id << _RANK_BITS | stage.ranks(np.concatenate(requests)), requests
        )

    def apply_responses(block_id: int, body: bytes, responses: Arrays) -> pa.Table:
        *stack, local_ranks = pickle.loads(body)
        global_ranks = np.append(0, concat_responses(responses))[unpack(local_ranks)]
        return _sort_block(
            next_stage, block_id, stage.pushed(stack, pack(global_ranks)), range_size
        )

    return query_partitions(
        state,
        len(splitters.value) + 1,
        build_requests,
        handle_requests,
        apply_responses,
        _STATE_SCHEMA,
    )


def _find_repeat_occurrences(
    state: DataFrame, stage: _SortStage, range_size: int, key_length: int
) -> DataFrame:
    """Complete the final sort stage and return every occurrence of each prefix except the first."""
    splitters = state.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(stage, state, range_size)
    )

    def build_requests(body: bytes) -> Requests:
        keys, starts, *levels, local_ranks = map(unpack, pickle.loads(body))
        first_indices = _first_occurrence_indices(local_ranks)
        entries = _stack_columns(stage.entries(first_indices, *levels))
        string_idx = np.searchsorted(starts, first_indices, "right") - 1
        keyed_entries = _stack_columns(
            [*keys.T[:, string_idx], first_indices - starts[string_idx], *entries.T]
        )
        return (
            (range_id, keyed_entries[run])
            for range_id, run in _split_by_range(stage, entries, splitters.value)
        )

    def handle_requests(range_id: int, requests: Arrays) -> Arrays:
        locations, entries = np.hsplit(np.concatenate(requests), [key_length + 1])
        ranks = stage.ranks(entries)
        is_first = np.ones(len(entries), bool)
        for column in locations.T:
            min_by_rank = np.full(ranks.max() + 1, column.max())
            np.minimum.at(min_by_rank, ranks[is_first], column[is_first])
            is_first &= column == min_by_rank[ranks]
        return split_into_responses(is_first.astype(np.uint8), requests)

    def apply_responses(block_id: int, body: bytes, responses: Arrays) -> pa.Table:
        stack = pickle.loads(body)
        keys, starts, local_ranks = (unpack(stack[i]) for i in (0, 1, -1))
        is_duplicate = local_ranks > 0
        is_duplicate[
            _first_occurrence_indices(local_ranks)[concat_responses(responses) > 0]
        ] = False
        run_starts, run_ends = find_true_runs(is_duplicate)
        string_idx = np.searchsorted(starts, run_starts, "right") - 1
        key = to_list_array(
            np.full(len(string_idx), key_length), keys[string_idx].ravel()
        )
        return pa.table(
            {
                "key": key,
                "first": run_starts - starts[string_idx],
                "last": run_ends - 1 - starts[string_idx],
            }
        )

    schema = "key array<bigint>, first bigint, last bigint"
    return query_partitions(
        state,
        len(splitters.value) + 1,
        build_requests,
        handle_requests,
        apply_responses,
        schema,
    )


def find_repeated_prefixes(
    strings: DataFrame, key_columns: Sequence[Column], length: int, block_bytes: int
) -> DataFrame:
    """Find every position whose next ``length`` bytes also occur earlier in its string or in one with a lower key.

    ``strings`` is a materialized table with non-null integer ``key_columns``, a binary ``text`` of at least ``length``
    bytes but much shorter than a block, and two hints that only affect performance: similar strings should have the
    same ``anchor`` at their offset ``anchor_at``. Returns runs of positions: ``key`` as an array, ``first``, ``last``.
    """
    stages = _plan_sort_stages(length, _BYTE_BITS)
    range_size = block_bytes // 2

    def init_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in iter_numbered_blocks(batches, block_bytes):
            yield from _sort_block(
                stages[0],
                block_id,
                _build_initial_stack(batch, len(stages) > 1),
                range_size,
            ).to_batches()

    keyed_df = strings.withColumn(
        "key", F.array(*(column.cast("bigint") for column in key_columns))
    )
    partitioned_df = keyed_df.select(
        "key", "text", "anchor", "anchor_at"
    ).repartitionByRange("anchor", "key")
    state = StoredRows(
        partitioned_df.sortWithinPartitions("anchor").mapInArrow(
            init_blocks, _STATE_SCHEMA
        )
    )
    for stage, next_stage in zip(stages, stages[1:]):
        state = state.replaced_by(
            _run_sort_stage(state.rows, stage, next_stage, range_size)
        )
    return state.replaced_by(
        _find_repeat_occurrences(state.rows, stages[-1], range_size, len(key_columns))
    ).rows
