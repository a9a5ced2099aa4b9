"""One shard of an n-gram trie, based on Pibiri and Venturini, "Handling massive N-gram datasets efficiently" (2019).

A *window* is a row of consecutive word ids, padded with 0 past the end of the text. A shard holds a range of the
corpus's sorted windows. Each trie level consists of two Elias-Fano sequences: monotone pointers from the parent
contexts to their children, and the children's ids, each offset by the last value before its context's range.
A child can therefore be found by a successor search relative to its context, without decoding anything else.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from classgauge.llm.arrays import sizes_to_offsets, run_start_mask
from classgauge.llm.elias_fano import EliasFano
from classgauge.sources.files import whole_file

NUM_QUANTIZATION_CODES = 256

# Look up windows in batches of this size so that the intermediate arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**14

NgramTotals = Mapping[tuple[int, ...], tuple[int, int]]


def write_arrays(
    filesystem: fs.FileSystem, path: str, arrays: Sequence[np.ndarray]
) -> None:
    """Write flat arrays to a single uncompressed Arrow file."""
    batch = pa.record_batch(
        {
            str(i): pa.LargeListArray.from_arrays([0, len(array)], array)
            for i, array in enumerate(arrays)
        }
    )
    with whole_file(filesystem, path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


def load_arrays(filesystem: fs.FileSystem, path: str) -> list[np.ndarray]:
    """Load arrays saved by ``write_arrays``, memory-mapping the file if it is on a locally mounted file system."""
    file = (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    with file:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        ]


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting for a corpus of ``tokens`` tokens, quantised to one byte per probability.

    Codes from 1 upwards are evenly spaced on a log scale, down to the smallest probability possible for the
    corpus size. Code 0 is reserved for unseen n-grams and contexts.
    """

    discount: float
    tokens: int

    @property
    def step(self) -> float:
        return np.log10(max(self.tokens, 1) / min(self.discount, 1 - self.discount)) / (
            NUM_QUANTIZATION_CODES - 2
        )

    def codes(self, probs: np.ndarray) -> np.ndarray:
        log_probs = np.log10(np.where(probs > 0, probs, 1))
        return ((1 + np.rint(-log_probs / self.step)) * (probs > 0)).astype(np.uint8)

    def table(self, unseen_prob: float) -> np.ndarray:
        """Return the lookup table from quantisation code to probability."""
        return np.append(
            unseen_prob, 10 ** (-self.step * np.arange(NUM_QUANTIZATION_CODES - 1))
        )


class _NgramNodes(NamedTuple):
    """The n-grams of one order: last word id, parent context index, count, and number of distinct successors."""

    words: np.ndarray
    parents: np.ndarray
    counts: np.ndarray
    successors: np.ndarray


class ShardCounts:
    """Counts of the n-grams that are prefixes of a shard's distinct, sorted ``windows``.

    Every shard except the last ends with the next shard's first window, with a count of 0. This ensures that a
    context is present in every shard that may be queried for it, and that an n-gram shared by two shards is
    counted as a successor in only one of them.
    """

    def __init__(self, windows: np.ndarray, counts: np.ndarray):
        self._ends = windows[[0, -1]].tolist() if len(windows) else []
        self.root = _NgramNodes(
            *(np.array([value]) for value in (0, 0, counts.sum(), 0))
        )
        self.levels: list[_NgramNodes] = []
        is_new_prefix = np.zeros(len(windows), bool)
        parent_level = self.root
        parents = np.zeros(len(windows), np.int64)
        for column in windows.T:
            is_new_prefix |= run_start_mask(column)
            is_new_node = is_new_prefix & (column > 0)
            node_counts = np.add.reduceat(counts, np.flatnonzero(is_new_prefix))[
                is_new_node[is_new_prefix]
            ]
            nodes = _NgramNodes(
                column[is_new_node],
                parents[is_new_node],
                node_counts,
                np.zeros_like(node_counts),
            )
            continues_in_next_shard = bool(
                len(column) and column[-1] and not counts[-1]
            )
            np.add.at(
                parent_level.successors,
                nodes.parents[: len(node_counts) - continues_in_next_shard],
                1,
            )
            self.levels.append(nodes)
            parent_level = nodes
            parents = np.cumsum(is_new_node) - 1

    def border_totals(self) -> NgramTotals:
        """Return this shard's partial count and successor count for each n-gram that may span shards."""
        return {
            ngram: (int(nodes.counts[index]), int(nodes.successors[index]))
            for ngram, nodes, index in self._borders()
        }

    def complete(self, totals: NgramTotals) -> None:
        """Replace the partial counts of boundary n-grams with ``border_totals`` summed over all shards."""
        for ngram, nodes, index in self._borders():
            nodes.counts[index], nodes.successors[index] = totals[ngram]

    def _borders(self) -> Iterator[tuple[tuple[int, ...], _NgramNodes, int]]:
        for index, window in zip((0, -1), self._ends):
            yield from (
                (tuple(window[: depth + 1]), nodes, index)
                for depth, nodes in enumerate(self.levels)
                if window[depth]
            )


class _TrieLevel(NamedTuple):
    """One trie level. ``values`` holds exact counts for unigrams and quantised discounted probabilities otherwise."""

    pointers: EliasFano
    words: EliasFano
    values: np.ndarray
    backoffs: np.ndarray

    def children(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index of each word under its context, or -1 if it is not found."""
        targets = self.words.at(self.pointers.at(contexts)) + words
        range_ends = self.pointers.at(contexts + 1)
        positions = np.minimum(self.words.successors(targets), range_ends)
        return np.where(
            (words > 0) & (self.words.at(positions) == targets), positions - 1, -1
        )


class Trie(NamedTuple):
    levels: Sequence[_TrieLevel]

    @classmethod
    def of(cls, counts: ShardCounts, smoothing: Smoothing) -> "Trie":
        levels, discount = [], smoothing.discount
        for parent_level, nodes in zip([counts.root, *counts.levels], counts.levels):
            pointers = EliasFano.of(
                sizes_to_offsets(
                    np.bincount(nodes.parents, minlength=len(parent_level.counts))
                )
            )
            gaps = np.where(
                run_start_mask(nodes.parents),
                nodes.words,
                np.diff(nodes.words, prepend=0),
            )
            values = nodes.counts
            backoffs = np.zeros(0, np.uint8)
            if parent_level is not counts.root:
                values = smoothing.codes(
                    (nodes.counts - discount) / parent_level.counts[nodes.parents]
                )
            if nodes is not counts.levels[-1]:
                backoffs = smoothing.codes(discount * nodes.successors / nodes.counts)
            levels.append(
                _TrieLevel(
                    pointers, EliasFano.of(sizes_to_offsets(gaps)), values, backoffs
                )
            )
        return cls(levels)

    @classmethod
    def open(cls, filesystem: fs.FileSystem, path: str) -> "Trie":
        arrays_by_level = batched(load_arrays(filesystem, path), 10)
        return cls(
            [
                _TrieLevel(EliasFano(*arrays[:4]), EliasFano(*arrays[4:8]), *arrays[8:])
                for arrays in arrays_by_level
            ]
        )

    def save(self, filesystem: fs.FileSystem, path: str) -> None:
        arrays_by_level = (
            (*level.pointers, *level.words, level.values, level.backoffs)
            for level in self.levels
        )
        write_arrays(
            filesystem, path, [array for arrays in arrays_by_level for array in arrays]
        )

    def look_up(self, windows: np.ndarray) -> np.ndarray:
        """Return one row per window: its first word's count, then a backoff and a probability code per later word."""
        results = np.zeros((2 * len(self.levels) - 1, len(windows)), np.int64)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            active_rows = np.arange(
                start, min(start + _WINDOW_BATCH_SIZE, len(windows))
            )
            nodes = np.zeros_like(active_rows)
            for depth, level in enumerate(self.levels):
                words = windows[active_rows, depth]
                is_new_prefix = run_start_mask(nodes) | run_start_mask(words)
                nodes = level.children(nodes[is_new_prefix], words[is_new_prefix])[
                    np.cumsum(is_new_prefix) - 1
                ]
                active_rows = active_rows[nodes >= 0]
                nodes = nodes[nodes >= 0]
                results[2 * depth, active_rows] = level.values[nodes]
                if len(level.backoffs):
                    results[2 * depth + 1, active_rows] = level.backoffs[nodes]
        return results.T
