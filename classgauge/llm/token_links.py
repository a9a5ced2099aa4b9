"""Compute statistics on how two vocabularies correspond, from the output of ``alignment.align_tokens``.

A *link* is the pair of A and B tokens that end a group, encoded as ``a_id << 32 | b_id``. One token's bytes are
always a suffix of the other's, so the number of distinct links is bounded by the vocabularies alone.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.llm.alignment import ALIGNMENT_COLUMNS, AlignmentSummarizer
from classgauge.llm.arrays import (
    get_bytes_and_offsets,
    split_by_size,
    to_list_array,
    sizes_to_offsets,
)
from classgauge.runtime import TooLargeError

MAX_DISTINCT_LINKS = 2**23

_LINK_CHUNK_SIZE = 2**17


def _summarise_alignment(
    spellings: pa.Array, aligned: pa.RecordBatch
) -> pa.RecordBatch:
    a_ids, a_sizes, b_ids, b_sizes = (
        aligned[column].flatten().to_numpy() for column in ALIGNMENT_COLUMNS
    )
    n_a, n_groups, n_b, _ = (
        aligned[column].value_lengths().cast(pa.int64()) for column in ALIGNMENT_COLUMNS
    )
    a_offsets = sizes_to_offsets(a_sizes)
    b_offsets = sizes_to_offsets(b_sizes)
    links = to_list_array(
        n_groups,
        a_ids[a_offsets[1:] - 1].astype(np.int64) << 32 | b_ids[b_offsets[1:] - 1],
    )

    # Interleave the tokens in serialization order, each as the index of its id and delimiter in ``spellings``.
    b_starts = a_offsets[1:] + b_offsets[:-1]
    group_offsets = a_offsets + b_offsets
    tokens = np.empty(group_offsets[-1], np.int32)
    is_side_switch = np.zeros(group_offsets[-1], bool)
    is_side_switch[b_starts] = is_side_switch[group_offsets[1:-1]] = True
    is_b = np.logical_xor.accumulate(is_side_switch)
    tokens[np.flatnonzero(~is_b)], tokens[np.flatnonzero(is_b)] = 3 * a_ids, 3 * b_ids
    tokens[b_starts - 1] += 1
    tokens[group_offsets[1:] - 1] += 2
    serialized, byte_offsets = get_bytes_and_offsets(spellings.take(tokens))
    row_bounds = pairwise(
        byte_offsets[group_offsets[sizes_to_offsets(n_groups)]].tolist()
    )
    digests = [
        hashlib.sha256(serialized[start : end - 1]).hexdigest() if end > start else ""
        for start, end in row_bounds
    ]
    return pa.record_batch(
        {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "links": links,
            "groups_sha256": digests,
        }
    )


def make_link_summariser(vocabulary_size: int) -> AlignmentSummarizer:
    """Build a summariser that returns each text's token and group counts, ``links``, and a digest of its groups.

    Token ids must be less than ``vocabulary_size``. The digest is the SHA-256 of the groups serialized as
    ``a1,a2|b1;a3|b2,b3``, or an empty string if the text has no tokens.
    """
    spellings = pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocabulary_size)
            for delimiter in ",|;"
        ],
        pa.large_binary(),
    )
    schema = "n_a bigint, n_b bigint, n_groups bigint, links array<bigint>, groups_sha256 string"
    return AlignmentSummarizer(partial(_summarise_alignment, spellings), schema)


def count_links(df: DataFrame) -> DataFrame:
    """Count each id pair in ``links``. ``is_best`` flags the highest ``count`` for each B id, including ties."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_struct_array(pc.value_counts(batch["links"].flatten()))
            for batch in batches
        )

    partial_counts = df.select("links").mapInArrow(
        count_batches, "values bigint, counts bigint"
    )
    a_id = F.shiftright("values", 32).alias("a_id")
    b_id = F.col("values").bitwiseAND(2**32 - 1).alias("b_id")
    counts = partial_counts.groupBy(a_id, b_id).agg(F.sum("counts").alias("count"))
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def link_support(counts: DataFrame) -> Column:
    """Return a struct of how many of a row's ``links`` are best (``n_best``) and their total count (``count_sum``).

    ``counts`` is the output of ``count_links``. ``count_sum`` covers all the row's links; missing ones count as 0.
    """
    link = F.shiftleft("a_id", 32).bitwiseOR(F.col("b_id")).alias("link")
    lookup = counts.select(link, "count", F.col("is_best").cast("bigint")).limit(
        MAX_DISTINCT_LINKS + 1
    )
    lookup = lookup.toArrow().combine_chunks()
    if len(lookup) > MAX_DISTINCT_LINKS:
        raise TooLargeError(
            f"The two vocabularies have more than {MAX_DISTINCT_LINKS:,} different links."
        )

    def aggregate_chunk(links: pa.ListArray) -> pa.Array:
        indices = pc.index_in(links.flatten(), lookup["link"])
        offsets = sizes_to_offsets(links.value_lengths())
        metrics = (
            lookup[name].take(indices).fill_null(0).to_numpy()
            for name in ("is_best", "count")
        )
        sums = [np.diff(sizes_to_offsets(values)[offsets]) for values in metrics]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def support(links: pa.Array) -> pa.Array:
        chunk_bounds = split_by_size(
            links.value_lengths().to_numpy(), max(_LINK_CHUNK_SIZE, len(lookup))
        )
        return pa.concat_arrays(
            [aggregate_chunk(links[start:end]) for start, end in chunk_bounds]
        )

    return support("links")
