"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. A word budget is allocated to the sources by weight, capped at a maximum number of epochs per source.
2. The budget is split into blocks, each assigned in turn to the source with the highest quotient
   ``target / (2 * assigned_blocks + 1)``. Assignments never change as the total grows (house monotonicity), so
   splitting that sequence into equal ranges gives every output shard an integer quota per source.
3. Each source's documents are concatenated in a seeded random order, and the shards read consecutive ranges
   of that sequence. This samples without replacement while splitting few documents.

Only one row per source is collected to the driver. Each source is sorted in many slices, so it can be of any size.
"""

import heapq
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.llm.arrays import to_list_array
from classgauge.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, text_or_empty
from classgauge.runtime import (
    MAX_BROADCAST_BYTES,
    checkpoint,
    collect_bounded,
    get_salt_count,
)

MAX_SOURCES = 2_000_000

WeightFunction = Callable[[list[str | None]], Sequence[float]]


def cyclic_weights(*pattern: float) -> WeightFunction:
    """Return a weight function that cycles through ``pattern`` over the sorted sources."""
    return lambda sources: [pattern[i % len(pattern)] for i in range(len(sources))]


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess until no target exceeds its cap."""
    targets, active = np.zeros(len(caps)), weights > 0
    while active.any():
        targets[active] = (
            (budget - targets[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap], active[over_cap] = caps[over_cap], False
    return targets


def apportion_sainte_lague(
    votes: np.ndarray, total_seats: int, limits: np.ndarray
) -> np.ndarray:
    """Apportion ``total_seats`` by highest quotient, respecting per-party ``limits`` and breaking ties by lowest index."""
    if not votes.any():
        return np.zeros(len(votes), np.int64)
    # Rounding the shares of a slightly smaller total gives a lower bound, so those seats can be assigned in bulk.
    guaranteed_seats = np.floor(
        votes * max(total_seats - len(votes), 0) / votes.sum() + 0.5
    )
    seats = np.minimum(guaranteed_seats, limits).astype(np.int64)
    quotients = [
        (-votes[party] / (2 * seats[party] + 1), party)
        for party in np.flatnonzero(votes)
    ]
    heapq.heapify(quotients)
    remaining_seats = total_seats - seats.sum()
    while remaining_seats and quotients:
        _, party = heapq.heappop(quotients)
        if seats[party] < limits[party]:
            seats[party] += 1
            remaining_seats -= 1
            heapq.heappush(quotients, (-votes[party] / (2 * seats[party] + 1), party))
    return seats


def compute_shard_quotas(
    targets: np.ndarray, caps: np.ndarray, block_words: int, shards: int
) -> np.ndarray:
    """Return the number of blocks that each source (row) contributes to each shard (column)."""
    total_blocks = round(targets.sum() / block_words)
    limits = np.ceil(caps / block_words)
    cumulative_quotas = [
        apportion_sainte_lague(targets, total_blocks * shard // shards, limits)
        for shard in range(shards + 1)
    ]
    return np.diff(cumulative_quotas, axis=0).T


def _shard_segments(num_epochs: int) -> Column:
    """Return the non-empty intersections of a document's word range with each shard's range, for every epoch."""
    size, boundaries = F.col("size"), F.col("borders")

    def get_epoch_segments(epoch: Column) -> Column:
        doc_start = epoch * F.col("source_size") + F.col("offset")

        def intersect_shard(shard_start: Column, shard: Column) -> Column:
            start = F.greatest(shard_start, doc_start)
            end = F.least(
                F.coalesce(F.get(boundaries, shard + 1), shard_start), doc_start + size
            )
            fields = {
                "epoch": epoch,
                "shard": shard,
                "first_word": start - doc_start,
                "n_words": end - start,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.filter(
            F.transform(boundaries, intersect_shard),
            lambda segment: segment["n_words"] > 0,
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(num_epochs - 1)), get_epoch_segments)
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.5,
    max_passes: int = 2,
    block_words: int = 32,
    shards: int = 16,
    seed: int = 42,
    max_sources: int = MAX_SOURCES,
) -> DataFrame:
    """Sample ``docs`` (``doc_id``, ``text``, ``source``) into a mix of ``budget_share`` times their total word count.

    ``weights`` receives the sources sorted by code point, with null last as a separate source. Returns one row per
    input row: the original row as ``document``, its ``size`` in words, its source's ``source_size`` and
    ``target``, its sampled segments as ``takes`` (``epoch``, ``shard``, ``first_word``, ``n_words``) and their
    total word count as ``taken``.

    Null and empty texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and
    null ids are treated as ordinary documents. The result depends on ``seed`` but not on row order.
    Empty input produces empty output. Apportionment uses about 1 KB of driver memory per source, so inputs with
    more than ``max_sources`` sources are rejected.
    """
    spark = docs.sparkSession
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed_df = docs.select(
        F.struct("*").alias("document"),
        F.array(F.col("source").cast("string")).alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        sort_hash.alias("draw"),
        F.shiftright(sort_hash, 64 - (4 * get_salt_count(spark)).bit_length()).alias(
            "slice"
        ),
    )
    slice_sizes_df = checkpoint(
        keyed_df.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    )
    source_sizes_df = slice_sizes_df.groupBy(F.col("key")[0]).sum("size")
    source_sizes = dict(collect_bounded(source_sizes_df, "sources", max_sources))

    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    caps = max_passes * np.array([source_sizes[source] for source in sources], np.int64)
    targets = allocate_capped_targets(
        np.array(weights(sources), float),
        caps,
        budget_share * sum(source_sizes.values()),
    )
    shard_ends = block_words * compute_shard_quotas(
        targets, caps, block_words, shards
    ).cumsum(axis=1)
    quotas = pa.table(
        {
            "key": to_list_array(
                np.ones(len(sources), int), pa.array(sources, pa.string())
            ),
            "source_size": pa.array(map(source_sizes.get, sources), pa.int64()),
            "target": targets,
            "borders": to_list_array(
                np.full(len(sources), shards + 1),
                np.pad(shard_ends, [(0, 0), (1, 0)]).ravel(),
            ),
        }
    )
    quotas_df = spark.createDataFrame(quotas)
    quotas_df = (
        F.broadcast(quotas_df) if quotas.nbytes <= MAX_BROADCAST_BYTES else quotas_df
    )

    def count_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    slice_offsets_df = slice_sizes_df.select(
        "key",
        "slice",
        count_preceding_words(Window.partitionBy("key").orderBy("slice")).alias(
            "carried"
        ),
    )
    slice_window = Window.partitionBy("key", "slice").orderBy("draw", "size")
    doc_offsets_df = keyed_df.join(slice_offsets_df, ["key", "slice"]).withColumn(
        "offset", F.col("carried") + count_preceding_words(slice_window)
    )
    mix_df = doc_offsets_df.join(quotas_df, "key")
    mix_df = mix_df.select(
        "document",
        "size",
        "source_size",
        "target",
        _shard_segments(max_passes).alias("takes"),
    )
    return mix_df.withColumn(
        "taken",
        F.aggregate("takes.n_words", F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def _slice_document(first_word: Column, n_words: Column) -> Column:
    """Return the ``document`` struct with its text sliced to ``n_words`` words starting at ``first_word``."""
    text = F.col("document.text")
    words_pattern = rf"(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+"
    sliced_text = F.get(
        F.regexp_extract_all(
            text,
            F.format_string(
                rf"\A{words_pattern}({words_pattern})", first_word, n_words
            ),
        ),
        0,
    )
    return (
        F.col("document")
        .withField("text", F.when(n_words < F.col("size"), sliced_text).otherwise(text))
        .alias("document")
    )


def to_mixed_documents(mix_df: DataFrame) -> DataFrame:
    """Return one copy of each document per epoch in which it is sampled, ignoring shard assignment.

    If a source's last block ends inside a document, that copy is truncated at the block boundary.
    """
    epochs_df = mix_df.withColumn("epoch", F.explode(F.array_distinct("takes.epoch")))
    epoch_segments = F.filter(
        "takes", lambda segment: segment["epoch"] == F.col("epoch")
    )
    word_count = F.aggregate(
        epoch_segments["n_words"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return epochs_df.select(_slice_document(F.lit(0), word_count)).select("document.*")


def to_sharded_documents(mix_df: DataFrame) -> DataFrame:
    """Return one row per sampled segment: ``shard``, ``epoch`` and the ``document`` sliced to that segment.

    Each shard contains exactly its quota of every source, so when written with ``partitionBy("shard")``, any
    subset of shards is a mix at the target weights.
    """
    segments_df = mix_df.select("document", "size", F.inline("takes"))
    return segments_df.select(
        "shard", "epoch", _slice_document(F.col("first_word"), F.col("n_words"))
    )
