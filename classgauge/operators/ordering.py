"""Exact ranks and running totals within groups of any size.

A window partitioned by class sorts each class in a single task. To avoid that skew, the
ordered rows are first split into contiguous ranges called *slices*. Running sums are computed
per slice and then offset by the total of the group's preceding slices, so even a very large
class is spread across tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.operators.packing import Batches, CompressedCheckpoint
from classgauge.runtime import broadcast_if_small, checkpoint

SLICE_COLUMN = "slice_no"
_SLICE_BITS = 17
_BATCHES_PER_MERGE = 16
_ROWS_PER_SORT = 2**19

Order = Sequence[Column | str]


def slice_by_range(rows: DataFrame, order: Order) -> DataFrame:
    """Add a slice number that is non-decreasing along ``order``, with at most ``2 ** _SLICE_BITS`` rows per slice.

    Spark samples the range bounds, so two evaluations could partition differently; the checkpoint
    fixes the boundaries for all downstream reads and retries. Pre-sorting on ``order`` alone is cheap
    and speeds up the later sort by group by more than it costs.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_df.withColumn(
            SLICE_COLUMN, F.shiftright(F.monotonically_increasing_id(), _SLICE_BITS)
        )
    )


def with_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running sum, and its group total as ``<name>_total``.

    ``sliced_df`` must have non-null group keys and a ``SLICE_COLUMN`` that is non-decreasing along ``order``.
    """
    keys = [*group_cols, SLICE_COLUMN]
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_slice = sliced_df.groupBy(*keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = per_slice.select(
        *keys,
        F.struct(
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in measures
            )
        ).alias("carried"),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(f"carried.{name}") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        sliced_df.join(offsets, keys).withColumns(totals).drop("carried", SLICE_COLUMN)
    )


def _flag_equal_to_next(
    batch: pa.StructArray, next_batch: pa.StructArray | None
) -> pa.Array:
    """Return 1 for each row that equals the next row, else 0."""
    next_rows = pa.concat_arrays(
        [batch[1:], pa.nulls(1, batch.type) if next_batch is None else next_batch[:1]]
    )
    return (
        reduce(pc.and_, map(pc.equal, batch.flatten(), next_rows.flatten()))
        .fill_null(False)
        .cast(pa.int64())
    )


def _preaggregate_ties(rows: DataFrame, keys: Sequence[str]) -> CompressedCheckpoint:
    """Partially sum rows with equal ``keys``, a few Arrow batches at a time.

    This keeps a hot key from overloading one task. A ``groupBy`` would too, but it holds all of a task's keys in memory.
    """
    sum_renames = {f"{name}_sum": name for name in rows.columns if name not in keys}
    columns = rows.columns

    def aggregate_batches(batches: Batches) -> Batches:
        for chunk in batched(batches, _BATCHES_PER_MERGE):
            groups = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            aggregated = groups.aggregate(
                [(name, "sum") for name in sum_renames.values()]
            )
            yield from aggregated.rename_columns(sum_renames).select(
                columns
            ).to_batches()

    return CompressedCheckpoint(rows, aggregate_batches, rows.schema)


def _ties_with_previous(values: pa.Array) -> np.ndarray:
    """Return whether each value after the first equals its predecessor. Two nulls or two NaNs count as equal."""
    previous, current = values[:-1], values[1:]
    both_nan = pc.and_(pc.not_equal(previous, previous), pc.not_equal(current, current))
    both_null = pc.and_(previous.is_null(), current.is_null())
    return pc.coalesce(
        pc.or_(pc.equal(previous, current), both_nan), both_null
    ).to_numpy(zero_copy_only=False)


def _aggregate_sorted_ties(batches: Batches, keys: Sequence[str]) -> Batches:
    """Sum consecutive rows with equal ``keys``. A batch's last run is buffered, as it may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        ties = np.logical_and.reduce([_ties_with_previous(rows[name]) for name in keys])
        run_starts = np.flatnonzero(np.append(True, ~ties))
        columns = [
            (
                values.take(run_starts)
                if name in keys
                else np.add.reduceat(values.to_numpy(), run_starts)
            )
            for name, values in zip(rows.schema.names, rows.columns)
        ]
        aggregated = pa.record_batch(columns, schema=rows.schema)
        pending = [aggregated[-1:]]
        if len(aggregated) > 1:
            yield aggregated[:-1]
    yield from pending


def _with_partition_running_sums(
    rows: DataFrame,
    measures: Mapping[str, Column],
    mark_repeats: bool,
    tie_keys: Sequence[str],
) -> DataFrame:
    """Add per-partition ``position`` and running sums, then checkpoint. Measures must be non-null integers."""
    measure_cols = list(measures)
    output_cols = [*measures, "repeats", "repeated"] if mark_repeats else list(measures)

    def add_running_sums(batches: Batches) -> Batches:
        totals, row_count = [0] * len(output_cols), 0
        for batch, next_batch in pairwise(
            chain(
                _aggregate_sorted_ties(batches, tie_keys) if tie_keys else batches,
                [None],
            )
        ):
            measure_batch, passthrough = batch.select(measure_cols), batch.drop_columns(
                measure_cols
            )
            next_measures = (
                None
                if next_batch is None
                else next_batch.select(measure_cols).to_struct_array()
            )
            flags = (
                [_flag_equal_to_next(measure_batch.to_struct_array(), next_measures)]
                if mark_repeats
                else []
            )
            sums = [
                pc.cumulative_sum(values, start)
                for values, start in zip([*measure_batch.columns, *flags], totals)
            ]
            positions = pa.array(np.arange(len(batch)) + row_count + 1)
            totals, row_count = [
                values[-1].as_py() for values in sums
            ], row_count + len(batch)
            yield pa.record_batch(
                [*passthrough.columns, *sums, *flags, positions],
                [*passthrough.schema.names, *output_cols, "position"],
            )

    output_schema = rows.withColumns(
        dict.fromkeys([*output_cols, "position"], F.lit(None).cast("bigint"))
    ).schema
    measures_df = rows.withColumns(
        {name: measure.cast("bigint") for name, measure in measures.items()}
    )
    return CompressedCheckpoint(measures_df, add_running_sums, output_schema).rows


def _range_partition_and_sort(
    rows: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    sorted_df = rows.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    return sorted_df.withColumn(SLICE_COLUMN, F.spark_partition_id())


def _preaggregate_and_sort(
    rows: DataFrame, group_cols: Sequence[str], order: Order, tie_keys: Sequence[str]
) -> DataFrame:
    """Like ``_range_partition_and_sort``, but partially sum the counts of tied rows first and bound the slice size."""
    aggregated = _preaggregate_ties(rows, tie_keys)
    num_slices = aggregated.count() // _ROWS_PER_SORT
    partition_args = (
        [num_slices]
        if num_slices > rows.sparkSession.sparkContext.defaultParallelism
        else []
    )
    # A slice holds few groups, so a cheap pre-sort on the order alone avoids most group name comparisons in the full sort.
    presorted_df = aggregated.rows.repartitionByRange(
        *partition_args, *group_cols, *order
    ).sortWithinPartitions(*order)
    return presorted_df.withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    ).sortWithinPartitions(*group_cols, *order)


class RangeSums:
    """Compute row numbers and running sums per group with a single shuffle of the rows.

    Rows are range-partitioned by group and order, so each slice is one partition and holds few groups. Running sums
    are computed per partition, then adjusted by one row of ``offsets`` per group and slice. Group keys must not be null.

    With ``mark_repeats``, a row is flagged as ``repeated`` if the next row in its partition has the same measures,
    and ``repeats`` is the running sum of those flags.

    With ``tie_keys`` (the names of the group and order columns), tied rows are aggregated into one. All other columns
    must be non-null counts, and are summed. The number of slices then scales with the row count, bounding task memory.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order: Order,
        mark_repeats: bool = False,
        tie_keys: Sequence[str] = (),
        **measures: Column,
    ):
        self._group = list(group_cols)
        self._amounts = {"position": F.lit(1), **measures}
        if mark_repeats:
            self._amounts["repeats"] = F.col("repeated")
        sorted_df = (
            _preaggregate_and_sort(rows, group_cols, order, tie_keys)
            if tie_keys
            else _range_partition_and_sort(rows, group_cols, order)
        )
        # Spark samples the range bounds; the checkpoint fixes them for all downstream reads and retries.
        if measures or tie_keys:
            self._rows = _with_partition_running_sums(
                sorted_df,
                measures,
                mark_repeats,
                [*tie_keys, SLICE_COLUMN] if tie_keys else [],
            )
        else:
            self._rows = checkpoint(
                sorted_df.withColumn("position", F.monotonically_increasing_id())
            )

    def offsets(
        self, extra_aggs: Mapping[str, Column] | None = None, **extra_measures: Column
    ) -> DataFrame:
        """Return the offsets per group and slice, with each measure's group total as ``<name>_total``.

        ``opens`` flags a group's first slice. ``extra_aggs`` are additional aggregates over the group's rows in each slice.
        """
        measures, extra_aggs = self._amounts | extra_measures, extra_aggs or {}
        slice_window = Window.partitionBy(*self._group).orderBy(SLICE_COLUMN)
        per_slice = self._rows.groupBy(*self._group, SLICE_COLUMN).agg(
            *(
                F.sum(measure).alias(f"{name}_total")
                for name, measure in measures.items()
            ),
            *(
                F.max_by(name, "position").alias(f"{name}_end")
                for name in self._amounts
            ),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        shifts = {
            name: F.sum(f"{name}_total").over(slice_window) - F.col(f"{name}_end")
            for name in self._amounts
        }
        return per_slice.select(
            *self._group,
            SLICE_COLUMN,
            *extra_aggs,
            (F.row_number().over(slice_window) == 1).alias("opens"),
            *(shift.alias(f"{name}_shift") for name, shift in shifts.items()),
            *(
                F.sum(f"{name}_total")
                .over(Window.partitionBy(*self._group))
                .alias(f"{name}_total")
                for name in measures
            ),
        )

    def corrected(self, offsets: DataFrame) -> DataFrame:
        """Return the rows with per-group 1-based ``position`` and running sums, plus the other columns of ``offsets``."""
        shift_cols = {name: f"{name}_shift" for name in self._amounts}
        rows = self._rows.join(offsets, [*self._group, SLICE_COLUMN])
        rows = rows.withColumns(
            {
                name: F.col(name) + F.col(shift_col)
                for name, shift_col in shift_cols.items()
            }
        )
        return rows.drop(SLICE_COLUMN, "opens", *shift_cols.values())


def with_row_numbers(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    slices: Column | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``. ``order`` must have no ties.

    Callers that know the distribution of the sort key can pass ``slices`` to skip range sampling and checkpointing.
    """
    if not group_cols:
        # Use a constant key to avoid Spark's misleading global window warning; only slice totals go to a single task.
        return with_row_numbers(
            rows.withColumn("whole", F.lit(0)), ["whole"], order, slices
        ).drop("whole")
    if slices is None:
        range_sums = RangeSums(rows, group_cols, order)
        numbered_df = range_sums.corrected(broadcast_if_small(range_sums.offsets()))
    else:
        numbered_df = with_running_totals(
            rows.withColumn(SLICE_COLUMN, slices),
            group_cols,
            order,
            {"position": F.lit(1)},
        )
    return numbered_df.withColumnRenamed("position_total", "group_size")


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group with their ``rank``. The limit is also applied before the shuffle."""
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked_df.filter(F.col("rank") <= count)


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key, using partial aggregation before the shuffle."""
    values = F.struct(*(name for name in rows.columns if name not in keys))
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")
