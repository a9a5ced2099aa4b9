"""Split images into upload batches and track which ones the training service accepted."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.defaults import BATCH_SIZE
from classgauge.operators.duplicates import DUPLICATE, OK
from classgauge.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    slice_by_range,
)
from classgauge.runtime import broadcast_if_small

# Every task needs the boundaries of the upload groups (shipments). Above this limit, each group holds several waves.
MAX_SHIPMENTS = 100_000

# Takes a label and a batch of (file name, bytes), and returns one status per file.
Uploader = Callable[[str, list[tuple[str, bytes | None]]], Sequence[str]]


def is_accepted() -> Column:
    """Return whether ``status`` shows that the service accepted the image, either as new or as a duplicate."""
    return F.coalesce(F.col("status").isin(OK, DUPLICATE), F.lit(False))


def status_counts(other_alias: str) -> list[Column]:
    """Return aggregates that count ``ok``, ``duplicates``, and all remaining statuses as ``other_alias``."""
    return [
        F.count_if(F.col("status") == OK).alias("ok"),
        F.count_if(F.col("status") == DUPLICATE).alias("duplicates"),
        F.count_if(~is_accepted()).alias(other_alias),
    ]


def assign_batches(images: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_no``, ``slot`` and ``batch_size``, batching each label's images in ascending ``file_id`` order."""
    if size < 1:
        raise ValueError(f"A batch must hold at least one image, not {size}.")
    row_index = F.col("position") - 1
    batch_start = row_index - row_index % size
    return with_row_numbers(images, ["label"], ["file_id"]).select(
        *images.columns,
        ((batch_start / size).cast("bigint") + 1).alias("batch_no"),
        (row_index % size + 1).cast("int").alias("slot"),
        F.least(F.col("group_size") - batch_start, F.lit(size))
        .cast("int")
        .alias("batch_size"),
    )


def batch_report(marked: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Count the new, duplicate and rejected images in each batch."""
    batched_df = assign_batches(marked.select("label", "file_id", "status"), size)
    return batched_df.groupBy("label", "batch_no").agg(
        F.count("*").alias("images"), *status_counts("rejected")
    )


def _with_upload_group(
    images: DataFrame, id_ranges: DataFrame, max_index: int
) -> DataFrame:
    """Add each image's ``shipment`` by binary search over its label's sorted id ranges, dropping unmatched images."""
    file_id = F.col("file_id")
    group_index = F.col("shipment")
    assigned_df = images.join(id_ranges, "label").withColumn("shipment", F.lit(0))
    for power in reversed(range(max_index.bit_length())):
        probe_index = group_index + 2**power
        assigned_df = assigned_df.withColumn(
            "shipment",
            F.when(F.get("firsts", probe_index) <= file_id, probe_index).otherwise(
                group_index
            ),
        )
    in_range = file_id.between(
        F.get("firsts", group_index), F.get("lasts", group_index)
    )
    # Filter with explode, because Spark would inline the entire search expression into a filter predicate.
    return assigned_df.select(
        *images.columns,
        F.explode(F.when(in_range, F.array(group_index))).alias("shipment"),
    )


def partition_for_upload(
    images: DataFrame, work: DataFrame, batches_per_wave: int
) -> DataFrame:
    """Return the images in the stored ``work`` list with their ``batch_no``, sorted and with each wave in one partition.

    This takes one scan and one shuffle of the images. An upload group (the ``shipment`` column) is a range of a
    label's ids that covers whole waves, so a large class is spread across many tasks. Images are assigned to groups
    without a shuffle, and are matched to their ``work`` rows only after both are partitioned by group.
    """
    num_waves = work.filter(F.col("slot") == 1).count() // batches_per_wave
    waves_per_group = 1 + num_waves // MAX_SHIPMENTS
    group_index = F.floor(
        (F.col("batch_no") - 1) / (batches_per_wave * waves_per_group)
    ).cast("int")
    planned_df = work.select(
        "label", "file_id", "batch_no", group_index.alias("shipment")
    )
    id_ranges = planned_df.groupBy("label", "shipment").agg(
        F.min("file_id").alias("firsts"), F.max("file_id").alias("lasts")
    )
    id_ranges = id_ranges.groupBy("label").agg(
        *(
            F.sort_array(F.collect_list(bound)).alias(bound)
            for bound in ("firsts", "lasts")
        )
    )

    num_full_groups = num_waves // waves_per_group
    assigned_df = _with_upload_group(
        images, broadcast_if_small(id_ranges), num_full_groups
    )
    num_partitions = max(
        num_full_groups, images.sparkSession.sparkContext.defaultParallelism
    )
    combined_df = assigned_df.unionByName(
        planned_df, allowMissingColumns=True
    ).repartition(num_partitions, "label", "shipment")
    order = ["label", "shipment", "file_id"]
    with_planned_batch = combined_df.withColumn(
        "planned", F.max("batch_no").over(Window.partitionBy(*order))
    )
    matched_df = with_planned_batch.filter(
        F.isnull("batch_no") & F.isnotnull("planned")
    ).sortWithinPartitions(*order)
    return matched_df.select(*images.columns, F.col("planned").alias("batch_no"))


def upload_history(results: DataFrame) -> DataFrame:
    """Summarize upload results per batch, numbered within each label, with the project's running total of uploads."""
    group_cols = ["project", "label"]
    order = ["first_at", "batch_id"]
    batches = (
        results.select("result_id", *group_cols, "batch_id", "status", "uploaded_at")
        .distinct()
        .groupBy(*group_cols, "batch_id")
        .agg(F.min("uploaded_at").alias("first_at"), *status_counts("failed"))
    )
    sliced_df = slice_by_range(batches, order)
    cumulative_ok = F.sum("ok").over(Window.partitionBy("project").orderBy("label"))
    label_offsets = (
        sliced_df.groupBy(*group_cols)
        .agg(F.sum("ok").alias("ok"))
        .select(*group_cols, (cumulative_ok - F.col("ok")).alias("start"))
    )
    return (
        with_running_totals(
            sliced_df,
            group_cols,
            order,
            {"batch_no": F.lit(1), "in_label": F.col("ok")},
        )
        .join(broadcast_if_small(label_offsets), group_cols)
        .withColumn("uploaded_so_far", F.col("start") + F.col("in_label"))
        .select(
            *group_cols,
            "batch_id",
            "batch_no",
            "ok",
            "duplicates",
            "failed",
            "uploaded_so_far",
        )
    )


def find_pending_uploads(images: DataFrame, results: DataFrame) -> DataFrame:
    """Return the images that have no accepted upload, with their ``attempts`` and ``last_status``."""
    per_image = (
        results.select("result_id", "file_id", "status", "uploaded_at")
        .distinct()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(is_accepted()).alias("done"),
            F.max_by("status", F.struct("uploaded_at", "result_id")).alias(
                "last_status"
            ),
        )
    )
    status_df = images.join(per_image, "file_id", "left").fillna(
        {"attempts": 0, "done": False}
    )
    return status_df.filter(~F.col("done")).drop("done")
