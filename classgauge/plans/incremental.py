"""Jobs that maintain tables through incremental loads.

A load is a micro-batch from Spark's file source: a table's new files, or a time range of a single-file table.
When rerun with the same ``output``, a job resumes at the first incomplete load and then processes new data.
The ``merge_*`` functions are idempotent per load name, so any scheduler can call them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.functions.times import format_year_month, utc_date
from classgauge.operators import scoring
from classgauge.operators.duplicates import (
    content_digest,
    rejected_images,
    without_images,
)
from classgauge.operators.ordering import latest_rows
from classgauge.runtime import checkpoint, run_concurrently
from classgauge.sources.inputs import InputSource
from classgauge.sources.merging import BucketedTable, merge_partitions
from classgauge.sources.store import Workspace
from classgauge.streaming.runner import (
    MIN_BATCHES,
    process_new_images,
    run_batches,
    run_stateful_batches,
    stream_table,
)

_DAILY_COUNT_KEYS = ["run", "scored_on", "true_label", "predicted_label"]


def _get_latest_records(predictions_df: DataFrame) -> DataFrame:
    return scoring.get_latest_predictions(
        predictions_df, "true_label", "predicted_label", "confidence"
    )


def _prediction_table(workspace: Workspace) -> BucketedTable:
    return BucketedTable(workspace.root / "current_predictions", "model", "file_id")


def current_predictions(workspace: Workspace) -> DataFrame:
    """Return the latest prediction per model and image as of the last completed load, without a shuffle."""
    return _get_latest_records(_prediction_table(workspace).read())


def merge_responses(workspace: Workspace, rows: DataFrame, load: str) -> None:
    """Upsert a load of raw responses into the current predictions, and append new failures to ``failed_responses``."""
    outcomes_df = scoring.parse_responses(rows)
    failures_table = BucketedTable(workspace.root / "failed_responses", "response_id")
    run_concurrently(
        workspace.spark,
        partial(
            _prediction_table(workspace).append,
            _get_latest_records(scoring.scored(outcomes_df)),
            load,
        ),
        partial(
            failures_table.append,
            failures_table.without_stored(
                scoring.failures(outcomes_df).dropDuplicates(failures_table.keys)
            ),
            load,
        ),
    )


def upsert_latest_predictions(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    loads: int = MIN_BATCHES
) -> DataFrame:
    """Upsert the latest prediction per model and image; failed or older responses never overwrite it.

    Use ``current_predictions`` to read the stored predictions.
    """
    workspace = Workspace(spark, output).reserved_for("upsert_latest_predictions")
    responses_stream = stream_table(
        workspace, source, "score_responses", loads, "received_at"
    )
    run_batches(workspace, responses_stream, partial(merge_responses, workspace))
    return current_predictions(workspace)


def incremental_confusion_counts(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    loads: int = MIN_BATCHES
) -> DataFrame:
    """Maintain daily confusion counts so that reports don't have to rescan historical predictions.

    The counts are held in streaming state. Each load rewrites only the affected month partitions of ``daily_confusion``.
    """
    workspace = Workspace(spark, output).reserved_for("incremental_confusion_counts")
    table = workspace.table("daily_confusion")
    predictions_stream = stream_table(
        workspace, source, "saved_predictions", loads, "scored_at"
    )
    dated_stream = predictions_stream.withColumn(
        "scored_on", utc_date(F.col("scored_at"))
    )
    counts_stream = (
        dated_stream.groupBy(*_DAILY_COUNT_KEYS)
        .agg(F.count("*").alias("n"))
        .withColumn("month", format_year_month(F.col("scored_on")))
    )
    # Counts increase monotonically, so the highest count per key is the latest.
    get_latest_counts = partial(latest_rows, keys=_DAILY_COUNT_KEYS, order=["n"])
    run_stateful_batches(
        workspace,
        counts_stream,
        lambda updates_df, _load: merge_partitions(
            table, updates_df, get_latest_counts, "month"
        ),
        "update",
    )
    return table.read().drop("month")


def _merge_index_rows(rows: DataFrame) -> DataFrame:
    aggregated_df = rows.groupBy("sha256", "size_bytes").agg(
        F.min(F.struct("first_seen", "file_id", "label")).alias("first"),
        (F.sum(F.col("duplicates") + 1) - 1).alias("duplicates"),
        F.max("last_seen").alias("last_seen"),
    )
    return aggregated_df.select(
        "sha256",
        "size_bytes",
        "first.file_id",
        "first.label",
        "duplicates",
        "first.first_seen",
        "last_seen",
    )


def _index_table(workspace: Workspace) -> BucketedTable:
    return BucketedTable(workspace.root / "content_index", "sha256")


def content_index(workspace: Workspace) -> DataFrame:
    """Return one row per distinct image with its earliest file, duplicate count, and first and last seen times."""
    return _merge_index_rows(_index_table(workspace).read())


def read_stored_images(workspace: Workspace) -> DataFrame:
    """Return the ``sha256`` and ``content`` of each distinct image."""
    return (
        workspace.read("content_keys")
        .join(workspace.read("contents"), "file_id")
        .select("sha256", "content")
    )


def _build_index_rows(images: DataFrame) -> DataFrame:
    """Build one index row per image in a single pass over the image bytes."""
    return checkpoint(
        images.select(
            content_digest().alias("sha256"),
            F.length("content").cast("bigint").alias("size_bytes"),
            "file_id",
            "label",
            F.lit(0).alias("duplicates"),
            F.col("modified_at").alias("first_seen"),
            F.col("modified_at").alias("last_seen"),
        )
    )


def merge_images(workspace: Workspace, images: DataFrame, load: str) -> None:
    """Merge a load of images into the store, and record the results in ``load_report`` and ``rejected_images``.

    The index is bucketed by digest, so only the incoming digests are shuffled to find new images.
    New images are appended to ``contents``; stored bytes are never rewritten. The index is written last,
    so a restart before that point identifies the same images as new.
    """
    index_table = _index_table(workspace)
    if index_table.has_load(load):
        return
    index_rows_df = _build_index_rows(images)
    deduplicated_df = _merge_index_rows(index_rows_df.filter(F.isnotnull("sha256")))
    new_keys_df = checkpoint(
        index_table.without_stored(deduplicated_df.select("sha256", "file_id"))
    )

    new_image_count = F.lit(new_keys_df.count()).cast("bigint")
    report_df = index_rows_df.agg(
        F.lit(load).alias("load"),
        new_image_count.alias("new_images"),
        (F.count("sha256") - new_image_count).alias("duplicates"),
        F.count_if(F.isnull("sha256")).alias("rejected"),
    )
    contents_df = without_images(
        images.select("file_id", "content"),
        index_rows_df.join(new_keys_df, "file_id", "left_anti"),
    )
    rejected_df = rejected_images(index_rows_df)
    workspace.append_all(
        load,
        contents=contents_df,
        content_keys=new_keys_df,
        rejected_images=rejected_df,
        load_report=report_df,
    )
    index_table.append(deduplicated_df, load)


def incremental_image_store(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    loads: int = MIN_BATCHES
) -> DataFrame:
    """Maintain a training set deduplicated by image content, counting later copies as duplicates.

    Use ``read_stored_images`` to read the image bytes and ``content_index`` to read their metadata.
    """
    workspace = Workspace(spark, output).reserved_for("incremental_image_store")
    process_new_images(workspace, source, partial(merge_images, workspace), loads)
    return content_index(workspace)
