"""Streaming jobs over incoming images, image features and upload results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import FEATURE_COUNT
from classgauge.models.exported import import_models, predict_with_each
from classgauge.operators.duplicates import (
    DUPLICATE,
    OK,
    REJECTED,
    compute_fingerprints,
    deduplicate_by_content,
    without_images,
)
from classgauge.operators.examples import validate_features, unusable, filter_valid
from classgauge.operators.identity import fingerprint
from classgauge.operators.scoring import scored
from classgauge.operators.uploads import is_accepted
from classgauge.sources.files import escape_glob
from classgauge.sources.inputs import ContentColumn, InputSource, read_table
from classgauge.sources.merging import BucketedTable
from classgauge.sources.store import Workspace
from classgauge.streaming.runner import (
    append_streams,
    first_seen,
    process_new_images,
    run_stateful_batches,
    stream_table,
)


def stream_image_ingest(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Log each incoming image's status in ``ingest_log`` and append images with new content to ``image_store``.

    Each image is hashed once, and its digest is looked up in the bucketed table ``held_digests``. Writes to the
    store are derived from the persisted log, so the two stay consistent if a batch is replayed between the writes.
    """
    workspace = Workspace(spark, output).reserved_for("stream_image_ingest")
    log = workspace.table("ingest_log")
    digest_index = BucketedTable(workspace.root / "held_digests", "sha256")
    is_new = F.col("status") == OK
    content_column = ContentColumn(source)

    def write_batch(images: DataFrame, load_id: str) -> None:
        if not log.has_load(load_id):
            fingerprints = compute_fingerprints(images)
            new_files = digest_index.without_stored(
                deduplicate_by_content(fingerprints)
            ).select("file_id", F.lit(OK).alias("status"))
            status = F.when(F.isnull("sha256"), REJECTED).otherwise(
                F.coalesce("status", F.lit(DUPLICATE))
            )
            log.append(
                fingerprints.join(new_files, "file_id", "left").withColumn(
                    "status", status
                ),
                load_id,
            )
        log_entries = log.read(load_id)
        batch_images = images.select(
            "file_id", "label", "file_name", content_column.column
        )
        new_images = content_column.with_content(
            without_images(batch_images, log_entries.filter(~is_new))
        )
        workspace.table("image_store").append(new_images, load_id)
        digest_index.append(log_entries.filter(is_new).select("sha256"), load_id)

    process_new_images(workspace, source, write_batch)
    return log.read()


def stream_upload_progress(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Maintain ``upload_progress`` per project and class: batches sent, images accepted, duplicates and failures.

    Each result is exploded into facts such as "this batch was sent" or "this file was accepted".
    All counts are over distinct facts, so out-of-order or duplicate delivery does not affect them.
    """
    workspace = Workspace(spark, output).reserved_for("stream_upload_progress")
    results = stream_table(workspace, source, "upload_results")

    def make_fact(name: Column | str, subject: Column) -> Column:
        return F.struct(F.lit(name).alias("fact"), subject.alias("subject"))

    def count_facts(name: str) -> Column:
        return F.count_if(F.col("fact") == name)

    fact_array = F.array(
        make_fact(
            F.when(is_accepted(), F.col("status")).otherwise("failed"),
            F.col("result_id"),
        ),
        make_fact("batch", F.col("batch_id")),
        make_fact("sent", F.col("file_id")),
        make_fact("accepted", F.when(is_accepted(), F.col("file_id"))),
    )
    facts = results.select("project", "label", "uploaded_at", F.inline(fact_array))
    progress = (
        first_seen(
            facts.filter(F.isnotnull("subject")), "project", "label", "fact", "subject"
        )
        .groupBy("project", "label")
        .agg(
            count_facts("batch").alias("batches"),
            count_facts(OK).alias("ok"),
            count_facts(DUPLICATE).alias("duplicates"),
            count_facts("failed").alias("failed"),
            (count_facts("sent") - count_facts("accepted")).alias("open_files"),
            F.max("uploaded_at").alias("last_upload_at"),
        )
    )
    table = workspace.table("upload_progress")
    run_stateful_batches(
        workspace,
        progress,
        lambda batch_df, _load_id: table.replace(batch_df),
        "complete",
    )
    return table.read()


def stream_score_features(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    model: str = "compact-b",
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Score incoming features with an exported model, append to ``predictions`` and update ``live_confusion``.

    Images with invalid features go to ``unusable_features``. The job refuses to resume with a different model,
    or with different weights under the same name, so the counts never mix predictions from two models.
    """
    models = import_models(
        read_table(spark, source, "exported_models").filter(F.col("model") == model),
        width,
    )
    weights_hash = fingerprint(
        [
            [*m.labels, *(array.tobytes() for array in m.layers[0])]
            for m in models.values()
        ]
    )
    settings = {"model": model, "width": width, "weights": weights_hash}
    workspace = Workspace(spark, output).reserved_for(
        "stream_score_features", **settings
    )
    features = validate_features(
        stream_table(workspace, source, "image_features"), width
    )
    predictions = scored(
        predict_with_each(models, filter_valid(features).dropDuplicates(["file_id"]))
    )
    append_streams(
        workspace,
        predictions=predictions,
        unusable_features=unusable(features).dropDuplicates(["file_id"]),
    )

    stored_predictions = spark.readStream.schema(predictions.schema).parquet(
        escape_glob(workspace.table("predictions").path)
    )
    confusion_counts = stored_predictions.groupBy("true_label", "predicted_label").agg(
        F.count("*").alias("images"), F.avg("confidence").alias("mean_confidence")
    )
    confusion_table = workspace.table("live_confusion")
    run_stateful_batches(
        workspace,
        confusion_counts,
        lambda batch_df, _load_id: confusion_table.replace(batch_df),
        "complete",
    )
    return confusion_table.read()
