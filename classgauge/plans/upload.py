"""Jobs that ingest training images: tagging, batching, deduplication and resumable uploads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import BATCH_SIZE, UPLOAD_WAVE_SIZE
from classgauge.operators import duplicates, uploads
from classgauge.operators.classes import with_tag_id
from classgauge.plans.common import read_all_images, chosen_images, filter_by_work_list
from classgauge.runtime import broadcast_if_small, checkpoint, run_concurrently
from classgauge.sources.inputs import ContentColumn, InputSource, read_table
from classgauge.sources.store import Table, Workspace
from classgauge.sources.upload_sink import send_batches


def register_tags(workspace: Workspace, images: DataFrame) -> DataFrame:
    """Write the ``tags`` table, assigning an ID to each distinct label in sorted order."""
    return workspace.write("tags", with_tag_id(images.select("label").distinct()))


def _store_new_images(
    store: Table, images: DataFrame, marked: DataFrame, tags: DataFrame
) -> int:
    """Store the images marked as new and return their count. Skips the write if the store already matches."""
    is_new = F.col("status") == duplicates.OK
    checksum_expr = F.bit_xor(F.xxhash64("file_id", "label", "tag_id", "sha256"))
    (total, checksum), new_images = run_concurrently(
        images.sparkSession,
        marked.filter(is_new)
        .join(tags, "label")
        .agg(F.count("*"), checksum_expr)
        .first,
        partial(duplicates.without_images, images, marked.filter(~is_new)),
    )
    signature = f"{total}-images-{checksum}"
    if not store.exists() or store.layout().get("holds") != signature:
        tagged = new_images.join(tags, "label")
        store.replace(
            tagged.select("file_id", "file_name", "content", "label", "tag_id"),
            holds=signature,
        )
    return total


def upload_training_images(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Load the selected images into a deduplicated store and return a per-batch report.

    Writes ``tags``, ``image_store``, ``rejected_images`` and ``batch_report``. A store completed
    by an interrupted run is not rewritten, and a partially written one is never read.
    """
    workspace = Workspace(spark, output)
    images = chosen_images(spark, source)
    fingerprints = duplicates.compute_fingerprints(images)
    marked, tags = run_concurrently(
        spark,
        partial(checkpoint, duplicates.mark_duplicates(fingerprints)),
        lambda: broadcast_if_small(register_tags(workspace, fingerprints)),
    )
    total, report, _ = run_concurrently(
        spark,
        partial(
            _store_new_images, workspace.table("image_store"), images, marked, tags
        ),
        lambda: workspace.write(
            "batch_report", uploads.batch_report(marked, batch_size)
        ),
        partial(
            workspace.write, "rejected_images", duplicates.rejected_images(fingerprints)
        ),
    )
    total_uploaded = F.lit(total).cast("bigint").alias("total_uploaded")
    return report.join(tags, "label").select(
        "label",
        "batch_no",
        "tag_id",
        "images",
        "ok",
        "duplicates",
        "rejected",
        total_uploaded,
    )


def dry_run_uploader(_label: str, files: list[tuple[str, bytes | None]]) -> list[str]:
    """Simulate an upload: send nothing and accept every non-empty file."""
    return [duplicates.OK if content else "ErrorNoContent" for _, content in files]


def upload_with_user_uploader(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    uploader: uploads.Uploader | None = None,
    project: str = "main",
    batch_size: int = BATCH_SIZE,
    wave_size: int = UPLOAD_WAVE_SIZE,
    work_list: str | None = None,
) -> DataFrame:
    """Send the selected images to a training service in batches via ``uploader`` and summarize the responses.

    Each task commits its responses to ``upload_log`` after every wave of about ``wave_size`` images. A rerun with
    the same ``output`` sends and reports only images not logged as accepted, so after an interruption only
    uncommitted batches are resent. ``project`` identifies the upload destination; a log is tied to one project,
    and reusing it for another fails. ``work_list`` is the output directory of ``resume_upload`` and restricts the
    job to the images listed there.

    Without an uploader the job is a dry run: it reports what would be sent and writes simulated responses to
    ``dry_run_log``, so they never cause a real upload to skip an image.
    """
    workspace = Workspace(spark, output).reserved_for(
        "upload_with_user_uploader", project=project
    )
    images = chosen_images(spark, source)
    content_column = ContentColumn(source)
    log = workspace.table("upload_log")
    pending = filter_by_work_list(images, work_list, "upload_work_list")
    if log.exists():
        # Join on the file name, which is stable even if the input table reassigns file IDs.
        pending = pending.join(
            log.read().filter(uploads.is_accepted()),
            ["label", "file_name"],
            "left_anti",
        )
    batches = uploads.assign_batches(pending.select("file_id", "label"), batch_size)
    batches_per_wave = max(wave_size // batch_size, 1)
    partitioned = uploads.partition_for_upload(
        images.select("file_id", "label", "file_name", content_column.column),
        batches,
        batches_per_wave,
    )
    if uploader is None:
        uploader = dry_run_uploader
        log = workspace.table("dry_run_log")
    responses = send_batches(
        content_column.with_content(partitioned), uploader, batches_per_wave, log
    )
    return responses.groupBy("label", "batch_no").agg(
        F.count("*").alias("images"), *uploads.status_counts("failed")
    )


def assign_upload_batches(
    spark: SparkSession, source: InputSource, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split each selected class into numbered batches, for services with a batch size limit."""
    return uploads.assign_batches(
        chosen_images(spark, source).select("file_id", "label"), batch_size
    )


def mark_duplicate_images(spark: SparkSession, source: InputSource) -> DataFrame:
    """Mark each image as new, a duplicate of an earlier image in upload order, or rejected."""
    marked = duplicates.mark_duplicates(
        duplicates.compute_fingerprints(read_all_images(spark, source))
    )
    return marked.select("file_id", "label", "status", "original_id", "copies")


def cross_class_duplicates(spark: SparkSession, source: InputSource) -> DataFrame:
    """Count, per class pair, the images dropped at upload as duplicates of an image in an earlier class."""
    return duplicates.count_cross_class_duplicates(
        duplicates.compute_fingerprints(read_all_images(spark, source))
    )


def approx_distinct_images(spark: SparkSession, source: InputSource) -> DataFrame:
    """Estimate the number of distinct images per class and overall."""
    return duplicates.estimate_distinct(read_all_images(spark, source))


def upload_status_report(spark: SparkSession, source: InputSource) -> DataFrame:
    """Summarize the training service's responses per batch, with a running total of new images."""
    return uploads.upload_history(read_table(spark, source, "upload_results"))


def resume_upload(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    project: str = "main",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Rebatch the images that ``project`` has not yet accepted and write them to ``upload_work_list``."""
    results = read_table(spark, source, "upload_results").filter(
        F.col("project") == project
    )
    pending = uploads.find_pending_uploads(
        chosen_images(spark, source).select("file_id", "label"), results
    )
    batches = uploads.assign_batches(pending, batch_size).drop("slot", "batch_size")
    return Workspace(spark, output).write("upload_work_list", batches)
