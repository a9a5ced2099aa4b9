"""Jobs that profile a labelled directory tree and split it into train and test sets."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import MAX_CLASSES, MIN_CLASS_IMAGES, SEED, TRAIN_RATIO
from classgauge.functions.paths import get_extension, is_valid_path
from classgauge.operators import classes, duplicates, splits
from classgauge.plans.common import (
    read_all_images,
    chosen_images,
    class_names,
    read_selected_class_files,
)
from classgauge.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    ensure_min_partitions,
)
from classgauge.sources.inputs import InputSource, read_table, get_tree_root
from classgauge.sources.store import Workspace, delivering
from classgauge.sources.tree import file_contents, read_class_folders, write_file_tree

log = logging.getLogger(__name__)

_IMAGE_COLUMNS = ("file_id", "file_name", "content", "split", "label")
_IMAGES_PER_WRITER = 20_000


def _write_by_split_and_class(
    workspace: Workspace, table_name: str, df: DataFrame, *columns: str
) -> DataFrame:
    """Write a table partitioned by split and label, rebalancing to avoid small files and salting large classes."""
    salt = F.pmod(F.hash("file_id"), F.ceil(F.col("class_size") / _IMAGES_PER_WRITER))
    rebalanced = df.select(*columns, salt.alias("part")).hint(
        "rebalance", "split", "label", "part"
    )
    return workspace.write(table_name, rebalanced.drop("part"), ["split", "label"])


def _discover_folders(source: InputSource, files: DataFrame) -> DataFrame:
    """List top-level folders with their counts. Unlike a table, a filesystem source can contain empty folders."""
    tree_root = get_tree_root(source)
    return classes.discover_classes(
        files, read_class_folders(files.sparkSession, tree_root) if tree_root else None
    )


def prepare_dataset(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Split the selected classes into train and test sets, write both and report their sizes.

    The ``images`` table holds each image's name and content, partitioned by split and label. A listed
    class without a folder is skipped with a warning. The report is computed from the written rows.
    """
    workspace = Workspace(spark, output)
    files = read_selected_class_files(spark, source)
    class_list = read_table(spark, source, "class_names")
    selected_images = classes.filter_to_classes(
        classes.labelled_images(files), class_names(spark, source)
    )
    audit = classes.audit_classes(_discover_folders(source, files), class_list).filter(
        F.col("status") != "unlisted"
    )
    audit, images = run_concurrently(
        spark,
        partial(workspace.write, "class_audit", audit),
        partial(splits.stratified_split, selected_images, ratio, seed),
    )
    missing = audit.filter(F.col("status") == "missing")
    for row in missing.toLocalIterator():
        log.warning("Class %r has no folder and is skipped.", row.label)

    written = _write_by_split_and_class(workspace, "images", images, *_IMAGE_COLUMNS)
    return workspace.write(
        "split_report",
        splits.split_report(written, class_list.join(missing, "label", "left_anti")),
    )


def export_split_folders(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Export the train and test sets as image files under ``train/<class>/`` and ``test/<class>/`` for other tools.

    Both folders are created for every listed class that has a source folder. The ``split_files`` table records
    each image's status (``unreadable``, ``bad_name`` or ``written``), with the size and SHA-256 digest read back
    from the exported file. A rerun moves both existing split folders aside before publishing the new ones.
    """
    workspace = Workspace(spark, output)
    split_names = ["train", "test"]
    files = read_selected_class_files(spark, source)
    class_list = class_names(spark, source)
    selected_images = classes.filter_to_classes(
        classes.labelled_images(files), class_list
    )
    min_id_per_path = selected_images.groupBy("path").agg(
        F.min("file_id").alias("file_id")
    )
    path_duplicates = selected_images.join(
        min_id_per_path, "file_id", "left_anti"
    ).select("file_id", F.lit(True).alias("shadowed"))
    images = splits.stratified_split(selected_images, ratio, seed).join(
        broadcast_if_small(path_duplicates), "file_id", "left"
    )

    has_bad_name = F.col("shadowed") | ~is_valid_path(F.col("path"))
    status = (
        F.when(F.isnull("content"), "unreadable")
        .when(has_bad_name, "bad_name")
        .otherwise("written")
    )
    target_path = F.when(status == "written", F.concat_ws("/", "split", "path"))
    export_df = images.withColumns({"status": status, "path": target_path})
    export_df = export_df.select(
        "file_id", "label", "file_name", "split", "status", "path", "content"
    )
    labels = classes.filter_to_classes(
        _discover_folders(source, files), class_list
    ).filter(is_valid_path(F.col("label")))
    folders = labels.withColumn("split", F.explode(F.lit(split_names))).select(
        F.format_string("%s/%s/", "split", "label").alias("path"),
        F.lit(None).cast("binary").alias("content"),
    )
    with delivering(workspace.root, *split_names) as staging:
        write_file_tree(folders, staging.path)
        written = write_file_tree(ensure_min_partitions(export_df), staging.path)

    content = file_contents(spark, workspace.path, "out_path")
    read_back = written.withColumnRenamed("path", "out_path").withColumn(
        "content", content
    )
    metadata_columns = {
        "size_bytes": F.length("content").cast("bigint"),
        "sha256": F.sha2("content", 256),
    }
    return workspace.write(
        "split_files", read_back.withColumns(metadata_columns).drop("content")
    )


def scan_labelled_tree(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    chosen_only: bool = False,
) -> DataFrame:
    """Write a ``manifest`` of every image in the directory tree, with its size and content hash.

    With ``chosen_only``, folders not in the class list are excluded; for a filesystem source they are never opened.
    """
    images = (
        chosen_images(spark, source) if chosen_only else read_all_images(spark, source)
    )
    manifest = images.select(
        "path",
        "label",
        "file_name",
        get_extension(F.col("path")).alias("extension"),
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    return Workspace(spark, output).write("manifest", manifest)


def skipped_files_report(spark: SparkSession, source: InputSource) -> DataFrame:
    """Count files by outcome: used, or skipped for an invalid location, unsupported extension or unlisted class."""
    return classes.summarize_skipped_files(
        read_table(spark, source, "image_files"), class_names(spark, source)
    )


def label_registry(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Write ``labels``: one row per class folder, with a tag ID in label order, display name and image count."""
    with_ids = classes.with_tag_id(
        _discover_folders(source, read_table(spark, source, "image_files"))
    )
    registry = classes.with_display_name(with_ids, class_names(spark, source))
    return Workspace(spark, output).write(
        "labels", registry.select("label", "tag_id", "display_name", "images")
    )


def class_folder_audit(spark: SparkSession, source: InputSource) -> DataFrame:
    """Reconcile the class list with the directory tree, marking each label as ready, empty, missing or unlisted."""
    folders = _discover_folders(source, read_table(spark, source, "image_files"))
    return classes.audit_classes(folders, read_table(spark, source, "class_names"))


def min_support_classes(
    spark: SparkSession,
    source: InputSource,
    *,
    min_images: int = MIN_CLASS_IMAGES,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Rank classes by image count and select the top ``max_classes`` that have at least ``min_images`` images."""
    return classes.rank_by_support(
        read_all_images(spark, source), min_images, max_classes
    )


def stratified_split(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Write a ``split_manifest`` with an exact, deterministic split of each selected class. No image content is read."""
    workspace = Workspace(spark, output)
    images = splits.stratified_split(chosen_images(spark, source), ratio, seed)
    return _write_by_split_and_class(
        workspace, "split_manifest", images, "file_id", "label", "class_size", "split"
    )


def approx_stable_split(
    spark: SparkSession,
    source: InputSource,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Split images by path hash, so that existing assignments never change as the dataset grows."""
    return splits.stable_split(
        chosen_images(spark, source), "path", ratio, seed
    ).select("file_id", "label", "split")


def deduplicated_split(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Deduplicate by content before splitting to prevent train/test leakage, and write the remaining ``images``."""
    images = chosen_images(spark, source)
    fingerprints = duplicates.compute_fingerprints(images)
    originals = checkpoint(
        duplicates.deduplicate_by_content(fingerprints).select(
            "file_id", "label", "copies"
        )
    )
    deduplicated, cutoffs = run_concurrently(
        spark,
        partial(
            duplicates.without_images,
            images,
            fingerprints.join(originals, "file_id", "left_anti"),
        ),
        partial(splits.class_cuts, originals, ratio, seed),
    )
    _write_by_split_and_class(
        Workspace(spark, output),
        "images",
        splits.apply_split_cutoffs(deduplicated, cutoffs, seed),
        *_IMAGE_COLUMNS,
    )
    return splits.apply_split_cutoffs(originals, cutoffs, seed).select(
        "file_id", "label", "copies", "class_size", "split"
    )


def split_duplicate_audit(
    spark: SparkSession,
    source: InputSource,
    *,
    ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Run the stratified split without deduplication and flag test images whose content is also in the train set."""
    fingerprints = splits.stratified_split(
        duplicates.compute_fingerprints(chosen_images(spark, source)), ratio, seed
    )
    return duplicates.mark_leaks(fingerprints).select(
        "file_id", "label", "split", "other_copies", "train_copies", "leaked"
    )
