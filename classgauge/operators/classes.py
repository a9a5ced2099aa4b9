"""Discover images and classes in a directory tree, and look up class display names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgauge.functions import paths
from classgauge.operators.ordering import with_row_numbers


def labelled_images(files: DataFrame) -> DataFrame:
    """Filter to image files and add ``label`` (the top-level folder) and ``file_name``."""
    path = F.col("path")
    return files.filter(paths.is_image(path)).withColumns(
        {
            "label": F.substring_index(path, "/", 1),
            "file_name": paths.get_file_name(path),
        }
    )


def filter_to_classes(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the rows whose ``label`` is in the class list."""
    return df.join(classes.select("label"), "label", "left_semi")


def with_display_name(
    df: DataFrame,
    classes: DataFrame,
    label_col: str = "label",
    output_col: str = "display_name",
) -> DataFrame:
    """Add the display name for ``label_col``, falling back to the label itself if it is unlisted."""
    display_names = classes.select(
        F.col("label").alias(label_col), F.col("display_name").alias(output_col)
    )
    return df.join(display_names, label_col, "left").select(
        *df.columns, F.coalesce(output_col, label_col).alias(output_col)
    )


def with_pair_display_names(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``true_name`` and ``predicted_name``."""
    named_df = with_display_name(df, classes, "true_label", "true_name")
    return with_display_name(named_df, classes, "predicted_label", "predicted_name")


def discover_classes(
    files: DataFrame, known_folders: DataFrame | None = None
) -> DataFrame:
    """Return each top-level folder as a ``label``, with its counts of ``files`` (at any depth) and ``images``.

    A folder with no files is included only if its label is in ``known_folders``.
    """
    path = F.col("path")
    folders = files.groupBy(paths.get_top_folder(path).alias("label")).agg(
        F.count("*").alias("files"), F.count_if(paths.is_image(path)).alias("images")
    )
    folders = folders.filter(F.col("label").isNotNull())
    return (
        folders
        if known_folders is None
        else folders.join(known_folders.select("label"), "label", "full").fillna(0)
    )


def with_tag_id(labels: DataFrame) -> DataFrame:
    """Assign distinct labels a zero-based ``tag_id`` in code-point order."""
    numbered_df = with_row_numbers(labels, [], ["label"])
    return numbered_df.select(
        *labels.columns, (F.col("position") - 1).cast("int").alias("tag_id")
    )


def audit_classes(folders: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign each discovered folder and listed class a ``status``: ready, empty, missing or unlisted."""
    joined_df = folders.join(
        classes.select("label", F.lit(True).alias("listed")), "label", "full"
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("files").isNull(), "missing")
        .when(F.col("images") == 0, "empty")
        .otherwise("ready")
    )
    return joined_df.select("label", status.alias("status"), "files", "images").fillna(
        0
    )


def rank_by_support(df: DataFrame, min_images: int, max_classes: int) -> DataFrame:
    """Rank labels by image count and flag the top ``max_classes`` that have at least ``min_images``."""
    label_counts = df.groupBy("label").agg(F.count("*").alias("images"))
    is_eligible = F.col("images") >= min_images
    return with_row_numbers(label_counts, [], [F.desc("images"), "label"]).select(
        "label",
        "images",
        F.col("position").cast("int").alias("rank"),
        is_eligible.alias("eligible"),
        (is_eligible & (F.col("position") <= max_classes)).alias("selected"),
    )


def summarize_skipped_files(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Count files and bytes by extension and by the first matching skip reason, if any."""
    path = F.col("path")
    outcome = (
        F.when(~paths.is_in_class_folder(path), "bad_place")
        .when(~paths.has_image_extension(path), "bad_extension")
        .when(F.col("label").isNull(), "unlisted_class")
        .otherwise("used")
    )
    return (
        files.join(
            classes.select("label"),
            paths.get_top_folder(path) == F.col("label"),
            "left",
        )
        .groupBy(outcome.alias("outcome"), paths.get_extension(path).alias("extension"))
        .agg(
            F.count("*").alias("files"),
            F.sum(F.coalesce(F.length("content"), F.lit(0))).alias("total_bytes"),
        )
    )
