"""Read and write helpers shared by several jobs."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import IMAGE_EXTENSIONS
from classgauge.models.classifiers import Classifier
from classgauge.operators.classes import filter_to_classes, labelled_images
from classgauge.operators.examples import FeatureSource, build_feature_items
from classgauge.operators.metrics import confusion_counts
from classgauge.operators.scoring import SCORED, failures, scored
from classgauge.runtime import checkpoint
from classgauge.sources.inputs import (
    InputSource,
    get_selected_folders,
    is_class_list_broadcastable,
    read_features,
    read_table,
    get_tree_root,
)
from classgauge.sources.store import Workspace
from classgauge.sources.tree import read_file_tree


def class_names(spark: SparkSession, source: InputSource) -> DataFrame:
    """Read the lookup table of selected classes and display names, with a broadcast hint if its files are small."""
    classes = read_table(spark, source, "class_names")
    return (
        F.broadcast(classes) if is_class_list_broadcastable(spark, source) else classes
    )


def _files(
    spark: SparkSession, source: InputSource, chosen: bool, *filters: Column
) -> DataFrame:
    """Read ``image_files``. For a directory tree, list only files matching ``filters`` and, if ``chosen``, in selected folders."""
    if not (tree_root := get_tree_root(source)):
        return read_table(spark, source, "image_files")
    folders = get_selected_folders(spark, source) if chosen else None
    return read_file_tree(
        spark,
        tree_root,
        *filters,
        F.lit(True) if folders is None else F.col("folder").isin(folders),
    )


def _read_images(spark: SparkSession, source: InputSource, chosen: bool) -> DataFrame:
    is_image_candidate = (F.col("depth") == 2) & F.col("extension").isin(
        *IMAGE_EXTENSIONS
    )
    return labelled_images(_files(spark, source, chosen, is_image_candidate))


def read_selected_class_files(spark: SparkSession, source: InputSource) -> DataFrame:
    """Read all files in the selected classes' folders, including non-images. May also return files from other folders."""
    return _files(spark, source, chosen=True)


def read_all_images(spark: SparkSession, source: InputSource) -> DataFrame:
    """Read the images from all folders."""
    return _read_images(spark, source, chosen=False)


def chosen_images(spark: SparkSession, source: InputSource) -> DataFrame:
    """Read the images of the selected classes. For a directory tree, other folders are not listed."""
    return filter_to_classes(
        _read_images(spark, source, chosen=True), class_names(spark, source)
    )


def read_versioned_images(spark: SparkSession, source: InputSource) -> DataFrame:
    """Read the selected images with a metadata-only ``version`` that changes whenever their content may have changed."""
    metadata_cols = (
        ()
        if get_tree_root(source)
        else ("_metadata.file_size", "_metadata.file_modification_time")
    )
    images = _read_images(spark, source, chosen=True).withColumn(
        "version", F.struct("modified_at", *metadata_cols)
    )
    return filter_to_classes(images, class_names(spark, source))


def filter_by_work_list(images: DataFrame, folder: str | None, table: str) -> DataFrame:
    """Filter images to those in a work list in another job's output ``folder``. Without a folder, return all images."""
    return (
        images.join(
            Workspace(images.sparkSession, folder).read(table), "file_id", "left_semi"
        )
        if folder
        else images
    )


def get_feature_source(
    spark: SparkSession, source: InputSource, model: Classifier
) -> FeatureSource:
    """Return a source for the type of features that ``model`` was trained on."""
    if model.preparation:
        return FeatureSource.pictures(**model.preparation)
    return replace(read_features(spark, source), width=model.width)


def load_selected_items(
    spark: SparkSession, source: InputSource, width: int
) -> DataFrame:
    """Load the validated feature rows of the selected classes, checkpointed for reuse in later passes."""
    features = filter_to_classes(
        read_table(spark, source, "image_features"), class_names(spark, source)
    )
    return checkpoint(build_feature_items(features, width))


def responses(spark: SparkSession, source: InputSource, *models: str) -> DataFrame:
    """Read the scoring service's raw responses, optionally filtered to ``models``."""
    df = read_table(spark, source, "score_responses")
    return df.filter(F.col("model").isin(*models)) if models else df


def load_confusion_counts(
    spark: SparkSession, source: InputSource, *runs: str
) -> DataFrame:
    """Compute confusion counts from the saved predictions, optionally filtered to ``runs``."""
    predictions = read_table(spark, source, "saved_predictions")
    return confusion_counts(
        predictions.filter(F.col("run").isin(*runs)) if runs else predictions
    )


def read_outcomes(workspace: Workspace) -> DataFrame:
    """Union the ``predictions`` and ``failures`` tables into one DataFrame of outcomes."""
    predictions = workspace.read("predictions").withColumn("status", F.lit(SCORED))
    return predictions.unionByName(workspace.read("failures"), allowMissingColumns=True)


def write_outcomes(workspace: Workspace, outcomes: DataFrame) -> DataFrame:
    """Overwrite the ``predictions`` and ``failures`` tables, and return the outcomes read back from them."""
    workspace.write_all(predictions=scored(outcomes), failures=failures(outcomes))
    return read_outcomes(workspace)
