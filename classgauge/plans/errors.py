"""Error analysis jobs for saved runs: confusion pairs, error breakdowns and prediction confidence."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import REPORT_TOP_N
from classgauge.functions import paths
from classgauge.operators import confidence, duplicates, errors
from classgauge.operators.classes import with_display_name, with_pair_display_names
from classgauge.operators.lookup import look_up
from classgauge.operators.metrics import confusion_counts
from classgauge.plans.common import read_all_images, class_names, load_confusion_counts
from classgauge.runtime import broadcast_if_small, checkpoint, run_concurrently
from classgauge.sources.inputs import InputSource, read_table
from classgauge.sources.prediction_csv import parse_prediction_csv
from classgauge.sources.store import Workspace


def _read_saved_predictions(spark: SparkSession, source: InputSource) -> DataFrame:
    return read_table(spark, source, "saved_predictions")


def _read_file_paths(spark: SparkSession, source: InputSource) -> DataFrame:
    return read_table(spark, source, "image_files").select("file_id", "path")


def analyze_saved_errors(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    length: int = REPORT_TOP_N
) -> DataFrame:
    """Report each run's error rate, top confusions and error-prone classes from saved prediction CSV files.

    Writes ``rejected_records``, ``wrong_records`` and ``error_report`` (with display names).
    Only the labels are required, so records with invalid numeric fields are still counted.
    """
    workspace = Workspace(spark, output)
    parsed = parse_prediction_csv(spark, source)
    parse_error = F.when(~F.col("labelled"), F.struct("status", "line")).alias(
        "problem"
    )
    records = checkpoint(
        parsed.select(
            "csv_id",
            "record_no",
            "run",
            "image",
            "true_label",
            "predicted_label",
            parse_error,
        )
    )
    valid = records.filter(F.isnull("problem")).drop("problem")
    rejected = records.filter(F.isnotnull("problem")).select(
        "csv_id", "record_no", "run", "problem.*"
    )

    def write_report() -> DataFrame:
        report = errors.error_report(checkpoint(confusion_counts(valid)), length)
        return workspace.write(
            "error_report", with_pair_display_names(report, class_names(spark, source))
        )

    report, _ = run_concurrently(
        spark,
        write_report,
        partial(
            workspace.write_all,
            rejected_records=rejected,
            wrong_records=errors.filter_misclassified(valid),
        ),
    )
    return report.drop("true_name", "predicted_name")


def misclassified_images(spark: SparkSession, source: InputSource) -> DataFrame:
    """List every misclassification with its file path and class display names, for manual review."""
    misclassified = look_up(
        errors.filter_misclassified(_read_saved_predictions(spark, source)),
        _read_file_paths(spark, source),
        "file_id",
    )
    return with_pair_display_names(misclassified, class_names(spark, source)).select(
        "run",
        "file_id",
        "path",
        "true_label",
        "predicted_label",
        "true_name",
        "predicted_name",
        "confidence",
    )


def top_confusions(
    spark: SparkSession, source: InputSource, *, length: int = REPORT_TOP_N
) -> DataFrame:
    """Return the most frequent (true label, predicted label) confusion pairs for each saved run."""
    pairs = errors.get_top_confusions(load_confusion_counts(spark, source), length)
    return with_pair_display_names(pairs, class_names(spark, source)).select(
        "run",
        "rank",
        "true_label",
        "predicted_label",
        "true_name",
        "predicted_name",
        "errors",
    )


def class_error_rates(spark: SparkSession, source: InputSource) -> DataFrame:
    """Rank each saved run's classes by error count, with totals and error rates."""
    ranked = errors.rank_classes_by_errors(load_confusion_counts(spark, source))
    return with_display_name(ranked, class_names(spark, source), "true_label").select(
        "run", "true_label", "display_name", "errors", "total", "error_rate", "rank"
    )


def worst_classes(
    spark: SparkSession, source: InputSource, *, length: int = REPORT_TOP_N
) -> DataFrame:
    """Return each saved run's lowest-F1 classes and the label each is most often misclassified as."""
    lowest_f1 = errors.get_lowest_f1_classes(
        checkpoint(load_confusion_counts(spark, source)), length
    )
    return with_display_name(lowest_f1, class_names(spark, source)).select(
        "run",
        "rank",
        "label",
        "display_name",
        "f1",
        "support",
        "taken_for",
        "taken_for_rows",
    )


def confident_errors(
    spark: SparkSession, source: InputSource, *, length: int = 5
) -> DataFrame:
    """Return the highest-confidence misclassifications per run and class. These images are often mislabelled."""
    top_errors = checkpoint(
        errors.get_most_confident_errors(_read_saved_predictions(spark, source), length)
    )
    matched_paths = _read_file_paths(spark, source).join(
        broadcast_if_small(top_errors.select("file_id")), "file_id", "left_semi"
    )
    return top_errors.join(matched_paths, "file_id", "left").select(
        "run", "true_label", "rank", "file_id", "path", "predicted_label", "confidence"
    )


def accuracy_by_confidence(spark: SparkSession, source: InputSource) -> DataFrame:
    """Report accuracy per 0.1-wide confidence band, plus cumulative coverage and accuracy at or above each band."""
    return confidence.confidence_bands(_read_saved_predictions(spark, source))


def approx_confidence_quantiles(spark: SparkSession, source: InputSource) -> DataFrame:
    """Compute approximate confidence quantiles per run and class, separately for correct and incorrect predictions."""
    return confidence.confidence_quantiles(_read_saved_predictions(spark, source))


def accuracy_by_file_type(spark: SparkSession, source: InputSource) -> DataFrame:
    """Aggregate each run's errors and accuracy by file extension, to detect format-specific problems."""
    path = F.col("path")
    file_type = F.when(
        paths.has_image_extension(path), paths.get_extension(path)
    ).otherwise("other")
    file_types = _read_file_paths(spark, source).select(
        "file_id", file_type.alias("file_type")
    )
    total = F.sum("predictions")
    correct = F.sum("correct")
    return (
        errors.aggregate_results_per_file(_read_saved_predictions(spark, source))
        .join(file_types, "file_id", "left")
        .groupBy("run", F.coalesce("file_type", F.lit("gone")).alias("file_type"))
        .agg(
            total.alias("predictions"),
            F.count("*").alias("files"),
            (total - correct).alias("errors"),
            (correct / total).alias("accuracy"),
        )
    )


def accuracy_without_duplicates(spark: SparkSession, source: InputSource) -> DataFrame:
    """Compare each run's accuracy with and without duplicate images."""
    marked = duplicates.mark_duplicates(
        duplicates.compute_fingerprints(read_all_images(spark, source))
    )
    duplicate_files = marked.filter(F.col("status") == duplicates.DUPLICATE).select(
        "file_id", "status"
    )
    is_kept = F.col("status").isNull()

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        errors.aggregate_results_per_file(_read_saved_predictions(spark, source))
        .join(duplicate_files, "file_id", "left")
        .groupBy("run")
        .agg(
            F.sum("predictions").alias("predictions"),
            (F.sum("correct") / F.sum("predictions")).alias("accuracy"),
            sum_if("predictions", is_kept).alias("kept"),
            F.try_divide(
                sum_if("correct", is_kept), sum_if("predictions", is_kept)
            ).alias("kept_accuracy"),
            F.try_divide(
                sum_if("correct", ~is_kept), sum_if("predictions", ~is_kept)
            ).alias("duplicate_accuracy"),
        )
    )


def confusion_groups(
    spark: SparkSession, source: InputSource, *, min_percent: int = 5
) -> DataFrame:
    """Group each run's classes into connected components of the confusion graph and count the errors within each."""
    return errors.find_confusion_groups(
        checkpoint(load_confusion_counts(spark, source)), min_percent
    )
