"""Compare runs using their class reports and confusion counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.functions.answers import is_misclassified
from classgauge.operators.metrics import class_index


def filter_by_run(df: DataFrame, run: str) -> DataFrame:
    return df.filter(F.col("run") == run)


def compare_reports(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Join a run's class report to a baseline report and compute the F1 and accuracy deltas.

    Returns one row per class in ``after_df``. Metrics missing from the baseline are null rather than an error.
    """
    baseline_f1 = before_df.select("label", F.col("f1").alias("f1_v1"))
    return (
        after_df.withColumnsRenamed(
            {
                metric: f"{metric}_v2"
                for metric in ("precision", "recall", "f1", "accuracy")
            }
        )
        .withColumn("class_no", class_index())
        .join(baseline_f1, "label", "left")
        .withColumn("accuracy_v1", before_df.agg(F.max("accuracy")).scalar())
        .withColumns(
            {
                f"{metric}_delta": F.col(f"{metric}_v2") - F.col(f"{metric}_v1")
                for metric in ("f1", "accuracy")
            }
        )
    )


def classes_without_baseline(comparison: DataFrame) -> DataFrame:
    """Return the classes in a comparison that have no baseline F1."""
    return comparison.filter(F.col("f1_v1").isNull()).select("label", "f1_v2")


def find_largest_f1_gains(report: DataFrame) -> DataFrame:
    """For each ordered run pair, find the shared class with the largest F1 gain and count improved and worsened classes."""
    from_df = report.select(
        F.col("run").alias("from_run"), "label", F.col("f1").alias("f1_from")
    )
    to_df = report.select(
        F.col("run").alias("to_run"), "label", F.col("f1").alias("f1_to")
    )
    delta = F.col("f1_to") - F.col("f1_from")
    largest_gain = F.min_by(
        F.struct("label", "f1_from", "f1_to", delta.alias("f1_delta")),
        F.struct(-delta, "label"),
    )
    return (
        from_df.join(to_df, "label")
        .filter(F.col("from_run") != F.col("to_run"))
        .groupBy("from_run", "to_run")
        .agg(
            largest_gain.alias("best"),
            F.count_if(delta > 0).alias("improved"),
            F.count_if(delta < 0).alias("worsened"),
        )
        .select("from_run", "to_run", "best.*", "improved", "worsened")
    )


def compare_confusions(counts: DataFrame, before_run: str, after_run: str) -> DataFrame:
    """Return each misclassified label pair with its count and rate in both runs and its ``trend``: new, kept or gone."""

    def count_for_run(run: str) -> Column:
        return F.sum(F.when(F.col("run") == run, F.col("n")).otherwise(0))

    def rate_within_class(count_col: str) -> Column:
        return F.try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("true_label"))
        )

    trend = (
        F.when(F.col("errors_v1") == 0, "new")
        .when(F.col("errors_v2") == 0, "gone")
        .otherwise("kept")
    )
    return (
        counts.filter(F.col("run").isin(before_run, after_run))
        .groupBy("true_label", "predicted_label")
        .agg(
            count_for_run(before_run).alias("errors_v1"),
            count_for_run(after_run).alias("errors_v2"),
        )
        .withColumns(
            {
                "rate_v1": rate_within_class("errors_v1"),
                "rate_v2": rate_within_class("errors_v2"),
            }
        )
        .filter(is_misclassified())
        .withColumns(
            {"errors_delta": F.col("errors_v2") - F.col("errors_v1"), "trend": trend}
        )
    )
