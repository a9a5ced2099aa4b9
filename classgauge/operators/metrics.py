"""Precision, recall, F1, accuracy and the confusion matrix.

All of them derive from ``confusion_counts``, the only step that reads predictions. It is
aggregated map-side before the shuffle, so downstream data scales with the number of classes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.functions.answers import is_correct, get_tag_rank
from classgauge.functions.ratios import precision_recall_f1, divide_or_zero

METRICS = ("precision", "recall", "f1")


def class_index() -> Column:
    """Return the zero-based index of ``label`` within its run, in code-point order."""
    return F.row_number().over(Window.partitionBy("run").orderBy("label")) - 1


def confusion_counts(
    predictions_df: DataFrame,
    run_col: str = "run",
    count_condition: Column | None = None,
) -> DataFrame:
    """Count rows as ``n`` per ``run``, ``true_label`` and ``predicted_label``.

    Rows that don't match ``count_condition``, such as failed calls, are excluded from ``n``, but their
    class still appears in downstream reports.
    """
    per_cell = predictions_df.groupBy(
        F.col(run_col).alias("run"), "true_label", "predicted_label"
    )
    return per_cell.agg(
        (
            F.count("*") if count_condition is None else F.count_if(count_condition)
        ).alias("n")
    )


def with_empty_classes(counts_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add a zero-count row for each (``run``, ``label``) in ``classes_df`` that is missing from the counts."""
    zero_counts_df = classes_df.select(
        "run", F.col("label").alias("true_label"), F.lit(0).cast("bigint").alias("n")
    )
    return counts_df.unionByName(
        zero_counts_df.join(counts_df, ["run", "true_label"], "left_anti"),
        allowMissingColumns=True,
    )


def label_counts(counts_df: DataFrame) -> DataFrame:
    """Compute ``support``, ``predicted`` and ``correct`` per label. ``is_class`` flags labels seen as a true label."""
    n, zero = F.col("n"), F.lit(0).cast("bigint")

    def build_entry(
        label_col: str,
        is_class: bool,
        support: Column,
        predicted: Column,
        correct: Column,
    ) -> Column:
        return F.struct(
            F.col(label_col).alias("label"),
            F.lit(is_class).alias("is_class"),
            support.alias("support"),
            predicted.alias("predicted"),
            correct.alias("correct"),
        )

    entries = F.array(
        build_entry(
            "true_label", True, n, zero, F.when(is_correct(), n).otherwise(zero)
        ),
        build_entry("predicted_label", False, zero, n, zero),
    )
    sums = (F.sum(name).alias(name) for name in ("support", "predicted", "correct"))
    return (
        counts_df.select("run", F.inline(entries))
        .groupBy("run", "label")
        .agg(F.max("is_class").alias("is_class"), *sums)
    )


def class_report(counts_df: DataFrame) -> DataFrame:
    """Return one row per run and class with its counts, precision, recall, F1 and the run's ``accuracy``."""
    run_window = Window.partitionBy("run")
    classes_df = label_counts(counts_df).filter("is_class").drop("is_class")
    return classes_df.select(
        "*",
        *precision_recall_f1(F.col("correct"), F.col("predicted"), F.col("support")),
        F.try_divide(
            F.sum("correct").over(run_window), F.sum("support").over(run_window)
        ).alias("accuracy"),
    )


def pooled_metrics(report_df: DataFrame) -> DataFrame:
    """Compute each run's micro-averaged precision, recall and F1."""
    return report_df.groupBy("run").agg(
        *precision_recall_f1(F.sum("correct"), F.sum("predicted"), F.sum("support"))
    )


def report_averages(report_df: DataFrame) -> DataFrame:
    """Compute each run's macro, weighted and micro averages.

    The micro-average row is labelled ``accuracy`` if every prediction is a known class, otherwise ``micro avg``.
    """
    correct = F.sum("correct")
    predicted = F.sum("predicted")
    support = F.sum("support")

    def build_average_row(label: Column, metrics: list[Column]) -> Column:
        aliased_metrics = (metric.alias(name) for name, metric in zip(METRICS, metrics))
        return F.struct(
            label.alias("label"), *aliased_metrics, support.alias("support")
        )

    micro_label = F.when(predicted == support, "accuracy").otherwise("micro avg")
    averages = F.array(
        build_average_row(F.lit("macro avg"), [F.avg(name) for name in METRICS]),
        build_average_row(
            F.lit("weighted avg"),
            [
                divide_or_zero(F.sum(F.col(name) * F.col("support")), support)
                for name in METRICS
            ],
        ),
        build_average_row(
            micro_label, precision_recall_f1(correct, predicted, support)
        ),
    )
    return (
        report_df.groupBy("run")
        .agg(averages.alias("averages"))
        .select("run", F.inline("averages"))
    )


def full_report(report_df: DataFrame) -> DataFrame:
    """Union the class rows and the averages, distinguished by ``row_kind``."""

    def select_report_columns(row_kind: str, df: DataFrame) -> DataFrame:
        return df.select(
            "run", F.lit(row_kind).alias("row_kind"), "label", *METRICS, "support"
        )

    return select_report_columns("class", report_df).unionByName(
        select_report_columns("average", report_averages(report_df))
    )


def accuracy_report(counts_df: DataFrame) -> DataFrame:
    """Compute each run's accuracy and error rate, and count predictions that are null or not a known class."""
    label = F.col("label")

    def count_predicted_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("predicted")).otherwise(0))

    total = F.sum("support")
    correct = F.sum("correct")
    per_run = label_counts(counts_df).groupBy("run")
    return per_run.agg(
        total.alias("predictions"),
        correct.alias("correct"),
        (total - correct).alias("errors"),
        F.try_divide(correct, total).alias("accuracy"),
        F.try_divide(total - correct, total).alias("error_rate"),
        count_predicted_if(label.isNull()).alias("unanswered"),
        count_predicted_if(label.isNotNull() & ~F.col("is_class")).alias("outside"),
    )


def matrix_rows(counts_df: DataFrame) -> DataFrame:
    """Return one row per run and class, with ``cells`` mapping predicted class to count. Non-class predictions are dropped."""
    classes_df = counts_df.select(
        "run",
        F.col("true_label").alias("predicted_label"),
        F.lit(True).alias("is_class"),
    )
    cell = F.when(F.col("is_class"), F.struct("predicted_label", "n"))
    per_class = counts_df.join(
        classes_df.distinct(), ["run", "predicted_label"], "left"
    ).groupBy("run", "true_label")
    return per_class.agg(F.map_from_entries(F.collect_list(cell)).alias("cells"))


def to_dense_matrix(sparse_df: DataFrame) -> DataFrame:
    """Explode ``matrix_rows`` into one row per cell of each run's confusion matrix, including zeros."""
    classes_df = sparse_df.groupBy("run").agg(
        F.sort_array(F.collect_list("true_label")).alias("classes")
    )
    return (
        sparse_df.join(classes_df, "run")
        .withColumn(
            "row_no", F.array_position("classes", F.col("true_label")).cast("int") - 1
        )
        .select(
            "run",
            "true_label",
            "row_no",
            "cells",
            F.posexplode("classes").alias("column_no", "predicted_label"),
        )
        .withColumn(
            "n", F.coalesce(F.try_element_at("cells", "predicted_label"), F.lit(0))
        )
        .select("run", "true_label", "predicted_label", "row_no", "column_no", "n")
    )


def top_k_report(
    predictions_df: DataFrame, k_values: tuple[int, ...] = (1, 3, 5)
) -> DataFrame:
    """Compute top-k accuracy per model and class: the fraction of distinct responses with the true label in the top k tags."""
    rank = F.col("rank")
    return (
        predictions_df.withColumn(
            "rank", get_tag_rank(F.col("probs"), F.col("true_label"))
        )
        .select("response_id", "model", "true_label", "rank")
        .distinct()
        .groupBy("model", "true_label")
        .agg(
            F.count("*").alias("support"),
            *(
                (F.count_if(rank <= k) / F.count("*")).alias(f"top{k}")
                for k in k_values
            ),
            F.count_if(rank.isNull()).alias("absent"),
        )
    )
