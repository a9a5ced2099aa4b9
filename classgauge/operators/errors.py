"""Error analysis by confusion pair, class and image, mostly derived from confusion counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classgauge.defaults import REPORT_TOP_N
from classgauge.functions.answers import is_misclassified, is_correct, is_probability
from classgauge.operators.components import find_component_roots
from classgauge.operators.metrics import accuracy_report, class_report
from classgauge.operators.ordering import top_n_per_group


def filter_misclassified(predictions_df: DataFrame) -> DataFrame:
    """Return the rows whose prediction doesn't match the true label, including rows with no prediction."""
    return predictions_df.filter(~is_correct())


def get_top_confusions(counts_df: DataFrame, length: int = REPORT_TOP_N) -> DataFrame:
    """Return each run's most frequently confused (true, predicted) label pairs, with ``rank`` and ``errors``."""
    pairs_df = counts_df.filter(is_misclassified()).withColumnRenamed("n", "errors")
    return top_n_per_group(
        pairs_df, ["run"], [F.desc("errors"), "true_label", "predicted_label"], length
    )


def rank_classes_by_errors(counts_df: DataFrame) -> DataFrame:
    """Rank each run's classes by error count, with totals and error rates. Classes without errors are omitted."""
    rank_window = Window.partitionBy("run").orderBy(F.desc("errors"), "true_label")
    return (
        counts_df.groupBy("run", "true_label")
        .agg(
            F.sum(F.when(~is_correct(), F.col("n"))).alias("errors"),
            F.sum("n").alias("total"),
        )
        .filter(F.col("errors") > 0)
        .withColumns(
            {
                "error_rate": F.col("errors") / F.col("total"),
                "rank": F.row_number().over(rank_window),
            }
        )
    )


def error_report(counts_df: DataFrame, length: int = REPORT_TOP_N) -> DataFrame:
    """Build each run's error report in three sections: ``overall``, the top ``pair`` rows and ``class`` rows."""
    classes_df = rank_classes_by_errors(counts_df)
    class_sizes_df = classes_df.select("run", "true_label", "total")
    overall_df = accuracy_report(counts_df).selectExpr(
        "run", "1 AS rank", "errors", "predictions AS total"
    )
    pairs_df = get_top_confusions(counts_df, length).join(
        class_sizes_df, ["run", "true_label"]
    )
    sections_df = (
        pairs_df.withColumn("section", F.lit("pair"))
        .unionByName(
            classes_df.withColumn("section", F.lit("class")), allowMissingColumns=True
        )
        .unionByName(
            overall_df.withColumn("section", F.lit("overall")), allowMissingColumns=True
        )
    )
    error_rate = F.try_divide("errors", "total").alias("error_rate")
    return sections_df.select(
        "run",
        "section",
        "rank",
        "true_label",
        "predicted_label",
        "errors",
        "total",
        error_rate,
    )


def get_lowest_f1_classes(
    counts_df: DataFrame, length: int = REPORT_TOP_N
) -> DataFrame:
    """Return each run's lowest-F1 classes, with their most frequent incorrect prediction in ``taken_for``."""
    top_confusion_df = (
        counts_df.filter(is_misclassified())
        .groupBy("run", F.col("true_label").alias("label"))
        .agg(
            F.min_by("predicted_label", F.struct(-F.col("n"), "predicted_label")).alias(
                "taken_for"
            ),
            F.max("n").alias("taken_for_rows"),
        )
    )
    lowest_f1_df = top_n_per_group(
        class_report(counts_df), ["run"], ["f1", "label"], length
    )
    return lowest_f1_df.join(top_confusion_df, ["run", "label"], "left").fillna(
        {"taken_for_rows": 0}
    )


def get_most_confident_errors(predictions_df: DataFrame, length: int) -> DataFrame:
    """Return the distinct images misclassified with the highest confidence, per run and class."""
    per_image_df = (
        predictions_df.filter(is_misclassified() & is_probability(F.col("confidence")))
        .groupBy("run", "true_label", "file_id")
        .agg(
            F.min_by(
                "predicted_label", F.struct(-F.col("confidence"), "predicted_label")
            ).alias("predicted_label"),
            F.max("confidence").alias("confidence"),
        )
    )
    return top_n_per_group(
        per_image_df, ["run", "true_label"], [F.desc("confidence"), "file_id"], length
    )


def aggregate_results_per_file(predictions_df: DataFrame) -> DataFrame:
    """Count total and ``correct`` predictions per run and image, giving unique keys for joining with the files."""
    return predictions_df.groupBy("run", "file_id").agg(
        F.count("*").alias("predictions"), F.count_if(is_correct()).alias("correct")
    )


def find_confusion_groups(counts_df: DataFrame, min_percent: int) -> DataFrame:
    """Group each run's classes into connected components, linked by confusions of at least ``min_percent`` of a class."""
    classes_df = counts_df.groupBy("run", F.col("true_label").alias("label")).agg(
        F.sum("n").alias("support")
    )

    def select_label_as(df: DataFrame, join_key: str, *columns: str) -> DataFrame:
        return df.select("run", F.col("label").alias(join_key), *columns)

    confusions_df = counts_df.filter(is_misclassified())
    edges_df = (
        confusions_df.join(
            select_label_as(classes_df, "true_label", "support"), ["run", "true_label"]
        )
        .filter(100 * F.col("n") >= min_percent * F.col("support"))
        .join(
            select_label_as(classes_df, "predicted_label"),
            ["run", "predicted_label"],
            "left_semi",
        )
        .select(
            "run",
            F.col("true_label").alias("label"),
            F.col("predicted_label").alias("other"),
        )
    )
    members_df = classes_df.join(
        find_component_roots(edges_df), ["run", "label"], "left"
    ).select("run", "label", F.coalesce("root", "label").alias("group_label"))
    intra_group_errors_df = (
        confusions_df.join(
            select_label_as(members_df, "true_label", "group_label"),
            ["run", "true_label"],
        )
        .join(
            select_label_as(members_df, "predicted_label", "group_label"),
            ["run", "predicted_label", "group_label"],
        )
        .groupBy("run", "group_label")
        .agg(F.sum("n").alias("inner_errors"))
    )
    group_size = (
        F.count("*").over(Window.partitionBy("run", "group_label")).alias("group_size")
    )
    return members_df.join(
        intra_group_errors_df, ["run", "group_label"], "left"
    ).select(
        "run",
        "label",
        "group_label",
        group_size,
        F.coalesce("inner_errors", F.lit(0)).alias("inner_errors"),
    )
