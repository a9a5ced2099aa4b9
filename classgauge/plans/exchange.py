"""Import and export jobs for wide-format prediction CSV and summary JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.functions.paths import get_file_name
from classgauge.operators.metrics import METRICS, class_report
from classgauge.operators.scoring import parse_distinct_responses
from classgauge.plans.common import responses, load_confusion_counts
from classgauge.runtime import checkpoint
from classgauge.sources import prediction_csv, summaries
from classgauge.sources.inputs import InputSource, read_table
from classgauge.sources.store import Workspace


def read_prediction_csv(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Load prediction CSV files with arbitrary class columns into the typed ``records`` table.

    Invalid records are written to ``rejected_records`` with their raw line. The result has one
    row per record; the value columns are null unless ``status`` is ``ok``.
    """
    workspace = Workspace(spark, output)
    metadata_cols = ["csv_id", "record_no", "run", "status"]
    value_cols = [*prediction_csv.LEADING_COLUMNS, "classes", "true_prob", "prob_sum"]
    is_ok = F.col("status") == "ok"
    parsed_df = prediction_csv.parse_prediction_csv(spark, source)
    records_df = checkpoint(parsed_df.withColumn("line", F.when(~is_ok, F.col("line"))))
    workspace.write_all(
        records=records_df.filter(is_ok).select(
            *metadata_cols, *value_cols, "probabilities"
        ),
        rejected_records=records_df.filter(~is_ok).select(*metadata_cols, "line"),
    )
    stored_df = workspace.read("records").unionByName(
        workspace.read("rejected_records"), allowMissingColumns=True
    )
    return stored_df.select(*metadata_cols, *value_cols)


def export_prediction_csv(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Write each model's predictions to ``prediction_csv`` with one column per class, and read them back.

    The responses are scanned once. Both sides of the file name join are plain shuffles, so adaptive
    query execution can split partitions skewed by a frequently scored image.
    """
    file_names_df = read_table(spark, source, "image_files").select(
        "file_id", get_file_name(F.col("path")).alias("image")
    )
    joined_df = parse_distinct_responses(responses(spark, source)).join(
        file_names_df, "file_id", "left"
    )
    outcomes_df = joined_df.withColumn(
        "image", F.coalesce("image", F.col("file_id").cast("string"))
    )
    table = Workspace(spark, output).table("prediction_csv")
    return prediction_csv.read_exported_csv(
        table, prediction_csv.write_prediction_csv(table, outcomes_df)
    )


def read_eval_summaries(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Load summaries in either format as one row per summary and class; write invalid ones to ``invalid_summaries``."""
    parsed_df = checkpoint(
        summaries.parse_summaries(read_table(spark, source, "eval_summaries"))
    )
    Workspace(spark, output).write(
        "invalid_summaries", parsed_df.filter(F.isnotnull("reason"))
    )
    return summaries.summary_classes(summaries.valid_summaries(parsed_df)).select(
        "summary_id",
        "run",
        "label",
        *METRICS,
        "auc",
        "support",
        "accuracy",
        "macro_auc"
    )


def write_eval_summaries(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Write a short-format summary file for each saved run to ``summaries``, and read them back."""
    table = Workspace(spark, output).table("summaries")
    summaries.write_summaries(table, class_report(load_confusion_counts(spark, source)))
    return summaries.read_summaries(table.root).select(
        "run", "label", *METRICS, "accuracy"
    )
