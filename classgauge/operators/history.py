"""Comparison of a run's saved summaries across consecutive evaluations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.functions.vectors import is_finite
from classgauge.operators.ordering import with_row_numbers
from classgauge.runtime import checkpoint


def _f1_decreases(current_col: str, previous_col: str) -> Column:
    """Return (``loss``, ``label``) for labels in both maps. The minimum is the largest gain, with ties to the lowest label."""

    def compute_decrease(
        label: Column, current_f1: Column, previous_f1: Column
    ) -> Column:
        return F.struct((previous_f1 - current_f1).alias("loss"), label.alias("label"))

    return F.filter(
        F.map_values(F.map_zip_with(current_col, previous_col, compute_decrease)),
        lambda change: change["loss"].isNotNull(),
    )


def _count_changes(changes: Column) -> Column:
    return F.array_size(changes).cast("bigint")


def compare_consecutive_summaries(summaries_df: DataFrame) -> DataFrame:
    """Compare each summary with the previous one in its run.

    Uses a self-join on row numbers so that a run with a long history isn't sorted in a single task.
    """
    f1_scores = F.transform_values(
        F.map_filter("per_class", lambda _, row: is_finite(row["f1"])),
        lambda _, row: row["f1"],
    )
    projected_df = checkpoint(
        summaries_df.select(
            "summary_id", "run", "written_at", "accuracy", f1_scores.alias("f1s")
        )
    )
    numbered_df = with_row_numbers(projected_df, ["run"], ["written_at", "summary_id"])
    previous_df = numbered_df.select(
        "run",
        (F.col("position") + 1).alias("position"),
        F.struct("summary_id", "accuracy", "f1s").alias("previous"),
    )
    return (
        numbered_df.join(previous_df, ["run", "position"], "left")
        .withColumn("shared", _f1_decreases("f1s", "previous.f1s"))
        .select(
            "summary_id",
            "run",
            "accuracy",
            F.col("previous.summary_id").alias("previous_id"),
            (F.col("accuracy") - F.col("previous.accuracy")).alias("accuracy_delta"),
            _count_changes(F.col("shared")).alias("shared_classes"),
            _count_changes(F.filter("shared", lambda change: change["loss"] < 0)).alias(
                "improved"
            ),
            _count_changes(F.filter("shared", lambda change: change["loss"] > 0)).alias(
                "worsened"
            ),
            F.array_min("shared")["label"].alias("best_label"),
        )
    )
