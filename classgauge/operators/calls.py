"""Reports on scoring calls: failures, coverage and pending images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classgauge.operators.scoring import is_scored
from classgauge.runtime import checkpoint


def failure_report(outcomes: DataFrame) -> DataFrame:
    """Count each model's failed calls by error type, and the affected images that another call scored successfully."""
    error_type = F.nullif(F.trim(F.substring_index("error", ":", 1)), F.lit(""))
    reason = F.when(F.col("error").isNull(), "empty_answer").otherwise(
        F.coalesce(error_type, F.lit("unknown"))
    )
    per_file = checkpoint(
        outcomes.select(
            "response_id",
            "model",
            "file_id",
            "created_at",
            F.when(~is_scored(), reason).alias("reason"),
        )
        .distinct()
        .groupBy("model", "file_id", "reason")
        .agg(
            F.count("*").alias("calls"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    recovered = per_file.filter(F.col("reason").isNull()).select(
        "model", "file_id", F.lit(True).alias("recovered")
    )
    per_reason = (
        per_file.filter(F.col("reason").isNotNull())
        .join(recovered, ["model", "file_id"], "left")
        .groupBy("model", "reason")
        .agg(
            F.sum("calls").alias("failures"),
            F.count("*").alias("files"),
            F.count("recovered").alias("recovered_files"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    per_model = per_file.groupBy("model").agg(F.sum("calls").alias("calls"))
    failure_rate = (F.col("failures") / F.col("calls")).alias("share")
    return per_reason.join(per_model, "model").select(
        "model",
        "reason",
        "failures",
        failure_rate,
        "files",
        "recovered_files",
        "first_at",
        "last_at",
    )


def coverage_report(
    images: DataFrame, classes: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """For every model and listed class, count the images that were scored, failed or never sent."""
    per_file = outcomes.groupBy("model", "file_id").agg(
        F.bool_or(is_scored()).alias("done")
    )
    status_counts = (
        per_file.join(images.select("file_id", "label"), "file_id")
        .groupBy("model", "label")
        .agg(
            F.count_if("done").alias("scored"),
            F.count_if(~F.col("done")).alias("failed"),
        )
    )
    model_class_pairs = (
        classes.select("label")
        .join(
            images.groupBy("label").agg(F.count("*").alias("listed")), "label", "left"
        )
        .withColumn("models", outcomes.agg(F.collect_set("model")).scalar())
        .select(F.explode("models").alias("model"), "label", "listed")
    )
    joined_df = model_class_pairs.join(
        status_counts, ["model", "label"], "left"
    ).fillna(0)
    return joined_df.withColumns(
        {
            "not_called": F.col("listed") - F.col("scored") - F.col("failed"),
            "coverage": F.try_divide("scored", "listed"),
        }
    )


def find_pending_calls(images: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return unscored images with their number of ``attempts`` and the timestamp and error of their latest call."""
    per_image = outcomes.groupBy("file_id").agg(
        F.count("*").alias("attempts"),
        F.bool_or(is_scored()).alias("done"),
        F.max("created_at").alias("last_call_at"),
        F.max_by("error", F.struct("created_at", "response_id")).alias("last_error"),
    )
    joined_df = images.join(per_image, "file_id", "left").fillna(
        {"attempts": 0, "done": False}
    )
    return joined_df.filter(~F.col("done")).drop("done")
