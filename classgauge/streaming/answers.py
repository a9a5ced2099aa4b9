"""Streaming jobs over scoring service responses and saved predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.defaults import FIRST_MODEL, SECOND_MODEL
from classgauge.functions.answers import is_correct
from classgauge.functions.times import (
    HOUR_MICROS,
    format_year_month,
    period_start_micros,
    utc_date,
    utc_hour,
)
from classgauge.operators import metrics, scoring
from classgauge.operators.ordering import latest_rows
from classgauge.plans.common import read_outcomes
from classgauge.sources.inputs import InputSource
from classgauge.sources.merging import merge_partitions
from classgauge.sources.store import Workspace
from classgauge.streaming.runner import (
    append_streams,
    run_stateful_batches,
    stream_table,
)


def stream_predictions(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming responses and append each to ``predictions`` or ``failures``."""
    workspace = Workspace(spark, output).reserved_for("stream_predictions")
    outcomes = scoring.parse_responses(
        stream_table(workspace, source, "score_responses")
    )
    append_streams(
        workspace,
        predictions=scoring.scored(outcomes).dropDuplicates(["response_id"]),
        failures=scoring.failures(outcomes).dropDuplicates(["response_id"]),
    )
    return read_outcomes(workspace).select(
        "response_id",
        "model",
        "file_id",
        "true_label",
        "status",
        "predicted_label",
        "confidence",
    )


def stream_class_report(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Update each run's ``class_report`` as predictions arrive. The streaming state holds the confusion counts."""
    workspace = Workspace(spark, output).reserved_for("stream_class_report")
    predictions = stream_table(workspace, source, "saved_predictions")

    def write_batch(counts: DataFrame, _load_id: str) -> None:
        workspace.table("class_report").replace(metrics.class_report(counts))

    run_stateful_batches(
        workspace, metrics.confusion_counts(predictions), write_batch, "complete"
    )
    return workspace.read("class_report").drop("accuracy")


def stream_hourly_accuracy(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Upsert accuracy and failure counts per model and call hour into ``hourly_accuracy``, including late responses."""
    workspace = Workspace(spark, output).reserved_for("stream_hourly_accuracy")
    calls = scoring.parse_responses(
        stream_table(workspace, source, "score_responses")
    ).select(
        "response_id",
        "model",
        utc_hour(F.col("created_at")).alias("hour_start"),
        scoring.is_scored().alias("scored"),
        is_correct().alias("correct"),
        (
            F.unix_micros("received_at") - F.unix_micros("created_at") > HOUR_MICROS
        ).alias("late"),
    )
    hourly_metrics = (
        calls.dropDuplicates(["response_id"])
        .groupBy("model", "hour_start")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~F.col("scored")).alias("failed"),
            F.count_if("correct").alias("correct"),
            F.try_divide(F.count_if("correct"), F.count_if("scored")).alias("accuracy"),
            F.count_if("late").alias("late"),
        )
        .withColumn("month", format_year_month(utc_date(F.col("hour_start"))))
    )
    # An hour's call count only increases, so the row with the highest count is the latest.
    keep_latest = partial(latest_rows, keys=["model", "hour_start"], order=["calls"])

    def upsert_batch(updates: DataFrame, _load_id: str) -> None:
        merge_partitions(
            workspace.table("hourly_accuracy"), updates, keep_latest, "month"
        )

    run_stateful_batches(workspace, hourly_metrics, upsert_batch, "update")
    return workspace.read("hourly_accuracy").drop("month")


def stream_model_disagreement(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    *,
    first: str = FIRST_MODEL,
    second: str = SECOND_MODEL,
    splits: int = 2,
) -> DataFrame:
    """Append to ``disagreements`` each pair of differing predictions the two models made for an image within an hour.

    The stream-stream join is keyed on the image and a two-hour time bucket, so a repeatedly scored image is
    compared only with predictions close in time. To handle skew from a burst of calls on one image, each side is
    also salted into ``splits`` buckets, with a separate join key for each pair of salts. This spreads a hot key
    over up to ``splits ** 2`` tasks, but multiplies the join state by ``splits``.

    The job refuses to resume if the models or ``splits`` have changed.
    """
    if splits < 1:
        raise ValueError(
            f"The answers must be dealt into at least one part, not {splits}."
        )
    settings = {"first": first, "second": second, "splits": splits}
    workspace = Workspace(spark, output).reserved_for(
        "stream_model_disagreement", **settings
    )
    responses = stream_table(workspace, source, "score_responses")

    def build_salted_side(
        model: str, suffix: str, other_suffix: str, *extra_columns: str
    ) -> DataFrame:
        predictions = scoring.scored(
            scoring.parse_responses(responses.filter(F.col("model") == model))
        )
        renamed = predictions.select(
            F.col("response_id").alias(f"response_{suffix}"),
            F.col("predicted_label").alias(f"predicted_{suffix}"),
            F.col("created_at").alias(f"at_{suffix}"),
            "file_id",
            *extra_columns,
        )
        salt = F.pmod(F.hash(f"response_{suffix}"), F.lit(splits)).alias(
            f"part_{suffix}"
        )
        other_salts = F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias(
            f"part_{other_suffix}"
        )
        return renamed.dropDuplicates([f"response_{suffix}"]).select(
            "*", salt, other_salts
        )

    hour = F.expr("INTERVAL 1 HOUR")
    earliest = F.col("at_v1") - hour
    latest = F.col("at_v1") + hour
    periods = F.array(
        period_start_micros(earliest, 2 * HOUR_MICROS),
        period_start_micros(latest, 2 * HOUR_MICROS),
    )
    v1 = build_salted_side(first, "v1", "v2").withColumn("period", F.explode(periods))
    v2 = build_salted_side(second, "v2", "v1", "true_label").withColumn(
        "period", period_start_micros(F.col("at_v2"), 2 * HOUR_MICROS)
    )
    pred_v1 = F.col("predicted_v1")
    pred_v2 = F.col("predicted_v2")
    true_label = F.col("true_label")
    winner = (
        F.when(pred_v1 == true_label, "v1")
        .when(pred_v2 == true_label, "v2")
        .otherwise("neither")
    )
    disagreements = (
        v1.join(v2, ["file_id", "period", "part_v1", "part_v2"])
        .filter(F.col("at_v2").between(earliest, latest) & (pred_v1 != pred_v2))
        .select(
            "response_v1",
            "response_v2",
            "file_id",
            true_label,
            pred_v1,
            pred_v2,
            winner.alias("winner"),
        )
    )
    append_streams(workspace, disagreements=disagreements)
    return workspace.read("disagreements")
