"""Convert raw scorer responses to *outcomes*, the input schema for every evaluation.

An outcome has a ``true_label``, a ``status`` and an ``error``. If it is scored, it also has
``probs`` (a map of tag to probability), ``predicted_label``, ``confidence`` and ``true_prob``.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from classgauge.functions import answers
from classgauge.operators.ordering import latest_rows
from classgauge.runtime import format_error

SCORED = "scored"
FAILED = "failed"
EMPTY = "empty"

Scorer = Callable[[bytes | None], Mapping[str, float] | Iterable[tuple[str, float]]]


def is_scored() -> Column:
    return F.col("status") == SCORED


def scored(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that have a prediction."""
    return outcomes.where(is_scored()).drop("status", "error")


def failures(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that have no prediction, with their ``status`` and ``error``."""
    return outcomes.where(~is_scored()).drop(
        "probs", "predicted_label", "confidence", "true_prob"
    )


def with_prediction(df: DataFrame) -> DataFrame:
    """Derive ``predicted_label``, ``confidence`` and ``true_prob`` from ``probs``; all are null if ``probs`` is null."""
    probs = F.col("probs")
    return df.withColumns(
        {
            "predicted_label": answers.top_tag(probs),
            "confidence": answers.top_probability(probs),
            "true_prob": F.when(
                probs.isNotNull(),
                answers.get_tag_probability(probs, F.col("true_label")),
            ),
        }
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each row's ``error`` and ``predictions`` array into an outcome. Supports streaming DataFrames.

    The status is ``failed`` if there is any error, and ``empty`` if there is no usable prediction entry.
    """
    status = (
        F.when(F.col("error").isNotNull(), FAILED)
        .when(F.exists("predictions", answers.is_usable_entry), SCORED)
        .otherwise(EMPTY)
    )
    probs = F.when(is_scored(), answers.to_probability_map(F.col("predictions")))
    return with_prediction(
        responses.withColumn("status", status)
        .withColumn("probs", probs)
        .drop("predictions")
    )


def parse_distinct_responses(responses: DataFrame) -> DataFrame:
    """Parse responses and deduplicate them to one outcome per ``response_id``.

    Unused columns are pruned before the shuffle, and since ``status`` is part of the deduplication key,
    downstream filters on it are pushed below the shuffle too.
    """
    return parse_responses(responses).dropDuplicates(["response_id", "status"])


def get_latest_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return each model's latest prediction per image, by ``created_at`` and then ``response_id``."""
    keys = ["model", "file_id"]
    order = ["created_at", "response_id"]
    return latest_rows(
        predictions.select(*keys, "response_id", "created_at", *columns), keys, order
    )


def count_outcomes_per_class(outcomes: DataFrame) -> DataFrame:
    """Count processed, scored and failed outcomes per model and class."""
    return outcomes.groupBy("model", "true_label").agg(
        F.count("*").alias("processed"),
        F.count_if(is_scored()).alias("scored"),
        F.count_if(~is_scored()).alias("failed"),
    )


def call_scorer(
    images: DataFrame,
    scorer: Scorer,
    calls_per_second: float | None = None,
    failure_pause: float = 0.0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Call ``scorer`` on each image's ``content`` and return the outcomes.

    An exception fails only that image and is not retried; its task then sleeps for ``failure_pause`` seconds.
    ``calls_per_second`` is a job-wide rate limit divided among a fixed number of tasks. To use it with a stream,
    pass the partition count of its micro-batches as ``num_partitions``. Materialize the result before reading it
    more than once, or the scorer is called again.
    """
    call_interval = 0.0
    if calls_per_second is not None:
        if calls_per_second <= 0:
            raise ValueError(f"The call rate must be positive, not {calls_per_second}.")
        num_cores = images.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            1,
            min(
                num_partitions or images.rdd.getNumPartitions(),
                num_cores,
                int(calls_per_second),
            ),
        )
        images, call_interval = images.coalesce(num_tasks), num_tasks / calls_per_second
    predictions_type = DataType.fromDDL(answers.PREDICTIONS_TYPE)
    arrow_type = to_arrow_type(predictions_type)

    def score_image(content: bytes | None) -> tuple[str | None, list | None]:
        try:
            response = scorer(content)
            entries = response.items() if isinstance(response, Mapping) else response
            non_null_entries = (
                (tag, value)
                for tag, value in entries
                if tag is not None and value is not None
            )
            # Encode here so that a tag that is not valid UTF-8 fails only this image, not the whole task.
            return None, [
                (str(tag).encode(), float(value)) for tag, value in non_null_entries
            ]
        except Exception as error:
            return format_error(error), None

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_call_at = time.monotonic()
        for batch in batches:
            results = []
            for content in batch["content"]:
                if call_interval:
                    time.sleep(max(0.0, next_call_at - time.monotonic()))
                    next_call_at = time.monotonic() + call_interval
                results.append(score_image(content.as_py()))
                if failure_pause and results[-1][0] is not None:
                    time.sleep(failure_pause)
            yield (
                batch.drop_columns("content")
                .append_column(
                    "error", pa.array([error for error, _ in results], pa.string())
                )
                .append_column(
                    "predictions",
                    pa.array([entries for _, entries in results], arrow_type),
                )
            )

    response_fields = [
        StructField("error", StringType()),
        StructField("predictions", predictions_type),
    ]
    return parse_responses(
        images.mapInArrow(
            score_batches,
            StructType([*images.drop("content").schema, *response_fields]),
        )
    )
