"""Confidence calibration metrics per run. Rows without a confidence in [0, 1] are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classgauge.functions.answers import is_correct, is_probability

# Limits the rank error of approximate quantiles to 0.1% of the group size.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def confidence_bands(predictions: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute accuracy per confidence band, plus cumulative coverage and accuracy at or above each band."""
    confidence = F.col("confidence")
    band = F.least(F.floor(confidence * num_bands), F.lit(num_bands - 1)).cast("int")
    per_band = (
        predictions.filter(is_probability(confidence))
        .groupBy("run", band.alias("band"))
        .agg(
            F.count("*").alias("predictions"),
            F.avg(confidence).alias("mean_confidence"),
            F.count_if(is_correct()).alias("correct"),
        )
    )
    run_window = Window.partitionBy("run")
    cumulative_window = run_window.orderBy(F.desc("band"))
    cumulative_count = F.sum("predictions").over(cumulative_window)
    return per_band.withColumns(
        {
            "accuracy": F.col("correct") / F.col("predictions"),
            "coverage_from": cumulative_count / F.sum("predictions").over(run_window),
            "accuracy_from": F.sum("correct").over(cumulative_window)
            / cumulative_count,
        }
    ).drop("correct")


def confidence_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of confidence by run, class and prediction correctness."""
    confidence = F.col("confidence")
    approx_quantiles = F.percentile_approx(
        confidence, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        predictions.filter(is_probability(confidence))
        .groupBy("run", "true_label", is_correct().alias("correct"))
        .agg(
            F.count("*").alias("predictions"),
            F.min(confidence).alias("lowest"),
            F.max(confidence).alias("highest"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )
