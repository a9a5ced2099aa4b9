"""Bootstrap confidence intervals for the change in F1 between two runs.

A class's F1 depends only on its true positive count and its error count (false negatives plus false
positives). Resampling a run's rows is therefore a multinomial draw over those counts, so the
predictions do not need to be read again.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classgauge.defaults import SEED
from classgauge.operators.comparison import filter_by_run

NUM_RESAMPLES = 10_000
_QUANTILES = (0.025, 0.975)


def _class_outcome_counts(report: DataFrame, output_col: str) -> DataFrame:
    """Return a struct per class with its ``f1`` and its ``counts`` of true positives, errors and true negatives."""
    true_positives = F.col("correct")
    errors = F.col("support") + F.col("predicted") - 2 * true_positives
    true_negatives = (
        F.sum("support").over(Window.partitionBy("run")) - true_positives - errors
    )
    return report.select(
        "label",
        F.struct(
            "f1", F.array(true_positives, errors, true_negatives).alias("counts")
        ).alias(output_col),
    )


def _resample_f1(rng: np.random.Generator, counts: list[int]) -> np.ndarray:
    true_positives, errors, _ = rng.multinomial(
        sum(counts), np.divide(counts, sum(counts)), NUM_RESAMPLES
    ).T
    return 2 * true_positives / np.maximum(2 * true_positives + errors, 1)


def bootstrap_f1_intervals(
    report: DataFrame, before_run: str, after_run: str, seed: int = SEED
) -> DataFrame:
    """For each class in both runs, return ``f1_delta``, its 95% interval, and whether that excludes 0 (``clear``)."""

    @F.arrow_udf("array<double>")
    def compute_bounds(
        labels: pa.Array, before_counts: pa.Array, after_counts: pa.Array
    ) -> pa.Array:
        intervals = []
        for label, before, after in zip(
            labels.to_pylist(), before_counts.to_pylist(), after_counts.to_pylist()
        ):
            rng = np.random.default_rng([seed, zlib.crc32(label.encode())])
            deltas = _resample_f1(rng, after) - _resample_f1(rng, before)
            intervals.append(np.quantile(deltas, _QUANTILES, method="inverted_cdf"))
        return pa.array(intervals, pa.list_(pa.float64()))

    joined_df = _class_outcome_counts(filter_by_run(report, before_run), "before").join(
        _class_outcome_counts(filter_by_run(report, after_run), "after"), "label"
    )
    low, high = F.col("bounds")[0], F.col("bounds")[1]
    return joined_df.withColumn(
        "bounds", compute_bounds("label", "before.counts", "after.counts")
    ).select(
        "label",
        (F.col("after.f1") - F.col("before.f1")).alias("f1_delta"),
        low.alias("delta_low"),
        high.alias("delta_high"),
        ((low > 0) | (high < 0)).alias("clear"),
    )
