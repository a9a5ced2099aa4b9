"""Approximate ROC curves and AUC from quantile sketches, for test sets too large to sort.

Each class's positives and negatives are summarized separately by a fixed number of evenly
spaced quantiles. The error is a rank error, so it is independent of the probability distribution:
a rate estimated from a sketch is off by at most ``1 / (2 * NUM_QUANTILES) + 1 / SKETCH_ACCURACY``,
which is below 0.001, and an AUC by at most twice that. Only sketches are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.operators.curves import (
    CURVE_KEYS,
    class_totals,
    one_vs_rest,
    pos_neg_count_aggs,
)

# A power of two, so that dividing by it is exact.
NUM_QUANTILES = 1024
SKETCH_ACCURACY = 2000


def approx_curve_points(outcomes: DataFrame) -> DataFrame:
    """Approximate ``curve_points`` with at most ``2 * NUM_QUANTILES + 1`` points per class and fractional counts."""
    midpoints = F.expr(
        f"array({', '.join(f'{(rank + 0.5) / NUM_QUANTILES}d' for rank in range(NUM_QUANTILES))})"
    )
    sketches = (
        one_vs_rest(outcomes)
        .groupBy(*CURVE_KEYS, "positive")
        .agg(
            *pos_neg_count_aggs(),
            F.percentile_approx("probability", midpoints, SKETCH_ACCURACY).alias(
                "thresholds"
            ),
        )
    )
    per_class = class_totals(
        sketches,
        F.sum("new_fp").alias("sketched_fp"),
        F.collect_list(F.struct("thresholds", "new_tp", "new_fp")).alias("sides"),
    )
    # Weights are integer counts scaled by NUM_QUANTILES, so that their sums are exact.
    missing_tag_sketch = F.struct(
        F.array(F.lit(0.0)).alias("thresholds"),
        F.lit(0).cast("bigint").alias("new_tp"),
        ((F.col("negatives") - F.col("sketched_fp")) * NUM_QUANTILES).alias("new_fp"),
    )
    class_cols = [*CURVE_KEYS, "listed", "positives", "negatives"]
    per_threshold = (
        per_class.select(
            *class_cols, F.inline(F.array_append("sides", missing_tag_sketch))
        )
        .repartition(*CURVE_KEYS)
        .withColumn("threshold", F.explode("thresholds"))
        .groupBy(*class_cols, "threshold")
        .agg(F.sum("new_tp").alias("new_tp"), F.sum("new_fp").alias("new_fp"))
    )

    def running_sum(name: str) -> Column:
        return F.sum(name).over(
            Window.partitionBy(*CURVE_KEYS).orderBy(F.desc("threshold"))
        )

    weights = {
        "tp": running_sum("new_tp"),
        "fp": running_sum("new_fp"),
        "new_tp": F.col("new_tp"),
        "new_fp": F.col("new_fp"),
    }
    return per_threshold.withColumns(
        {name: weight / NUM_QUANTILES for name, weight in weights.items()}
    )


def tpr_by_percent(points: DataFrame) -> DataFrame:
    """Return each curve's maximum true-positive rate at or below each integer false-positive percentage."""
    fpr_bucket = F.ceil(100 * F.col("fp") / F.col("negatives")).cast("int")
    per_curve = (
        points.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
        .groupBy(*CURVE_KEYS, fpr_bucket.alias("percent"))
        .agg(F.max(F.col("tp") / F.col("positives")).alias("tpr"))
        .groupBy(*CURVE_KEYS)
        .agg(F.collect_list(F.struct("percent", "tpr")).alias("reached"))
    )
    max_tpr = F.array_max(
        F.filter("reached", lambda point: point["percent"] <= F.col("fpr_pct"))["tpr"]
    )
    grid = per_curve.withColumn("fpr_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
    return grid.select(
        *CURVE_KEYS, "fpr_pct", F.coalesce(max_tpr, F.lit(0.0)).alias("tpr")
    )
