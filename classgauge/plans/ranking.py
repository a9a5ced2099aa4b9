"""One-vs-rest ranking metrics: ROC curves, AUC, average precision and decision thresholds."""

from pyspark.sql import DataFrame, SparkSession

from classgauge.defaults import FIRST_MODEL
from classgauge.operators import curves, sketches
from classgauge.operators.charts import roc_lines
from classgauge.operators.scoring import parse_distinct_responses
from classgauge.plans.common import class_names, responses
from classgauge.sources.inputs import InputSource


def _load_curve_points(spark: SparkSession, source: InputSource) -> DataFrame:
    return curves.curve_points(parse_distinct_responses(responses(spark, source)))


def _load_approx_curve_points(spark: SparkSession, source: InputSource) -> DataFrame:
    return sketches.approx_curve_points(
        parse_distinct_responses(responses(spark, source))
    )


def roc_curves(spark: SparkSession, source: InputSource) -> DataFrame:
    """Return all ROC curve points for each model and class."""
    points_df = curves.with_rates(_load_curve_points(spark, source))
    return points_df.select(
        "model", "label", "point_no", "threshold", "tp", "fp", "tpr", "fpr"
    )


def roc_chart_lines(
    spark: SparkSession, source: InputSource, *, model: str = FIRST_MODEL
) -> DataFrame:
    """Return one model's ROC chart lines without redundant points, with their AUCs and the diagonal baseline."""
    roc = curves.Curves(
        parse_distinct_responses(responses(spark, source, model)), corners=True
    )
    return roc_lines(roc.points(), roc.areas(), class_names(spark, source))


def class_auc(spark: SparkSession, source: InputSource) -> DataFrame:
    """Compute the exact AUC for each model and class, and the macro average for each model."""
    return (
        curves.Curves(parse_distinct_responses(responses(spark, source)))
        .areas()
        .drop("listed")
    )


def average_precision(spark: SparkSession, source: InputSource) -> DataFrame:
    """Compute the average precision for each model and class, and the mean average precision for each model."""
    return curves.average_precisions(_load_curve_points(spark, source))


def best_f1_thresholds(spark: SparkSession, source: InputSource) -> DataFrame:
    """Find the threshold that maximizes F1 for each class. Useful for classes with high AUC but low F1."""
    return curves.find_best_f1_points(_load_curve_points(spark, source))


def precision_recall_at_thresholds(
    spark: SparkSession, source: InputSource, *, step_pct: int = 5
) -> DataFrame:
    """Compute per-class precision and recall at probability thresholds spaced ``step_pct`` percentage points apart."""
    return curves.counts_at_thresholds(
        parse_distinct_responses(responses(spark, source)),
        range(step_pct, 100, step_pct),
    )


def approx_class_auc(spark: SparkSession, source: InputSource) -> DataFrame:
    """Estimate each AUC to within 0.002 using quantile sketches, without sorting the probabilities."""
    return curves.area_under_curves(_load_approx_curve_points(spark, source)).drop(
        "listed"
    )


def approx_roc_curves(spark: SparkSession, source: InputSource) -> DataFrame:
    """Downsample each ROC curve to 101 points, each within 0.001 of the exact curve on both axes."""
    return sketches.tpr_by_percent(_load_approx_curve_points(spark, source))
