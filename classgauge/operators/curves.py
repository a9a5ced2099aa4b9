"""Exact one-vs-rest curves: ROC, AUC, average precision and thresholds.

Two optimizations keep these cheap. Absent tags are never exploded: they all have probability 0,
so they form each curve's last step, whose size is derived from the class totals. Equal
probabilities are pre-aggregated in bounded batches before the single sort shuffle, after which
cumulative sums are computed within partitions, so parallelism scales with each curve's length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.functions.answers import get_tag_probability
from classgauge.functions.ratios import divide_or_nan, divide_or_zero
from classgauge.operators.ordering import SLICE_COLUMN, RangeSums
from classgauge.runtime import broadcast_if_small

CURVE_KEYS = ["model", "label"]
_POINT_COLUMNS = ("point_no", "threshold", "tp", "fp", "new_tp", "new_fp")
_CLASS_SIZE_EXPRS = ("listed_total AS listed", "tp_total AS positives", "negatives")


def one_vs_rest(outcomes: DataFrame) -> DataFrame:
    """Explode outcomes into (``model``, ``label``, ``probability``, ``positive``) rows.

    Each outcome yields one row for its true class and one for every other tag with probability above 0.
    An unscored outcome's row has a null ``positive`` and only records that the class exists.
    """
    probs = F.col("probs")
    true_label = F.col("true_label")
    true_entry = F.array(
        F.struct(
            true_label.alias("key"),
            get_tag_probability(probs, true_label).alias("value"),
        )
    )
    entries = F.coalesce(F.concat(true_entry, F.map_entries(probs)), true_entry)
    is_true_class = F.col("place") == 0
    return (
        outcomes.select(
            "model",
            "true_label",
            probs.isNotNull().alias("scored"),
            entries.alias("entries"),
        )
        .select(
            "model",
            "true_label",
            "scored",
            F.posexplode_outer("entries").alias("place", "entry"),
        )
        .filter(
            is_true_class
            | ((F.col("entry.key") != true_label) & (F.col("entry.value") > 0))
        )
        .select(
            "model",
            F.col("entry.key").alias("label"),
            F.col("entry.value").alias("probability"),
            F.when(F.col("scored"), is_true_class).alias("positive"),
        )
    )


def _count_indicators() -> dict[str, Column]:
    """Map each count column to the condition under which a ``one_vs_rest`` row increments it."""
    positive = F.col("positive")
    return {
        "new_tp": positive,
        "new_fp": ~positive,
        "listed": positive.isNull() | positive,
    }


def pos_neg_count_aggs() -> list[Column]:
    """Return aggregates over ``one_vs_rest`` rows: ``new_tp``, ``new_fp`` and ``listed`` (all outcomes of the class)."""
    return [
        F.count_if(condition).alias(name)
        for name, condition in _count_indicators().items()
    ]


def class_totals(steps_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum ``pos_neg_count_aggs`` into per-class ``positives`` and ``negatives``, dropping tags that aren't classes."""
    totals_df = steps_df.groupBy(*CURVE_KEYS).agg(
        F.sum("listed").alias("listed"), F.sum("new_tp").alias("positives"), *aggregates
    )
    model_total = F.sum("positives").over(Window.partitionBy("model"))
    return totals_df.filter(F.col("listed") > 0).withColumn(
        "negatives", model_total - F.col("positives")
    )


def _build_endpoints(classes_df: DataFrame) -> DataFrame:
    """Build each class's origin point, plus its point at threshold 0 if any outcomes remain."""

    def build_point(*values: Column | float | None) -> Column:
        return F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(_POINT_COLUMNS, values, strict=True)
            )
        )

    negatives = F.col("negatives")
    remaining_counts = F.col("zero_tp_total"), negatives - F.col("fp_total")
    last_point = build_point(
        F.col("inner_total") + 1, 0.0, F.col("tp_total"), negatives, *remaining_counts
    )
    endpoints = F.array(build_point(0, None, 0, 0, 0, 0), last_point)
    return classes_df.select("*", F.inline(endpoints)).filter(
        "point_no = 0 OR new_tp + new_fp > 0"
    )


def _slice_boundary_aggs() -> dict[str, Column]:
    """Return per-slice aggregates: the ``inner`` point count, and the first and last step sizes and ``repeated`` flags."""
    inner_position = F.when(F.col("threshold") > 0, F.col("position"))
    agg_funcs = {"first": F.min_by, "last": F.max_by}
    names = ("new_tp", "new_fp", "repeated")
    return {"inner": F.count(inner_position)} | {
        f"{end}_{name}": agg_funcs[end](name, inner_position)
        for end in agg_funcs
        for name in names
    }


def _resolve_slice_boundaries(offsets_df: DataFrame) -> DataFrame:
    """Determine whether each slice's last point is redundant, which depends on the next slice.

    A curve's first point is never redundant. ``mended`` is the resulting correction to the number of
    redundant points that precede the slice's points.
    """
    slice_window = Window.partitionBy(*CURVE_KEYS).orderBy(SLICE_COLUMN)
    next_tp = F.coalesce(F.lead("first_new_tp").over(slice_window), "zero_tp_total")
    next_fp = F.coalesce(
        F.lead("first_new_fp").over(slice_window),
        F.col("negatives") - F.col("fp_total"),
    )
    last_no = F.sum("inner").over(slice_window)
    is_redundant = (
        (F.col("last_new_tp") == next_tp)
        & (F.col("last_new_fp") == next_fp)
        & (last_no > 1)
    )
    flagged_df = offsets_df.withColumns(
        {"last_no": last_no, "last_dropped": is_redundant.cast("int")}
    )
    end_correction = F.coalesce(
        F.col("last_dropped") - F.col("last_repeated"), F.lit(0)
    )
    correction = end_correction - F.when(
        F.col("opens") & (F.col("last_no") > 1), F.col("first_repeated")
    ).otherwise(0)
    dropped_total = F.col("marked_total") + F.sum(correction).over(
        Window.partitionBy(*CURVE_KEYS)
    )
    return flagged_df.withColumns(
        {
            "mended": F.sum(correction).over(slice_window) - end_correction,
            "dropped_total": dropped_total,
        }
    )


def _corner_number() -> Column:
    point_no = F.col("point_no")
    dropped_flag = F.when(
        point_no == F.col("last_no"), F.col("last_dropped")
    ).otherwise(F.col("repeated"))
    dropped_before = F.col("repeats") - F.col("repeated") + F.col("mended")
    return F.when(point_no == 1, point_no).when(
        dropped_flag == 0, point_no - dropped_before
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, since pair counts can overflow 64 bits."""
    return count.cast("decimal(17, 0)")


def _doubled_discordant_pairs() -> Column:
    """Aggregate twice the negatives ranked above each positive, plus ties, using partition-local cumulative sums."""
    new_tp = F.col("new_tp")
    doubled_fp_above = 2 * F.col("fp") - F.col("new_fp")
    return F.coalesce(
        F.sum(F.when(new_tp > 0, _to_decimal(new_tp) * _to_decimal(doubled_fp_above))),
        F.lit(0),
    )


def _with_auc(offsets_df: DataFrame) -> DataFrame:
    """Add ``auc`` and ``macro_auc``. AUC is the fraction of concordant positive-negative pairs, counting ties as half."""
    doubled_discordant = F.col("twice_lost") + _to_decimal(
        F.col("slice_tp")
    ) * _to_decimal(2 * F.col("fp_shift"))
    tied_at_zero = _to_decimal(F.col("zero_tp_total")) * _to_decimal(
        F.col("negatives") - F.col("fp_total")
    )
    doubled_pairs = _to_decimal(2 * F.col("tp_total")) * _to_decimal(F.col("negatives"))
    doubled_concordant = (
        doubled_pairs
        - F.sum(doubled_discordant).over(Window.partitionBy(*CURVE_KEYS))
        - tied_at_zero
    )
    auc_df = offsets_df.withColumn(
        "auc",
        divide_or_nan(doubled_concordant.cast("double"), doubled_pairs.cast("double")),
    )
    return auc_df.withColumn(
        "macro_auc",
        F.avg(F.when(F.col("opens"), F.col("auc"))).over(Window.partitionBy("model")),
    )


class Curves:
    """One-vs-rest curves for every model and class, with a single sort shared by the points and the AUC.

    With ``corners``, each point is also compared with its neighbours within the sorted partitions.
    """

    def __init__(self, outcomes: DataFrame, corners: bool = False):
        indicators = (
            F.when(condition, 1).otherwise(0).cast("bigint").alias(name)
            for name, condition in _count_indicators().items()
        )
        steps_df = one_vs_rest(outcomes).select(
            *CURVE_KEYS, F.col("probability").alias("threshold"), *indicators
        )
        increments = {"tp": F.col("new_tp"), "fp": F.col("new_fp")}
        range_sums = RangeSums(
            steps_df,
            CURVE_KEYS,
            [F.desc("threshold")],
            corners,
            [*CURVE_KEYS, "threshold"],
            **increments,
        )
        inner_flag = (F.col("threshold") > 0).cast("int")
        totals = {
            "listed": F.col("listed"),
            "inner": inner_flag,
            "zero_tp": F.col("new_tp") * (1 - inner_flag),
        }
        slice_aggs = {
            "twice_lost": _doubled_discordant_pairs(),
            "slice_tp": F.sum("new_tp"),
        }
        if corners:
            slice_aggs = slice_aggs | _slice_boundary_aggs()
            totals = totals | {"marked": F.col("repeated") * inner_flag}
        model_total = F.sum(F.when(F.col("opens"), F.col("tp_total"))).over(
            Window.partitionBy("model")
        )
        # Tags that aren't classes have no listed outcomes, so the join filters out their steps.
        offsets_df = range_sums.offsets(slice_aggs, **totals).filter("listed_total > 0")
        offsets_df = _with_auc(
            offsets_df.withColumn("negatives", model_total - F.col("tp_total"))
        )
        self._offsets = broadcast_if_small(
            _resolve_slice_boundaries(offsets_df) if corners else offsets_df
        )
        self._sums, self._corners = range_sums, corners

    def points(self) -> DataFrame:
        """Return the curve points, as described in ``curve_points``."""
        steps_df = (
            self._sums.corrected(self._offsets)
            .filter("threshold > 0")
            .withColumnRenamed("position", "point_no")
        )
        endpoints_df = _build_endpoints(self._offsets.filter("opens"))
        columns = [*CURVE_KEYS, *_POINT_COLUMNS, *_CLASS_SIZE_EXPRS]
        if self._corners:
            steps_df = steps_df.withColumn("corner_no", _corner_number())
            endpoints_df = endpoints_df.withColumn(
                "corner_no",
                F.greatest(F.col("point_no") - F.col("dropped_total"), F.lit(0)),
            )
            columns.append("corner_no")
        return steps_df.selectExpr(*columns).union(endpoints_df.selectExpr(*columns))

    def areas(self) -> DataFrame:
        """Return the same rows as ``area_under_curves`` from per-slice sums, without rescanning the points."""
        return self._offsets.filter("opens").selectExpr(
            *CURVE_KEYS, *_CLASS_SIZE_EXPRS, "auc", "macro_auc"
        )


def curve_points(outcomes: DataFrame, corners: bool = False) -> DataFrame:
    """Return one point per model, class and distinct probability, numbered by descending ``threshold``.

    ``tp`` and ``fp`` count the outcomes at or above the threshold, ``new_tp`` and ``new_fp``
    those exactly at it. Point 0 is the origin, which is present even for a class without outcomes. Every
    point includes its class's ``listed``, ``positives`` and ``negatives``.

    ``corners`` adds ``corner_no``, which is null for redundant points (inner points with equal incoming and outgoing
    steps) and renumbers the rest. Points are compared within the sorted partitions, so no extra shuffle is needed.
    """
    return Curves(outcomes, corners).points()


def with_rates(points_df: DataFrame) -> DataFrame:
    """Add ``tpr`` and ``fpr``, which are NaN if the class has no positives or no negatives, respectively."""
    return points_df.withColumns(
        {
            "tpr": divide_or_nan("tp", "positives"),
            "fpr": divide_or_nan("fp", "negatives"),
        }
    )


def area_under_curves(points_df: DataFrame) -> DataFrame:
    """Compute the trapezoidal ``auc`` per class and ``macro_auc`` per model. Any NaN propagates to the mean."""
    doubled_area = F.sum(
        F.col("new_fp").cast("double") * (2 * F.col("tp") - F.col("new_tp"))
    )
    doubled_pairs = 2.0 * F.col("positives") * F.col("negatives")
    per_class = points_df.groupBy(*CURVE_KEYS, "listed", "positives", "negatives")
    # Clamp the area: beyond 2**53 pairs, rounding could push a perfect curve's AUC above 1.
    auc_df = per_class.agg(
        divide_or_nan(F.least(doubled_area, doubled_pairs), doubled_pairs).alias("auc")
    )
    return auc_df.withColumn(
        "macro_auc", F.avg("auc").over(Window.partitionBy("model"))
    )


def average_precisions(points_df: DataFrame) -> DataFrame:
    """Compute average precision (precision weighted by recall increase) per class, and its mean per model."""
    precision_sum = F.sum(
        F.col("new_tp") * divide_or_zero("tp", F.col("tp") + F.col("fp"))
    )
    per_class_df = points_df.groupBy(*CURVE_KEYS, "positives").agg(
        divide_or_zero(precision_sum, "positives").alias("average_precision")
    )
    return per_class_df.withColumn(
        "mean_average_precision",
        F.avg("average_precision").over(Window.partitionBy("model")),
    )


def find_best_f1_points(points_df: DataFrame) -> DataFrame:
    """Return the point with the highest F1 on each curve, breaking ties by highest threshold."""
    tp = F.col("tp")
    fp = F.col("fp")
    positives = F.col("positives")
    point = F.struct(
        (2 * tp / (tp + fp + positives)).alias("f1"),
        "threshold",
        tp,
        fp,
        (positives - tp).alias("fn"),
    )
    best_df = (
        points_df.filter((positives > 0) & (F.col("point_no") > 0))
        .groupBy(*CURVE_KEYS)
        .agg(F.max(point).alias("best"))
    )
    return best_df.select(
        *CURVE_KEYS, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"
    )


def drop_intermediate_points(points_df: DataFrame) -> DataFrame:
    """Keep and renumber the corner points of ``curve_points(..., corners=True)``."""
    corners_df = points_df.filter(F.isnotnull("corner_no")).withColumn(
        "point_no", F.col("corner_no")
    )
    return corners_df.drop("corner_no", "new_tp", "new_fp")


def counts_at_thresholds(
    outcomes: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute per-class counts, precision and recall when accepting tags at or above each percentage threshold."""
    probability = F.col("probability")
    bucket_pct = F.coalesce(
        *(
            F.when(probability >= pct / 100, pct)
            for pct in sorted(threshold_pcts, reverse=True)
        )
    )
    buckets_df = (
        one_vs_rest(outcomes)
        .groupBy(*CURVE_KEYS, bucket_pct.alias("reached"))
        .agg(*pos_neg_count_aggs())
    )
    classes_df = class_totals(
        buckets_df,
        F.collect_list(F.struct("reached", "new_tp", "new_fp")).alias("bands"),
    )

    def count_accepted(count_field: str, total_col: str) -> Column:
        accepted_buckets = F.filter(
            "bands", lambda bucket: bucket["reached"] >= F.col("threshold_pct")
        )
        accepted_count = F.aggregate(
            accepted_buckets[count_field],
            F.lit(0).cast("bigint"),
            lambda acc, count: acc + count,
        )
        return F.when(F.col("threshold_pct") > 0, accepted_count).otherwise(
            F.col(total_col)
        )

    tp, fp = F.col("tp"), F.col("fp")
    return (
        classes_df.withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .withColumns(
            {
                "tp": count_accepted("new_tp", "positives"),
                "fp": count_accepted("new_fp", "negatives"),
            }
        )
        .select(
            *CURVE_KEYS,
            "threshold_pct",
            tp,
            fp,
            (F.col("positives") - tp).alias("fn"),
            divide_or_zero(tp, tp + fp).alias("precision"),
            divide_or_zero(tp, "positives").alias("recall"),
        )
    )
