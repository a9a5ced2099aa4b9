import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from classgauge.operators import comparison, metrics
from classgauge.plans import errors
from classgauge.plans.comparison import compare_runs, f1_delta_intervals
from tests.support import assert_rows, read_rows, to_sorted_tuples


def make_counts_df(spark, *cells):
    return spark.createDataFrame(
        list(cells), "run string, true_label string, predicted_label string, n bigint"
    )


def test_full_report_matches_hand_computed_metrics(spark):
    cells = [
        ("a", "a", 3),
        ("a", "b", 1),
        ("b", "b", 1),
        ("b", "foreign", 1),
        ("c", "a", 1),
        ("c", None, 1),
    ]
    report_df = metrics.full_report(
        metrics.class_report(make_counts_df(spark, *(("r", *cell) for cell in cells)))
    )
    assert_rows(
        report_df.drop("run", "row_kind"),
        [
            ("a", 0.75, 0.75, 0.75, 4),
            ("b", 0.5, 0.5, 0.5, 2),
            ("c", 0.0, 0.0, 0.0, 2),
            ("macro avg", 1.25 / 3, 1.25 / 3, 1.25 / 3, 8),
            ("weighted avg", 0.5, 0.5, 0.5, 8),
            ("micro avg", 4 / 6, 4 / 8, 8 / 14, 8),
        ],
    )


def test_compare_reports_shows_weak_class_improvement(spark):
    before = [
        ("weak", "weak", 1),
        ("weak", "rest", 12),
        ("rest", "rest", 139),
        ("rest", None, 14),
    ]
    after = [
        ("weak", "weak", 12),
        ("weak", "rest", 1),
        ("rest", "rest", 144),
        ("rest", None, 9),
    ]
    reports = (
        metrics.class_report(make_counts_df(spark, *(("r", *cell) for cell in cells)))
        for cells in (before, after)
    )
    weak_row = comparison.compare_reports(*reports).filter("label = 'weak'").first()
    assert [round(value, 2) for value in (weak_row.f1_v1, weak_row.f1_v2)] == [
        0.14,
        0.96,
    ]
    accuracies = (weak_row.accuracy_v1, weak_row.accuracy_v2, weak_row.accuracy_delta)
    assert [round(100 * value, 2) for value in accuracies] == [84.34, 93.98, 9.64]


def test_strict_comparison_reports_and_rejects_classes_missing_from_baseline(
    spark, awkward, workspace
):
    with pytest.raises(ValueError, match="'quick' lacks classes"):
        compare_runs(spark, awkward, workspace.path, strict=True)
    assert to_sorted_tuples(workspace.read("classes_without_baseline"), "label") == [
        ("arch",)
    ]
    assert (
        compare_runs(
            spark, awkward, before="advanced", after="réplica/2", strict=True
        ).count()
        == 4
    )


def test_averages_match_mllib_evaluator(spark):
    rng = random.Random(2)
    true_labels = rng.choices([0.0, 1.0, 1.0, 2.0, 3.0], k=500)
    rows = [
        ("r", label, rng.choice([label, float(rng.randrange(4))]))
        for label in true_labels
    ]
    predictions_df = spark.createDataFrame(
        rows, "run string, true_label double, predicted_label double"
    )
    averages_df = metrics.report_averages(
        metrics.class_report(metrics.confusion_counts(predictions_df))
    )
    actual = {row.label: row for row in averages_df.collect()}
    evaluator = MulticlassClassificationEvaluator(
        labelCol="true_label", predictionCol="predicted_label"
    )
    metric_names = (
        "weightedPrecision",
        "weightedRecall",
        "weightedFMeasure",
        "accuracy",
    )
    expected = [
        evaluator.setMetricName(name).evaluate(predictions_df) for name in metric_names
    ]
    assert [
        *(actual["weighted avg"][name] for name in metrics.METRICS),
        actual["accuracy"].f1,
    ] == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_confidence_quantiles_are_within_one_percent_rank_error(spark, request, tables):
    source = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in read_rows(source, "saved_predictions"):
        if row["confidence"] is not None and 0 <= row["confidence"] <= 1:
            groups[
                row["run"],
                row["true_label"],
                row["true_label"] == row["predicted_label"],
            ].append(row["confidence"])
    result = errors.approx_confidence_quantiles(spark, source).collect()
    assert len(result) == len(groups)
    for row in result:
        values = sorted(groups[row[:3]])
        assert (row.predictions, row.lowest, row.highest) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            tolerance = 0.01 * len(values) + 1
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * len(values)
                <= bisect_right(values, value) + tolerance
            )


def test_f1_intervals_match_row_level_bootstrap(spark, awkward):
    rows = read_rows(awkward, "saved_predictions")
    rng = np.random.default_rng(0)
    rows_by_run = {
        run: [row for row in rows if row["run"] == run] for run in ("quick", "advanced")
    }
    # Bootstrap counts per record; the first matrix row is all ones, i.e. the original sample.
    weights = {
        run: np.vstack(
            [
                np.ones(len(run_rows)),
                rng.multinomial(
                    len(run_rows), np.full(len(run_rows), 1 / len(run_rows)), 8000
                ),
            ]
        )
        for run, run_rows in rows_by_run.items()
    }

    def compute_f1_scores(run: str, label: str) -> np.ndarray:
        y_true = np.array(
            [row["true_label"] == label for row in rows_by_run[run]], float
        )
        y_pred = np.array(
            [row["predicted_label"] == label for row in rows_by_run[run]], float
        )
        return (
            2
            * (weights[run] @ (y_true * y_pred))
            / np.maximum(weights[run] @ (y_true + y_pred), 1)
        )

    result = to_sorted_tuples(f1_delta_intervals(spark, awkward))
    common_labels = set.intersection(
        *({row["true_label"] for row in run_rows} for run_rows in rows_by_run.values())
    )
    assert {row[0] for row in result} == common_labels
    for label, delta, low, high, is_significant in result:
        deltas = compute_f1_scores("advanced", label) - compute_f1_scores(
            "quick", label
        )
        outer_low, inner_low, inner_high, outer_high = np.quantile(
            deltas[1:], [0.005, 0.06, 0.94, 0.995]
        )
        assert delta == pytest.approx(deltas[0])
        assert outer_low <= low <= inner_low and inner_high <= high <= outer_high
        assert is_significant == (not low <= 0 <= high)
    assert to_sorted_tuples(f1_delta_intervals(spark, awkward)) == result
