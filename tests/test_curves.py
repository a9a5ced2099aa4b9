import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from classgauge.operators import curves, ordering
from classgauge.plans import ranking, ranking_sql
from classgauge.runtime import session_settings
from tests.support import (
    assert_rows,
    at,
    executed_plans,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def make_outcomes_df(spark, *rows):
    schema = "model string, true_label string, probs map<string, double>"
    return spark.createDataFrame([("m", *row) for row in rows], schema)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> str:
    """Write many responses whose probabilities are tied or differ only in the ninth decimal near 0, 0.5 or 1."""
    rng = random.Random(4)
    centres = {"low": 0.0, "middle": 0.5, "high": 1 - 3e-9}

    def make_probs(true_label: str) -> list[tuple]:
        entries = [
            (label, centre + 1e-9 * (rng.random() + 0.4 * (label == true_label)))
            for label, centre in centres.items()
        ]
        return [
            *rng.sample(entries, 2),
            ("tied", rng.choice([0.25, 0.5, 0.75 if true_label == "tied" else 0.0])),
        ]

    true_labels = rng.choices([*centres, "tied"], [6, 2, 1, 1], k=40_000)
    rows = [
        (i, "v1", i, true_label, at(0), at(0), None, make_probs(true_label))
        for i, true_label in enumerate(true_labels)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), score_responses=rows)


def test_curve_matches_hand_computed_values(spark):
    rows = [
        ("a", {"a": 0.9}),
        ("a", {"a": 0.4}),
        ("b", {"a": 0.4}),
        ("a", {"b": 1.0}),
        ("b", {"x": 1.0}),
        ("c", None),
    ]
    points = curves.curve_points(make_outcomes_df(spark, *rows))
    class_a_points = points.filter("label = 'a'").select(
        "point_no", "threshold", "tp", "fp"
    )
    assert to_sorted_tuples(class_a_points) == [
        (0, None, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.4, 2, 1),
        (3, 0.0, 3, 2),
    ]
    assert_rows(
        curves.area_under_curves(points).select("label", "auc"),
        [("a", 4 / 6), ("b", 2 / 6), ("c", math.nan)],
    )
    precisions = curves.average_precisions(points).select("label", "average_precision")
    assert_rows(precisions, [("a", (1 + 2 / 3 + 3 / 5) / 3), ("b", 2 / 5), ("c", 0.0)])


def test_auc_matches_pairwise_count_and_spark_evaluator(spark, as_if_large):
    rng = random.Random(6)
    scores = {
        label: [round(rng.random() ** power, 2) for _ in range(300)]
        for label, power in (("a", 1), ("b", 3))
    }
    outcomes = make_outcomes_df(
        spark,
        *(
            (label, {"a": score})
            for label, class_scores in scores.items()
            for score in class_scores
        ),
    )
    auc = (
        curves.area_under_curves(curves.curve_points(outcomes))
        .filter("label = 'a'")
        .first()
        .auc
    )
    assert auc == pytest.approx(
        (1 + np.sign(np.subtract.outer(scores["a"], scores["b"]))).mean() / 2
    )
    binary_df = outcomes.selectExpr(
        "probs['a'] AS rawPrediction", "int(true_label = 'a') AS label"
    )
    assert auc == pytest.approx(
        BinaryClassificationEvaluator(numBins=0).evaluate(binary_df)
    )


def test_drops_intermediate_points_across_slice_and_batch_boundaries(
    spark, awkward, as_if_large
):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows(
            ranking.roc_chart_lines(spark, awkward),
            run_sql(awkward, ranking_sql.ROC_CHART_LINES),
        )


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_corner_points_are_selected_and_renumbered_without_extra_shuffle(
    spark, as_if_large, partitions
):
    true_labels = "aaabbababbbaaaab"
    rows = [
        (true_label, {"a": 1 - n / 20, "b": (n + 1) / 20, "c": n // 2 / 20})
        for n, true_label in enumerate(true_labels)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        points = curves.curve_points(
            make_outcomes_df(spark, *rows, ("c", {"x": 1.0})).coalesce(1), corners=True
        )
    all_points = to_sorted_tuples(
        points, "label", "point_no", "new_tp", "new_fp", "tp", "fp"
    )
    expected = []
    for label in "abc":
        class_points = [row for row in all_points if row[0] == label]
        corners = [
            row
            for row, next_row in zip(class_points, [*class_points[1:], ()])
            if row[1] < 2 or row[2:4] != next_row[2:4]
        ]
        expected += [
            (label, point_no, *row[4:]) for point_no, row in enumerate(corners)
        ]
    corners_df = curves.drop_intermediate_points(points).select(
        "label", "point_no", "tp", "fp"
    )
    assert not re.search(r"\bExchange\b", get_physical_plan(corners_df)) and len(
        expected
    ) < len(all_points)
    assert_rows(corners_df, expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_auc_from_slices_matches_trapezoidal_rule_without_scanning_points(
    spark, as_if_large, partitions
):
    rng = random.Random(2)
    prob_maps = (
        {label: rng.randrange(6) / 5 for label in rng.sample("abcx", 2)}
        for _ in range(200)
    )
    rows = [(rng.choice("abc"), probs) for probs in prob_maps]
    outcomes = make_outcomes_df(spark, *rows).union(
        make_outcomes_df(spark, *rows[:50], ("d", None)).replace("m", "n", "model")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        roc = curves.Curves(outcomes)
    assert_rows(roc.areas(), curves.area_under_curves(roc.points()))
    assert not re.search(r"\b(Exchange|threshold)\b", get_physical_plan(roc.areas()))


def test_avoids_hash_aggregation_on_probabilities_and_bounds_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "_ROWS_PER_SORT", 500)
    n_rows = 2000 * spark.sparkContext.defaultParallelism
    outcomes = spark.range(n_rows).selectExpr(
        "'m' AS model", "'a' AS true_label", "map('a', 1 / (id + 1)) AS probs"
    )
    with executed_plans(spark) as plans:
        points = curves.curve_points(outcomes)
    assert not re.search(r"Keys \[\d+\]: .*(threshold|probability)", "".join(plans))
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(points.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == n_rows + 1 and max(partition_sizes) < 1000


def test_ties_across_tasks_and_batches_merge_into_one_point(spark, as_if_large):
    rng = random.Random(8)
    rows = [
        (
            rng.choice("ab"),
            {"a": rng.choice([0.5, 0.5, 0.0, -0.0, rng.randrange(9) / 8])},
        )
        for _ in range(600)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        points = curves.curve_points(make_outcomes_df(spark, *rows)).filter(
            "label = 'a' AND point_no > 0"
        )
    expected = [
        (
            point_no,
            threshold,
            *(
                sum(
                    true_label == label and probs["a"] >= threshold
                    for true_label, probs in rows
                )
                for label in "ab"
            ),
        )
        for point_no, threshold in enumerate(
            sorted({probs["a"] for _, probs in rows}, reverse=True), 1
        )
    ]
    assert to_sorted_tuples(points, "point_no", "threshold", "tp", "fp") == expected


def test_nearly_equal_probabilities_remain_distinct(spark, crowded, as_if_large):
    assert_rows(
        ranking.class_auc(spark, crowded), run_sql(crowded, ranking_sql.CLASS_AUC)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "crowded", "empty"])
def test_approx_auc_is_within_error_bound(spark, request, tables):
    source = request.getfixturevalue(tables)
    approx_rows = to_sorted_tuples(ranking.approx_class_auc(spark, source))
    exact_rows = to_sorted_tuples(run_sql(source, ranking_sql.CLASS_AUC))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], abs=0.002, nan_ok=True)
        assert math.isnan(approx_row[4]) or 0 <= approx_row[4] <= 1


@pytest.mark.parametrize("tables", ["sample", "awkward", "crowded", "empty"])
def test_approx_roc_curves_are_within_error_bound(spark, request, tables):
    source = request.getfixturevalue(tables)
    exact_curves = defaultdict(list)
    approx_curves = defaultdict(list)
    for *curve_key, fpr, tpr in to_sorted_tuples(
        run_sql(source, ranking_sql.ROC_CURVES), "model", "label", "fpr", "tpr"
    ):
        if not math.isnan(fpr + tpr):
            exact_curves[*curve_key].append((fpr, tpr))
    for *curve_key, _, tpr in to_sorted_tuples(
        ranking.approx_roc_curves(spark, source)
    ):
        approx_curves[*curve_key].append(tpr)
    assert approx_curves.keys() == exact_curves.keys()
    for curve_key, tprs in approx_curves.items():
        exact_fpr, exact_tpr = np.transpose(exact_curves[curve_key])
        assert len(tprs) == 101 and tprs == sorted(tprs) and tprs[-1] == 1
        for fpr_percent, tpr in enumerate(tprs):
            low, high = (
                exact_tpr[exact_fpr <= fpr_percent / 100 + tolerance].max(initial=0)
                for tolerance in (-0.001, 0.001)
            )
            assert low - 0.001 <= tpr <= high + 0.001
