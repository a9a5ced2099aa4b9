import random
from collections import Counter

from pyspark.sql import functions as F

from classgauge.operators.components import find_component_roots
from classgauge.operators.lookup import look_up
from classgauge.operators.ordering import (
    SLICE_COLUMN,
    RangeSums,
    with_row_numbers,
    with_running_totals,
    slice_by_range,
)
from tests.support import assert_rows, to_sorted_tuples


def make_skewed_rows() -> list[tuple[str, int, int]]:
    """Build rows with about half in one hot group, using a dense key range plus two extreme outliers."""
    rng = random.Random(3)
    keys = [-(2**62), 2**62, *range(4000)]
    return [
        (rng.choice(["hot", rng.choice("abcdefgh")]), key, rng.randrange(5))
        for key in keys
    ]


def test_running_totals_match_python_reference(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("classgauge.operators.ordering._SLICE_BITS", 6)
    rows = make_skewed_rows()
    running_totals, expected = Counter(), []
    for group, key, amount in sorted(rows):
        running_totals[group] += amount
        expected.append((group, key, running_totals[group]))
    sliced_df = slice_by_range(
        spark.createDataFrame(rows, "group string, key bigint, amount int"), ["key"]
    )
    totals_df = with_running_totals(
        sliced_df, ["group"], ["key"], {"sum": F.col("amount")}
    )
    assert_rows(
        totals_df.select("group", "key", "sum", "sum_total"),
        [(*row, running_totals[row[0]]) for row in expected],
    )


def test_offset_count_scales_with_groups_plus_partitions(spark, as_if_large):
    df = spark.range(150_000).selectExpr(
        "if(id < 50000, -1, id % 10000) AS curve", "id", "id % 3 AS amount"
    )
    sums = RangeSums(df, ["curve"], ["id"], so_far=F.col("amount"))
    assert 10_001 < sums.offsets().count() < 10_001 + 8
    expected_df = df.selectExpr(
        "id", "sum(amount) OVER (PARTITION BY curve ORDER BY id)"
    )
    assert expected_df.exceptAll(
        sums.corrected(sums.offsets()).select("id", "so_far")
    ).isEmpty()


def test_skewed_group_is_distributed_across_slices(spark, as_if_large):
    sliced_df = slice_by_range(
        spark.createDataFrame(
            make_skewed_rows(), "group string, key bigint, amount int"
        ),
        ["key"],
    )
    slice_sizes = Counter(
        to_sorted_tuples(sliced_df.filter("group = 'hot'"), SLICE_COLUMN)
    )
    assert max(slice_sizes.values()) < slice_sizes.total() / 4


def test_global_row_numbers_follow_code_point_order(spark, as_if_large):
    labels = ["b", "B", "é", "𝓩", "ｚ", "a ", "a"]
    numbered_df = with_row_numbers(
        spark.createDataFrame([(label,) for label in labels], "label string"),
        [],
        ["label"],
    )
    assert to_sorted_tuples(numbered_df, "position", "label") == list(
        enumerate(sorted(labels), 1)
    )


def test_lookup_distributes_skewed_key_and_matches_left_join(spark, as_if_large):
    fact_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    dimension_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined_df = look_up(fact_df, dimension_df, "key")
    assert_rows(joined_df, fact_df.join(dimension_df, "key", "left"))
    assert (
        max(
            Counter(to_sorted_tuples(joined_df.select(F.spark_partition_id()))).values()
        )
        < 2000
    )


def test_long_chains_resolve_to_connected_components_per_run(spark, as_if_large):
    nodes = [f"{number:03d}" for number in random.Random(5).sample(range(300), 300)]
    chains_by_run = {"whole": [nodes], "halves": [nodes[:150], nodes[150:]]}
    edges = [
        (run, *pair)
        for run, chains in chains_by_run.items()
        for chain in chains
        for pair in zip(chain, chain[1:])
    ]
    expected = [
        (run, node, min(chain))
        for run, chains in chains_by_run.items()
        for chain in chains
        for node in sorted(chain)[1:]
    ]
    assert_rows(
        find_component_roots(
            spark.createDataFrame(edges, "run string, label string, other string")
        ),
        expected,
    )
