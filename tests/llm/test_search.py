import math

import numpy as np
import pytest

from classgauge.llm import queries, search
from classgauge.llm.cover_tree import MIN_SCORE, CoverTree, DualTreeSearch
from tests.llm.brute_force import top_k_scores
from tests.llm.corpus import write_table
from tests.support import assert_rows, read_rows


def _make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.integers(-1000, 1000, (12, 6))[
        rng.integers(12, size=count)
    ] + rng.integers(-9, 9, (count, 6))


def _assert_matches_brute_force(spark, corpus_dir: str) -> None:
    vectors = [
        (row["vec_id"], tuple(math.floor(256 * x) for x in row["embedding"]))
        for row in read_rows(corpus_dir, "embeddings")
        if None not in (row["vec_id"], row["embedding"])
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    query_vectors = [vector for vector in set(vectors) if vector[0] % 50 == 0]
    assert_rows(
        queries.nearest_vectors(spark, corpus_dir),
        top_k_scores(query_vectors, vectors, 5),
    )


def test_cover_tree_nodes_cover_members_and_share_centre_with_first_child():
    points = _make_clustered_vectors(2000)
    tree = CoverTree(points)
    for node in np.arange(len(tree.radius))[:, None]:
        assert (
            np.linalg.norm(points[tree.members(node)] - tree.centre[node], axis=1).max()
            == tree.radius[node]
        )
        if len(children := tree.children_of(node)):
            assert tree.members(children).tolist() == tree.members(node).tolist()
            assert (tree.centre[children[0]] == tree.centre[node]).all()


def test_dual_tree_search_is_exact_and_prunes_most_pairs_on_clustered_vectors():
    points = _make_clustered_vectors(4000)
    ids = np.arange(4000)
    tree_search = DualTreeSearch(
        points[:800], ids[:800], np.full(800, MIN_SCORE), points, ids, 3
    )
    scores = points[:800] @ points.T - np.eye(800, 4000, dtype=np.int64) * 10**12
    assert (
        tree_search.run()[1].tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
    assert tree_search.pairs_scored < 0.25 * scores.size


@pytest.mark.parametrize("folder", ["sample", "empty_corpus"])
def test_nearest_vectors_match_brute_force(spark, request, folder):
    _assert_matches_brute_force(spark, request.getfixturevalue(folder))


@pytest.mark.parametrize("others", [0, 70])
def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(
    spark, tmp_path, others
):
    rows = [
        (0, [1.0, -0.3], 0),
        (-50, [4e6, 3e6 + 0.25], None),
        (100, [], 0),
        (7, [-1.0], 0),
    ]
    rows += [(150, None, 0), (200, [1.0, None], 0), (None, [9.0, 9.0], 0)]
    rows += [(1, [math.nan, 9.0], 0), (2, [math.inf, 0.0], 0)]
    rows += [(3, [1.2e7, 0.0], 0), (0, [1.0, -0.3], 1)] + [
        (299 + n // 2, [0.5, 0.5, 5e6], 0) for n in range(others)
    ]
    _assert_matches_brute_force(spark, write_table(tmp_path, "embeddings", rows))


def test_searches_all_finite_vectors_and_raises_only_on_overflow_in_results(
    spark, tmp_path
):
    rows = [(0, [1.0, 0.0], 0), (1, [1.2e7, 3e16], 0), (2, [-3e16, 0.0], 0)] + [
        (n, [0.5], 0) for n in range(3, 8)
    ]
    _assert_matches_brute_force(spark, write_table(tmp_path, "embeddings", rows))
    for component, overflow_kind in [(3e16, "score"), (1e30, "component")]:
        with pytest.raises(
            Exception, match=f"A {overflow_kind} of vector 9 doesn't fit 64 bits"
        ):
            queries.nearest_vectors(
                spark, write_table(tmp_path, "embeddings", [*rows, (9, [component], 0)])
            )


def test_top_k_is_exact_across_cells_blocks_and_tiles_with_skewed_data(
    spark, as_if_large
):
    points = _make_clustered_vectors(600)
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")
    result = search.VectorIndex(vectors_df, block_rows=64).top_k(
        vectors_df.filter("vec_id % 2 = 0"), 4
    )
    assert_rows(result, top_k_scores(vectors[::2], vectors, 4))


def test_prunes_inner_shells_of_large_cell(spark, as_if_large, monkeypatch):
    visit_counts = []
    original_visit = search.VectorIndex._visit

    def spy_visit(index, visits, *args, **kwargs):
        visit_counts.append(
            (visits.count(), visits.filter(f"floor = {MIN_SCORE}").count())
        )
        return original_visit(index, visits, *args, **kwargs)

    monkeypatch.setattr(search.VectorIndex, "_visit", spy_visit)
    monkeypatch.setattr(search, "MAX_PIVOTS", 1)
    vectors = list(
        enumerate(
            [[0, 0], *np.random.default_rng(0).integers(-999, 999, (999, 2)).tolist()]
        )
    )
    vectors_df = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")
    index = search.VectorIndex(vectors_df.coalesce(1), block_rows=100)
    assert_rows(
        index.top_k(vectors_df.filter("vec_id % 20 = 0"), 3),
        top_k_scores(vectors[::20], vectors, 3),
    )
    n_shell_visits, n_unbounded_visits = visit_counts[-1]
    assert (
        index.shells.count() == 10
        and n_unbounded_visits == 0
        and n_shell_visits < 0.7 * 50 * 10
    )


@pytest.mark.parametrize(
    ("indexed", "expected"),
    [([(1, [2, 0]), (2, [0, 3])], [(9, 1, 2, 3), (9, 2, 1, 2)]), ([], [])],
    ids=["narrow index", "empty index"],
)
def test_query_can_have_more_dimensions_than_indexed_vectors(spark, indexed, expected):
    schema = "vec_id bigint, vector array<bigint>"
    index = search.VectorIndex(spark.createDataFrame(indexed, schema))
    assert_rows(
        index.top_k(spark.createDataFrame([(9, [1, 1, 7])], schema), 5), expected
    )
