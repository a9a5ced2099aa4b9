import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from classgauge.llm import near_duplicates, queries
from classgauge.llm.components import find_connected_components
from tests.llm.brute_force import connected_components, shingle_set
from tests.llm.corpus import (
    replace_random_words,
    make_df,
    make_documents,
    generate_text,
    read_texts,
)
from tests.support import assert_rows, get_physical_plan


def test_report_matches_brute_force(spark, any_corpus):
    rows = sorted(read_texts(any_corpus), key=lambda row: (row[0] is None, row[0]))
    sets = [shingle_set(text) for _, text in rows]
    expected = [
        (doc_id, len(shingles), rows[root][0])
        for (doc_id, _), shingles, root in zip(rows, sets, connected_components(sets))
    ]
    assert_rows(queries.near_duplicate_groups(spark, any_corpus), expected)


@pytest.mark.parametrize("width, percent", [(5, 75), (1, 60)])
def test_groups_chains_borderline_pairs_and_large_clusters_without_original(
    spark, width, percent
):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)]
    texts = [
        *(
            replace_random_words(generate_text(0, 100), seed, rng.randint(1, 4))
            for seed in range(300)
        ),
        *(" ".join(words[start : start + 60]) for start in range(0, 300, 7)),
        *(
            " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 9)))
            for _ in range(200)
        ),
        *(
            " ".join(f"{prefix}{n}" for n in range(size))
            for prefix, size in [("p", 79), ("p", 104), ("q", 78), ("q", 104)]
        ),
        "Ab É",
        "aB\tÉ",
        "ab é",
    ]
    rng.shuffle(texts)
    groups_df = near_duplicates.group_near_duplicates(
        make_df(spark, make_documents(texts)), width, percent, block_bytes=2**15
    )
    expected = connected_components(
        [shingle_set(text, width) for text in texts], percent
    )
    assert_rows(
        groups_df.selectExpr("document.doc_id", "representative.doc_id AS lowest"),
        list(enumerate(expected)),
    )


def test_deduplicates_cluster_with_few_comparisons_and_one_row_shuffle(
    spark, as_if_large, monkeypatch
):
    comparison_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    texts = [
        replace_random_words(generate_text(0, 200), seed, seed % 4)
        for seed in range(1000)
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        make_df(spark, make_documents(texts))
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput.*(?:row|first)#",
                get_physical_plan(deduplicated_df),
            )
        )
        == 1
    )
    assert deduplicated_df.collect() == make_documents(texts[:1])
    assert sum(comparison_counts) < 3 * len(texts)


def test_similarity_join_pairs_representatives_of_distinct_shingle_sets(spark):
    texts = [
        replace_random_words(generate_text(0, 100), seed % 30, seed % 5)
        for seed in range(40)
    ] + [None, generate_text(1, 50)]
    sets = [shingle_set(text) for text in texts]
    representatives = sorted({sets.index(shingles) for shingles in sets})
    pairs_df, members_df = near_duplicates.find_similar_pairs(
        make_df(spark, make_documents(texts))
    )
    expected = [
        pair
        for pair in combinations(representatives, 2)
        if connected_components([sets[i] for i in pair]) == [0, 0]
    ]
    assert_rows(
        pairs_df.selectExpr("document.doc_id", "other.doc_id AS other"), expected
    )
    memberships_df = members_df.selectExpr(
        "document.doc_id", "representative.doc_id AS lowest"
    )
    assert_rows(memberships_df, list(enumerate(map(sets.index, sets))))


def _make_templated_texts(count: int) -> list[str]:
    """Generate texts from a template with ten low-cardinality slots, so many pairs just miss the similarity threshold."""
    rng = random.Random(0)
    return [
        " ".join(
            f"v{rng.randrange(12)}" if i % 12 == 6 else f"w{i}" for i in range(120)
        )
        for _ in range(count)
    ]


def test_extra_orderings_prune_false_positives_without_dropping_matches(
    spark, monkeypatch
):
    candidate_counts = []
    original_filter = near_duplicates._under_further_orders
    orderings = near_duplicates.EXTRA_ORDERINGS

    def filter_spy(pairs_df, nodes, percent):
        candidate_counts.extend(
            original_filter(pairs_df, nodes, percent, orderings[:n]).count()
            for n in range(len(orderings) + 1)
        )
        return original_filter(pairs_df, nodes, percent)

    monkeypatch.setattr(near_duplicates, "_under_further_orders", filter_spy)
    texts = _make_templated_texts(400)
    texts += [text.replace(" w60 ", " changed ") for text in texts[:20]]
    sets = [shingle_set(text) for text in texts]
    expected = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    similar_pairs_df, _ = near_duplicates.find_similar_pairs(
        make_df(spark, make_documents(texts))
    )
    assert_rows(
        similar_pairs_df.selectExpr("document.doc_id", "other.doc_id AS other"),
        expected,
    )
    assert (
        candidate_counts[0]
        > 10 * candidate_counts[1]
        > 10 * candidate_counts[2]
        >= 10 * len(expected)
        > 0
    )


def test_overlap_counts_match_python_set_intersection():
    rng = random.Random(0)
    lists = [rng.sample(range(-20, 20), rng.randint(1, 30)) for _ in range(12)]
    left_indices, right_indices = np.array(
        [rng.sample(range(12), 2) for _ in range(80)]
    ).T
    chunks = pa.chunked_array([lists[:5], lists[5:]])
    expected = [
        len(set(lists[i]) & set(lists[j])) for i, j in zip(left_indices, right_indices)
    ]
    assert (
        near_duplicates._count_overlaps(chunks, left_indices, right_indices).tolist()
        == expected
    )
    assert (
        near_duplicates._count_overlaps(
            chunks, left_indices[:0], right_indices[:0]
        ).tolist()
        == []
    )


def test_band_offsets_reset_for_each_set():
    counts = np.array([2, 7, 8, 63, 64, 64, 70, 3])
    sizes = np.array([0, 5, 0, 2, 1, 0])
    assert near_duplicates._find_band_starts(counts, sizes).to_pylist() == [
        [],
        [0, 2, 4],
        [],
        [0],
        [0],
        [],
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 300), 500]
    ]
    assert_rows(
        find_connected_components(
            spark.createDataFrame(edges, "one bigint, other bigint")
        ),
        expected,
    )


def test_large_star_graph_uses_skew_join(spark, split_joins):
    edges_df = (
        spark.range(2, 20_000, numPartitions=8)
        .selectExpr("if(id = 2, 0L, id)", "1L")
        .toDF("one", "other")
    )
    root_counts = []
    assert "root" in split_joins(
        lambda: root_counts.extend(
            find_connected_components(edges_df).groupBy("root").count().collect()
        )
    )
    assert root_counts == [(0, 19_998)]
