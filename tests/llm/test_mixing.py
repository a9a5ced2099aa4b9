from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classgauge.llm import mixing, queries
from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    document,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_texts,
    write_table,
)
from tests.support import assert_rows, to_sorted_tuples


def test_excess_over_cap_is_fully_redistributed():
    targets = mixing.allocate_capped_targets(
        np.array([5.0, 2, 1, 1]), np.array([10, 40, 200, 0]), 90
    )
    assert targets.tolist() == pytest.approx([10, 40, 40, 0])


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 60)), min_size=1, max_size=6),
    st.integers(0, 120),
)
def test_sainte_lague_matches_greedy_highest_quotient_allocation(sources, total):
    weights, caps = zip(*sources)
    candidates = (
        (source, weight, slot)
        for source, (weight, cap) in enumerate(sources)
        for slot in range(cap)
        if weight
    )
    quotients = [
        (-weight / (2 * slot + 1), source) for source, weight, slot in candidates
    ]
    expected = Counter(source for _, source in sorted(quotients)[:total])
    allocation = mixing.apportion_sainte_lague(
        np.array(weights, float), total, np.array(caps)
    )
    assert allocation.tolist() == [expected[source] for source in range(len(weights))]


def test_shard_quotas_are_proportional_to_targets():
    quotas = mixing.compute_shard_quotas(
        np.array([5000.0, 2000, 1000]), np.full(3, 10**6), 10, 7
    )
    assert quotas.sum(axis=1).tolist() == [500, 200, 100]
    assert np.abs(quotas - np.array([[500], [200], [100]]) / 7).max() <= 1


def test_every_row_has_word_count_and_is_sampled_at_most_twice(spark, any_corpus):
    mix_table = queries.source_mix(spark, any_corpus).toArrow()
    sizes = [
        (doc_id, len(split_words(text))) for doc_id, text in read_texts(any_corpus)
    ]
    assert_rows(mix_table.select(["doc_id", "size"]), sizes)
    assert all(
        0 <= sampled <= 2 * size
        for size, sampled in to_sorted_tuples(mix_table, "size", "taken")
    )
    per_source = mix_table.group_by(["source_size", "target"]).aggregate(
        [("size", "sum"), ("taken", "sum")]
    )
    for source_size, target, size, sampled in to_sorted_tuples(per_source):
        assert (
            source_size == size and target <= 2 * size and abs(sampled - target) <= 64
        )
    assert sum(per_source["target"].to_pylist()) == pytest.approx(
        1.5 * sum(mix_table["size"].to_pylist())
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    rows = [
        document(n, generate_text(n, 1000), source=source)
        for n, source in enumerate([None, "é", "b", "Z"])
    ]
    mix_df = mixing.mix_sources(make_df(spark, rows), mixing.cyclic_weights(5, 2, 1))
    assert_rows(
        mix_df.select("document.source", "target"),
        [("Z", 2e3), ("b", 4e3 / 3), ("é", 2e3 / 3), (None, 2e3)],
    )


def test_sampling_depends_on_seed_but_not_row_order(spark, as_if_large):
    def run_sampling(rows: list[tuple], seed: int) -> list[tuple]:
        mix_df = mixing.mix_sources(
            make_df(spark, rows), mixing.cyclic_weights(1), budget_share=0.5, seed=seed
        )
        return to_sorted_tuples(mix_df.select("document.doc_id", "size", "taken"))

    rows = [document(n, generate_text(n, 40)) for n in range(200)]
    assert run_sampling(rows, 1) == run_sampling(rows[::-1], 1) != run_sampling(rows, 2)


def test_shards_get_whole_blocks_and_output_matches_sampled_word_counts(spark):
    mix_df = mixing.mix_sources(
        make_df(spark, make_edge_case_documents()),
        mixing.cyclic_weights(1),
        0.9,
        block_words=50,
        shards=3,
    )
    rows = mix_df.collect()
    allocated_words = Counter()
    for row in (row for row in rows if row.target < 2 * row.source_size):
        for span in row.takes:
            assert 0 <= span.first_word < span.first_word + span.n_words <= row.size
            allocated_words[row.document.source, span.shard] += span.n_words
    assert allocated_words and all(
        n_words % 50 == 0 for n_words in allocated_words.values()
    )
    mixed_docs = mixing.to_mixed_documents(mix_df).collect()
    assert sum(len(split_words(doc.text)) for doc in mixed_docs) == sum(
        row.taken for row in rows
    )
    output_words = Counter()
    for row in mixing.to_sharded_documents(mix_df).collect():
        output_words[row.document.source, row.shard] += len(
            split_words(row.document.text)
        )
    assert (
        output_words.items() >= allocated_words.items()
        and output_words.total() == sum(row.taken for row in rows)
    )


def test_report_assigns_blocks_to_shards_by_highest_quotient(spark, tmp_path):
    sizes = {"a": 500, "b": 3000, "c": 2500}
    rows = [
        document(n, generate_text(n, size), source=source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    targets = [1000, 16_000 / 3, 8000 / 3]
    num_blocks = round(9000 / 32)
    quotients = sorted(
        (-target / (2 * slot + 1), n)
        for n, target in enumerate(targets)
        for slot in range(num_blocks)
    )
    shard_blocks = [
        quotients[num_blocks * shard // 16 : num_blocks * (shard + 1) // 16]
        for shard in range(16)
    ]
    for row in queries.source_mix(
        spark, write_table(tmp_path, "documents", rows)
    ).collect():
        expected = [
            32 * sum(n == row.doc_id for _, n in blocks) for blocks in shard_blocks
        ]
        shard_words = [0] * 16
        for shard, _, n_words in (
            map(int, span.split(":")) for span in row.shards.split(",")
        ):
            shard_words[shard] += n_words
        assert (row.target, row.taken, shard_words) == (
            pytest.approx(targets[row.doc_id]),
            sum(expected),
            expected,
        )


def test_mixing_scales_to_200k_sources(spark):
    docs_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "string(id) AS source"
    )
    mix_df = mixing.mix_sources(
        docs_df, mixing.cyclic_weights(1), block_words=1, shards=2
    )
    assert to_sorted_tuples(mix_df.groupBy("taken").count()) == [(3, 200_000)]
