import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classgauge.llm import queries, repeats, suffix_array
from classgauge.llm.arrays import dense_ranks
from classgauge.llm.blocks import pack
from classgauge.llm.tables import document_key, read_table
from tests.llm.brute_force import sha256, remove_repeated_spans
from tests.llm.corpus import (
    replace_random_words,
    make_df,
    make_documents,
    generate_text,
)
from tests.support import assert_rows


@settings(deadline=None, database=None)
@given(
    st.text("ab\0", min_size=1, max_size=9),
    st.lists(st.integers(0, 599), max_size=4),
    st.integers(1, 450),
)
def test_recursive_suffix_ranks_match_naive_sort(pattern, mutation_offsets, length):
    text = bytearray((pattern * 600).encode()[:600])
    for offset in mutation_offsets:
        text[offset] = 255
    stages = suffix_array._plan_sort_stages(length, suffix_array._BYTE_BITS)
    batch = pa.record_batch(
        {"key": [[0]], "text": [bytes(text)], "anchor_at": [len(mutation_offsets)]}
    )
    stack = suffix_array._build_initial_stack(batch, len(stages) > 1)
    for stage in stages:
        levels = suffix_array._peek_arrays(stack, stage.reads)
        ranks = stage.wanted(levels[0]).astype(np.int64)
        ranks[ranks > 0] = stage.ranks(
            np.column_stack(stage.entries(np.flatnonzero(ranks), *levels))
        )
        stack = stage.pushed(stack, pack(ranks))
    prefixes = [
        bytes(text[start : start + length]) for start in range(len(text) - length + 1)
    ]
    sorted_prefixes = sorted(set(prefixes))
    assert ranks[ranks > 0].tolist() == [
        1 + sorted_prefixes.index(prefix) for prefix in prefixes
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2**20, 2**40, 2**62])] * 5), max_size=40
    )
)
def test_dense_ranks_order_rows_of_large_integers(rows):
    sorted_rows = sorted(set(rows))
    assert dense_ranks(np.array(rows, np.int64).reshape(-1, 5).T).tolist() == list(
        map(sorted_rows.index, rows)
    )


def test_repeated_passages_match_brute_force(spark, any_corpus):
    rows = (
        read_table(spark, any_corpus, "documents")
        .select(document_key(), "text")
        .orderBy("document")
        .collect()
    )
    texts_by_key = dict(rows)
    results = dict(zip(texts_by_key, remove_repeated_spans(texts_by_key.values(), 100)))
    expected = []
    for key, text in rows:
        (spans, retained), n_bytes = results[key], len((text or "").encode())
        expected.append(
            (key.doc_id, n_bytes, n_bytes - len(retained), len(spans), sha256(retained))
        )
    assert_rows(queries.repeated_passages(spark, any_corpus), expected)


@pytest.mark.parametrize("length", [13, 100])
def test_finds_repeats_across_blocks_and_ranges(spark, length):
    rng = random.Random(length)
    base_text = generate_text(0, 300)
    rare_text = generate_text(1, 60)
    texts = [
        *(
            replace_random_words(base_text, seed, 12)[rng.randrange(50) :]
            for seed in range(25)
        ),
        *("".join(rng.choices("ab", [30, 1], k=500)) for _ in range(10)),
        f"<{rare_text[:length]}>",
        f"({rare_text[: length - 1]})",
        f"[{rare_text[:length]}]",
        rare_text[: length // 2],
        rare_text[length // 2 : length],
        "é" * (length // 2 + 1) + "ü",
        "q" * length,
        "z" * (length + 1),
    ]
    deduplicated_df = repeats.remove_repeats(
        make_df(spark, make_documents(texts)[::-1]), length, block_bytes=2**15
    )
    actual = [
        ([tuple(span) for span in row.removed], row.kept)
        for row in sorted(deduplicated_df.collect())
    ]
    assert actual == remove_repeated_spans(texts, length)


def test_rejects_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 8"):
        repeats.remove_repeats(make_df(spark, []), 7)
