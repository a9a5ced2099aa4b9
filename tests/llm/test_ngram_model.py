import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from classgauge.llm import blocks, queries
from classgauge.llm.elias_fano import EliasFano
from classgauge.llm.ngram_model import NgramModel, fit_ngram_model
from classgauge.llm.ngram_trie import load_arrays, write_arrays
from tests.llm.brute_force import NgramCounts
from tests.llm.corpus import make_df, make_documents, generate_text, read_texts
from tests.support import assert_rows, to_sorted_tuples

NUMBERS = st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**62)


def _is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, max_size=300), st.lists(NUMBERS))
def test_elias_fano_supports_random_access_and_successor_queries(numbers, targets):
    values = np.sort(np.array(numbers, np.int64))
    targets = np.array([*targets, *numbers], np.int64)
    encoded = EliasFano.of(values)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert (
        encoded.successors(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_is_compact_and_searchable_when_memory_mapped(tmp_path):
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    write_arrays(fs.LocalFileSystem(), str(tmp_path / "sequence"), EliasFano.of(values))
    assert 8 * (tmp_path / "sequence").stat().st_size / len(values) < 26 - 16 + 4
    mapped = EliasFano(*load_arrays(fs.LocalFileSystem(), str(tmp_path / "sequence")))
    assert not any(array.flags.owndata for array in mapped)
    assert (mapped.at(mapped.successors(values)) == values).all()


def test_ngram_scores_match_brute_force(spark, any_corpus):
    docs = read_texts(any_corpus)
    counts = NgramCounts(text for doc_id, text in docs if not _is_held_out(doc_id))
    expected = []
    for doc_id, text in docs:
        n_tokens, n_known, *scores = counts.report(text)
        expected.append(
            (doc_id, _is_held_out(doc_id), n_tokens, n_known, counts.size, *scores)
        )
    assert_rows(queries.ngram_scores(spark, any_corpus), expected)


@pytest.mark.parametrize("order", [2, 4])
def test_hot_word_spans_shards_and_saved_model_scores_larger_corpus(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(blocks, "FAN_OUT", 8)
    rng = random.Random(order)

    def make_texts(count: int, vocab_size: int) -> list[str]:
        vocabulary = ["The"] * vocab_size + [f"w{i}" for i in range(vocab_size)]
        return [
            " ".join(rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(count)
        ]

    train_texts = make_texts(400, 40)
    test_texts = make_texts(1200, 50)
    model_dir = str(tmp_path / "model")
    fit_ngram_model(
        make_df(spark, make_documents(train_texts)),
        model_dir,
        order,
        0.6,
        block_bytes=2**13,
        shard_tokens=200,
    )
    shards = [
        load_arrays(fs.LocalFileSystem(), str(file))
        for file in (tmp_path / "model" / "trie").iterdir()
    ]
    counts = NgramCounts(train_texts, order, 0.6)
    assert sum(counts.words["the"] in arrays[8] for arrays in shards) > 4
    result = NgramModel(spark, model_dir).score(
        make_df(spark, make_documents(test_texts)), block_bytes=2**13
    )
    assert_rows(
        result,
        [(doc_id, *counts.report(text)) for doc_id, text in enumerate(test_texts)],
    )


def test_fits_corpus_with_single_repeated_window(spark, tmp_path):
    docs = make_df(spark, make_documents([None] * 50))
    scores = fit_ngram_model(docs, str(tmp_path / "model"), shard_tokens=4).score(
        make_df(spark, make_documents(["", "new"]))
    )
    assert_rows(
        scores,
        [
            (doc_id, *NgramCounts([None] * 50).report(text))
            for doc_id, text in enumerate(["", "new"])
        ],
    )


def test_smoothed_next_token_probabilities_sum_to_one():
    counts = NgramCounts(generate_text(seed, 40) for seed in range(30))
    for context in [(None,), ("the",), ("of", "the"), ("unseen", "and")]:
        assert sum(
            counts.chance(context, token) for token in [*counts.words, "unseen"]
        ) == pytest.approx(1)


def test_unseen_texts_score_higher_than_shuffled_copies(spark, tmp_path):
    rng = random.Random(0)
    phrases = [generate_text(seed, 6) for seed in range(40)]
    train_texts, test_texts = (
        [" ".join(rng.choices(phrases, k=8)) for _ in range(count)]
        for count in (100, 20)
    )
    shuffled_texts = [" ".join(rng.sample(text.split(), 48)) for text in test_texts]
    model = fit_ngram_model(
        make_df(spark, make_documents(train_texts)), str(tmp_path / "model")
    )
    rows = to_sorted_tuples(
        model.score(make_df(spark, make_documents(test_texts + shuffled_texts))),
        "doc_id",
        "base_score",
        "score",
    )
    assert all(
        score > base_score + 20 > shuffled_score + 20
        for (_, base_score, score), (*_, shuffled_score) in zip(rows, rows[20:])
    )


def test_fit_rejects_existing_directory_and_load_rejects_incomplete_model(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        fit_ngram_model(make_df(spark, []), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        NgramModel(spark, str(tmp_path))
