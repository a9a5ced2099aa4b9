from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from classgauge.llm import pieces, queries
from classgauge.llm.tables import read_table
from tests.llm.brute_force import split_words
from tests.llm.corpus import make_edge_case_documents
from tests.support import assert_rows

SECRET_DOC_ID = 2**62


@pytest.fixture
def apply_to_odd_rows(spark, odd_corpus):
    def run_stage(stage) -> list:
        result = stage(spark, read_table(spark, odd_corpus, "documents"), odd_corpus)
        assert tuple(result.columns) == corpus_pipeline.COLUMNS
        rows = result.collect()
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        return rows

    return run_stage


def test_quality_stage_drops_short_and_repetitive_texts(apply_to_odd_rows):
    doc_id_counts = Counter(
        row.doc_id for row in apply_to_odd_rows(corpus_pipeline.filter_quality)
    )
    assert doc_id_counts.keys() >= set(
        range(100, 130)
    ) and doc_id_counts.keys().isdisjoint({4, 5, 6, 9, 10, 11, 18})
    assert doc_id_counts[1] == doc_id_counts[None] == 2


def test_deduplication_stage_keeps_lowest_id_per_group(apply_to_odd_rows):
    deduplicated_rows = apply_to_odd_rows(corpus_pipeline.drop_near_duplicates)
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        row for row in make_edge_case_documents() if row[0] not in (1, 2)
    )


def test_redaction_stage_changes_only_texts_with_secrets(apply_to_odd_rows):
    rows = apply_to_odd_rows(corpus_pipeline.redact_secrets)
    (redacted,) = (row for row in rows if tuple(row) not in make_edge_case_documents())
    assert (
        len(rows) == len(make_edge_case_documents())
        and redacted.doc_id == SECRET_DOC_ID
        and '[ASSIGN]"' in redacted.text
    )


def test_mixing_stage_upsamples_documents_to_token_budget(apply_to_odd_rows):
    word_counts = [
        len(split_words(row.text))
        for row in apply_to_odd_rows(corpus_pipeline.mix_sources)
    ]
    assert min(word_counts) > 0
    assert sum(word_counts) == pytest.approx(
        1.5 * sum(len(split_words(row[1])) for row in make_edge_case_documents()),
        abs=100,
    )


def test_tokenisation_stage_matches_sentencepiece(spark, odd_corpus):
    tokeniser = SentencePieceProcessor(
        model_proto=pieces.load_model(queries.SENTENCEPIECE_MODEL)
    )
    encoded = corpus_pipeline.tokenise(
        spark, read_table(spark, odd_corpus, "documents"), odd_corpus
    )
    assert_rows(
        encoded.select("doc_id", "ids"),
        [
            (row[0], tokeniser.encode(row[1] or ""))
            for row in make_edge_case_documents()
        ],
    )


def test_end_to_end_output_reflects_every_stage(spark, odd_corpus):
    tokeniser = SentencePieceProcessor(
        model_proto=pieces.load_model(queries.SENTENCEPIECE_MODEL)
    )
    rows = corpus_pipeline.run(spark, odd_corpus).collect()
    doc_id_counts = Counter(row.doc_id for row in rows)
    assert doc_id_counts.keys().isdisjoint({1, 2, 4, 5, 10}) and doc_id_counts[101] == 2
    assert "[ASSIGN]" in next(
        tokeniser.decode(row.ids) for row in rows if row.doc_id == SECRET_DOC_ID
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert_rows(corpus_pipeline.run(spark, empty_corpus), [])
