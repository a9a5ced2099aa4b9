import zlib
from functools import reduce

import numpy as np
import pytest

from classgauge.llm import language, queries
from classgauge.llm.tables import read_table
from classgauge.runtime import TooLargeError
from tests.llm.corpus import (
    document,
    make_df,
    make_documents,
    generate_text,
    read_texts,
    write_table,
)
from tests.support import assert_rows, get_physical_plan, read_rows, to_sorted_tuples


def _is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def _predict_languages(
    spark, model: language.LanguageModel, texts: list[str | None]
) -> list:
    predictions_df = make_df(spark, make_documents(texts)).select(
        "doc_id", language.predict_language(model)
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_classifies_held_out_documents_without_shuffle(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    predictions_df = queries.document_languages(spark, sample)
    assert "Exchange" not in get_physical_plan(predictions_df)
    held_out = predictions_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == set(filter(_is_held_out, labels))
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.05


def test_edge_case_rows_get_known_language_or_undetermined(
    spark, odd_corpus, empty_corpus
):
    predictions = queries.document_languages(spark, odd_corpus).toArrow()
    expected = [
        (
            doc_id,
            _is_held_out(doc_id),
            "en" if any(map(str.isalpha, text or "")) else "und",
        )
        for doc_id, text in read_texts(odd_corpus)
    ]
    assert_rows(predictions.select(["doc_id", "held_out", "lang_pred"]), expected)
    assert all(0 <= score <= 1 for (score,) in to_sorted_tuples(predictions, "score"))
    assert queries.document_languages(spark, empty_corpus).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        document(n, generate_text(n, 30), "leak" if _is_held_out(n) else "en")
        for n in range(40)
    ]
    predictions_df = queries.document_languages(
        spark, write_table(tmp_path, "documents", rows)
    )
    assert set(to_sorted_tuples(predictions_df, "lang_pred")) == {("en",)}


def test_rejects_unseen_script(spark, sample):
    model = language.fit_language_model(read_table(spark, sample, "documents"))
    assert all(
        list(model.languages).count(lang) > 1 for lang in ("de", "en", "es", "fr")
    )
    (prediction,) = _predict_languages(
        spark, model, ["это предложение написано совсем другими буквами"]
    )
    assert prediction.rejected and prediction.lang in model.languages


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = language.fit_language_model(
        make_df(spark, [document(1, "same words", "b"), document(2, "same words", "a")])
    )
    assert [
        prediction.lang
        for prediction in _predict_languages(
            spark, tied_model, ["same words", "42", None]
        )
    ] == ["a", "und", "und"]
    assert tuple(
        *_predict_languages(
            spark, language.fit_language_model(make_df(spark, [])), ["words"]
        )
    ) == ("und", 0.0, True)


def test_scores_match_reference_cosine_similarity(spark):
    def count_ngrams(text: str) -> np.ndarray:
        code_points = [ord(char) * char.isalpha() for char in f"  {text.lower()}  "]
        ngrams = (
            code_points[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(code_points) - size + 1)
        )
        hashes = [
            reduce(lambda acc, x: (acc + x) * 0x9E3779B1 % 2**32, ngram, 0)
            for ngram in ngrams
        ]
        return np.bincount(np.array(hashes) >> 17, minlength=2**15)[1:]

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    def compute_tfidf(text: str) -> np.ndarray:
        return normalize(
            (np.log(np.maximum(count_ngrams(text), 1)) + (count_ngrams(text) > 0)) * idf
        )

    train_texts = {
        "aa": [generate_text(1, 30), generate_text(2, 9), generate_text(2, 9)],
        "bb": ["Größe, 12 Äpfel", "schwer zu wiegen"],
    }
    idf = 1 + np.log(
        6
        / (
            1
            + sum(
                count_ngrams(text) > 0
                for texts in train_texts.values()
                for text in texts
            )
        )
    )
    centroids = {
        lang: normalize(sum(map(compute_tfidf, texts)))
        for lang, texts in train_texts.items()
    }
    rows = [
        document(1, text, lang) for lang, texts in train_texts.items() for text in texts
    ]
    test_texts = [generate_text(3, 20), "schwere ÄPFEL"]
    model = language.fit_language_model(make_df(spark, rows), clusters=1)
    for text, prediction in zip(
        test_texts, _predict_languages(spark, model, test_texts)
    ):
        score, lang = max(
            (compute_tfidf(text) @ centroid, lang)
            for lang, centroid in centroids.items()
        )
        assert (prediction.lang, prediction.score) == (
            lang,
            pytest.approx(score, abs=1e-5),
        )


def test_fits_hundreds_of_languages_with_duplicate_rows(spark):
    rows = [document(7, "совсем другие буквы", "ru")] * 5000
    rows += [document(n, chr(0x4E00 + n) * 3, f"lang {n}") for n in range(256)]
    model = language.fit_language_model(
        make_df(spark, rows).coalesce(2), clusters=1, seed_documents=1
    )
    assert len(model.languages) == 257
    assert [
        prediction.lang
        for prediction in _predict_languages(spark, model, ["другие", "\u4e05" * 3])
    ] == ["ru", "lang 5"]
    with pytest.raises(TooLargeError, match="more than 2 languages"):
        language.fit_language_model(make_df(spark, rows), max_model_bytes=2**20)
