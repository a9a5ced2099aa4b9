import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from classgauge.llm import phrases, queries, queries_sql
from classgauge.llm.tables import read_table
from tests.llm.brute_force import top_phrases
from tests.llm.corpus import document, make_df, make_edge_case_documents, generate_text
from tests.support import assert_rows, executed_plans, get_physical_plan


def _expected_phrases(rows: list[tuple], *mining_args: int) -> list[tuple]:
    texts_by_lang = {}
    for _, text, lang, *_ in rows:
        texts_by_lang.setdefault("und" if lang is None else lang, []).append(text)
    return [
        (lang, *row)
        for lang, texts in texts_by_lang.items()
        for row in top_phrases(texts, *mining_args)
    ]


def test_strongest_phrases_match_reference_sql(spark, any_corpus, empty_corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{any_corpus}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.STRONGEST_PHRASES).to_arrow_table()
    result = queries.strongest_phrases(spark, any_corpus)
    assert result.columns == expected.column_names and (
        len(expected) > 0 or any_corpus == empty_corpus
    )
    assert_rows(result, expected)


def test_handles_edge_case_documents_with_low_min_count(spark, odd_corpus):
    result = phrases.mine_phrases(
        read_table(spark, odd_corpus, "documents"), top=500, min_count=3
    )
    assert_rows(result, _expected_phrases(make_edge_case_documents(), 500, 3))


@pytest.mark.parametrize(("top", "longest"), [(7, 5), (10_000, 3)])
def test_handles_overlaps_delimiters_nested_phrases_and_ties_at_cutoff(
    spark, as_if_large, top, longest
):
    rng = random.Random(0)
    parts = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "\U0001f600",
        "￮",
        "x y z",
        "c\x1cd\xa0",
        *".,\n\x0b",
        "\t",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    texts += [f"l{n} r{n}" for n in range(12)] * 8 + ["p q r s t u v"] * 8 + ["a " * 40]
    rows = [
        document(n, text, rng.choice(["en", None, "und"]) if n < 500 else "en")
        for n, text in enumerate(texts)
    ]
    result = phrases.mine_phrases(
        make_df(spark, rows), top, 4, longest, block_bytes=2**12
    )
    assert_rows(result, _expected_phrases(rows, top, 4, longest))


def test_prunes_prefixes_that_cannot_reach_top_k(spark, monkeypatch):
    extended_prefixes = set()
    original_extensions = phrases._extensions

    def spy_extensions(parents, *args):
        extended_prefixes.update(row.phrase for row in parents.collect())
        return original_extensions(parents, *args)

    monkeypatch.setattr(phrases, "_extensions", spy_extensions)
    texts = [generate_text(seed, 300) for seed in range(100)] + [
        "new york",
        "hong kong",
        "the rocky mountains",
    ] * 20
    rows = [document(doc_id, text) for doc_id, text in enumerate(texts)]
    result = phrases.mine_phrases(make_df(spark, rows), top=2, min_count=20)
    assert_rows(result, _expected_phrases(rows, 2, 20))
    assert "rocky" in extended_prefixes and extended_prefixes.isdisjoint(
        ["the", "of", "and"]
    )


def test_each_step_pushes_down_window_length_filter(spark):
    rows = [document(doc_id, "one two three four") for doc_id in range(3)]
    with executed_plans(spark) as plans:
        result = phrases.mine_phrases(
            make_df(spark, rows), top=5, min_count=3, longest=4
        )
    assert_rows(result, _expected_phrases(rows, 5, 3, 4))
    assert set(re.findall(r"GreaterThanOrEqual\(room,(\d)\)", "".join(plans))) == {
        "2",
        "3",
        "4",
    }


def test_saturated_filter_drops_no_phrases_and_windows_are_not_exploded(
    spark, monkeypatch
):
    monkeypatch.setattr(phrases, "_FILTER_WORDS", 1)
    prefixes = [*(f"w{n}" for n in range(300)), "a b", "c d e"]
    rows = [("en", prefix, 999, [9] * len(prefix.split())) for prefix in prefixes]
    parents = spark.createDataFrame(
        rows, "lang string, phrase string, n bigint, heads array<bigint>"
    )
    rows = [
        ("en", None, f"{prefix} z", len(prefix.split()) + 1, 5)
        for prefix in [*prefixes, "a", "c x"]
    ]
    extensions = phrases._extensions(
        parents, spark.createDataFrame(rows, phrases._WINDOWS_SCHEMA), 5
    )
    assert_rows(
        extensions.select("phrase", "a"), [(f"{prefix} z", 5) for prefix in prefixes]
    )
    assert "Generate" not in get_physical_plan(extensions)


def test_extension_step_avoids_joining_windows_and_hashes_each_prefix_once(spark):
    prefixes = ["a", "b c", "d e f", "g h i j"]
    rows = [("en", prefix, 999, [9] * len(prefix.split())) for prefix in prefixes]
    parents = spark.createDataFrame(
        rows, "lang string, phrase string, n bigint, heads array<bigint>"
    )
    rows = [
        ("en", None, f"{prefix} z", len(prefix.split()) + 1, 5)
        for prefix in [*prefixes, "b", "d x"]
    ]
    extensions = phrases._extensions(
        parents, spark.createDataFrame(rows, phrases._WINDOWS_SCHEMA), 5
    )
    plan = get_physical_plan(extensions)
    assert re.findall(r"Join type: (\w+)", plan) == ["Inner"] and plan.count(
        "xxhash64(lang"
    ) == len(prefixes)
    assert_rows(
        extensions.select("phrase", "a"), [(f"{prefix} z", 5) for prefix in prefixes]
    )


def test_scores_are_exact_beyond_64_bits(spark):
    a = 10**13 + 1
    n = 3 * 10**15 + 7
    left = 10**13 + 3
    right = 3 * 10**13 + 1
    score = phrases.exact_score(*map(F.lit, (a, n, left, right)))
    assert (
        spark.range(1).select(score).first()[0]
        == 1000 * a * n // (left * right)
        == 99_999
    )
