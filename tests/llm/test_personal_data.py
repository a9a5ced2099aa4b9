"""All addresses and numbers in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from pathlib import Path

from classgauge.llm import personal_data, queries
from classgauge.llm.tables import read_table
from classgauge.runtime import get_shared_dir
from tests.llm.brute_force import PERSONAL_DATA_RULES, summarise_spans
from tests.llm.corpus import (
    make_df,
    make_documents,
    generate_text,
    read_texts,
    write_table,
)
from tests.support import assert_rows, get_physical_plan


def _assert_base_spans(spark, corpus_dir: str) -> None:
    expected = [
        (doc_id, *summarise_spans(text, PERSONAL_DATA_RULES))
        for doc_id, text in read_texts(corpus_dir)
    ]
    assert_rows(queries.personal_data_spans(spark, corpus_dir).drop("spans"), expected)


def _sanitise_texts(spark, texts: list[str]) -> list[str]:
    return [
        row.text
        for row in sorted(
            personal_data.sanitise(make_df(spark, make_documents(texts))).collect()
        )
    ]


def test_personal_data_spans_match_brute_force(spark, any_corpus):
    _assert_base_spans(spark, any_corpus)


def test_handles_adjacent_overlapping_and_failed_matches(spark, tmp_path):
    parts = [
        "a@b.c",
        *"_.@ -+😀1",
        "255.",
        "256.",
        "0007.",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)]
    texts += [
        "9" * 30 + ".1.1.1",
        "1.2.3.4.5.6.7.8",
        "1 " * 50_000,
        "x@" + "a." * 30_000,
        "é 10.0.0.1 " * 5000,
    ]
    _assert_base_spans(spark, write_table(tmp_path, "documents", make_documents(texts)))


def test_quasi_identifiers_are_generalised_or_removed(spark, tmp_path, as_if_large):
    sensitive_texts = [
        f"{generate_text(n, 30)} Quixley of Marlowvale the nurse, ann@mail.example.org"
        for n in range(4)
    ]
    duplicate_texts = ["Zanzor wrote to bob@mail.example.org"] * 5
    clean_texts = [
        f"{generate_text(n, 30)} the nurse of the market" for n in range(10, 60)
    ]
    corpus_dir = write_table(
        tmp_path,
        "documents",
        make_documents([*sensitive_texts, *duplicate_texts, *clean_texts]),
    )
    result = personal_data.sanitise(read_table(spark, corpus_dir, "documents"))
    assert "Python" not in get_physical_plan(result)
    rows = sorted(result.collect())
    assert [row.text for row in rows[:4]] == [
        f"{generate_text(n, 30)} [REMOVED] of Mar* the nurse, [EMAIL]" for n in range(4)
    ]
    assert [span.kind for span in rows[0].spans] == ["removed", "generalised", "email"]
    assert [row.text for row in rows[4:]] == [
        "[REMOVED] [REMOVED] to [EMAIL]"
    ] * 5 + clean_texts


def test_protects_rare_entities_and_keeps_incidentally_cooccurring_terms(spark):
    rare_email_text = "Zanzor the nurse, bob@mail.example.org"
    rare_ip_texts = ["Quixley at 10.0.0.1", "the Quixley at 10.0.0.1"]
    clean_texts = ["the nurse"] * 2 + ["at the market"] * 2000
    expected = [
        "[REMOVED] the nurse, [EMAIL]",
        "[REMOVED] at [IP]",
        "the [REMOVED] at [IP]",
    ]
    assert (
        _sanitise_texts(spark, [rare_email_text, *rare_ip_texts, *clean_texts])
        == expected + clean_texts
    )


def test_name_is_sanitised_regardless_of_distance_from_entity(spark):
    gaps = [" ".join(["the"] * n_words) for n_words in (1, 2, 3, *range(500, 507))]
    sensitive_texts = [f"Quixley {gap} ann@mail.example.org" for gap in gaps]
    clean_texts = ["the market"] * 200
    assert (
        _sanitise_texts(spark, sensitive_texts + clean_texts)
        == [f"[REMOVED] {gap} [EMAIL]" for gap in gaps] + clean_texts
    )


def test_term_offsets_are_correct_around_adjacent_and_overlapping_entities(spark):
    texts = ["😀 Quixley10.0.0.1 the a@10.0.0.2.org Zanzor"] * 5
    clean_texts = ["the market"] * 100
    assert (
        _sanitise_texts(spark, texts + clean_texts)
        == ["😀 [REMOVED][IP] the [EMAIL] [REMOVED]"] * 5 + clean_texts
    )


def test_grouping_pruning_and_slicing_preserve_entity_term_pairs(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "_PAIRS_PER_SLICE", 7)
    rng = random.Random(0)
    bodies = [generate_text(rng.randrange(150), 12) for _ in range(300)]
    addresses = [
        [f"10.0.0.{rng.randrange(120)}" for _ in range(rng.randrange(4))]
        for _ in bodies
    ]
    addresses = [
        doc_ips + [address.replace("10.", "11.") for address in doc_ips[:1]]
        for doc_ips in addresses
    ]
    texts = [", ".join([body, *doc_ips]) for body, doc_ips in zip(bodies, addresses)]
    term_doc_freq = Counter(
        term for body in bodies for term in set(re.findall("[a-z]+", body))
    )
    entity_doc_freq = Counter(
        address for doc_ips in addresses for address in set(doc_ips)
    )
    pair_doc_freq = Counter(
        (address, term)
        for body, doc_ips in zip(bodies, addresses)
        for address in set(doc_ips)
        for term in set(re.findall("[a-z]+", body))
    )

    def compute_disclosure(address: str, term: str) -> float:
        prior = entity_doc_freq[address] / len(texts)
        return 1 - math.log(
            (pair_doc_freq[address, term] + prior) / (term_doc_freq[term] + 1)
        ) / math.log(prior)

    expected = [
        [
            term.span()
            for term in re.finditer("[a-z]+", body)
            if any(compute_disclosure(ip, term[0]) > 0.7 for ip in doc_ips)
        ]
        for body, doc_ips in zip(bodies, addresses)
    ]
    rows = sorted(
        personal_data.sanitise(
            make_df(spark, make_documents(texts)), max_disclosure=0.7
        ).collect()
    )
    assert any(expected)
    assert [
        [(span.start, span.end) for span in row.spans if span.kind != "ip"]
        for row in rows
    ] == expected


def test_skewed_joins_are_split_and_no_raw_text_remains_in_scratch(spark, split_joins):
    texts = [
        f"Quixley ann@mail.example.org{'!' * (n % 60)}{'?' * (n // 60)}"
        for n in range(3000)
    ]
    docs = make_df(
        spark, make_documents([*texts, *texts[:1] * 6000, *["the market"] * 9000])
    ).repartition(8)
    existing_dirs = set(Path(get_shared_dir(spark)).glob("scratch-*"))
    assert split_joins(lambda: personal_data.sanitise(docs)) >= {
        "entity",
        "form",
        "group",
        "digest",
    }
    (remaining_dir,) = (
        set(Path(get_shared_dir(spark)).glob("scratch-*")) - existing_dirs
    )
    assert (
        spark.read.parquet(str(remaining_dir))
        .filter("text NOT LIKE '[REMOVED] [EMAIL]%'")
        .isEmpty()
    )
