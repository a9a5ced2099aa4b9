import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from classgauge.llm import alignment, queries, token_links
from classgauge.llm.byte_tokens import (
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)
from classgauge.llm.pieces import read_tokenizer_file
from tests.llm.brute_force import sha256
from tests.llm.corpus import make_df, make_documents, generate_text, read_texts
from tests.support import assert_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def groups_of():
    """Reference aligner that runs both tokenizer libraries on the full text and returns pairs of token id lists."""
    tokenizer_a = Tokenizer.from_buffer(read_tokenizer_file(queries.BYTE_LEVEL_MODEL))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        b_ids = tokenizer_b.encode(text or "")
        b_bytes = list(map(get_piece_bytes, b_ids))
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        a_ends, b_ends = (
            {
                end: count
                for count, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in (encoded.tokens, b_bytes)
        )
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return [
            (a_ids[a_ends[s] : a_ends[e]], b_ids[b_ends[s] : b_ends[e]])
            for s, e in zip(boundaries, boundaries[1:])
        ]

    return align_text


def test_report_matches_full_text_alignment(spark, any_corpus, groups_of):
    docs = [(doc_id, groups_of(text)) for doc_id, text in read_texts(any_corpus)]
    counts = Counter((a[-1], b[-1]) for _, groups in docs for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    expected = []
    for doc_id, groups in docs:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        support = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
        )
        sums = sum(count == max_count for count, max_count in support), sum(
            count for count, _ in support
        )
        expected.append((doc_id, *sizes, *sums, serialized and sha256(serialized)))
    assert_rows(queries.token_alignment(spark, any_corpus), expected)


@pytest.mark.parametrize(
    ("range_bytes", "fan_in"),
    [(3, 4), (40, 2), (alignment.RANGE_BYTES, alignment.FAN_IN)],
)
def test_byte_ranges_can_split_groups_tokens_and_characters(
    spark, groups_of, range_bytes, fan_in
):
    rng = random.Random(0)
    parts = [
        *"   \n\r\t\x85\xa0 　aé😀日7;\0",
        " " * 19,
        "the",
        "'s",
        "ing",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(1500)]
    texts += [
        generate_text(1, 60),
        generate_text(1, 60),
        f"{generate_text(2, 30)}▁{generate_text(3, 30)}",
        "z" * 300,
        " ",
        None,
    ]
    tokenizers = load_byte_level_tokenizer(
        queries.BYTE_LEVEL_MODEL
    ), load_sentencepiece_tokenizer(queries.SENTENCEPIECE_MODEL)
    expected = []
    for doc_id, groups in enumerate(map(groups_of, texts)):
        a = [group[0] for group in groups]
        b = [group[1] for group in groups]
        expected.append(
            (doc_id, sum(a, []), list(map(len, a)), sum(b, []), list(map(len, b)))
        )
    assert_rows(
        alignment.align_tokens(
            make_df(spark, make_documents(texts)), *tokenizers, range_bytes, fan_in
        ),
        expected,
    )


def test_compose_is_associative_and_has_identity(spark):
    rng = random.Random(0)

    def make_fragment() -> tuple:
        num_groups = rng.randint(1, 4)
        a_sizes = rng.choices(range(3), k=num_groups)
        b_sizes = rng.choices(range(3), k=num_groups)
        a_ids = rng.sample(range(99), sum(a_sizes))
        b_ids = rng.sample(range(99), sum(b_sizes))
        return a_ids, a_sizes, b_ids, b_sizes, rng.random() < 0.9

    fragment_type = spark.range(1).select(alignment.empty_fragment()).dtypes[0][1]
    triples_df = spark.createDataFrame(
        [([make_fragment() for _ in "xyz"],) for _ in range(100)],
        f"own array<{fragment_type}>",
    )
    (x, y, z), compose, empty = (
        (F.col("own")[n] for n in range(3)),
        alignment.compose,
        alignment.empty_fragment(),
    )
    monoid_laws = (
        compose(compose(x, y), z) == compose(x, compose(y, z)),
        compose(empty, x) == x,
        compose(x, empty) == x,
    )
    assert set(
        to_sorted_tuples(
            triples_df.select(*monoid_laws).toDF("associative", "left", "right")
        )
    ) == {(True, True, True)}


def test_tied_links_all_rank_best_and_unknown_links_add_no_support(spark):
    links_df = spark.createDataFrame(
        [([1 << 32 | 7, 2 << 32 | 7] * 2 + [3 << 32 | 7],), ([],)],
        "links array<bigint>",
    )
    counts_df = token_links.count_links(links_df)
    assert to_sorted_tuples(counts_df) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
    ]
    with_unknown_df = links_df.select(
        F.array_append("links", F.lit(9).cast("bigint")).alias("links")
    )
    assert to_sorted_tuples(
        with_unknown_df.select(token_links.link_support(counts_df).alias("own")).select(
            "own.*"
        )
    ) == [(0, 0), (4, 9)]


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="no plain byte-level"):
        load_byte_level_tokenizer("word_bpe_49k.json")
