import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from classgauge.llm import pieces, queries
from tests.llm.brute_force import sha256
from tests.llm.corpus import make_df, make_documents, read_texts
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.load_model(queries.SENTENCEPIECE_MODEL)


def test_piece_round_trip_matches_sentencepiece(spark, any_corpus, model):
    tokeniser = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text in read_texts(any_corpus):
        ids = tokeniser.encode(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(tokeniser.decode(ids)),
            )
        )
    assert_rows(queries.piece_round_trip(spark, any_corpus), expected)


def test_repeated_whitespace_markers_and_rare_characters_round_trip_across_blocks(
    spark, model
):
    rng = random.Random(0)
    parts = [*"  ▁\n\r\taé😀7;", " " * 19, "the", "ing", "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    tokeniser = SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode(
        make_df(spark, make_documents(texts)), model, block_bytes=4096
    )
    expected = [
        (n, tokeniser.encode(text), text.replace("▁", " "))
        for n, text in enumerate(texts)
    ]
    assert_rows(encoded.withColumn("text", pieces.decode("ids", model)), expected)


def test_null_ids_decode_to_null(spark, model):
    assert (
        spark.range(1)
        .select(pieces.decode(F.lit(None).cast("array<int>"), model))
        .first()[0]
        is None
    )


def test_rejects_model_with_piece_crossing_word_boundary(model, tmp_path):
    # The piece is deliberately corrupted for this test.
    (tmp_path / "crossing.model").write_bytes(
        model.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="cross white space"):
        pieces.load_model("crossing.model", str(tmp_path))
