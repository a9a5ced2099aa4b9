"""Small test corpora. All texts, addresses, numbers and credentials here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classgauge.llm.tables import SCHEMAS

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "block body cell count digest document entities ids kept key node offset rank root score size slice spans start"
    " taken target vector verdict"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_STOP_WORDS = "the of and to in is that with".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return " ".join(
        generate_word() + ("." if i % 12 == 11 else "") for i in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    return [
        *(
            document(
                100 + n,
                generate_text(100 + n, 60 + 9 * n),
                source=("web", "Wiki", "émigré")[n % 3],
            )
            for n in range(30)
        ),
        document(1, base_text),
        document(1, base_text),
        document(2, base_text, source=None),
        document(-3, replace_random_words(base_text, 3, 1).upper(), lang=None),
        document(4, None, None, None),
        document(5, ""),
        document(6, " \t\r\n\x0b\x0c "),
        document(7, long_text),
        document(
            8, f"{generate_text(8, 70)} {long_text[5000:5600]}\n{generate_text(9, 40)}"
        ),
        document(9, "x" * 70_000),
        document(10, "spam and eggs\n" * 300),
        document(11, "  ▁a▁ ▁▁b \x00﻿😀 ﬁ① É ß\x1c日本語\r\n  " * 8),
        document(12, generate_text(12, 80)),
        document(12, generate_text(13, 90)),
        document(None, generate_text(14, 75)),
        document(None, generate_text(15, 65)),
        document(None, None),
        document(
            2**62,
            f'😀 {generate_text(16, 90)} ann@mail.example.org token = "k3Zq8LmW0pXr5TbN7vYc" {generate_text(17, 30)}',
        ),
        document(18, "12 + 34"),
    ]


def write_table(corpus_dir: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows as a Parquet table with ``CONFLICTING_COLUMNS`` appended, and return the corpus directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(rows), pa.string())
        )
    pq.write_table(table, corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


def make_df(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table_name])


def make_documents(texts: list[str | None]) -> list[tuple]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def read_texts(corpus_dir: str) -> list[tuple[int | None, str | None]]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
