"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables. All stages
but the last return the ``documents`` schema. Extra columns are dropped, and empty input gives empty output.
Each stage's docstring describes how it handles nulls, long texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.llm import mixing, near_duplicates, quality, queries, secret_scan
from classgauge.llm.tables import StoredRows, read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates pass or fail together."""
    return quality.filter_by_quality(
        docs.select(*COLUMNS), queries.quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates: the lowest id, nulls last. Texts without words are kept."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return _with_char_count(secret_scan.redact_secrets(docs.select(*COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times. Documents without words are dropped.

    Null is treated as its own source, duplicate rows count separately, and each source's last copy may be truncated.
    """
    return _with_char_count(
        mixing.to_mixed_documents(
            mixing.mix_sources(docs.select(*COLUMNS), queries.SOURCE_WEIGHTS)
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids``, their count and digests for each row, even duplicates. Null and empty texts have no ids."""
    return queries.token_report(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the Parquet output of the previous stage."""
    result = None
    for _, stage in STAGES:
        stage_df = stage(
            spark,
            result.rows if result else read_table(spark, sf_dir, "documents"),
            sf_dir,
        )
        result = result.replaced_by(stage_df) if result else StoredRows(stage_df)
    return result.rows
