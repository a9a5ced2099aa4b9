"""Read the corpus tables, and materialize intermediate tables in storage shared by all executors."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classgauge.runtime import session_settings
from classgauge.sources.files import escape_glob
from classgauge.sources.store import ScratchFolder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# A row can be several megabytes, so check the writer's buffer size often and keep row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
# Writing a table truncates its lineage, so the upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which is expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Return a null-safe join key that identifies rows by ``doc_id`` and ``text``. It sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    ).alias("document")


class StoredRows:
    """A DataFrame materialized to a new scratch folder in shared storage, so it survives executor loss."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._folder = ScratchFolder(spark)
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_WRITE_OPTIONS).parquet(self._folder.path)
        self.rows = spark.read.schema(df.schema).parquet(escape_glob(self._folder.path))

    def discard(self) -> None:
        """Delete this table's scratch folder. Call only when the rows will not be read again."""
        self._folder.discard()

    def replaced_by(self, df: DataFrame) -> "StoredRows":
        """Materialize ``df``, which must be the last consumer of this table, and then discard this table."""
        replacement = StoredRows(df)
        self.discard()
        return replacement


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a compressed table in shared storage and read it back."""
    return StoredRows(df).rows


Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    Adaptive query execution only splits a skewed join key when both sides are plain shuffles, so materialize
    an aggregate before joining it back to its source rows.
    """

    def store(df: DataFrame) -> DataFrame:
        table = StoredRows(df)
        exit_stack.callback(table.discard)
        return table.rows

    with ExitStack() as exit_stack:
        yield store
