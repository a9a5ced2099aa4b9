"""Distributed reads and writes of directory trees laid out as ``root/label/name.jpg``.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``.
Those files must be included here, so listing uses the custom data source in ``tree_source`` instead.
"""

import json
import posixpath
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classgauge.functions.paths import get_extension
from classgauge.runtime import checkpoint, register_data_source
from classgauge.sources.files import STAGING, SUPERSEDED, Location
from classgauge.sources.tree_source import (
    ClassFoldersDataSource,
    list_top_level_folders,
)

FILES_PER_TASK = 5000

_BYTES_PER_BATCH = 32 * 2**20
_BYTE_ORDER_MARK = r"\A\uFEFF"
# Lookback that allows for file system clock skew and for long uploads timestamped before they become visible.
_OVERLAP_SECONDS = 3600


def read_class_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return one class per folder directly under ``root``, using the folder name as label and display name."""
    labels = pa.array(
        list_top_level_folders(*Location(spark, root).for_tasks()), pa.string()
    )
    return spark.createDataFrame(pa.table({"label": labels, "display_name": labels}))


def file_contents(spark: SparkSession, root: str, path: str = "path") -> Column:
    """Return the bytes of the file at each relative path, or null if there is no path or the file is unreadable."""
    filesystem, base_path = Location(spark, root).for_tasks()

    def read_file(relative_path: str) -> bytes | None:
        try:
            with filesystem.open_input_file(f"{base_path}/{relative_path}") as stream:
                return stream.read()
        except (FileNotFoundError, PermissionError):
            return None

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            buffer, buffered_bytes = [], 0
            for relative_path in paths.to_pylist():
                if buffered_bytes > _BYTES_PER_BATCH:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
                buffer.append(read_file(relative_path) if relative_path else None)
                buffered_bytes += len(buffer[-1] or b"")
            yield pa.array(buffer, pa.binary())

    return read_contents(path)


def _prepare_source_options(spark: SparkSession, root: str) -> dict:
    """Register and configure the ``class_folders`` data source, and return its read options for ``root``."""
    root_dir = Location(spark, root)
    if not root_dir.exists() or root_dir.is_file():
        raise FileNotFoundError(f"No folder at {root}.")
    register_data_source(spark, ClassFoldersDataSource)
    # Without this setting, Spark rejects any Python data source that implements filter pushdown.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return {
        "format": ClassFoldersDataSource.name(),
        "path": root_dir.uri(),
        "tasks": spark.sparkContext.defaultParallelism,
    }


def _path_id() -> Column:
    return F.shiftrightunsigned(F.xxhash64("path"), 1).alias("file_id")


def repartition_by_path(files_df: DataFrame, count: int) -> DataFrame:
    """Range-partition ``count`` files evenly by ``path`` and sort within each partition.

    In any other order, a tree too large for the file system cache has its directories re-fetched for every file.
    """
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism, count // FILES_PER_TASK
    )
    return files_df.repartitionByRange(num_partitions, "path").sortWithinPartitions(
        "path"
    )


def list_files(spark: SparkSession, root: str, *wanted: Column) -> DataFrame:
    """Snapshot the ``file_id``, ``path``, ``modified_at`` and ``size_bytes`` of the files under ``root``.

    The result is evenly partitioned. ``wanted`` are predicates on the columns of ``ClassFoldersDataSource`` and are
    pushed down to the listing. ``file_id`` is a hash of the relative path, so it is stable when the tree grows or
    moves. On a hash collision, the newer file gets a negative ID from a second hash.
    """
    listing_df = reduce(
        DataFrame.where, wanted, spark.read.load(**_prepare_source_options(spark, root))
    )
    files_df = checkpoint(
        listing_df.select(_path_id(), "path", "modified_at", "size_bytes")
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("file_id").orderBy("modified_at", "path")
        )
        == 1
    )
    file_id = F.when(is_first, F.col("file_id")).otherwise(
        F.xxhash64(F.md5("path")).bitwiseOR(-(2**63))
    )
    return checkpoint(
        repartition_by_path(files_df.withColumn("file_id", file_id), files_df.count())
    )


def read_file_tree(spark: SparkSession, root: str, *wanted: Column) -> DataFrame:
    """Read the files from ``list_files`` with the schema of the ``image_files`` table.

    File bytes are read only if ``content`` is selected. Unreadable files have null content.
    """
    return (
        list_files(spark, root, *wanted)
        .drop("size_bytes")
        .withColumn("content", file_contents(spark, root))
    )


def stream_file_tree(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Stream the ``file_id``, ``path`` and ``modified_at`` of files that arrive directly in a top-level folder.

    If ``folders`` is given, only those are listed. Files should be moved into place once fully written. A file that
    arrived shortly before a micro-batch, or is modified later, is emitted again in the next one.
    """
    options = {} if folders is None else {"folders": json.dumps(list(folders))}
    files_df = spark.readStream.load(
        **_prepare_source_options(spark, root),
        **options,
        overlapSeconds=_OVERLAP_SECONDS,
    )
    return files_df.select(_path_id(), "path", "modified_at")


def list_text_files(
    spark: SparkSession, root: str, extension: str
) -> tuple[DataFrame, Location]:
    """List files at or under ``root`` like ``list_files``, adding ``run``, and return them with their base directory.

    ``extension`` is matched case-insensitively. Files in this library's staging and superseded directories are
    excluded. A file's run is the name of its parent directory, which may also be a Hive-style partition,
    ``run=NAME`` or ``model=NAME``, as in this library's own output.
    """
    base = Location(spark, root)
    if base.is_file():
        filesystem, path = base.for_tasks()
        info = filesystem.get_file_info(path)
        base = Location(spark, base.qualified()).parent
        entry = pa.table(
            {
                "path": [info.base_name],
                "modified_at": [info.mtime],
                "size_bytes": [info.size],
            }
        )
        files_df = (
            spark.createDataFrame(entry)
            .select(_path_id(), "*")
            .filter(get_extension(F.col("path")) == extension)
        )
    else:
        files_df = list_files(spark, root, F.col("extension") == extension)
    segments = F.split("path", "/")
    parent_name = F.coalesce(F.try_element_at(segments, F.lit(-2)), F.lit(base.name))
    encoded_run = F.replace(
        F.regexp_substr(parent_name, F.lit("(?<=^run=|^model=).*")),
        F.lit("+"),
        F.lit("%2B"),
    )
    current_df = files_df.filter(
        ~F.arrays_overlap(segments, F.lit([STAGING, SUPERSEDED]))
    )
    return (
        current_df.withColumn(
            "run", F.coalesce(F.try_url_decode(encoded_run), parent_name)
        ),
        base,
    )


def read_text_files(
    spark: SparkSession, root: str, extension: str, id_column: str
) -> DataFrame:
    """Read each small UTF-8 file from ``list_text_files`` as a row: stable ID, ``run``, ``written_at``, ``body``."""
    files_df, folder = list_text_files(spark, root, extension)
    text = F.make_valid_utf8(file_contents(spark, folder.path).cast("string"))
    body = F.regexp_replace(text, _BYTE_ORDER_MARK, "").alias("body")
    return files_df.select(
        F.col("file_id").alias(id_column),
        "run",
        F.col("modified_at").alias("written_at"),
        body,
    )


def write_file_tree(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its relative ``path`` under a new directory; return the rows minus ``content``.

    Rows without a path write nothing, and rows with null content only create the parent directory.
    Task retries are idempotent: they write the same bytes to the same paths.
    """
    filesystem, base_path = Location(files_df.sparkSession, root).for_tasks()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            for folder in {posixpath.dirname(path) for path in paths if path}:
                if ".." in folder.split("/"):
                    raise ValueError(f"A path leads out of {base_path}.")
                filesystem.create_dir(f"{base_path}/{folder}")
            for path, content in zip(paths, batch["content"]):
                if path and content.is_valid:
                    with filesystem.open_output_stream(
                        f"{base_path}/{path}", compression=None
                    ) as stream:
                        stream.write(content.as_buffer())
            yield batch.drop_columns("content")

    return checkpoint(files_df.mapInArrow(write_files, files_df.drop("content").schema))
