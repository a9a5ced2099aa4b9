"""Read text files of any size in byte-range splits, so that multiple tasks can read one file in parallel.

A line belongs to the split in which it starts. A first pass counts the lines in each split, which gives every split
its file's header and its starting line number. The lines themselves are never shuffled.
"""

import codecs
import io
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classgauge.runtime import checkpoint
from classgauge.sources.tree import FILES_PER_TASK, list_text_files

SPLIT_BYTES = 32 * 2**20

_BYTES_PER_TASK = 32 * 2**20
_LINES_PER_BLOCK = 1000
_BLOCK_SCHEMA = "file_id bigint, run string, header binary, lines_before bigint, lines array<binary>"


def _read_split_lines(
    filesystem: fs.FileSystem, path: str, start: int, end: int
) -> list[bytes]:
    """Return the non-empty lines starting in a byte range, without LF or CRLF, or [] if the file is unreadable."""
    try:
        with io.BufferedReader(filesystem.open_input_file(path), 2**16) as stream:
            if start:
                stream.seek(start - 1)
                stream.readline(end - start + 1)
            data = stream.read(max(end - stream.tell(), 0))
            if data and not data.endswith(b"\n"):
                data += stream.readline()
    except (FileNotFoundError, PermissionError):
        return []
    data = data if start else data.removeprefix(codecs.BOM_UTF8)
    return list(filter(None, data.replace(b"\r\n", b"\n").split(b"\n")))


def read_line_blocks(spark: SparkSession, root: str, extension: str) -> DataFrame:
    """Read the files from ``list_text_files`` as blocks of non-empty lines, in bytes.

    Each block has its file's ``file_id``, ``run`` and ``header`` (the first line), its line offset in that file as
    ``lines_before``, and its ``lines``. Data appended after the listing is ignored. The read fails if a split's
    line count changes between the two passes, since subsequent lines would be misnumbered.
    """
    files_df, folder = list_text_files(spark, root, extension)
    (filesystem, base_path), size = folder.for_tasks(), F.col("size_bytes")
    num_files, total_bytes = files_df.agg(F.count("*"), F.sum(size)).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        num_files // FILES_PER_TASK,
        (total_bytes or 0) // _BYTES_PER_TASK,
    )

    @F.arrow_udf("count bigint, first binary")
    def get_split_stats(paths: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        ranges = zip(paths.to_pylist(), starts.to_pylist(), ends.to_pylist())
        split_lines = (
            _read_split_lines(filesystem, f"{base_path}/{path}", start, end)
            for path, start, end in ranges
        )
        stats = [(len(lines), lines[0] if lines else None) for lines in split_lines]
        return pa.array(stats, pa.struct({"count": pa.int64(), "first": pa.binary()}))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, split in enumerate(
                batch.select(["path", "start", "end", "count"]).to_pylist()
            ):
                lines = _read_split_lines(
                    filesystem,
                    f"{base_path}/{split['path']}",
                    split["start"],
                    split["end"],
                )
                if len(lines) != split["count"]:
                    raise OSError(
                        f"{base_path}/{split['path']} was changed while it was being read."
                    )
                blocks = pa.array(
                    batched(lines, _LINES_PER_BLOCK), pa.list_(pa.binary())
                )
                split_rows = batch.take(np.full(len(blocks), row_index))
                line_offsets = pc.add(
                    split_rows["lines_before"],
                    np.arange(len(blocks)) * _LINES_PER_BLOCK,
                )
                file_columns = split_rows.select(["file_id", "run", "header"])
                yield file_columns.append_column(
                    "lines_before", line_offsets
                ).append_column("lines", blocks)

    splits_df = files_df.filter(size > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(SPLIT_BYTES)))
    )
    splits_df = splits_df.withColumn("end", F.least(F.col("start") + SPLIT_BYTES, size))
    splits_df = splits_df.repartition(num_tasks, "file_id", "start")
    cumulative_window = Window.partitionBy("file_id").orderBy("start")
    offsets_df = splits_df.withColumn(
        "found", get_split_stats("path", "start", "end")
    ).select(
        *("file_id", "run", "path", "start", "end", "found.count"),
        F.first("found.first", ignorenulls=True)
        .over(cumulative_window)
        .alias("header"),
        (F.sum("found.count").over(cumulative_window) - F.col("found.count")).alias(
            "lines_before"
        ),
    )
    return checkpoint(offsets_df.repartition(num_tasks, "file_id", "start")).mapInArrow(
        read_blocks, _BLOCK_SCHEMA
    )
