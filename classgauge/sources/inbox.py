"""Expose an input table as a directory that Spark's streaming file source can read."""

import math

from classgauge.sources.files import Location, escape_glob
from classgauge.sources.inputs import SCHEMAS, InputSource, read_table, get_table_path
from classgauge.sources.store import Workspace


def sync_inbox(
    workspace: Workspace,
    source: InputSource,
    name: str,
    num_loads: int,
    time_column: str | None = None,
) -> Location:
    """Return an append-only Parquet directory containing every row seen so far in an input table.

    A table that is already a directory is used in place. For a single-file table, rows missing from the
    workspace's ``inbox`` are appended there, split into ``num_loads`` loads ordered by ``time_column``.
    """
    spark = workspace.spark
    table = Location(spark, get_table_path(source, name))
    if not table.is_file():
        return table
    inbox = workspace.root / "inbox"
    new_rows = read_table(spark, source, name)
    num_partitions = max(new_rows.rdd.getNumPartitions(), 1)
    if inbox.exists():
        new_rows = new_rows.exceptAll(
            spark.read.schema(SCHEMAS[name]).parquet(escape_glob(inbox.path))
        )
    if (row_count := new_rows.count()) or not inbox.exists():
        sorted_rows = (
            new_rows.sortWithinPartitions(time_column) if time_column else new_rows
        )
        sorted_rows.write.option(
            "maxRecordsPerFile", math.ceil(row_count / num_partitions / num_loads)
        ).parquet(inbox.path, "append")
    return inbox
