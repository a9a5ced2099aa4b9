"""Two incremental update strategies for keyed tables: partition overwrite and bucketed append.

A table's ``combine`` function reduces any mix of existing and new rows to one row per key. It must be commutative
and associative (e.g. minimum or latest record), so the result doesn't depend on how the input is split into loads.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classgauge.runtime import checkpoint, collect_bounded, get_state_partition_count
from classgauge.sources.files import Location
from classgauge.sources.store import Table

CombineFn = Callable[[DataFrame], DataFrame]


def merge_partitions(
    table: Table,
    df: DataFrame,
    combine: CombineFn,
    partition_column: str,
    touched: list[str] | None = None,
) -> None:
    """Upsert ``df`` by rewriting only the affected partitions. Suited to keys that cluster, e.g. by time.

    ``combine`` must be idempotent if rows can be replayed after an interruption. If the distinct values of
    ``partition_column`` in ``df`` are already known, pass them as ``touched``.
    """
    if touched is None:
        df = checkpoint(df)
        touched = [
            row[0]
            for row in collect_bounded(
                df.select(partition_column).distinct(),
                f"values of {partition_column} in a load",
            )
        ]
    if table.exists():
        table.finish_swap()
        df = table.read().filter(F.col(partition_column).isin(touched)).unionByName(df)
    table.replace_partitions(combine(df), partition_column, touched)


class BucketedTable(Table):
    """An append-only bucketed Spark table. Suited to scattered keys, where every load would touch all partitions.

    Joins and aggregations on ``keys`` don't shuffle the stored rows, so each load shuffles only its own.
    The bucket count is fixed by the first load, based on the session's number of shuffle partitions.
    """

    def __init__(self, root: Location, *keys: str):
        super().__init__(root)
        self.keys = list(keys)

    @cached_property
    def buckets(self) -> int:
        return (
            self.layout()["buckets"]
            if self.exists()
            else get_state_partition_count(self.root.spark)
        )

    def declare(self, schema: StructType, **metadata: object) -> None:
        super().declare(schema, buckets=self.buckets, **metadata)

    def read(self, load: str | None = None) -> DataFrame:
        if load is not None:
            return super().read(load)
        columns_ddl = StructType.fromJson(self.layout()["schema"]).toNullable().toDDL()
        keys = ", ".join(self.keys)
        location = re.sub(r"(['\\])", r"\\\1", self.root.qualified())
        with self._catalogue_entry() as table_name:
            self.root.spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup true)"
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.root.spark.table(table_name)

    def without_stored(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table. Keys in ``df`` must be unique."""
        if not self.exists():
            return df
        return (
            self._dealt(df).join(self.read(), self.keys, "left_anti").select(df.columns)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, *self.keys)

    def _write(
        self, df: DataFrame, folder: Location, partition_by: Sequence[str]
    ) -> None:
        writer = (
            self._dealt(df).write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
        )
        with self._catalogue_entry() as table_name:
            writer.saveAsTable(table_name, "parquet", path=folder.qualified())

    @contextmanager
    def _catalogue_entry(self) -> Iterator[str]:
        """Yield a unique catalog table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
        """
        table_name = f"spark_catalog.default.classgauge_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.root.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
