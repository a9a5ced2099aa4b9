"""Job output storage: plain directories at fixed paths, compatible with any Parquet reader.

Output is written under ``_staging`` and then renamed into place, so a job that fails mid-write leaves the last
complete table readable. Output replaced by a rerun is archived in ``_superseded`` and is never deleted.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classgauge.runtime import run_concurrently, get_shared_dir
from classgauge.sources.files import (
    LAYOUT,
    STAGING,
    SUPERSEDED,
    Journal,
    Location,
    escape_glob,
)

# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingOutputError(LookupError):
    """Raised when required output was never written or its write did not complete."""


def _new_version_name() -> str:
    return f"version={uuid.uuid4().hex}"


@contextmanager
def delivering(root: Location, *names: str) -> Iterator[Location]:
    """Yield a staging directory and, on success, replace the ``names`` in ``root`` with the staged versions.

    All existing entries are archived before any new one is moved in, so readers never see a mix of two runs.
    """
    version = _new_version_name()
    staging_dir = root / STAGING / version
    yield staging_dir
    for name in names:
        if (root / name).exists():
            (root / name).move_to(root / SUPERSEDED / name / version)
    for name in names:
        if (staging_dir / name).exists():
            (staging_dir / name).move_to(root / name)


class Table:
    """A Parquet directory with a stored schema, so empty tables and unusual partition values read back correctly.

    Partition columns must not be null. Concurrent writers are not supported.
    """

    def __init__(self, root: Location):
        self.root, self.path = root, root.path
        self._staging, self._superseded = (
            root.parent / folder / root.name for folder in (STAGING, SUPERSEDED)
        )

    def exists(self) -> bool:
        return (self.root / LAYOUT).exists()

    def layout(self) -> dict:
        """Return the table metadata: ``schema``, ``partition_by`` and any extra properties set by the writer."""
        if not self.exists():
            raise MissingOutputError(f"No finished table at {self.path}.")
        return json.loads((self.root / LAYOUT).read_bytes())

    def declare(self, schema: StructType, **properties: object) -> None:
        """Create an empty table for appends or a streaming sink if it doesn't already exist."""
        if not self.exists():
            _write_table_metadata(self.root, schema, **properties)

    def superseded_folders(self) -> list[str]:
        """Return the paths of archived table versions, which are safe to delete at any time."""
        return [
            (self._superseded / name).path
            for name in self._superseded.names("version=*")
        ]

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read the whole table, or only the rows appended under ``load_id``."""
        meta = self.layout()
        schema = StructType.fromJson(meta["schema"])
        folder = self.root if load_id is None else self.load_folder(load_id)
        df = self.root.spark.read.schema(schema).parquet(escape_glob(folder.path))
        return (
            df.fillna("", meta["partition_by"]) if meta["partition_by"] else df
        ).select(*schema.names)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **properties: object
    ) -> None:
        """Overwrite the table with ``df``."""
        with delivering(self.root.parent, self.root.name) as staging_dir:
            self._write(df, staging_dir / self.root.name, partition_by)
            _write_table_metadata(
                staging_dir / self.root.name, df.schema, partition_by, **properties
            )

    @contextmanager
    def replacing_files(self) -> Iterator[str]:
        """Yield a staging path for files of any format, which replaces the table if the block succeeds."""
        with delivering(self.root.parent, self.root.name) as staging_dir:
            yield (staging_dir / self.root.name).path

    def load_folder(self, load_id: str) -> Location:
        return self.root / f"batch={quote(load_id, safe='')}"

    def has_load(self, load_id: str) -> bool:
        return self.load_folder(load_id).exists()

    def loads(self) -> list[str]:
        """Return the IDs of the appended loads."""
        return [
            unquote(name.removeprefix("batch=")) for name in self.root.names("batch=*")
        ]

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` as partition ``batch=<load_id>`` unless it exists, making batch replays idempotent."""
        if not self.has_load(load_id):
            self.declare(df.schema)
            self._write(df, staging_dir := self._staging / _new_version_name(), ())
            staging_dir.move_to(self.load_folder(load_id))

    def replace_partitions(
        self, df: DataFrame, partition_col: str, values: Sequence[str]
    ) -> None:
        """Overwrite the partitions where ``partition_col`` is in ``values`` with ``df``, which may be empty."""
        if not self.exists():
            self.replace(df, [partition_col])
            return
        self.finish_swap()
        self._write(
            df, staging_dir := self._staging / _new_version_name(), [partition_col]
        )
        target_partitions = {
            f"{partition_col}={value or _HIVE_DEFAULT_PARTITION}" for value in values
        }
        for name in self.root.names(f"{partition_col}=*"):
            if unquote(name) in target_partitions:
                (staging_dir / name).make_folder()
        staging_dir.move_to(self._staging / "complete")
        self.finish_swap()

    def finish_swap(self) -> None:
        """Commit fully staged partitions, including any left behind by an interrupted commit."""
        staged_dir = self._staging / "complete"
        archive_dir = self._superseded / _new_version_name()
        if staged_dir.exists():
            for name in staged_dir.names("*=*"):
                if (self.root / name).exists():
                    (self.root / name).move_to(archive_dir / name)
                (staged_dir / name).move_to(self.root / name)
            staged_dir.move_to(archive_dir / STAGING)

    def _write(
        self, df: DataFrame, folder: Location, partition_by: Sequence[str]
    ) -> None:
        df.write.parquet(folder.path, partitionBy=list(partition_by))


def _write_table_metadata(
    folder: Location,
    schema: StructType,
    partition_by: Sequence[str] = (),
    **properties: object,
) -> None:
    metadata = {
        "schema": schema.jsonValue(),
        "partition_by": list(partition_by),
        **properties,
    }
    (folder / LAYOUT).write_atomically(json.dumps(metadata).encode())


class ScratchFolder(Location):
    """A temporary directory for a job's intermediate data, under the shared directory by default."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark, f"{parent or get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        )

    def discard(self) -> None:
        """Recursively delete the directory, which this instance owns."""
        filesystem, path = self.handles()
        filesystem.delete(path, True)


class Workspace:
    """A job's output directory. Defaults to a new directory under the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Location(
            spark, path or f"{get_shared_dir(spark)}/classgauge-{uuid.uuid4().hex}"
        )

    @property
    def path(self) -> str:
        return self.root.path

    def reserved_for(self, job: str, **settings: str | int) -> "Workspace":
        """Reserve the directory for a resumable job, so that no other job resumes from its state.

        ``settings`` are the values the stored state depends on. Resuming with different values raises ``ValueError``.
        """
        owner_journal = self.journal("owner")
        version, owner = owner_journal.latest()
        if not version:
            owner_journal.add(1, {"job": job, **settings})
        elif owner["job"] != job:
            raise ValueError(
                f"{self.path} holds the progress of {owner['job']}; {job} needs a folder of its own."
            )
        elif changed_keys := [
            name for name, value in settings.items() if owner.get(name) != value
        ]:
            changes = " and ".join(
                f"{name} {owner.get(name)!r}, not {settings[name]!r}"
                for name in changed_keys
            )
            raise ValueError(
                f"{job} was begun in {self.path} with {changes}. Restore that, or use a new folder."
            )
        return self

    def within(self, name: str) -> "Workspace":
        return Workspace(self.spark, (self.root / name).path)

    def table(self, name: str) -> Table:
        return Table(self.root / name)

    def journal(self, name: str) -> Journal:
        return Journal(self.root / name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        table = self.table(name)
        table.replace(df, partition_by)
        return table.read()

    def write_all(self, **tables: DataFrame) -> None:
        """Overwrite multiple independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, df) for name, df in tables.items()),
        )

    def append_all(self, load_id: str, **tables: DataFrame) -> None:
        """Append one load to multiple independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.table(name).append, df, load_id)
                for name, df in tables.items()
            ),
        )
