"""The ``class_folders`` Spark data source, which lists the files in a directory tree in batch or streaming mode.

Filters on ``folder``, ``depth`` and ``extension`` are pushed down: non-matching top-level folders are never opened,
deeper levels are not traversed, and non-matching files need no stat call. Spark retains pushed filters on the loaded
DataFrame, so reload for each filter. File contents are not returned because the source doesn't get column pruning.

On a mounted file system, directories are scanned lazily and very large ones are split across tasks. Arrow's HDFS
and object store clients can only return a directory's listing all at once. Symlinks are followed unless they are
broken or point to an ancestor directory. Invalid UTF-8 bytes in names are replaced with U+FFFD.

Options: ``path`` (a URI), ``tasks``, and for streaming reads ``folders`` (a JSON list) and ``overlapSeconds``.
"""

import errno
import json
import operator
import os
import time
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    LessThanOrEqual,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "folder": pa.string(),
        "depth": pa.int32(),
        "extension": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_FILTER_OPERATORS = {
    EqualTo: operator.eq,
    In: lambda value, allowed: value in allowed,
    LessThanOrEqual: operator.le,
    StringStartsWith: str.startswith,
}
_PUSHDOWN_FILTERS = {
    ("folder",): (EqualTo, In, StringStartsWith),
    ("depth",): (EqualTo, LessThanOrEqual),
    ("extension",): (EqualTo, In),
}
_FILES_PER_BATCH = 5000
# A folder gets one extra task per this many bytes of entry names. Each task lists all names but stats only its own.
_NAME_BYTES_PER_TASK = 4 * 2**20
_MAX_TASKS_PER_FOLDER = 32


class _FileStat(NamedTuple):
    """File metadata, with times in nanoseconds. ``arrived`` is the last write or move, regardless of mtime."""

    size: int
    modified: int
    arrived: int
    identity: int = 0


class _FolderPartition(NamedTuple):
    """One hash split of a top-level folder's entries, or of the root's files, with an arrival time range."""

    folder: str | None
    number: int
    count: int
    after: float
    until: float


def _mounted_facts(path: bytes) -> _FileStat:
    stat = os.stat(path)
    return _FileStat(stat.st_size, stat.st_mtime_ns, stat.st_ctime_ns, stat.st_ino)


def _encode_name(name: str) -> bytes:
    return name.encode(errors="surrogateescape")


def _to_display_name(name: str) -> str:
    return _encode_name(name).decode(errors="replace")


def _scan_local_entries(
    folder: str,
) -> Iterator[tuple[str, bool, Callable[[], _FileStat]]]:
    with os.scandir(_encode_name(folder)) as entries:
        for entry in entries:
            try:
                yield entry.name.decode(
                    errors="surrogateescape"
                ), entry.is_dir(), partial(_mounted_facts, entry.path)
            except OSError as error:
                if error.errno != errno.ELOOP:
                    raise


@dataclass
class _TreeScanner:
    system: fs.FileSystem
    root: str
    tasks: int
    filters: list[Filter] = field(default_factory=list)

    @property
    def is_mounted(self) -> bool:
        return isinstance(self.system, fs.LocalFileSystem)

    def admits(self, column: str, value: object) -> bool:
        column_filters = (f for f in self.filters if f.attribute == (column,))
        return all(
            value is not None and _FILTER_OPERATORS[type(f)](value, f.value)
            for f in column_filters
        )

    def top_folders(self) -> dict[str, _FileStat]:
        folders = (
            (name, get_stat)
            for name, is_folder, get_stat in self._entries(self.root)
            if is_folder
        )
        return {
            name: get_stat()
            for name, get_stat in folders
            if self.admits("folder", _to_display_name(name))
        }

    def partitions(
        self, folders: Iterable[tuple[str | None, int, float, float]]
    ) -> list[InputPartition]:
        """Split ``(name, listing size, after, until)`` folders round-robin across at most ``tasks`` partitions."""
        splits = []
        for name, size, after, until in folders:
            num_splits = min(
                1 + size // _NAME_BYTES_PER_TASK, _MAX_TASKS_PER_FOLDER, self.tasks
            )
            splits += [
                _FolderPartition(name, index, num_splits, after, until)
                for index in range(num_splits)
            ]
        return [
            InputPartition(splits[task :: self.tasks])
            for task in range(min(len(splits), self.tasks) or 1)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for split in partition.value
            for file in self._files(split, (split.folder,) * bool(split.folder))
        )
        for rows in batched(files, _FILES_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_FILE_SCHEMA)

    def _files(
        self, split: _FolderPartition, segments: tuple[str, ...]
    ) -> Iterator[tuple]:
        depth = len(segments) + 1
        folder = split.folder and _to_display_name(split.folder)
        if self._leads_back(segments):
            return
        should_recurse = all(
            f.value > depth for f in self.filters if f.attribute == ("depth",)
        )
        depth_matches = self.admits("depth", depth)
        is_hash_partitioned = split.count > 1 and depth <= 2
        for name, is_folder, get_stat in self._entries(
            "/".join([self.root, *segments])
        ):
            if (
                is_hash_partitioned
                and zlib.crc32(_encode_name(name)) % split.count != split.number
            ):
                continue
            extension = (
                _encode_name(name.rpartition(".")[2]).lower().decode(errors="replace")
                if "." in name
                else ""
            )
            if is_folder and segments and should_recurse:
                # Skip subfolders deleted mid-scan. A missing top-level folder may mean a missing mount, so it raises.
                with suppress(FileNotFoundError):
                    yield from self._files(split, (*segments, name))
            elif (
                not is_folder and depth_matches and self.admits("extension", extension)
            ):
                try:
                    size, mtime_ns, arrival_ns, _ = get_stat()
                except FileNotFoundError:
                    continue
                if split.after < arrival_ns <= split.until:
                    yield _to_display_name(
                        "/".join([*segments, name])
                    ), folder, depth, extension, size, mtime_ns // 1000

    def _leads_back(self, segments: tuple[str, ...]) -> bool:
        """Return whether a folder resolves to one of its ancestors, forming a symlink cycle."""
        if not self.is_mounted:
            return False
        prefixes = (
            "/".join([self.root, *segments[:depth]])
            for depth in range(len(segments) + 1)
        )
        *ancestors, real_path = (
            os.path.realpath(_encode_name(folder)) for folder in prefixes
        )
        return real_path in ancestors

    def _entries(
        self, folder: str
    ) -> Iterator[tuple[str, bool, Callable[[], _FileStat]]]:
        """Yield each entry's name, whether it is a folder, and a callable that returns its metadata."""
        if self.is_mounted:
            yield from _scan_local_entries(folder)
        else:
            for info in self.system.get_file_info(fs.FileSelector(folder)):
                get_stat = partial(
                    _FileStat, info.size or 0, info.mtime_ns or 0, info.mtime_ns or 0
                )
                yield info.base_name, info.type == fs.FileType.Directory, get_stat


def list_top_level_folders(filesystem: fs.FileSystem, root: str) -> list[str]:
    """Return the possible ``folder`` values of a tree, including empty folders. Files in the root are ignored."""
    return sorted(
        set(
            map(_to_display_name, _TreeScanner(filesystem, root, tasks=1).top_folders())
        )
    )


@dataclass
class _TreeBatchReader(DataSourceReader):
    tree: _TreeScanner

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for predicate in filters:
            if isinstance(
                predicate,
                _PUSHDOWN_FILTERS.get(getattr(predicate, "attribute", None), ()),
            ):
                self.tree.filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[InputPartition]:
        sizes = {
            name: stat.size for name, stat in sorted(self.tree.top_folders().items())
        }
        if self.tree.admits("folder", None) and self.tree.admits("depth", 1):
            sizes[None] = (
                os.stat(self.tree.root.encode()).st_size if self.tree.is_mounted else 0
            )
        return self.tree.partitions(
            (name, size, float("-inf"), float("inf")) for name, size in sizes.items()
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.tree.read(partition)


@dataclass
class _TreeStreamReader(DataSourceStreamReader):
    """Stream the files directly in top-level folders. An offset is a timestamp plus the folders present at that time.

    A micro-batch contains the files that arrived between two offsets, plus all files in new or replaced folders.
    ``overlap`` is a lookback before the start offset to tolerate file system clock skew; consumers must deduplicate.
    """

    tree: _TreeScanner
    overlap: int

    def initialOffset(self) -> dict:
        return {"until": 0, "folders": {}}

    def latestOffset(self) -> dict:
        folders = {
            name: stat.identity for name, stat in self.tree.top_folders().items()
        }
        return {"until": time.time_ns(), "folders": folders}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        def get_start_time(name: str) -> float:
            is_same_folder = start["folders"].get(name) == end["folders"][name]
            return start["until"] - self.overlap if is_same_folder else float("-inf")

        folders = sorted(
            item
            for item in self.tree.top_folders().items()
            if item[0] in end["folders"]
        )
        return self.tree.partitions(
            (name, stat.size, get_start_time(name), end["until"])
            for name, stat in folders
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.tree.read(partition)


class ClassFoldersDataSource(DataSource):
    """Data source that returns one row per file.

    Columns: relative ``path``, top-level ``folder``, ``depth``, ``extension``, ``size_bytes`` and ``modified_at``.
    """

    @classmethod
    def name(cls) -> str:
        return "class_folders"

    def schema(self) -> StructType:
        return from_arrow_schema(_FILE_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _TreeBatchReader(self._tree())

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        filters = (
            [In(("folder",), tuple(json.loads(self.options["folders"])))]
            if "folders" in self.options
            else []
        )
        overlap_ns = int(float(self.options.get("overlapSeconds", 0)) * 10**9)
        return _TreeStreamReader(
            self._tree(EqualTo(("depth",), 2), *filters), overlap_ns
        )

    def _tree(self, *filters: Filter) -> _TreeScanner:
        return _TreeScanner(
            *fs.FileSystem.from_uri(self.options["path"]),
            int(self.options.get("tasks", 64)),
            list(filters)
        )
