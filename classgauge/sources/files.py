"""Helpers for small metadata files on any file system that Spark can write to."""

import json
import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Reserved path names for a table's schema, uncommitted output and replaced output.
LAYOUT = "_layout"
STAGING = "_staging"
SUPERSEDED = "_superseded"


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


@contextmanager
def whole_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that is committed atomically to ``path`` on success. For use on executors."""
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path) as stream:
        yield stream
    system.move(temp_path, path)


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(self.spark, posixpath.dirname(self.path))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def handles(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark resolves it."""
        system, path = self.handles()
        return system.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the qualified path as an Arrow-compatible URI."""
        return quote(re.sub(r"^s3a:", "s3:", self.qualified()), safe=":/@")

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return the equivalent Arrow file system and path, for use in Python tasks on executors."""
        return fs.FileSystem.from_uri(self.uri())

    def make_folder(self) -> None:
        system, path = self.handles()
        system.mkdirs(path)

    def exists(self) -> bool:
        system, path = self.handles()
        return system.exists(path)

    def is_file(self) -> bool:
        system, path = self.handles()
        return system.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        system, path = self.handles()
        return system.getContentSummary(path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def rename_matches(self, pattern: str, name: str) -> None:
        """Rename each matching file to ``name`` within its directory. Only for files the caller has just written."""
        system, _ = self.handles()
        for status in self._matches(pattern):
            target = status.getPath().getParent().suffix(f"/{name}")
            if system.exists(target) or not system.rename(status.getPath(), target):
                raise OSError(f"Could not name {target.toString()}.")

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        (system, path), (_, new_path) = self.handles(), target.handles()
        system.mkdirs(new_path.getParent())
        if system.exists(new_path) or not system.rename(path, new_path):
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime."
            )

    def _matches(self, pattern: str):
        system, path = (
            Location(self.spark, escape_glob(self.path)) / pattern
        ).handles()
        return system.globStatus(path) or []

    def read_bytes(self) -> bytes:
        system, path = self.handles()
        stream = system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes, rewrite: bool = False) -> None:
        """Write the file, failing if it exists. Set ``rewrite`` only to overwrite a file the caller created."""
        system, path = self.handles()
        stream = system.create(path, rewrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_atomically(self, content: bytes) -> None:
        """Create the file by writing and renaming a temporary file, so readers never see a partial write."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_bytes(content)
        temp_file.move_to(self)


class Journal:
    """An append-only log of versioned JSON files, where the latest entry holds the current state."""

    def __init__(self, folder: Location):
        self.folder = folder

    def latest(self) -> tuple[int, dict]:
        """Return the latest entry's version and content, or ``(0, {})`` if the journal is empty.

        Versions are contiguous, so an exponential search finds the latest without listing the directory.
        """
        upper_bound = next(2**power for power in count() if self._is_free(2**power))
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        return version, self.read(version) if version else {}

    def read(self, version: int) -> dict:
        return json.loads(self._entry(version).read_bytes())

    def add(self, version: int, state: dict) -> None:
        """Write the entry for ``version``. Fails if another writer has already committed that version."""
        self._entry(version).write_atomically(json.dumps(state).encode())

    def _is_free(self, version: int) -> bool:
        return not self._entry(version).exists()

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:08d}.json"
