"""Tests for the directory tree data source: file listing, filter pushdown and streaming offsets."""

import os
from collections import Counter

import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, In, Not

from classgauge.plans import common
from classgauge.sources import tree, tree_source
from classgauge.sources.inputs import Inputs
from classgauge.sources.tree_source import ClassFoldersDataSource
from tests.support import executed_plans, to_sorted_tuples, write_files, write_tables

FILES = dict.fromkeys(
    [
        "top.png",
        "a/1.PNG",
        "a/_2.jpg",
        "a/notes",
        "a/old/3.png",
        "ab/.4.png",
        "é /5.bmp",
    ],
    b"x",
)


def listed(reader, *offsets: dict) -> list[str]:
    batches = (
        batch
        for partition in reader.partitions(*offsets)
        for batch in reader.read(partition)
    )
    return sorted(path for batch in batches for path in batch["path"].to_pylist())


@pytest.fixture
def source(tmp_path) -> ClassFoldersDataSource:
    return ClassFoldersDataSource(
        {"path": write_files(tmp_path / "tree", FILES), "tasks": "4"}
    )


def test_filter_pushdown_prunes_by_folder_and_depth(source, monkeypatch):
    scanned_dirs = []
    scandir = os.scandir
    reader = source.reader(source.schema())
    monkeypatch.setattr(
        os,
        "scandir",
        lambda folder: scanned_dirs.append(os.path.basename(folder)) or scandir(folder),
    )
    unsupported_filters = [
        GreaterThan(("size_bytes",), 0),
        Not(EqualTo(("folder",), "b")),
    ]
    supported_filters = [
        In(("folder",), ("a", "absent", "..")),
        EqualTo(("depth",), 2),
        EqualTo(("extension",), "png"),
    ]
    assert (
        list(reader.pushFilters(supported_filters + unsupported_filters))
        == unsupported_filters
    )
    assert listed(reader) == ["a/1.PNG"] and scanned_dirs == [b"tree", b"a"]


def test_non_local_filesystem_lists_same_files(source):
    reader = source.reader(source.schema())
    assert listed(reader) == sorted(FILES)
    reader.tree.system, reader.tree.root = (
        fs.SubTreeFileSystem(f"{reader.tree.root}/..", fs.LocalFileSystem()),
        "tree",
    )
    assert listed(reader) == sorted(FILES)


def test_large_folder_is_split_across_partitions_and_read_lazily(
    source, tmp_path, monkeypatch
):
    extra_files = {f"huge/{n:05d}.png": b"" for n in range(1000)}
    stat_calls = []
    stat_file = tree_source._mounted_facts
    write_files(tmp_path / "tree", extra_files)
    monkeypatch.setattr(tree_source, "_NAME_BYTES_PER_TASK", 1)
    monkeypatch.setattr(tree_source, "_FILES_PER_BATCH", 10)
    reader = source.reader(source.schema())
    partitions = reader.partitions()
    assert listed(reader) == sorted(FILES | extra_files)
    assert all(
        150 < sum(map(len, reader.read(partition))) < 350 for partition in partitions
    )
    monkeypatch.setattr(
        tree_source,
        "_mounted_facts",
        lambda path: stat_calls.append(path) or stat_file(path),
    )
    assert len(next(reader.read(partitions[0]))) == len(stat_calls) == 10


def test_follows_symlinks_unless_broken_or_cyclic(source, tmp_path):
    links = {
        "a/up": "..",
        "a/to_ab": "../ab",
        "ab/to_a": "../a",
        "a/self.png": "self.png",
        "a/dead.png": "gone.png",
    }
    for link, target in links.items():
        (tmp_path / "tree" / link).symlink_to(target)
    linked_paths = [
        "a/to_ab/.4.png",
        *(f"ab/to_{path}" for path in FILES if path.startswith("a/")),
    ]
    assert listed(source.reader(source.schema())) == sorted([*FILES, *linked_paths])


def test_lists_non_utf8_names(source, tmp_path):
    root = write_files(tmp_path / "tree", {os.fsdecode(b"caf\xe9/\xff/1.png"): b"x"})
    reader = source.reader(source.schema())
    assert not list(reader.pushFilters([EqualTo(("folder",), "caf\ufffd")]))
    assert listed(reader) == ["caf\ufffd/\ufffd/1.png"]
    assert tree_source.list_top_level_folders(fs.LocalFileSystem(), root) == [
        "a",
        "ab",
        "caf\ufffd",
        "é ",
    ]


def test_listing_skips_deleted_subfolder_but_raises_on_deleted_partition_folder(
    source, monkeypatch
):
    def fake_scandir(folder: bytes):
        return scandir(
            folder + b"-gone" if os.path.basename(folder) in deleted_dirs else folder
        )

    deleted_dirs = {b"old"}
    scandir = os.scandir
    reader = source.reader(source.schema())
    monkeypatch.setattr(os, "scandir", fake_scandir)
    assert listed(reader) == sorted(FILES.keys() - {"a/old/3.png"})
    deleted_dirs.add(b"ab")
    with pytest.raises(FileNotFoundError):
        listed(reader)


def test_offset_ranges_are_replayable_and_list_each_file_once_regardless_of_mtime(
    source, tmp_path
):
    def next_offset() -> dict:
        offset = reader.latestOffset()
        probe = tmp_path / "probe"
        while probe.touch() or probe.stat().st_ctime_ns <= offset["until"]:
            continue
        return offset

    reader = source.streamReader(source.schema())
    write_files(tmp_path, {"moved/6.png": b"x", "7.png": b"x"})
    os.utime(tmp_path / "7.png", (0, 0))
    first_offset = next_offset()
    (tmp_path / "moved").rename(tmp_path / "tree" / "moved")
    (tmp_path / "7.png").rename(tmp_path / "tree" / "a" / "7.png")
    second_offset = next_offset()
    assert listed(reader, reader.initialOffset(), first_offset) == sorted(
        path for path in FILES if path.count("/") == 1
    )
    assert listed(reader, first_offset, second_offset) == ["a/7.png", "moved/6.png"]
    assert listed(reader, second_offset, next_offset()) == []


def test_class_filter_is_pushed_down_to_source(spark, tmp_path):
    tables = write_tables(tmp_path, class_names=[("a", "A"), ("é ", "E")])
    with executed_plans(spark) as plans:
        images_df = common.chosen_images(
            spark, Inputs(tables, tree=write_files(tmp_path / "tree", FILES))
        )
    assert to_sorted_tuples(images_df.select("path")) == [
        ("a/1.PNG",),
        ("a/_2.jpg",),
        ("é /5.bmp",),
    ]
    assert all(
        predicate in "".join(plans)
        for predicate in ("In(folder, [a,é ])", "EqualTo(depth,2)", "In(extension")
    )


def test_listing_is_range_partitioned_and_sorted_by_path(spark, tmp_path):
    paths = sorted(f"{folder}/{i}.png" for folder in "abc" for i in range(100))
    files_df = tree.list_files(spark, write_files(tmp_path, dict.fromkeys(paths, b"x")))
    assert [row.path for row in files_df.collect()] == paths
    assert files_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_file_ids_are_unique_despite_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        tree, "_path_id", lambda: F.length("path").cast("bigint").alias("file_id")
    )
    paths_by_id = dict(
        to_sorted_tuples(
            tree.list_files(spark, write_files(tmp_path, FILES)), "file_id", "path"
        )
    )
    assert sorted(paths_by_id.values()) == sorted(FILES)
    assert {file_id for file_id in paths_by_id if file_id >= 0} == Counter(
        map(len, FILES)
    ).keys()
