import hashlib
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from classgauge.operators import duplicates, splits
from classgauge.plans import dataset
from classgauge.runtime import session_settings
from classgauge.sources.inputs import Inputs
from classgauge.sources.tree import read_file_tree
from tests.support import (
    assert_80_20_split,
    assert_rows,
    at,
    read_image_rows,
    read_rows,
    to_sorted_tuples,
    write_files,
    write_tables,
)

TREE_DIR_NAME = "fotos del año #1"
TREE_TABLES = ("image_files", "class_names")

# Class sizes and the expected number of training rows for each.
CLASS_SIZES = (1, 4, 5, 54, 55, 57, 61, 62, 68, 69, 71, 72, 73, 87, 30_001)
TRAINING_SIZES = (0, 3, 4, 43, 44, 45, 48, 49, 54, 55, 56, 57, 58, 69, 24_000)


def make_items_df(spark, sizes):
    labels = [f"class {size}" for size in sizes for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(labels)), "file_id bigint, label string"
    )


def test_split_rounds_down_train_size_per_class(spark, as_if_large):
    sizes = dict(zip(CLASS_SIZES, TRAINING_SIZES, strict=True))
    counts_df = (
        splits.stratified_split(make_items_df(spark, sizes))
        .groupBy("class_size")
        .pivot("split", ["train"])
        .count()
    )
    assert dict(to_sorted_tuples(counts_df.fillna(0))) == sizes


def test_split_applies_ratio_in_double_precision(spark):
    assert (
        splits.filter_by_split(
            splits.stratified_split(make_items_df(spark, [90]), ratio=0.7), "train"
        ).count()
        == 62
    )


@pytest.mark.parametrize("ratio", [0, 1, 80])
def test_split_rejects_out_of_range_ratio(spark, ratio):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.stratified_split(make_items_df(spark, [5]), ratio)


def test_split_depends_on_seed_not_row_order(spark):
    items_df = make_items_df(spark, [500, 501])
    assignments = to_sorted_tuples(
        splits.stratified_split(items_df), "file_id", "split"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            to_sorted_tuples(
                splits.stratified_split(items_df.repartition(7)), "file_id", "split"
            )
            == assignments
        )
    assert (
        to_sorted_tuples(splits.stratified_split(items_df, seed=43), "file_id", "split")
        != assignments
    )
    assert 30 < sum(split == "test" for _, split in assignments[:250]) < 70


def test_fold_sizes_differ_by_at_most_one_per_class(spark):
    sizes = Counter(
        to_sorted_tuples(
            splits.assign_folds(make_items_df(spark, [3, 10, 104])), "label", "fold"
        )
    )
    for size in (3, 10, 104):
        assert {sizes[f"class {size}", fold] for fold in range(1, 6)} == {
            size // 5,
            math.ceil(size / 5),
        }


def test_manifest_lists_all_selected_images(spark, awkward):
    manifest_df = dataset.stratified_split(spark, awkward)
    images = read_image_rows(awkward)
    sizes = Counter(image["label"] for image in images)
    assert_rows(
        manifest_df.drop("split"),
        [(image["file_id"], image["label"], sizes[image["label"]]) for image in images],
    )
    assert_80_20_split(manifest_df)


def test_prepare_dataset_preserves_file_names_and_content(
    spark, awkward, workspace, caplog
):
    dataset.prepare_dataset(spark, awkward, workspace.path)
    columns = ("file_id", "label", "file_name", "content")
    output_df = workspace.read("images")
    assert_rows(
        output_df.select(*columns),
        [tuple(image[name] for name in columns) for image in read_image_rows(awkward)],
    )
    assert_80_20_split(output_df)
    assert all(
        "/split=" in file and "/label=" in file for file in output_df.inputFiles()
    )
    assert caplog.messages == ["Class 'absent' has no folder and is skipped."]


def test_prepare_dataset_overwrites_previous_output(
    spark, awkward, workspace, tmp_path
):
    dataset.prepare_dataset(spark, awkward, workspace.path)
    small_source = write_tables(
        tmp_path, class_names=[("a", "A")], image_files=[(1, "a/x.png", at(0), b"x")]
    )
    report_df = dataset.prepare_dataset(spark, small_source, workspace.path)
    assert to_sorted_tuples(workspace.read("images")) == [
        (1, "x.png", b"x", "test", "a")
    ]
    assert spark.read.parquet(f"{workspace.path}/images").count() == 1
    assert to_sorted_tuples(report_df) == [
        ("class", "a", "A", 1, 1, 0, 1),
        ("total", "TOTAL", None, 1, 1, 0, 1),
    ]


@pytest.fixture
def tree(tmp_path) -> dict[str, bytes]:
    names = [
        "_a.png",
        ".b.JPG",
        "5%20+c.bmp",
        'd, "e".jpeg',
        "f:g[1].png",
        "notes.txt",
        "old/h.png",
        "old/er/i.png",
    ]
    files = {
        f"{label}/{name}": f"{label}{name}".encode()
        for label in ("bow, low", "_é ")
        for name in names
    }
    files |= {"root.png": b"root", "bow, low/empty.png": b""}
    write_files(tmp_path / TREE_DIR_NAME, files)
    return files


@pytest.mark.parametrize(
    "job",
    [
        dataset.scan_labelled_tree,
        dataset.skipped_files_report,
        dataset.stratified_split,
    ],
)
def test_directory_source_matches_table_source(spark, tree, tmp_path, job):
    ids_and_paths = to_sorted_tuples(
        read_file_tree(spark, str(tmp_path / TREE_DIR_NAME)).select("file_id", "path")
    )
    rows = [(file_id, path, at(0), tree[path]) for file_id, path in ids_and_paths]
    tables = write_tables(tmp_path, image_files=rows, class_names=[("_é ", "E")])
    assert_rows(
        job(spark, Inputs(tables, tree=str(tmp_path / TREE_DIR_NAME))),
        job(spark, tables),
    )


def test_export_writes_split_folders_and_overwrites_previous_run(
    spark, tree, tmp_path, workspace
):
    (tmp_path / TREE_DIR_NAME / "bare").mkdir()
    (tmp_path / "classes.csv").write_text(
        'label,display_name\n"bow, low",Bow\nbare,Bare\nabsent,A\n', "utf-8"
    )
    source = Inputs(
        tree=str(tmp_path / TREE_DIR_NAME), class_list=str(tmp_path / "classes.csv")
    )
    root = Path(workspace.path)
    dataset.export_split_folders(spark, source, workspace.path, ratio=0.2)
    report_df = dataset.export_split_folders(spark, source, workspace.path)
    exported_paths = list(root.glob("t*/*/*"))
    assert Counter(path.parts[-3] for path in exported_paths) == {"train": 4, "test": 2}
    assert all(
        path.read_bytes() == tree["/".join(path.parts[-2:])] for path in exported_paths
    )
    assert Counter(folder.name for folder in root.glob("t*/*")) == {
        "bow, low": 2,
        "bare": 2,
    }
    digests = [
        (str(path.relative_to(root)), hashlib.sha256(path.read_bytes()).hexdigest())
        for path in exported_paths
    ]
    assert_rows(report_df.select("out_path", "sha256"), digests)


def test_export_reports_unreadable_images_and_invalid_names(spark, tmp_path):
    cases = [
        ("a/lost.png", None, "unreadable", None),
        ("a/lost.png", b"x", "bad_name", None),
        ("../up.png", b"x", "bad_name", None),
        ("a/\0.png", b"x", "bad_name", None),
        (f"a/{'é' * 126}.png", b"x", "bad_name", None),
        (f"a/{'é' * 125}x.png", b"xy", "written", 2),
        ("a/empty.png", b"", "written", 0),
    ]
    rows = [
        (file_id, path, at(0), content)
        for file_id, (path, content, *_) in enumerate(cases)
    ]
    source = write_tables(
        tmp_path, image_files=rows, class_names=[("a", ""), ("..", "")]
    )
    report = to_sorted_tuples(
        dataset.export_split_folders(spark, source), "file_id", "status", "size_bytes"
    )
    assert report == [(file_id, *case[2:]) for file_id, case in enumerate(cases)]


def test_empty_directory_is_reported_as_empty_class(spark, tmp_path, workspace, caplog):
    source = Inputs(tree=write_files(tmp_path / "tree", {"a/1.png": b"1"}))
    (tmp_path / "tree" / "bare").mkdir()
    assert ("class", "bare", "bare", 1, 0, 0, 0) in to_sorted_tuples(
        dataset.prepare_dataset(spark, source, workspace.path)
    )
    assert to_sorted_tuples(workspace.read("class_audit"), "label", "status") == [
        ("a", "ready"),
        ("bare", "empty"),
    ]
    assert not caplog.messages


@pytest.mark.parametrize("filter_words", [1, 64])
def test_image_exclusion_is_exact_above_broadcast_limit(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(duplicates, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(duplicates, "_FILTER_WORDS", filter_words)
    images_df = spark.range(-500, 500).selectExpr(
        "string(id) AS content", "id AS file_id"
    )
    filtered_df = duplicates.without_images(
        images_df, images_df.filter("file_id % 7 = 0")
    )
    assert_rows(filtered_df, images_df.filter("file_id % 7 <> 0"))


def test_stable_split_approximates_ratio_and_never_reassigns_images(
    spark, large_sample, tmp_path
):
    full_result = to_sorted_tuples(dataset.approx_stable_split(spark, large_sample))
    splits_by_label = defaultdict(list)
    for _, label, split in full_result:
        splits_by_label[label].append(split)
        splits_by_label[None].append(split)
    for assignments in splits_by_label.values():
        assert abs(
            assignments.count("train") - 0.8 * len(assignments)
        ) <= 2 * math.sqrt(len(assignments))

    files, classes = (
        [tuple(row.values()) for row in read_rows(large_sample, name)]
        for name in TREE_TABLES
    )
    subset_source = write_tables(
        tmp_path, image_files=random.Random(1).sample(files, 500), class_names=classes
    )
    assert set(
        to_sorted_tuples(dataset.approx_stable_split(spark, subset_source))
    ) < set(full_result)
    assert (
        to_sorted_tuples(dataset.approx_stable_split(spark, large_sample, seed=43))
        != full_result
    )


def test_deduplicated_split_keeps_first_image_per_content(
    spark, awkward, workspace, as_if_large
):
    images_by_content = defaultdict(list)
    for image in read_image_rows(awkward):
        if image["content"]:
            images_by_content[image["content"]].append(
                (image["label"], image["file_id"])
            )
    result_df = dataset.deduplicated_split(spark, awkward, workspace.path)
    assert_rows(
        result_df.select("label", "file_id", "copies"),
        [(*min(group), len(group)) for group in images_by_content.values()],
    )
    assert_80_20_split(result_df)
    assert to_sorted_tuples(workspace.read("images"), "content") == sorted(
        (content,) for content in images_by_content
    )
    assert to_sorted_tuples(
        workspace.read("images"), "file_id", "label", "split"
    ) == to_sorted_tuples(result_df, "file_id", "label", "split")


def test_audit_counts_duplicates_in_train_split(spark, awkward, as_if_large):
    content_by_id = {
        image["file_id"]: image["content"] for image in read_image_rows(awkward)
    }
    result_df = dataset.split_duplicate_audit(spark, awkward)
    split_by_id = dict(to_sorted_tuples(result_df, "file_id", "split"))
    expected = []
    for file_id, content in content_by_id.items():
        duplicate_splits = [
            split_by_id[other_id]
            for other_id in content_by_id
            if content and other_id != file_id and content_by_id[other_id] == content
        ]
        expected.append(
            (
                file_id,
                len(duplicate_splits),
                duplicate_splits.count("train"),
                split_by_id[file_id] == "test" and "train" in duplicate_splits,
            )
        )
    assert_rows(result_df.drop("label", "split"), expected)
    assert_80_20_split(result_df)


def test_read_file_tree_preserves_content_across_batches(
    spark, tree, tmp_path, monkeypatch
):
    monkeypatch.setattr("classgauge.sources.tree._BYTES_PER_BATCH", 10)
    assert (
        dict(
            to_sorted_tuples(
                read_file_tree(spark, str(tmp_path / TREE_DIR_NAME)), "path", "content"
            )
        )
        == tree
    )
