import json
import uuid
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from classgauge.operators import uploads
from classgauge.plans import upload
from classgauge.sources import upload_sink
from classgauge.sources.inputs import Inputs
from tests.support import (
    assert_rows,
    at,
    executed_plans,
    read_image_rows,
    count_scans,
    count_shuffles,
    to_sorted_tuples,
    write_files,
    write_tables,
)


def test_image_store_holds_deduplicated_images_with_name_and_tag(
    spark, tmp_path, workspace
):
    files = [
        (1, "b/one.png", b"same"),
        (2, "a/two.png", b"same"),
        (3, "b/three.png", b"own"),
        (4, "c/four.png", None),
    ]
    source = write_tables(
        tmp_path,
        class_names=[(label, label) for label in "abcd"],
        image_files=[
            (file_id, path, at(0), content) for file_id, path, content in files
        ],
    )
    report_df = upload.upload_training_images(spark, source, workspace.path)
    assert_rows(
        report_df,
        [
            ("a", 1, 0, 1, 1, 0, 0, 2),
            ("b", 1, 1, 2, 1, 1, 0, 2),
            ("c", 1, 2, 1, 0, 0, 1, 2),
        ],
    )
    stored_rows = to_sorted_tuples(
        workspace.read("image_store"), "tag_id", "file_name", "content"
    )
    assert stored_rows == [(0, "two.png", b"same"), (1, "three.png", b"own")]
    assert to_sorted_tuples(workspace.read("tags")) == [("a", 0), ("b", 1), ("c", 2)]
    assert to_sorted_tuples(workspace.read("rejected_images")) == [
        (4, "c", "no_content")
    ]


@pytest.mark.parametrize(
    ("stopped_table", "unfinished_stores"), [("image_store", 1), ("batch_report", 0)]
)
def test_restart_does_not_duplicate_stored_images(
    spark, awkward, workspace, stopping_at, stopped_table, unfinished_stores
):
    with stopping_at(stopped_table, 1):
        upload.upload_training_images(spark, awkward, workspace.path)
    upload.upload_training_images(spark, awkward, workspace.path)
    distinct_contents = {
        (image["content"],) for image in read_image_rows(awkward) if image["content"]
    }
    assert to_sorted_tuples(workspace.read("image_store"), "content") == sorted(
        distinct_contents
    )
    assert (
        len(list(Path(workspace.path).glob("_staging/*/image_store")))
        == unfinished_stores
    )
    assert not workspace.table("image_store").superseded_folders()


@pytest.mark.parametrize("tables", ["large_sample", "awkward", "empty"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    source = request.getfixturevalue(tables)
    contents_by_group = defaultdict(list, {("total", "TOTAL"): []})
    for image in read_image_rows(source, chosen=False):
        if image["content"]:
            contents_by_group["class", image["label"]].append(image["content"])
            contents_by_group["total", "TOTAL"].append(image["content"])
    result = to_sorted_tuples(upload.approx_distinct_images(spark, source))
    assert [row[:3] for row in result] == sorted(
        (*key, len(contents)) for key, contents in contents_by_group.items()
    )
    for kind, label, image_count, estimate in result:
        exact = len(set(contents_by_group[kind, label]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact) and estimate <= image_count


def test_rerun_uploads_only_failed_or_new_images(spark, tmp_path, workspace):
    files = [(i, f"{'ab'[i // 5]}/{i}.png", at(0), bytes([i])) for i in range(7)]
    source = write_tables(
        tmp_path, class_names=[("a", "A"), ("b", "B")], image_files=files
    )

    def flaky_uploader(label, batch):
        responses = {
            ("a", "0.png", b"\0"): ["OK", "OKDuplicate"],
            ("a", "2.png", b"\2"): ["OK", "ErrorSize"],
        }
        return ["too few"] if label == "b" else responses[label, *batch[0]]

    def ok_uploader(_label, batch):
        return ["OK"] * len(batch)

    first_df = upload.upload_with_user_uploader(
        spark, source, workspace.path, uploader=flaky_uploader, batch_size=2
    )
    assert to_sorted_tuples(first_df) == [
        ("a", 1, 2, 1, 1, 0),
        ("a", 2, 2, 1, 0, 1),
        ("a", 3, 1, 0, 0, 1),
        ("b", 1, 2, 0, 0, 2),
    ]
    second_df = upload.upload_with_user_uploader(
        spark, source, workspace.path, uploader=ok_uploader, batch_size=2
    )
    assert to_sorted_tuples(second_df) == [("a", 1, 2, 2, 0, 0), ("b", 1, 2, 2, 0, 0)]
    updated_files = [
        (0, "a/!new.png", at(0), b"new"),
        *((file_id + 1, *rest) for file_id, *rest in files),
    ]
    write_tables(tmp_path, image_files=updated_files)
    upload.upload_with_user_uploader(
        spark, source, workspace.path, uploader=ok_uploader
    )
    assert to_sorted_tuples(workspace.table("upload_log").read("3"), "file_name") == [
        ("!new.png",)
    ]


def test_dry_run_or_other_project_does_not_mark_images_as_uploaded(
    spark, tmp_path, workspace
):
    files = [(i, f"a/{i}.png", at(0), b"x") for i in range(3)]
    source = write_tables(tmp_path, class_names=[("a", "A")], image_files=files)

    def duplicate_uploader(_label, batch):
        return ["OKDuplicate"] * len(batch)

    assert to_sorted_tuples(
        upload.upload_with_user_uploader(spark, source, workspace.path)
    ) == [("a", 1, 3, 3, 0, 0)]
    report_df = upload.upload_with_user_uploader(
        spark, source, workspace.path, uploader=duplicate_uploader
    )
    assert to_sorted_tuples(report_df) == [("a", 1, 3, 0, 3, 0)]
    assert (
        to_sorted_tuples(workspace.read("upload_log"), "status")
        == [("OKDuplicate",)] * 3
    )
    with pytest.raises(ValueError, match="project 'main', not 'trial'"):
        upload.upload_with_user_uploader(
            spark, source, workspace.path, uploader=duplicate_uploader, project="trial"
        )


def test_interrupted_upload_resends_only_uncommitted_batches(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr(uploads, "MAX_SHIPMENTS", 1)
    files = [(i, f"a/{i}.png", at(0), b"x") for i in range(12)]
    source = write_tables(tmp_path, class_names=[("a", "A")], image_files=files)

    def fail_on_fourth_call(_label, batch):
        (tmp_path / f"call_{batch[0][0]}_{uuid.uuid4()}").touch()
        if len(list(tmp_path.glob("call_*"))) == 4:
            raise SystemExit("stopped by the test")
        return ["OK"] * len(batch)

    options = {"uploader": fail_on_fourth_call, "batch_size": 2, "wave_size": 4}
    with pytest.raises(Exception, match="stopped by the test"):
        upload.upload_with_user_uploader(spark, source, workspace.path, **options)
    upload.upload_with_user_uploader(spark, source, workspace.path, **options)
    call_counts = Counter(
        marker.name.split("_")[1] for marker in tmp_path.glob("call_*")
    )
    assert call_counts == {
        "0.png": 1,
        "2.png": 1,
        "4.png": 2,
        "6.png": 2,
        "8.png": 1,
        "10.png": 1,
    }
    assert to_sorted_tuples(workspace.read("upload_log"), "file_id") == [
        (i,) for i in range(12)
    ]
    outcomes = [
        json.loads(file.read_bytes())
        for file in sorted(Path(workspace.path).glob("upload_log/*/_outcome"))
    ]
    assert [(outcome["finished"], outcome["images_sent"]) for outcome in outcomes] == [
        (False, 0),
        (True, 8),
    ]


def test_retried_task_skips_committed_waves(tmp_path):
    calls = []
    output_location = (fs.LocalFileSystem(), str(tmp_path))
    writer = upload_sink._BatchWriter(
        lambda *args: calls.append(args) or ["OK"], 1, *output_location
    )
    record_batch = pa.record_batch(
        [["a", "b"], [1, 1], [7, 8], ["x", "y"], [b"1", b"2"]],
        list(upload_sink._Image._fields),
    )
    writer.write(iter([record_batch[:1]]))
    assert vars(writer.write(iter([record_batch]))) == {
        "waves_sent": 1,
        "images_sent": 1,
        "waves_skipped": 1,
    }
    assert calls == [("a", [("x", b"1")]), ("b", [("y", b"2")])]


def test_skewed_class_is_partitioned_across_tasks_without_splitting_waves(
    spark, as_if_large
):
    images_df = spark.range(3000).selectExpr(
        "id * id - 500 AS file_id", "if(id % 10 = 0, 'small', 'large') AS label"
    )
    batches_df = uploads.assign_batches(
        images_df.filter("file_id % 7 <> 0 AND file_id > 0"), 16
    )
    partitioned = (
        uploads.partition_for_upload(images_df, batches_df, 3)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_rows(
        partitioned.drop_columns("task"),
        batches_df.select("file_id", "label", "batch_no"),
    )
    waves = {
        (label, (batch - 1) // 3, task)
        for label, batch, task in to_sorted_tuples(
            partitioned, "label", "batch_no", "task"
        )
    }
    assert len(waves) == len({wave[:2] for wave in waves})
    assert (
        max(Counter(to_sorted_tuples(partitioned, "task")).values())
        < len(partitioned) / 8
    )


@pytest.mark.parametrize("is_table", [True, False], ids=["table", "tree"])
def test_multi_wave_upload_scans_and_shuffles_content_at_most_once(
    spark, tmp_path, as_if_large, is_table
):
    files = {f"{'ab'[i % 2]}/{i}.png": bytes([i]) for i in range(24)}
    rows = [
        (i, path, at(0), content) for i, (path, content) in enumerate(files.items())
    ]
    tables = write_tables(
        tmp_path, class_names=[("a", "A"), ("b", "B")], image_files=rows
    )
    source = (
        tables
        if is_table
        else Inputs(tables, tree=write_files(tmp_path / "tree", files))
    )

    def validating_uploader(label, batch):
        return [
            "OK" if files[f"{label}/{name}"] == content else "ErrorContent"
            for name, content in batch
        ]

    with executed_plans(spark) as plans:
        report_df = upload.upload_with_user_uploader(
            spark, source, uploader=validating_uploader, batch_size=2, wave_size=4
        )
    assert (
        count_scans("image_files", plans, "content")
        == count_shuffles("content", plans)
        == is_table
    )
    assert to_sorted_tuples(report_df, "ok") == [(2,)] * 12


def test_upload_can_be_limited_to_work_list(spark, tmp_path, workspace):
    files = [(i, f"a/{i}.png", at(0), b"x") for i in range(3)]
    results = [
        (1, "main", 1, "a", 0, "OK", at(0)),
        (2, "main", 1, "a", 1, "ErrorSize", at(0)),
    ]
    source = write_tables(
        tmp_path, class_names=[("a", "A")], image_files=files, upload_results=results
    )
    upload.resume_upload(spark, source, str(tmp_path / "open"))

    def ok_uploader(_label, batch):
        return ["OK"] * len(batch)

    work_list = str(tmp_path / "open")
    upload.upload_with_user_uploader(
        spark, source, workspace.path, uploader=ok_uploader, work_list=work_list
    )
    assert to_sorted_tuples(workspace.read("upload_log"), "file_id") == [(1,), (2,)]
