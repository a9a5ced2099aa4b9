import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from classgauge.sources import inputs
from classgauge.sources.inputs import Inputs
from classgauge.sources.tree import file_contents
from classgauge.streaming import answers, answers_sql, images, images_sql, runner
from tests.support import (
    assert_rows,
    at,
    read_image_rows,
    run_sql,
    to_sorted_tuples,
    write_files,
    write_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (answers.stream_predictions, answers_sql.STREAM_PREDICTIONS, "failures"),
        (
            answers.stream_model_disagreement,
            answers_sql.STREAM_MODEL_DISAGREEMENT,
            "disagreements",
        ),
        (
            images.stream_score_features,
            images_sql.STREAM_SCORE_FEATURES,
            "unusable_features",
        ),
    ],
    ids=["predictions", "pairs", "features"],
)
def test_uncommitted_sink_batch_is_replayed_without_duplicates(
    spark, awkward, workspace, job, statement, table
):
    job(spark, awkward, workspace.path)
    expected_rows = to_sorted_tuples(workspace.read(table))
    root = Path(workspace.path)
    for commit_dir in (
        root / table / "_spark_metadata",
        root / "stream_checkpoint" / table / "commits",
    ):
        for name in ("2", ".2.crc"):
            (commit_dir / name).unlink()
    assert workspace.read(table).count() <= len(expected_rows)
    assert_rows(job(spark, awkward, workspace.path), run_sql(awkward, statement))
    assert_rows(workspace.read(table), expected_rows)
    assert (root / table / "_spark_metadata" / "2").exists()


def test_live_counts_catch_up_with_stored_predictions_after_restart(
    spark, awkward, workspace, stopping_at
):
    with stopping_at("live_confusion"):
        images.stream_score_features(spark, awkward, workspace.path)
    result_df = images.stream_score_features(spark, awkward, workspace.path)
    assert_rows(result_df, run_sql(awkward, images_sql.STREAM_SCORE_FEATURES))


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (answers.stream_class_report, answers_sql.STREAM_CLASS_REPORT, "class_report"),
        (
            answers.stream_hourly_accuracy,
            answers_sql.STREAM_HOURLY_ACCURACY,
            "hourly_accuracy",
        ),
        (
            images.stream_upload_progress,
            images_sql.STREAM_UPLOAD_PROGRESS,
            "upload_progress",
        ),
    ],
    ids=["report", "hours", "uploads"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward, workspace, stopping_at, job, statement, table
):
    with stopping_at(table, 2):
        job(spark, awkward, workspace.path)
    assert workspace.read(table).count() > 0
    assert_rows(job(spark, awkward, workspace.path), run_sql(awkward, statement))


def test_scoring_stream_rejects_model_change_on_restart(spark, tmp_path, workspace):
    def export_models(bias: float) -> str:
        rows = [
            (name, tag, tag_bias, [1.0])
            for name in ("one", "two")
            for tag, tag_bias in [("a", bias), ("b", 0.0)]
        ]
        return write_tables(
            tmp_path, exported_models=rows, image_features=[(1, "a", [0.5])]
        )

    def count_predictions(source: str, model: str) -> list[tuple]:
        confusion_df = images.stream_score_features(
            spark, source, workspace.path, model=model, width=1
        )
        return to_sorted_tuples(confusion_df, "predicted_label", "images")

    assert count_predictions(export_models(1.0), "one") == [("a", 1)]
    with pytest.raises(ValueError, match="model 'one', not 'two'"):
        count_predictions(export_models(1.0), "two")
    with pytest.raises(ValueError, match="with weights"):
        count_predictions(export_models(-1.0), "one")


def test_skewed_image_key_is_distributed_across_tasks(spark, tmp_path, workspace):
    responses = [
        (i, f"v{1 + i % 2}", 7, "a", at(30), at(30), None, [("abc"[i % 3], 1.0)])
        for i in range(80)
    ]
    write_rows(
        tmp_path / "score_responses.parquet" / "burst.parquet",
        "score_responses",
        responses,
    )
    pairs_df = answers.stream_model_disagreement(
        spark, str(tmp_path), workspace.path, splits=4
    )
    expected = run_sql(str(tmp_path), answers_sql.STREAM_MODEL_DISAGREEMENT)
    assert_rows(pairs_df, expected)
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in Path(workspace.path, "disagreements").glob("*.parquet")
    ]
    assert max(rows_per_task) < len(expected) / 2
    with pytest.raises(ValueError, match="splits 4, not 2"):
        answers.stream_model_disagreement(spark, str(tmp_path), workspace.path)


def test_response_redelivered_months_later_is_deduplicated(spark, tmp_path, workspace):
    def process_responses(name: str, *calls: tuple) -> list[tuple]:
        rows = [
            (call_id, "v1", 1, "a", at(called_at), at(logged_at), None, [("a", 1.0)])
            for call_id, called_at, logged_at in calls
        ]
        write_rows(
            tmp_path / "score_responses.parquet" / f"{name}.parquet",
            "score_responses",
            rows,
        )
        hourly_df = answers.stream_hourly_accuracy(spark, str(tmp_path), workspace.path)
        return to_sorted_tuples(hourly_df, "hour_start", "calls", "late")

    assert process_responses("first", (1, 5, 6), (2, 120_000, 120_000)) == [
        (at(0), 1, 0),
        (at(120_000), 1, 0),
    ]
    assert process_responses("second", (1, 5, 6), (3, 59, 120_001)) == [
        (at(0), 2, 1),
        (at(120_000), 1, 0),
    ]


def test_ingest_deduplicates_images_and_preserves_statuses(
    spark, awkward, workspace, stopping_at
):
    with stopping_at("image_store", 2):
        images.stream_image_ingest(spark, awkward, workspace.path)
    rows_before_restart = set(to_sorted_tuples(workspace.read("ingest_log")))
    result = to_sorted_tuples(
        images.stream_image_ingest(spark, awkward, workspace.path)
    )
    assert rows_before_restart < set(result)

    images_by_id = {image["file_id"]: image for image in read_image_rows(awkward)}
    assert [row[0] for row in result] == sorted(images_by_id)
    for file_id, label, digest, status in result:
        content = images_by_id[file_id]["content"]
        assert (label, digest) == (
            images_by_id[file_id]["label"],
            hashlib.sha256(content).hexdigest() if content else None,
        )
        assert (status == "Rejected") == (not content)
    accepted = [
        (file_id, images_by_id[file_id]["content"])
        for file_id, *_, status in result
        if status == "OK"
    ]
    assert (
        to_sorted_tuples(workspace.read("image_store"), "file_id", "content")
        == accepted
    )

    ingest_log = workspace.table("ingest_log")
    seen_digests = {None}
    for load in ingest_log.loads():
        batch = to_sorted_tuples(ingest_log.read(load), "sha256", "status")
        new_digests = {digest for digest, _ in batch} - seen_digests
        assert [digest for digest, status in batch if status == "OK"] == sorted(
            new_digests
        )
        seen_digests |= new_digests
    assert len(ingest_log.loads()) == 3


def test_incremental_tree_ingest_reads_in_place_and_preserves_statuses(
    spark, tmp_path, workspace, stopping_at
):
    source = Inputs(
        tree=write_files(
            tmp_path / "tree", {"a/1.png": b"same", "b/2.png": b"same", "b/_3.png": b""}
        )
    )
    with stopping_at("image_store"):
        images.stream_image_ingest(spark, source, workspace.path)
    first_log = to_sorted_tuples(workspace.read("ingest_log"))
    assert sorted(status for *_, status in first_log) == [
        "OK",
        "OKDuplicate",
        "Rejected",
    ]
    write_files(
        tmp_path / "tree", {"a/0.png": b"same", "a/1.png": b"same", "a/4.png": b"new"}
    )
    second_log = to_sorted_tuples(
        images.stream_image_ingest(spark, source, workspace.path)
    )
    assert len(second_log) == 5 and sorted(
        status for *_, status in set(second_log) - set(first_log)
    ) == ["OK", "OKDuplicate"]
    assert to_sorted_tuples(workspace.read("image_store"), "content") == [
        (b"new",),
        (b"same",),
    ]
    assert not Path(workspace.path, "inbox").exists()


def test_streamed_tree_is_range_partitioned_by_path(spark, tmp_path, workspace):
    paths = sorted(f"{folder}/{i}.png" for folder in "abc" for i in range(100))
    processed_paths = []
    source = Inputs(tree=write_files(tmp_path / "tree", dict.fromkeys(paths, b"x")))
    runner.process_new_images(
        workspace,
        source,
        lambda df, _load: processed_paths.extend(row.path for row in df.collect()),
    )
    assert processed_paths == paths


def test_tree_ingest_rereads_only_new_unique_images(
    spark, tmp_path, workspace, monkeypatch
):
    read_log_path = tmp_path / "reads"

    def spy_file_contents(session, root):
        @F.udf("string")
        def log_read(path):
            with read_log_path.open("a") as log:
                log.write(f"{path}\n")
            return path

        return file_contents(session, root, log_read("path"))

    for module in (runner, inputs):
        monkeypatch.setattr(module, "file_contents", spy_file_contents)
    files = {f"a/{i}.png": b"same" for i in range(20)} | {"b/1.png": b"other"}
    images.stream_image_ingest(
        spark, Inputs(tree=write_files(tmp_path / "tree", files)), workspace.path
    )
    assert to_sorted_tuples(workspace.read("image_store"), "label", "content") == [
        ("a", b"same"),
        ("b", b"other"),
    ]
    assert len(read_log_path.read_text().split()) == len(files) + 2
