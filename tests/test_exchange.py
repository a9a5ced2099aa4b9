import csv
import json
from pathlib import Path

import pytest

from classgauge.plans import errors, exchange
from classgauge.sources import text_splits
from classgauge.sources.inputs import Inputs
from tests.support import (
    assert_rows,
    at,
    executed_plans,
    read_rows,
    count_scans,
    to_sorted_tuples,
    write_files,
    write_tables,
)

SCORE_RESPONSES = [
    (1, "v1", 11, "é, x ", at(0), at(0), None, [("é, x ", 0.75), ("NA", 0.25)]),
    (2, "v1", 12, "NA", at(0), at(0), None, [("é, x ", 0.5), ("foreign", 0.1)]),
    (3, "v1", 13, "na", at(0), at(0), "Timeout: 30 s", None),
    (4, "v2", 12, "NA", at(0), at(0), None, [("NA", 1.0)]),
    (5, "v2", 14, "new", at(0), at(0), None, []),
]


@pytest.fixture
def answers(spark, tmp_path) -> str:
    files = [(11, 'é, x /the "1".png', at(0), None)]
    return write_tables(
        tmp_path / "in",
        score_responses=SCORE_RESPONSES,
        image_files=files,
        class_names=[("NA", "Ñ")],
    )


def list_table_files(workspace, table: str, pattern: str) -> list[Path]:
    return sorted(Path(workspace.path, table).glob(pattern))


def read_csv_rows(files: list[Path]) -> list[dict]:
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]


def test_csv_export_scans_once_and_writes_standard_csv(spark, answers, workspace):
    with executed_plans(spark) as plans:
        exchange.export_prediction_csv(spark, answers, workspace.path)
    assert count_scans("score_responses", plans) == 1
    rows = read_csv_rows(
        list_table_files(workspace, "prediction_csv", "model=v1/*.csv")
    )
    assert list(rows[0]) == [
        "image",
        "true_label",
        "predicted_label",
        "confidence",
        "prob_NA",
        "prob_na",
        "prob_é, x ",
    ]
    assert sorted(list(row.values()) for row in rows) == [
        ["12", "NA", "é, x ", "0.5", "0.0", "0.0", "0.5"],
        ['the "1".png', "é, x ", "é, x ", "0.75", "0.25", "0.0", "0.75"],
    ]


def test_csv_export_overwrites_previous_output(spark, awkward, answers, workspace):
    exchange.export_prediction_csv(spark, awkward, workspace.path)
    assert exchange.export_prediction_csv(spark, answers, workspace.path).count() == 3
    assert [
        folder.name for folder in list_table_files(workspace, "prediction_csv", "*")
    ] == ["model=v1", "model=v2"]


def test_each_csv_record_is_either_loaded_or_rejected(spark, tmp_path, workspace):
    header = 'image,true_label,predicted_label,confidence,"prob_a,b",prob_c'
    # The last two records are intentionally malformed.
    csv_text = "\r\n".join(
        [header, 'x,c,"a,b",.9,9e-1,0.1', "", "y,c,c,n/a,0,1", 'z,"c']
    )
    (tmp_path / "trial").mkdir()
    (tmp_path / "trial" / "saved.csv").write_bytes(csv_text.encode("utf-8-sig"))
    source = Inputs(
        write_tables(tmp_path, class_names=[("c", "Ç")]),
        prediction_csvs=str(tmp_path / "trial"),
    )
    exchange.read_prediction_csv(spark, source, workspace.path)
    probabilities = [
        {"tag_name": "a,b", "probability": 0.9},
        {"tag_name": "c", "probability": 0.1},
    ]
    records = to_sorted_tuples(
        workspace.read("records"), "run", "image", "true_prob", "probabilities"
    )
    assert records == [("trial", "x", 0.1, probabilities)]
    rejected = to_sorted_tuples(
        workspace.read("rejected_records"), "record_no", "status", "line"
    )
    assert rejected == [(2, "bad_number", "y,c,c,n/a,0,1"), (3, "bad_shape", 'z,"c')]

    errors.analyze_saved_errors(spark, source, workspace.path)
    assert to_sorted_tuples(workspace.read("rejected_records"), "line") == [('z,"c',)]
    assert to_sorted_tuples(workspace.read("wrong_records"), "image") == [("x",)]
    report = to_sorted_tuples(
        workspace.read("error_report"), "section", "true_name", "total"
    )
    assert report == [("class", "Ç", 2), ("overall", None, 2), ("pair", "Ç", 2)]


def test_read_line_blocks_ignores_appends_and_fails_on_truncation(spark, tmp_path):
    blocks_df = text_splits.read_line_blocks(
        spark, write_files(tmp_path, {"saved.csv": b"head\n1\n2\n"}), "csv"
    )
    write_files(tmp_path, {"saved.csv": b"head\n1\n2\n3\n"})
    assert to_sorted_tuples(blocks_df, "lines") == [([b"head", b"1", b"2"],)]
    write_files(tmp_path, {"saved.csv": b"head\n1\n"})
    with pytest.raises(
        Exception, match="saved.csv was changed while it was being read"
    ):
        blocks_df.count()


def test_summary_json_contains_only_accuracy_and_per_class_metrics(
    spark, tmp_path, workspace
):
    rows = [
        (1, "first", "é", predicted_label, None, at(0))
        for predicted_label in ("é", "é", None)
    ]
    exchange.write_eval_summaries(
        spark, write_tables(tmp_path, saved_predictions=rows), workspace.path
    )
    (file,) = list_table_files(workspace, "summaries", "run=first/*.json")
    text = file.read_text("utf-8")
    assert '"é"' in text
    assert json.loads(text) == {
        "accuracy": 2 / 3,
        "per_class": {"é": {"precision": 1, "recall": 2 / 3, "f1": 0.8}},
    }


def test_each_summary_is_loaded_or_quarantined_with_reason(spark, awkward, workspace):
    loaded_df = (
        exchange.read_eval_summaries(spark, awkward, workspace.path)
        .select("summary_id")
        .distinct()
    )
    invalid_df = workspace.read("invalid_summaries")
    expected_ids = [
        (row["summary_id"],) for row in read_rows(awkward, "eval_summaries")
    ]
    assert_rows(loaded_df.union(invalid_df.select("summary_id")), expected_ids)
    reasons = {reason for (reason,) in to_sorted_tuples(invalid_df, "reason")}
    assert reasons == {
        "empty_file",
        "broken_json",
        "not_an_object",
        "no_accuracy",
        "no_classes",
    }


def test_reads_hidden_and_uppercase_file_names_and_quarantines_empty_files(
    spark, tmp_path, workspace
):
    summary = b'{"accuracy": 1, "per_class": {"a": {"f1": 1}}}'
    records = b"image,true_label,predicted_label,confidence,prob_a\n1.png,a,a,1,1\n"
    files = {f"r/{name}": summary for name in ("_x.json", ".y.json", "Z.JSON")} | {
        "r/empty.json": b""
    }
    root = write_files(
        tmp_path / "in",
        files | {f"_r/{name}": records for name in ("_x.csv", ".y.csv", "Z.CSV")},
    )
    source = Inputs(summaries=root, prediction_csvs=root)
    assert (
        to_sorted_tuples(
            exchange.read_eval_summaries(spark, source, workspace.path), "run"
        )
        == [("r",)] * 3
    )
    assert to_sorted_tuples(workspace.read("invalid_summaries"), "reason") == [
        ("empty_file",)
    ]
    assert (
        to_sorted_tuples(exchange.read_prediction_csv(spark, source), "run", "status")
        == [("_r", "ok")] * 3
    )
    assert to_sorted_tuples(
        exchange.read_eval_summaries(spark, Inputs(summaries=f"{root}/r/_x.json")),
        "run",
    ) == [("r",)]
