import os
import subprocess
import sys
import time
import uuid
from functools import partial
from pathlib import Path

import pytest

from classgauge.operators.identity import fingerprint
from classgauge.operators.scoring import parse_responses
from tests.support import (
    at,
    to_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("error", "answer", "expected"),
    [
        (None, [("b", 0.5), ("a", 0.5)], ("scored", "b", 0.5, 0.5)),
        (None, [("b", 0.9), ("a", 0.4), ("b", 0.1)], ("scored", "a", 0.4, 0.4)),
        (None, [("b", 0.1), ("a", 0.4), ("b", 0.4)], ("scored", "b", 0.4, 0.4)),
        (
            None,
            [("b", 7.0), ("c", 0.2), ("b", 0.2), ("c", None)],
            ("scored", "c", 0.2, 0.0),
        ),
        (None, [(None, 0.9), ("a", float("nan"))], ("empty", None, None, None)),
        ("", [("a", 1.0)], ("failed", None, None, None)),
    ],
)
def test_parse_responses_derives_status_and_top_prediction(
    spark, error, answer, expected
):
    schema = "true_label string, error string, predictions array<struct<tag_name: string, probability: double>>"
    parsed_df = parse_responses(spark.createDataFrame([("a", error, answer)], schema))
    assert to_sorted_tuples(
        parsed_df, "status", "predicted_label", "confidence", "true_prob"
    ) == [expected]


@pytest.fixture
def twenty_images(spark, tmp_path) -> str:
    files = [
        (file_id, f"a/{file_id}.png", at(0), bytes([file_id])) for file_id in range(20)
    ]
    return write_tables(tmp_path / "in", image_files=files, class_names=[("a", "A")])


def make_counting_scorer(marker_dir: Path, tag: str = "a", fail_on_call: int = 0):
    """Return a scorer that writes a marker file per call and aborts its task on call number ``fail_on_call``."""

    def scorer(_content):
        (marker_dir / f"call-{uuid.uuid4()}").touch()
        if len(list(marker_dir.glob("call-*"))) == fail_on_call:
            raise SystemExit("stopped by the test")
        return {tag: 1.0}

    return scorer


def test_scorer_fingerprint_is_stable_across_processes_and_changes_with_settings():
    script = """
import functools, re, sys, threading, numpy
from runpy import run_path
ADDRESS = sys.argv[2]
class Client:
    def __init__(self):
        self.tags, self.lock, self.weights, self.rule = set("abcdef"), threading.Lock(), numpy.ones(3), re.compile("x")
    def ask(self, content, tries):
        return content in {"p", "q", "r"}
ask = functools.partial(Client().ask, tries=2)
print(run_path(sys.argv[1])["fingerprint"](lambda content: ask(ADDRESS + content)))
"""

    def run_in_subprocess(address: str, hash_seed: str) -> bytes:
        command = [
            sys.executable,
            "-c",
            script,
            fingerprint.__code__.co_filename,
            address,
        ]
        return subprocess.check_output(
            command, env=os.environ | {"PYTHONHASHSEED": hash_seed}
        )

    assert (
        run_in_subprocess("east", "1")
        == run_in_subprocess("east", "2")
        != run_in_subprocess("west", "1")
    )
    scorers = [
        lambda _: {"a": 1},
        lambda _: {"b": 1},
        partial(dict, a=1),
        partial(dict, a=2),
        len,
        repr,
    ]
    assert len(set(map(fingerprint, scorers))) == len(scorers)
