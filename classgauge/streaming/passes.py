"""Resumable scoring passes over a set of images, for slow or costly scorers in jobs that may be interrupted.

The input is staged once as small Parquet work files, using a single scan and no shuffle. For a directory tree, only
the paths are staged. A stream scores those files one micro-batch (*wave*) at a time and writes to Spark's file sink,
so each response is stored exactly once and a restart repeats only the calls of the uncommitted micro-batch.

A pass records its scorer, model and input. It stays open until the caller has written all results, and an open pass
can be resumed only with the same scorer, model and images.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from classgauge.defaults import WAVE_SECONDS, WAVE_SIZE
from classgauge.operators.scoring import Scorer, call_scorer
from classgauge.sources.files import escape_glob
from classgauge.sources.inputs import ContentColumn
from classgauge.sources.store import ScratchFolder, Workspace
from classgauge.streaming.runner import append_streams

_MIN_IMAGES_PER_FILE = 250


class ResumeMismatchError(ValueError):
    """Raised when resuming an unfinished pass would mix results from different scorers, models or images."""


@dataclass(frozen=True)
class ThrottleConfig:
    """Rate limits for a scoring service, and the number of images scored before responses are committed."""

    calls_per_second: float | None = None
    failure_pause: float = 0.0
    wave_size: int = WAVE_SIZE

    def __post_init__(self):
        if self.wave_size < 1:
            raise ValueError(
                f"A wave must hold at least one image, not {self.wave_size}."
            )
        if self.calls_per_second is not None and self.calls_per_second <= 0:
            raise ValueError(
                f"The call rate must be positive, not {self.calls_per_second}."
            )

    @property
    def images_per_wave(self) -> int:
        """The micro-batch size, capped under a rate limit at the number of calls that fit in ``WAVE_SECONDS``."""
        rate_limited_size = (
            max(int(self.calls_per_second * WAVE_SECONDS), 1)
            if self.calls_per_second
            else self.wave_size
        )
        return min(self.wave_size, rate_limited_size)


def _input_fingerprint() -> Column:
    """Return an aggregate that changes if an image is added, removed, relabelled or rewritten. Reads no image bytes."""
    combined_hash = F.bit_xor(F.xxhash64("file_id", "true_label", "image", "version"))
    return F.concat_ws("-", F.count("*"), F.hex(combined_hash)).alias("images")


def _write_work_files(
    images: DataFrame, columns: list[str], folder: ScratchFolder, images_per_file: int
) -> str:
    """Write the work files and return the fingerprint of exactly the rows written."""
    observation = Observation()
    work_df = images.observe(observation, _input_fingerprint()).select(columns)
    work_df.write.option("maxRecordsPerFile", images_per_file).parquet(folder.path)
    return observation.get["images"]


def _validate_resume(workspace: Workspace, recorded: dict, current: dict) -> None:
    mismatches = [
        f"{key} {recorded[key]!r}, not {value!r}"
        for key, value in current.items()
        if recorded[key] != value
    ]
    if mismatches:
        raise ResumeMismatchError(
            f"The unfinished pass in {workspace.path} was begun with {' and '.join(mismatches)}."
            " Restore that to go on, or ask to start anew."
        )


@contextmanager
def scoring_pass(
    workspace: Workspace,
    images: DataFrame,
    carrier: ContentColumn,
    scorer: Scorer,
    identity: dict[str, str],
    pace: ThrottleConfig = ThrottleConfig(),
    start_anew: bool = False,
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one stored outcome per image, and mark the pass finished if the block succeeds.

    ``images`` must have ``file_id``, ``true_label``, ``image``, ``carrier.column``, and a ``version`` that changes
    with the image content. ``identity`` identifies the scorer and model. ``start_anew`` abandons an open pass,
    whose responses remain in their own folder under ``passes``.
    """
    spark = workspace.spark
    journal = workspace.journal("pass_records")
    columns = ["file_id", "true_label", "image", carrier.column]
    (entry_id, record), scratch_folder = journal.latest(), None
    if record.get("open") and not start_anew:
        _validate_resume(
            workspace,
            record["identity"],
            identity | images.agg(_input_fingerprint()).first().asDict(),
        )
        pass_workspace = workspace.within(record["folder"])
    else:
        folder = f"passes/{entry_id + 1:06d}-{uuid.uuid4().hex[:8]}"
        pass_workspace = workspace.within(folder)
        batch_size = pace.images_per_wave
        images_per_file = batch_size // max(
            min(
                spark.sparkContext.defaultParallelism,
                batch_size // _MIN_IMAGES_PER_FILE,
            ),
            1,
        )
        scratch_folder = ScratchFolder(spark, pass_workspace.path)
        identity = identity | {
            "images": _write_work_files(
                images, columns, scratch_folder, images_per_file
            )
        }
        record = {
            "open": True,
            "folder": folder,
            "work": scratch_folder.name,
            "per_file": images_per_file,
            "identity": identity,
        }
        journal.add(entry_id := entry_id + 1, record)

    files_per_trigger = max(pace.images_per_wave // record["per_file"], 1)
    reader = spark.readStream.schema(images.select(columns).schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    image_stream = carrier.with_content(
        reader.parquet(escape_glob((pass_workspace.root / record["work"]).path))
    )
    append_streams(
        pass_workspace,
        answers=call_scorer(
            image_stream,
            scorer,
            pace.calls_per_second,
            pace.failure_pause,
            files_per_trigger,
        ),
    )
    yield pass_workspace.read("answers")
    journal.add(entry_id + 1, record | {"open": False})
    if scratch_folder:
        scratch_folder.discard()
