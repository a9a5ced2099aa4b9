"""A Spark sink that uploads batches of images to a training service.

Accepted uploads can't be rolled back, so the sink records progress without waiting for the job to commit. After each
*wave* (a group of batches with the same label), the task commits the upload results to a Parquet receipt file with a
deterministic name. A retried task skips waves that have a receipt, and later runs exclude images already accepted.
The tasks' commit messages are aggregated into the run's ``_outcome`` file.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from classgauge.operators.uploads import Uploader
from classgauge.runtime import format_error, register_data_source
from classgauge.sources.files import whole_file
from classgauge.sources.store import Table

OUTCOME_FILE = "_outcome"

_RECEIPT_SCHEMA = pa.schema(
    {
        "label": pa.string(),
        "batch_no": pa.int64(),
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "status": pa.string(),
        "uploaded_at": pa.timestamp("us", "UTC"),
    }
)


class _Image(NamedTuple):
    label: str
    batch_no: int
    file_id: int
    file_name: str
    content: bytes | None


@dataclass
class _UploadCommitMessage(WriterCommitMessage):
    waves_sent: int = 0
    images_sent: int = 0
    waves_skipped: int = 0


@dataclass
class _BatchWriter(DataSourceArrowWriter):
    uploader: Uploader
    batches_per_wave: int
    system: fs.FileSystem
    folder: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _UploadCommitMessage:
        images = (
            _Image(*row)
            for batch in iterator
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        commit_message = _UploadCommitMessage()
        for _, wave in groupby(
            images,
            lambda image: (image.label, (image.batch_no - 1) // self.batches_per_wave),
        ):
            first_image = next(wave)
            receipt_path = f"{self.folder}/wave-{first_image.file_id}.parquet"
            if self.system.get_file_info(receipt_path).is_file:
                commit_message.waves_skipped += 1
                continue
            batches = groupby(chain([first_image], wave), attrgetter("batch_no"))
            results = pa.concat_tables(self._send(list(batch)) for _, batch in batches)
            with whole_file(self.system, receipt_path) as stream:
                pq.write_table(results, stream)
            commit_message.waves_sent += 1
            commit_message.images_sent += len(results)
        return commit_message

    def commit(self, messages: list[_UploadCommitMessage | None]) -> None:
        self._sum_up(messages, finished=True)

    def abort(self, messages: list[_UploadCommitMessage | None]) -> None:
        self._sum_up(messages, finished=False)

    def _send(self, batch: list[_Image]) -> pa.Table:
        """Upload a batch in one call. Mark it as failed if the call raises or doesn't return one status per file."""
        *columns, contents = map(list, zip(*batch))
        timestamps = [datetime.now(UTC)] * len(batch)
        try:
            statuses = list(
                self.uploader(batch[0].label, list(zip(columns[-1], contents)))
            )
            return pa.table([*columns, statuses, timestamps], schema=_RECEIPT_SCHEMA)
        except Exception as error:
            return pa.table(
                [*columns, [f"Error: {format_error(error)}"] * len(batch), timestamps],
                schema=_RECEIPT_SCHEMA,
            )

    def _sum_up(
        self, messages: list[_UploadCommitMessage | None], finished: bool
    ) -> None:
        task_metrics = [vars(message) for message in messages if message is not None]
        totals = {
            name: sum(metrics[name] for metrics in task_metrics)
            for name in vars(_UploadCommitMessage())
        }
        with whole_file(self.system, f"{self.folder}/{OUTCOME_FILE}") as stream:
            stream.write(
                json.dumps(
                    {
                        "finished": finished,
                        "tasks_committed": len(task_metrics),
                        **totals,
                    }
                ).encode()
            )


def send_batches(
    batches_df: DataFrame, uploader: Uploader, batches_per_wave: int, log_table: Table
) -> DataFrame:
    """Upload the output of ``uploads.partition_for_upload``; return the results, logged as a new ``log_table`` load."""
    log_table.declare(from_arrow_schema(_RECEIPT_SCHEMA))
    load_id = str(len(log_table.loads()) + 1)
    log_table.load_folder(load_id).make_folder()
    writer = _BatchWriter(
        uploader, batches_per_wave, *log_table.load_folder(load_id).for_tasks()
    )
    # Options appear in query plans and the uploader may hold credentials, so register a unique format per run instead.
    format_name = f"training_service_{uuid.uuid4().hex}"

    class TrainingServiceDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
            return writer

    register_data_source(batches_df.sparkSession, TrainingServiceDataSource)
    batches_df.select(*_Image._fields).write.format(format_name).mode("append").save()
    return log_table.read(load_id)
