"""Helpers for streaming from a table or directory tree and writing to tables with exactly-once semantics.

Spark's checkpoint tracks committed micro-batches and replays an uncommitted one with the same rows after a restart.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from classgauge.operators.classes import filter_to_classes, labelled_images
from classgauge.plans.common import class_names
from classgauge.runtime import checkpoint, get_state_partition_count, session_settings
from classgauge.sources.files import escape_glob
from classgauge.sources.inbox import sync_inbox
from classgauge.sources.inputs import (
    SCHEMAS,
    InputSource,
    get_selected_folders,
    get_tree_root,
)
from classgauge.sources.merging import BucketedTable
from classgauge.sources.store import Workspace
from classgauge.sources.tree import file_contents, repartition_by_path, stream_file_tree

MIN_BATCHES = 3
MAX_BYTES_PER_BATCH = 512 * 2**30

BatchHandler = Callable[[DataFrame, str], None]

_CHECKPOINTS = "stream_checkpoint"
_BATCHES = "batches"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    workspace: Workspace,
    source: InputSource,
    name: str,
    num_batches: int = MIN_BATCHES,
    time_column: str | None = None,
) -> DataFrame:
    """Stream the available rows of an input table in several micro-batches. A batch holds at least one whole file."""
    if num_batches < 1:
        raise ValueError(f"There must be at least one batch, not {num_batches}.")
    inbox = sync_inbox(workspace, source, name, num_batches, time_column)
    batch_bytes = min(inbox.size() // num_batches + 1, MAX_BYTES_PER_BATCH)
    reader = workspace.spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(escape_glob(inbox.path))


def first_seen(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys``, optimised for narrow rows with heavily repeated keys.

    Streaming ``dropDuplicates`` has no map-side step, so a hot key would overload a single task.
    Duplicates are therefore first dropped statelessly within each Arrow batch, before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def _get_stream_conf(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults for options the session leaves unset. State never expires, so it is kept on disk."""
    state_conf = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_STATE_CONF
    )
    return {
        "spark.sql.shuffle.partitions": str(get_state_partition_count(spark)),
        **state_conf,
    }


def _run_streaming_queries(
    workspace: Workspace, writers: dict[str, DataStreamWriter]
) -> None:
    """Run the streaming queries concurrently until all available input is processed."""
    with ExitStack() as stack:
        queries = []
        with session_settings(workspace.spark, _get_stream_conf(workspace.spark)):
            for name, writer in writers.items():
                checkpoint_dir = workspace.root / _CHECKPOINTS / name
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=checkpoint_dir.path
                    )
                )
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def append_streams(workspace: Workspace, **streams: DataFrame) -> None:
    """Append each stream to the table of the same name using Spark's file sink."""
    writers = {}
    for name, stream in streams.items():
        workspace.table(name).declare(stream.schema)
        writers[name] = stream.writeStream.format("parquet").option(
            "path", workspace.table(name).path
        )
    _run_streaming_queries(workspace, writers)


def run_batches(
    workspace: Workspace,
    stream: DataFrame,
    write_batch: BatchHandler,
    mode: str = "append",
) -> None:
    """Call ``write_batch`` with each available micro-batch and its load ID, which is stable across replays."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, str(batch_id))
    )
    _run_streaming_queries(workspace, {_BATCHES: writer})


def run_stateful_batches(
    workspace: Workspace,
    stream: DataFrame,
    write_batch: BatchHandler,
    mode: str = "append",
) -> None:
    """Like ``run_batches``, for a stateful stream whose micro-batches must each be evaluated exactly once."""

    def materialise_and_write(batch_df: DataFrame, load_id: str) -> None:
        batch_df.persist()
        try:
            # State is committed only when the whole batch is consumed, which writers may skip on a replay.
            batch_df.count()
            write_batch(batch_df, load_id)
        finally:
            batch_df.unpersist()

    run_batches(workspace, stream, materialise_and_write, mode)


def _has_uncommitted_batch(workspace: Workspace) -> bool:
    checkpoint_dir = workspace.root / _CHECKPOINTS / _BATCHES
    last_started, last_committed = (
        max(map(int, (checkpoint_dir / log).names("[0-9]*")), default=-1)
        for log in ("offsets", "commits")
    )
    return last_started > last_committed


def _process_new_files(
    workspace: Workspace,
    tree: str,
    folders: list[str] | None,
    write_batch: BatchHandler,
) -> None:
    """Process each path once. A batch's paths are persisted first, so a replay sees them even if the tree changed."""
    seen_paths = BucketedTable(workspace.root / "seen_paths", "path")
    content = file_contents(workspace.spark, tree)

    def write_new_files(listing: DataFrame, load_id: str) -> None:
        seen_paths.append(seen_paths.without_stored(listing), load_id)
        new_files = seen_paths.read(load_id)
        write_batch(
            checkpoint(repartition_by_path(new_files, new_files.count())).withColumn(
                "content", content
            ),
            load_id,
        )

    # Spark runs one batch per run for a Python data source, so replaying an uncommitted batch needs an extra run.
    for _ in range(1 + _has_uncommitted_batch(workspace)):
        run_batches(
            workspace, stream_file_tree(workspace.spark, tree, folders), write_new_files
        )


def process_new_images(
    workspace: Workspace,
    source: InputSource,
    write_batch: BatchHandler,
    num_batches: int = MIN_BATCHES,
) -> None:
    """Pass new images of the selected classes to ``write_batch``. For a directory tree, only paths are streamed."""
    classes = class_names(workspace.spark, source)

    def write_selected_images(files: DataFrame, load_id: str) -> None:
        write_batch(filter_to_classes(labelled_images(files), classes), load_id)

    if tree := get_tree_root(source):
        _process_new_files(
            workspace,
            tree,
            get_selected_folders(workspace.spark, source),
            write_selected_images,
        )
    else:
        run_batches(
            workspace,
            stream_table(workspace, source, "image_files", num_batches, "modified_at"),
            write_selected_images,
        )
