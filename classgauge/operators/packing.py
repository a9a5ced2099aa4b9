"""Compressed checkpoints for DataFrames with many narrow rows.

Spark's built-in checkpoint serializes each row separately and uncompressed, which inflates
rows of a few numeric columns to many times their size.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classgauge.runtime import checkpoint

Batches = Iterator[pa.RecordBatch]


class CompressedCheckpoint:
    """Checkpoint ``source.mapInArrow(transform, schema)`` as compressed Arrow batches and expose the result as ``rows``."""

    def __init__(
        self,
        source: DataFrame,
        transform: Callable[[Batches], Batches],
        schema: StructType,
    ):
        def compress(batches: Batches) -> Batches:
            for batch in transform(batches):
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                yield pa.record_batch(
                    {"size": [len(batch)], "batch": [sink.getvalue().to_pybytes()]}
                )

        def decompress(batches: Batches) -> Batches:
            for batch in batches:
                for payload in batch["batch"]:
                    yield from pa.ipc.open_stream(payload.as_buffer())

        self._packed = checkpoint(
            source.mapInArrow(compress, "size bigint, batch binary")
        )
        self.rows = self._packed.mapInArrow(decompress, schema.toNullable())

    def count(self) -> int:
        """Return the row count without decompressing the batches."""
        return self._packed.agg(F.sum("size")).first()[0] or 0
