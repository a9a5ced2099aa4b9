"""Array aggregation over all examples: the only distributed step shared by the model fits."""

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Terms = Iterable[tuple[tuple, np.ndarray]]


def _deserialize_terms(batch: pa.RecordBatch) -> Terms:
    for key, total in zip(batch["key"].to_pylist(), batch["total"]):
        yield tuple(json.loads(key)), np.frombuffer(total.as_py())


def _sum_per_partition(
    df: DataFrame, compute_terms: Callable[[pa.RecordBatch], Terms]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for key, values in (term for batch in batches for term in compute_terms(batch)):
            totals[key] = totals.get(key, 0.0) + values.ravel()
        if totals:
            keys = [json.dumps(key) for key in totals]
            sums = [total.tobytes() for total in totals.values()]
            yield pa.record_batch({"key": keys, "total": sums})

    return df.mapInArrow(sum_partition, "key string, total binary")


def sum_arrays(
    df: DataFrame, compute_terms: Callable[[pa.RecordBatch], Terms]
) -> dict[tuple, np.ndarray]:
    """Sum, by key, the arrays that ``compute_terms`` yields for each record batch. Return flattened arrays.

    Each task emits one partial sum per key, and these are merged after a shuffle, so the result collected
    to the driver scales with the model size, not with the data or the cluster.
    """
    sums_df = _sum_per_partition(
        _sum_per_partition(df, compute_terms).repartition("key"), _deserialize_terms
    )
    return dict(
        term
        for batch in sums_df.toArrow().to_batches()
        for term in _deserialize_terms(batch)
    )
