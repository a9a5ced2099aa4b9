"""Look up billions of small keys across the corpus without creating a Spark row per key.

Documents are packed into blocks of a few megabytes. A block sends its *distinct* keys, as arrays, to the
partitions that own them; each partition handles the requests of all blocks at once; and the responses return
to their block, which matches them by position. Spark shuffles compressed arrays, and even a hot key reaches
its partition only once per block.

No block or partition sends more than about ``FAN_OUT`` shuffle rows. With more partitions than that, messages are
bundled and routed over multiple hops, at one extra shuffle each way per additional power of ``FAN_OUT``.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from classgauge.llm.arrays import split_by_size, sizes_to_offsets, run_start_mask

BLOCK_BYTES = 8 * 2**20
FAN_OUT = 1024

_ROW_BYTES = 64
_MESSAGE_SCHEMA = pa.schema(
    {"station": pa.int64(), "labels": pa.binary(), "items": pa.binary()}
)

Requests = Iterable[tuple[int, np.ndarray]]
Arrays = list[np.ndarray]


def pack(array: np.ndarray) -> bytes:
    """Compress an integer array by splitting each column into byte planes and dropping unused high bytes."""
    columns = []
    for column in np.atleast_2d(array.T):
        column = np.ascontiguousarray(column).view(f"u{array.itemsize}")
        byte_width = (int(column.max(initial=0)).bit_length() + 7) // 8
        planes = (
            column.view(np.uint8).reshape(-1, array.itemsize)[:, :byte_width].T.copy()
        )
        columns.append([plane.tobytes() for plane in planes])
    return zstandard.compress(pickle.dumps((array.dtype.str, array.shape, columns)), 1)


def unpack(packed: bytes) -> np.ndarray:
    dtype, shape, columns = pickle.loads(zstandard.decompress(packed))
    array = np.zeros((len(columns), shape[0]), dtype)
    for column, planes in zip(array, columns):
        for byte_index, plane in enumerate(planes):
            column.view(np.uint8)[byte_index :: array.itemsize] = np.frombuffer(
                plane, np.uint8
            )
    return array.T.reshape(shape)


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rebatch a task's rows into blocks of about ``size`` bytes of ``text``, each with a unique block id."""
    next_block_id = TaskContext.get().partitionId() << 32
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        row_sizes = pc.binary_length(rows["text"]).to_numpy() + _ROW_BYTES
        blocks = [rows[start:end] for start, end in split_by_size(row_sizes, size)]
        yield from enumerate(blocks[:-1], next_block_id)
        next_block_id = next_block_id + len(blocks[:-1])
        pending = blocks[-1:]
    yield from enumerate(pending, next_block_id)


def pack_text_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Pack rows with non-null ``text`` into (``block``, ``body``) rows, and return a partition count for their size."""

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_numbered_blocks(batches, block_bytes):
            body = zstandard.compress(
                block.schema.serialize().to_pybytes() + block.serialize().to_pybytes()
            )
            yield pa.record_batch({"block": [block_id], "body": [body]})

    (total_bytes,) = df.select(F.sum(F.octet_length("text"))).first()
    # Sort so a retried task builds the same blocks; the shuffle lets the request and response stages share one copy.
    blocks_df = df.sortWithinPartitions(*df.columns).mapInArrow(
        pack_rows, "block bigint, body binary"
    )
    return blocks_df.repartition("block"), 1 + (total_bytes or 0) // block_bytes


def unpack_text_block(body: bytes) -> pa.RecordBatch:
    """Deserialize the body of a text block into its rows."""
    return pa.ipc.open_stream(zstandard.decompress(body)).read_next_batch()


def split_by_partition(partition_ids: np.ndarray, items: np.ndarray) -> Requests:
    """Split items into one request per partition. The items must be sorted by partition id."""
    starts = np.flatnonzero(run_start_mask(partition_ids))
    return zip(partition_ids[starts].tolist(), np.split(items, starts[1:]))


def split_into_responses(values: np.ndarray, requests: Arrays) -> Arrays:
    """Split an array with one value per requested item into one response per request."""
    return np.split(
        values, sizes_to_offsets([len(request) for request in requests])[1:-1]
    )


def concat_responses(answers: Arrays) -> np.ndarray:
    return np.concatenate(answers) if answers else np.zeros(0, np.int64)


class _Message(NamedTuple):
    """Request number ``part`` from ``block`` to partition ``owner``, or the response to it."""

    block: int
    part: int
    owner: int
    items: np.ndarray


def _posted(
    letters: Iterable[_Message], station_of: Callable[[_Message], int]
) -> pa.Table:
    """Bundle messages into one row per shuffle key (``station``), as assigned by ``station_of``."""
    bundles = defaultdict(list)
    for message in letters:
        bundles[station_of(message)].append(message)
    headers = [
        pack(np.array([(*message[:3], len(message.items)) for message in bundle]))
        for bundle in bundles.values()
    ]
    payloads = [
        pack(np.concatenate([message.items for message in bundle]))
        for bundle in bundles.values()
    ]
    return pa.table([list(bundles), headers, payloads], schema=_MESSAGE_SCHEMA)


def _unpack_messages(messages: pa.Table) -> Iterator[_Message]:
    for headers, payload in zip(messages["labels"], messages["items"]):
        payload, start = unpack(payload.as_py()), 0
        for block_id, request_index, partition_id, size in unpack(
            headers.as_py()
        ).tolist():
            yield _Message(
                block_id, request_index, partition_id, payload[start : start + size]
            )
            start += size


def _build_hop_partitioners(
    num_partitions: int, to_owner: bool
) -> list[Callable[[_Message], int]]:
    """Return one shuffle key function per hop. Each hop replaces one digit of the source id with the target's."""
    num_hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_partitions)
    radix = math.ceil(num_partitions ** (1 / num_hops))

    def get_relay_partition(stride: int, message: _Message) -> int:
        block_partition = (
            xxhash.xxh3_64_intdigest(message.block.to_bytes(8)) % num_partitions
        )
        source, target = (
            (block_partition, message.owner)
            if to_owner
            else (message.owner, block_partition)
        )
        return target - target % stride + source % stride

    relay_partitioners = [
        partial(get_relay_partition, radix**hops_left)
        for hops_left in range(num_hops - 1, 0, -1)
    ]
    return [*relay_partitioners, attrgetter("owner" if to_owner else "block")]


def _forward_messages(
    messages: DataFrame, station_of: Callable[[_Message], int]
) -> DataFrame:
    return messages.groupBy("station").applyInArrow(
        lambda bundles: _posted(_unpack_messages(bundles), station_of), messages.schema
    )


def _shuffle_requests(
    blocks_df: DataFrame,
    num_partitions: int,
    build_requests: Callable[[bytes], Requests],
) -> GroupedData:
    first_hop, *later_hops = _build_hop_partitioners(num_partitions, to_owner=True)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, body in zip(batch["block"].to_pylist(), batch["body"]):
                messages = (
                    _Message(block_id, request_index, *request)
                    for request_index, request in enumerate(
                        build_requests(body.as_py())
                    )
                )
                yield from _posted(messages, first_hop).to_batches()

    requests_df = blocks_df.select("block", "body").mapInArrow(
        send_requests, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return reduce(_forward_messages, later_hops, requests_df).groupBy("station")


def scatter_to_partitions(
    blocks_df: DataFrame,
    num_partitions: int,
    build_requests: Callable[[bytes], Requests],
    finalize: Callable[[int, Arrays], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle the arrays from ``build_requests`` to their partitions, and apply ``finalize`` to each partition."""
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def finalize_partition(messages: pa.Table) -> pa.Table:
        arrays = [message.items for message in _unpack_messages(messages)]
        return finalize(messages["station"][0].as_py(), arrays).cast(result_schema)

    return _shuffle_requests(blocks_df, num_partitions, build_requests).applyInArrow(
        finalize_partition, schema
    )


def query_partitions(
    blocks_df: DataFrame,
    num_partitions: int,
    build_requests: Callable[[bytes], Requests],
    handle_requests: Callable[[int, Arrays], Arrays],
    finalize: Callable[[int, bytes, Arrays], pa.Table],
    schema: str,
) -> DataFrame:
    """Send each block's requests to their partitions, and apply ``finalize`` to each block and its responses.

    ``build_requests`` maps a block body to (partition id, request) pairs, with 0-based ids. ``handle_requests``
    receives a partition id with all its requests and returns one response for each. ``finalize`` receives a block's
    id, body and responses in request order.
    """
    first_hop, *later_hops = _build_hop_partitioners(num_partitions, to_owner=False)

    def send_responses(messages: pa.Table) -> pa.Table:
        requests = list(_unpack_messages(messages))
        responses = handle_requests(
            requests[0].owner, [request.items for request in requests]
        )
        return _posted(
            (
                request._replace(items=items)
                for request, items in zip(requests, responses, strict=True)
            ),
            first_hop,
        )

    def finalize_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        responses = [
            message.items
            for message in sorted(_unpack_messages(messages), key=attrgetter("part"))
        ]
        return finalize(
            block["block"][0].as_py(), block["body"][0].as_py(), responses
        ).cast(result_schema)

    blocks_df = blocks_df.select("block", "body")
    result_schema = to_arrow_schema(StructType.fromDDL(schema))
    responses_df = reduce(
        _forward_messages,
        later_hops,
        _shuffle_requests(blocks_df, num_partitions, build_requests).applyInArrow(
            send_responses, from_arrow_schema(_MESSAGE_SCHEMA)
        ),
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("station"))
        .applyInArrow(finalize_block, schema)
    )


def with_corpus_counts(
    df: DataFrame,
    extract_hashes: Callable[[pa.Array], tuple[np.ndarray, ...]],
    finalize: Callable[..., pa.Table],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Count hashes across the corpus and pass each block the global counts of its hashes.

    ``extract_hashes`` maps a block's texts to 64-bit hashes and any extra arrays; ``finalize`` receives the block's
    rows, the count of each hash, and everything ``extract_hashes`` returned. Each partition keys on 32 bits of the
    hash, so collisions inflate a few counts in ten thousand. No count is too low, and equal hashes get equal counts.
    """
    blocks_df, num_partitions = pack_text_blocks(df, block_bytes)

    def to_partitioned_keys(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % num_partitions << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def build_requests(body: bytes) -> Requests:
        keys, counts = np.unique(
            to_partitioned_keys(extract_hashes(unpack_text_block(body)["text"])[0]),
            return_counts=True,
        )
        return split_by_partition(
            keys >> 32, np.column_stack([keys, counts]).astype(np.uint32)
        )

    def sum_counts(partition_id: int, requests: Arrays) -> Arrays:
        keys, counts = np.concatenate(requests).T
        codes = np.unique(keys, return_inverse=True)[1]
        return split_into_responses(
            np.bincount(codes, counts).astype(np.int64)[codes], requests
        )

    def attach_counts(block_id: int, body: bytes, answers: Arrays) -> pa.Table:
        block_rows = unpack_text_block(body)
        extracted = extract_hashes(block_rows["text"])
        return finalize(
            block_rows,
            concat_responses(answers)[
                np.unique(to_partitioned_keys(extracted[0]), return_inverse=True)[1]
            ],
            *extracted,
        )

    return query_partitions(
        blocks_df, num_partitions, build_requests, sum_counts, attach_counts, schema
    )
