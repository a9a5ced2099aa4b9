"""SentencePiece encoding over the corpus's deduplicated chunks, and decoding.

A chunk is a run of whitespace markers and the word that follows. If no piece in the model spans a word and the
next marker, a text's token ids are the concatenation of its chunks' ids. Each distinct chunk is therefore
tokenised once, in its hash partition, and the ids are joined back to the texts by position.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from classgauge.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_strings,
    to_list_array,
    sizes_to_offsets,
)
from classgauge.llm.blocks import (
    BLOCK_BYTES,
    Arrays,
    Requests,
    split_by_partition,
    query_partitions,
    concat_responses,
    unpack_text_block,
    pack_text_blocks,
)
from classgauge.llm.words import text_or_empty

SPACE_MARKER = "▁"

_SPACE = ord(" ")
# Replaces a chunk's first marker. This byte never occurs in UTF-8, so it also serves as the chunk delimiter.
_CHUNK_START = 0xFF


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def load_model(name: str, folder: str | None = None) -> bytes:
    """Load a SentencePiece model with ``read_tokenizer_file`` and validate that it supports chunked encoding."""
    model = read_tokenizer_file(name, folder)
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if SPACE_MARKER not in pieces or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        raise ValueError(f"{name} has pieces that cross white space markers.")
    probe = " A  ﬁ\t①\n "
    if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError(
            f"{name} must put one marker before a text and change nothing but its spaces."
        )
    return model


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the chunks of all texts in order, and each text's offset into them."""
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring(texts, SPACE_MARKER, " ")
    )
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], _SPACE)
    offsets = offsets + sizes_to_offsets(non_empty)
    is_chunk_start = data == _SPACE
    is_chunk_start[1:] &= data[:-1] != _SPACE
    is_chunk_start[offsets[:-1][non_empty]] = True
    starts = np.flatnonzero(is_chunk_start)
    data[starts] = _CHUNK_START
    return to_binary_array(data, starts).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


def _sort_chunks_by_partition(
    distinct_chunks: pa.Array, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that sort chunks by partition, then by value for better compression, and their partition ids."""
    partition_ids = hash_strings(distinct_chunks) % num_partitions
    order = pc.sort_indices(distinct_chunks).to_numpy()
    order = order[np.argsort(partition_ids[order], kind="stable")]
    return order, partition_ids[order]


def _encode_chunks(processor: SentencePieceProcessor, requests: Arrays) -> Arrays:
    """Return the token ids of each request's chunks, incremented by one so that zero can terminate each chunk."""
    data = np.concatenate(requests)
    starts = np.flatnonzero(data == _CHUNK_START)
    chunks = to_binary_array(data, starts).dictionary_encode()
    # The processor restores the leading marker, except for empty input.
    marker_only_ids = [processor.piece_to_id(SPACE_MARKER)]
    encoded_batches = []
    for batch_start in range(0, len(chunks.dictionary), 10_000):
        words = [
            chunk[1:].decode()
            for chunk in chunks.dictionary[
                batch_start : batch_start + 10_000
            ].to_pylist()
        ]
        terminated_ids = [
            [*(ids or marker_only_ids), -1]
            for ids in processor.encode(words, num_threads=1)
        ]
        encoded_batches.append(pa.array(terminated_ids, pa.list_(pa.int32())))
    chunk_ids = pa.concat_arrays(encoded_batches).take(chunks.indices)
    request_offsets = np.searchsorted(
        starts, sizes_to_offsets([len(request) for request in requests])
    )
    return np.split(
        chunk_ids.flatten().to_numpy() + 1,
        chunk_ids.offsets.to_numpy()[request_offsets[1:-1]],
    )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    texts = (
        processor.decode(row.values.to_numpy().tolist()) if row.is_valid else None
        for row in ids
    )
    return pa.array(texts, pa.string())


def encode(
    docs: DataFrame,
    model: bytes,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenise each row of ``docs``, returning ``doc_id`` and the ``ids`` of its full text, without BOS or EOS ids.

    ``model`` comes from ``load_model``. With ``round_trip``, the ids are also decoded into a ``decoded`` column
    in the same task, which avoids the second Python worker that ``decode`` would need.

    Null and empty texts get no ids, and a text larger than a block gets its own block. ``doc_id`` is passed
    through, so it may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    blocks, num_partitions = pack_text_blocks(
        docs.select("doc_id", text_or_empty().alias("text")), block_bytes
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def create_processor() -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=broadcast_model.value)

    def build_requests(payload: bytes) -> Requests:
        distinct_chunks = _split_into_chunks(unpack_text_block(payload)["text"])[
            0
        ].dictionary
        order, partition_ids = _sort_chunks_by_partition(
            distinct_chunks, num_partitions
        )
        return (
            (partition_id, get_bytes_and_offsets(distinct_chunks.take(indices))[0])
            for partition_id, indices in split_by_partition(partition_ids, order)
        )

    def join_responses(block_id: int, payload: bytes, responses: Arrays) -> pa.Table:
        rows = unpack_text_block(payload)
        terminated_ids = concat_responses(responses).astype(np.int32)
        chunks, text_offsets = _split_into_chunks(rows["text"])
        id_lookup = to_list_array(
            np.diff(np.flatnonzero(terminated_ids == 0), prepend=-1) - 1,
            terminated_ids[terminated_ids > 0] - 1,
        )
        inverse_order = np.argsort(
            _sort_chunks_by_partition(chunks.dictionary, num_partitions)[0]
        )
        ids = id_lookup.take(inverse_order[chunks.indices.to_numpy()])
        ids_per_text = pa.ListArray.from_arrays(
            ids.offsets.take(text_offsets), ids.flatten()
        )
        result = {"doc_id": rows["doc_id"], "ids": ids_per_text}
        if round_trip:
            result["decoded"] = _decode_ids(create_processor(), ids_per_text)
        return pa.table(result)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return query_partitions(
        blocks,
        num_partitions,
        build_requests,
        lambda _, requests: _encode_chunks(create_processor(), requests),
        join_responses,
        schema,
    )


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode each array of token ids to text. An empty array gives an empty string, and null gives null."""

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode_ids(processor, batch) for batch in batches)

    return decode_ids(ids)
