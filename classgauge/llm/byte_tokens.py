"""A common byte-level interface to BPE and SentencePiece tokenizers, for text prefixed with a space.

In both tokenizer types, neither a token nor a tokenization decision crosses a space that follows a non-whitespace
character. Text is therefore split into *words* at those spaces, and each distinct word in a block is encoded once.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from classgauge.llm.arrays import to_binary_array, get_bytes_and_offsets, to_list_array
from classgauge.llm.pieces import SPACE_MARKER, load_model, read_tokenizer_file

_WORDS_AT_ONCE, _WORDS_PER_TEXT = 2048, 64
# Lookup table: whether a byte can be the last UTF-8 byte of a whitespace character or of the space marker.
_MAY_END_WHITESPACE = np.isin(
    np.arange(256),
    [
        char.encode()[-1]
        for char in (SPACE_MARKER, *filter(str.isspace, map(chr, range(0x3001))))
    ],
)

Encoder = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class ByteTokenizer:
    """The bytes of each token id, and an ``open`` factory that gives a task an encoder for space-prefixed texts."""

    token_bytes: pa.Array
    open: Callable[[], Encoder]

    @property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    def encode_words(
        self, encoder: Encoder, words: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's token ids, and a mask of the words whose tokens decode back to the original bytes."""
        chunks = []
        round_trips = np.ones(len(words), bool)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words[start : start + _WORDS_AT_ONCE]
            if (ids := self._encode_joined(encoder, batch)) is None:
                ids = pa.array(
                    encoder(batch.cast(pa.large_string()).to_pylist()),
                    pa.list_(pa.int32()),
                )
                decoded = pc.binary_join(
                    pa.ListArray.from_arrays(
                        ids.offsets, self.token_bytes.take(ids.values)
                    ),
                    b"",
                )
                round_trips[start : start + len(batch)] = pc.equal(
                    decoded, batch.cast(pa.binary())
                )
            chunks.append(ids)
        return (
            pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks(),
            round_trips,
        )

    def _encode_joined(self, encoder: Encoder, words: pa.Array) -> pa.ListArray | None:
        """Encode concatenated words for speed and split the ids by byte offset. Return None if the round trip fails."""
        data, offsets = get_bytes_and_offsets(words)
        is_text_start = _MAY_END_WHITESPACE[data[offsets[:-1] - 1]] | (
            np.arange(len(words)) % _WORDS_PER_TEXT == 0
        )
        texts = (
            to_binary_array(data, offsets[:-1][is_text_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encoder(texts)), np.int32)
        decoded, token_offsets = get_bytes_and_offsets(self.token_bytes.take(ids))
        if not np.array_equal(decoded, data):
            return None
        return to_list_array(np.diff(np.searchsorted(token_offsets, offsets)), ids)


def find_word_starts(data: np.ndarray, text_starts: Sequence[int]) -> np.ndarray:
    """Return the byte offset of each word in a buffer of concatenated, space-prefixed texts."""
    is_word_start = np.append(data == ord(" "), False)
    is_word_start[1:] &= ~_MAY_END_WHITESPACE.take(data)
    is_word_start[text_starts] = True
    return np.flatnonzero(is_word_start[:-1])


def _make_byte_level_encoder(description: str) -> Encoder:
    tokenizer = Tokenizer.from_str(description)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A single-text batch runs on one core and skips the offset computation that ``encode`` performs.
    return lambda texts: [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]


def load_byte_level_tokenizer(name: str, directory: str | None = None) -> ByteTokenizer:
    """Load a byte-level BPE tokenizer from a JSON file. Special-token strings are encoded as plain text."""
    description = read_tokenizer_file(name, directory).decode()
    config = json.loads(description)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    if not is_plain or not all(token["special"] for token in config["added_tokens"]):
        raise ValueError(f"{name} is no plain byte-level tokenizer.")
    # Byte-level vocabularies keep printable Latin-1 characters as is and map all other bytes to U+0100 and up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 0x100)
    )
    vocab = config["model"]["vocab"]
    token_bytes = pa.array(
        [
            token.translate(byte_decoder).encode("latin-1")
            for token in sorted(vocab, key=vocab.get)
        ]
    )
    return ByteTokenizer(token_bytes, partial(_make_byte_level_encoder, description))


def _make_sentencepiece_encoder(model: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=model)
    space_ids = [processor.piece_to_id(SPACE_MARKER)]
    # SentencePiece restores the stripped leading space, except when the remaining text is empty.
    return lambda texts: [
        ids or space_ids
        for ids in processor.encode([text[1:] for text in texts], num_threads=1)
    ]


def load_sentencepiece_tokenizer(
    name: str, directory: str | None = None
) -> ByteTokenizer:
    """Load a SentencePiece model from a file. The space marker decodes to a space, and ``<0xHH>`` to that byte."""
    model = load_model(name, directory)
    processor = SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    return ByteTokenizer(
        pa.array(map(id_to_bytes, range(processor.vocab_size()))),
        partial(_make_sentencepiece_encoder, model),
    )
