"""Tokenization shared by the operators. A word is a run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish, one block per language.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more no not of on one only or our out she so than that the their them there they this to up was we were
    what when which who will with would you your

    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist
    mit nach nicht noch nur oder sich sie sind über um und von vor war werden wie wir wird zu zum zur

    à au aux avec ce ces cette dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que
    qui sa se ses son sont sur un une vous

    al como con del el ella esta este fue ha las lo los más muy o para pero por sin sobre su sus una y ya
    """.split())


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


class Tokens(NamedTuple):
    """Dictionary-encoded words or lines from a batch of texts, in their original order."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Tokens:
    token_lists = pc.ascii_split_whitespace(texts)
    return _encode_tokens(token_lists, pc.binary_length(token_lists.flatten()))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts on line feeds, dropping blank lines."""
    token_lists = pc.split_pattern(texts, "\n")
    return _encode_tokens(
        token_lists, pc.binary_length(pc.ascii_trim_whitespace(token_lists.flatten()))
    )


def _encode_tokens(token_lists: pa.ListArray, lengths: pa.Array) -> Tokens:
    non_empty = lengths.to_numpy() > 0
    encoded = token_lists.flatten().filter(non_empty).dictionary_encode()
    row_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    return Tokens(
        row_indices[non_empty],
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
    )
