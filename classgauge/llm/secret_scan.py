"""Detect credentials by regex pattern, and random-looking strings by sliding-window Shannon entropy.

Everything is a column expression, so a scan is a single pass in the JVM with no shuffle. Null and empty
texts have no spans, long texts are never truncated, and the result depends on no other row or column.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.llm.spans import SpanRule, find_spans, let, replace_spans

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""

PATTERN_RULES = (
    SpanRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 1)) >= 6,
    ),
    SpanRule("access", "AKIA[A-Z0-9]{16,}"),
    SpanRule("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for one alphabet.

    A run of ``alphabet`` characters is a secret if it matches the ``mixture`` regex and any ``window`` consecutive
    characters have an entropy of at least ``min_bits``. For alphabets that can also form paths and identifiers, the
    ``readable`` regex matches the human-readable parts, and enough characters must remain once those are removed.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    mixture: str
    readable: str | None = None


# Components of paths, slugs and identifiers: short or numeric segments, words with a vowel, and separators.
_NAME_PARTS_PATTERN = (
    r"(?<![A-Za-z0-9])(?:[0-9]++|[A-Za-z0-9]{1,4}+|[A-Z]++)(?![A-Za-z0-9])"
    r"|(?=[A-Z]?[a-z]{0,3}[aeiouy]|[AEIOU])[A-Z]?[a-z]{3,}+|[/_-]"
)
_MIN_UNREADABLE_CHARS = 8

# Hexadecimal, base32 and base64 strings.
CHARACTER_CLASSES = (
    CharacterClass(
        "random_hex", string.hexdigits, 20, 3.0, r"\A(?=.*[0-9])(?=.*[A-Fa-f])"
    ),
    CharacterClass(
        "random_upper",
        string.ascii_uppercase + "234567",
        20,
        3.6,
        r"\A(?=.*[2-7])(?=.*[G-Z])",
    ),
    CharacterClass(
        "random_mixed",
        string.ascii_letters + string.digits + "+/_-",
        20,
        3.6,
        r"\A(?=.*[G-Zg-z])(?=.*(?:[A-Za-z][0-9]++[A-Za-z]|[a-z][A-Z]{2}))",
        _NAME_PARTS_PATTERN,
    ),
)

# Known false positives: UUIDs, integrity checksums, placeholders and character sequences.
ALLOW_LIST = (
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"\Asha(1|256|384|512)-.*",
    r"(?i:example|placeholder|changeme|dummy|redacted)",
    r"(?i:abcdefgh[i-z]*|012345678?9?|123456789?0?|qwertyui[a-z]*)",
)


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a string at least ``window`` long.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``. Each step of the
    window decrements one count and increments one, so the sum is updated incrementally. The counts are
    bit-packed into a few 64-bit words, and each character is encoded as the bit offset of its count.
    """
    bits_per_count = window.bit_length()
    counts_per_word = 63 // bits_per_count
    bit_offsets = F.lit(
        [
            i // counts_per_word * 64 + i % counts_per_word * bits_per_count
            for i in range(len(alphabet))
        ]
    )
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = F.lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def get_count(symbol: Column, counts: Column) -> Column:
        word = F.get(counts, F.shiftright(symbol, 6))
        return (
            F.call_function("shiftright", word, symbol % 64) % 2**bits_per_count
        ).cast("int")

    def get_increment(symbol: Column, word_idx: Column) -> Column:
        increment = F.call_function("shiftleft", F.lit(1).cast("bigint"), symbol % 64)
        return F.when(F.shiftright(symbol, 6) == word_idx, increment).otherwise(0)

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[i]
            outgoing = F.get(symbols, i - window)
            decrease = F.coalesce(
                F.get(term_deltas, get_count(outgoing, counts) - 1), F.lit(0.0)
            )
            delta = F.when(incoming == outgoing, 0.0).otherwise(
                term_deltas[get_count(incoming, counts)] - decrease
            )
            total = acc["total"] + delta
            new_counts = F.transform(
                counts,
                lambda word, j: word
                - get_increment(outgoing, j)
                + get_increment(incoming, j),
            )
            return make_state(
                new_counts,
                total,
                F.when(i >= window - 1, F.least(acc["lowest"], total)),
            )

        zeros = F.array_repeat(
            F.lit(0).cast("bigint"), math.ceil(len(alphabet) / counts_per_word)
        )
        initial_state = make_state(zeros, F.lit(0.0), F.lit(None).cast("double"))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    symbols = F.transform(
        F.split(candidate, ""),
        lambda char: bit_offsets[F.position(char, F.lit(alphabet)) - 1],
    )
    return math.log2(window) - let(symbols, compute_min_total) / window


def _build_entropy_rule(
    char_class: CharacterClass, allow_list: Sequence[str]
) -> SpanRule:
    def is_random(stripped: Column) -> Column:
        is_eligible = (F.length(stripped) >= char_class.window) & stripped.rlike(
            char_class.mixture
        )
        if char_class.readable:
            is_eligible &= (
                F.length(F.regexp_replace(stripped, char_class.readable, ""))
                >= _MIN_UNREADABLE_CHARS
            )
        return is_eligible & (
            max_window_entropy(stripped, char_class.alphabet, char_class.window)
            >= char_class.min_bits
        )

    def is_secret(candidate: Column) -> Column:
        return let(
            F.regexp_replace(
                candidate, "|".join(f"(?:{entry})" for entry in allow_list), ""
            ),
            is_random,
        )

    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    return SpanRule(
        char_class.kind,
        f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}",
        is_secret,
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the spans of ``PATTERN_RULES`` matches and high-entropy strings, sorted by start and then rule order.

    Substrings matching ``allow_list`` are removed before the entropy check; the pattern rules always apply.
    """
    return find_spans(
        text,
        [
            *PATTERN_RULES,
            *(_build_entropy_rule(char_class, allow_list) for char_class in classes),
        ],
    )


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret in ``text`` with a marker such as ``[HEX]``. All rows are kept, and null text stays null."""
    valid_text = F.make_valid_utf8(F.col("text").cast("string"))
    redacted = let(
        valid_text,
        lambda text: replace_spans(text, secret_spans(text, allow_list=allow_list)),
    )
    return docs.withColumn("text", redacted)
