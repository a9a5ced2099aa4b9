"""Brute-force reference implementations that compute the expected output of each operator."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(
    texts: Iterable[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text, processing the texts in order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removed_mask)], remaining)
        )
    return results


def shingle_set(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(sets: list[set], percent: int = 75) -> list[int]:
    """Return the lowest index in each set's connected component of the Jaccard similarity graph."""
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if not left.isdisjoint(right) and 100 * len(left & right) >= percent * len(
                left | right
            ):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return labels


def quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + offset
            for start, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PERSONAL_DATA_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def summarise_spans(text: str | None, rules: dict) -> tuple:
    """Return the number of spans matched by each rule, followed by the SHA-256 digest of the span list."""
    text = text or ""
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        if "@" in text or "@" not in pattern
        for match in re.finditer(pattern, text)
        if is_valid(match)
    )
    counts = Counter(kind for *_, kind in spans)
    return *(counts[kind] for kind in rules), sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    )


def entropy(characters: str) -> float:
    return -sum(
        n / len(characters) * math.log2(n / len(characters))
        for n in Counter(characters).values()
    )


def top_k_scores(
    queries: list[tuple[int, list[int]]], vectors: list[tuple[int, list[int]]], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        scores = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return rows


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


class NgramCounts:
    """In-memory n-gram model with interpolated absolute discounting. ``None`` marks the start and end of a text."""

    def __init__(
        self, texts: Iterable[str | None], order: int = 3, discount: float = 0.75
    ):
        self.order = order
        self.discount = discount
        self.following = defaultdict(Counter)
        for tokens in map(self.tokens_of, texts):
            for i in range(1, len(tokens)):
                for start in range(max(i - order + 1, 0), i + 1):
                    self.following[tokens[start:i]][tokens[i]] += 1
        self.words = self.following.pop((), Counter())
        self.size = self.words.total()
        self.totals = {
            context: successors.total()
            for context, successors in self.following.items()
        }
        self.step = math.log10(max(self.size, 1) / min(discount, 1 - discount)) / 254

    @staticmethod
    def tokens_of(text: str | None) -> tuple:
        return None, *split_words(ascii_lower(text)), None

    def rounded(self, prob: float) -> float:
        return 10 ** (self.step * round(math.log10(prob) / self.step)) if prob else 0.0

    def chance(self, context: tuple, token: str | None, quantize=float) -> float:
        if not context:
            return (self.words[token] + 0.5) / (self.size + 0.5 * (len(self.words) + 1))
        lower_order_prob = self.chance(context[1:], token, quantize)
        if context not in self.totals:
            return lower_order_prob
        successors = self.following[context]
        total = self.totals[context]
        discounted = max(successors[token] - self.discount, 0) / total
        backoff = self.discount * len(successors) / total
        return quantize(discounted) + quantize(backoff) * lower_order_prob

    def report(self, text: str | None) -> tuple[int, int, float, float]:
        tokens = self.tokens_of(text)
        contexts = [
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        ]
        unigram_score = math.fsum(
            math.log10(self.chance((), token)) for token in tokens[1:]
        )
        score = math.fsum(
            math.log10(self.chance(*pair, self.rounded))
            for pair in zip(contexts, tokens[1:])
        )
        return (
            len(contexts),
            sum(token in self.words for token in tokens[1:]),
            unigram_score,
            score,
        )


def top_phrases(
    texts: Iterable[str | None], top_n: int, min_count: int, longest: int = 5
) -> list[tuple]:
    """Return the top (rank, phrase, a, l, r, n, score) rows for one language by counting every n-gram."""
    segments = (
        segment
        for text in texts
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text))
    )
    segments = [tuple(re.findall(r"[^\x20\x09]+", segment)) for segment in segments]

    def iter_ngrams(words: tuple) -> Iterable[tuple]:
        return (
            words[i : i + size]
            for size in range(1, longest + 1)
            for i in range(len(words) - size + 1)
        )

    counts = Counter(gram for words in segments for gram in iter_ngrams(words))
    n = sum(map(len, segments))
    candidates = {
        phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= min_count
    }
    subsumed = {
        gram
        for phrase, a in candidates.items()
        for gram in iter_ngrams(phrase)
        if gram != phrase and a >= counts[gram]
    }
    rows = []
    for phrase in candidates.keys() - subsumed:
        splits = (
            (i, counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
        )
        score, _, left, right = min(
            (1000 * counts[phrase] * n // math.prod(split[1:]), *split)
            for split in splits
        )
        rows.append((" ".join(phrase), counts[phrase], left, right, n, score))
    rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(rank, *row) for rank, row in enumerate(rows[:top_n], 1)]
