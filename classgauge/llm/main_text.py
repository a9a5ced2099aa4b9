"""Extract the main text from web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by link density, length and stop word density. The second
resolves ambiguous blocks from the labels of their nearest classified neighbours. The algorithm follows
Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011). Markup that identifies
menus or the article is an additional signal in the first pass, but hints from class names and forms are only
trusted when their content is consistent with them. Each page is processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import accumulate, compress, takewhile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from classgauge.llm.html_blocks import (
    ARTICLE,
    MAIN,
    PAGE,
    Block,
    Hint,
    tokenize_names,
    split_blocks,
)
from classgauge.llm.words import STOP_WORDS, text_or_empty

# Match legal notices and comment section headings in the languages covered by the stop word list.
_NOTICE_PATTERN = re.compile(
    r"\A(copyright )?©|all rights reserved|(we use|site uses) cookies", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?P<lead>\d+ |reader |leave a )?(comments?|reply|replies|responses|kommentare?|commentaires?|comentarios?)"
    r"(?P<count> \(\d+\))?:?",
    re.IGNORECASE,
)
# Match comment author bylines, and reply links or form labels.
_COMMENT_BYLINE_PATTERN = re.compile(
    r"([A-ZÀ-Þ]\S* ){1,3}(says|said|wrote|sagt|schrieb|dit|a écrit|dice|escribió) ?:"
)
_REPLY_PROMPT_PATTERN = re.compile(
    r"(reply|antworten|répondre|responder|(add|leave|post|your) (a )?(comment|reply)):?",
    re.IGNORECASE,
)


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters and densities are fractions."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS

    def is_prose(self, block: Block) -> bool:
        return (
            len(block.text) >= self.long_length
            and block.link_density <= self.max_link_density / 2
        )

    def stop_density(self, block: Block) -> float:
        return sum(map(self.stop_words.__contains__, block.text.lower().split())) / len(
            block.words
        )

    def for_page(self, prose_blocks: list[Block]) -> "BlockRules":
        """Return the rules for a page, disabling the stop word thresholds if its language is unsupported."""
        supported_length = sum(
            len(block.text)
            for block in prose_blocks
            if self.stop_density(block) >= self.low_stop_density
        )
        is_supported = 4 * supported_length >= sum(
            len(block.text) for block in prose_blocks
        )
        return (
            self
            if is_supported
            else replace(self, low_stop_density=0.0, high_stop_density=0.0)
        )

    def label(self, block: Block, in_article: bool) -> Label:
        """Classify a block without context. Low stop word density does not reject a block inside an article."""
        if block.link_density > self.max_link_density and block.place.block_tag != "h1":
            return Label.BAD
        if (
            not in_article
            and len(block.text) < 2 * self.long_length
            and _NOTICE_PATTERN.search(block.text)
        ):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.NEARLY_GOOD if in_article else Label.SHORT
        stop_density = self.stop_density(block)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        if stop_density >= self.low_stop_density or in_article:
            return Label.NEARLY_GOOD
        return Label.SHORT if len(block.text) < self.long_length else Label.BAD


def _find_rejected_hints(blocks: list[Block], prose_blocks: list[Block]) -> set[Hint]:
    """Return the boilerplate hints that are contradicted by their content.

    A hint that contains prose is rejected unless it is ``foreign`` or is a form with at most half of the page's
    prose. Any hint is rejected if it contains the article's title and prose, marks the first article, or has an
    id that matches its heading.
    """
    first_article = next(
        (block for block in blocks if block.place.region == ARTICLE), None
    )
    prose_lengths = Counter()
    title_hints = set()
    rejected = set()
    prose_set = set(prose_blocks)
    for block in (block for block in blocks if block.place.hint):
        place = block.place
        hint_chain = [block.place.hint]
        while hint_chain[-1] not in prose_lengths and hint_chain[-1].outer:
            hint_chain.append(hint_chain[-1].outer)
        prose_lengths.update(
            dict.fromkeys(reversed(hint_chain), 0)
            | {place.hint: len(block.text) * (block in prose_set)}
        )
        if place.block_tag == "h1":
            title_hints.add(place.hint)
        matches_heading = (
            place.heading
            and len(place.hint.title) > 1
            and place.hint.title == tokenize_names(block.text)
        )
        starts_article = (
            block is first_article
            and place.hint.tag in ("article", "form")
            and not place.in_form
        )
        if matches_heading or starts_article and title_hints <= {place.hint}:
            rejected.add(place.hint)
    total_length = sum(len(block.text) for block in prose_blocks)
    for hint in reversed(list(prose_lengths)):
        has_enough_prose = prose_lengths[hint] > (
            total_length / 2 if hint.tag == "form" else 0
        )
        if (
            hint in rejected
            or has_enough_prose
            and (not hint.foreign or hint in title_hints)
        ):
            rejected.add(hint)
            prose_lengths[hint.outer] += prose_lengths[hint]
            title_hints.update([hint.outer] * (hint in title_hints))
    return rejected


def _resolve_hints(blocks: list[Block], prose_blocks: list[Block]) -> list[Block]:
    """Flag blocks inside any accepted hint as boilerplate (``furniture``) in place, and return all blocks."""
    rejected = _find_rejected_hints(blocks, prose_blocks)
    in_accepted_hint = {None: False}
    for block in (block for block in blocks if block.place.hint):
        hint_chain = [block.place.hint]
        while hint_chain[-1] not in in_accepted_hint:
            hint_chain.append(hint_chain[-1].outer)
        for hint in reversed(hint_chain[:-1]):
            in_accepted_hint[hint] = (
                in_accepted_hint[hint.outer] or hint not in rejected
            )
        block.place = block.place._replace(
            furniture=block.place.furniture or in_accepted_hint[block.place.hint]
        )
    return blocks


def _is_boilerplate(block: Block) -> bool:
    """Return whether the markup identifies a block as boilerplate. Headings in an article's header are exempt."""
    place = block.place
    return (
        place.furniture
        or place.in_header
        and not (place.heading and place.region > PAGE)
    )


def _find_article_region(blocks: list[Block]) -> int:
    """Return the narrowest region with over a quarter of the non-link text, so that teasers alone don't qualify."""
    lengths = [
        (block.place.region, len(block.text) * (1 - block.link_density))
        for block in blocks
    ]
    total = sum(length for _, length in lengths)
    candidates = (
        level
        for level in (ARTICLE, MAIN)
        if 4 * sum(length for region, length in lengths if region >= level) > total
    )
    return next(candidates, PAGE)


def _previous_labels(
    labels: Iterable[Label], ignored: tuple[Label, ...], boundary_label: Label
) -> list[Label]:
    """Return the nearest preceding label not in ``ignored`` for each position, defaulting to ``boundary_label``."""
    return list(
        accumulate(
            labels,
            lambda prev, label: prev if label in ignored else label,
            initial=boundary_label,
        )
    )[:-1]


def _classify_by_context(
    blocks: list[Block], labels: list[Label], boundary_label: Label
) -> list[bool]:
    """Run the second pass and return a keep mask based on the nearest classified neighbours or ``boundary_label``."""

    def get_neighbours(ignored: tuple[Label, ...]) -> Iterable[tuple[Label, Label]]:
        return zip(
            _previous_labels(labels, ignored, boundary_label),
            reversed(_previous_labels(reversed(labels), ignored, boundary_label)),
        )

    # NEARLY_GOOD blocks need one GOOD neighbour, SHORT headings need a GOOD successor, and other SHORT blocks need both.
    has_good_neighbour = [
        Label.GOOD in pair for pair in get_neighbours((Label.SHORT, Label.NEARLY_GOOD))
    ]
    resolved_label = {True: Label.GOOD, False: Label.BAD}
    labels = [
        resolved_label[is_good] if label is Label.NEARLY_GOOD else label
        for label, is_good in zip(labels, has_good_neighbour)
    ]
    labels = [
        (
            Label.GOOD
            if label is Label.SHORT and block.place.heading and next_label is Label.GOOD
            else label
        )
        for block, label, (_, next_label) in zip(
            blocks, labels, get_neighbours((Label.SHORT,))
        )
    ]
    return [
        label is Label.GOOD or label is Label.SHORT and pair == (Label.GOOD, Label.GOOD)
        for label, pair in zip(labels, get_neighbours((Label.SHORT,)))
    ]


def _select_content_blocks(
    blocks: list[Block], rules: BlockRules, in_article: bool
) -> set[Block]:
    """Return the blocks classified as content. Article boundaries count as GOOD neighbours, page boundaries as BAD."""
    labels = [
        Label.BAD if _is_boilerplate(block) else rules.label(block, in_article)
        for block in blocks
    ]
    return set(
        compress(
            blocks,
            _classify_by_context(
                blocks, labels, Label.GOOD if in_article else Label.BAD
            ),
        )
    )


def _infer_article_blocks(
    blocks: list[Block], content_blocks: set[Block]
) -> list[Block]:
    """Return the paragraphs of the container with the most content, or with the title if there is no content."""
    paragraphs = [block for block in blocks if block.place.is_paragraph]
    container_lengths = Counter()
    for block in paragraphs:
        if (
            block in content_blocks
            or block.place.block_tag == "h1"
            and not content_blocks
        ):
            container_lengths[block.place.container] += len(block.text)
    main_container = max(container_lengths, key=container_lengths.get, default=None)
    return [
        block
        for block in paragraphs
        if block.place.container == main_container
        and not _NOTICE_PATTERN.search(block.text)
    ]


def _get_section_blocks(blocks: list[Block], heading_index: int) -> list[Block]:
    """Return the blocks under a heading, up to the end of its container or the next heading of equal or higher level.

    Containers that wrap only the heading are ignored, and boilerplate headings do not end the section.
    """
    depth = max(
        block.shared_depth for block in blocks[heading_index : heading_index + 2]
    )
    level = blocks[heading_index].place.block_tag

    def is_in_section(block: Block) -> bool:
        starts_next_section = (
            block.place.heading
            and block.place.block_tag <= level
            and not _is_boilerplate(block)
        )
        return block.shared_depth >= depth and not starts_next_section

    return list(
        takewhile(
            is_in_section, (blocks[i] for i in range(heading_index + 1, len(blocks)))
        )
    )


def _is_comment_marker(block: Block) -> bool:
    is_control = block.place.link or block.place.in_form
    return bool(
        _COMMENT_BYLINE_PATTERN.fullmatch(block.text)
        or is_control
        and _REPLY_PROMPT_PATTERN.fullmatch(block.text)
    )


def _find_comment_blocks(
    blocks: list[Block], heading_index: int, in_article: bool
) -> list[Block]:
    """Return the comment section starting at ``heading_index``, including its heading, or an empty list.

    An article may have its own section with such a heading, so inside one an additional signal is required: a
    count or prompt in the heading, a byline or reply link in the section, or a section that is all boilerplate.
    """
    heading = blocks[heading_index]
    if not (
        heading.place.heading
        and (match := _COMMENTS_HEADING_PATTERN.fullmatch(heading.text))
    ):
        return []
    section = _get_section_blocks(blocks, heading_index)
    has_comment_signal = (
        match["lead"] or match["count"] or any(map(_is_comment_marker, section))
    )
    return (
        [heading, *section]
        if not in_article or has_comment_signal or all(map(_is_boilerplate, section))
        else []
    )


def extract_article_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's content blocks in document order, one per line, excluding comment sections."""
    blocks = split_blocks(html)
    prose_blocks = [
        block
        for block in blocks
        if rules.is_prose(block) and not _is_boilerplate(block)
    ]
    candidates = [
        block
        for block in _resolve_hints(blocks, prose_blocks)
        if not _is_boilerplate(block)
    ]
    region = _find_article_region(candidates)
    candidates = [block for block in candidates if block.place.region >= region]
    if region > PAGE:
        content_blocks = _select_content_blocks(candidates, rules, in_article=True)
    else:
        rules = rules.for_page(
            [block for block in prose_blocks if not _is_boilerplate(block)]
        )
        content_blocks = _select_content_blocks(blocks, rules, in_article=False)
        content_blocks |= _select_content_blocks(
            _infer_article_blocks(candidates, content_blocks), rules, in_article=True
        )
    lines, remaining = [], set(candidates)
    for index, block in enumerate(blocks):
        if lines and block in remaining:
            remaining.difference_update(
                _find_comment_blocks(blocks, index, in_article=region > PAGE)
            )
        if block in remaining and block in content_blocks:
            lines.append(block.text)
    return "\n".join(lines)


def extract_main_text(column: str = "html", rules: BlockRules = BlockRules()) -> Column:
    """Extract each page's article text, removing menus, notices, ads, forms, scripts, markup and comments.

    Null or empty pages, and pages without an article, yield an empty string. Pages are never truncated by length
    or nesting depth. The result depends only on the input value, so duplicate rows produce identical text.
    """

    @F.arrow_udf("string")
    def extract_article(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py(), rules) for page in pages), pa.string()
        )

    return extract_article(text_or_empty(column))
