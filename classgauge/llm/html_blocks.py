"""Split an HTML page into text blocks, recording the link density and enclosing element context of each."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

PAGE, MAIN, ARTICLE = range(3)

# HTML tag categories.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = frozenset("center div section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address article blockquote body caption center dd details div dl dt fieldset figcaption figure form header
    hgroup hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
    )
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that suggest boilerplate. The first set also marks non-article content that
# reads like prose: ads, notices and user comments.
_NON_ARTICLE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alertdialog comment comments complementary consent contentinfo
    cookie cookies gdpr promo replies reply respond sponsored""".split()
)
_BOILERPLATE_KEYWORDS = _NON_ARTICLE_KEYWORDS | frozenset(
    """alert banner breadcrumb breadcrumbs copyright dialog footer masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup recommended related search share sharing sidebar signup social sponsor
    subscribe toolbar topbar widget""".split()
)
# Modifier names that only describe a layout, topic or state.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|layout|tag|category)[-_]\S*|[-_](?:has|with|no)[-_]\S*"
    r"|(?<!\S)[A-Za-z]+[-_](?:open|closed|enabled|disabled|allowed|free)(?!\S)"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python refuses to convert decimal character references with thousands of digits. Capture the digits that matter.
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Hint:
    """A form, or an element whose class, id or role suggests boilerplate. ``outer`` is the enclosing hint, if any.

    ``foreign`` is true if the hint applies even to prose. ``title`` holds the tokens of the element's id.
    """

    tag: str
    foreign: bool
    title: list[str]
    outer: "Hint | None"


def tokenize_names(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]


class Place(NamedTuple):
    """The context that an open element's descendants inherit. ``container`` identifies the nearest generic container.

    ``depth`` counts the open generic containers, articles and main elements. ``furniture`` marks explicit boilerplate
    such as ``nav``, while ``hint`` is the innermost heuristic match. ``link`` also covers same-page anchors.
    """

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    region: int = PAGE
    unseen: bool = False
    furniture: bool = False
    hint: Hint | None = None
    in_form: bool = False
    in_header: bool = False
    heading: bool = False
    link: bool = False
    leaves_page: bool = False
    depth: int = 0

    @property
    def is_paragraph(self) -> bool:
        """Whether the text is in a paragraph, heading or list within a container, rather than directly in the container."""
        return bool(self.container) and self.block_tag not in _CONTAINER_TAGS

    def inside(
        self, tag: str, attributes: dict[str, str | None], element_id: int
    ) -> "Place":
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        tokens = (
            set(tokenize_names(_MODIFIER_NAME_PATTERN.sub("", names)))
            if names
            else set()
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = tag == "article" or attributes.get("role") == "article"
        if is_main or tag in ("html", "body"):
            tokens = set()
        hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
        )
        hint = None if is_main else self.hint
        is_link = tag == "a" and "href" in attributes
        if tag == "form" or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS):
            hint = Hint(
                tag,
                not tokens.isdisjoint(_NON_ARTICLE_KEYWORDS),
                tokenize_names(attributes.get("id") or ""),
                hint,
            )
        return Place(
            tag,
            tag if tag in _BLOCK_TAGS else self.block_tag,
            element_id if tag in _CONTAINER_TAGS else self.container,
            max(self.region, ARTICLE if is_article else MAIN if is_main else PAGE),
            self.unseen or tag in _INVISIBLE_TAGS or bool(hidden),
            not is_main and (self.furniture or tag in _BOILERPLATE_TAGS),
            hint,
            not (is_main or is_article) and (self.in_form or tag == "form"),
            not (is_main or is_article)
            and (self.in_header or tag == "header" or "header" in tokens),
            tag in _HEADING_TAGS or self.heading and tag not in _BLOCK_TAGS,
            self.link or is_link,
            self.leaves_page
            or is_link
            and not re.match("#.", attributes["href"] or ""),
            self.depth + (tag in _CONTAINER_TAGS or is_main or is_article),
        )


@dataclass(slots=True, eq=False)
class Block:
    """A text block. ``shared_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    words: list[str]
    link_density: float
    place: Place
    shared_depth: int


class _Segmenter(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Place()]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False
        self._place = Place()
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self._close(self._open[-1].block_tag)
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            context = self._open[-1].inside(tag, dict(attrs), next(self._numbers))
            # Drop inline boilerplate from the text instead of marking the whole block as boilerplate.
            is_inline_boilerplate = (
                tag not in _BLOCK_TAGS and context.hint is not self._open[-1].hint
            )
            self._open.append(
                context._replace(unseen=True) if is_inline_boilerplate else context
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.unseen:
            return
        self._parts.append(data)
        if not data.isspace():
            self._place, self._after_break = context, False
            self._linked += len("".join(data.split())) if context.leaves_page else 0

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, words, link_density, self._place, self._shared_depth)
            )
            self._shared_depth = self._place.depth
        self._parts, self._linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    A single ``<br>`` becomes a space; two in a row end the block. Malformed markup is parsed on a best-effort basis.
    """
    segmenter = _Segmenter()
    # Browsers treat marked sections as comments, whereas Python's parser may reject them.
    segmenter.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    segmenter.close()
    segmenter.end_block()
    return segmenter.blocks
