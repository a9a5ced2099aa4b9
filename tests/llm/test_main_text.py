import html
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from classgauge.llm import queries
from classgauge.llm.main_text import extract_article_text
from tests.llm.corpus import generate_text, write_table
from tests.support import assert_rows, get_physical_plan, read_rows

FIRST, SECOND, OTHER = (generate_text(seed, 60) for seed in range(3))
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"


def test_extracts_sample_articles_without_shuffle(spark, sample):
    expected = []
    for page in read_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    articles_df = queries.page_articles(spark, sample)
    assert "Exchange" not in get_physical_plan(articles_df)
    assert_rows(articles_df, expected)


def test_handles_null_empty_long_and_duplicate_pages(spark, tmp_path, empty_corpus):
    long_text = "\n".join([FIRST] * 3000)
    pages = [
        (1, "a", None),
        (None, None, ""),
        (2, "b", f"<div><p>{FIRST}" * 3000),
        *[(3, "c", FIRST)] * 2,
    ]
    expected = [
        (1, "a", "", 0),
        (None, None, "", 0),
        (2, "b", long_text, len(long_text)),
        *[(3, "c", FIRST, len(FIRST))] * 2,
    ]
    assert_rows(
        queries.page_articles(spark, write_table(tmp_path, "pages", pages)), expected
    )
    assert queries.page_articles(spark, empty_corpus).isEmpty()


def test_short_blocks_inherit_neighbour_classification_without_semantic_markup():
    page = f"<div>Log in</div>{MENU_HTML}<h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
    page += f"{MENU_HTML}<div>Top</div>{MENU_HTML}<div>© 2020</div>"
    assert extract_article_text(page) == f"Title\n{FIRST}\nYes.\n{SECOND}"


def test_keeps_short_paragraphs_at_article_container_edges():
    template = (
        f"<div>{MENU_HTML}</div><div><p>Buy now</div><div>%s</div><div><p>Imprint</div>"
    )
    assert (
        extract_article_text(template % f"<p>First.<p>{FIRST}<p>Last.")
        == f"First.\n{FIRST}\nLast."
    )
    assert (
        extract_article_text(template % "<h1>Title</h1><p>Nothing more.")
        == "Title\nNothing more."
    )


def test_long_blocks_need_stop_words_and_low_link_density_without_semantic_markup():
    keywords = "cheap flights hotels deals " * 9
    link_html = f"<a href='/x'>{OTHER}</a> more"
    assert (
        extract_article_text(
            f"<div>{keywords}</div><p>{FIRST}</p><div>{link_html}</div>"
        )
        == FIRST
    )


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{OTHER}</nav>",
        f"<header><p>{OTHER}</header>",
        f"<footer>{OTHER}</footer>",
        f"<aside><article>{OTHER}</article></aside>",
        f"<div id='cookieNotice'>{OTHER}</div>",
        f"<p class='wide ad-slot'>{OTHER}",
        f"<form><label>{OTHER}</label><textarea>{OTHER}</textarea></form>",
        f"<script>document.write('<p>{OTHER}</p>')</script><style>p {{}}</style><!-- <p>{OTHER} -->",
        f"<section class=comments><article><p>{OTHER}</article></section>",
        f"<div style='display: none'>{OTHER}</div>",
    ],
    ids=lambda markup: markup[:12],
)
@pytest.mark.parametrize("wrapper", ["article", "div class='has-sidebar'"])
def test_removes_boilerplate_inside_and_outside_article(furniture, wrapper):
    assert (
        extract_article_text(
            f"{furniture}<{wrapper}><p>{FIRST}</p>{furniture}<p>{SECOND}</p>"
        )
        == f"{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div class='content-sidebar-wrap'><article>",
        "<div class='ad-wrapper'><div class='share-area'>",
        "<article class='post comments-open'>",
        "<article class='post sponsored'>",
        "<form><div>",
    ],
)
def test_keeps_article_wrapped_in_boilerplate_class_or_form(opening):
    page = f"{MENU_HTML}{opening}<h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}<div class='share'>Tell a friend</div>"
    assert (
        extract_article_text(f"{page}<div class='comments'><p>{OTHER}")
        == f"Title\n{FIRST}\nYes.\n{SECOND}"
    )


@pytest.mark.parametrize("name", ["related-work", "binary-search", "cookie-dough"])
def test_keeps_section_with_boilerplate_keyword_in_id(name):
    page = f"<article><p>{FIRST}<section id='{name}'><h2>Cookie dough</h2><p>{SECOND}<p>So far.</section></article>"
    assert extract_article_text(page) == f"{FIRST}\nCookie dough\n{SECOND}\nSo far."


def test_in_page_anchors_do_not_count_as_links():
    page = f"<article><p>{FIRST}<h2><a href='#s'>Setup</a></h2><p>None.<h2><a href='#u'>Use</a></h2><p>{SECOND}"
    assert extract_article_text(page) == f"{FIRST}\nSetup\nNone.\nUse\n{SECOND}"


def test_falls_back_to_length_and_link_density_without_known_stop_words():
    long_text = " ".join(["это предложение написано совсем другими буквами"] * 5)
    page = f"<div>Вход</div>{MENU_HTML}<div>{long_text}</div><div>Да.</div><div>{long_text}</div><div><a href='/x'>{long_text}</a></div>"
    assert extract_article_text(page) == f"{long_text}\nДа.\n{long_text}"


def test_handles_html_entities_whitespace_and_line_breaks():
    page = "<form><article><header><h1>A &amp;amp; B</h1>By me</header>"
    page += "<p> un<b>broken</b>\n&#x1F600;<br>x&lt;y<br> <br>Next"
    assert extract_article_text(page) == "A &amp; B\nunbroken 😀 x<y\nNext"


def test_detects_comment_section_by_heading():
    assert extract_article_text(f"<p>{FIRST}<h3>2 Comments</h3><p>{OTHER}") == FIRST


@pytest.mark.parametrize("heading", ["Comments", "Comment", "Reply", "Responses"])
def test_keeps_section_with_comment_like_heading_inside_article_tag(heading):
    page = f"<article><p>{FIRST}<h2>{heading}</h2><p>{OTHER}<h2>Errors</h2><p>{SECOND}</article>"
    assert (
        extract_article_text(page) == f"{FIRST}\n{heading}\n{OTHER}\nErrors\n{SECOND}"
    )


# The user comments below are synthetic test data.
@pytest.mark.parametrize(
    "comments",
    [
        f"<h2>2 Comments</h2><p>{OTHER}<h3>Older</h3><div><p>{OTHER}</div>",
        f"<div><h2>Comments (2)</h2></div><div><p>{OTHER}</div><aside><h2>Offers</h2></aside><p>{OTHER}",
        f"<h2>Comments</h2><p>Ann Quixley says:<p>{OTHER}",
        f"<h2>Responses</h2><p>{OTHER}<p><a href='#answer'>Reply</a>",
        f"<h2>Comments</h2><div class='comment'><p>{OTHER}</div>",
    ],
    ids=["counted", "wrapped", "byline", "reply link", "marked"],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_comment_section_ends_at_container_end_or_next_heading(comments, wrapper):
    assert (
        extract_article_text(
            f"<{wrapper}><p>{FIRST}<section>{comments}</section><div><p>{SECOND}"
        )
        == f"{FIRST}\n{SECOND}"
    )
    assert (
        extract_article_text(f"<{wrapper}><p>{FIRST}{comments}<h2>More</h2><p>{SECOND}")
        == f"{FIRST}\nMore\n{SECOND}"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;=' x", "<p", "<a href", "</a>", "<td>", "<![", "<!--", "<article>"]
        )
    )
)
@example(["&#", "9" * 5000])
def test_malformed_html_never_raises(parts):
    assert isinstance(extract_article_text("".join(parts)), str)
