"""Tests for HTML text extraction. All pages defined here are synthetic."""

import html
import re
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadscout.llm import extraction, markup, queries
from tests.llm import samples
from tests.llm.samples import prose, table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def alone(page):
    return " ".join(extraction.extract_main_lines(markup.parse_page_lines(page), [])[0])


def make_non_semantic_page(site, *paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    blocks = [
        f"Welcome to {site}",
        paragraphs[0],
        "Follow us",
        *paragraphs[1:],
        f"© {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2, st.integers(1, 30))
def test_alignment_is_a_longest_common_subsequence(left, right, strip_lines):
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_lengths = lengths[:]
        for j, right_item in enumerate(right):
            lengths[j + 1] = max(
                lengths[j],
                prev_lengths[j + 1],
                prev_lengths[j] + (left_item == right_item),
            )
    with mock.patch.object(extraction, "_STRIP_LINES", strip_lines):
        indexes = extraction.longest_common_subsequence(left, right)
    remaining = iter(right)
    assert len(indexes) == lengths[-1] and indexes == sorted(set(indexes))
    assert all(left[index] in remaining for index in indexes)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <a <li> <!-- --> = \" ' & &#x ; <script> 9 /".split()
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_lines(fragments):
    lines = markup.parse_page_lines("".join(fragments))
    assert all(line.text == " ".join(line.text.split()) != "" for line in lines)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>\n c&nbsp;&amp;lt;&#233;<br>d<p>1 < 2", "ab c &lt;é d 1 < 2"),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>x --><p title="a>b">ok',
            "ok",
        ),
        ("<nav>menu</nav><header>top</header><p>body<footer>end</footer>", "body"),
        (
            "<p>out<article><header><h1>Title</h1></header><p>in<aside>by</aside>",
            "Title in",
        ),
        (
            '<main><p>a <span class="ad">buy</span> b<div id="comments"><p>first!</div>c',
            "a b c",
        ),
        (
            '<div class="has-sidebar"><p>a<p hidden>b<p style="display: none">c<form>d</form>',
            "a",
        ),
        ('<ul><li class="ad">buy<li>item<li><a href="/">Home</a></ul>', "item"),
        (
            "<form>Search<main><p>More<article><p>story<form>Reply</form></article></main>",
            "story",
        ),
        (
            '<div class="sidebar-layout">side<main><p>story<p><a>Next</a></main>',
            "story",
        ),
        ("<p>cut <a href='x", "cut"),
        ("<p>a<script>never ended", "a"),
        pytest.param("<p>&#" + "1" * 5000 + ";", "�", id="overlong reference"),
        pytest.param(
            "<div><b>" * 50_000 + "deep" + "</i>" * 50_000, "deep", id="deep nesting"
        ),
    ],
)
def test_markup_rules(page, text):
    assert alone(page) == text


def test_keeps_line_shared_with_only_one_of_two_equidistant_neighbors():
    def make_outline(*paragraphs):
        return extraction.outline_of(
            markup.parse_page_lines(make_non_semantic_page("a", *paragraphs))
        )

    content = [prose(1, 20), "A common quotation."]
    lines = markup.parse_page_lines(make_non_semantic_page("a", *content))
    neighbor = make_outline(prose(2, 20), content[1])
    assert extraction.extract_main_lines(
        lines, [(2, neighbor), (2, make_outline(prose(3, 20)))]
    ) == (content, 3)
    assert extraction.extract_main_lines(
        lines, [(2, neighbor), (1, make_outline(prose(3, 20)))]
    ) == (content[:1], 4)


def test_removes_non_semantic_boilerplate_by_diffing_pages(spark, as_if_large):
    rows, expected = [], []
    for n in range(300):
        host = ("big.example", "small.example")[n % 10 == 0]
        section = ("news", "shop")[n % 4 == 0]
        paragraphs = [prose(3 * n + i, 12) for i in range(3)]
        url = f"{('http://WWW.', 'https://')[n % 2]}{host}/{section}/{n}#top"
        rows.append((n, url, make_non_semantic_page(f"{host} {section}", *paragraphs)))
        expected.append((n, " ".join(paragraphs), 3))
    result = extraction.extract_text(table(spark, rows, PAGES_SCHEMA))
    assert_same_rows(result.select("page_id", "text", "n_shared_lines"), expected)


def test_handles_edge_case_rows(spark):
    story = prose(1, 80)
    other_story = prose(2, 80)
    long_story = [prose(n, 5) for n in range(10, 20_000)]
    make_semantic_page = (
        "<article><p>{}<div>Print this</div><p>A common quotation.</article>".format
    )
    cases = [
        (
            1,
            "http://a.example/1",
            make_non_semantic_page("a", other_story),
            other_story,
        ),
        (2, "http://a.example/2", make_non_semantic_page("a", story), story),
        (3, "http://a.example/2?ref=feed", make_non_semantic_page("a", story), story),
        *[
            (
                4,
                "http://a.example/3",
                make_non_semantic_page("a", *long_story),
                " ".join(long_story),
            )
        ]
        * 2,
        (
            5,
            "http://b.example/1",
            make_semantic_page(story),
            f"{story} A common quotation.",
        ),
        (
            5,
            "http://b.example/1",
            make_semantic_page(other_story),
            f"{other_story} A common quotation.",
        ),
        (6, "http://lonely.example/", "<div>Hello</div>", "Hello"),
        (7, None, f"<p>Hi<p>{story}", f"Hi {story}"),
        (None, None, f"<p>Hi<p>{other_story}", f"Hi {other_story}"),
        (8, "::not a url", None, ""),
        (9, "", "", ""),
    ]
    pages = samples.with_conflicting_columns(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    result = extraction.extract_text(pages).collect()
    assert_same_rows(
        [(row.page_id, row.text) for row in result], [case[::3] for case in cases]
    )
    assert samples.preserves_conflicting_columns(result)
    assert extraction.extract_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_extracts_article_text_from_stored_pages(spark, data_root):
    expected = []
    for *row, page in samples.read_stored_rows(
        data_root / "sf0.01", "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((*row, text, len(text)))
    result = queries.page_texts(spark, str(data_root / "sf0.01"))
    assert_same_rows(result.drop("n_shared_lines"), expected)
