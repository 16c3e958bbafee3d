"""Test main text extraction on synthetic sites with known article content."""

import html
import re
from collections import Counter

import pytest

from daybrief.llm import jobs
from daybrief.llm.site_templates import extract_main_texts
from tests.llm.corpus import pages, query_sample_corpus, count_rows, random_text
from tests.support import collect_sorted_rows, sample_data

# Some of these pages are deliberately malformed.
STANDALONE_PAGES = {
    None: "",
    "": "",
    "<nav>Menu</nav>": "",
    "plain &lt;b&gt; &amp;amp; 1 < 2 &#x1F600;&nbsp;\n &eacute;": "plain <b> &amp; 1 < 2 😀 é",
    "<P>un<B>bro</B>ken<BR>line<p>next</p>tail<ul><li>a<li>b</ul>": "unbroken line next tail a b",
    "<title>T</title><script>a = '</p><p>x'</script><style>p>a{}</style><!-- <p>c</p> -->text<!-- open": "text",
    "<p title='a>b' data-x=it's>one</p></div></b><p hidden>no</p><p>two <a href=/x/>link</a> too": "one two link too",
    "<p>before</p><article><header><h1>Title</h1></header>Body<aside>Also</aside><footer>Tags</footer>": "Title Body",
    "<article>Post<div class='ad-slot'>Buy</div>goes on</article><div id=comments><article>First!": "Post goes on",
    "<header>Site</header><div class='has-sidebar'><main>Story</main><div>Other</div></div>": "Story",
    "<div><a href=a>Home</a> | <a href=b>Contact</a></div><div>Story<form>Search</form></div>": "Story",
    "<div><div><a>Home</a><a>" + "Contact" * 20 + "</a></div><div>Hi</div></div>": "Hi",
    "<form><div class='content-sidebar-wrap'><main><p>Story</p></main><p>Links</p></div></form>": "Story",
    "<body><form><h1>Title</h1><p>Story</p><div class=menu>Links</div></form></body>": "Title Story",
    "<div class='sideBar'>Links</div><div class=cookieNotice>Agree</div><p>Story</p>": "Story",
    "<div class=post><h1>Title</h1><div class=post-body>Story</div></div><p>Other</p>": "Title Story",
    "<main><h1>Title</h1><div class=entry-content>Story</div></main>": "Title Story",
    "<div><div><h1>Title</h1></div><p>The long story</p></div><div><p>Elsewhere</p></div>": "Title The long story",
    "<table><tr><td>a<td>b<tr><td>c</table><p>&#" + "9" * 5000 + ";": "a b c \ufffd",
    "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
    "<p>word</p>" * 100_000 + "<a " * 50_000: " ".join(["word"] * 100_000),
}


def site_page(page_number: int, article: str) -> str:
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    return f"<div><div>Welcome to <b>our</b> site</div><div>{article}<p>Pass it on!</p></div><p id=n{page_number}>Imprint"


def extract_page_texts(spark, rows) -> list[str]:
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_texts(pages(spark, rows_with_ids)), "page_id", "text"
        )
    ]


@pytest.fixture(scope="module")
def lone_texts(spark):
    return extract_page_texts(spark, [(None, page) for page in STANDALONE_PAGES])


@pytest.mark.parametrize("number", range(len(STANDALONE_PAGES)))
def test_extracts_standalone_page_using_markup_only(lone_texts, number):
    assert lone_texts[number] == list(STANDALONE_PAGES.values())[number]


def test_template_removal_is_scoped_to_host(any_size):
    articles = [random_text(seed, 30) for seed in range(12)]
    rows = [
        (f"https://One.example/{i}", site_page(i, f"<p>{text}</p>"))
        for i, text in enumerate(articles)
    ]
    other_host_row = ("https://two.example/", site_page(0, "<p>Guest</p>"))
    assert extract_page_texts(any_size, [*rows, other_host_row]) == [
        *articles,
        "Welcome to our site Guest Pass it on! Imprint",
    ]


def test_removes_rotating_template_blocks(spark):
    articles = [random_text(seed, 30) for seed in range(20)]
    rows = [
        ("https://one.example/", f"<div>Offer {i % 4}</div><p>{text}")
        for i, text in enumerate(articles)
    ]
    assert extract_page_texts(spark, rows) == articles


def test_detects_separate_template_for_small_site_section(any_size):
    section_blocks = (
        [("shop", "<div>Free delivery</div>")] * 5
        + [("de", "<p>Nur auf Deutsch</p>")] * 20
        + [("en", "")] * 55
    )
    articles = [random_text(seed, 30) for seed in range(len(section_blocks))]
    rows = [
        (
            f"https://one.example/{section}/{i}",
            site_page(i, f"{block}<p>{articles[i]}</p>"),
        )
        for i, (section, block) in enumerate(section_blocks)
    ]
    other_section_rows = [
        (f"https://one.example/{path}", site_page(0, "<p>Nur auf Deutsch"))
        for path in ("en/q", "fr/q", "q", "")
    ]
    other_host_row = ("https://two.example/de/q", "<p>Nur auf Deutsch<p>Gast")
    expected = [*articles, *["Nur auf Deutsch"] * 4, "Nur auf Deutsch Gast"]
    assert (
        extract_page_texts(any_size, [*rows, *other_section_rows, other_host_row])
        == expected
    )


def test_duplicate_pages_and_quoted_paragraphs_are_not_templates(spark):
    articles = [["Copied", "story"]] * 40 + [
        [random_text(i, 9), *["A saying"] * (i % 3 == 0)] for i in range(15)
    ]
    rows = [
        ("https://one.example/", site_page(0, "<p>" + "<p>".join(paragraphs)))
        for paragraphs in articles
    ]
    assert extract_page_texts(spark, rows) == list(map(" ".join, articles))


def test_article_revisions_are_not_templates(spark):
    articles = [
        [random_text(1, 50), random_text(2, 50), f"Version {version}"]
        for version in range(6)
    ]
    rows = [
        ("https://one.example/", "<article><p>" + "<p>".join(paragraphs))
        for paragraphs in articles
    ]
    assert extract_page_texts(spark, rows) == list(map(" ".join, articles))


def test_preserves_null_and_duplicate_ids(spark):
    rows = [
        (None, None, None),
        *[(1, "https://one.example/", "<p>Same</p>")] * 9,
        (1, "no address", "Other"),
    ]
    expected = Counter(
        (page_id, url, re.sub("<.*?>", "", page or "")) for page_id, url, page in rows
    )
    assert count_rows(extract_main_texts(pages(spark, rows))) == expected
    assert extract_main_texts(pages(spark, [])).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_extracts_articles_from_sample_pages(spark, scale):
    expected = []
    for page_id, url, page in query_sample_corpus("FROM pages ORDER BY 1", scale):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(jobs.page_texts(spark, sample_data(scale))) == expected
