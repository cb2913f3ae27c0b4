"""Tests for main text extraction. All pages are synthetic, and some have deliberately malformed markup."""

import random
import re
import tracemalloc

import pytest

from roadpulse.llm import extraction, queries
from roadpulse.llm.extraction import find_lcs_positions, extract_main_text
from roadpulse.llm.html_lines import FURNITURE, text_lines
from roadpulse.llm.tables import TABLES, load
from tests.llm.corpus import prose, with_conflicting_columns


def extract_texts(spark, pages, **options) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], TABLES["pages"]
    )
    return [
        row.text
        for row in extract_main_text(with_conflicting_columns(pages_df), **options)
        .orderBy("page_id")
        .collect()
    ]


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    lines = [
        f"Welcome to {section}",
        "Home - About",
        *paragraphs,
        "All rights reserved",
    ]
    return "".join(f"<div class='x{i}'>{line}</div>" for i, line in enumerate(lines))


@pytest.mark.parametrize("stripe_lines", [3, 100])
def test_alignment_is_longest_common_subsequence(monkeypatch, stripe_lines):
    monkeypatch.setattr(extraction, "_STRIPE_LINES", stripe_lines)
    rng = random.Random(0)
    for _ in range(500):
        lines, other_lines = (
            rng.choices(range(5), k=rng.randint(0, 25)) for _ in range(2)
        )
        row = [0] * (len(other_lines) + 1)
        for line in lines:
            prev_row, row = row, [0]
            for i, other_line in enumerate(other_lines):
                row.append(
                    prev_row[i] + 1
                    if line == other_line
                    else max(row[-1], prev_row[i + 1])
                )
        lcs_positions, other_iter = sorted(
            find_lcs_positions(lines, other_lines)
        ), iter(other_lines)
        assert len(lcs_positions) == row[-1] and all(
            lines[i] in other_iter for i in lcs_positions
        )


def test_long_page_alignment_uses_bounded_memory():
    lines = list(range(40_000))
    tracemalloc.start()
    lcs_positions = find_lcs_positions(lines, lines[1:] + lines[:1])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert lcs_positions == set(lines[1:])
    assert peak_bytes < 30 << 20


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_diffing_extracts_articles_from_non_semantic_pages(request, session):
    articles = [[prose(i, 20), prose(100 + i, 20)] for i in range(30)]
    pages = [
        (
            f"https://site{i % 2}.example/{i:02}",
            make_non_semantic_page(f"site {i % 2}", *article),
        )
        for i, article in enumerate(articles)
    ]
    assert extract_texts(request.getfixturevalue(session), pages) == [
        "\n".join(article) for article in articles
    ]


def test_pages_are_compared_within_same_section(spark):
    sections = ["news", "shop"] * 4
    pages = [
        (f"http://a.example/{name}/{n}", make_non_semantic_page(name, prose(n)))
        for n, name in enumerate(sections)
    ]
    assert extract_texts(spark, pages)[2:6] == [prose(n) for n in range(2, 6)]


def test_duplicate_pages_and_urls_retain_article_text(spark):
    paths, articles = ["a", "b", "b#top", "b", "c", "d"], [
        prose(n) for n in (1, 2, 2, 2, 2, 3)
    ]
    pages = [
        (f"http://a.example/{path}", make_non_semantic_page("a", text))
        for path, text in zip(paths, articles)
    ]
    assert extract_texts(spark, pages) == articles


def test_pages_without_neighbours_retain_all_text(spark):
    page = "<p>shared<p>own"
    long_text = prose(1, 200_000)
    pages = [
        (None, page),
        ("", page),
        ("http://b.example/", page),
        ("::", f"<p>{long_text}"),
        ("x", None),
        ("x", ""),
    ]
    assert extract_texts(spark, pages) == ["shared\nown"] * 3 + [long_text, "", ""]


def test_keeps_shared_article_paragraphs_and_removes_shared_buttons(spark):
    template = "<article><p>{}<p>A stock sentence.<div>Print this</div></article><div class='ad'>{}</div>"
    pages = [(f"http://a.example/{n}", template.format(prose(n), n)) for n in range(3)]
    assert extract_texts(spark, pages) == [
        f"{prose(n)}\nA stock sentence." for n in range(3)
    ]
    assert extract_texts(spark, pages, trust_markup=False) == [
        f"{prose(n)}\n{n}" for n in range(3)
    ]


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c --><p>x",
            ["x"],
        ),
        (
            "<p>a &amp;amp; &lt;b&gt;&#x41;&nbsp; c\n d<b>e</b>f<br>g",
            ["a &amp; <b>A c def", "g"],
        ),
        (
            "<nav>n</nav><header>h</header><aside>s</aside><form>f</form><footer>f</footer>x",
            ["x"],
        ),
        (
            "<div id=cookieNotice>n</div><div class='has-sidebar loaded'>x</div><p hidden>h<p>y",
            ["x", "y"],
        ),
        (
            "o<article><header><h1>T</h1>by</header><p>x<section class=comments><p>c</section></article>",
            ["T", "x"],
        ),
        (
            "<ul><li><a href=/>Home</a> |<li><a href=/b>B</a></ul><p>See <a href=/c>this</a>",
            ["See this"],
        ),
        (
            "<main class=with-ads><p><b>open<br><p>next</div></span></main>o",
            ["open", "next"],
        ),
        ("<main><p>Trending<article><p>x</article><h2>More to read</h2></main>", ["x"]),
        (
            "<form><div class='page sidebar-left'><article><p>x</article></div></form>",
            ["x"],
        ),
        ("<![if x]><p>a &#" + "9" * 5000 + ";<![bogus", ["a �"]),
        (f"<div class={'a' * 500_000}>x", ["x"]),
        ("x" + "<a " * 100_000, ["x"]),
        ("1 < 2 &amp", ["1 < 2 &"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
    ],
    ids=range(14),
)
def test_text_lines_separates_content_from_boilerplate(html, lines):
    assert [text for text, kind in text_lines(html) if kind != FURNITURE] == lines


def test_extracts_headline_and_article_from_sample_pages(spark, sample_dir):
    texts = dict(
        load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    raw_df = load(spark, sample_dir, "pages").drop("url")
    pages = queries.main_texts(spark, sample_dir).join(raw_df, "page_id").collect()
    assert len(pages) == raw_df.count()
    for page in pages:
        article = " ".join(texts[int(re.search(r"/(\d+)", page.url)[1])].split())
        [(headline, _)] = text_lines(re.search("<h1>.*</h1>", page.html, re.DOTALL)[0])
        assert (page.text, page.n_chars) == (f"{headline} {article}", len(page.text))
