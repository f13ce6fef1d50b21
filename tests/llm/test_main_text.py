"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pytest

from funnelmill.llm.main_text import select_consensus_paths, extract_main_text
from funnelmill.llm.queries import page_main_text
from tests.comparison import rows_of
from tests.llm.corpora import prose, read_stored_rows, with_conflicting_columns
from tests.tables import make_df

BOILERPLATE_HTML = """<html><head><title>Title</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><div id="cookie-notice">We use cookies.</div><nav><a href="/">Home</a></nav>
<form><div class="page has-sidebar"><main><article><header><h1>Head&shy;line</h1></header>
<p>First &amp; <b>bold</b>er,\n  with a <a href="x">link</a>.<br>Same block.<p>Second &#8364; &lt;p&gt;
<div class="ad">Buy now</div><script>let p = "</p>";</script><!-- note --><p hidden>Unseen</p>
<ul><li>One<li>Two</ul><form><label>Mail</label><input></form>Loose<br> <br>text <span class="share">Share</span>
<section id="comments"><article><p>A reader's long, long, long, long,
long, long, long, long remark.</p></article></section>
</article><aside>More</aside></main></div></form><footer>&copy; Site</footer>"""

CASES = {
    BOILERPLATE_HTML: "\n\n".join(
        [
            "Head\xadline",
            "First & bolder, with a link. Same block.",
            "Second € <p>",
            "One",
            "Two",
            "Loose",
            "text",
        ]
    ),
    f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
    None: "",
    "": "",
    '<div><a href="/">Home</a> <a href="/a">About</a></div><h1>Title</h1><p><a href="b">A link</a>': "Title\n\nA link",
    '<form><div>Search</div><div class="content-sidebar-wrap"><article>Wrapped</article></div></form>': "Wrapped",
    '<div>Short</div><div class="sidebar"><article>A far longer teaser</article></div>': "Short",
    '<p class="topnav">a<p id="cookieBanner">b<p>Text<div class="sideBar">c</div><ol class="commentlist"><li>d': "Text",
    '<div class="post comments-open hasSidebar"><p class="entryHeader">Title<p class="shadow">Text': "Title\n\nText",
    '<main class="sidebar-left"><h2 id="related-work">Related work</h2></main>': "Related work",
    '<pre>x = 1 <span class="comment"># one</span></pre>': "x = 1 # one",
    '<p style="DISPLAY: none">a<p style="visibility:hidden">b<p style="backface-visibility:hidden" class>Seen': "Seen",
    f'<p class="{"a-" * 200_000}">A long label': "A long label",
    '<div class="site sticky-header"><div class="header-fixed">Site</div><article>Pinned</article></div>': "Pinned",
    '<article><div><h1><a href="/self">Title</a></h1></div><p>Text</article>': "Title\n\nText",
    '<article><a name="top"><p>After a target that is never closed': "After a target that is never closed",
    '<p>Text<video>No video</video><ins class="adsbygoogle">Buy</ins><div id="disqus_thread">A remark</div>': "Text",
    "only  text": "only text",
    "<nav>Menu</nav><footer><div>Small print</div></footer>": "",
    "</div></p><![if x]><p>Broken<b><i></p></b><p>still here": "Broken\n\nstill here",
    **{
        "<p>Cut off" + markup * 200_000: "Cut off"
        for markup in ("<a ", "<!--", "</", "<?")
    },
    "<p>Odd <!-->ends <!--->of <!-- a --!>comments &amp": "Odd ends of comments &",
    "<div>" * 5000 + "deep": "deep",
    "<div><section>One part</section><section>And a much longer other part</section></div>": (
        "One part\n\nAnd a much longer other part"
    ),
    "<article>"
    + "<p>a long page</p>" * 130_000: "\n\n".join(["a long page"] * 130_000),
}


@pytest.fixture
def pages(spark):
    return lambda rows: make_df(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    ).repartition(3)


def test_query_extracts_text_blocks_of_every_article(spark, corpus):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*?)</article>", page)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    rows = read_stored_rows(corpus, "pages", "page_id", "url", "html")
    expected = [(page_id, url, extract_article(page)) for page_id, url, page in rows]
    actual = rows_of(page_main_text(spark, corpus), "page_id", "url", "text", "n_chars")
    assert actual == sorted((*row, len(row[2])) for row in expected)


def test_edge_case_pages_without_host_are_extracted_independently(pages):
    rows = [
        *[(page_id, None, page) for page_id, page in enumerate(CASES)],
        *[(None, "", "twice")] * 2,
    ]
    actual = rows_of(
        extract_main_text(with_conflicting_columns(pages(rows))), "page_id", "text"
    )
    assert actual == [*enumerate(CASES.values()), (None, "twice"), (None, "twice")]


def test_host_consensus_overrides_higher_scoring_unlabelled_comment_thread(
    pages, at_scale
):
    def make_page(seed: int, article_words: int, thread_words: int) -> str:
        return f'<div class="a{seed} k">{prose(seed, article_words)}</div><div class="z">{prose(-seed, thread_words)}</div>'

    typical = [
        (page_id, f"https://Busy.example/{page_id}", make_page(page_id, 50, 5))
        for page_id in range(1, 9)
    ]
    outliers = [
        (10, "http://busy.example/x", make_page(10, 5, 90)),
        (11, "http://lone.example/", make_page(11, 5, 90)),
    ]
    df = pages(typical + outliers)
    assert [tuple(row) for row in select_consensus_paths(df).collect()] == [
        ("busy.example", {"body>div.a.k": 8})
    ]
    actual = rows_of(extract_main_text(df), "page_id", "text", "by_consensus")
    assert actual[-3:] == [
        (8, prose(8, 50), True),
        (10, prose(10, 5), True),
        (11, prose(-11, 90), False),
    ]


@pytest.mark.parametrize(
    "article, beside, shortest",
    [
        ('class="col-md-8"', 'class="col-md-4"', 5),
        ('id="left"', 'id="right"', 5),
        ('class="c1"', 'class="c2"', 60),
    ],
)
def test_excludes_layout_column_next_to_main_content(pages, article, beside, shortest):
    texts = [
        prose(seed, n_words) for seed, n_words in enumerate([90, 90, 90, shortest])
    ]
    rows = [
        (
            page_id,
            "http://grid.example/",
            f"<div {article}>{text}</div><div {beside}>{prose(9, 12)}</div>",
        )
        for page_id, text in enumerate(texts)
    ]
    assert rows_of(extract_main_text(pages(rows)), "page_id", "text") == list(
        enumerate(texts)
    )


def test_distinguishes_layout_columns_that_differ_only_in_distant_ancestor(pages):
    def make_column(width: int, text: str) -> str:
        return f'<div class="col-md-{width}">{"<div>" * 8}{text}{"</div>" * 9}'

    rows = [
        (
            n,
            "http://deep.example/",
            make_column(8, prose(n, 90)) + make_column(4, prose(9, 12)),
        )
        for n in range(3)
    ]
    actual = rows_of(
        extract_main_text(pages(rows)), "page_id", "text", "path", "by_consensus"
    )
    assert actual == [(n, prose(n, 90), ">".join(["div"] * 8), True) for n in range(3)]


def test_extracts_full_article_split_across_matching_containers(pages):
    page = f'<div class="text">{prose(1, 90)}</div><div class="box">Offer</div><div class="text">The end.</div>'
    result_df = extract_main_text(
        pages([(page_id, "http://parts.example/", page) for page_id in range(3)])
    )
    assert rows_of(result_df, "text") == [(f"{prose(1, 90)}\n\nThe end.",)] * 3


def test_tied_templates_each_apply_to_their_own_pages(pages):
    rows = [
        (n, "http://two.example/", f"<{tag}>text {n}</{tag}>")
        for n, tag in enumerate(["main", "article"] * 3)
    ]
    assert rows_of(extract_main_text(pages(rows)), "text", "by_consensus") == [
        (f"text {n}", True) for n in range(6)
    ]


def test_rare_template_prefers_article_over_teaser_at_majority_path(pages, at_scale):
    common = [f'<div class="k">{prose(n, 90)}</div>' for n in range(20)]
    rare = [
        f'<div class="k">Read on.</div><div class="z">{prose(n, 90)}</div>'
        for n in range(20, 23)
    ]
    df = pages(
        [(n, "http://mixed.example/", page) for n, page in enumerate(common + rare)]
    )
    for consensus_df in None, select_consensus_paths(df):
        assert rows_of(extract_main_text(df, consensus_df), "page_id", "text") == [
            (n, prose(n, 90)) for n in range(23)
        ]


def test_consensus_overrides_long_comment_thread_for_each_of_many_templates(pages):
    def make_page(page_id: int, template: str) -> str:
        thread = prose(99, 5 if page_id < 18 else 90)
        return f'<div class="{template}">{prose(page_id, 30)}</div><div class="z{template}">{thread}</div>'

    df = pages(
        [
            (n, "http://many.example/", make_page(n, template))
            for n, template in enumerate("jklmno" * 4)
        ]
    )
    assert rows_of(extract_main_text(df), "page_id", "text") == [
        (n, prose(n, 30)) for n in range(24)
    ]


def test_empty_input_returns_no_rows(pages):
    assert extract_main_text(pages([])).isEmpty()
