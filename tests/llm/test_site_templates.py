import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtide import cluster
from reviewtide.llm import queries
from reviewtide.llm.articles import Page
from reviewtide.llm.site_templates import extract_main_text
from tests.llm.corpora import make_documents_df, to_sorted_tuples, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    """< > </ <p> </p> <div> </div> <article> <main> <h1> </h1> <li> <nav> <br> <svg>
</html> <!-- --> <script> </script> <a/href=' " ' = & &#xD800; &#99999999999; <form/class=ad>
word""".split()
)


def extract_article_text(source):
    return Page(source).article(set(), set())[0]


def make_site_page(paragraphs, page_id, offer_id=0):
    """Build a synthetic site page with no semantic tags or descriptive class names."""
    article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"""<body><div class="x{page_id}"><div>Home</div><div>All about this site</div></div>
    <div><div>{article_html}<p>Sign up for our letter.</p></div><div>Offer {offer_id}</div></div>
    <div>{generate_text(0, 400)}</div>"""


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>a &amp;\n <b>b</B>c&nbsp;&#233;&lt;i&gt;<p>d<br>e<br> <br>f",
            ["a & bc é<i>", "d e", "f"],
        ),
        (
            "<title>t</title><script>'</p><p>'</script>1 < 2<!-- <p>x --><style>p{}",
            ["1 < 2"],
        ),
        (
            "<p title='a>b'>x<button>y</button><span hidden>y</span><svg/>z<p hidden>y",
            ["xz"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            """<header><h1>Site</h1></header><form><div class="has-sidebar"><article>
            <header><h1>Title</h1></header><p><a href=x>Story</a><div class="inline-ad">Buy</div>
            <form>Mail</form><footer>Tags</footer></article><div>Teaser</div>
            <section id="comments"><article>A very long comment by a reader</article></section>""",
            ["Title", "Story"],
        ),
        (
            """<div id=cookieBar>Cookies</div><div><a href=a>Home</a> <a href=b>News</a></div>
            <div><h1>Title</h1><p>The story has <a href=c>a link</a> in it.</div>
            <aside>More</aside>""",
            ["Title", "The story has a link in it."],
        ),
        (
            """<div class=a><h1>Title</h1><p>A short story</div>
            <div class=b><div><p>First reader</div><div><p>Second reader</div></div>""",
            ["Title", "A short story"],
        ),
        (
            f"""<div class=a>Hi</div><h1>Title</h1><div class=b>Lead</div>
            <div class=c><p>{generate_text(1, 30)}</div><div class=c><p>End</div><div class=d>Bye</div>""",
            ["Title", "Lead", generate_text(1, 30), "End"],
        ),
        ("", []),
        ("<nav>Menu</nav><article></article><footer>End</footer>", []),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(12),
)
def test_extracts_article_from_markup_alone(source, blocks):
    assert extract_article_text(source) == blocks


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])).map("".join))
def test_malformed_html_yields_normalized_blocks(source):
    for block in extract_article_text(source):
        assert block.encode() and block == " ".join(block.split())


@pytest.mark.parametrize("broadcast_bytes", [cluster.BROADCAST_BYTES, -1])
def test_removes_boilerplate_repeated_within_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", broadcast_bytes)
    articles = [
        [generate_text(n, 150), generate_text(-n - 99, 150), *["A quote."] * (n < 5)]
        for n in range(1, 13)
    ]
    base_urls = ["http://news.example", "https://me@WWW.News.example:8080"]
    rows = [
        (n, f"{base_urls[n % 2]}/{n}", make_site_page(articles[n], n, n % 3))
        for n in range(12)
    ]
    rows += [
        (n, f"http://mirror.example/{n}", make_site_page(articles[0], n))
        for n in range(20, 30)
    ]
    actual = sorted(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA)).collect()
    )
    assert [(row.text, row.n_template_blocks) for row in actual[:12]] == [
        ("\n\n".join(paragraphs), 5) for paragraphs in articles
    ]
    assert all(
        articles[0][0] in row.text and row.n_template_blocks == 0 for row in actual[12:]
    )


def test_article_repeated_across_host_is_not_treated_as_template():
    page = Page(
        f"<div>Menu</div><article><h1>Title</h1><p>{generate_text(1, 50)}<p>Edit</article>"
    )
    sitewide_digests = {element.digest for element in page.elements[:3]}
    assert page.article(sitewide_digests, sitewide_digests) == (
        ["Title", generate_text(1, 50), "Edit"],
        1,
    )


def test_removes_recurring_container_but_keeps_recurring_paragraph_in_article():
    page = Page(
        f"<article><div><p>Offer</div><p>Quote<h1>Title</h1><p>{generate_text(1, 50)}</article>"
    )
    recurring_digests = {element.digest for element in page.elements[:3]}
    assert page.article(recurring_digests, set()) == (
        ["Quote", "Title", generate_text(1, 50)],
        1,
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(5000)]
    cases = [
        (1, "http://a.example", None, ""),
        (2, None, "<p>🙂", "🙂"),
        (2, None, "<p>🙂", "🙂"),
        (None, "no url", "", ""),
        (3, "http://a.example", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = make_documents_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    actual = extract_main_text(
        pages_df.withColumns({"text": F.lit(1), "host": F.lit(2)})
    ).collect()
    expected = [(*key, text, len(text), 0) for *key, _, text in cases]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert extract_main_text(make_documents_df(spark, [], PAGE_SCHEMA)).count() == 0


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    actual = (
        queries.page_texts(spark, sample_dir)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(actual) == pages_df.count() and any(
        row.n_template_blocks for row in actual
    )
    for row in actual:
        fragments = re.search("(?s)<article>(.*)</article>", row.html)[1].split("<p>")
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
            for fragment in fragments
        )
        assert row.text == "\n\n".join(filter(None, blocks))
