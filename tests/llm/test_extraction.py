"""Test wrapper induction and main text extraction on synthetic sites with known articles."""

import re
from collections import Counter
from functools import reduce
from html import unescape
from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from hazelake.llm import articles, extraction, wrappers
from hazelake.llm.corpus import read_pages
from tests.comparing import sorted_tuples
from tests.llm.building import pages, generate_text

# Only the first two layouts use semantic tags or descriptive class names.
LAYOUTS = [
    """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header>
    <main><article><header><h1>{title}</h1></header>{body}<aside>{teaser}</aside>
    <section id="comments">{comments}</section></article></main>
    <form><label>Mail</label><textarea>a</textarea></form><footer>{legal}</footer>""",
    """<form id="page"><div class="sidebar-layout"><div class="cookieNotice">{legal}</div>
    <div class="post"><h1>{title}</h1>{body}<div class="ad">{teaser}</div></div>
    <div class="comments">{comments}</div></div></form>""",
    """<div class="k1"><ul>{menu}</ul></div>{advert}<div class="k2"><div class="k3"><h1>{title}</h1>
    <div class="k4">{body}<div class="k8">Tell your friends</div></div>
    <div class="k5">{comments}</div></div><div class="k6"><p>{teaser}</p></div></div>
    <div class="k9"><p>{legal}</p></div>""",
    """<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}</div>
    <div>{teaser}</div><div>{legal}</div>""",
    "<table><tr><td><ul>{menu}</ul><td><h2>{title}</h2>{lines}<td>{teaser}<tr><td>{legal}</table>",
]


def learn_and_round_trip_wrapper(*markups):
    wrapper = reduce(
        wrappers.generalise, (wrappers.build_page_wrapper(html)[0] for html in markups)
    )
    return wrappers.from_json(wrappers.to_json(wrapper))


def counted_chars(node):
    return (
        node.chars
        if node.tag == wrappers.TEXT
        else sum(map(counted_chars, node.children))
    )


def generate_page(layout, seed):
    """Generate a page and return its HTML and expected main text."""
    rng = Random(seed)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    title = random_text(3, 8)
    paragraphs = [random_text(30, 90) for _ in range(rng.randint(1, 6))]
    parts = {
        "title": title,
        "body": "".join(
            f"<p>{paragraph}{rng.choice(['</p>', ''])}" for paragraph in paragraphs
        ),
        "lines": "<br>".join(paragraphs),
        "menu": "".join(
            f'<li><a href="/{n}">{random_text(1, 2)}</a>'
            for n in range(rng.randint(3, 7))
        ),
        "advert": rng.choice(["", f'<div class="k7">{random_text(5, 15)}</div>']),
        "teaser": random_text(10, 25),
        "comments": "".join(
            f'<div class="u{seed:04}{n}"><h4>{random_text(1, 1)}</h4><p>{random_text(10, 60)}</p></div>'
            for n in range(rng.randint(0, 9))
        ),
        "legal": generate_text(0, 400),
    }
    html = f"<html><head><title>{title}</title></head><body>{LAYOUTS[layout].format(**parts)}"
    return html, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("markups", "expected"),
    [
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<div>a</div><div>b</div>"] * 2, "<div>#text</div><div>#text</div>"),
        (["<div>a</div>" * 3, "<div>b</div>" * 4], "(<div>#text</div>)+"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dd>g", ""],
            "(<dt>#text</dt>(<dd>#text</dd>)+)*",
        ),
    ],
)
def test_mismatches_generalise_to_optional_and_repeated_nodes(markups, expected):
    assert (
        wrappers.expression(learn_and_round_trip_wrapper(*markups))
        == f"<body>{expected}</body>"
    )


def test_only_varying_text_nodes_become_slots():
    wrapper = learn_and_round_trip_wrapper("<h1>Site</h1><p>one", "<h1>Site</h1><p>two")
    assert [element.children[0].digest is None for element in wrapper.children] == [
        False,
        True,
    ]


def test_alignment_preserves_all_text_blocks_in_malformed_html():
    rng = Random(9)
    tags = [
        f"<{slash}{tag}>"
        for tag in ("div", "p", "li", "ul", "h2", "b", "td", "div class=a")
        for slash in ("", "/")
    ]
    wrapper = learn_and_round_trip_wrapper("")
    total_chars = 0
    for _ in range(150):
        page_wrapper, texts = wrappers.build_page_wrapper(
            "".join(rng.choices([*tags, *"abcdefg"], k=rng.randint(0, 200)))
        )
        aligned = wrappers.generalise(wrapper, page_wrapper)
        assert sorted(articles.iter_block_indices(aligned)) == list(range(len(texts)))
        wrapper = wrappers.from_json(wrappers.to_json(aligned))
        total_chars += sum(map(len, texts))
        assert counted_chars(wrapper) == total_chars


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;\n c</p><p>d<b>e</b><br>f",
            "a&b <p> é\U0001f600 c de f",
        ),
        (
            '<SCRIPT>x="</p>"</SCRIPT><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            '<p>a <span hidden>b</span> c <span class="ad">d</span><button>e</button>',
            "a c",
        ),
        ("<nav>a</nav><div class=ad>b</div><footer>c</footer>", ""),
        ("<article></article><aside>a</aside>", ""),
        ("plain &#" + "9" * 5000 + "; text<a href=", "plain \ufffd text"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>a" * 50_000, " ".join("a" * 50_000)),
        ('a<b c="' * 50_000, "a"),
    ],
    ids=range(9),
)
def test_extracts_article_text_without_wrapper(html, text):
    assert articles.extract_article_text(html) == text


@pytest.mark.parametrize("layout", range(5))
def test_wrapper_extracts_articles_from_unseen_pages(layout):
    wrapper = learn_and_round_trip_wrapper(
        *(generate_page(layout, seed)[0] for seed in range(12))
    )
    for seed in range(100, 130):
        html, text = generate_page(layout, seed)
        assert articles.extract_article_text(html, wrapper) == text


def test_extraction_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = [
        (seed, f"http://site{seed % 5}.example/{seed}", *generate_page(seed % 5, seed))
        for seed in range(60)
    ]
    rows += [(None, "http://copies.example/", *generate_page(0, 0))] * 5
    rows += [
        (61, None, "<p>no address", "no address"),
        (62, "http://site1.example/", None, ""),
        (63, "", "", ""),
    ]
    pages_df = pages(spark, rows, clashing=True)
    wrappers_df = extraction.learn_wrappers(pages_df)
    assert sorted_tuples(wrappers_df) == sorted_tuples(
        extraction.learn_wrappers(pages_df.repartition(3, xxhash64("html")))
    )
    extracted_df = extraction.extract_main_text(
        pages_df, wrappers_df, broadcast_bytes=0
    )
    assert Counter(sorted_tuples(extracted_df)) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert (
        extraction.extract_main_text(
            pages_df.limit(0), extraction.learn_wrappers(pages_df.limit(0))
        ).collect()
        == []
    )


def test_removes_unlabelled_boilerplate_from_large_pages(spark):
    def make_page(seed):
        cells = [
            [f"{seed}.{row}.{column}" for column in range(17)] for row in range(30)
        ]
        table_html = "".join("<tr><td>" + "<td>".join(row) for row in cells)
        title = generate_text(seed, 4)
        lead = generate_text(-seed, 900)
        html = f'<h1>{title}</h1><p>{lead}<table>{table_html}</table><p class="k9">{generate_text(0, 30)}'
        return html, " ".join([title, lead, *map(" ".join, cells)])

    rows = [
        (seed, f"http://large.example/{seed}", *make_page(seed)) for seed in range(1, 7)
    ]
    pages_df = pages(spark, [row[:3] for row in rows])
    extracted_df = extraction.extract_main_text(
        pages_df, extraction.learn_wrappers(pages_df)
    )
    assert sorted_tuples(extracted_df, "page_id", "text") == [
        (row[0], row[3]) for row in rows
    ]


@pytest.mark.parametrize("sections", [21, 500])
def test_wide_page_does_not_affect_extraction_of_other_pages(sections):
    def make_page(seed, body):
        return f'<div><h1>Title {seed}</h1>{body}<p class="legal">{generate_text(0, 20)}</div>'

    normal_pages = {
        make_page(n, f"<p>{generate_text(n, 80)}"): f"Title {n} {generate_text(n, 80)}"
        for n in range(1, 9)
    }
    parts = [
        (f"{n // 99}-{n % 99}", generate_text(100 + n, 30)) for n in range(sections)
    ]
    wide_page = make_page(
        9, "".join(f'<h2 id="s{name}">{name}</h2><p>{text}' for name, text in parts)
    )
    for wrapper in (
        learn_and_round_trip_wrapper(*normal_pages),
        learn_and_round_trip_wrapper(*normal_pages, wide_page),
        learn_and_round_trip_wrapper(wide_page, *normal_pages),
    ):
        assert {
            html: articles.extract_article_text(html, wrapper) for html in normal_pages
        } == normal_pages
        assert articles.extract_article_text(wide_page, wrapper) == " ".join(
            ["Title 9", *map(" ".join, parts)]
        )


def test_checkpointed_alignment_scores_match_full_matrix():
    rng = Random(4)
    fragments = [
        "<p>a</p>",
        "<p>long</p>",
        "<p id=b>c</p>",
        "<div></div>",
        "<nav>d</nav>",
        "e",
    ]
    fragments += [
        "<div><h2>f</h2>g</div>",
        "<div id=h><h2>ij</h2></div>",
        "<div class=ad></div>",
    ]
    for _ in range(50):
        left, right = (
            learn_and_round_trip_wrapper(
                "".join(rng.choices(fragments, k=rng.randint(1, 70)))
            ).children
            for _ in range(2)
        )
        score_rows = wrappers._checkpointed_alignment_scores(left, right)
        assert list(map(list, score_rows)) == wrappers._alignment_scores(left, right)


@pytest.mark.parametrize("depth", [60, 20_000])
def test_skips_boilerplate_at_any_nesting_depth(depth):
    text = generate_text(1, 80)
    thread = "<div>reply" * depth + "</div>" * depth
    comments = f'<div class="comments">{thread}<p>a later comment</p></div>'
    assert articles.extract_article_text(f"<p>{text}</p>{comments}") == text
    form_html = f'<form><h1>Title</h1><nav>menu</nav><p>{text}</p><div class="ad">buy</div></form>'
    assert articles.extract_article_text("<div>" * depth + form_html) == f"Title {text}"


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_expected_text(html):
        return " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )

    expected = [
        (page_id, extract_expected_text(html))
        for page_id, html in sorted_tuples(
            read_pages(spark, medium_dir), "page_id", "html"
        )
    ]
    assert (
        sorted_tuples(extraction.page_texts(spark, medium_dir), "page_id", "text")
        == expected
    )
