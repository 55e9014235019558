"""Tests for main-text extraction, using synthetic sites, notices and reader comments."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobloom.llm.host_suffix_array import HostSuffixArray
from jobloom.llm.main_text import TemplateRules, extract_main_text
from jobloom.llm.page_blocks import parse_page
from jobloom.llm.queries import main_text
from tests.llm.support import make_dataframe, load_dataset_rows, prose, write_tables
from tests.support.plans import get_final_plan
from tests.support.tables import assert_rows, require_data_folder

NOTICE = prose("notice", 150)
BOILERPLATE_TEXT = "Please support our work by telling all of your friends"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{a}</nav><main><article><header><h1>{title}
        </h1></header><p>{first}<aside>{b}</aside><p>{second}<footer>{a}</footer></article>
        <section id="comments"><article><p>{b}</p></article></section></main><form>{a}</form>""",
    "classes": """<form><div class="page with-sidebar"><div class="cookieNotice">{a}</div>
        <div class="post"><h1>{title}</h1><p>{first}</p><div class="ad-slot">{a}</div>
        <ul><li>{second}</ul></div><div class="comment">{b}</div></div></form>""",
    "bare": f"""<div><a href=/>{{a}}</a></div><div>{NOTICE}</div><div>Share this</div>
        <div>{{title}}</div><div>{{first}} {BOILERPLATE_TEXT}</div><div>{{second}}</div>""",
    "unnamed": f"""<div class=x1>{NOTICE}</div><div class=x2><h1>{{title}}</h1></div><div class=x3>
        <p>{{first}}</p><div class=x4>{BOILERPLATE_TEXT}</div><p>{{second}}</div><div class=x5>Imprint</div>""",
    "table": f"""<table><tr><td><a href=a>{{a}}</a> | <a href=b>More</a><td><h1>{{title}}</h1>
        {{first}}<br><br>{{second}}<td>{NOTICE}</table>""",
    "nameless": f"""<div><p>{BOILERPLATE_TEXT}</div><div><h1>{{title}}</h1><p>{{first}}<p>{{second}}</div>
        <div><p>{NOTICE}</div>""",
    "state": """<nav>{a}</nav><article class="post comments-open"><h2>{title}</h2><p>{first}
        <p>{second}</article>""",
    "wrapped": """<form id=page><div class=menu>{a}</div><div><h2>{title}</h2><p>{first}<p>{second}
        </div><label>Search</label><input></form>""",
    "subjects": """<article><h1>{title}</h1><section id=side-effects><p>{first}</section>
        <section id=advertising><p>{second}</section><div id=comments>{b}</div></article>""",
    "code": """<article><h1>{title}</h1><pre><span class=hljs-comment>{first}</span>
        <span class="token comment">{second}</span></pre></article>""",
    "siblings": f"""<div class=lead><h1>{{title}}</h1></div><div class=middle><p>{{first}}</div>
        <div class=ending>{{second}}</div><div class=last>{NOTICE}</div>""",
    "linked": """<article><h4><a href=a>{title}</a></h4><p>{first}<ul><li><a href=b>{second}</a>
        </ul></article>""",
    "blanks": f"<div><h1>{{title}}</h1><p>{{first}}</div><div class=x>{NOTICE} {{second}}</div>",
    "post": """<div class="masthead"><h1>{a}</h1></div><div class="post"><header><h2>{title}</h2>
        </header><p>{first}<blockquote>{second}</blockquote></div>""",
}


def site(layout, num_pages):
    for n in range(num_pages):
        lengths = {"title": 4, "first": 40, "second": 30, "a": 9, "b": 120}
        parts = {
            name: prose(f"{layout} {n} {name}", length)
            for name, length in lengths.items()
        }
        article = " ".join(parts[name] for name in ("title", "first", "second"))
        yield f"https://{layout}.example/{n}", LAYOUTS[layout].format(**parts), article


def assert_extracts(spark, pages, rules=None):
    pages_df = make_dataframe(
        spark, [(n, url, markup) for n, (url, markup, _) in enumerate(pages)], "pages"
    )
    expected = [(n, url, text) for n, (url, _, text) in enumerate(pages)]
    assert_rows(extract_main_text(pages_df, rules), expected)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a<B>b</B>\n c<br>d<p>e &amp;amp;&nbsp;&#x41;", ["ab c d", "e &amp; A"]),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><style>z</style>a',
            ["a"],
        ),
        ("<a title='>' href=x>a</a> 1 < 2 <3", ["a 1 < 2 <3"]),
        ("<b><div>a</b>b</div>c</div></p>", ["ab", "c"]),
        ("<p>a<span hidden>x</span><svg/>b<button>x</button>", ["ab"]),
        ("<ul><li class=menu>x<li>a</ul><p class=ad>x<p>b", ["a", "b"]),
        (
            "<h1>Site</h1><form><article>In a wide form</article></form>",
            ["Site", "In a wide form"],
        ),
        (
            "<h1>A</h1><p>b<form><h3>Write to us</h3><p>We read every letter</form>",
            ["A", "b"],
        ),
        ("a<script>never closed", ["a"]),
        ("a <div class='cut", ["a"]),
        (f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(12),
)
def test_parses_blocks_from_edge_case_markup(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_suffix_array_distinct_page_counts_match_brute_force():
    rng = random.Random(9)
    pages = [
        [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in "xyz"]
        for _ in range(12)
    ]

    def extract_phrases(block):
        tokens = block.split() + [""] * (3 - len(block.split()))
        return [" ".join(tokens[pos : pos + 3]) for pos in range(len(tokens) - 2)]

    page_counts = Counter(
        p
        for page in pages
        for p in {p for block in page for p in extract_phrases(block)}
    )
    probes = [*page_counts, "not on any"]
    suffix_array = HostSuffixArray(pages, 3, probes)
    assert sorted(suffix_array.phrases(4)) == sorted(
        p for p in page_counts if page_counts[p] >= 4
    )
    assert suffix_array.probe_counts().tolist() == [
        page_counts[probe] for probe in probes
    ]
    coverage_masks = suffix_array.coverage(
        np.array([probe == "a b c" for probe in probes])
    )
    blocks = [block for page in pages for block in page]
    assert [mask.sum() for mask in coverage_masks] == [
        3 * block.count("a b c") for block in blocks
    ]


def test_extracts_articles_from_sample_dataset_with_single_parse(spark):
    def extract_article(markup):
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in load_dataset_rows("pages")
    ]
    extracted_df = main_text(spark, require_data_folder())
    assert_rows(extracted_df, expected)
    assert get_final_plan(extracted_df).count("MapInArrow _parse") == 1


def test_extracts_main_text_across_layouts(spark):
    assert_extracts(spark, [page for layout in LAYOUTS for page in site(layout, 5)])


@pytest.mark.parametrize("shard_bytes", [1, 10**9])
def test_host_sharding_does_not_affect_boilerplate_threshold(spark, shard_bytes):
    pages = []
    for n in range(400):
        snippet = BOILERPLATE_TEXT if n < 40 else "Just below a tenth" if n < 79 else ""
        markup = f"<article><p>{prose(n, 30)}<div>{snippet}</div></article>"
        article = f"{prose(n, 30)} {snippet.replace(BOILERPLATE_TEXT, '')}".strip()
        pages.append((f"https://large.example/{n}", markup, article))
    assert_extracts(spark, pages, TemplateRules(shard_bytes=shard_bytes))


def test_query_removes_only_frequent_phrases_from_non_semantic_markup(spark, tmp_path):
    rng = random.Random(6)
    boilerplate_pool = [prose(f"stock {n}", 2 + 3 * n) for n in range(9)]
    pages = []
    for n in range(120):
        snippets = [
            text
            for i, text in enumerate(boilerplate_pool)
            if rng.random() < 0.03 * (i + 1)
        ]
        padded_snippets = [
            f"{text} {prose(1000 * n + i + 500, i % 3)}"
            for i, text in enumerate(snippets)
        ]
        pages.append(
            (n % 3, [block.split() for block in [prose(n, 200), *padded_snippets]])
        )

    def extract_phrases(block):
        return [
            (pos, tuple(block[pos : pos + 8])) for pos in range(max(1, len(block) - 7))
        ]

    page_counts = Counter(
        (host, phrase)
        for host, blocks in pages
        for phrase in {
            phrase for block in blocks for _, phrase in extract_phrases(block)
        }
    )

    def remove_boilerplate(host, block):
        starts = [
            pos
            for pos, phrase in extract_phrases(block)
            if page_counts[host, phrase] >= 4
        ]
        return [
            word
            for pos, word in enumerate(block)
            if not any(0 <= pos - s < 8 for s in starts)
        ]

    rows, expected = [], []
    for n, (host, blocks) in enumerate(pages):
        divs = (
            f"<div class=x{i}>{' '.join(block)}</div>" for i, block in enumerate(blocks)
        )
        text = " ".join(
            word for block in blocks for word in remove_boilerplate(host, block)
        )
        rows.append((n, f"https://host{host}.example/{n}", "".join(divs)))
        expected.append((*rows[-1][:2], text, len(text)))
    assert (
        sum(
            remove_boilerplate(host, block) != block
            for host, blocks in pages
            for block in blocks
        )
        > 100
    )
    assert_rows(main_text(spark, write_tables(tmp_path, pages=rows)), expected)


def test_selects_first_article_on_tie(spark):
    markup = (
        "<article class=a><p>One text</article><article class=b><p>Two text</article>"
    )
    assert_extracts(spark, [("x://a/", markup, "One text")])


def test_preserves_duplicate_articles_and_text_repeated_across_hosts(spark):
    text = prose("reprinted", 60)
    duplicate_pages = [
        (f"https://copies.example/{n}", f"<div><p>{text}</div>", text) for n in range(6)
    ]
    host_texts = [f"{prose(n, 30)} {BOILERPLATE_TEXT}" for n in range(6)]
    assert_extracts(
        spark,
        duplicate_pages
        + [(f"x://host{n}/", f"<p>{t}", t) for n, t in enumerate(host_texts)],
    )


def test_handles_edge_case_pages(spark):
    long_text = prose("long", 60_000)
    duplicate_row = (3, "x://a/", "<article><p>Two rows<div>one</div>")
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", f"<p>{long_text}"),
        duplicate_row,
        duplicate_row,
        (3, None, "b"),
    ]
    expected_duplicate = (3, "x://a/", "Two rows one")
    expected = [
        (1, None, ""),
        (2, "", ""),
        (None, "x", long_text),
        expected_duplicate,
        expected_duplicate,
        (3, None, "b"),
    ]
    assert_rows(extract_main_text(make_dataframe(spark, rows, "pages")), expected)


def test_preserves_duplicate_rows_that_dominate_a_host(spark):
    pages = [(n, *page) for n, page in enumerate(site("unnamed", 120))]
    pages += [pages[0]] * 3000
    pages_df = make_dataframe(spark, [page[:3] for page in pages], "pages")
    extracted_df = extract_main_text(pages_df, TemplateRules(shard_bytes=1))
    assert_rows(extracted_df, [(n, url, text) for n, url, _, text in pages])


def test_handles_empty_input(spark):
    assert extract_main_text(make_dataframe(spark, [], "pages")).collect() == []
