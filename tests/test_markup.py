"""Tests for HTML element extraction. The malformed markup is synthetic."""

import time
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.functions.markup import (
    Attribute,
    Selector,
    readable,
    extract_scripts,
    mask_non_markup,
)
from tests.support.plain import parse_html

NOTE_SELECTOR = Selector("div.note")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div class="note"> a <b>b</b>c\xa0</div>', "a bc"),
        ('<div class="note" data-u=/jobs/1/>a</div>b', "a"),
        ('<div class="note"><div data-u=/>a</div>b</div>c', "ab"),
        ('<div class="note"><div title="u=v"/>a</div>b', "a"),
        ("<DIV id=x CLASS = 'wide\n note'>a</DIV >b", "a"),
        ("<div class=note>a</div>", "a"),
        ('<div class="note"></div>', ""),
        ('<div class="note"/>a', ""),
        ('<div class="note">a<div>b</div>c</div>d', "abc"),
        ('<div class="note">a<!-- </div> -->b</div>', "ab"),
        ('<div class="note">left open <i>to the end', "left open to the end"),
        ('<div class="note">cut in a <span cla', "cut in a"),
        (
            '<div class="note">1 < 2 &amp;&nbsp;&#x33; &lt;b&gt;</div>',
            "1 < 2 &\xa03 <b>",
        ),
        ('<div title="a > b" class="note">a<i title=">">b</i></div>', "ab"),
        ('<div class="note">first</div><div class="note">second</div>', "first"),
        ('<i title="<!--"></i><div class="note">a</div><!-- -->', "a"),
        ('<div class="notes note-x x-note NOTE">a</div>', None),
        ('<span class="note">a</span><divider class="note">', None),
        ('<div data-class="note" title=\' class="note"\'>note</div>', None),
        ('<!-- <div class="note">a</div> -->', None),
        (
            '<SCRIPT>"<div class=note>a</div>"</script ><style><div class=note></style>',
            None,
        ),
        ("<img alt='<div class=\"note\">'>a", None),
    ],
)
def test_extracts_text_of_first_match(html, text):
    assert NOTE_SELECTOR.text(mask_non_markup(html)) == text


@pytest.mark.parametrize(
    ("attributes", "value"),
    [
        ('href=" /a?b=1&amp;c=&#50; "', " /a?b=1&c=2 "),
        ("HREF='/a?x=1&copy=2&region=3'", "/a?x=1&copy=2&region=3"),
        ("href=/plain id=1", "/plain"),
        ('href="a>b" href="second"', "a>b"),
        ("href", ""),
        ('data-href="x" hreflang="y" title=" href=z"', None),
    ],
)
def test_attribute_values(attributes, value):
    assert (
        Attribute("href").of(
            NOTE_SELECTOR.first(mask_non_markup(f'<div class="note" {attributes}>'))
        )
        == value
    )


def test_extract_scripts_filters_by_type_and_ignores_comments():
    html = "<script>0</script><!-- <script type=a/b>1</script> --><script TYPE='A/B'>2 <p></script>"
    assert extract_scripts(html + "<script type=a/b>cut", "a/b") == ["2 <p>", "cut"]


def test_readable_text_is_the_same_for_escaped_markup():
    markup = "<p>Who&nbsp; we\nare</p><b>You:<br><br></b><ul> <li>a &lt; b</li><li> R&amp;D</ul>end"
    expected = "Who we are\n\nYou:\n\n- a < b\n- R&D\n\nend"
    assert readable(markup) == readable(escape(markup), escaped=True) == expected


@pytest.mark.parametrize(
    "piece",
    [
        "note ",
        '<div class="',
        "<div a='b' ",
        "<div note ",
        "<!--",
        '<a b="',
        "<script ",
        "<div>",
    ],
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start_time = time.perf_counter()
    NOTE_SELECTOR.text(mask_non_markup('<div class="note">' + piece * 100_000))
    NOTE_SELECTOR.text(mask_non_markup(piece * 100_000 + "note"))
    assert time.perf_counter() - start_time < 5


def _element_strategy(children):
    tags = st.sampled_from(["div", "DIV", "span", "p", "li", "ul"])
    attributes = st.sampled_from(
        ["", ' class="note"', " CLASS='a note'", ' class="notes"', ' a="<>"']
    )
    return st.builds(
        "<{0}{1}>{2}</{0}>".format, tags, attributes, st.lists(children).map("".join)
    )


_LEAVES = [
    "note",
    " ",
    "\n",
    "é",
    "&amp;",
    "&nbsp;",
    "&#10;",
    "<br>",
    "<!-- <p> -->",
    "a > b",
    '="',
]


@settings(max_examples=300, deadline=None, database=None)
@given(st.recursive(st.sampled_from(_LEAVES), _element_strategy, max_leaves=25))
def test_matches_reference_parser(html):
    assert NOTE_SELECTOR.text(mask_non_markup(html)) == parse_html(html).text(
        "div.note"
    )
    assert len(list(NOTE_SELECTOR.contents(mask_non_markup(html)))) == len(
        parse_html(html).all("div.note")
    )
    assert readable(html) == parse_html(html).readable()
