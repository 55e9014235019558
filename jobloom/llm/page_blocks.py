"""Parse an HTML page into text blocks, dropping content that its markup marks as boilerplate."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML elements by category: void, prose and layout.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split()
)
CONTAINER_TAGS = frozenset("div section article main td center form".split())
OTHER_BLOCK_TAGS = frozenset(
    "html body header footer nav aside menu dialog ul ol dl table thead tbody tfoot tr figure hr "
    "address details summary fieldset hgroup".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | OTHER_BLOCK_TAGS

# Elements and ARIA roles that mark non-article content.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu".split()
)

# A class or id marks boilerplate if it has a word from the first set and none outside both sets.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar alert disclaimer "
    "footer foot copyright sidebar side aside widget related recommended share sharing social "
    "banner cookie cookies consent gdpr notice popup modal newsletter subscribe signup login "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies respond".split()
)
LAYOUT_WORDS = frozenset(
    "site page main global primary secondary top bottom left right inner outer sticky inline "
    "area bar block box col column container panel section slot unit wrap wrapper "
    "list item items links buttons icons form thread body text content "
    "article articles entry post posts stories reader user".split()
)

# Boilerplate words that can also be ordinary topics, e.g. in the id of an article section or note.
SUBJECT_WORDS = frozenset(
    "navigation menu alert disclaimer foot copyright side widget recommended sharing social cookie "
    "cookies consent gdpr notice modal login advertising sponsor reply respond".split()
)

# Header words mark the page header, unless an article word indicates an article's own header.
HEADER_WORDS = frozenset("header masthead topbar logo".split())
ARTICLE_WORDS = frozenset("article post entry story content".split())

_KNOWN_WORDS = BOILERPLATE_WORDS | LAYOUT_WORDS | HEADER_WORDS

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LETTER = re.compile(r"[^\W_]")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_SHOWN, _SUSPECT, _FURNITURE = range(3)


class Block(NamedTuple):
    """Text between block-level tags, with its container id (`place`), tag and link-only flag."""

    text: str
    place: int
    tag: str
    is_link: bool


class Page(NamedTuple):
    """Blocks in document order. Containers with the same path of tags and classes share an id.

    `parents` maps each container id to its parent, and `articles` maps it to the nearest article
    or main element, including itself. Id 0 is the page root and also serves as the "none" sentinel.
    """

    blocks: list[Block]
    parents: list[int]
    articles: list[int]


class _Element(NamedTuple):
    tag: str
    block: str
    place: int
    standing: int


def parse_page(html: str) -> Page:
    """Parse any string, even malformed HTML. Unclosed tags end with their parent or the page."""
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    page = _parse_parts(parts, forms=_SUSPECT)
    has_article = {"h1", "p"} <= {block.tag for block in page.blocks}
    if not has_article and not any(page.articles[block.place] for block in page.blocks):
        # Some sites wrap the whole page in a form, which then contains the article and most text.
        with_forms = (
            _parse_parts(parts, forms=_SHOWN) if "<form" in html.lower() else page
        )
        (size, signals), (full_size, full_signals) = _measure_content(
            page
        ), _measure_content(with_forms)
        if full_size > 2 * size and full_signals > signals:
            return with_forms
    return page


def _measure_content(page: Page) -> tuple[int, int]:
    """Return the non-link text length and the number of h1-h3 or in-article blocks."""
    signals = (
        b.tag in ("h1", "h2", "h3") or page.articles[b.place] > 0 for b in page.blocks
    )
    return sum(len(block.text) for block in page.blocks if not block.is_link), sum(
        signals
    )


def _parse_parts(parts: list[str], forms: int) -> Page:
    parser = _PageParser(forms)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self, forms: int) -> None:
        self._forms = forms
        self.page = Page([], [0], [0])
        self._stack = [_Element("", "body", 0, _SHOWN)]
        self._open = Counter()
        self._places, self._steps = {}, [""]
        self._texts, self._linked = [], set()
        self._titled = False

    def add_text(self, raw: str) -> None:
        if self._stack[-1].standing == _SHOWN:
            self._texts.append(_decode(raw))
            if _LETTER.search(self._texts[-1]):
                self._linked.add(self._open["a"] > 0)

    def end_block(self) -> None:
        if words := "".join(self._texts).split():
            text, element = " ".join(words), self._stack[-1]
            self.page.blocks.append(
                Block(text, element.place, element.block, self._linked == {True})
            )
        self._texts, self._linked = [], set()

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            block_tag = self._stack[-1].block
            if block_tag == "p" or (
                block_tag == tag and tag in ("li", "dt", "dd", "td", "th")
            ):
                self.close(block_tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and f" {raw_attrs}".endswith(('"/', "'/", " /"))
        ):
            return

        attributes = {
            n.lower(): "".join(v) for n, *v in reversed(_ATTRIBUTE.findall(raw_attrs))
        }
        is_main = tag == "main" or attributes.get("role") == "main"
        if is_main or tag == "h1":
            self._clear_suspects()
        if tag == "h1":
            self._set_container_apart()
        parent = self._stack[-1]
        status = parent.standing
        if status != _FURNITURE and not is_main:
            status = max(status, self._standing(tag, attributes))
        container_id = parent.place
        if tag in CONTAINER_TAGS:
            is_article = (
                is_main
                or tag == "article"
                or attributes.get("itemprop") == "articleBody"
            )
            names = attributes.get("class") or attributes.get("id", "").rstrip(
                "0123456789"
            )
            container_id = self._place(parent.place, f"{tag} {names}", is_article)
        self._stack.append(
            _Element(
                tag, tag if tag in BLOCK_TAGS else parent.block, container_id, status
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        # An inline end tag doesn't close a block that was opened inside its element.
        while self._open[tag] and (
            tag in BLOCK_TAGS or self._stack[-1].tag not in BLOCK_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _place(self, parent_id: int, path_segment: str, is_article: bool) -> int:
        container_id = self._places.setdefault(
            (parent_id, path_segment, is_article), len(self.page.parents)
        )
        if container_id == len(self.page.parents):
            self._steps.append(path_segment)
            self.page.parents.append(parent_id)
            self.page.articles.append(
                container_id if is_article else self.page.articles[parent_id]
            )
        return container_id

    def _clear_suspects(self) -> None:
        """Treat a form or "sidebar-layout" around the main element or h1 as a page wrapper."""
        if not self._titled and self._stack[-1].standing != _FURNITURE:
            self._stack = [element._replace(standing=_SHOWN) for element in self._stack]
            self._titled = True

    def _set_container_apart(self) -> None:
        """Give the headline's unnamed container a different id from its unnamed siblings."""
        shared_id = self._stack[-1].place
        if (
            self._steps[shared_id] in ("div ", "td ")
            and not self.page.articles[shared_id]
        ):
            new_id = self._place(
                self.page.parents[shared_id], "titled", is_article=False
            )
            depth = len(self._stack) - 1
            while self._stack[depth].place == shared_id:
                self._stack[depth] = self._stack[depth]._replace(place=new_id)
                depth -= 1

    def _standing(self, tag: str, attributes: dict[str, str]) -> int:
        if tag in BOILERPLATE_TAGS or (
            tag in ("label", "legend") and self._open["form"]
        ):
            return _FURNITURE
        if tag == "form":
            return self._forms
        if tag in ("html", "body") or not (attributes or tag == "header"):
            return _SHOWN
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if hidden or attributes.get("role") in BOILERPLATE_ROLES:
            return _FURNITURE
        # Ignore syntax-highlighting classes, and heading or paragraph ids, which mirror their text.
        if self._open["pre"] or self._open["code"]:
            return _SHOWN
        container_id = self._stack[-1].place
        element_id = "" if tag in PROSE_TAGS else attributes.get("id", "")
        names = [*attributes.get("class", "").split(), element_id]
        keyword_sets = [
            words for words in map(_split_name_words, names) if words <= _KNOWN_WORDS
        ]
        if self.page.articles[container_id]:
            keyword_sets = [
                words
                for words in keyword_sets
                if len(words) > 1 or not words <= SUBJECT_WORDS
            ]
        elif tag == "header" or any(words & HEADER_WORDS for words in keyword_sets):
            if (
                not _split_name_words(" ".join([*names, self._steps[container_id]]))
                & ARTICLE_WORDS
            ):
                return _FURNITURE
        return (
            _SUSPECT
            if any(words & BOILERPLATE_WORDS for words in keyword_sets)
            else _SHOWN
        )


def _decode(text: str) -> str:
    # Python refuses to parse integers with thousands of digits, which aren't code points anyway.
    return (
        unescape(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _split_name_words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}
