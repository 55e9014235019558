"""Element extraction from HTML that may be truncated or malformed.

Spark's XML functions reject such pages and it has no HTML entity decoder, so parsing runs row by
row in Python. No DOM is built: the parser locates a class name with a substring search and
inspects only the surrounding tags.
"""

import re
from collections.abc import Iterator
from html import unescape
from itertools import filterfalse

from jobloom.functions.text import WHITE_SPACE

# Everything between a tag's name and its closing bracket. Quoted values may contain brackets.
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_ATTRIBUTE = r"""[\s/]*+[^\s/<>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>]*+))?+"""
# Matches a comment, script or style. Listing both cases of the first letter speeds up the search.
_COMMENT_OR_SCRIPT = (
    r"!--(?s:.*?)(?:-->|\Z)"
    rf"|[sS](?i:(?P<name>cript|tyle)(?=[\s/>]){_TAG_REST}>?"
    r"(?P<body>(?-i:[^<]++|<(?!/(?i:s(?P=name))[\s/>]))*+))"
)
_HIDDEN = re.compile(rf"<(?:{_COMMENT_OR_SCRIPT})", re.ASCII)
_HIDDEN_OR_TAG = re.compile(
    rf"<(?:{_COMMENT_OR_SCRIPT}|(?P<tag>[A-Za-z]{_TAG_REST}))", re.ASCII
)
_BRACKET_IN_ATTRIBUTE = re.compile(r"""=\s*+(?:"[^"<>]*+|'[^'<>]*+)[<>]""", re.ASCII)

# Tag patterns for `mask_non_markup` output, where a tag ends at the first closing bracket.
_TAG = re.compile(r"<[A-Za-z/!?][^>]*>?")
_NAMED_TAG = re.compile(r"<([A-Za-z/!?][^\s/>]*)[^>]*>?")
_SELF_CLOSING_TAG = re.compile(rf"<[^\s/>]++(?:{_ATTRIBUTE})*+[\s/]*/>", re.ASCII)
_CLOSED_ENTITY = re.compile(r"&#?\w+;|&#\w+")
_OTHER_SPACE = re.compile("[" + re.sub("[ \n]", "", WHITE_SPACE) + "]")

# Plain-text replacement for each tag. All other tags are removed.
_TAG_SEPARATORS = {"br": "\n", "li": "\n- "} | dict.fromkeys(
    ("p", "/p", "ul", "/ul", "ol", "/ol"), "\n\n"
)


class Attribute:
    """Extracts a named attribute from opening tags."""

    def __init__(self, name: str):
        self._pattern = re.compile(
            rf"<[^\s/>]++(?:{_ATTRIBUTE})*?[\s/]*+{name}(?![^\s/>=])"
            r"""(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""",
            re.ASCII | re.IGNORECASE,
        )

    def of(self, tag: re.Match | None) -> str | None:
        """Return the decoded value. As in browsers, `&copy=1` in a URL is not an entity."""
        match = tag and self._pattern.match(tag.string, tag.start())
        if not match:
            return None
        value = match[match.lastindex] if match.lastindex else ""
        if value.count("&") == value.count("&amp;"):
            return value.replace("&amp;", "&")
        return _CLOSED_ENTITY.sub(lambda entity: _decode(entity[0]), value)


class Selector:
    """Finds `tag.class` elements in markup preprocessed by `mask_non_markup`."""

    def __init__(self, selector: str):
        tag, self._token = selector.split(".", 1)
        token = re.escape(self._token)
        quoted = "|".join(rf"{q}(?:[^{q}]*\s)??{token}(?:\s[^{q}]*)?{q}" for q in "\"'")
        # The fast path is only an optimization: the general pattern matches everything it does.
        fast_path = rf'{tag} class="(?:[^"]*\s)?{token}["\s]'
        general_pattern = (
            rf"(?i:{tag})(?=[\s/])(?:{_ATTRIBUTE})*?[\s/]*+(?i:class)\s*=\s*"
            rf"(?:{quoted}|{token}(?=[\s>]))"
        )
        self._opening = re.compile(
            rf"<(?:{fast_path}|{general_pattern})[^<>]*+>", re.ASCII
        )
        self._same_name = re.compile(rf"<(/)?(?i:{tag})(?:>|\s[^<>]*+>)", re.ASCII)

    def first(self, markup: str, start: int = 0) -> re.Match | None:
        """Return the opening tag of the first matching element at or after `start`."""
        while start >= 0 and (token_pos := markup.find(self._token, start)) >= 0:
            tag_pos = markup.rfind("<", start, token_pos)
            if tag_pos >= 0 and (tag := self._opening.match(markup, tag_pos)):
                return tag
            start = markup.find("<", token_pos)
        return None

    def contents(self, markup: str) -> Iterator[str]:
        """Yield the inner HTML of each matching element in document order."""
        tag = self.first(markup)
        while tag:
            yield self._inside(tag)
            tag = self.first(markup, tag.end())

    def text(self, markup: str) -> str | None:
        """Return the decoded, stripped text of the first matching element, or None if not found."""
        tag = self.first(markup)
        if not tag:
            return None
        inner_html = self._inside(tag)
        if "<" not in inner_html:
            return _decode(inner_html).strip(WHITE_SPACE)
        parts = _TAG.split(inner_html)
        if "&" in inner_html:
            parts = [_decode(part) if "&" in part else part for part in parts]
        return "".join(parts).strip(WHITE_SPACE)

    def _inside(self, tag: re.Match) -> str:
        markup, start, depth = tag.string, tag.end(), 1
        if _is_self_closing(tag):
            return ""
        for next_tag in filterfalse(
            _is_self_closing, self._same_name.finditer(markup, start)
        ):
            depth += -1 if next_tag.lastindex else 1
            if not depth:
                return markup[start : next_tag.start()]
        return markup[start:]


_TYPE_ATTRIBUTE = Attribute("type")


def mask_non_markup(html: str) -> str:
    """Mask tag-like text in comments, scripts, styles and attribute values."""
    masked = _HIDDEN.sub("<!>", html)
    return (
        _HIDDEN_OR_TAG.sub(_mask_match, html)
        if _BRACKET_IN_ATTRIBUTE.search(masked)
        else masked
    )


def extract_scripts(html: str, media_type: str) -> list[str]:
    """Return the bodies of scripts with the given media type, in document order."""
    return [
        match["body"]
        for match in _HIDDEN.finditer(html)
        if match["name"]
        and (_TYPE_ATTRIBUTE.of(match) or "").strip().lower() == media_type
    ]


def readable(markup: str, escaped: bool = False) -> str:
    """Convert HTML to plain text with blank lines between paragraphs and `- ` before list items."""
    if escaped:
        # Nearly all entities are angle brackets, and replacing them first is much faster.
        markup = _decode(markup.replace("&lt;", "<").replace("&gt;", ">"))
    parts = _NAMED_TAG.split(mask_non_markup(markup).replace("\n", " "))
    parts[::2] = [
        _decode(part).replace("\n", " ") if "&" in part else part for part in parts[::2]
    ]
    parts[1::2] = [_TAG_SEPARATORS.get(name.lower(), "") for name in parts[1::2]]
    text = re.sub("  +", " ", _OTHER_SPACE.sub(" ", "".join(parts)))
    return re.sub(
        "\n\n\n+", "\n\n", text.replace(" \n", "\n").replace("\n ", "\n")
    ).strip(" \n")


def _is_self_closing(tag: re.Match) -> bool:
    """Check whether a tag is self-closing. A slash ending an unquoted value does not count."""
    return tag[0][-2] == "/" and bool(_SELF_CLOSING_TAG.fullmatch(tag[0]))


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. They are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))


def _mask_match(found: re.Match) -> str:
    if tag := found["tag"]:
        return "<" + tag.replace("<", "&lt;").replace(">", "&gt;")
    return "<!>"
