"""Pure-Python reference for the row-level logic, using a full HTML tree.

Shares no logic with the library.
"""

import json
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from html import unescape
from html.parser import HTMLParser
from types import SimpleNamespace

from jobloom.schemas import RECORD_FIELDS, SALARY_FIELDS

NO_SALARY = (None, None, None)
PERIODS_PER_YEAR = {"hr": 2080, "day": 260, "wk": 52, "mo": 12, "yr": 1}
CENT = Decimal("0.01")


class Node:
    def __init__(self, tag=None, attributes=()):
        self.tag, self.children = tag, []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(self, selector):
        tag, class_name = selector.split(".")
        nodes = (node for node in self.descendants() if node.tag == tag)
        return [
            node
            for node in nodes
            if class_name in node.attributes.get("class", "").split()
        ]

    def raw_text(self):
        visible = (
            c
            for c in self.children
            if getattr(c, "tag", None) not in ("script", "style")
        )
        return "".join(c if isinstance(c, str) else c.raw_text() for c in visible)

    def text(self, selector):
        return next((node.raw_text().strip() for node in self.all(selector)), None)

    def attribute(self, selector, name):
        return next((node.attributes.get(name) for node in self.all(selector)), None)

    def laid_out(self):
        inner_text = "".join(
            re.sub(r"\s", " ", c) if isinstance(c, str) else c.laid_out()
            for c in self.children
        )
        if self.tag in ("p", "ul", "ol"):
            return f"\n\n{inner_text}\n\n"
        return {"br": "\n", "li": "\n- "}.get(self.tag, "") + inner_text

    def readable(self):
        lines = (" ".join(line.split()) for line in self.laid_out().split("\n"))
        return re.sub(r"\n{3,}", "\n\n", "\n".join(lines)).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node()]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.open[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


@cache
def cards_on(html):
    cards = []
    for pos, node in enumerate(parse_html(html or "").all("div.job-search-card")):
        required = {
            "job_title": node.text("h3.base-search-card__title"),
            "company_name": node.text("h4.base-search-card__subtitle"),
            "location": node.text("span.job-search-card__location"),
            "job_url": node.attribute("a.base-card__full-link", "href"),
        }
        fields = required | {
            "salary_text": node.text("span.job-search-card__salary-info"),
            "posted_date": node.attribute("time.job-search-card__listdate", "datetime"),
        }
        missing = [name for name, value in required.items() if value is None]
        cards.append(
            SimpleNamespace(**fields, pos=pos, missing=missing, values=fields.values())
        )
    return cards


def parse_valid_cards(html):
    return [card for card in cards_on(html) if not card.missing]


@cache
def detail_of(html):
    page = parse_html(html or "")
    items = [
        (
            item.text("h3.description__job-criteria-subheader") or "",
            item.text("span.description__job-criteria-text"),
        )
        for item in page.all("li.description__job-criteria-item")
    ]
    jsonld = _find_job_posting(page)
    escaped = _get_typed_value(jsonld, "description", str) or ""
    descriptions = (
        [("jsonld", parse_html(unescape(escaped)).readable())]
        if escaped.strip()
        else []
    )
    descriptions += [
        ("element", node.readable())
        for node in page.all("div.show-more-less-html__markup")
    ]
    return SimpleNamespace(
        description=page.text("div.show-more-less-html__markup"),
        estimate=page.text("span.job-details-salary-estimate__total-salary"),
        pay_text=page.text("div.compensation__salary"),
        pay=parse_exact_pay(page.text("div.compensation__salary") or ""),
        items=len(items),
        criterion={
            label.lower(): value for label, value in items[::-1] if value is not None
        }.get,
        has_block=jsonld is not None,
        block=_extract_jsonld_fields(jsonld),
        readable=descriptions[0] if descriptions else None,
    )


def salary(text):
    matches = [re.search("[0-9,]+", part) for part in (text or "").split("-")[:2]]
    amounts = [
        int(match[0].replace(",", ""))
        for match in matches
        if match and match[0].strip(",")
    ]
    if len(amounts) < 2 or max(amounts) >= 2**63:
        return None
    return (*amounts, {"€": "EUR", "£": "GBP", "₹": "INR"}.get(text.strip()[0], "USD"))


def parse_exact_pay(text):
    pattern = r"(CA\$|R\$|[$€£₹]|[A-Z]{3})\s*([0-9,]+)(\.[0-9]{2})?/(hr|day|wk|mo|yr)"
    bounds = [re.fullmatch(pattern, part) for part in re.split(r"\s*[-–]\s*", text)]
    if len(bounds) > 2 or not all(
        b and 1 <= len(b[2].replace(",", "")) <= 12 for b in bounds
    ):
        return None
    symbol, period = bounds[0].group(1, 4)
    if bounds[-1].group(1, 4) != (symbol, period):
        return None
    low, high = (
        Decimal(b[2].replace(",", "") + (b[3] or ".00"))
        for b in (bounds[0], bounds[-1])
    )
    codes = {"$": "USD", "CA$": "CAD", "R$": "BRL", "€": "EUR", "£": "GBP", "₹": "INR"}
    annual_factor = PERIODS_PER_YEAR[period]
    return (
        codes.get(symbol, symbol),
        period,
        low,
        high,
        low * annual_factor,
        high * annual_factor,
    )


def parse_record(line):
    """Parse a JSON line into a record, or return None if it is malformed or has invalid types."""
    try:
        parsed = json.loads(line)
        pay = parsed.get("salary")
        salary_values = [
            None if pay is None else pay.get(name) for name in SALARY_FIELDS
        ]
    except (ValueError, AttributeError):
        return None
    texts = {name: parsed.get(name) for name in RECORD_FIELDS if name != "salary"}
    type_checks = [
        *zip(salary_values, (int, int, str)),
        *((text, str) for text in texts.values()),
    ]
    if any(
        value is not None and type(value) is not expected
        for value, expected in type_checks
    ):
        return None
    return SimpleNamespace(**texts, salary=dict(zip(SALARY_FIELDS, salary_values)))


def posting_key(url):
    return re.split("[?#]", url)[0]


def word_key(text):
    return " ".join(word.lower() for word in re.findall(r"[^\W_]+", text or "")) or None


def blank_to_none(text):
    return text if text and text.strip() else None


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def _find_job_posting(page):
    for node in page.descendants():
        if (
            node.tag == "script"
            and node.attributes.get("type") == "application/ld+json"
        ):
            try:
                parsed = json.loads(node.raw_text(), parse_float=Decimal)
            except ValueError:
                continue
            for value in parsed if isinstance(parsed, list) else [parsed]:
                if isinstance(value, dict) and value.get("@type") == "JobPosting":
                    return value
    return None


def _get_typed_value(value, path, *types):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) in types else None


def _extract_jsonld_fields(jsonld):
    def get_string(path):
        return _get_typed_value(jsonld, path, str)

    def get_timestamp(path):
        try:
            parsed = datetime.fromisoformat(get_string(path) or "")
        except ValueError:
            return None
        return parsed if parsed.tzinfo else None

    def get_number(path, convert):
        value = _get_typed_value(jsonld, path, int, Decimal)
        return None if value is None else convert(value)

    def round_to_cents(value):
        return (
            Decimal(value).quantize(CENT, ROUND_HALF_UP)
            if abs(value) < 10**16
            else None
        )

    months = _get_typed_value(jsonld, "experienceRequirements.monthsOfExperience", int)
    return SimpleNamespace(
        title=get_string("title"),
        company_name=get_string("hiringOrganization.name"),
        industry=get_string("industry"),
        employment_type=get_string("employmentType"),
        date_posted=get_timestamp("datePosted"),
        valid_through=get_timestamp("validThrough"),
        country_code=get_string("jobLocation.address.addressCountry"),
        region=get_string("jobLocation.address.addressRegion"),
        locality=get_string("jobLocation.address.addressLocality"),
        latitude=get_number("jobLocation.latitude", float),
        longitude=get_number("jobLocation.longitude", float),
        education=get_string("educationRequirements.credentialCategory"),
        months=months if abs(months or 0) < 2**31 else None,
        currency=get_string("baseSalary.currency"),
        pay_min=get_number("baseSalary.value.minValue", round_to_cents),
        pay_max=get_number("baseSalary.value.maxValue", round_to_cents),
        pay_unit=get_string("baseSalary.value.unitText"),
    )
