"""Pure-Python reference implementations giving expected rows for queries with no SQL equivalent."""

import math
import unicodedata
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import combinations, groupby, product

import numpy as np

from jobloom.analytics import titles
from jobloom.sql import equivalent_sql
from tests.support.plain import (
    NO_SALARY,
    cards_on,
    components,
    detail_of,
    blank_to_none,
    group_by_key,
    posting_key,
    parse_record,
    salary,
    parse_valid_cards,
    parse_iso_date,
    word_key,
)

_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


@cache
def captures(tables, name="search_pages"):
    unique = {page.capture_id: page for page in tables[name]}
    return sorted(unique.values(), key=lambda page: (page.captured_at, page.capture_id))


def search_of(row):
    return row.device_id, row.unit_id


def sightings(tables):
    return [
        (page, card)
        for page in captures(tables)
        for card in parse_valid_cards(page.html)
    ]


def latest_sightings(tables):
    pages = captures(tables)
    return {
        c.job_url: (page, c)
        for page in pages
        for c in reversed(parse_valid_cards(page.html))
    }


def latest_detail_pages(tables, key=str):
    fetched = [
        page for page in captures(tables, "detail_pages") if page.html is not None
    ]
    return {key(page.job_url): page for page in fetched}


def latest_parsed_details(tables, key=str):
    return {
        url: detail_of(page.html)
        for url, page in latest_detail_pages(tables, key).items()
    }


@cache
def known_units(tables):
    """Map each known unit ID to the index of its job's first occurrence in the taxonomy."""
    categories = sorted(tables["taxonomy"], key=lambda category: category.category_pos)
    jobs = [
        (c.name, j["name"]) for c in categories for j in c.jobs or () if j and j["name"]
    ]
    units = {
        "|".join((c.country, *j)): jobs.index(j)
        for c in tables["countries"]
        for j in jobs
    }
    return {unit: position for unit, position in units.items() if unit.count("|") == 2}


def saved_offsets(tables):
    return {search_of(cursor): cursor.next_start for cursor in tables["saved_cursors"]}


def pagination_by_search(tables, offsets):
    """Return the consumed pages and final offset for each search with a cursor or a page."""
    latest = {(*search_of(page), page.start_index): page for page in captures(tables)}
    pagination = {}
    for search in {key[:2] for key in latest} | set(offsets):
        pages, offset = [], offsets.get(search, 0)
        while (page := latest.get((*search, offset))) and parse_valid_cards(page.html):
            pages.append(page)
            offset += len(parse_valid_cards(page.html))
        pagination[search] = pages, offset
    return pagination


def pagination_by_known_search(tables, offsets):
    return {
        s: state
        for s, state in pagination_by_search(tables, offsets).items()
        if s[1] in known_units(tables)
    }


def shard_id_for_device(device):
    return "".join(c if word_key(c) or c == "-" else "_" for c in device)


def flatten_posting(posting):
    p = posting
    pay = posting.salary.values() if posting.salary else NO_SALARY
    base_fields = (
        p.country,
        p.category,
        p.keyword,
        p.job_title,
        p.company_name,
        p.location,
    )
    return *base_fields, *pay, p.job_url, p.posted_date, p.description


def enriched_record(unit, card, details):
    page = details.get(card.job_url) or detail_of(None)
    pay = salary(page.estimate) or salary(card.salary_text) or NO_SALARY
    base_fields = *unit.split("|"), card.job_title, card.company_name, card.location
    return *base_fields, *pay, card.job_url, card.posted_date, page.description or None


def records_by_search(tables, offsets):
    details = latest_parsed_details(tables)
    records = {}
    for search, (pages, _) in pagination_by_known_search(tables, offsets).items():
        by_url = group_by_key(
            (c for p in pages for c in parse_valid_cards(p.html)), lambda c: c.job_url
        )
        records[search] = [
            enriched_record(search[1], cards[0], details) for cards in by_url.values()
        ]
    return records


def skills_by_url(tables):
    skills = {
        row.term: word_key(row.term)
        for row in tables["term_lexicon"]
        if row.kind == "skill"
    }
    texts = {
        p.job_url: f" {word_key(p.description) or ''} " for p in tables["job_postings"]
    }
    return {
        url: sorted(
            skill for skill, key in skills.items() if key and f" {key} " in text
        )
        for url, text in texts.items()
    }


def valid_records(tables):
    """Return (source, record) pairs for canonical postings and valid shard lines."""
    records = [("canonical", posting) for posting in tables["job_postings"]]
    parsed = (
        (line.file_name, parse_record(line.line_text)) for line in tables["shard_lines"]
    )
    return records + [(source, record) for source, record in parsed if record]


def listing_extract(tables):
    return [
        (p.capture_id, c.pos, *c.values)
        for p in captures(tables)
        for c in cards_on(p.html)
    ]


def listing_validate(tables):
    for page in captures(tables):
        is_known = page.unit_id in known_units(tables)
        tags = page.unit_id.split("|") if is_known else [None] * 3
        for card in cards_on(page.html):
            verdict = (
                "invalid" if card.missing else "ok" if is_known else "unknown_unit"
            )
            yield page.capture_id, card.pos, card.job_url, ",".join(
                card.missing
            ), verdict, *tags


def listing_tag(tables):
    for page, card in sightings(tables):
        if page.unit_id in known_units(tables):
            yield page.capture_id, card.pos, *enriched_record(page.unit_id, card, {})


def unit_dedup(tables):
    for group in group_by_key(
        sightings(tables), lambda s: (search_of(s[0]), s[1].job_url)
    ).values():
        page, card = min(group, key=lambda s: s[0].start_index)
        yield *search_of(
            page
        ), page.start_index, page.capture_id, card.pos, *card.values


def salary_normalize(tables):
    for page in captures(tables):
        for card in cards_on(page.html):
            if (text := card.salary_text) is not None:
                yield page.capture_id, card.pos, text, *(salary(text) or NO_SALARY)


def seen_exclude(tables):
    written_keys = set()
    for source, record in valid_records(tables):
        if None not in (tags := flatten_posting(record)[:3]):
            written_keys.add((source, "|".join(tags), record.job_url))
    listings = group_by_key(
        sightings(tables), lambda s: (*search_of(s[0]), s[1].job_url)
    )
    for (device, unit, url), group in listings.items():
        if (f"jobs.{shard_id_for_device(device)}.jsonl", unit, url) not in written_keys:
            yield device, unit, url, len(group), group[0][0].captured_at


def page_advance(tables):
    for p in captures(tables):
        valid_count = len(parse_valid_cards(p.html))
        outcome = "failed" if p.html is None else "ok" if valid_count else "empty"
        counts = len(cards_on(p.html)), valid_count
        yield p.capture_id, *search_of(
            p
        ), p.start_index, *counts, p.start_index + valid_count, outcome


def page_prefix(tables):
    for search, (pages, end) in pagination_by_search(
        tables, saved_offsets(tables)
    ).items():
        next_offsets = [page.start_index for page in pages[1:]] + [end]
        for page_number, (page, next_start) in enumerate(zip(pages, next_offsets), 1):
            yield *search, page.start_index, page_number, page.capture_id, next_start


def cursor_resume(tables):
    by_search = group_by_key(captures(tables), search_of)
    for search, (_, offset) in pagination_by_known_search(
        tables, saved_offsets(tables)
    ).items():
        attempts = [page for page in by_search[search] if page.start_index == offset]
        reason = (
            "missing"
            if not attempts
            else "failed" if attempts[-1].html is None else "empty"
        )
        later_offsets = {
            page.start_index for page in by_search[search] if page.start_index > offset
        }
        country, _, keyword = search[1].split("|")
        yield *search, keyword, country, offset, reason, len(attempts), len(
            later_offsets
        )


def run_counts(tables):
    all_consumed = [
        p
        for pages, _ in pagination_by_known_search(
            tables, saved_offsets(tables)
        ).values()
        for p in pages
    ]
    for device in {None, *(page.device_id for page in captures(tables))}:
        pages = [page for page in captures(tables) if device in (None, page.device_id)]
        known_searches = [
            search_of(page) for page in pages if page.unit_id in known_units(tables)
        ]
        consumed = [page for page in all_consumed if device in (None, page.device_id)]
        valid_keys = [
            (search_of(p), c.job_url)
            for p in consumed
            for c in parse_valid_cards(p.html)
        ]
        invalid_count = sum(len(cards_on(page.html)) for page in consumed) - len(
            valid_keys
        )
        capture_counts = (
            len(pages),
            len(pages) - len(known_searches),
            len(set(known_searches)),
        )
        saved_counts = len(set(valid_keys)), len({url for _, url in valid_keys})
        yield device, *capture_counts, len(consumed), len(
            valid_keys
        ), invalid_count, *saved_counts


def checkpoint_handback(tables):
    saved = saved_offsets(tables)
    offsets = dict(saved)
    for event in sorted(tables["cursor_events"], key=lambda event: event.seq):
        if event.kind == "reset":
            to_reset = (
                s
                for s in offsets
                if s[0] == event.device_id and event.unit_id in (None, s[1])
            )
            for search in list(to_reset):
                del offsets[search]
        elif event.kind == "set" and None not in (event.unit_id, event.next_start):
            offsets[search_of(event)] = event.next_start
    offsets |= {
        s: end
        for s, (pages, end) in pagination_by_known_search(tables, offsets).items()
        if pages
    }
    for (device, unit), offset in offsets.items():
        is_invalid = (
            any(unicodedata.category(c) == "Cc" for c in device)
            or len(device.encode()) > 200
        )
        is_safe = not is_invalid and {"", ".", ".."}.isdisjoint(device.split("/"))
        path = f"checkpoints/{device}.json" if is_safe else None
        yield device, unit, path, saved.get((device, unit)), offset


def posting_search(tables):
    def tokenize(*texts):
        return [word for text in texts for word in (word_key(text) or "").split()]

    docs = [
        (p, Counter(tokenize(p.job_title, p.description)))
        for p in tables["job_postings"]
    ]
    doc_freq = Counter(word for _, tf in docs for word in tf)
    avg_doc_length = sum(tf.total() for _, tf in docs) / len(docs)
    names = sorted((row.country for row in tables["countries"]), reverse=True)
    country_lookup = {name.lower(): name for name in names}
    by_country = group_by_key(
        docs, lambda doc: country_lookup.get((doc[0].country or "").strip().lower())
    )
    jobs = ((c.name, job) for c in tables["taxonomy"] for job in c.jobs or () if job)
    entries = group_by_key(jobs, lambda entry: (entry[0], entry[1]["name"]))

    def compute_bm25(tf, terms):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idfs = (math.log((len(docs) + 1) / (doc_freq[term] + 0.5)) for term in terms)
        return sum(
            idf * 2.2 * tf[term] / (tf[term] + length_norm)
            for idf, term in zip(idfs, terms)
        )

    for unit in known_units(tables):
        country, category, keyword = tags = tuple(unit.split("|"))
        aliases = (
            a
            for _, j in entries[category, keyword]
            for a in j["alternative_names"] or ()
        )
        terms = set(tokenize(keyword, *aliases))
        candidates = ((p, tf, terms & tf.keys()) for p, tf in by_country[country])
        matches = [
            (compute_bm25(tf, overlap), p) for p, tf, overlap in candidates if overlap
        ]
        matches.sort(key=lambda match: (-round(match[0], 6), match[1].job_url))
        for rank, (score, p) in enumerate(matches[:25], 1):
            yield unit, p.job_url, rank, score, len(matches), flatten_posting(p)[
                :3
            ] == tags


def ingest_run(tables):
    for search, records in records_by_search(tables, saved_offsets(tables)).items():
        yield from (
            (shard_id_for_device(search[0]), *search, *record) for record in records
        )


def ingest_resume(tables):
    saved = saved_offsets(tables)
    end_offsets = saved | {
        search: end
        for search, (_, end) in pagination_by_known_search(tables, saved).items()
    }
    written = records_by_search(tables, saved)
    for search, end in end_offsets.items():
        records = written.get(search, [])
        yield *search, saved.get(search, 0), end, len(records), sum(
            bool(r[-1]) for r in records
        )


def ingest_slice_reset(tables):
    written = records_by_search(tables, {})
    for search, (pages, end) in pagination_by_known_search(tables, {}).items():
        country, category, _ = search[1].lower().split("|")
        is_selected_category = category in (
            "application building",
            "analytics & modelling",
        )
        if pages and is_selected_category and country in ("united states", "germany"):
            salary_count = sum(record[6] is not None for record in written[search])
            yield *search, len(pages), end, len(written[search]), salary_count


def capture_to_canonical(tables):
    def merge_priority(row):
        return f"jobs.{row[0]}.jsonl", row[1], known_units(tables)[row[2]], row[3]

    def sort_key(row):
        return [(value is not None, value) for value in (*row[1:5], row[10])]

    merged = {p.job_url: (None, *flatten_posting(p)) for p in tables["job_postings"]}
    for row in sorted(ingest_run(tables), key=merge_priority):
        merged.setdefault(row[12], (row[0], *row[3:]))
    return [
        (rank, *row)
        for rank, row in enumerate(sorted(merged.values(), key=sort_key), 1)
    ]


def detail_extract(tables):
    latest = latest_detail_pages(tables)
    for url in {page.job_url for page in tables["detail_pages"]}:
        page = latest.get(url)
        detail = detail_of(page and page.html)
        pay = salary(detail.estimate) or NO_SALARY
        yield url, page and page.capture_id, detail.description, detail.estimate, *pay


def jsonld_extract(tables):
    pages = latest_parsed_details(tables).items()
    return [(url, *vars(page.block).values()) for url, page in pages if page.has_block]


def compensation_extract(tables):
    for url, page in latest_parsed_details(tables).items():
        if page.pay_text is not None:
            yield url, page.pay_text, *(page.pay or [None] * 6)


def criteria_extract(tables):
    labels = ("seniority level", "employment type", "job function", "industries")
    return [
        (url, p.items, *map(p.criterion, labels))
        for url, p in latest_parsed_details(tables).items()
    ]


def description_text(tables):
    return [
        (url, *page.readable)
        for url, page in latest_parsed_details(tables).items()
        if page.readable
    ]


def posting_profile(tables):
    cards = {url: vars(card) for url, (_, card) in latest_sightings(tables).items()}
    for url, page in latest_parsed_details(tables).items():
        block, card = page.block, cards.get(url, {})
        periods_per_year = {
            "HOUR": 2080,
            "DAY": 260,
            "WEEK": 52,
            "MONTH": 12,
            "YEAR": 1,
        }.get(block.pay_unit)
        pay = ("compensation", page.pay[0], *page.pay[4:]) if page.pay else [None] * 4
        if None not in (block.currency, block.pay_min, block.pay_max, periods_per_year):
            pay = (
                "jsonld",
                block.currency,
                block.pay_min * periods_per_year,
                block.pay_max * periods_per_year,
            )
        posted_date = block.date_posted and block.date_posted.astimezone(UTC).date()
        yield (
            url,
            blank_to_none(block.title) or blank_to_none(card.get("job_title")),
            blank_to_none(block.company_name)
            or blank_to_none(card.get("company_name")),
            blank_to_none(block.industry)
            or blank_to_none(page.criterion("industries")),
            blank_to_none(page.criterion("seniority level")),
            blank_to_none(page.criterion("employment type")),
            posted_date or parse_iso_date(card.get("posted_date")),
            *pay,
        )


def posting_change_history(tables):
    def get_state(page):
        return detail_of(page.html).description, detail_of(page.html).pay_text

    with_description = [
        page
        for page in captures(tables, "detail_pages")
        if get_state(page)[0] is not None
    ]
    for url, pages in group_by_key(with_description, lambda page: page.job_url).items():
        versions = [list(group) for _, group in groupby(pages, get_state)]
        start_times = [group[0].captured_at for group in versions] + [None]
        for n, group in enumerate(versions):
            current = get_state(group[0])
            previous = get_state(versions[max(n - 1, 0)][0])
            changes = current[0] != previous[0], current[1] != previous[1]
            yield url, n + 1, start_times[n], start_times[n + 1], len(group), current[
                1
            ], *changes


def detail_enrich(tables):
    details = latest_parsed_details(tables)
    for posting in tables["job_postings"]:
        page = details.get(posting.job_url) or detail_of(None)
        stored_pay = flatten_posting(posting)[6:9]
        text = page.description or posting.description
        pay = salary(page.estimate) or stored_pay
        yield posting.job_url, text, *pay, text != posting.description, pay != stored_pay


def tag_backfill(tables):
    known_sightings = [
        s for s in sightings(tables) if s[0].unit_id in known_units(tables)
    ]
    by_key = group_by_key(known_sightings, lambda s: posting_key(s[1].job_url))
    for posting in tables["job_postings"]:
        if flatten_posting(posting)[:3] == (None, None, None):
            pages = [page for page, _ in by_key[posting_key(posting.job_url)]]
            backfill = (
                (*pages[0].unit_id.split("|"), pages[0].capture_id)
                if pages
                else [None] * 4
            )
            yield posting.job_url, *backfill, len({page.unit_id for page in pages})


def page_depth_yield(tables):
    stored_keys = {posting_key(posting.job_url) for posting in tables["job_postings"]}
    by_key = group_by_key(sightings(tables), lambda s: posting_key(s[1].job_url))
    new_counts = Counter(
        group[0][0].start_index // 25
        for key, group in by_key.items()
        if key not in stored_keys
    )
    fetched = [page for page in captures(tables) if page.html is not None]
    for depth, pages in group_by_key(
        fetched, lambda page: page.start_index // 25
    ).items():
        card_count = sum(len(parse_valid_cards(page.html)) for page in pages)
        yield 25 * depth, len(pages), card_count, new_counts[depth], new_counts[
            depth
        ] / len(pages)


def detail_backlog(tables):
    attempts = group_by_key(
        captures(tables, "detail_pages"), lambda page: posting_key(page.job_url)
    )
    for key, group in group_by_key(
        sightings(tables), lambda s: posting_key(s[1].job_url)
    ).items():
        pages = [page.html for page in attempts[key]]
        if not any(detail_of(html).description for html in pages):
            reason = "no_description" if set(pages) - {None} else "fetch_failed"
            summary = (
                min(card.job_url for _, card in group),
                len(group),
                group[-1][0].captured_at,
            )
            yield key, *summary, len(pages), reason if pages else "never_fetched"


def markup_coverage_daily(tables):
    checks = {
        "description": lambda page: page.description is not None,
        "estimate": lambda page: page.estimate is not None,
        "compensation": lambda page: page.pay_text is not None,
        "criteria": lambda page: page.items > 0,
        "jobposting": lambda page: page.has_block,
    }
    fetched = [
        page for page in captures(tables, "detail_pages") if page.html is not None
    ]
    by_day = dict(group_by_key(fetched, lambda page: page.captured_at.date()))
    for day, (name, check) in product(by_day, checks.items()):
        current_flags = [check(detail_of(page.html)) for page in by_day[day]]
        prior_week = (
            page for lag in range(1, 8) for page in by_day.get(day - timedelta(lag), ())
        )
        prior_flags = [check(detail_of(page.html)) for page in prior_week]
        yield day, name, len(current_flags), sum(current_flags), _mean(
            current_flags
        ), _mean(prior_flags)


def salary_rule_audit(tables):
    details = latest_parsed_details(tables)
    counts = Counter()
    for url, (_, card) in latest_sightings(tables).items():
        if url in details and details[url].pay:
            currency, period, low, high, *_ = details[url].pay
            parsed = salary(card.salary_text) or NO_SALARY
            verdicts = {
                "no_card_salary": card.salary_text is None,
                "unparsed": parsed == NO_SALARY,
                "wrong_currency": parsed[2] != currency,
                "wrong_amount": parsed[:2] != (int(low), int(high)),
                "not_annual": period != "yr",
            }
            counts[currency, next(filter(verdicts.get, verdicts), "agrees")] += 1
    currency_totals = Counter(currency for currency, _ in counts.elements())
    return [
        (*key, count, count / currency_totals[key[0]]) for key, count in counts.items()
    ]


def posting_lifetimes(tables):
    for key, group in group_by_key(
        sightings(tables), lambda s: posting_key(s[1].job_url)
    ).items():
        timestamps = [page.captured_at for page, _ in group]
        posted_date = min(
            filter(None, (parse_iso_date(card.posted_date) for _, card in group)),
            default=None,
        )
        yield (
            key,
            len(group),
            len({card.job_url for _, card in group}),
            len({page.unit_id for page, _ in group}),
            timestamps[0],
            timestamps[-1],
            len({ts.date() for ts in timestamps}),
            min(page.start_index + card.pos + 1 for page, card in group),
            posted_date,
            posted_date and (timestamps[0].date() - posted_date).days,
        )


def facet_filter(tables):
    details = latest_parsed_details(tables)
    for url, (page, card) in latest_sightings(tables).items():
        criterion = (details.get(url) or detail_of(None)).criterion
        posted_date = parse_iso_date(card.posted_date)
        levels = {"entry level": 2, "associate": 3, "mid-senior level": 4}
        codes = (
            levels.get(criterion("seniority level", "").lower()),
            {"full-time": "F", "contract": "C"}.get(
                criterion("employment type", "").lower()
            ),
            {"(Remote)": 2, "(Hybrid)": 3}.get(card.location[-8:]),
        )
        if (
            posted_date
            and 0 <= (page.captured_at.date() - posted_date).days <= 7
            and all(codes)
        ):
            yield url, card.job_title, card.company_name, posted_date, *codes


def facet_counts(tables):
    counts = Counter()
    for page in latest_parsed_details(tables, posting_key).values():
        labels = ("seniority level", "employment type", "industries")
        counts.update(
            product(*((page.criterion(label) or "Unknown", None) for label in labels))
        )
    return [(*facets, count) for facets, count in counts.items()]


def pay_by_seniority(tables):
    with_pay = [
        page for page in latest_parsed_details(tables, posting_key).values() if page.pay
    ]
    groups = group_by_key(
        with_pay,
        lambda page: (page.pay[0], page.criterion("seniority level") or "Unknown"),
    )
    midpoints = {
        key: [float(sum(page.pay[4:]) / 2) for page in pages]
        for key, pages in groups.items()
    }
    for (currency, level), values in midpoints.items():
        p25, median, p75 = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        entry_median = float(np.median(midpoints.get((currency, "Entry level"), 0)))
        yield currency, level, len(values), p25, median, p75, (
            median / entry_median if entry_median else None
        )


def requirements_by_tier(tables):
    tiers = {c.iso_code: c.tier for c in tables["countries"] if c.tier is not None}
    blocks = [
        page.block for page in latest_parsed_details(tables, posting_key).values()
    ]
    by_tier = group_by_key(blocks, lambda block: tiers.get(block.country_code))
    for tier in set(by_tier) - {None}:
        by_level = group_by_key(
            by_tier[tier], lambda block: blank_to_none(block.education) or "unstated"
        )
        for level, rows in by_level.items():
            months = [b.months for b in rows if b.months is not None and b.months >= 0]
            experience_stats = (
                len(months),
                _mean(months),
                _mean([m <= 12 for m in months]),
            )
            yield tier, level, len(rows), len(rows) / len(
                by_tier[tier]
            ), *experience_stats


def hiring_hotspots(tables):
    cells = Counter()
    for page in latest_parsed_details(tables, posting_key).values():
        lat, lon = page.block.latitude, page.block.longitude
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            cells[math.floor(lat), -180 if lon == 180 else math.floor(lon)] += 1
    for (lat, lon), count in cells.items():
        neighbourhood_counts = [
            n
            for (a, b), n in cells.items()
            if abs(a - lat) < 2 and abs(b - lon) in (0, 1, 359)
        ]
        yield lat, lon, count, sum(neighbourhood_counts), count == max(
            neighbourhood_counts
        )


def repost_clusters(tables):
    postings = tables["job_postings"]
    date_by_url = {p.job_url: parse_iso_date(p.posted_date) for p in postings}

    def find_matching_pairs(key):
        groups = group_by_key(postings, key)
        non_null_groups = (
            group for values, group in groups.items() if None not in values
        )
        return [
            (a.job_url, b.job_url)
            for group in non_null_groups
            for a, b in combinations(group, 2)
        ]

    edges = find_matching_pairs(lambda p: (posting_key(p.job_url),))
    edges += find_matching_pairs(
        lambda p: (word_key(p.company_name), blank_to_none(p.description))
    )
    for a, b in find_matching_pairs(
        lambda p: tuple(map(word_key, (p.company_name, p.job_title, p.location)))
    ):
        if (
            date_by_url[a]
            and date_by_url[b]
            and abs(date_by_url[a] - date_by_url[b]).days <= 30
        ):
            edges.append((a, b))
    for url, cluster in components(date_by_url, edges).items():
        first_posted = min(filter(None, map(date_by_url.get, cluster)), default=None)
        yield url, min(cluster), len(cluster), first_posted


def employer_resolution(tables):
    def normalize_name(name):
        *prefix, suffix = word_key(name).split(" ")
        has_legal_suffix = prefix and suffix in (
            "inc",
            "llc",
            "ltd",
            "gmbh",
            "oy",
            "corp",
        )
        return " ".join(prefix if has_legal_suffix else [*prefix, suffix])

    def is_within_one_edit(a, b):
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        return any(
            a[prefix_len + i :] == b[prefix_len + j :]
            for i, j in ((1, 1), (0, 1), (1, 0))
        )

    counts = Counter(
        p.company_name for p in tables["job_postings"] if word_key(p.company_name)
    )
    names = group_by_key(counts, normalize_name)
    candidate_pairs = combinations([key for key in names if len(key) >= 10], 2)
    for key, cluster in components(
        names, (p for p in candidate_pairs if is_within_one_edit(*p))
    ).items():
        variants = sorted(name for member in cluster for name in names[member])
        employer = max(variants, key=counts.get), sum(map(counts.get, variants))
        yield from ((name, key, counts[name], *employer) for name in names[key])


def keyword_cover(tables):
    pairs = {(record.keyword, record.job_url) for _, record in valid_records(tables)}
    by_keyword = group_by_key(
        (pair for pair in pairs if None not in pair), lambda pair: pair[0]
    )
    coverage = {
        keyword: {posting_key(url) for _, url in rows}
        for keyword, rows in by_keyword.items()
    }
    total, covered, step = len(set().union(*coverage.values())), set(), 0
    while 5 * len(covered) < 4 * total:
        best = max(
            sorted(coverage), key=lambda keyword: len(coverage[keyword] - covered)
        )
        step, gain, covered = (
            step + 1,
            len(coverage[best] - covered),
            covered | coverage[best],
        )
        yield step, best, gain, len(covered), len(covered) / total


def frequent_skill_sets(tables):
    skills = skills_by_url(tables)
    eligible = [
        p
        for p in tables["job_postings"]
        if p.category is not None and skills[p.job_url]
    ]
    for category, postings in group_by_key(
        eligible, lambda posting: posting.category
    ).items():
        counts = Counter()
        for basket in (skills[posting.job_url] for posting in postings):
            counts.update(
                s for n in range(2, len(basket) + 1) for s in combinations(basket, n)
            )
        for itemset, count in counts.items():
            if count >= 3 and 50 * count >= len(postings):
                yield category, " + ".join(itemset), len(itemset), count, count / len(
                    postings
                )


def shard_repair(tables):
    seen_keys, kept_counts = set(), Counter()
    for line in sorted(tables["shard_lines"], key=lambda line: line.line_no):
        name = line.file_name
        record = parse_record(line.line_text)
        if not record:
            verdict = "quarantined" if blank_to_none(line.line_text) else "blank"
            yield name, line.line_no, verdict, None, None
        elif (key := (name, record.job_url, *flatten_posting(record)[:3])) in seen_keys:
            yield name, line.line_no, "replayed", record.job_url, None
        else:
            seen_keys |= {key} if record.job_url is not None else set()
            kept_counts[name] += 1
            yield name, line.line_no, "kept", record.job_url, kept_counts[name]


def open_vacancies(tables):
    blocks = [
        page.block
        for page in latest_parsed_details(tables, posting_key).values()
        if page.block
    ]
    valid_blocks = [
        b
        for b in blocks
        if b.date_posted and (b.valid_through or _MAX_TIMESTAMP) >= b.date_posted
    ]
    for country, postings in group_by_key(
        valid_blocks, lambda block: block.country_code
    ).items():
        intervals = [
            (block.date_posted, block.valid_through or _MAX_TIMESTAMP)
            for block in postings
        ]
        date_ranges = [
            [ts.astimezone(UTC).date() for ts in interval] for interval in intervals
        ]
        for day in {day for bounds in date_ranges for day in bounds} - {
            _MAX_TIMESTAMP.date()
        }:
            opened, closed = (
                sum(bounds[i] == day for bounds in date_ranges) for i in (0, 1)
            )
            ages = [
                (day - start).days for start, end in date_ranges if start <= day < end
            ]
            yield country, day, opened, closed, len(ages), (
                sum(ages) / len(ages) if ages else None
            )


def hype_rule_audit(tables):
    title_counts = Counter(
        word_key(posting.job_title) for posting in tables["job_postings"]
    )
    jobs = [
        j
        for c in tables["taxonomy"]
        if c.name != "Hype Titles"
        for j in c.jobs or ()
        if j
    ]
    roles = [
        n
        for j in jobs
        if j["name"]
        for n in (j["name"], *(j["alternative_names"] or ()))
    ]
    terms = {(row.kind, word_key(row.term)) for row in tables["term_lexicon"]}
    terms |= {("role", word_key(name)) for name in roles}
    rule_names = "buzzy vague rare heroic catch_all".split() + [
        f"at_least_{n}" for n in range(1, 6)
    ]
    confusion_counts = Counter()
    for key, votes in group_by_key(
        tables["title_labels"], lambda row: word_key(row.job_title)
    ).items():
        vote_margin = sum({True: 1, False: -1, None: 0}[vote.is_hype] for vote in votes)
        if key and vote_margin:
            matches = Counter(
                kind for kind, term in terms if term and f" {term} " in f" {key} "
            )
            is_rare = title_counts[key] < 5
            rules = [
                matches["buzzword"] > 2,
                not matches["role"],
                is_rare,
                matches["hero"],
                matches["catch_all"],
            ]
            rules_met = 0 if matches["joke"] and is_rare else sum(map(bool, rules))
            flags = [*map(bool, rules), *(rules_met >= n for n in range(1, 6))]
            confusion_counts.update(
                (name, flag, vote_margin > 0) for name, flag in zip(rule_names, flags)
            )
    for name in rule_names:
        tp, fp, fn, tn = (confusion_counts[name, *c] for c in product((1, 0), repeat=2))
        precision_recall = [
            tp / (tp + errors) if tp + errors else None for errors in (fp, fn)
        ]
        yield name, tp, fp, fn, tn, *precision_recall


def market_study(tables):
    cluster_by_url = {
        url: cluster_id for url, cluster_id, *_ in repost_clusters(tables)
    }
    employer_by_name = {row[0]: row[3] for row in employer_resolution(tables)}
    matches = tables.duckdb.execute(equivalent_sql(titles.title_role_match)).fetchall()
    role_by_url = {
        url: (category, name) for url, category, name, *_ in matches if name is not None
    }
    tiers = {row.country: row.tier for row in tables["countries"]}
    country_lookup = {name.lower(): name for name in sorted(tiers, reverse=True)}

    def extract_attributes(p):
        low, high, currency = flatten_posting(p)[6:9]
        is_yearly = None not in (low, high, currency) and high >= low >= 10_000
        pay = (currency, (low + high) / 2) if is_yearly else None
        country = country_lookup.get((blank_to_none(p.country) or "?").strip().lower())
        return (
            country,
            role_by_url.get(p.job_url),
            employer_by_name.get(p.company_name),
            pay,
        )

    def posted_date_key(posting):
        return (
            parse_iso_date(posting.posted_date) or _MAX_TIMESTAMP.date(),
            posting.job_url,
        )

    vacancies = []
    sorted_postings = sorted(tables["job_postings"], key=posted_date_key)
    for postings in group_by_key(
        sorted_postings, lambda p: cluster_by_url[p.job_url]
    ).values():
        non_null = [
            [v for v in values if v is not None]
            for values in zip(*map(extract_attributes, postings))
        ]
        vacancies.append(
            (*(next(iter(values), None) for values in non_null), len(postings))
        )
    for (country, job), market in group_by_key(
        vacancies, lambda vacancy: vacancy[:2]
    ).items():
        _, _, employers, salaries, cluster_sizes = zip(*market)
        by_currency = group_by_key(filter(None, salaries), lambda pay: pay[0])
        currency = min(
            by_currency, key=lambda name: (-len(by_currency[name]), name), default=None
        )
        amounts = [amount for _, amount in by_currency[currency]]
        demand_stats = len(market), sum(cluster_sizes), len(set(employers) - {None})
        pay_stats = (
            currency,
            len(amounts),
            float(np.median(amounts)) if amounts else None,
        )
        yield country, *(job or (None, None)), tiers.get(
            country
        ), *demand_stats, *pay_stats


def _mean(values):
    return sum(values) / len(values) if values else None
