"""Generate small edge-case tables with far more data quality issues than real data.

All data is synthetic, including the malformed pages and shard lines.
"""

import json
import random
from datetime import date, timedelta
from html import escape

from tests.support.samples import (
    at,
    card,
    make_detail_html,
    job,
    pay,
    record,
    script,
    write_table,
)

TAXONOMY = [
    (7, "Hype Titles", None, [job("Pixel Wizard", "layout conjurer")]),
    (
        2,
        "Application Building",
        "",
        [
            job("Tool Maker", "tool smith", None, "tool smith"),
            job(None, "ghost"),
            None,
            job("QA"),
        ],
    ),
    (
        5,
        "Analytics & Modelling",
        "x",
        [job("Data Miner", "Tool Maker", "!!"), job("Tool Maker")],
    ),
    (
        6,
        "Analytics & Modelling",
        "again",
        [{"name": "Data Miner"}, job("Größen Prüfer")],
    ),
    (3, "Empty", None, []),
    (4, "Unlisted", None, None),
    (9, "Odd", None, [job("In|Out")]),
]
COUNTRIES = [
    ("United States", "US", 0, 1, 900.0),
    ("Germany", "DE", 1, 1, 400.0),
    ("GERMANY", "DD", None, 3, 30.0),
    ("Canada", "CA", 1, 2, 200.0),
    ("Åland", "AX", None, None, float("nan")),
    ("United Kingdom", "GB", None, 2, 300.0),
    ("Egypt", "EG", 9, 3, 0.0),
]
SKILLS = [
    "Krell QL",
    "krell-ql",
    "Ombrix",
    "Ombrix Studio",
    "Ünivex",
    "Zeph9",
    "Vesk",
    "++",
]
LEXICON = [
    *((term, "skill") for term in [*SKILLS, "Vesk"]),
    *((term, "buzzword") for term in ("AI", "ai", "Web3", "Big Bang", "ML")),
    ("Wizard", "hero"),
    ("Thought Leader", "catch_all"),
    ("Chief Nap Wizard", "joke"),
    ("Miner", "other"),
]
DEVICES = [
    "local",
    "local",
    "dev2",
    "dev10",
    "dev1",
    "dev1-b",
    "lab pc/é.1",
    "lab_pc_é_1",
    "",
    "007",
]
UNITS = [
    "United States|Application Building|Tool Maker",
    "Germany|Analytics & Modelling|Data Miner",
    "Germany|Application Building|QA",
    "Åland|Hype Titles|Pixel Wizard",
    "germany|Application Building|Tool Maker",
    "Germany|Odd|In|Out",
    "nonsense",
]
TITLES = [
    *(
        "Tool Maker",
        "TOOL-maker!",
        "Senior tool smith",
        "Tool Makers",
        "Data Minerr",
        "qa",
        "Q",
    ),
    *(
        "AI ML Web3 Wizard",
        "Chief Nap Wizard",
        "Thought Leader, Maintenance",
        "Größen Prüfer 🚀",
    ),
    *(
        "layout conjurer",
        "Data Miner / Tool Maker",
        'Say "hi", \\ then\r\nleave',
        "#1 ｚ",
        "𝒜 role",
    ),
    *("", " \xa0", "???"),
]
COMPANIES = [
    *(
        "Brightwater Labs",
        "BRIGHTWATER LABS, Inc.",
        "Brightwater Lab",
        "Brightwatér Lab GmbH",
    ),
    *(
        "Brigthwater Labs",
        "Tiny Co",
        "Tiny Ca",
        "abcdefghi",
        "abcdefghij",
        "Oy",
        "R&D",
        "",
        "--",
    ),
]
LOCATIONS = [
    *(
        "Ulm, South (Remote)",
        " ulm (Hybrid)\xa0",
        "Germany",
        "(Remote)",
        "Łódź (On-site)",
    ),
    *("Ulm (Remote) (Hybrid)", "Ulm (remote)", ", North", ""),
]
SALARY_TEXTS = [
    *(
        "$80,000 - $120,000",
        "€50.000 - €70.000",
        "£1 - $2 - 3",
        "$25.50/hr - $30.75/hr",
        "",
    ),
    *(
        "₹5,00,000-₹9,00,000",
        "$80,000 – $120,000",
        "Pay, $5 - $6",
        "$1 - $99999999999999999999",
    ),
]
PAY_TEXTS = [
    *(
        "$80,000.00/yr - $120,000.00/yr",
        "$25.50/hr–$30.75/hr",
        "CA$\xa03,400/mo",
        "$0/yr",
    ),
    *(
        "PLN 900.10/wk - PLN 800/wk",
        "€50/day - €70/day",
        "$5/yr - USD6/yr",
        "$5.5/hr",
        "",
        "$9/mo",
    ),
]
LEVELS = [
    "Entry level",
    "entry LEVEL",
    "Associate",
    "Mid-Senior level",
    "Not Applicable",
    "",
]
INVALID_DATES = [
    "2025-02-30",
    "2025-5-1",
    "2025-05-01 ",
    "2025-05-01\n",
    "soon",
    "",
    "0000-01-01",
]
MALFORMED_LINES = [
    '{"job_url": "cut',
    '{"job_url":"a"}{"job_url":"b"}',
    '{"salary": "$5"}',
    "[1]",
]
MALFORMED_LINES += ['{"job_title": 5}', '{"salary": {"min_amount": 1.5}}', "null"]


def write_edge_case_tables(output_dir, seed=5):
    generator = _TableGenerator(seed)
    pages = generator.search_pages()
    searches = sorted(
        {page[1:3] for page in pages} | {("idle", UNITS[0]), ("idle", "nonsense")}
    )
    rows_by_table = {
        "taxonomy": TAXONOMY,
        "countries": COUNTRIES,
        "term_lexicon": LEXICON,
        "run_requests": [generator.request(n) for n in range(120)],
        "search_pages": generator.with_copies(pages),
        "detail_pages": generator.with_copies(
            [generator.detail_page(n) for n in range(700)]
        ),
        "saved_cursors": [
            (*s, generator.choice([0, 2, 3, 900]))
            for s in searches
            if generator.odds(0.3)
        ],
        "cursor_events": generator.with_copies(
            [generator.cursor_event(n) for n in range(-5, 150)]
        ),
        "shard_lines": generator.shard_lines(),
        "job_postings": [
            generator.record(url)
            for url in sorted({generator.url(500) for _ in range(900)})
        ],
        "title_labels": [
            (n, generator.choice(TITLES), None, generator.maybe([True, False]))
            for n in range(70)
        ],
    }
    for name, rows in rows_by_table.items():
        write_table(
            f"{output_dir}/{name}.parquet", name, generator.sample(rows, len(rows))
        )
    return output_dir


class _TableGenerator(random.Random):
    def odds(self, probability):
        return self.random() < probability

    def maybe(self, values, null_rate=0.1):
        return None if self.odds(null_rate) else self.choice(values)

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40

    def url(self, num_postings=250):
        if self.odds(0.25):
            return self.choice(["https://jobs.example/0"] * 9 + ["", "?x"])
        tracking_suffix = self.choice(["", "", "", "?a=1&b=2", "#top?"])
        return f"https://jobs.example/{self.randrange(num_postings)}{tracking_suffix}"

    def instant(self):
        return at(
            days=self.choice([0, 0, 0, 1, 3, 9, 20]),
            minutes=self.randrange(-4, 16) * 15,
        )

    def day(self, lookback_days):
        day = date(2025, 5, 3) - timedelta(self.randrange(lookback_days))
        return self.maybe(INVALID_DATES) if self.odds(0.15) else day.isoformat()

    def record(self, url):
        low = self.choice([30, 10_000, 40_000, 40_000, self.randrange(40_000, 90_000)])
        invalid_salaries = [
            pay(None, 5),
            pay(9, 3, ""),
            pay(None, None, None),
            pay(-7, -2),
            pay(1, 2, None),
        ]
        salaries = [pay(low, low + self.randrange(3))] * 14 + [
            pay(2**62, 2**63 - 1, "EUR")
        ]
        skills = " and ".join(self.sample(SKILLS, self.randrange(5)))
        countries = (
            [c[0] for c in COUNTRIES] + ["Germany"] * 8 + [" germany\xa0", "DE", ""]
        )
        return record(
            url,
            country=self.maybe(countries),
            category=self.maybe(
                ["Application Building"] * 4 + ["Analytics & Modelling", ""]
            ),
            keyword=self.maybe(["Tool Maker", "QA", *(f"Role {n}" for n in range(24))]),
            job_title=self.maybe([*TITLES, f"Chief Nap Wizard {self.randrange(9)}"]),
            company_name=self.maybe([*COMPANIES, f"Firm number {self.randrange(300)}"]),
            location=self.maybe(LOCATIONS),
            salary=self.maybe(salaries + invalid_salaries),
            posted_date=self.day(120),
            description=self.maybe(
                [f"Know {skills}.", skills.upper(), f" {skills}\n{url}", "\u2003"]
            ),
        ) | dict.fromkeys(("country", "category", "keyword") if self.odds(0.1) else ())

    def request(self, run_id):
        split = self.choice(
            [(None, None)] * 5 + [(1, 1), (2, 3), (0, 2), (3, 0), (-1, None), (None, 2)]
        )
        countries = self.maybe(
            ["", " ", ", ,", "åland, ,Germany,ÅLAND", "Canada,Narnia"], 0.5
        )
        categories = self.maybe(
            ["", " ", "odd\t,ANALYTICS & modelling", "Analytics"], 0.4
        )
        device = self.maybe(DEVICES, 0.4)
        return (
            run_id,
            *split,
            countries,
            categories,
            device,
            self.odds(0.4),
            self.odds(0.05),
        )

    def cursor_event(self, seq):
        kind = self.choice(["set"] * 6 + ["reset", "reset", "SET"])
        search = self.choice(DEVICES), self.maybe(UNITS)
        return seq, *search, kind, self.maybe(range(50)), self.instant()

    def card(self):
        texts = (self.maybe(values, 0.04) for values in (TITLES, COMPANIES, LOCATIONS))
        fields = [
            self.maybe([self.url()], 0.04),
            *(text and escape(text) for text in texts),
        ]
        markup = card(*fields, self.maybe(SALARY_TEXTS, 0.3), self.day(10))
        markup_variant = markup.replace('"', "'").replace("<h3 class", "<H3 id=a CLASS")
        return self.choice([markup, markup, markup_variant]), None not in fields

    def search_pages(self):
        pages = []
        decoy = f"<!-- {card('decoy')} --><script>let a = `{card('decoy')}`</script>"
        for device in DEVICES:
            for unit in self.sample(UNITS, 5):
                offset = 0
                for _ in range(self.randrange(1, 7)):
                    cards = [self.card() for _ in range(self.randrange(2, 8))]
                    page = "".join(markup for markup, _ in cards)
                    truncated = page[: page.rindex("<div><img")]
                    html = self.choice(
                        [page] * 10 + [decoy + page] * 3 + [truncated, decoy, "", None]
                    )
                    pages.append(
                        (len(pages), device, unit, offset, html, self.instant())
                    )
                    offset += (
                        sum(is_valid for _, is_valid in cards) if self.odds(0.9) else -1
                    )
        return pages

    def block(self, description_html):
        amounts = [50_000, 1.005, 2.5e3, 1e30, "70", True]
        pay_range = {
            "minValue": self.maybe(amounts),
            "maxValue": self.maybe(amounts[:3]),
        }
        pay_range["unitText"] = self.maybe(["HOUR", "YEAR", "MONTH", "year"])
        timestamps = [
            "2025-04-30T23:15:00.250Z",
            "2025-05-01T01:00:00+02:00",
            "2025-05-01T10:00Z",
        ]
        timestamps += ["2025-05-01T10:00:00", "2025-05-01", "2025-13-01T00:00:00Z", 5]
        location = {
            "latitude": self.maybe([10.5, 11, 90, -0.5, 91, "10"]),
            "longitude": self.maybe([180, -180, 179.5, -179.2, 0.25]),
            "address": self.maybe(
                [{"addressCountry": c} for c in ("US", "DE", "CA", "de", {})]
            ),
        }
        return {
            "@type": "JobPosting",
            "title": self.maybe([" R&amp;D ", "", "Tool Maker", 7]),
            "description": self.maybe([escape(description_html), " ", ["x"]]),
            "datePosted": self.maybe(timestamps),
            "validThrough": self.maybe(timestamps),
            "industry": self.maybe(["Tools", ""]),
            "employmentType": self.maybe(["FULL_TIME", ["FULL_TIME"]]),
            "hiringOrganization": self.maybe([{"name": "Firm"}, "Firm"]),
            "jobLocation": self.choice([location] * 5 + [[location]]),
            "educationRequirements": {
                "credentialCategory": self.maybe(["degree", " "])
            },
            "experienceRequirements": {
                "monthsOfExperience": self.maybe([12, 13, -1, 1.5, 2**31])
            },
            "baseSalary": self.maybe(
                [{"currency": self.maybe(["USD"]), "value": pay_range}], 0.4
            ),
        }

    def detail_page(self, capture_id):
        descriptions = [
            "<p>R&amp;D&nbsp; <strong>work</strong></p><div>in <div>two</div></div> teams<br/>",
            "<UL>\n<li> a &lt; b</li><li></li></UL><br><br><br>1 < 2<!-- <p> -->\r\nend",
            "<!---->",
        ]
        criteria = [
            (self.choice(["Seniority level", "SENIORITY LEVEL"]), self.maybe(LEVELS)),
            (
                "Employment type",
                self.maybe(["Full-time", "contract", "Part-time", "Other"]),
            ),
            (
                self.maybe(["Industries", "Job function"]),
                self.maybe(["A &amp; B", "", "Unknown"]),
            ),
            ("Industries", "Repeated"),
        ]
        block = self.block(self.choice(descriptions))
        blocks = [block] * 3 + [
            [1, {"@type": "Other"}, block],
            f"{json.dumps(block)} junk",
            [[block]],
        ]
        page = self.choice(
            ["", script('{"@type": "JobPosting", '), script({})]
        ) + make_detail_html(
            self.maybe(descriptions),
            self.maybe(SALARY_TEXTS, 0.5),
            self.maybe(PAY_TEXTS, 0.4),
            criteria[: self.choice([0, 2, 4, 4, 4])],
            self.maybe(blocks),
        )
        return (
            capture_id,
            self.url(),
            self.choice([page] * 10 + ["", None]),
            self.instant(),
        )

    def shard_lines(self):
        lines = []
        shards = [
            "local",
            "dev2",
            "dev10",
            "lab_pc_é_1",
            "Zed",
            *(f"bad{n}" for n in range(7)),
        ]
        for shard in shards:
            texts = ["", " \xa0"]
            for _ in range(150 if shard == "local" else 20):
                fields = self.record(self.maybe([self.url(900)], 0.03)) | {
                    "extra": {"a": [1]}
                }
                if self.odds(0.4):
                    fields |= zip(
                        ("country", "category", "keyword"),
                        self.choice(UNITS).split("|"),
                    )
                sampled_fields = dict(
                    self.sample(list(fields.items()), self.choice([11, 11, 11, 6]))
                )
                texts += [
                    json.dumps(sampled_fields, ensure_ascii=self.odds(0.5))
                ] * self.choice([1, 1, 2])
            texts += (
                [MALFORMED_LINES[int(shard[3:])]] if shard.startswith("bad") else []
            )
            self.shuffle(texts)
            lines += [
                (f"jobs.{shard}.jsonl", 3 * n, text) for n, text in enumerate(texts)
            ]
        return [*lines, ("jobs.blank.jsonl", 1, "")]
