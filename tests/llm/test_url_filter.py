"""Test URL verdicts against hand-written cases and brute-force matching. All URLs are synthetic."""

import random

from jobloom.llm.queries import URL_RULES, url_verdicts
from jobloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.llm.support import (
    assert_matches_sql,
    make_dataframe,
    load_dataset_rows,
    write_tables,
)
from tests.support.tables import assert_rows

URL_CASES = [
    (
        "https://WWW.Example.NET/en/a?x=/de/",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("http://example.com/de", "example.com", "/de", None, ALLOW),
    ("http://example.com/de/#x", "example.com", "/de/", "example.com/de/", BLOCK),
    ("http://a.net", "a.net", "", None, ALLOW),
    ("http://a.net?next=/b", "a.net", "", None, ALLOW),
    ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
    ("://net/x://org/fr/", "net", "/x://org/fr/", "net/", BLOCK),
    ("x://Ä.org/fr/\né", "Ä.org", "/fr/\né", "org/fr/", ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (f"x://{'a.' * 20_000}net/", f"{'a.' * 20_000}net", "/", "net/", BLOCK),
]


def test_handles_edge_case_urls_null_ids_and_duplicate_rows(spark):
    pages_df = make_dataframe(
        spark, [(None, url) for url, *_ in URL_CASES] * 2, "pages"
    )
    verdicts_df = apply_url_rules(pages_df, create_rule_table(spark, URL_RULES))
    assert_rows(verdicts_df, [(None, *row) for row in URL_CASES] * 2)


def test_dataset_and_edge_case_pages_match_sql(spark, tmp_path):
    rows = load_dataset_rows("pages") + [(None, url) for url, *_ in URL_CASES]
    assert_matches_sql(spark, url_verdicts, "pages", write_tables(tmp_path, pages=rows))


def test_many_nested_rules_over_many_ranges_match_brute_force(spark):
    rng = random.Random(6)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, max_path_chars)))

    rules = [
        (*generate_host_and_path(3, 3), rng.choice((ALLOW, BLOCK))) for _ in range(150)
    ] + [("a", "", ALLOW)]
    urls = [generate_host_and_path(5, 5) for _ in range(1500)] + [
        (f"{n}.b", "/") for n in range(700)
    ]

    def find_longest_match(host, path):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules, default=(0, 0, None, BLOCK))[2:]

    pages_df = make_dataframe(
        spark,
        [(n, f"x://{host}{path}") for n, (host, path) in enumerate(urls)],
        "pages",
    )
    invalid_rules = [
        (None, "/", ALLOW),
        ("", "", ALLOW),
        ("b", "/x", "maybe"),
        ("b", "/x", None),
    ]
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules + invalid_rules), default=BLOCK
    )
    expected = [(n, *find_longest_match(*url)) for n, url in enumerate(urls)]
    assert_rows(verdicts_df.select("page_id", "rule", "verdict"), expected)


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_dataframe(spark, [], "pages"), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        make_dataframe(spark, [(1, "x://a.net/")], "pages"),
        create_rule_table(spark, []),
    )
    assert verdicts_df.select("rule", "verdict").collect() == [(None, ALLOW)]
