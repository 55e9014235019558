"""Example-based tests for column expressions. The malformed lines and pages are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from jobloom.functions.dates import iso_instant, utc_day, valid_date
from jobloom.functions.keys import posting_key, shard_id
from jobloom.functions.pages import search_cards
from jobloom.functions.salary import parse_exact_pay, parse_salary
from jobloom.functions.text import character_ngrams, listed_names, strip, word_key
from jobloom.operators.details import parse_details
from jobloom.operators.records import parse_lines
from tests.support.plans import settings
from tests.support.samples import card, script, table
from tests.support.tables import utc


def make_text_df(spark, values):
    return table(spark, "shard_lines", [{"line_text": value} for value in values])


def assert_function_outputs(spark, column_fn, cases):
    rows = (
        make_text_df(spark, cases)
        .select("line_text", column_fn(col("line_text")))
        .collect()
    )
    assert {text: utc(value) for text, value in rows} == cases


def test_lossy_salary_parsing(spark):
    unparseable = [
        None,
        "",
        "Not a salary",
        "$80,000",
        "-5 - 6",
        "$8 – $9",
        "Pay, $5 - $6",
        "٣ - ٤",
    ]
    cases = {
        "$80,000 - $120,000": (80000, 120000, "USD"),
        "$25.50/hr - $30.75/hr": (25, 30, "USD"),
        "$80K-$120K": (80, 120, "USD"),
        "\xa0€50.000 - €70.000": (50, 70, "EUR"),
        "50,000 € - 60,000 €": (50000, 60000, "USD"),
        "CA$90,000 - CA$110,000": (90000, 110000, "USD"),
        "₹5,00,000 - ₹9,00,000": (500000, 900000, "INR"),
        "£1 - $2 - 3": (1, 2, "GBP"),
        f"${2**63 - 1} - $3": (2**63 - 1, 3, "USD"),
        f"$1 - ${2**63}": None,
    }
    assert_function_outputs(spark, parse_salary, cases | dict.fromkeys(unparseable))


def test_exact_pay_parsing(spark):
    def make_pay(currency, period, low, high, annual_factor):
        low, high = Decimal(low), Decimal(high)
        return currency, period, low, high, low * annual_factor, high * annual_factor

    max_amount = "999999999999.99"
    unparseable = [
        "$1/hr - €2/hr",
        "$1/hr - $2/yr",
        "$1.5/hr",
        "$1/hr\n",
        "$1234567890123/yr",
        "$,/yr",
    ]
    cases = {
        "€3,400.00/mo - €4,100.50/mo": make_pay("EUR", "mo", "3400", "4100.5", 12),
        "R$\xa09/day–R$8/day": make_pay("BRL", "day", "9", "8", 260),
        "PLN 7/wk": make_pay("PLN", "wk", "7", "7", 52),
        f"CA${max_amount}/hr": make_pay("CAD", "hr", max_amount, max_amount, 2080),
    }
    assert_function_outputs(spark, parse_exact_pay, cases | dict.fromkeys(unparseable))


def test_text_functions(spark):
    assert_function_outputs(
        spark, strip, {"\u3000\n a\xa0b\xa0\t": "a\xa0b", "\u200ba": "\u200ba"}
    )
    assert_function_outputs(
        spark,
        word_key,
        {"Sr. C++/ÜNIX_dev 2": "sr c ünix dev 2", " -- ": None, None: None},
    )
    assert_function_outputs(
        spark, listed_names, {"b, ,A ,b": ["b", "a", "b"], " ,": [], "": None}
    )
    assert_function_outputs(
        spark,
        lambda text: character_ngrams(text, 3),
        {"a𝒜a𝒜a": ["a𝒜a", "𝒜a𝒜"], "ab": []},
    )


def test_key_functions(spark):
    assert_function_outputs(
        spark, posting_key, {"a/1?x#y": "a/1", "a/1#y?x": "a/1", "?": "", None: None}
    )
    assert_function_outputs(
        spark, shard_id, {"lab pc/é.1": "lab_pc_é_1", "../a-b_🚀": "___a-b__"}
    )


def test_date_functions(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-2-1",
        "2025-02-01T00",
        " 2025-02-01",
        "0000-01-01",
        "٢٠٢٥-٠٢-٠١",
    ]
    assert_function_outputs(
        spark,
        valid_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    timestamps = {
        "2025-05-01T01:30+02:00": datetime(2025, 4, 30, 23, 30, tzinfo=UTC),
        "2025-05-01T01:30:05.25Z": datetime(2025, 5, 1, 1, 30, 5, 250000, tzinfo=UTC),
        "2025-05-01T01:30:05": None,
    }
    assert_function_outputs(spark, iso_instant, timestamps)
    days = {
        "2025-04-30T23:59:59Z": date(2025, 4, 30),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_function_outputs(spark, lambda text: utc_day(iso_instant(text)), days)


def test_undecodable_page_does_not_fail_job(spark):
    page = (
        card("u", title="CUT", company=f"&#{'9' * 5000};&amp;")
        .encode()
        .replace(b"CUT", b"\xc3")
    )
    cards = search_cards(lit(page).cast("string"), ["job_title", "company_name"])
    assert spark.range(1).select(cards).first()[0] == [("\ufffd", "\ufffd&", True)]


def test_line_statuses(spark):
    lines_by_status = {
        "good": [
            "{}",
            ' {"job_url": null, "other": [1, {"job_url": 2}]}\r',
            '{"job_title": "5", "description": "[1]", "location": "true"}',
            '{"salary": {"min_amount": -1, "note": 1.5}}',
        ],
        "blank": ["", " \t\xa0"],
        "bad": [
            *(
                '{"job_url": "a',
                "{}{}",
                "{},{}",
                "{} x",
                "{},",
                "[{}]",
                "null",
                '""',
                "{'a': 1}",
            ),
            *(
                f'{{"job_title": {value}}}'
                for value in ("5", "-0.5", "1e999", "true", "[]", "{}")
            ),
            *(
                f'{{"salary": {value}}}'
                for value in ('"$5"', '""', "[]", '{"currency": 1}')
            ),
            *(
                f'{{"salary": {{"max_amount": {value}}}}}'
                for value in ('"1"', "1.0", 2**63)
            ),
            '{"other": NaN}',
        ],
    }
    expected = {
        text: status for status, lines in lines_by_status.items() for text in lines
    }
    actual = (
        parse_lines(make_text_df(spark, expected))
        .select("line_text", "line_status")
        .collect()
    )
    assert dict(actual) == expected


def test_duplicate_json_key_uses_last_value_with_default_config(spark):
    salary_json = (
        '"baseSalary": {"value": {"minValue": 1, "minValue": 9007199254740993.25}}'
    )
    jsonld = f'{{"@type": "JobPosting", "title": "Old", {salary_json}, "title": "Né\\u00e9"}}'
    df = table(
        spark,
        "detail_pages",
        [(1, "a", script(jsonld)), (2, "b", script(jsonld + "}"))],
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        actual = (
            parse_details(df, "title", "pay_min").select("title", "pay_min").collect()
        )
    assert actual == [("Néé", Decimal("9007199254740993.25")), (None, None)]
