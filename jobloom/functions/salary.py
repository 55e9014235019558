"""Expressions for parsing pay text and computing salary metrics on job records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    split_part,
    struct,
    substring,
    when,
)

from jobloom.functions.columns import ColumnOrName, as_column, translate_values
from jobloom.functions.text import WHITE_SPACE, strip

MONEY = "decimal(18,2)"

# Currency symbols recognized by the collectors' salary parser. Anything else defaults to USD.
CURRENCY_SIGNS = {"$": "USD", "€": "EUR", "£": "GBP", "₹": "INR"}

# Exact pay may also use these prefixes or a three-letter currency code.
CURRENCY_MARKERS = CURRENCY_SIGNS | {"CA$": "CAD", "R$": "BRL"}

# Pay periods per full-time year, and the mapping from structured-data units to pay-text periods.
PERIODS_PER_YEAR = {"hr": 2080, "day": 260, "wk": 52, "mo": 12, "yr": 1}
UNIT_TO_PERIOD = {"HOUR": "hr", "DAY": "day", "WEEK": "wk", "MONTH": "mo", "YEAR": "yr"}

# Stored salaries have no pay period. Amounts at or above this threshold are assumed to be yearly.
MIN_YEARLY_AMOUNT = 10_000

_SPACE = f"[{WHITE_SPACE}]*"
_MARKER = "|".join([*(rf"\Q{marker}\E" for marker in CURRENCY_MARKERS), "[A-Z]{3}"])
_AMOUNT = r",*(?:[0-9],*){1,12}(?:\.[0-9]{2})?"
_EXACT_PAY = (
    rf"\A({_MARKER}){_SPACE}({_AMOUNT})/({'|'.join(PERIODS_PER_YEAR)})"
    rf"(?:{_SPACE}[-–]{_SPACE}\1{_SPACE}({_AMOUNT})/\3)?\z"
)


def parse_salary(text: ColumnOrName) -> Column:
    """The salary struct that a collector stores for a range such as `$80,000 - $120,000`.

    The rule is lossy, and stays so in order that new records agree with stored ones: it ignores
    the period, cuts amounts at a point or a `K`, and gives null for a single amount.
    """
    min_text, max_text = (
        split_part(text, lit("-"), lit(part_num)) for part_num in (1, 2)
    )
    min_amount, max_amount = (
        _remove_commas(regexp_extract(part, "[0-9,]+", 0)).try_cast("bigint")
        for part in (min_text, max_text)
    )
    currency = translate_values(substring(strip(min_text), 1, 1), CURRENCY_SIGNS)
    return when(
        min_amount.isNotNull() & max_amount.isNotNull(),
        struct(
            min_amount.alias("min_amount"),
            max_amount.alias("max_amount"),
            coalesce(currency, lit("USD")).alias("currency"),
        ),
    )


def parse_exact_pay(text: ColumnOrName) -> Column:
    """Pay with cents and a period, such as `€3,400.00/mo - €4,100.50/mo`, and its yearly value.

    Gives a struct of `currency`, `pay_period`, `pay_min`, `pay_max`, `annual_min` and
    `annual_max`, or null unless the whole text is one term or two with the same marker and period.
    """
    marker, min_text, period, max_text = (
        regexp_extract(text, _EXACT_PAY, n) for n in (1, 2, 3, 4)
    )
    pay_min = _remove_commas(min_text).try_cast(MONEY)
    pay_max = coalesce(_remove_commas(max_text).try_cast(MONEY), pay_min)
    return when(
        marker != "",
        struct(
            coalesce(translate_values(marker, CURRENCY_MARKERS), marker).alias(
                "currency"
            ),
            period.alias("pay_period"),
            pay_min.alias("pay_min"),
            pay_max.alias("pay_max"),
            annualize(pay_min, period).alias("annual_min"),
            annualize(pay_max, period).alias("annual_max"),
        ),
    )


def annualize(amount: ColumnOrName, period: ColumnOrName) -> Column:
    """Convert a per-period amount to a yearly amount; null for an unknown period or on overflow."""
    return (as_column(amount) * translate_values(period, PERIODS_PER_YEAR)).try_cast(
        MONEY
    )


def is_priced() -> Column:
    """Check whether a record's salary has both amounts and a currency."""
    min_amount, max_amount, currency = (
        col("salary")[n] for n in ("min_amount", "max_amount", "currency")
    )
    return min_amount.isNotNull() & max_amount.isNotNull() & currency.isNotNull()


def has_yearly_pay() -> Column:
    """Check whether a record has a complete salary with `MIN_YEARLY_AMOUNT` <= min <= max."""
    min_amount = col("salary.min_amount")
    max_amount = col("salary.max_amount")
    return is_priced() & (min_amount >= MIN_YEARLY_AMOUNT) & (max_amount >= min_amount)


def midpoint() -> Column:
    """Return the midpoint of a record's salary range, summing as decimals to avoid overflow."""
    total = col("salary.min_amount").cast("decimal(20,0)") + col("salary.max_amount")
    return total.cast("double") / 2


def _remove_commas(digits: Column) -> Column:
    return replace(digits, lit(","))
