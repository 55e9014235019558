"""Unicode-aware trimming, blank checks and word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    sequence,
    split,
    transform,
    trim,
    when,
)

from jobloom.functions.columns import ColumnOrName, as_column

# All characters with the Unicode White_Space property. Spark's default `trim` only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase text to normalize user-entered names for comparison."""
    return lower(strip(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return coalesce(ltrim(text, lit(WHITE_SPACE)) == "", lit(True))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return when(~is_blank(text), as_column(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return nullif(as_column(text), lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric words, or return null if there are none."""
    return split(word_key(text), " ")


def word_key(text: ColumnOrName) -> Column:
    """Build a key of lowercase words joined by single spaces, or null if there are no words.

    Used to match titles and company names regardless of case and punctuation.
    """
    return empty_to_null(lower(trim(regexp_replace(text, r"[^\p{L}\p{N}]+", " "))))


def has_words(text: ColumnOrName) -> Column:
    """Check whether `word_key` would return a key, without the cost of building it."""
    return as_column(text).rlike(r"[\p{L}\p{N}]")


def listed_names(selection: ColumnOrName) -> Column:
    """Parse a comma-separated list into normalized, non-blank names, keeping order and duplicates.

    Null or empty input means no selection was provided and returns null. Input containing only
    commas and whitespace is an explicitly empty selection and returns an empty array.
    """
    names = transform(split(empty_to_null(selection), ","), fold)
    return F.filter(names, lambda name: name != "")


def character_ngrams(text: ColumnOrName, n: int) -> Column:
    """Return the distinct substrings of `n` code points, or an empty array for shorter text."""
    text = as_column(text)
    last_start = length(text) - n + 1
    ngrams = transform(
        sequence(lit(1), last_start), lambda pos: text.substr(pos, lit(n))
    )
    return when(last_start >= 1, array_distinct(ngrams)).otherwise(array())
