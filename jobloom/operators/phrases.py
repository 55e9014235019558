"""Match a list of phrases against text columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    split,
    substring_index,
)


def find_phrases(df: DataFrame, text_col: str, phrases: DataFrame) -> DataFrame:
    """Join each row to the phrases it contains, and emit one extra copy with a null `phrase`.

    Both `text_col` and `phrase` must be normalized word keys. The join key is the phrase's first
    word, so the cost scales with text length rather than the number of phrases. The extra row
    allows counting both texts and matches in a single pass.
    """
    distinct_words = coalesce(array_distinct(split(text_col, " ")), array())
    exploded = df.withColumn("_word", explode(array_append(distinct_words, "")))
    phrase_index = phrases.withColumn("_word", substring_index("phrase", " ", 1))
    word, phrase = col("_word"), col("phrase")
    is_match = (phrase == word) | (
        phrase.isNotNull()
        & _pad_with_spaces(text_col).contains(_pad_with_spaces("phrase"))
    )
    return (
        exploded.join(phrase_index, "_word", "left")
        .filter((word == "") | is_match)
        .drop("_word")
    )


def _pad_with_spaces(text_col: str) -> Column:
    return concat(lit(" "), text_col, lit(" "))
