"""Shared model helpers: train/test splitting and sparse text vectorization."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from jobloom.functions.columns import ColumnOrName
from jobloom.functions.keys import posting_key
from jobloom.functions.text import words

# Feature hashing needs no vocabulary, so model size doesn't grow with the data.
_NUM_FEATURES = 1 << 16


def assign_split(label: Column, held_out: Column | None = None) -> Column:
    """Assign each row to the 'unlabelled', 'test' or 'train' split.

    By default 20% is held out by posting key, which keeps a posting's URLs in the same split.
    """
    held_out = posting_key().rlike(r"[05]\z") if held_out is None else held_out
    return when(label.isNull(), "unlabelled").when(held_out, "test").otherwise("train")


def word_terms(text: ColumnOrName) -> Column:
    """Tokenize text into words, returning an empty array for null."""
    return coalesce(words(text), array())


def prefix_terms(terms: Column, prefix: str) -> Column:
    """Prefix each term so that the same word gets a separate weight in each field."""
    return transform(terms, lambda term: concat(lit(f"{prefix}:"), term))


def with_bigrams(terms: ColumnOrName) -> Column:
    """Return the terms followed by their bigrams."""
    next_terms = F.slice(terms, 2, size(terms))
    return concat(terms, zip_with(terms, next_terms, lambda a, b: concat_ws(" ", a, b)))


def vectorize(df: DataFrame, terms: Column) -> DataFrame:
    """Add `features`, a sparse binary vector of each row's hashed terms."""
    hasher = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hasher.transform(df.withColumn("_terms", terms)).drop("_terms")
