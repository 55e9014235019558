"""Search keyword analytics: pairwise overlap and greedy set cover of postings.

Keywords in shard lines are free text and unbounded per posting, so they are never collected
into arrays.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from jobloom.functions.columns import translate_values
from jobloom.functions.keys import posting_key
from jobloom.operators.keyed import lookup_join
from jobloom.operators.records import union_sources
from jobloom.sources.storage import materialize
from jobloom.sources.tables import read_tables

# Keywords evaluated per set cover pass. A pass collects at most 2**16 counts at any data size.
_MAX_CANDIDATES = 16

# The self-join that pairs a posting's keywords is split into tiles of about this many per side.
_TILE_SIZE = 64

_COVER_SCHEMA = "step int, keyword string, new_postings bigint, covered_postings bigint, covered_share double"


def build_keyword_matches(records: DataFrame) -> DataFrame:
    """Return the distinct non-null (`posting_key`, `keyword`) pairs, materialized for reuse."""
    matches = records.select(posting_key().alias("posting_key"), "keyword")
    return materialize(matches.dropna().distinct())


def measure_overlap(matches: DataFrame) -> DataFrame:
    """Compute the Jaccard index of each keyword pair that shares a posting.

    `matches` is the output of `build_keyword_matches`.
    """
    multi_keyword_postings = (
        matches.groupBy("posting_key").count().filter(col("count") > 1)
    )
    num_tiles = ceil(col("count") / _TILE_SIZE)
    tiled = lookup_join(
        matches, multi_keyword_postings, ["posting_key"], "inner"
    ).select(
        "posting_key",
        "keyword",
        pmod(xxhash64("keyword"), num_tiles),
        explode(sequence(lit(0), num_tiles - 1)),
    )
    left = tiled.toDF("posting_key", "keyword_a", "tile_a", "tile_b")
    right = tiled.toDF("posting_key", "keyword_b", "tile_b", "tile_a")
    posting_counts = _count_postings_per_keyword(matches)
    union_size = col("postings_a") + col("postings_b") - col("shared")
    return (
        left.join(right, ["posting_key", "tile_a", "tile_b"])
        .filter(col("keyword_a") < col("keyword_b"))
        .groupBy("keyword_a", "keyword_b")
        .agg(F.count("*").alias("shared"))
        .join(posting_counts.toDF("keyword_a", "postings_a"), "keyword_a")
        .join(posting_counts.toDF("keyword_b", "postings_b"), "keyword_b")
        .select("keyword_a", "keyword_b", "postings_a", "postings_b", "shared")
        .withColumn("jaccard", col("shared") / union_size)
    )


def greedy_set_cover(matches: DataFrame, target_share: float = 0.8) -> DataFrame:
    """Greedily select keywords until they cover `target_share` of all postings.

    `matches` is the output of `build_keyword_matches`. Each step selects the keyword that matches
    the most uncovered postings, breaking ties by keyword in ascending order.
    """
    total = matches.select("posting_key").distinct().count()
    steps, covered = [], 0
    while covered < total and covered / total < target_share:
        if steps:
            selected = matches.filter(
                col("keyword").isin([keyword for _, keyword, *_ in steps])
            )
            matches = materialize(
                matches.join(selected.select("posting_key"), "posting_key", "left_anti")
            )
        for keyword, gain in _select_next_keywords(matches):
            if covered / total < target_share:
                covered += gain
                steps.append((len(steps) + 1, keyword, gain, covered, covered / total))
    return matches.sparkSession.createDataFrame(steps, _COVER_SCHEMA)


def keyword_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pairs of search keywords that match the same postings, across all sources."""
    return measure_overlap(_load_keyword_matches(spark, tables_dir))


def keyword_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a small set of search keywords that covers at least 80% of postings."""
    return greedy_set_cover(_load_keyword_matches(spark, tables_dir))


def _select_next_keywords(uncovered: DataFrame) -> list[tuple[str, int]]:
    """Return (keyword, gain) for each greedy step that the top candidates alone can determine.

    Spark counts postings by the bitmask of candidates that match them. Marginal gains never
    increase, so the best candidate is the best keyword overall as long as it beats the current
    gain of the best non-candidate.
    """
    ranked = _count_postings_per_keyword(uncovered).orderBy(desc("postings"), "keyword")
    sort_keys = [(-gain, keyword) for keyword, gain in ranked.take(_MAX_CANDIDATES + 1)]
    bits = {
        keyword: 1 << i for i, (_, keyword) in enumerate(sort_keys[:_MAX_CANDIDATES])
    }
    mask_agg = bit_or(translate_values("keyword", bits)).alias("finders")
    posting_masks = (
        uncovered.filter(col("keyword").isin(*bits))
        .groupBy("posting_key")
        .agg(mask_agg)
    )
    mask_counts = posting_masks.groupBy("finders").count().collect()

    gains = Counter(
        {keyword: -neg_gain for neg_gain, keyword in sort_keys[:_MAX_CANDIDATES]}
    )
    cutoff = sort_keys[_MAX_CANDIDATES] if len(sort_keys) > _MAX_CANDIDATES else (0, "")
    selections = []
    while (best := min((-gain, keyword) for keyword, gain in gains.items())) < cutoff:
        best_keyword = best[1]
        selections.append((best_keyword, gains[best_keyword]))
        for mask, count in mask_counts:
            if mask & bits[best_keyword]:
                gains.subtract(
                    {keyword: count for keyword in bits if mask & bits[keyword]}
                )
        mask_counts = [row for row in mask_counts if not row[0] & bits[best_keyword]]
    return selections


def _count_postings_per_keyword(matches: DataFrame) -> DataFrame:
    return matches.groupBy("keyword").agg(F.count("*").alias("postings"))


def _load_keyword_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, lines = read_tables(spark, tables_dir, "job_postings", "shard_lines")
    return build_keyword_matches(union_sources(postings, lines))
