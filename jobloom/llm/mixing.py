"""Sample sources to target weights and split the result into shuffled shards, in pure Spark SQL.

Each source's documents are sorted pseudo-randomly, repeated for as many epochs as its target
requires, and split into blocks of equal word count. Documents are never split: each is assigned to
the block containing its midpoint, and is sampled if that midpoint falls within the target. A source
therefore misses its target by at most half a document. `splitting_tree` assigns blocks to shards.

Positions are computed from keys and word counts only. Text is shuffled once they are known.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from jobloom.llm.corpus import WORD, content_key, id_column, text_column
from jobloom.llm.splitting_tree import assign_blocks_to_shards
from jobloom.operators.keyed import (
    broadcast_if_small,
    bloom_filter_exclude,
    lookup_join,
    bloom_filter_include,
)
from jobloom.operators.numbering import number_rows
from jobloom.sources.storage import materialize

# Compute running totals within 2^16 slices of the sort order, so no task gets a whole source.
_SLICE_BITS = 16
_BITS_PER_LEVEL = 8

_RUN_ROWS = 1024
_ROW_METADATA_COLUMNS = (
    "key",
    "nth",
    "doc_id",
    "source",
    "size",
    "source_size",
    "target",
)


@dataclass(frozen=True)
class MixConfig:
    """Word budget (as a fraction of the corpus), per-source epoch limit, and shard layout."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0


def cycle_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), repeating `cycle` over sources by code point, nulls last."""
    sources = docs.select(_source_column()).distinct()
    numbered = number_rows(sources, "place", [asc_nulls_last("source")])
    index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, cycle))), index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the `target` word count to each (`source`, `source_size`) row.

    The budget is allocated by weight. Each source is capped at `max_epochs`, and its excess is
    redistributed. Missing, null and negative weights count as zero; duplicate entries are summed.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    source_weights = weights.groupBy(_source_column()).agg(
        F.sum(weight).alias("weight")
    )
    sources = materialize(
        lookup_join(sizes, source_weights, ["source"]).fillna(0.0, ["weight"])
    )
    max_words = col("source_size") * config.max_epochs
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * rate >= max_words
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least(col("weight") * rate, max_words.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        rate = (total_words * config.budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def assign_document_positions(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per sampled copy of each (`doc_id`, `text`, `source`) input row.

    The output has the row's `doc_id` and `source`; a `key` derived from the three input columns;
    `nth`, the 1-based row number within that key; its `size` in words, `source_size` and `target`;
    and the copy's `shard` and `rank` within the shard. Unsampled rows, including all rows with no
    words, appear once with a null shard.

    A null source is treated as a regular source. Null ids and duplicate rows are treated as regular
    documents, each with its own position in the sort order, with ties broken by key. Other columns
    are ignored, and empty input returns an empty result.
    """
    order = xxhash64("key", "nth", lit(config.seed))
    rows = _number_duplicate_rows(docs).withColumn("order", order)
    rows = materialize(rows.withColumn("slice", _slice_key(col("source"))))
    slice_totals = materialize(_compute_slice_totals(rows, "size"))
    by_source = slice_totals.groupBy(col("slice.line").alias("source"))
    targets = compute_source_targets(
        by_source.agg(F.sum("total").alias("source_size")), weights, config
    )

    slice_offsets = _compute_slice_offsets(slice_totals).withColumn(
        "source", col("slice.line")
    )
    slice_offsets = lookup_join(slice_offsets, targets, ["source"]).drop("source")
    with_offsets = _with_cumulative_offset(rows, "size", slice_offsets, ["key", "nth"])
    midpoints = transform(
        sequence(lit(0), lit(config.max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("offset") + col("size") / 2,
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    copies = with_offsets.withColumn("middle", explode_outer(sampled))
    # Give each unsampled row its own negative block id to avoid skew in the join.
    sentinel_block = -1 - shiftrightunsigned("order", 1)
    block = coalesce(floor(col("middle") / config.block_words), sentinel_block)
    positions = lookup_join(
        copies.withColumn("block", block),
        _assign_shards(targets, config),
        ["source", "block"],
    )
    return positions.select(
        *_ROW_METADATA_COLUMNS, "shard", xxhash64("order", "middle").alias("rank")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig | None = None
) -> DataFrame:
    """Return the mixed corpus as (`shard`, `row`), globally ordered across partitions.

    When written, the part files contain the shards in order, with rows shuffled within each shard.
    `row` is a struct of all input columns. See `assign_document_positions` for edge cases.
    """
    positions = assign_document_positions(docs, weights, config or MixConfig())
    positions = materialize(positions.select("key", "nth", "shard", "rank"))
    last_shard, max_rows_per_key = (
        n or 0 for n in positions.agg(F.max("shard"), F.max("nth")).first()
    )
    rows = docs.select(struct("*").alias("row"), _key())
    numbered = rows.withColumn("nth", lit(1).cast("long"))
    if max_rows_per_key > 1:
        duplicate_keys = positions.filter(col("nth") == 2).select("key")
        # The task id lets range partitioning split up the identical rows of a hot key.
        tiebreakers = {
            "variant": xxhash64(col("row").cast("string")),
            "task": spark_partition_id(),
        }
        candidates = bloom_filter_include(rows, duplicate_keys).withColumns(tiebreakers)
        numbered_candidates = number_rows(
            candidates, "nth", list(tiebreakers), by=["key"]
        ).drop(*tiebreakers)
        numbered = bloom_filter_exclude(numbered, duplicate_keys).unionByName(
            numbered_candidates
        )

    # The positions table grows with the corpus, so never broadcast it.
    sampled_positions = positions.filter(isnotnull("shard")).hint("merge")
    copies = lookup_join(numbered, sampled_positions, ["key", "nth"], "inner")
    num_partitions = min(
        last_shard + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = (col("shard") * num_partitions / (last_shard + 1)).cast("int")
    ordered = copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard", "rank", "key"
    )
    return ordered.select("shard", "row")


def count_sampled_words(
    docs: DataFrame, weights: DataFrame, config: MixConfig | None = None
) -> DataFrame:
    """Return each input row's size, its source's size and target, and words sampled (`taken`)."""
    positions = assign_document_positions(docs, weights, config or MixConfig())
    copy_counts = positions.groupBy(*_ROW_METADATA_COLUMNS).agg(
        count("shard").alias("copies"), F.min("shard").alias("first_shard")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "first_shard",
    )


def _key() -> Column:
    return content_key(
        concat(to_json(struct(id_column(), _source_column())), text_column())
    ).alias("key")


def _number_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Count duplicate rows before the shuffle, then number them in batches spread across tasks."""
    word_count = regexp_count(text_column(), lit(WORD)).cast("long").alias("size")
    counts = docs.select(_key(), id_column(), _source_column(), word_count)
    counts = counts.groupBy(*counts.columns).agg(count("*").alias("rows"))
    batches = counts.withColumn(
        "first", explode(sequence(lit(1), "rows", lit(_RUN_ROWS)))
    )
    row_numbers = sequence("first", least("rows", col("first") + _RUN_ROWS - 1))
    numbered = batches.repartition("key", "first").withColumn(
        "nth", explode(row_numbers)
    )
    return numbered.drop("rows", "first")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _assign_shards(targets: DataFrame, config: MixConfig) -> DataFrame:
    quotas = targets.select(
        "source",
        ceil(col("target") / config.block_words).alias("quota"),
        xxhash64("source").alias("order"),
    ).withColumn("slice", _slice_key(lit("")))
    total_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    with_offsets = _with_cumulative_offset(
        quotas,
        "quota",
        _compute_slice_offsets(_compute_slice_totals(quotas, "quota")),
        ["source"],
    )
    roots = with_offsets.select("source", "quota", col("offset").alias("low"))
    return broadcast_if_small(
        materialize(
            assign_blocks_to_shards(
                roots, total_blocks, config.shard_blocks, config.seed
            )
        )
    )


def _slice_key(partition_key: Column) -> Column:
    # Match the stored struct's nullable fields so a join and a window on it share one shuffle.
    slice_number = shiftright("order", 64 - _SLICE_BITS)
    return struct(partition_key, slice_number).cast(
        "struct<line: string, number: long>"
    )


def _compute_slice_totals(df: DataFrame, value_col: str) -> DataFrame:
    return df.groupBy("slice").agg(F.sum(value_col).alias("total"))


def _compute_slice_offsets(totals: DataFrame, bits: int = _SLICE_BITS) -> DataFrame:
    """Compute each slice's start offset within its `slice.line` using a hierarchical prefix sum."""
    group_number = (
        shiftright("slice.number", _BITS_PER_LEVEL)
        if bits > _BITS_PER_LEVEL
        else lit(0)
    )
    grouped = totals.withColumn(
        "group", struct("slice.line", group_number.alias("number"))
    )
    offset = F.sum("total").over(Window.partitionBy("group").orderBy("slice")) - col(
        "total"
    )
    if bits > _BITS_PER_LEVEL:
        group_totals = _compute_slice_totals(
            grouped.withColumn("slice", col("group")), "total"
        )
        group_offsets = _compute_slice_offsets(
            group_totals, bits - _BITS_PER_LEVEL
        ).toDF("group", "group_start")
        grouped = grouped.join(group_offsets, "group")
        offset = offset + col("group_start")
    return grouped.select("slice", offset.alias("slice_start"))


def _with_cumulative_offset(
    df: DataFrame, value_col: str, slice_offsets: DataFrame, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add `offset`, the sum of `value_col` over preceding rows with the same `slice.line`."""
    window = Window.partitionBy("slice").orderBy("order", *tiebreakers)
    running_total = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("slice_start") + running_total - col(value_col)
    return df.join(slice_offsets, "slice").withColumn("offset", offset)
