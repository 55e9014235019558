"""Detect benchmark passages in training text, allowing for token substitutions.

A spaced seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions.
Benchmark seeds are joined with the seeds at every position of every document. Each hit gives a
candidate item-document alignment, which is verified token by token. All steps use Spark SQL.

A Bloom filter of benchmark seeds drops nearly all corpus seeds before any shuffle.
A seed shared by many items, such as "which of the following is", would cause join fan-out by
pairing each item with every document containing it. Such seeds are extended by one token: among any
s + 1 other tokens in a window, at least one is unchanged after s substitutions. Each item uses its
s + 1 rarest extensions per window, so no overlap is missed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from jobloom.functions.columns import evaluate_once
from jobloom.llm.corpus import content_key, id_column, row_key, text_column
from jobloom.operators.keyed import (
    bloom_filter_exclude,
    first_per_key,
    lookup_join,
    bloom_filter_include,
)
from jobloom.sources.storage import materialize

# Scripts without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
TOKEN_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{M}}\p{{N}}]"

# Each task that builds a partial Bloom filter sends all of its bitmap words, so keep tasks large.
_TOKENS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: `window` aligned tokens with at most `substitutions` changed or missing.

    Items shorter than `window` are matched in full with proportionally fewer substitutions, and
    items under `exact_below` tokens must match exactly. Masks that could miss an overlap raise
    `ValueError`. Seeds shared by more than `common_items` items are extended; this threshold does
    not affect the result.
    """

    window: int = 15
    substitutions: int = 3
    exact_below: int = 8
    masks: tuple[str, ...] = ("11111", "110111", "11001011")
    common_items: int = 8

    def __post_init__(self) -> None:
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("a mask must begin and end with a one")
        seeds = [int(mask, 2) for mask in self.masks]
        for length in range(min(self.exact_below, self.window), self.window + 1):
            shifted_seeds = [
                seed << pos
                for seed in seeds
                for pos in range(length - seed.bit_length() + 1)
            ]
            for mismatches in combinations(
                range(length), length * self.substitutions // self.window
            ):
                mismatch_bits = sum(1 << pos for pos in mismatches)
                if all(seed & mismatch_bits for seed in shifted_seeds):
                    raise ValueError(f"the masks miss some overlaps of {length} tokens")

    def item_window(self) -> tuple[Column, Column]:
        """Return the window length and maximum substitutions for each row's `item_size`."""
        window = least("item_size", lit(self.window))
        max_substitutions = floor(window * self.substitutions / self.window).cast("int")
        return window, when(
            col("item_size") >= self.exact_below, max_substitutions
        ).otherwise(0)


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Find all verified overlaps between (`doc_id`, `text`) and (`item_id`, `text`) rows.

    Each result has the document's `key` and `doc_id`, the `item_id`, the overlap's `start` and
    `length` in document tokens, and the `matched` token count. Tokens are lowercase alphanumeric
    runs, so matching ignores case, spacing and punctuation. In scripts written without spaces,
    each character is a token. All items are checked, including single-token items.

    Null texts, empty texts and empty tables produce no overlaps. Duplicate documents produce
    duplicate overlaps. Items with identical tokens are deduplicated, keeping the smallest id
    (nulls last). Other columns are ignored.
    """
    rule = rule or OverlapRule()
    items_df = deduplicate_benchmark_items(benchmark_df)
    keyed_docs_df = docs_df.select(row_key(), id_column(), text_column())
    alignments_df = materialize(align_by_seeds(keyed_docs_df, items_df, rule))
    candidate_docs_df = _with_tokens(
        bloom_filter_include(keyed_docs_df, alignments_df.select("key"))
    )
    passage = F.slice("tokens", greatest("shift", lit(0)) + 1, col("item_size"))
    passages_df = lookup_join(
        alignments_df, candidate_docs_df, ["key"], "inner"
    ).select("key", "doc_id", "item", "shift", passage.alias("passage"))
    candidate_items_df = bloom_filter_include(items_df, alignments_df.select("item"))
    return _verify_alignments(
        lookup_join(passages_df, candidate_items_df, ["item"], "inner"), rule
    )


def deduplicate_benchmark_items(benchmark_df: DataFrame) -> DataFrame:
    """Return (`item`, `item_id`, `tokens`, `item_size`) per distinct non-empty token sequence."""
    normalized_df = benchmark_df.select(
        id_column("item_id"), array_join(_tokens(), " ").alias("spelled")
    )
    deduplicated_df = first_per_key(
        normalized_df, ["spelled"], [isnull("item_id"), "item_id"]
    )
    items_df = deduplicated_df.filter(col("spelled") != "").select(
        content_key("spelled").alias("item"),
        "item_id",
        split("spelled", " ").alias("tokens"),
    )
    return materialize(items_df.withColumn("item_size", size("tokens")))


def align_by_seeds(
    keyed_docs_df: DataFrame, items_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Find candidate alignments (`key`, `item`, `item_size`, `shift`) for (`key`, `text`) rows."""
    item_size = col("item_size")
    short_item_size = when(item_size < min(map(len, rule.masks)), item_size)
    n_tokens, short_sizes = items_df.agg(
        F.sum(item_size), collect_set(short_item_size)
    ).first()
    # If an item is shorter than every mask, use the entire item as its seed.
    masks = [*rule.masks, *("1" * length for length in sorted(short_sizes))]
    mask_applies = (col("mask") < len(rule.masks)) | (
        F.length(_lookup_mask(masks)) == item_size
    )
    coalesced_df = items_df.drop("item_id").coalesce(
        1 + (n_tokens or 0) // _TOKENS_PER_TASK
    )
    item_seeds_df = _generate_seeds(coalesced_df, masks).filter(mask_applies)

    probes_df = bloom_filter_include(
        _generate_seeds(_with_tokens(keyed_docs_df), masks),
        item_seeds_df.select("seed"),
    )
    hits_df = materialize(probes_df.select("key", "place", "seed"))
    index_df = materialize(
        bloom_filter_include(item_seeds_df, hits_df.select("seed")).drop(
            "tokens", "mask"
        )
    )
    item_counts_df = index_df.groupBy("seed").agg(count_distinct("item").alias("items"))
    common_seeds_df = materialize(
        item_counts_df.filter(col("items") > rule.common_items).select("seed")
    )
    if not common_seeds_df.isEmpty():
        extended_df = materialize(
            _select_rarest_extensions(item_seeds_df, common_seeds_df, masks, rule)
        )
        affected_docs_df = bloom_filter_include(
            keyed_docs_df, bloom_filter_include(hits_df, common_seeds_df).select("key")
        )
        probes_df = _extend_seeds(
            bloom_filter_include(
                _generate_seeds(_with_tokens(affected_docs_df), masks), common_seeds_df
            ),
            masks,
            rule,
        )
        hits_df = hits_df.union(
            bloom_filter_include(probes_df, extended_df.select("seed")).select(
                *hits_df.columns
            )
        )
        index_df = lookup_join(
            index_df, common_seeds_df, ["seed"], "left_anti"
        ).unionByName(extended_df)
    shift = (col("place") - col("item_place")).alias("shift")
    pairs_df = lookup_join(
        hits_df, index_df.withColumnRenamed("place", "item_place"), ["seed"], "inner"
    )
    return pairs_df.select("key", "item", "item_size", shift).distinct()


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return each document's `contaminated` flag, overlapping item count and best-matching item.

    The best match has the most matched tokens, with ties broken by smallest id (nulls last). Null
    document ids and duplicate rows are preserved. See `find_overlaps` for the matching rules.
    """
    overlaps_by_doc = find_overlaps(docs_df, benchmark_df, rule).groupBy("key")
    sort_key = struct(-col("matched"), isnull("item_id"), "item_id")
    summary_df = overlaps_by_doc.agg(
        count_distinct("item").alias("n_items"),
        min_by("item_id", sort_key).alias("item_id"),
        F.max("matched").cast("long").alias("matched_tokens"),
    )
    joined_df = lookup_join(docs_df.select(row_key(), id_column()), summary_df, ["key"])
    filled_df = joined_df.fillna(0, ["n_items", "matched_tokens"])
    is_contaminated = (col("n_items") > 0).alias("contaminated")
    return filled_df.select(
        "doc_id", is_contaminated, "n_items", "item_id", "matched_tokens"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return the rows with no benchmark overlap, preserving duplicates and all input columns."""
    contaminated_keys_df = materialize(
        find_overlaps(docs_df, benchmark_df, rule).select("key").distinct()
    )
    keyed_docs_df = docs_df.select(struct("*").alias("row"), row_key())
    false_positives_df = lookup_join(
        bloom_filter_include(keyed_docs_df, contaminated_keys_df),
        contaminated_keys_df,
        ["key"],
        "left_anti",
    )
    return (
        bloom_filter_exclude(keyed_docs_df, contaminated_keys_df)
        .union(false_positives_df)
        .select("row.*")
    )


def _tokens() -> Column:
    return regexp_extract_all(lower(text_column()), lit(TOKEN_PATTERN), 0)


def _with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", evaluate_once(_tokens())).drop("text")


def _lookup_mask(masks: Sequence[str]) -> Column:
    return lit(list(masks))[col("mask")]


def _generate_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Emit a `seed` row for each `mask` index and token position (`place`) where the mask fits."""
    positions_df = df.select(
        "*", explode(sequence(lit(0), size("tokens"))).alias("place")
    )
    offsets = range(max(map(len, masks)))
    lookahead_df = positions_df.withColumns(
        {f"t{n}": get("tokens", col("place") + n) for n in offsets}
    )

    def hash_seed(mask_idx: int, mask: str) -> Column:
        token_cols = [
            col(f"t{offset}") for offset, bit in enumerate(mask) if bit == "1"
        ]
        return when(token_cols[-1].isNotNull(), xxhash64(lit(mask_idx), *token_cols))

    seeds = posexplode(array(*(hash_seed(i, mask) for i, mask in enumerate(masks))))
    return lookahead_df.select(
        *positions_df.columns, seeds.alias("mask", "seed")
    ).filter(isnotnull("seed"))


def _extend_seeds(
    seeds_df: DataFrame, masks: Sequence[str], rule: OverlapRule
) -> DataFrame:
    """Rehash each seed with every token that can share its window, one row per token `offset`."""
    offsets = sequence(
        F.length(_lookup_mask(masks)) - rule.window, lit(rule.window - 1)
    )
    token = get("tokens", col("place") + col("offset"))
    extended_df = seeds_df.withColumn("offset", explode(offsets)).filter(
        token.isNotNull()
    )
    return extended_df.withColumn("seed", xxhash64("seed", "offset", token)).drop(
        "tokens"
    )


def _select_rarest_extensions(
    item_seeds_df: DataFrame,
    common_seeds_df: DataFrame,
    masks: Sequence[str],
    rule: OverlapRule,
) -> DataFrame:
    """Select the `substitutions + 1` rarest extensions for each window around a common seed.

    This guarantees that at least one is unaffected by substitutions. A token already covered by
    the mask is as common as the seed itself, so it is only selected as a fallback.
    """
    common_item_seeds_df = lookup_join(
        bloom_filter_include(item_seeds_df, common_seeds_df),
        common_seeds_df,
        ["seed"],
        "left_semi",
    )
    extensions_df = materialize(_extend_seeds(common_item_seeds_df, masks, rule))
    counts_df = extensions_df.groupBy("seed").agg(count("*").alias("count"))
    sorted_extensions = sort_array(
        collect_list(struct("count", "offset", "seed"))
    ).alias("options")
    by_position = lookup_join(extensions_df, counts_df, ["seed"]).groupBy(
        "item", "item_size", "place", "mask"
    )

    window, max_substitutions = rule.item_window()
    min_start = greatest(F.length(_lookup_mask(masks)) - window, -col("place"))
    max_start = least(lit(0), col("item_size") - window - col("place"))

    def select_for_window(start: Column) -> Column:
        candidates = F.filter(
            "options", lambda ext: ext["offset"].between(start, start + window - 1)
        )
        return F.slice(candidates, 1, max_substitutions + 1)["seed"]

    seeds = array_distinct(
        flatten(transform(sequence(min_start, max_start), select_for_window))
    )
    return (
        by_position.agg(sorted_extensions)
        .withColumn("seed", explode(seeds))
        .drop("mask", "options")
    )


def _verify_alignments(alignments_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep alignments that have enough matching tokens within a single window."""
    window, max_substitutions = rule.item_window()
    min_matches = window - max_substitutions
    passage_offset = least("shift", lit(0))
    match_positions = F.filter(
        sequence(lit(0), col("item_size") - 1),
        lambda pos: get("tokens", pos) == get("passage", pos + passage_offset),
    )
    window_starts = F.filter(
        transform("agreeing", lambda _, i: i),
        lambda i: get("agreeing", i + min_matches - 1) - get("agreeing", i) < window,
    )
    matches_df = alignments_df.withColumn("agreeing", evaluate_once(match_positions))
    matches_df = matches_df.withColumn("openings", evaluate_once(window_starts)).filter(
        size("openings") > 0
    )
    first_idx = array_min("openings")
    last_idx = array_max("openings") + min_matches - 1
    return matches_df.select(
        "key",
        "doc_id",
        "item",
        "item_id",
        (get("agreeing", first_idx) + col("shift")).alias("start"),
        (get("agreeing", last_idx) - get("agreeing", first_idx) + 1).alias("length"),
        (last_idx - first_idx + 1).alias("matched"),
    )
