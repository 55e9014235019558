"""Match URLs against allow and block rules on hosts and paths, using a sort-merge range join.

The join key is the host with its labels reversed, followed by the path: `net.example#/en/`. A rule
matches every key prefixed by its own, so rules form nested key intervals. Each URL generates a probe
for its host and each parent domain. Rules and probes are range-partitioned together and scanned in
key order with a stack of active rules. Neither side is broadcast, the stack depth is bounded by the
key length, and a hot host is spread across as many partitions as its paths fill.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    length,
    lit,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from jobloom.llm.arrays import Batches
from jobloom.llm.corpus import id_column, text_column
from jobloom.operators.keyed import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20
_BOUND_BYTES = 256
_NUM_SALTS = 1 << 30


def url_host(url_col: str = "url") -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _ascii_lower(regexp_extract(text_column(url_col), _HOST_AND_PATH_PATTERN, 1))


def url_path(url_col: str = "url") -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if there is no `://`."""
    return regexp_extract(text_column(url_col), _HOST_AND_PATH_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (host, path, verdict). Read long lists from files."""
    schema = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    rows = [dict(zip(schema.names, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return (`page_id`, `url`, `host`, `path`, `rule`, `verdict`) per (`page_id`, `url`) row.

    A rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest rule takes precedence, then the longer host, then block over
    allow. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL has an empty host and path. A null rule path is treated as empty, and rules with no
    host or an unknown verdict are ignored. Null ids and duplicate rows are preserved, other columns
    are ignored, and an empty `pages` produces an empty result.
    """
    url = col("url").cast("string")
    parsed = pages.select(
        id_column("page_id"), url, url_host().alias("host"), url_path().alias("path")
    )
    intervals = _build_rule_intervals(rules)
    max_depth = intervals.agg(F.max("fit.depth")).first()[0] or 1
    probes = _generate_probes(parsed.select("host", "path").distinct(), max_depth)

    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = _assign_range_partitions(
        probes.unionByName(intervals, allowMissingColumns=True), num_partitions
    )
    sorted_events = events.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("key", isnull("fit"))
    matches = sorted_events.mapInArrow(
        _match_innermost_rules, sorted_events.select("host", "path", "fit").schema
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    verdict = coalesce("fit.verdict", lit(default)).alias("verdict")
    return lookup_join(parsed, best_matches, ["host", "path"]).select(
        *parsed.columns, "fit.rule", verdict
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _key(labels: Column) -> Column:
    return concat_ws("#", array_join(labels, "."), "path").cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per rule key, with a `fit` struct that sorts by rule precedence."""
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    deduplicated = valid_rules.groupBy(
        _ascii_lower(text_column("host")).alias("host"), text_column("path")
    ).agg(F.max("verdict").alias("verdict"))
    rule = concat("host", "path")
    depth = size(_reversed_host_labels()).alias("depth")
    rule_struct = struct(
        length(rule).alias("length"), depth, rule.alias("rule"), "verdict"
    )
    return deduplicated.select(
        _key(_reversed_host_labels()).alias("key"), rule_struct.alias("fit")
    )


def _generate_probes(host_paths: DataFrame, max_depth: int) -> DataFrame:
    with_labels = host_paths.withColumn(
        "labels", F.slice(_reversed_host_labels(), 1, max_depth)
    )
    keys = transform("labels", lambda _, i: _key(F.slice("labels", 1, i + 1)))
    return with_labels.select("host", "path", explode(keys).alias("key"))


def _assign_range_partitions(events: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each probe to its key's `range`, and replicate each rule to every range it overlaps.

    Probes that share a key, such as `com#/` for all .com home pages, are salted with a hash of the
    host and path to avoid skew.
    """
    key, is_probe = col("key"), isnull("fit")
    salt = pmod(xxhash64("host", "path"), _NUM_SALTS)
    sample = events.orderBy(xxhash64("key", "host")).limit(
        num_partitions * _SAMPLES_PER_RANGE
    )
    sampled_keys = sample.select(substring(key, 1, _BOUND_BYTES), salt).collect()
    bounds = sorted(map(tuple, sampled_keys))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    def find_partitions(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist())
        return pa.array(
            [bisect_right(bounds, salted_key) for salted_key in salted_keys], pa.int32()
        )

    partition_udf = arrow_udf(find_partitions, "int")
    first_partition = partition_udf(key, when(is_probe, salt).otherwise(-1))
    # 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with this prefix.
    last_partition = partition_udf(
        when(is_probe, key).otherwise(concat(key, lit(b"\xff"))), salt
    )
    return events.withColumn(
        "range", explode(sequence(first_partition, last_partition))
    )


def _match_innermost_rules(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Match each probe to the rule with the longest prefix of its key, dropping unmatched probes."""
    rule_stack = []
    for batch in batches:
        matched_indices, matched_rules = [], []
        for row_index, (key, rule) in enumerate(
            zip(batch["key"].to_pylist(), batch["fit"].to_pylist())
        ):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule:
                rule_stack.append((key, rule))
            elif rule_stack:
                matched_indices.append(row_index)
                matched_rules.append(rule_stack[-1][1])
        matched_probes = batch.select(["host", "path"]).take(
            pa.array(matched_indices, pa.int64())
        )
        yield matched_probes.append_column(
            "fit", pa.array(matched_rules, batch["fit"].type)
        )
