"""Test generic operators against brute force, using input that triggers their large-data paths."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, sha2, spark_partition_id, when

from jobloom.operators import keyed
from jobloom.operators.asof import asof_join_forward
from jobloom.operators.components import connected_components
from jobloom.operators.itemsets import frequent_itemsets
from jobloom.operators.numbering import number_rows, running_total
from jobloom.operators.quantiles import (
    exact_quantiles,
    histogram,
    lookup_values_at_positions,
)
from tests.support.plain import components, group_by_key
from tests.support.plans import get_final_plan, settings
from tests.support.tables import assert_rows


@pytest.fixture
def rng():
    return random.Random(11)


def test_lookup_join_allows_skew_optimization_unlike_plain_join(spark):
    key = when(col("id") < 100_000, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 120_000, 1, 12).select(
        key, sha2(col("id").cast("string"), 256).alias("v")
    )
    counts = df.groupBy("key").count()
    small_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(spark, small_cluster_conf):
        lookup_plan, plain_plan = (
            get_final_plan(joined.groupBy("key").agg(F.max("count"), F.max("v")))
            for joined in (
                keyed.lookup_join(df, counts, ["key"]),
                df.join(counts, "key", "left"),
            )
        )
    assert "skew=true" in lookup_plan and "skew=true" not in plain_plan


def test_broadcast_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", 500)
    df = spark.range(1000)
    small_df = spark.range(5)
    large_df = spark.range(200)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_final_plan(
            df.join(keyed.broadcast_if_small(small_df), "id")
        )
        assert "Broadcast" not in get_final_plan(
            df.join(keyed.broadcast_if_small(large_df), "id")
        )


@pytest.mark.parametrize("wanted", [0, 5, 3000])
def test_fixed_size_bloom_filter_handles_any_key_count(spark, monkeypatch, wanted):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", 500)
    monkeypatch.setattr(keyed, "FILTER_WORDS", 512)
    keys = spark.range(wanted * 9).select((col("id") % wanted).alias("id"))
    matched_ids = {
        row.id
        for row in keyed.bloom_filter_include(spark.range(20_000), keys).collect()
    }
    assert set(range(wanted)) <= matched_ids and len(matched_ids) <= 1.2 * wanted


def test_running_totals_restart_in_each_group(spark):
    df = spark.range(3000).withColumn("group", least(col("id") % 5, lit(1)))
    actual = running_total(df, "total", col("id"), ["id"], ["group"]).select(
        "id", "total"
    )
    groups = [n for n in range(3000) if n % 5], range(0, 3000, 5)
    assert_rows(
        actual, [row for group in groups for row in zip(group, accumulate(group))]
    )


def test_connected_components_of_long_chains_and_large_groups(spark, rng):
    chain = [(node + step, node) for node in range(1500) for step in (0, 1)]
    large_group = [(node, -1) for node in range(2000, 5000)]
    random_members = [
        (rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(450)
    ]
    members = chain + large_group + random_members
    groups = group_by_key(members, lambda member: member[1]).values()
    edges = [(group[0][0], node) for group in groups for node, _ in group]
    expected = {
        frozenset(c)
        for c in components({n for n, _ in members}, edges).values()
        if len(c) > 1
    }

    actual = connected_components(
        spark.createDataFrame(members, "node int, group int")
    ).collect()
    by_component = group_by_key(actual, lambda row: row.component).values()
    assert {frozenset(row.node for row in rows) for rows in by_component} == expected
    assert len(actual) == sum(map(len, expected))


def test_row_numbering_spans_partitions(spark, rng):
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), n)
        for n in rng.sample(range(9999), 3000)
    ]
    expected = [
        (*row, number)
        for group in group_by_key(rows, lambda row: row[0]).values()
        for number, row in enumerate(sorted(group, key=lambda row: -row[1]), 1)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.createDataFrame(rows, "key string, value int")
        numbered = number_rows(df, "number", [desc("value")], by=["key"])
    assert_rows(numbered, expected)
    assert (
        numbered.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 2
    )


def test_exact_quantiles_and_position_lookup(spark, rng):
    values = {
        "wide": [rng.uniform(-1e9, 1e9) for _ in range(5000)],
        "tied": [float(rng.choice([-1, 0, 0, 0, 7])) for _ in range(15_000)],
        "pair": [1.0, 2.0],
        None: [5.0],
    }
    pairs = [(key, value) for key, group in values.items() for value in [*group, None]]
    df = spark.createDataFrame(pairs, "key string, value double")
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "most": 1.0}
    assert_rows(
        exact_quantiles(df, ["key"], "value", probabilities),
        [
            (k, len(v), *np.quantile(v, list(probabilities.values())).tolist())
            for k, v in values.items()
        ],
    )
    positions = [
        (key, pos)
        for key in ("wide", "tied")
        for pos in (0, 4095, 4096, len(values[key]) - 1)
    ]
    positions_df = spark.createDataFrame(positions, "key string, position bigint")
    assert_rows(
        lookup_values_at_positions(
            positions_df, histogram(df, ["key"], "value"), ["key"], "value"
        ),
        [(key, pos, sorted(values[key])[pos]) for key, pos in positions],
    )


def test_as_of_join(spark, rng):
    rows, events = (
        [(rng.choice("aaab"), rng.randrange(-200, 200), n) for n in range(size)]
        for size in (400, 60)
    )

    def find_next_event(key, ts):
        return min(
            (e[1:] for e in events if e[0] == key and 0 <= e[1] - ts <= 10),
            default=None,
        )

    expected = [(key, ts, n, find_next_event(key, ts)) for key, ts, n in rows]
    left, right = (
        spark.createDataFrame(t, "key string, at int, n int") for t in (rows, events)
    )
    actual = asof_join_forward(left, right, "key", "at", within=10).collect()
    assert sorted(actual, key=lambda row: row.n) == expected


def test_frequent_itemsets_apply_min_support_per_group(spark, rng):
    baskets = [
        (key, sorted(rng.sample("abcdefgh", rng.randint(1, 7))))
        for key in "x" * 200 + "y" * 9
    ]
    group_sizes = Counter(key for key, _ in baskets)
    counts = Counter(
        (key, itemset)
        for key, items in baskets
        for n in range(8)
        for itemset in combinations(items, n + 1)
    )
    expected = [
        (key, list(itemset), count, count / group_sizes[key])
        for (key, itemset), count in counts.items()
        if count >= 2 and 10 * count >= group_sizes[key]
    ]
    df = spark.createDataFrame(baskets, "key string, items array<string>")
    assert_rows(frequent_itemsets(df, ["key"], "items", 2, 0.1), expected)
