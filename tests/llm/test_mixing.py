"""Tests for source mixing targets and the splitting tree's sampling distributions."""

import re
from collections import Counter
from itertools import accumulate
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from jobloom.llm.mixing import (
    MixConfig,
    cycle_weights,
    mix_sources,
    count_sampled_words,
)
from jobloom.llm.queries import source_mix
from jobloom.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.llm.plain_mixing import reference_mix, reference_targets
from tests.llm.support import (
    make_dataframe,
    load_dataset_rows,
    make_edge_case_documents,
    prose,
    split_words,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import require_data_folder


def assert_mixed(report, input_rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, source, *_ in input_rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_targets(source_sizes)
    expected_docs = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in input_rows
    )
    assert Counter((row.doc_id, row.size) for row in report) == expected_docs
    for row in report:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in [copies * row.size for copies in range(4)]
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in source_sizes
    )


def test_sample_dataset_sources_meet_targets(spark):
    report_df = source_mix(spark, require_data_folder())
    report = report_df.collect()
    expected_mix = reference_mix(load_dataset_rows(), MixConfig())
    assert_mixed(report, load_dataset_rows())
    copy_counts = Counter(doc_id for _, doc_id in expected_mix)
    assert all(row.taken == copy_counts[row.doc_id] * row.size for row in report)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))


def test_mix_with_edge_cases_and_capped_sources_is_shuffled_and_partition_independent(
    spark,
):
    rows = [(n, prose(n, 5 + n % 30), "abcde"[n % 9 % 5]) for n in range(100, 700)]
    rows += [*make_edge_case_documents(), (8, "", "wordless")]
    docs_df = make_dataframe(spark, rows)
    config = MixConfig(block_words=500, shard_blocks=20)
    weights_df = cycle_weights(docs_df, (5, 2, 1))
    report = count_sampled_words(docs_df, weights_df, config).collect()
    assert_mixed(report, rows)

    mixed_df = mix_sources(docs_df.repartition(7), weights_df, config)
    assert mixed_df.select("row.*").columns == docs_df.columns
    mixed_rows = mixed_df.select("shard", "row.doc_id", "row.source").collect()
    reported_ids = [
        row.doc_id for row in report if row.size for _ in range(row.taken // row.size)
    ]
    assert Counter(row.doc_id for row in mixed_rows) == Counter(reported_ids)
    first_shard_sources = [row.source for row in mixed_rows if row.shard == 0]
    assert (
        sum(a != b for a, b in zip(first_shard_sources, first_shard_sources[1:]))
        > len(first_shard_sources) / 4
    )


@pytest.mark.parametrize("repeats", [3, 1500])
def test_rows_shards_and_order_match_reference_with_duplicates(spark, repeats):
    rows = [
        (n, prose(n, 5 + n % 30), ("a", "b", None)[n % 7 % 3], None, n)
        for n in range(400)
    ]
    rows += [(None, prose("repeated", 3), None, None, 1000 + n) for n in range(repeats)]
    docs_df = make_dataframe(spark, rows)
    config = MixConfig(block_words=100, shard_blocks=16)
    weights = [("a", 5.0), ("b", 2.0), (None, 1.0)]
    weights = spark.createDataFrame(weights, "source string, weight double")
    mixed_rows = (
        mix_sources(docs_df, weights, config)
        .select("shard", "row.doc_id", "row.n_chars")
        .collect()
    )
    assert [row[:2] for row in mixed_rows] == reference_mix(rows, config)
    assert max(Counter(row.n_chars for row in mixed_rows).values()) <= 3


def test_sources_without_weights_are_not_sampled(spark):
    docs_df = make_dataframe(
        spark, [(1, "one two", "a"), (2, "three four", "b"), (3, "five six", "c")]
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", None)], "source string, weight double"
    )
    sampled_words = {
        row.doc_id: row.taken
        for row in count_sampled_words(docs_df, weights_df).collect()
    }
    assert sampled_words == {1: 6, 2: 0, 3: 0}


def test_handles_empty_input(spark):
    docs_df = make_dataframe(spark, [])
    assert (
        count_sampled_words(docs_df, cycle_weights(docs_df, (5, 2, 1))).collect() == []
    )


def test_assigns_each_block_once_with_hypergeometric_shard_counts(spark):
    quotas = {"a": 3000, "b": 1, "c": 0, None: 7004}
    offsets = accumulate(quotas.values(), initial=0)
    roots = [
        (name, quota, offset) for (name, quota), offset in zip(quotas.items(), offsets)
    ]
    roots_df = spark.createDataFrame(roots, "source string, quota long, low long")
    assignments = assign_blocks_to_shards(
        roots_df, 10_005, shard_blocks=50, seed=0
    ).collect()
    expected_blocks = Counter(
        (name, block) for name, quota in quotas.items() for block in range(quota)
    )
    assert Counter((row.source, row.block) for row in assignments) == expected_blocks
    assert Counter(row.shard for row in assignments) == dict.fromkeys(
        range(200), 50
    ) | {200: 5}
    source_a_counts = np.bincount(
        [row.shard for row in assignments if row.source == "a"]
    )[:200]
    assert source_a_counts.var() == pytest.approx(50 * 0.3 * 0.7, rel=0.3)


@pytest.mark.parametrize(
    "population, marked, drawn", [(12, 5, 9), (4000, 1500, 300), (5, 5, 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    param_cols = (lit(n).cast("long") for n in (population, marked, drawn))
    samples = (
        spark.range(4000)
        .select(sample_hypergeometric(*param_cols, col("id")))
        .collect()
    )
    empirical_pmf = np.bincount([row[0] for row in samples], minlength=drawn + 1) / len(
        samples
    )
    combination_counts = [
        comb(marked, k) * comb(population - marked, drawn - k) for k in range(drawn + 1)
    ]
    expected_pmf = [count / comb(population, drawn) for count in combination_counts]
    assert np.abs(np.cumsum(empirical_pmf) - np.cumsum(expected_pmf)).max() < 0.03
