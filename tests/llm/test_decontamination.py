"""Tests for spaced-seed decontamination against brute-force alignment, using synthetic items."""

import random
import re

import pytest

from jobloom.llm.corpus import row_key
from jobloom.llm.decontamination import (
    OverlapRule,
    align_by_seeds,
    deduplicate_benchmark_items,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from jobloom.llm.queries import benchmark_leaks
from tests.llm.support import (
    make_dataframe,
    load_dataset_rows,
    make_edge_case_documents,
    prose,
)
from tests.support.plans import (
    job_group,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)
from tests.support.tables import assert_rows, require_data_folder

BENCHMARK_ITEM = prose("item", 30)


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps(text, item):
    doc_tokens, item = dict(enumerate(tokenize(text))), tokenize(item)
    window = min(15, len(item))
    return any(
        sum(
            doc_tokens.get(pos + shift) == item[pos]
            for pos in range(start, start + window)
        )
        >= window - window // 5 * (window >= 8)
        for shift in range(-len(item), len(doc_tokens))
        for start in range(len(item) - window + 1)
    )


@pytest.mark.parametrize("common_items", [0, 8])
def test_edited_and_truncated_passages_match_brute_force_with_shuffle_joins(
    spark, common_items
):
    rng = random.Random(4)
    shared_phrase = prose("opening", 9)
    items = [
        (length, prose(f"item {length}", length))
        for length in (2, 4, 7, 8, 10, 14, 15, 22)
    ]
    items += [
        (100 + n, f"{prose(-n, n % 3)} {shared_phrase} {prose(n, 4 + n)}")
        for n in range(10)
    ]
    docs = []
    for n in range(300):
        words = rng.choice(items)[1].split()
        for pos in rng.choices(range(len(words)), k=rng.randint(0, 5)):
            words[pos] = "other"
        padding = [prose(f"around {n}", rng.choice((0, 6)))]
        docs.append((n, " ".join(padding + words[rng.choice((0, 0, 2)) :] + padding)))
    expected = [
        (n, item_id)
        for n, text in docs
        for item_id, item in items
        if overlaps(text, item)
    ]
    assert 50 < len(expected) < 250

    rule = OverlapRule(common_items=common_items)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        overlaps_df = find_overlaps(
            make_dataframe(spark, docs), make_dataframe(spark, items, "benchmark"), rule
        )
        assert_rows(overlaps_df.select("doc_id", "item_id"), expected)


def test_flags_short_and_chinese_items_and_breaks_ties_by_smallest_id(spark):
    question = "What is the capital of Peru, please?"
    chinese = "下列哪一项最能说明光合作用对地球生命的重要性"
    items = [
        (1, question),
        (2, chinese),
        (None, f"{BENCHMARK_ITEM} c"),
        (5, f"{BENCHMARK_ITEM} a"),
        (4, f"{BENCHMARK_ITEM} b"),
    ]
    docs = [
        (1, f"Q: {question} A: Lima"),
        (2, "What is the capital of Chile, please?"),
        (5, BENCHMARK_ITEM),
    ]
    docs += [
        (3, f"今天的题目是{chinese.replace('最', '更')}请回答"),
        (4, "光合作用很重要"),
    ]
    flagged_df = flag_contaminated(
        make_dataframe(spark, docs), make_dataframe(spark, items, "benchmark")
    )
    assert_rows(
        flagged_df.select("doc_id", "item_id"),
        [(1, 1), (2, None), (3, 2), (4, None), (5, 4)],
    )


def test_common_phrase_does_not_explode_join_or_shuffle_corpus_by_seed(spark):
    def make_question(seed, length):
        return f"{prose(f'a{seed}', length)} which of the following is {prose(f'b{seed}', length)}"

    items_df = deduplicate_benchmark_items(
        make_dataframe(
            spark, [(n, make_question(n, 10)) for n in range(300)], "benchmark"
        )
    )
    docs_df = make_dataframe(
        spark, [(n, make_question(-n, 500)) for n in range(1, 301)]
    ).select(row_key(), "text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), job_group(
        spark
    ) as group:
        assert align_by_seeds(docs_df, items_df, OverlapRule()).count() < 900
    assert count_shuffled_rows(spark, group) < 300 * 1000 / 3


def test_flags_only_contaminated_documents_in_sample_dataset(spark):
    def extract_ngrams(text):
        tokens = tokenize(text)
        return set(zip(*(tokens[offset:] for offset in range(12))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for _, text in load_dataset_rows("benchmark"))
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text, *_ in load_dataset_rows()
    ]
    flagged_df = benchmark_leaks(spark, require_data_folder())
    assert_rows(flagged_df.select("doc_id", "contaminated"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(flagged_df))


def test_handles_edge_case_documents_and_items(spark):
    trailing_match_doc = (
        20,
        f"{prose('before', 40_000)} {BENCHMARK_ITEM.upper().replace(' ', ', ')}",
    )
    docs_df = make_dataframe(
        spark,
        [
            *make_edge_case_documents(),
            trailing_match_doc,
            (6, BENCHMARK_ITEM),
            (6, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ],
    )
    items = [
        (None, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (8, f"{BENCHMARK_ITEM}!"),
        (1, None),
        (2, ""),
        (3, "?!"),
    ]
    benchmark_df = make_dataframe(spark, items, "benchmark")
    spans_df = find_overlaps(docs_df, benchmark_df).select(
        "doc_id", "item_id", "start", "length", "matched"
    )
    assert_rows(
        spans_df, [(20, 8, 40_000, 30, 30), *((n, 8, 0, 30, 30) for n in (6, 6, None))]
    )

    expected_clean = [(row[0], False) for row in make_edge_case_documents()]
    flagged_df = flag_contaminated(docs_df, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert_rows(flagged_df, expected_clean + [(n, True) for n in (20, 6, 6, None)])
    assert_rows(
        drop_contaminated(docs_df, benchmark_df),
        make_dataframe(spark, make_edge_case_documents()).collect(),
    )


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        make_dataframe(spark, []),
        make_dataframe(spark, [(1, BENCHMARK_ITEM)], "benchmark"),
    ).isEmpty()
    assert (
        drop_contaminated(
            make_dataframe(spark, [(1, BENCHMARK_ITEM)]),
            make_dataframe(spark, [], "benchmark"),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("11111",))
