"""Test repetition rules against hand-computed values and Python and SQL references.

The reference implementations compare n-grams as text.
"""

import random
from collections import Counter

from jobloom.llm.__main__ import main
from jobloom.llm.queries import repetition_rules
from jobloom.llm.repetition import RepetitionRules, measure_repetition
from tests.llm.support import (
    assert_matches_sql,
    make_dataframe,
    make_edge_case_documents,
    prose,
    split_words,
    write_tables,
)
from tests.support.tables import assert_rows, require_data_folder


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]

    def duplicate_indices(items):
        first_seen = {}
        return [i for i, item in enumerate(items) if first_seen.setdefault(item, i) < i]

    def ngrams(n):
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    def covered_words(starts, n):
        return [
            words[i]
            for i in {start + offset for start in starts for offset in range(n)}
        ]

    ngram_counts = Counter(ngrams(8))
    char_count = sum(map(len, words))
    repeated_word_count = len(
        covered_words(
            [i for i, ngram in enumerate(ngrams(8)) if ngram_counts[ngram] > 1], 8
        )
    )
    dup_line_chars = sum(
        len(word) for i in duplicate_indices(lines) for word in split_words(lines[i])
    )
    dup_ngram_chars = {
        n: sum(map(len, covered_words(duplicate_indices(ngrams(n)), n)))
        for n in range(5, 11)
    }
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    within_limits = 5 * dup_line_chars <= char_count and all(
        100 * dup_ngram_chars[n] <= (20 - n) * char_count for n in dup_ngram_chars
    )
    counts = (
        len(words),
        char_count,
        sum(c in "#*$%&|<>" for c in text or ""),
        len(duplicate_indices(lines)),
        repeated_word_count,
    )
    return (
        *counts,
        dup_line_chars,
        *dup_ngram_chars.values(),
        base_failed,
        within_limits and not base_failed,
    )


def test_repetitive_and_edge_case_texts_match_python_reference(spark):
    rng, phrases = random.Random(3), [prose(n, 1 + n % 12) for n in range(40)] + [
        "#",
        "a & b",
    ]
    texts = [
        "".join(
            rng.choice(phrases) + rng.choice("  \n") for _ in range(rng.randint(1, 25))
        )
        for _ in range(300)
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text, *_ in rows]
    assert 50 < sum(row[-1] for row in expected) < 250
    assert_rows(measure_repetition(make_dataframe(spark, rows)), expected)


def test_dataset_documents_match_sql(spark):
    assert_matches_sql(
        spark, repetition_rules, "documents", require_data_folder("sf0.001")
    )


def test_edge_case_documents_match_sql(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        (8, "a " * 30),
        (9, "x y\nx y\r\nx y\n \n \nx  y"),
        (10, "a b c d"),
    ]
    assert_matches_sql(
        spark, repetition_rules, "documents", write_tables(tmp_path, documents=rows)
    )


def test_counts_and_verdicts_match_hand_computed_values(spark):
    phrase = "a b c d e f g hé"
    rows = [
        (1, f"{phrase} # {phrase}\n<x>\n<x>"),
        (2, prose(2, 20)),
        (3, prose(3, 19)),
        (4, "\n".join(f"{prose(n, 3)}\nClick here now" for n in range(9))),
        (5, None),
    ]
    metrics_by_id = {
        row.doc_id: row
        for row in measure_repetition(make_dataframe(spark, rows)).collect()
    }
    assert (
        metrics_by_id[1][1:7] == (19, 25, 5, 1, 16, 3)
        and metrics_by_id[1].dup_8gram_chars == 9
    )
    assert set(metrics_by_id[5][1:-2]) == {0}
    verdicts = [
        (metrics_by_id[n].base_failed, metrics_by_id[n].kept) for n in (2, 3, 4, 5)
    ]
    assert verdicts == [(False, True), (True, False), (False, False), (True, False)]


def test_ngrams_do_not_span_or_match_across_documents(spark):
    docs_df = make_dataframe(spark, [(n, "a b c") for n in range(9)]).coalesce(1)
    rules = RepetitionRules(min_words=1, repeat_window=2, ngram_limits={4: 0})
    assert all(row.kept for row in measure_repetition(docs_df, rules).collect())


def test_empty_input_returns_no_rows(spark):
    assert measure_repetition(make_dataframe(spark, [])).collect() == []


def test_cli_writes_results_to_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("jobloom.llm.__main__.build_session", lambda: spark)
    folder = write_tables(tmp_path, documents=[(1, "too short")])
    main(["repetition_rules", f"--tables={folder}", f"--output={folder}/out"])
    assert spark.read.parquet(f"{folder}/out").select("doc_id", "kept").collect() == [
        (1, False)
    ]
