"""Model tests: test-set quality on the largest tables, and valid output on edge-case tables."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from jobloom.models import classifiers, forecast, salary, segments, topics
from jobloom.operators.counting import RowCounter
from tests.support.brute_force import (
    latest_parsed_details,
    flatten_posting,
    skills_by_url,
)
from tests.support.plain import group_by_key, posting_key, parse_iso_date, word_key
from tests.support.samples import pay, record, table
from tests.support.tables import assert_rows


def expected_split(url, label):
    held_out = posting_key(url).endswith(("0", "5"))
    return "unlabelled" if label is None else "test" if held_out else "train"


def accuracy_gain_over_baseline(result, label_col, prediction_col):
    pdf = result.toPandas()
    test = pdf[pdf.split == "test"]
    majority_class = pdf[pdf.split == "train"][label_col].mode()[0]
    return (test[label_col] == test[prediction_col]).mean() - (
        test[label_col] == majority_class
    ).mean()


def test_category_accuracy(spark, large_tables):
    result = classifiers.category_model(spark, large_tables.path)
    assert accuracy_gain_over_baseline(result, "category", "predicted_category") >= 0.25


def test_category_model_handles_edge_cases(spark, odd_tables):
    result = classifiers.category_model(spark, odd_tables.path)
    expected = [
        (p.job_url, expected_split(p.job_url, p.category), p.category)
        for p in odd_tables["job_postings"]
    ]
    assert_rows(result.select("job_url", "split", "category"), expected)
    train_labels = {category for _, split, category in expected if split == "train"}
    assert all(
        r.predicted_category in train_labels and 0 <= r.confidence <= 1
        for r in result.collect()
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [record("u5", category="Held out", job_title="a"), record("u2")]
    untrained_df = classifiers.predict_categories(table(spark, "job_postings", rows))
    assert {row[-2:] for row in untrained_df.collect()} == {(None, None)}
    rows.append(record("u1", category="Learnt"))
    single_label_df = classifiers.predict_categories(table(spark, "job_postings", rows))
    assert {row[-2:] for row in single_label_df.collect()} == {("Learnt", 1.0)}


def test_seniority_accuracy(spark, large_tables):
    result = classifiers.seniority_model(spark, large_tables.path)
    assert (
        accuracy_gain_over_baseline(result, "seniority_level", "predicted_level")
        >= 0.15
    )


def test_seniority_model_handles_edge_cases(spark, odd_tables):
    levels = {
        level: level for level in ("Entry level", "Associate", "Mid-Senior level")
    }
    level_by_url = {
        url: levels.get(page.criterion("seniority level"))
        for url, page in latest_parsed_details(odd_tables).items()
        if page.description
    }
    result = classifiers.seniority_model(spark, odd_tables.path)
    expected = [
        (url, expected_split(url, level), level) for url, level in level_by_url.items()
    ]
    assert_rows(result.drop("predicted_level"), expected)
    assert {row.predicted_level for row in result.collect()} <= set(levels)


def test_hype_model_auc(spark, large_tables):
    rows = (
        classifiers.hype_title_model(spark, large_tables.path)
        .where("split = 'test'")
        .collect()
    )
    pos_scores, neg_scores = (
        [r.hype_score for r in rows if r.label is label] for label in (True, False)
    )
    assert (
        np.mean([(a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores])
        >= 0.85
    )


def test_hype_labels_use_majority_vote_in_session_with_observed_metrics(
    spark, odd_tables
):
    RowCounter().watch(spark.range(1)).collect()
    posting_counts = Counter(
        word_key(posting.job_title) for posting in odd_tables["job_postings"]
    )
    ratings = group_by_key(
        odd_tables["title_labels"], lambda row: word_key(row.job_title)
    )
    expected = []
    for key in {*posting_counts, *ratings} - {None}:
        votes = Counter(row.is_hype for row in ratings[key])
        label, split = None, "unlabelled"
        if votes[True] != votes[False]:
            label = votes[True] > votes[False]
            split = "train" if min(row.label_id for row in ratings[key]) % 5 else "test"
        expected.append((key, posting_counts[key], label, split))
    result = classifiers.hype_title_model(spark, odd_tables.path)
    assert_rows(result.where("hype_score BETWEEN 0 AND 1").drop("hype_score"), expected)


@pytest.mark.parametrize("verdict", [True, False])
def test_hype_scores_when_all_raters_agree(spark, verdict):
    labels = table(
        spark, "title_labels", [(1, "a", "r", verdict), (2, "b", "r", verdict)]
    )
    scores = classifiers.score_hype(labels, table(spark, "job_postings", [])).collect()
    assert [row.hype_score for row in scores] == [float(verdict)] * 2


def test_salary_error_is_below_baseline(spark, large_tables):
    pdf = salary.salary_model(spark, large_tables.path).toPandas()
    pdf["country"] = pdf.job_url.map(
        {p.job_url: p.country for p in large_tables["job_postings"]}
    )
    median_pay = (
        pdf[pdf.split == "train"].groupby(["country", "currency"]).actual_pay.median()
    )
    test = pdf[pdf.split == "test"].merge(median_pay.rename("usual").reset_index())
    model_error, baseline_error = (
        np.log(test[c] / test.actual_pay).abs().median()
        for c in ("predicted_pay", "usual")
    )
    assert model_error <= 0.85 * baseline_error


def test_salary_model_handles_edge_cases(spark, odd_tables):
    pay_by_url, train_counts = {}, Counter()
    for p in odd_tables["job_postings"]:
        low, high, currency = flatten_posting(p)[6:9]
        if None not in (low, high, currency) and 10_000 <= low <= high:
            pay_by_url[p.job_url] = currency, (low + high) / 2
            train_counts[p.country, currency] += (
                p.country is not None and expected_split(p.job_url, 1) == "train"
            )
    ranked_markets = sorted(
        +train_counts, key=lambda market: (-train_counts[market], market[1])
    )
    currency_by_country = dict(reversed(ranked_markets))
    expected = []
    for p in odd_tables["job_postings"]:
        currency, amount = pay_by_url.get(
            p.job_url, (currency_by_country.get(p.country), None)
        )
        expected.append(
            (p.job_url, expected_split(p.job_url, amount), currency, amount)
        )
    result = salary.salary_model(spark, odd_tables.path)
    assert_rows(result.drop("predicted_pay"), expected)
    for row in result.collect():
        assert (
            row.predicted_pay is None
            if row.currency is None
            else 0 < row.predicted_pay < np.inf
        )


def test_salary_predictions_in_markets_without_training_data(spark):
    rows = [
        record("a1", country="Peru", salary=pay(20_000, 20_000)),
        record("b5", country="Chad", salary=pay(30_000, 30_000)),
        record("c5", salary=pay(40_000, 40_000, "EUR")),
        record("d1", country="Peru"),
        record("e1", country="Chad"),
    ]

    def predict(postings):
        result = salary.predict_pay(table(spark, "job_postings", postings))
        return result.select("job_url", "currency", "predicted_pay")

    currencies = {"a1": "USD", "b5": "USD", "c5": "EUR", "d1": "USD", "e1": None}
    assert_rows(
        predict(rows), [(url, c, c and 20_000.0) for url, c in currencies.items()]
    )
    assert_rows(predict(rows[1:3]), [("b5", "USD", None), ("c5", "EUR", None)])


@pytest.mark.parametrize("size", ["large_tables", "odd_tables"])
def test_segments_have_low_inertia_and_correct_centroid_distances(spark, request, size):
    tables = request.getfixturevalue(size)
    pdf = segments.posting_segments(spark, tables.path).toPandas()
    pdf = pdf.set_index("job_url").sort_index()
    mentions = pd.Series(skills_by_url(tables)).explode().dropna()
    vectors = pd.get_dummies(mentions).groupby(level=0).sum()
    assert list(pdf.index) == list(vectors.index) and pdf.segment.between(0, 11).all()

    centroids = vectors.groupby(pdf.segment).mean()
    assigned_sq_dist = ((vectors - centroids.loc[pdf.segment].values) ** 2).sum(axis=1)
    min_sq_dist = np.min(
        [((vectors - c) ** 2).sum(axis=1) for c in centroids.values], axis=0
    )
    assert (pdf.skill_count == vectors.sum(axis=1)).all()
    assert np.allclose(pdf.squared_distance, assigned_sq_dist)
    assert (
        assigned_sq_dist.sum() <= 0.85 * ((vectors - vectors.mean()) ** 2).values.sum()
    )
    assert (assigned_sq_dist <= min_sq_dist + 1e-9).mean() >= 0.98


def test_forecast_error_is_below_baseline(spark, large_tables):
    rows = forecast.demand_forecast(spark, large_tables.path).collect()
    counts = Counter(
        (p.category, parse_iso_date(p.posted_date))
        for p in large_tables["job_postings"]
    )
    start = min(row.forecast_day for row in rows)
    assert len(rows) == 28 * len({category for category, _ in counts} - {None})
    assert all(row.actual == counts[row[:2]] for row in rows)

    def trailing_mean(category):
        return (
            sum(counts[category, start - timedelta(lag)] for lag in range(1, 29)) / 28
        )

    baseline_error = sum(abs(row.actual - trailing_mean(row.category)) for row in rows)
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 0.8 * baseline_error


def test_horizon_data_does_not_leak_into_forecast(spark):
    def run_forecast(*observations):
        days = [
            (category, str(date(2025, 1, 1) + timedelta(day)))
            for category, day in observations
        ]
        rows = [
            record("u", category=category, posted_date=day) for category, day in days
        ]
        result = forecast.forecast_demand(table(spark, "job_postings", rows)).collect()
        return {row[:2]: row.forecast for row in result}

    history = [("falling", 0)] * 50 + [
        ("falling", 9),
        ("one day", 32),
        ("ancient", -400_000),
    ]
    baseline = run_forecast(*history, ("new", 60))
    assert len(baseline) == 3 * 28 and all(
        0 <= value < 50 for value in baseline.values()
    )
    assert run_forecast(*history, *[("falling", 33), ("new", 60)] * 9) == pytest.approx(
        baseline
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(3)
    vocabularies = {
        name: [f"{name}{n}" for n in range(30)] for name in ("oven", "sail", "loom")
    }
    rows = [
        record(
            "u",
            category=name,
            description=f"We offer fruit.{' '.join(rng.sample(words, 9))}",
        )
        for name, words in vocabularies.items()
        for _ in range(300)
    ]
    rows += [
        record("u", category="oven", description=text)
        for text in (None, "?", "We offer fruit.")
    ]
    report = topics.discover_topics(
        table(spark, "job_postings", rows), topics=6
    ).collect()
    assert [(row.category, row.postings) for row in report if row.topic is None] == [
        ("oven", 3)
    ]
    topic_rows = [row for row in report if row.topic is not None]
    for name, category_rows in group_by_key(
        topic_rows, lambda row: row.category
    ).items():
        matching = [
            r
            for r in category_rows
            if set(r.top_words.split(", ")) <= set(vocabularies[name])
        ]
        assert sum(row.weight for row in category_rows) == pytest.approx(1)
        assert (
            sum(row.weight for row in matching) > 0.8
            and max(r.lift for r in matching) > 2
        )
    assert len(topic_rows) == 3 * 6


def test_every_description_gets_topics_regardless_of_vocabulary_size(spark):
    texts = [" ".join(f"w{n}x{k}" for k in range(1 + n % 2 * 49)) for n in range(1000)]
    postings = table(
        spark, "job_postings", [record("u", description=text) for text in texts]
    )
    report = topics.discover_topics(postings, topics=2).collect()
    assert sorted((row.topic, row.postings) for row in report) == [(0, 1000), (1, 1000)]
