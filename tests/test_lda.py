"""Tests for the LDA topic model, including parity with MLlib. The documents are synthetic."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from jobloom.models import lda, topics
from jobloom.sources.storage import checkpoint
from tests.support.samples import record, table

NUM_TERMS = 60


@pytest.mark.parametrize("documents", [1, 300])
def test_topics_match_mllib_with_same_seed(spark, documents):
    rng = random.Random(5)
    vocabs = [range(0, 25), range(20, 45), range(40, NUM_TERMS)]
    corpus = [
        Counter(rng.choices(vocabs[n % 3], k=rng.randint(1, 40)))
        for n in range(documents)
    ]
    rows = [(Vectors.sparse(NUM_TERMS, dict(term_counts)),) for term_counts in corpus]
    session = spark.newSession()
    # Use a batch size small enough to split repeated samples of some documents across two batches.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    df = checkpoint(session.createDataFrame(rows, ["features"]).repartition(3))

    model = lda.fit_topics(df, NUM_TERMS, topics=4, passes=6, seed=11)
    expected = LDA(
        k=4, maxIter=6, subsamplingRate=1.0, learningOffset=1.0, seed=11
    ).fit(df)
    assert model.weights == pytest.approx(expected.topicsMatrix().toArray().T, rel=1e-7)
    assert model.prior == pytest.approx(
        expected.estimatedDocConcentration().toArray(), rel=1e-7
    )
    assert model.heaviest_terms(8) == [
        r.termIndices for r in expected.describeTopics(8).collect()
    ]
    scored = expected.transform(lda.with_topic_mix(df, model)).collect()
    assert len(scored) == documents
    assert all(
        r.mix == pytest.approx(list(r.topicDistribution), abs=1e-7) for r in scored
    )


def test_descriptions_are_processed_in_blocks(spark, monkeypatch):
    block_count = spark.sparkContext.accumulator(0)
    doc_count = spark.sparkContext.accumulator(0)
    infer_weights = lda._settled_weights

    def spy_infer_weights(block, prior, initial_weights):
        block_count.add(1)
        doc_count.add(len(block.lengths))
        return infer_weights(block, prior, initial_weights)

    monkeypatch.setattr(lda, "_settled_weights", spy_infer_weights)
    rows = [record("u", description=f"a{n % 31} b{n % 37}") for n in range(1000)]
    report_df = topics.discover_topics(
        table(spark, "job_postings", rows).coalesce(1), topics=2
    )
    assert [row.postings for row in report_df.collect()] == [1000, 1000]
    # Expect one block per training pass (20 passes, each sampling about 63% of the descriptions)
    # and one block for scoring.
    assert block_count.value == 21 and doc_count.value == pytest.approx(
        20 * 632 + 1000, rel=0.03
    )


def test_inference_on_long_documents_uses_bounded_memory():
    rng = np.random.default_rng(3)
    likelihoods = rng.random((10, 40_000))
    lengths = [500] * 2000 + [40_000, 1]
    terms = pa.array([rng.choice(40_000, length, replace=False) for length in lengths])
    counts = pa.array([np.ones(length) for length in lengths])
    prior = np.full(10, 1e6)
    tracemalloc.start()
    try:
        blocks = lda._iter_blocks(terms, counts, likelihoods)
        weights = np.hstack(
            [lda._settled_weights(block, prior, np.ones(10)) for block in blocks]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert weights.sum(axis=0) - prior.sum() == pytest.approx(lengths)
    assert peak_bytes < 30 << 20


def test_requires_at_least_two_topics(spark):
    postings_df = table(
        spark, "job_postings", [record("u", description=f"w{n}") for n in range(9)]
    )
    with pytest.raises(ValueError, match="two topics"):
        topics.discover_topics(postings_df, topics=1)
