"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Each pass is one Spark job: tasks compute each document's expected topic-term counts, and Spark sums
them by term. MLlib's `LDA` processes one document at a time, while tasks here vectorize over
thousands. The priors, step sizes and random draws match, so a seed gives the same topics in both.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    unwrap_udt,
)

from jobloom.functions.columns import evaluate_once

# Target number of matrix cells (document terms times topics) that a task processes at once.
_BLOCK_CELLS = 1 << 18

# A document has converged once the mean absolute change in its topic weights is at most this.
_TOLERANCE = 1e-3
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51

# Scoring uses the same initial weights regardless of the training seed. This value matches MLlib.
_SCORING_SEED = 1_421_925_485


class TopicModel(NamedTuple):
    """Dirichlet parameters: the topic-term `weights` and the document-topic `prior`."""

    weights: np.ndarray
    prior: np.ndarray

    def heaviest_terms(self, count: int) -> list[list[int]]:
        """Return the indices of each topic's top `count` terms, by descending weight."""
        return np.argsort(-self.weights, axis=1, kind="stable")[:, :count].tolist()

    def likelihoods(self) -> np.ndarray:
        """Return the geometric mean of each term's probability in each topic."""
        return _exp_digamma(self.weights) / _exp_digamma(
            self.weights.sum(axis=1, keepdims=True)
        )


def fit_topics(
    vectors: DataFrame, vocab_size: int, topics: int, passes: int, seed: int
) -> TopicModel:
    """Fit an LDA model on materialized `features`: non-empty sparse vectors of size `vocab_size`.

    Each pass samples the documents with replacement, using a sampling fraction of 1.
    """
    if topics < 2:
        raise ValueError(f"A model needs at least two topics, not {topics}.")
    spark = vectors.sparkSession
    num_partitions = vectors.rdd.getNumPartitions()
    rng = spark._jvm.java.util.Random(seed)
    documents = vectors.select(
        monotonically_increasing_id().alias("id"), *_term_counts()
    )
    weights = _sample_initial_weights(
        spark, rng.nextLong(), topics * vocab_size
    ).reshape(topics, vocab_size)
    model = TopicModel(weights, np.full(topics, 1 / topics))
    steps = 0
    for _ in range(passes):
        sampled_docs = documents.sample(True, 1.0, rng.nextLong())
        if sampled_docs.isEmpty():
            continue
        base_seed = rng.nextLong()
        initial_weights = [
            _sample_initial_weights(spark, base_seed + n, topics)
            for n in range(num_partitions)
        ]
        counts, log_mix = _compute_expectations(sampled_docs, model, initial_weights)
        steps += 1
        learning_rate = (_LEARNING_OFFSET + steps) ** -_LEARNING_DECAY
        weights = (1 - learning_rate) * model.weights + learning_rate * (
            counts + 1 / topics
        )
        model = TopicModel(weights, _update_prior(model.prior, log_mix, learning_rate))
    return model


def with_topic_mix(vectors: DataFrame, model: TopicModel) -> DataFrame:
    """Add `mix`, an array holding each document's topic distribution."""
    likelihoods = model.likelihoods()
    prior = model.prior
    start = _sample_initial_weights(vectors.sparkSession, _SCORING_SEED, len(prior))

    @arrow_udf("array<double>")
    def infer_topic_mix(terms: pa.Array, counts: pa.Array) -> pa.Array:
        blocks = _iter_blocks(terms, counts, likelihoods)
        weights = np.hstack([_settled_weights(block, prior, start) for block in blocks])
        return _to_list_array(weights / weights.sum(axis=0))

    return vectors.withColumn("mix", evaluate_once(infer_topic_mix(*_term_counts())))


def _term_counts() -> tuple[Column, Column]:
    vector = unwrap_udt("features")
    return vector["indices"].alias("terms"), vector["values"].alias("counts")


def _sample_initial_weights(spark: SparkSession, seed: int, size: int) -> np.ndarray:
    """Sample initial weights from a gamma distribution with mean 1 and standard deviation 0.1."""
    jvm = spark._jvm
    # Py4J would pass a small seed as an int, which yields a different sequence from the same long.
    seed_parts = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_parts[0], seed_parts[1] = (
        np.array([seed >> 32, seed & 0xFFFFFFFF]).astype(np.int32).tolist()
    )
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(seed_parts)
    basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(jvm, "breeze.stats.distributions.Gamma")(100.0, 0.01, basis)
    return np.array(gamma.sample(size).mkString(" ").split(), dtype=float)


def _compute_expectations(
    sampled_docs: DataFrame, model: TopicModel, initial_weights: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step, returning expected topic-term counts and mean log topic proportions.

    `initial_weights` holds one vector per partition, used to initialize all of its documents.
    """
    (topics, size), prior = model.weights.shape, model.prior
    broadcast = sampled_docs.sparkSession.sparkContext.broadcast(
        (model.likelihoods(), initial_weights)
    )

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likelihoods = broadcast.value[0]
        start = broadcast.value[1][TaskContext.get().partitionId()]
        # One column per term, plus two for the summed log topic proportions and the sample count.
        sums = np.zeros((topics, size + 2))
        for batch in batches:
            _, first_indices, draws = np.unique(
                batch["id"], return_index=True, return_counts=True
            )
            unique_docs = batch.take(first_indices)
            for block in _iter_blocks(
                unique_docs["terms"], unique_docs["counts"], likelihoods
            ):
                weights = _settled_weights(block, prior, start)
                block_draws = draws[block.rows]
                expected_counts = block.likelihoods * _exp_digamma(weights).repeat(
                    block.lengths, axis=1
                )
                expected_counts *= _safe_ratio(
                    block.counts * block_draws.repeat(block.lengths),
                    expected_counts.sum(axis=0),
                )
                for topic in range(topics):
                    sums[topic, :size] += np.bincount(
                        block.terms, expected_counts[topic], size
                    )
                log_mix = _digamma(weights) - _digamma(weights.sum(axis=0))
                sums[:, size] += (log_mix * block_draws).sum(axis=1)
                sums[:, size + 1] += block_draws.sum()
        nonzero_cols = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            {"term": nonzero_cols, "sums": _to_list_array(sums[:, nonzero_cols])}
        )

    try:
        by_term = sampled_docs.mapInArrow(
            compute_stats, "term bigint, sums array<double>"
        ).groupBy("term")
        totals = by_term.agg(*(F.sum(col("sums")[n]) for n in range(topics))).toArrow()
    finally:
        broadcast.destroy()
    sums = np.zeros((topics, size + 2))
    sums[:, totals["term"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return sums[:, :size], sums[:, size] / sums[:, size + 1]


def _update_prior(
    prior: np.ndarray, log_mix: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior if the result is positive."""
    gradient = log_mix - _digamma(prior) + _digamma(prior.sum())
    curvature = _trigamma(prior)
    shift = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated_prior = prior + learning_rate * (gradient - shift) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


class _Block(NamedTuple):
    """Flattened terms for a slice of `rows` in a batch. `likelihoods` has one column per term."""

    rows: slice
    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    likelihoods: np.ndarray


def _iter_blocks(
    terms: pa.Array, counts: pa.Array, likelihoods: np.ndarray
) -> Iterator[_Block]:
    """Split a batch into consecutive blocks exceeding `_BLOCK_CELLS` by less than one document."""
    lengths = terms.value_lengths().to_numpy().astype(np.intp)
    _, offsets = np.unique(
        lengths.cumsum() * len(likelihoods) // _BLOCK_CELLS, return_index=True
    )
    for start, end in pairwise([*offsets, len(lengths)]):
        rows = slice(start, end)
        term_ids = terms[rows].flatten().to_numpy()
        term_counts = counts[rows].flatten().to_numpy()
        yield _Block(
            rows,
            lengths[rows],
            term_ids,
            term_counts,
            likelihoods.take(term_ids, axis=1),
        )


def _settled_weights(block: _Block, prior: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Return one column of topic weights per document, from the iteration in which it converges."""
    _, lengths, _, counts, likelihoods = block
    weights = start[:, None].repeat(len(lengths), axis=1)
    result = np.empty_like(weights)
    indices = np.arange(len(lengths))
    while len(indices):
        offsets = lengths.cumsum() - lengths
        active = np.ones(len(indices), dtype=bool)
        # Dropping converged documents copies the arrays, so wait until a quarter have converged.
        while 4 * np.count_nonzero(active) > 3 * len(active):
            prev_weights, mix = weights, _exp_digamma(weights)
            norm = np.einsum("kt,kt->t", likelihoods, mix.repeat(lengths, axis=1))
            evidence = np.add.reduceat(
                likelihoods * _safe_ratio(counts, norm), offsets, axis=1
            )
            weights = mix * evidence + prior[:, None]
            converged = active & ~(
                np.abs(weights - prev_weights).mean(axis=0) > _TOLERANCE
            )
            result[:, indices[converged]] = weights[:, converged]
            active ^= converged
        term_mask = active.repeat(lengths)
        likelihoods = likelihoods.compress(term_mask, axis=1)
        counts = counts[term_mask]
        weights = weights.compress(active, axis=1)
        lengths = lengths[active]
        indices = indices[active]
    return result


def _safe_ratio(counts: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    return counts / (probabilities + 1e-100)


def _to_list_array(columns: np.ndarray) -> pa.Array:
    offsets = np.arange(0, columns.size + 1, len(columns), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, columns.T.ravel())


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 6) + _digamma_correction(x)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    return (x + 6) * np.exp(_digamma_correction(x))


def _digamma_correction(x: np.ndarray) -> np.ndarray:
    """Return digamma(x) - log(x + 6): the asymptotic series at x + 6, minus (1/x + ... + 1/(x + 5))."""
    inverse, product = 1 / (x + 6), x * (x + 5)
    inverse_squared, series = inverse * inverse, 0.0
    for coefficient in (
        -1 / 12,
        691 / 32760,
        -1 / 132,
        1 / 240,
        -1 / 252,
        1 / 120,
        -1 / 12,
    ):
        series += coefficient
        series *= inverse_squared
    reciprocal_sum = (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    return series - 0.5 * inverse - reciprocal_sum


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 20
    series = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)
    return series + sum(1 / (x + n) ** 2 for n in range(20))


# Pickle this module by value with the UDFs, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
