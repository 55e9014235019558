"""Topic modelling of job descriptions with latent Dirichlet allocation."""

from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from jobloom.functions.text import has_words
from jobloom.models.features import word_terms
from jobloom.models.lda import TopicModel, fit_topics, with_topic_mix
from jobloom.operators.keyed import first_per_key
from jobloom.schemas import MARKET_KEYS
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import empty_table, read_table

# Stored descriptions have no separator between headings and bullets, as in "The workDesign tools".
_SENTENCE_END = r"[.!?:]\s*|(?<=\p{Ll})(?=\p{Lu})"

# A sentence is boilerplate if it appears verbatim in at least this share and this number of
# descriptions. The share caps the boilerplate list at 50 times the mean sentences per description.
_BOILERPLATE_SHARE = 0.02
_BOILERPLATE_REPEATS = 10

_RESULT_SCHEMA = (
    "country string, category string, topic int, top_words string, postings bigint, "
    "weight double, lift double"
)

# Words are hashed into this many buckets, which bounds the model size without dropping any word.
_NUM_FEATURES = 1 << 16
_TOP_WORDS = 8


def discover_topics(
    postings: DataFrame, topics: int = 10, max_doc_freq: float = 0.2, seed: int = 7
) -> DataFrame:
    """Return each topic's mean `weight` per market, and its `lift` over the overall mean weight.

    Boilerplate sentences and words with a relative document frequency above `max_doc_freq` are
    removed. This needs no stop word list, so it works in any language. Postings with no remaining
    words get no topic and are counted per market in a row with a null `topic`.
    """
    docs = checkpoint(
        _remove_common_words(_extract_non_boilerplate_words(postings), max_doc_freq)
    )
    has_terms = size("words") > 0
    unassigned = (
        docs.filter(~has_terms).groupBy(*MARKET_KEYS).agg(count("*").alias("postings"))
    )
    report = empty_table(postings.sparkSession, _RESULT_SCHEMA)
    if not docs.filter(has_terms).isEmpty():
        report = _compute_topic_weights(docs.filter(has_terms), topics, seed)
    return report.unionByName(unassigned, allowMissingColumns=True)


def description_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the topics of the stored descriptions and their weights by market."""
    return discover_topics(read_table(spark, tables_dir, "job_postings"))


def _compute_topic_weights(docs: DataFrame, topics: int, seed: int) -> DataFrame:
    hashed = docs.select(
        *MARKET_KEYS, transform("words", lambda w: xxhash64(w)).alias("hashes")
    )
    hasher = HashingTF(inputCol="hashes", outputCol="slots", numFeatures=_NUM_FEATURES)
    # Drop empty hash buckets, because every task processes the whole model in every iteration.
    vocabulary = checkpoint(_terms(docs))
    used_buckets = sorted(row.slot for row in vocabulary.select("slot").collect())
    slicer = VectorSlicer(inputCol="slots", outputCol="features", indices=used_buckets)
    vectors = checkpoint(
        slicer.transform(hasher.transform(hashed)).select(*MARKET_KEYS, "features")
    )
    # Each iteration is a pass over the whole corpus, not over a mini-batch.
    model = fit_topics(vectors, len(used_buckets), topics, passes=20, seed=seed)

    topic_window = Window.partitionBy("topic")
    overall_weight = F.sum("total").over(topic_window) / F.sum("postings").over(
        topic_window
    )
    return (
        with_topic_mix(vectors, model)
        .select(*MARKET_KEYS, posexplode("mix").alias("topic", "part"))
        .groupBy(*MARKET_KEYS, "topic")
        .agg(count("*").alias("postings"), F.sum("part").alias("total"))
        .withColumn("weight", col("total") / col("postings"))
        .withColumn("lift", col("weight") / overall_weight)
        .join(_top_words(model, vocabulary), "topic", "left")
        .select(*MARKET_KEYS, "topic", "top_words", "postings", "weight", "lift")
    )


def _terms(docs: DataFrame) -> DataFrame:
    """Return the most frequent word and `term` index of each used hash bucket.

    The result has at most `_NUM_FEATURES` rows.
    """
    word_counts = docs.select(explode("words").alias("word")).groupBy("word").count()
    hashed = word_counts.withColumn(
        "slot", pmod(F.hash(xxhash64("word")), _NUM_FEATURES)
    )
    vocabulary = first_per_key(hashed, ["slot"], [-col("count"), "word"])
    return vocabulary.withColumn("term", row_number().over(Window.orderBy("slot")) - 1)


def _top_words(model: TopicModel, vocabulary: DataFrame) -> DataFrame:
    """Return each topic's highest-weighted words as a comma-separated string."""
    top_terms = posexplode(lit(model.heaviest_terms(_TOP_WORDS))).alias(
        "topic", "heaviest"
    )
    topic_terms = vocabulary.sparkSession.range(1).select(top_terms)
    ranked = topic_terms.select("topic", posexplode("heaviest").alias("rank", "term"))
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    top_words = array_join(sorted_words, ", ").alias("top_words")
    return ranked.join(vocabulary, "term").groupBy("topic").agg(top_words)


def _remove_common_words(docs: DataFrame, max_doc_freq: float) -> DataFrame:
    """Remove words with a relative document frequency above `max_doc_freq`.

    The threshold caps the collected list at a few times the word count of an average description.
    """
    docs = checkpoint(docs)
    num_docs = docs.agg(count_if(size("words") > 0)).scalar()
    common_words = (
        docs.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
        .filter(col("count") > num_docs * max_doc_freq)
    )
    stop_words = [row.word for row in common_words.collect()]
    return docs.withColumn(
        "words", F.filter("words", lambda word: ~word.isin(stop_words))
    )


def _extract_non_boilerplate_words(postings: DataFrame) -> DataFrame:
    """Tokenize each description, excluding sentences repeated across many descriptions."""
    sentences = array_distinct(split("description", _SENTENCE_END)).alias("sentences")
    docs = postings.select(*MARKET_KEYS, sentences)
    num_docs = postings.agg(count_if(has_words("description"))).scalar()
    min_repeats = greatest(num_docs * _BOILERPLATE_SHARE, lit(_BOILERPLATE_REPEATS))
    boilerplate = (
        docs.select(explode_outer("sentences").alias("sentence"))
        .groupBy("sentence")
        .count()
        .filter(col("count") >= min_repeats)
        .agg(collect_list("sentence"))
    )
    cleaned_text = array_join(array_except("sentences", boilerplate.scalar()), " ")
    return docs.select(*MARKET_KEYS, word_terms(cleaned_text).alias("words"))
