"""Keyword search over the canonical dataset, ranked by BM25."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    log,
    row_number,
    size,
)

from jobloom.functions.columns import ColumnOrName, evaluate_once
from jobloom.functions.keys import unit_id, unit_tags
from jobloom.functions.text import words
from jobloom.operators.countries import match_country
from jobloom.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    repartition_for_fanout,
)
from jobloom.operators.units import catalogue_jobs, known_units
from jobloom.sources.storage import materialize
from jobloom.sources.tables import read_tables

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
B = 0.75


def rank_postings(
    postings: DataFrame, queries: DataFrame, countries: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return the `top_n` postings for each query row of (`search_id`, `country`, `keywords`).

    A query's terms are the distinct words of its keywords. `matches` counts the postings in its
    country (ignoring case and padding) whose title or description contains a term. IDF is computed
    over all postings. Results have a `score`, the posting's `found_by` unit, and a 1-based
    `result_rank`. Scores are compared at six decimal places, with ties broken by `job_url`.
    """
    query_terms = queries.select(
        "search_id", "country", explode(_words("keywords")).alias("term")
    )
    query_terms = materialize(query_terms.distinct())
    term_freqs, num_docs, avg_length = _compute_term_frequencies(
        postings, query_terms, countries
    )
    doc_freq = count("*")
    idf = log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    term_weights = broadcast_if_small(
        materialize(query_terms.join(term_freqs.groupBy("term").agg(idf), "term"))
    )

    # Partition by posting so that scores are summed locally and each task emits only its top rows.
    term_freqs = repartition_for_fanout(term_freqs, "job_url").sortWithinPartitions(
        "job_url", "term"
    )
    length_norm = BM25_K1 * (1 - B + B * col("length") / lit(avg_length))
    term_score = (
        col("rarity") * (BM25_K1 + 1) * col("uses") / (col("uses") + length_norm)
    )
    scored = (
        term_freqs.join(term_weights, ["country", "term"])
        .groupBy("job_url", "search_id", "found_by")
        .agg(F.sum(term_score).alias("score"))
    )
    rank_window = Window.partitionBy("search_id").orderBy(
        F.round("score", 6).desc(), "job_url"
    )
    ranked = scored.withColumn("result_rank", row_number().over(rank_window))
    match_counts = scored.groupBy("search_id").agg(count("*").alias("matches"))
    return lookup_join(
        ranked.filter(col("result_rank") <= top_n), match_counts, ["search_id"], "inner"
    )


def search_postings(
    postings: DataFrame,
    countries: DataFrame,
    keywords: str,
    country: str,
    top_n: int = 25,
) -> DataFrame:
    """Return the top postings for a single ad hoc query, with their titles and employers."""
    country_input = postings.sparkSession.range(1).select(lit(country).alias("typed"))
    query = match_country(country_input, "typed", countries.select("country"))
    if query.first().country is None:
        raise ValueError(f"Unknown country: {country!r}")
    query = query.withColumns({"search_id": lit(0), "keywords": lit(keywords)})
    ranked = rank_postings(postings, query, countries, top_n)
    enriched = ranked.join(
        postings.select("job_url", "job_title", "company_name"), "job_url"
    )
    columns = "result_rank", "score", "job_title", "company_name", "job_url", "matches"
    return enriched.select(*columns).orderBy("result_rank")


def build_unit_searches(taxonomy: DataFrame, countries: DataFrame) -> DataFrame:
    """Build a query per known unit from its keyword and all aliases of that job in its category."""
    query_text = concat_ws(" ", "keyword", flatten(collect_list("aliases"))).alias(
        "keywords"
    )
    job_keywords = (
        catalogue_jobs(taxonomy).groupBy("category", "keyword").agg(query_text)
    )
    units = known_units(taxonomy, countries).withColumns(unit_tags())
    queries = units.join(job_keywords, ["category", "keyword"])
    return queries.select(col("unit_id").alias("search_id"), "country", "keywords")


def posting_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 25 postings per country and role, regardless of which search found them."""
    postings, taxonomy, countries = read_tables(
        spark, tables_dir, "job_postings", "taxonomy", "countries"
    )
    return rank_postings(
        postings, build_unit_searches(taxonomy, countries), countries
    ).select(
        col("search_id").alias("unit_id"),
        "job_url",
        "result_rank",
        "score",
        "matches",
        col("found_by").eqNullSafe(col("search_id")).alias("same_search"),
    )


def _words(text: ColumnOrName) -> Column:
    return coalesce(words(text), array())


def _compute_term_frequencies(
    postings: DataFrame, query_terms: DataFrame, countries: DataFrame
) -> tuple[DataFrame, int, float | None]:
    """Return query term frequencies (`uses`) per posting, the posting count and average length."""
    tokens = evaluate_once(_words(concat_ws(" ", "job_title", "description"))).alias(
        "words"
    )
    tag_cols = col("country").alias("typed"), unit_id().alias("found_by")
    docs = postings.select("job_url", *tag_cols, tokens).withColumn(
        "length", size("words")
    )
    # Append an empty sentinel term to each posting so that the same pass counts all postings.
    doc_terms = docs.withColumn("term", explode(array_append("words", ""))).drop(
        "words"
    )
    vocabulary = materialize(
        query_terms.select(explode(array("term", lit("")))).distinct()
    )
    matched = doc_terms.join(
        broadcast_if_small(vocabulary.toDF("term")), "term", "left_semi"
    )
    term_freqs = materialize(
        matched.groupBy(*matched.columns).agg(count("*").alias("uses"))
    )
    num_docs, avg_length = (
        term_freqs.filter(col("term") == "").agg(count("*"), avg("length")).first()
    )
    return (
        match_country(term_freqs, "typed", countries.select("country")),
        num_docs,
        avg_length,
    )
