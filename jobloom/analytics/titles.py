"""Job title analytics: hype classification, catalogue role matching and trending words.

Titles are highly repetitive, so matching runs once per distinct title and is then joined back.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    col,
    count,
    count_if,
    datediff,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from jobloom.functions.dates import month_start, valid_date
from jobloom.functions.text import character_ngrams, has_words, word_key, words
from jobloom.operators.keyed import first_per_key, lookup_join, repartition_for_fanout
from jobloom.operators.numbering import number_rows
from jobloom.operators.phrases import find_phrases
from jobloom.operators.units import catalogue_jobs
from jobloom.sources.tables import read_tables

# Catalogue category for non-standard roles.
HYPE_CATEGORY = "Hype Titles"

HYPE_RULES = ("buzzy", "vague", "rare", "heroic", "catch_all")


def with_title_key(df: DataFrame) -> DataFrame:
    """Keep rows whose `job_title` contains words and add the normalized title as `title_key`."""
    return df.filter(has_words("job_title")).withColumn(
        "title_key", word_key("job_title")
    )


def count_titles(postings: DataFrame) -> DataFrame:
    """Return the `postings` count for each distinct `title_key`."""
    return (
        with_title_key(postings).groupBy("title_key").agg(count("*").alias("postings"))
    )


def build_role_phrases(taxonomy: DataFrame) -> DataFrame:
    """Build a lookup from each job name and alias, normalized as `phrase`, to its catalogue job."""
    name_and_aliases = array_prepend("aliases", col("keyword"))
    return (
        catalogue_jobs(taxonomy)
        .select("*", posexplode(name_and_aliases).alias("place", "spelling"))
        .filter(has_words("spelling"))
        .select(
            word_key("spelling").alias("phrase"),
            (col("place") > 0).alias("is_alias"),
            "job_idx",
            col("category").alias("role_category"),
            col("keyword").alias("role_name"),
        )
    )


def apply_hype_rules(
    titles: DataFrame,
    taxonomy: DataFrame,
    lexicon: DataFrame,
    rare_threshold: int = 5,
    hype_category: str = HYPE_CATEGORY,
) -> DataFrame:
    """Compute the `HYPE_RULES` flags, `rules_met`, `is_joke` and `is_hype` per `count_titles` row.

    A title is hype if it meets at least two rules, unless it is both a joke and rare.
    """
    roles = build_role_phrases(taxonomy).filter(col("role_category") != hype_category)
    terms = lexicon.select(word_key("term").alias("phrase"), "kind").distinct()
    phrases = terms.unionByName(
        roles.select("phrase", "job_idx"), allowMissingColumns=True
    )

    def count_terms(kind: str) -> Column:
        return count_if(col("kind") == kind)

    return (
        find_phrases(titles, "title_key", phrases)
        .groupBy("title_key")
        .agg(
            (count_terms("buzzword") >= 3).alias("buzzy"),
            (count("job_idx") == 0).alias("vague"),
            (F.max("postings") < rare_threshold).alias("rare"),
            (count_terms("hero") > 0).alias("heroic"),
            (count_terms("catch_all") > 0).alias("catch_all"),
            (count_terms("joke") > 0).alias("is_joke"),
        )
        .withColumn("rules_met", sum(col(rule).cast("int") for rule in HYPE_RULES))
        .withColumn(
            "is_hype", (col("rules_met") >= 2) & ~(col("is_joke") & col("rare"))
        )
    )


def classify_titles(
    postings: DataFrame,
    taxonomy: DataFrame,
    lexicon: DataFrame,
    rare_threshold: int = 5,
    hype_category: str = HYPE_CATEGORY,
) -> DataFrame:
    """Join the results of `apply_hype_rules` to each posting that has a title."""
    titles = apply_hype_rules(
        count_titles(postings), taxonomy, lexicon, rare_threshold, hype_category
    )
    return lookup_join(with_title_key(postings), titles, ["title_key"], "inner")


def compute_monthly_hype_share(
    classified: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate `classify_titles` output to hype share and top hype title per country and month."""
    group_keys = ["country", "month_start"]
    hype_title = when(col("is_hype"), col("title_key")).alias("hype_title")
    title_counts = classified.groupBy(
        "country",
        month_start(valid_date("posted_date")).alias("month_start"),
        hype_title,
    ).count()
    hype_count = when(col("hype_title").isNotNull(), col("count")).otherwise(0)
    return (
        title_counts.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("postings"),
            F.sum(hype_count).alias("hype_postings"),
            (F.sum(hype_count) / F.sum("count")).alias("hype_share"),
            F.min(struct(-hype_count, "hype_title"))["hype_title"].alias(
                "top_hype_title"
            ),
        )
        .join(countries.select("country", "tier"), "country")
        .select(
            *group_keys,
            "tier",
            "postings",
            "hype_postings",
            "hype_share",
            "top_hype_title",
        )
    )


def match_roles(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Match each posting to a role using the longest matching phrase in its title.

    Ties are broken by preferring names over aliases, then by file order.
    """
    titles = with_title_key(postings).select("title_key").distinct()
    matches = find_phrases(titles, "title_key", build_role_phrases(taxonomy)).dropna(
        subset="phrase"
    )
    word_count = size(split("phrase", " "))
    best_matches = first_per_key(
        matches, ["title_key"], [-word_count, "is_alias", "job_idx"]
    )
    matched_by = when(col("is_alias"), "alias").when(~col("is_alias"), "name")
    keyed_postings = postings.withColumn("title_key", word_key("job_title"))
    return lookup_join(keyed_postings, best_matches, ["title_key"]).select(
        "job_url",
        "role_category",
        "role_name",
        matched_by.otherwise("none").alias("matched_by"),
        (col("role_name") == col("keyword")).alias("agrees"),
    )


def suggest_aliases(
    postings: DataFrame, taxonomy: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Fuzzy-match unmatched titles to roles by the Jaccard similarity of character trigrams.

    Candidate pairs are limited to titles and phrases that share a trigram and have similar lengths.
    """
    phrases = build_role_phrases(taxonomy)
    unmatched_titles = (
        find_phrases(
            repartition_for_fanout(count_titles(postings), "title_key"),
            "title_key",
            phrases,
        )
        .groupBy("title_key", "postings")
        .agg(count("phrase").alias("matches"))
        .filter(col("matches") == 0)
    )
    size_cols = ("title_key_grams", "phrase_grams")
    overlap = count("*")
    candidates = (
        _explode_trigrams(unmatched_titles, "title_key")
        .join(_explode_trigrams(phrases, "phrase").drop("is_alias").distinct(), "gram")
        .filter(least(*size_cols) / greatest(*size_cols) >= min_similarity)
        .groupBy(
            "title_key",
            "postings",
            "job_idx",
            "role_category",
            "role_name",
            "phrase",
            *size_cols,
        )
        .agg((overlap / (sum(map(col, size_cols)) - overlap)).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )
    best_matches = first_per_key(
        candidates, ["title_key"], [-col("similarity"), "job_idx"]
    )
    return best_matches.select(
        "title_key", "postings", "role_category", "role_name", "similarity"
    )


def rank_trending_words(
    postings: DataFrame, lexicon: DataFrame, recent_days: int = 28, min_recent: int = 3
) -> DataFrame:
    """Rank title words by lift: their recent frequency relative to their earlier frequency."""
    dated_titles = (
        postings.filter(has_words("job_title"))
        .select(valid_date("posted_date").alias("day"), "job_title")
        .dropna(subset="day")
    )
    daily_counts = dated_titles.groupBy("day").count()
    is_recent = datediff(daily_counts.agg(F.max("day")).scalar(), "day") < recent_days
    totals = daily_counts.withColumn("recent", is_recent).groupBy("recent").sum("count")
    period_totals = {True: 0, False: 0} | dict(totals.collect())

    counts = (
        dated_titles.withColumn("recent", is_recent)
        .select("recent", explode(array_distinct(words("job_title"))).alias("word"))
        .groupBy("word")
        .agg(
            count_if("recent").alias("recent_postings"),
            count_if(~col("recent")).alias("earlier_postings"),
        )
        .filter(col("recent_postings") >= min_recent)
    )
    recent_count = col("recent_postings") + 1
    earlier_count = col("earlier_postings") + 1
    lift = (recent_count / (period_totals[True] + 1)) / (
        earlier_count / (period_totals[False] + 1)
    )
    # 25 decimal places are enough to order distinct ratios correctly while equal ratios tie.
    exact_ratio = recent_count.cast("decimal(24,12)") / earlier_count.cast(
        "decimal(12,0)"
    )
    ranked = number_rows(
        counts.withColumn("lift", lift), "lift_rank", [exact_ratio.desc(), "word"]
    )
    lexicon_words = lexicon.select(
        explode(words("term")).alias("word"), lit(True).alias("in_lexicon")
    )
    return ranked.join(lexicon_words.distinct(), "word", "left").fillna(
        {"in_lexicon": False}
    )


def title_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hype rule flags and classification for each posting that has a title."""
    tables = read_tables(spark, tables_dir, "job_postings", "taxonomy", "term_lexicon")
    result_cols = ("rules_met", "is_joke", "is_hype")
    return classify_titles(*tables).select(
        "job_url", "title_key", *HYPE_RULES, *result_cols
    )


def hype_share_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hype share and most frequent hype title per country and month."""
    countries, *tables = read_tables(
        spark, tables_dir, "countries", "job_postings", "taxonomy", "term_lexicon"
    )
    return compute_monthly_hype_share(classify_titles(*tables), countries)


def title_role_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each title's catalogue role and whether it matches the search keyword."""
    return match_roles(*read_tables(spark, tables_dir, "job_postings", "taxonomy"))


def alias_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return candidate aliases: unmatched titles that fuzzy-match a known role."""
    return suggest_aliases(*read_tables(spark, tables_dir, "job_postings", "taxonomy"))


def rising_title_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return trending title words as candidates for the buzzword list."""
    return rank_trending_words(
        *read_tables(spark, tables_dir, "job_postings", "term_lexicon")
    )


def _explode_trigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per distinct trigram of a column, with the count in `{text_col}_grams`."""
    with_grams = df.withColumn("grams", character_ngrams(text_col, 3))
    # With a plain explode, Spark would compute every input row's trigrams just to filter on them.
    gram = explode_outer("grams").alias("gram")
    return with_grams.select(
        *df.columns, size("grams").alias(f"{text_col}_grams"), gram
    )
