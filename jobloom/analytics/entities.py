"""Entity resolution for vacancies with multiple URLs and employers with multiple spellings.

Each match rule is expressed as a key shared by all matching rows, which avoids pairwise
comparisons. Transitive matches are resolved by `connected_components`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    struct,
    substr,
    when,
)

from jobloom.functions.columns import digest
from jobloom.functions.dates import valid_date
from jobloom.functions.keys import posting_key
from jobloom.functions.text import has_words, is_blank, word_key
from jobloom.operators.components import connected_components
from jobloom.operators.keyed import lookup_join, repartition_for_fanout
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_table

LEGAL_FORMS = ("inc", "llc", "ltd", "gmbh", "oy", "corp")


def cluster_reposts(postings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Label each posting with its cluster's smallest URL, size and earliest posted date.

    Postings are linked by the same posting key; by the same company and description; or by the
    same company, title and location with dates at most `max_gap_days` apart.
    """
    company = "company_name"
    title = "job_title"
    location = "location"
    has_text = has_words(company) & ~is_blank("description")
    has_role = has_words(company) & has_words(title) & has_words(location)
    match_keys = checkpoint(
        postings.select(
            col("job_url").alias("node"),
            valid_date("posted_date").alias("day"),
            digest(posting_key()).alias("same_key"),
            when(has_text, digest(word_key(company), "description")).alias("same_text"),
            when(has_role, digest(*map(word_key, (company, title, location)))).alias(
                "role"
            ),
        )
    )
    content_groups = match_keys.select(
        "node", explode(array_compact(array("same_key", "same_text"))).alias("group")
    )
    components = connected_components(
        content_groups.unionByName(_group_by_date_gap(match_keys, max_gap_days))
    )

    labelled = checkpoint(
        match_keys.select("node", "day").join(components, "node", "left")
    )
    clusters = (
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(
            F.min("node").alias("url"),
            count("*").alias("size"),
            F.min("day").alias("first"),
        )
    )
    with_singletons = labelled.withColumn("component", coalesce("component", "node"))
    return lookup_join(with_singletons, clusters, ["component"]).select(
        col("node").alias("job_url"),
        coalesce("url", "node").alias("cluster_url"),
        coalesce("size", lit(1)).alias("cluster_size"),
        coalesce("first", "day").alias("first_posted"),
    )


def resolve_employers(postings: DataFrame, min_length: int = 10) -> DataFrame:
    """Map each company name to its employer's most frequent spelling and total posting count.

    Names match if they are equal after normalising case, punctuation and a trailing legal form,
    or if the normalised keys have at least `min_length` characters and an edit distance of one.
    """
    name_key = regexp_replace(
        word_key("company_name"), rf" ({'|'.join(LEGAL_FORMS)})\z", ""
    )
    names = checkpoint(
        postings.filter(has_words("company_name"))
        .groupBy("company_name")
        .agg(name_key.alias("name_key"), count("*").alias("postings"))
        .withColumn("node", digest("name_key"))
    )
    long_keys = names.filter(length("name_key") >= min_length).select(
        "node", "name_key"
    )
    labelled = checkpoint(
        names.join(
            connected_components(_group_by_single_edit(long_keys)), "node", "left"
        ).withColumn("component", coalesce("component", "node"))
    )
    employers = labelled.groupBy("component").agg(
        F.min(struct(-col("postings"), "company_name"))["company_name"].alias(
            "employer_name"
        ),
        F.sum("postings").alias("employer_postings"),
    )
    return lookup_join(labelled, employers, ["component"], "inner").drop(
        "node", "component"
    )


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster postings into vacancies, including transitive matches between edited reposts."""
    return cluster_reposts(read_table(spark, tables_dir, "job_postings"))


def employer_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve company name variants to a canonical name so that each employer is counted once."""
    return resolve_employers(read_table(spark, tables_dir, "job_postings"))


def _group_by_date_gap(match_keys: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionise each role's postings, starting a new group after a gap over `max_gap_days`.

    The window runs over a role's distinct dates, so its partitions stay small regardless of how
    often the role is posted.
    """
    dated_postings = match_keys.select("node", "role", "day").dropna()
    role_window = Window.partitionBy("role").orderBy("day")
    sessions = (
        dated_postings.select("role", "day")
        .distinct()
        .withColumn(
            "after_gap", datediff("day", lag("day").over(role_window)) > max_gap_days
        )
        .select("role", "day", count_if("after_gap").over(role_window).alias("spell"))
    )
    with_sessions = lookup_join(dated_postings, sessions, ["role", "day"], "inner")
    return with_sessions.select("node", digest("role", "spell").alias("group"))


def _group_by_single_edit(name_keys: DataFrame) -> DataFrame:
    """Group keys by the prefix and suffix around each character and each insertion point.

    Two distinct keys share a group if and only if they differ by one substitution, insertion or
    deletion.
    """
    key, split_pos = col("name_key"), col("cut")
    prefix = left(key, split_pos)
    suffix = substr(key, split_pos + col("width") + 1)
    return (
        repartition_for_fanout(name_keys, "node")
        .distinct()
        .withColumn("width", explode(lit([0, 1])))
        .withColumn("cut", explode(sequence(lit(0), length(key) - col("width"))))
        .select("node", digest(prefix, suffix).alias("group"))
    )
