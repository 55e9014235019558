"""Job segmentation by clustering postings on their required skills."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, size

from jobloom.analytics.skills import build_skill_baskets
from jobloom.operators.keyed import lookup_join
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_tables


def segment_postings(
    baskets: DataFrame, num_segments: int = 12, seed: int = 7
) -> DataFrame:
    """Return each posting's k-means `segment` and squared distance to the segment's centroid.

    `baskets` is the output of `build_skill_baskets`. Postings with the same skills are clustered
    as one weighted point.
    """
    baskets = checkpoint(baskets)
    points = checkpoint(baskets.groupBy("skills").count())
    vectorizer = CountVectorizer(inputCol="skills", outputCol="features").fit(points)
    if vectorizer.vocabulary:
        vectors = vectorizer.transform(points)
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=60,
            seed=seed,
        )
        points = kmeans.fit(vectors).transform(vectors)
    else:
        points = points.withColumn("segment", lit(0))
    return lookup_join(baskets, _with_distances(points), ["skills"], "inner").select(
        "job_url", size("skills").alias("skill_count"), "segment", "squared_distance"
    )


def posting_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the postings that list skills into at most twelve segments."""
    postings, lexicon = read_tables(spark, tables_dir, "job_postings", "term_lexicon")
    return segment_postings(build_skill_baskets(postings, lexicon))


def _with_distances(points: DataFrame) -> DataFrame:
    """Compute squared distances to the exact centroids, which the model's centres only approximate.

    For a binary vector x, |x - m|² is |m|² plus the sum of 1 - 2m over x's skills.
    """
    exploded = points.select(
        "skills", "segment", "count", explode("skills").alias("skill")
    )
    segment_sizes = points.groupBy("segment").agg(F.sum("count").alias("size"))
    centroids = (
        exploded.groupBy("segment", "skill")
        .agg(F.sum("count").alias("asking"))
        .join(segment_sizes, "segment")
        .withColumn("mean", col("asking") / col("size"))
        .withColumn(
            "length", F.sum(col("mean") ** 2).over(Window.partitionBy("segment"))
        )
    )
    squared_distance = F.max("length") + F.sum(1 - 2 * col("mean"))
    return (
        lookup_join(exploded, centroids, ["segment", "skill"], "inner")
        .groupBy("skills", "segment")
        .agg(greatest(squared_distance, lit(0.0)).alias("squared_distance"))
    )
