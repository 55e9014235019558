"""Text classifiers for a posting's category, seniority level and title hype."""

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, concat, count_if, lit, split, when

from jobloom.analytics.facets import EXPERIENCE_CODES
from jobloom.analytics.titles import count_titles, with_title_key
from jobloom.models.features import (
    assign_split,
    prefix_terms,
    vectorize,
    with_bigrams,
    word_terms,
)
from jobloom.operators.details import get_latest_details
from jobloom.sources.storage import checkpoint, create_scratch_folder
from jobloom.sources.tables import read_table, read_tables


def classify_text(df: DataFrame, label_col: str, terms: Column) -> DataFrame:
    """Return the `split`, `predicted` label and prediction `confidence` for each `job_url`.

    Naive Bayes trains in a single pass. Predictions are null if the training set is empty.
    """
    df = vectorize(df.withColumn("split", assign_split(col(label_col))), terms)
    df = checkpoint(df.select("job_url", "split", label_col, "features"))
    train_df = df.filter("split = 'train'")
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    predicted = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if indexer.labels:
        model = NaiveBayes(smoothing=0.1).fit(indexer.transform(train_df))
        decoder = IndexToString(
            inputCol="prediction", outputCol="name", labels=indexer.labels
        )
        df = decoder.transform(model.transform(df))
        predicted = col("name")
        confidence = array_max(vector_to_array(col("probability")))
    return df.select(
        "job_url",
        "split",
        label_col,
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )


def predict_categories(postings: DataFrame) -> DataFrame:
    """Predict each posting's category, training on labelled postings' titles and descriptions."""
    terms = concat(
        prefix_terms(with_bigrams("title_words"), "title"), word_terms("description")
    )
    tokenized = postings.withColumn("title_words", word_terms("job_title"))
    predictions = classify_text(tokenized, "category", terms)
    return predictions.withColumnRenamed("predicted", "predicted_category")


def predict_seniority(detail_pages: DataFrame) -> DataFrame:
    """Predict the seniority level of each page with a description, training on labelled pages."""
    level = col("seniority_level")
    pages = (
        get_latest_details(detail_pages, "description", "title", "seniority_level")
        .filter(col("description") != "")
        .withColumn("seniority_level", when(level.isin(*EXPERIENCE_CODES), level))
        .withColumn("body_words", word_terms("description"))
    )
    terms = concat(
        prefix_terms(word_terms("title"), "title"), with_bigrams("body_words")
    )
    predictions = classify_text(pages, "seniority_level", terms).drop("confidence")
    return predictions.withColumnRenamed("predicted", "predicted_level")


def score_hype(title_labels: DataFrame, postings: DataFrame) -> DataFrame:
    """Score each distinct title for hype from 0 to 1, training on the raters' majority vote."""
    margin = count_if("is_hype") - count_if(~col("is_hype"))
    majority_labels = (
        with_title_key(title_labels)
        .groupBy("title_key")
        .agg(
            when(margin != 0, margin > 0).alias("label"),
            F.min("label_id").alias("first_id"),
        )
    )
    titles = (
        count_titles(postings)
        .join(majority_labels, "title_key", "full")
        .fillna({"postings": 0})
        .withColumn(
            "split", assign_split(col("label"), held_out=col("first_id") % 5 == 0)
        )
    )
    titles = checkpoint(vectorize(titles, with_bigrams(split("title_key", " "))))
    train_df = titles.filter("split = 'train'").select(
        "features", col("label").cast("double")
    )
    score = lit(0.5)
    if not train_df.isEmpty():
        model = LogisticRegression(
            regParam=0.001, standardization=False, maxIter=20
        ).fit(train_df)
        # The training summary references the session, which Spark 4.1 can't serialize for tasks
        # once an Observation has been used in it. Saving and reloading the model drops the summary.
        model_path = f"{create_scratch_folder(titles.sparkSession, 'model')}/hype"
        model.save(model_path)
        titles = LogisticRegressionModel.load(model_path).transform(titles)
        score = vector_to_array(col("probability"))[1]
    return titles.select(
        "title_key", "postings", "label", "split", score.alias("hype_score")
    )


def category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a category for every stored posting, including untagged ones."""
    return predict_categories(read_table(spark, tables_dir, "job_postings"))


def seniority_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a seniority level for every stored page with a description, labelled or not."""
    return predict_seniority(read_table(spark, tables_dir, "detail_pages"))


def hype_title_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every title for hype with a model that also detects wording the lexicon misses."""
    return score_hype(*read_tables(spark, tables_dir, "title_labels", "job_postings"))
