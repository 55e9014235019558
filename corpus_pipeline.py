"""Pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage processes the full output of the previous stage, without truncating texts. All stages
except the last preserve their input columns. Empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm import queries
from jobloom.llm.corpus import read_corpus
from jobloom.llm.decontamination import drop_contaminated
from jobloom.llm.mixing import cycle_weights, mix_sources
from jobloom.llm.quality_classifier import filter_by_quality
from jobloom.llm.simhash import drop_near_duplicates
from jobloom.sources.storage import materialize, scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the compression classifier. Keep all rows if there are no labels.

    Null text is scored as empty text, rows scoring exactly the threshold are kept, and duplicate
    rows are kept or dropped together.
    """
    return filter_by_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Exact duplicates count as near duplicates, and all null and empty texts form a single group.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Keep all rows if the benchmark is empty.

    Null and empty texts are kept. Rows with a null or duplicate id are checked independently,
    using their own text.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, and shuffle the row order.

    Null and empty texts are dropped. A null source is treated as its own source, and duplicate
    rows are treated as separate documents.
    """
    return mix_sources(docs, cycle_weights(docs, queries.SOURCE_WEIGHTS)).select(
        "row.*"
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write rows as token ids in mix order, and return a per-row report read from the files.

    Null ids and duplicate rows keep their positions. Null or empty text is encoded as just the
    end token id.
    """
    return queries.export_tokens(docs, token_dir, keep_order=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Apply the stages to `sf_dir/documents.parquet`, storing each result in the shared folder.

    A stage's table is freed once the next one is stored. The token shards go to `token_dir`.
    Without one, they last until the application ends.
    """
    docs = read_corpus(spark, sf_dir)
    with ExitStack() as stack:
        for _, stage in STAGES[:-1]:
            with stack.pop_all():
                docs = stack.enter_context(
                    scratch_table(spark, stage(spark, docs, sf_dir))
                )
        return materialize(encode(spark, docs, sf_dir, token_dir))
