"""Streaming views of shard files that are still growing. Each line is processed independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count, explode, lit, when

from jobloom.functions.dates import month_start, valid_date
from jobloom.functions.keys import posting_key
from jobloom.functions.salary import is_priced
from jobloom.operators.keyed import first_per_key
from jobloom.operators.records import parse_valid_records, parse_lines
from jobloom.schemas import MARKET_KEYS, RECORD_SCHEMA, RECORD_FIELDS, TABLE_SCHEMAS
from jobloom.sources.tables import empty_table
from jobloom.streaming.base import (
    StreamJob,
    deduplicate_stream,
    is_first_batch,
    with_batch_time,
)
from jobloom.streaming.output import FIRST_GENERATION, SEED_BATCH, StoredTable

_GROUP_KEYS = (*MARKET_KEYS, "month_start")
_COUNTS_SCHEMA = (
    "country string, category string, month_start date, records bigint, postings bigint, "
    "priced_postings bigint"
)


class LiveMerge(StreamJob):
    """Maintains a table deduplicated by URL. Rows are never updated once written.

    The state store holds only the URLs seen so far, not their records, so a batch never reads
    the table. The first batch also streams in the URLs that the table was seeded with.
    """

    output_mode = "update"
    tables = {
        "records": StoredTable(f"is_new boolean, {RECORD_SCHEMA}"),
        "set_aside": StoredTable(f"{TABLE_SCHEMAS['shard_lines']}, reason string"),
    }

    def seed(self, postings: DataFrame) -> None:
        """Load the initial rows of a new table. Does nothing if it is already initialized."""
        if self.output.head().batch_id < SEED_BATCH:
            self.output.add(
                SEED_BATCH, records=_with_is_new_flag(postings, is_new=False)
            )
            self.output.advance(batch_id=SEED_BATCH)

    def transform(self, shard_lines: DataFrame) -> DataFrame:
        """Emit a batch's parsed lines, plus a marker row with a null status for each new URL."""
        status = col("line_status")
        reason = when(status == "bad", "bad_line").when(
            col("job_url").isNull(), "no_url"
        )
        lines = (
            parse_lines(shard_lines)
            .filter(status != "blank")
            .withColumn("reason", reason)
        )
        lines = lines.withColumn(
            "line_text", when(reason.isNotNull(), col("line_text"))
        )

        incoming_urls = lines.filter(col("reason").isNull()).select(
            "job_url", lit(True)
        )
        urls = self._seeded_urls().union(incoming_urls)
        new_urls = deduplicate_stream(
            urls, ["job_url"], bool_and("is_new").alias("is_new")
        )
        return lines.unionByName(
            new_urls.filter("is_new").drop("is_new"), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_urls = batch.filter(col("line_status").isNull()).select("job_url")
        valid_lines = batch.filter(
            col("line_status").isNotNull() & col("reason").isNull()
        )
        unique = first_per_key(valid_lines, ["job_url"], ["file_name", "line_no"])
        rejected_lines = batch.dropna(subset="reason")
        self.output.add(
            batch_id,
            records=_with_is_new_flag(
                unique.join(new_urls, "job_url", "left_semi"), is_new=True
            ),
            set_aside=rejected_lines.select(
                "file_name", "line_no", "line_text", "reason"
            ),
        )

    def read(self) -> DataFrame:
        return self.output.read("records")

    def set_aside(self) -> DataFrame:
        """Return the rejected lines with their `reason`: 'bad_line' or 'no_url'."""
        return self.output.read("set_aside")

    def _seeded_urls(self) -> DataFrame:
        self.seed(empty_table(self.spark, RECORD_SCHEMA))
        reader = self.spark.readStream.schema("job_url string")
        seed_path = (
            f"{self.output.folder}/{FIRST_GENERATION}/records/batch={SEED_BATCH}"
        )
        return reader.parquet(seed_path).withColumn("is_new", lit(False))


def _aggregate_batch_counts(gains: DataFrame) -> DataFrame:
    """Combine counts per group. `records` is cumulative; the other two are per-batch deltas."""
    return gains.groupBy(*_GROUP_KEYS).agg(
        F.max("records").alias("records"),
        F.sum("postings").alias("postings"),
        F.sum("priced_postings").alias("priced_postings"),
    )


class MarketCounts(StreamJob):
    """Maintains exact counts of records and distinct postings per country, category and month.

    Postings are deduplicated by an aggregation, which combines a promoted URL's many lines before
    the shuffle, whereas `dropDuplicates` would send them all to one task. Each batch writes
    per-group deltas, so it never reads earlier counts.
    """

    output_mode = "update"
    tables = {"counts": StoredTable(_COUNTS_SCHEMA, _aggregate_batch_counts)}

    def transform(self, shard_lines: DataFrame) -> DataFrame:
        # Count each line under its posting key, and under a null key for the group total.
        postings = explode(array(posting_key(), lit(None))).alias("posting")
        month = month_start(valid_date("posted_date")).alias("month_start")
        first_priced_batch = F.min(when(col("priced"), col("_batch")))
        return (
            parse_valid_records(shard_lines)
            .dropna(subset="job_url")
            .select(*MARKET_KEYS, month, postings, is_priced().alias("priced"))
            .transform(with_batch_time)
            .groupBy(*_GROUP_KEYS, "posting")
            .agg(
                count("*").alias("records"),
                is_first_batch().alias("newly_seen"),
                (first_priced_batch == F.max("_batch")).alias("newly_priced"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def flag_to_delta(flag: str) -> Column:
            return when(col("posting").isNotNull() & col(flag), 1).otherwise(0)

        deltas = batch.select(
            *_GROUP_KEYS,
            "records",
            flag_to_delta("newly_seen").alias("postings"),
            flag_to_delta("newly_priced").alias("priced_postings"),
        )
        self.output.add(batch_id, counts=_aggregate_batch_counts(deltas))

    def read(self) -> DataFrame:
        return self.output.read("counts")


def _with_is_new_flag(records: DataFrame, is_new: bool) -> DataFrame:
    return records.select(lit(is_new).alias("is_new"), *RECORD_FIELDS)
