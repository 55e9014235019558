"""Collector monitoring: hourly health metrics and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, unix_micros

from jobloom.functions.dates import microseconds, period_start
from jobloom.operators.paging import page_outcomes
from jobloom.streaming.base import StreamJob
from jobloom.streaming.output import StoredTable

_HOURLY_HEALTH_SCHEMA = (
    "device_id string, hour_start timestamp, captures bigint, failed_pages bigint, "
    "empty_pages bigint, valid_cards bigint, throttled boolean"
)
_ACTIVITY_SCHEMA = (
    "started_at timestamp, ended_at timestamp, captures bigint, failed_pages bigint"
)
_SLOT_KEY = ("device_id", "slot", "unit_id")
_SLOTS_SCHEMA = f"device_id string, slot timestamp, unit_id string, {_ACTIVITY_SCHEMA}"


class CaptureHealth(StreamJob):
    """Counts failed and empty search pages per device and hour to detect throttled devices.

    No watermark is used because captures can arrive arbitrarily late and any number of times.
    """

    output_mode = "update"
    reuses_batch = False
    tables = {
        "hours": StoredTable.keyed(_HOURLY_HEALTH_SCHEMA, "device_id", "hour_start")
    }

    def transform(self, search_pages: DataFrame) -> DataFrame:
        hour = period_start("captured_at", timedelta(hours=1)).alias("hour_start")
        failed = col("failed_pages")
        return (
            page_outcomes(search_pages)
            .dropDuplicates(["capture_id"])
            .groupBy("device_id", hour)
            .agg(
                count("*").alias("captures"),
                count_if(col("outcome") == "failed").alias("failed_pages"),
                count_if(col("outcome") == "empty").alias("empty_pages"),
                F.sum("valid_cards").alias("valid_cards"),
            )
            .withColumn("throttled", (failed >= 3) & (4 * failed >= col("captures")))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.output.add(batch_id, hours=batch)

    def read(self) -> DataFrame:
        return self.output.read("hours")


class DeviceSessions(StreamJob):
    """Sessionizes each device's captures, splitting on inactivity longer than `gap`.

    Spark's session windows require a watermark and would send all of a busy device's captures to
    one task. Instead, captures are aggregated into tumbling windows (slots) of length `gap`, so a
    slot never spans two sessions. A batch writes only changed slots, which are merged on read.
    """

    output_mode = "update"
    reuses_batch = False
    tables = {"slots": StoredTable.keyed(_SLOTS_SCHEMA, *_SLOT_KEY)}

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self.gap = gap

    def transform(self, search_pages: DataFrame) -> DataFrame:
        slot = period_start("captured_at", self.gap)
        return (
            search_pages.withColumns({"slot": slot, "failed": col("html").isNull()})
            .drop("html")
            .dropDuplicates(["capture_id"])
            .groupBy(*_SLOT_KEY)
            .agg(
                F.min("captured_at").alias("started_at"),
                F.max("captured_at").alias("ended_at"),
                count("*").alias("captures"),
                count_if("failed").alias("failed_pages"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.output.add(batch_id, slots=batch)

    def read(self) -> DataFrame:
        slots = self.output.read("slots")
        window = Window.partitionBy("device_id").orderBy("slot")
        idle_micros = unix_micros("first") - unix_micros(lag("last").over(window))
        session_ids = (
            slots.groupBy("device_id", "slot")
            .agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
            .withColumn("after_pause", idle_micros > microseconds(self.gap))
            .select(
                "device_id",
                "slot",
                count_if("after_pause").over(window).alias("session"),
            )
        )
        return (
            slots.join(session_ids, ["device_id", "slot"])
            .groupBy("device_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("captures").alias("captures"),
                F.sum("failed_pages").alias("failed_pages"),
                count_distinct("unit_id").alias("units"),
            )
            .drop("session")
        )
