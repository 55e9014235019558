"""Streaming maintenance of the cursor table from update and reset events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, pmod, when
from pyspark.sql.streaming.state import GroupStateTimeout

from jobloom.operators.cursors import as_cursor_rows
from jobloom.schemas import CURSOR_CHANGES_SCHEMA, CURSOR_STATE_SCHEMA
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.storage import draft_folder, exists, rename_if_absent
from jobloom.streaming.base import StreamJob
from jobloom.streaming.cursor_fold import STATE_SCHEMA, changed_rows, latest_events

# Number of state keys a device's cursors are hashed into. Changing it requires a new checkpoint.
_KEYS_PER_DEVICE = 8


class CursorState(StreamJob):
    """Applies updates and resets, which may arrive out of order, to a data folder's cursor table.

    The state store mirrors the table, so a batch never reads it. Each batch writes only its
    inserts, updates and deletes; late or duplicate events write nothing. While the job is stopped,
    an ingest or any other job may replace the table, and the state is then reinitialized from it.
    """

    output_mode = "update"
    reuses_batch = False

    def __init__(self, folder: DataFolder):
        super().__init__(folder.spark, f"{folder.path}/streams/cursors")
        self.cursors = folder.cursors
        self._version = None

    def transform(self, cursor_events: DataFrame) -> DataFrame:
        """Return the upserts and tombstones for each batch of events."""
        self._version = self.cursors.version()
        events = as_cursor_rows(cursor_events).mapInArrow(
            latest_events, CURSOR_STATE_SCHEMA
        )
        metadata_cols = {"version": lit(self._version), "stored": lit(False)}
        rows = events.withColumns(metadata_cols).unionByName(self._stored_rows())

        # Fan out a device-level reset to all of the device's state keys.
        unit_key = array(pmod(F.hash("unit_id"), _KEYS_PER_DEVICE))
        keys = when(isnull("unit_id"), lit(list(range(_KEYS_PER_DEVICE)))).otherwise(
            unit_key
        )
        # Pandas would convert nullable integers to floats, losing precision on large values.
        casts = {
            name: col(name).cast("decimal(19, 0)")
            for name in ("next_start", "last_seq")
        }
        keyed_rows = rows.withColumns(casts).withColumn("key", explode(keys))
        return keyed_rows.groupBy("device_id", "key").applyInPandasWithState(
            changed_rows,
            CURSOR_CHANGES_SCHEMA,
            STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.cursors.change(self._version, batch_id, batch)

    def read(self) -> DataFrame:
        return self.cursors.read()

    def compact(self) -> None:
        self.cursors.replace(self.cursors.state())

    def _stored_rows(self) -> DataFrame:
        """Stream one snapshot per table version, taken when that version is first seen."""
        root = f"{self.path}/versions"
        if not exists(self.spark, f"{root}/{self._version}"):
            snapshot = self.cursors.state().withColumn("version", lit(self._version))
            with draft_folder(self.spark, self.path) as staging_dir:
                snapshot.write.parquet(staging_dir)
                rename_if_absent(self.spark, staging_dir, f"{root}/{self._version}")
        reader = self.spark.readStream.schema(f"{CURSOR_STATE_SCHEMA}, version string")
        return reader.parquet(root, recursiveFileLookup=True).withColumn(
            "stored", lit(True)
        )
