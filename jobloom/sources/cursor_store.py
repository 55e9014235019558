"""Persistent cursor table that tracks the next offset for each device and search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.operators.keyed import last_per_key, lookup_join
from jobloom.schemas import CURSOR_CHANGES_SCHEMA, CURSOR_STATE_SCHEMA, SEARCH_KEYS
from jobloom.sources.checkpoint_files import CheckpointFiles
from jobloom.sources.commits import CommitLog, name_of
from jobloom.sources.storage import draft_folder, exists, rename_if_absent
from jobloom.sources.tables import empty_table


class CursorStore:
    """A single-writer Parquet table that supports full overwrites and row-level changes.

    Resets are stored alongside the cursors as tombstones (rows with a null `next_start`), so a
    late-arriving event cannot undo them. Until the first version is published, reads fall back to
    the collectors' `inherited` checkpoint files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inherited: CheckpointFiles | None = None
    ):
        self.spark = spark
        self.commits = CommitLog(spark, folder)
        self.inherited = inherited

    def state(self) -> DataFrame:
        """Return all cursors and resets, each with the `last_seq` of its source event, if any."""
        snapshot_dir = self.commits.latest()
        if snapshot_dir is None:
            empty_state = empty_table(self.spark, CURSOR_STATE_SCHEMA)
            return (
                as_cursor_state(self.inherited.read())
                if self.inherited
                else empty_state
            )
        snapshot = self.spark.read.schema(CURSOR_STATE_SCHEMA).parquet(snapshot_dir)
        changes_dir = self._changes_to(name_of(snapshot_dir))
        if not exists(self.spark, changes_dir):
            return snapshot
        changes = self.spark.read.schema(
            f"{CURSOR_CHANGES_SCHEMA}, batch bigint"
        ).parquet(changes_dir)
        latest_changes = last_per_key(changes, SEARCH_KEYS, ["batch"])
        upserts = latest_changes.filter(~col("deleted")).select(*snapshot.columns)
        return lookup_join(
            snapshot, latest_changes.select(*SEARCH_KEYS), SEARCH_KEYS, "left_anti"
        ).union(upserts)

    def read(self) -> DataFrame:
        """Return the active cursors, excluding resets."""
        return self.state().filter(col("next_start").isNotNull())

    def replace(self, state: DataFrame) -> None:
        """Publish a new snapshot. Readers see the previous state until the write completes."""
        with self.commits.writing() as folder:
            as_cursor_state(state).write.parquet(folder)

    def version(self) -> str:
        """Return the name of the latest snapshot, publishing an initial one if none exists."""
        if self.commits.latest() is None:
            self.replace(self.state())
        return name_of(self.commits.latest())

    def change(self, version: str, batch_id: int, changes: DataFrame) -> None:
        """Atomically apply upserts and deletes to `version`. Idempotent per `batch_id`."""
        with draft_folder(self.spark, self.commits.root) as staging_dir:
            changes.write.parquet(staging_dir)
            rename_if_absent(
                self.spark, staging_dir, f"{self._changes_to(version)}/batch={batch_id}"
            )

    def _changes_to(self, version: str) -> str:
        return f"{self.commits.root}/changes/{version}"


def as_cursor_state(cursors: DataFrame) -> DataFrame:
    """Conform cursors to the state schema, with a null `last_seq` if they have no source event."""
    empty_state = empty_table(cursors.sparkSession, CURSOR_STATE_SCHEMA)
    return empty_state.unionByName(cursors, allowMissingColumns=True).select(
        *empty_state.columns
    )
