"""Stateful processing that turns cursor events into changes to the streaming cursor table.

Each state key holds a subset of one device's cursors, indexed by unit ID. The entry with a null
unit ID is the device's latest reset.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = (
    "version string, unit_ids array<string>, offsets array<bigint>, seqs array<bigint>"
)


class Cursor(NamedTuple):
    """A cursor row. `next_start` is None for a reset; `last_seq` is None if no event created it."""

    next_start: int | None
    last_seq: int | None


CursorsByUnit = dict[str | None, Cursor]


def latest_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each batch's latest event per search, so frequent polling doesn't create a hot key."""
    for batch in batches:
        sorted_events = pa.table(batch).sort_by("last_seq")
        indexed_events = sorted_events.append_column(
            "place", pa.array(range(len(sorted_events)), pa.int64())
        )
        latest_indices = indexed_events.group_by(["device_id", "unit_id"]).aggregate(
            [("place", "max")]
        )
        yield from sorted_events.take(latest_indices["place_max"]).to_batches()


def apply_events(
    cursors: CursorsByUnit, events: Iterable[tuple[str | None, Cursor]]
) -> CursorsByUnit:
    """Return the cursors after applying events in any order, keeping the highest `last_seq`."""
    cursors = dict(cursors)
    for unit_id, event in events:
        if _is_older_than(cursors.get(None), event) and _is_older_than(
            cursors.get(unit_id), event
        ):
            if unit_id is None:
                cursors = {
                    unit: cursor
                    for unit, cursor in cursors.items()
                    if not _is_older_than(cursor, event)
                }
            cursors[unit_id] = event
    return cursors


def changed_rows(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one key's state and yield the resulting upserts and tombstones.

    Input rows flagged as `stored` are a snapshot of the table `version` that the events apply to.
    State from an older version is discarded because another job has since replaced the table.
    """
    version, *columns = state.get if state.exists else ("", [], [], [])
    state_cursors = {unit_id: Cursor(*row) for unit_id, *row in zip(*columns)}
    snapshot, events = {}, {}
    for row in (row for frame in frames for row in frame.itertuples()):
        if row.version > version:
            version = row.version
            state_cursors = {}
            snapshot = {}
        cursor = Cursor(
            *(None if pd.isna(n) else int(n) for n in (row.next_start, row.last_seq))
        )
        unit_id = None if pd.isna(row.unit_id) else row.unit_id
        if row.stored and row.version == version:
            snapshot[unit_id] = cursor
        elif not row.stored and _is_older_than(events.get(unit_id), cursor):
            events[unit_id] = cursor

    # A batch replayed after a crash arrives before the snapshot, so reapply its state on top.
    before = snapshot | state_cursors
    after = apply_events(
        apply_events(snapshot, state_cursors.items()) if snapshot else state_cursors,
        events.items(),
    )
    state.update(
        (version, list(after), *([row[n] for row in after.values()] for n in (0, 1)))
    )
    upserts = [
        (unit, *row, False) for unit, row in after.items() if before.get(unit) != row
    ]
    tombstones = [(unit, None, None, True) for unit in before if unit not in after]
    if changes := upserts + tombstones:
        output_cols = ["device_id", "unit_id", "next_start", "last_seq", "deleted"]
        yield pd.DataFrame(
            [(key[0], *change) for change in changes], columns=output_cols, dtype=object
        )


def _is_older_than(cursor: Cursor | None, event: Cursor) -> bool:
    return cursor is None or cursor.last_seq is None or cursor.last_seq < event.last_seq


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
