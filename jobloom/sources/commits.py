"""Atomic writes on a plain file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from jobloom.sources.storage import (
    create_marker,
    exists,
    matching_paths,
    allocate_folder_path,
    read_pointer,
    write_pointer,
)

_COMMIT_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered `commit=` folders under one root, each published by a marker file.

    Overwritten tables read the latest commit, and append-only tables read all commits. A failed job
    only leaves a folder that readers ignore, and a job can safely read the table it is overwriting.
    Writes avoid directory listings, so their cost does not grow with the number of commits.
    """

    spark: SparkSession
    root: str

    def published(self, after: str = "") -> list[str]:
        """Return the published commit folders whose names sort after `after`, oldest first."""
        names = map(name_of, matching_paths(self.spark, f"{self.root}/commit=*"))
        folders = (f"{self.root}/{name}" for name in names if name > after)
        # Match by prefix because earlier versions included a stream's label in the marker name.
        return [
            folder
            for folder in folders
            if matching_paths(self.spark, f"{folder}/{_COMMIT_MARKER}*")
        ]

    def latest(self) -> str | None:
        """Return the folder of the latest published commit, if any."""
        names = map(
            name_of, reversed(matching_paths(self.spark, f"{self.root}/commit=*"))
        )
        folders = (f"{self.root}/{name}" for name in names)
        return next(
            (
                folder
                for folder in folders
                if exists(self.spark, f"{folder}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def has(self, label: str) -> bool:
        """Return whether a commit was published with this label. Used to make replays idempotent."""
        name = read_pointer(self.spark, f"{self.root}/_labels/{label}")
        if name is None:
            return False
        # Only compaction removes commits, so a missing folder means the commit was published.
        folder = f"{self.root}/{name}"
        return exists(self.spark, f"{folder}/{_COMMIT_MARKER}") or not exists(
            self.spark, folder
        )

    def begin(self) -> str:
        """Allocate a folder path that sorts after all existing commits, published or not."""
        counter_path = f"{self.root}/_LAST"
        if (last_number := read_pointer(self.spark, counter_path)) is None:
            existing_commits = matching_paths(self.spark, f"{self.root}/commit=*")
            last_number = (
                existing_commits[-1].rpartition("=")[2].partition("-")[0]
                if existing_commits
                else 0
            )
        next_number = f"{int(last_number) + 1:09d}"
        write_pointer(self.spark, counter_path, next_number)
        return allocate_folder_path(
            f"{self.root}/commit={next_number}-", unique_digits=8
        )

    def publish(self, folder: str, label: str = "") -> None:
        """Make a folder returned by `begin` visible to readers."""
        if label:
            write_pointer(self.spark, f"{self.root}/_labels/{label}", name_of(folder))
        create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")

    @contextmanager
    def writing(self, label: str = "") -> Iterator[str]:
        """Yield a new commit folder and publish it if the block succeeds."""
        folder = self.begin()
        yield folder
        self.publish(folder, label)


def name_of(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]
