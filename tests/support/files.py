"""Helpers for inspecting and temporarily corrupting job output files."""

import os
from contextlib import contextmanager

import pyarrow.parquet as pq


@contextmanager
def unreadable(files):
    """Temporarily overwrite files with null bytes so that any job reading them fails."""
    originals = {path: (path.read_bytes(), path.stat()) for path in files}
    assert originals
    for path, (content, file_stat) in originals.items():
        _rewrite_preserving_mtime(path, bytes(len(content)), file_stat)
    yield
    for path, (content, file_stat) in originals.items():
        _rewrite_preserving_mtime(path, content, file_stat)


def _rewrite_preserving_mtime(path, content, file_stat):
    path.write_bytes(content)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def count_stored_rows(directory):
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))
