"""Tests for ingest and refresh using hand-written pages. The malformed line is synthetic."""

from dataclasses import replace

import pytest

from jobloom.operators import keyed
from jobloom.plans.refresh import refresh
from jobloom.sources import shards
from tests.support.samples import (
    at,
    card,
    cards,
    job,
    line,
    record,
    request,
    table,
    write_table,
)

THREE_PAGES = [(0, cards("a", "b")), (2, cards("b", "c")), (4, cards("d"))]


def offsets(folder):
    return {row.device_id: row.next_start for row in folder.cursors.read().collect()}


def test_plain_shard_keys_reflect_current_file_contents(folder, tmp_path):
    (tmp_path / "shards").mkdir()
    for urls in ("a", "bc"):
        (tmp_path / "shards/jobs.dev1.jsonl").write_text("\n".join(map(line, urls)))
        assert sorted(
            row.job_url for row in folder.shards.keys("dev1").collect()
        ) == list(urls)
