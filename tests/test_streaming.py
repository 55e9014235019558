"""Test streaming jobs, restarting them for every batch. The malformed line is synthetic."""

import random
from datetime import date

import pytest
from jobloom.operators.units import known_units
from jobloom.sources import commits
from jobloom.streaming import output
from jobloom.streaming.base import read_file_stream
from jobloom.streaming.cursors import CursorState
from jobloom.streaming.devices import CaptureHealth, DeviceSessions
from jobloom.streaming.listings import DetailJoin, RecentDedup, StreamIngest
from jobloom.streaming.shards import LiveMerge, MarketCounts
from tests.support import samples
from tests.support.files import count_stored_rows, unreadable
from tests.support.plans import count_shuffled_rows
from tests.support.samples import (
    UNIT,
    at,
    card,
    cards,
    make_detail_html,
    line,
    pay,
    record,
    table,
)
from tests.support.tables import assert_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a job's source directories (one kwarg per table) and run it until idle."""

    def run(job, files_per_batch=None, **inputs):
        for name, rows in inputs.items():
            source_dir = tmp_path / "inbox" / name
            source_dir.mkdir(parents=True, exist_ok=True)
            if rows:
                samples.write_table(
                    source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
                    name,
                    rows,
                )
        source_dirs = {name: tmp_path / "inbox" / name for name in inputs}
        streams = (
            read_file_stream(spark, source_dirs[name], name, files_per_batch)
            for name in inputs
        )
        query = job.start(*streams, availableNow=True)
        query.awaitTermination()
        return query

    return run


def page(capture_id, html, unit=UNIT, device="dev1", **elapsed):
    return capture_id, device, unit, 0, html, at(**elapsed)


def lines(start, *texts):
    return [
        ("jobs.dev1.jsonl", number, text) for number, text in enumerate(texts, start)
    ]


def crash_before_checkpoint_commit(job, deliver, monkeypatch, **inputs):
    """Fail after writing a batch but before its checkpoint commit, so the next run replays it."""
    original_store = job.store

    def store_and_crash(batch, batch_id):
        original_store(batch, batch_id)
        raise InterruptedError("crash")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="crash"):
        patch.setattr(job, "store", store_and_crash)
        deliver(job, **inputs)


def make_sample_units(spark):
    return known_units(
        table(spark, "taxonomy", [(0, "Tools", None, [samples.job("Tool Maker")])]),
        table(spark, "countries", [("Germany", "DE")]),
    )


def test_recent_dedup_expires_only_old_listings(spark, tmp_path, deliver):
    job = RecentDedup(spark, tmp_path)
    deliver(job, search_pages=[page(1, cards("a", "a"))])
    deliver(
        job, search_pages=[page(2, cards("a"), days=6), page(3, cards("b"), days=20)]
    )
    deliver(job, search_pages=[page(4, cards("a", "b"), days=21)])
    assert_rows(
        job.read().select("job_url", "capture_id"), [("a", 1), ("b", 3), ("a", 4)]
    )


def test_detail_join_updates_when_either_side_arrives(spark, tmp_path, deliver):
    job = DetailJoin(spark, tmp_path)
    early_details = [
        (1, "a", make_detail_html("Later"), at(minutes=90)),
        (2, "b", make_detail_html(""), at(minutes=110)),
        (3, "c", make_detail_html("Too late"), at(minutes=110, microseconds=1)),
        (4, "c", make_detail_html("Too early"), at(minutes=49)),
        (5, "c", None, at(minutes=51)),
    ]
    search_page = page(7, cards("a", "a", "b", "c", "d"), minutes=50)
    late_details = [
        (6, "a", make_detail_html("First"), at(minutes=50)),
        (8, "d", make_detail_html("D"), at(minutes=50.5)),
    ]
    deliver(job, search_pages=[], detail_pages=early_details)
    deliver(job, search_pages=[search_page], detail_pages=[])
    deliver(job, search_pages=[], detail_pages=late_details + early_details[:1])
    assert_rows(
        job.read().drop("capture_id"),
        [
            ("a", 6, 0, "First"),
            ("b", 2, 3_600_000, None),
            ("c", None, None, None),
            ("d", 8, 30_000, "D"),
        ],
    )


def test_health_counts_late_captures_and_ignores_duplicates(spark, tmp_path, deliver):
    job = CaptureHealth(spark, tmp_path)
    deliver(
        job,
        search_pages=[page(1, None), page(2, cards("a", "a")), page(3, "", days=30)],
    )
    deliver(
        job,
        search_pages=[
            page(1, None),
            page(4, None, minutes=59),
            page(5, None, minutes=1),
        ],
    )
    assert_rows(
        job.read(),
        [("dev1", at(), 4, 3, 0, 2, True), ("dev1", at(days=30), 1, 0, 1, 0, False)],
    )


def test_late_capture_merges_two_sessions(spark, tmp_path, deliver):
    job = DeviceSessions(spark, tmp_path)
    past_gap = {"minutes": 90, "microseconds": 1}
    first_batch = [
        page(1, ""),
        page(2, "", minutes=60),
        page(3, "", **past_gap),
        page(4, "", device="dev2"),
    ]
    deliver(job, search_pages=first_batch)
    job.compact()
    assert job.read().count() == 4
    deliver(job, search_pages=[page(5, None, unit="other", minutes=30), page(1, "")])
    assert_rows(
        job.read(),
        [
            ("dev1", at(), at(minutes=60), 3, 1, 2),
            ("dev1", at(**past_gap), at(**past_gap), 1, 0, 1),
            ("dev2", at(), at(), 1, 0, 1),
        ],
    )


def test_late_set_event_does_not_restore_reset_cursor(spark, folder, deliver):
    folder.cursors.replace(
        table(spark, "saved_cursors", [("dev1", "a", 1), ("dev2", "b", 2)])
    )
    job = CursorState(folder)
    deliver(job, cursor_events=[(5, "dev1", None, "reset"), (6, "dev2", "a", "reset")])
    set_events = [
        (3, "dev1", "a", "set", 30),
        (4, "dev2", "a", "set", 40),
        (7, "dev1", "b", "set", 70),
    ]
    deliver(job, cursor_events=set_events)
    assert_rows(job.read(), [("dev1", "b", 70, 7), ("dev2", "b", 2, None)])


def test_live_merge_keeps_first_record_and_quarantines_invalid_lines(
    spark, tmp_path, deliver
):
    job = LiveMerge(spark, tmp_path)
    for title in ("stored", "seeded twice"):
        job.seed(table(spark, "job_postings", [record("a", job_title=title)]))
    deliver(
        job,
        shard_lines=lines(
            10, line("a"), line("b", job_title="first"), "", "{", line(None)
        ),
    )
    deliver(job, shard_lines=lines(1, line("b", job_title="second"), line("c")))
    assert_rows(
        job.read().select("job_url", "job_title", "is_new"),
        [("a", "stored", False), ("b", "first", True), ("c", None, True)],
    )
    assert_rows(
        job.set_aside().select("line_text", "reason"),
        [("{", "bad_line"), (line(None), "no_url")],
    )


def test_compaction_preserves_results_and_supersedes_earlier_commits(
    spark, tmp_path, deliver
):
    job = LiveMerge(spark, tmp_path)
    job.seed(table(spark, "job_postings", [record("a")]))
    deliver(job, shard_lines=lines(1, line("b")))
    job.compact()
    deliver(job, shard_lines=lines(2, line("a"), line("b"), line("c")))
    assert_rows(
        job.read().select("job_url", "is_new"), [("a", False), ("b", True), ("c", True)]
    )
    assert len({file.rpartition("/")[0] for file in job.read().inputFiles()}) == 2


def test_market_counts_are_idempotent_on_batch_replay(
    spark, tmp_path, deliver, monkeypatch
):
    job = MarketCounts(spark, tmp_path)
    fields = {"country": "Peru", "posted_date": "2025-05-09"}
    first_batch = lines(
        1,
        line("a?1", **fields),
        line("b", salary=pay(1, 2), **fields),
        line("a"),
        line(None),
    )
    crash_before_checkpoint_commit(job, deliver, monkeypatch, shard_lines=first_batch)
    deliver(
        job,
        shard_lines=lines(
            9, *(line(url, salary=pay(1, 2), **fields) for url in ("a?2", "b"))
        ),
    )
    assert_rows(
        job.read(),
        [("Peru", None, date(2025, 5, 1), 4, 2, 2), (None, None, None, 1, 1, 0)],
    )


def test_repeated_polls_are_deduplicated_before_shuffle(
    spark, folder, tmp_path, deliver
):
    polls = [page(n, cards("a", "b"), seconds=n) for n in range(3000)]
    ingest = StreamIngest(
        folder, table(spark, "detail_pages", []), make_sample_units(spark)
    )
    for job, pages in ((ingest, polls), (RecentDedup(spark, tmp_path / "recent"), [])):
        query = deliver(job, search_pages=pages)
        assert job.read().count() == 2
        assert 0 < count_shuffled_rows(spark, job_group=str(query.runId)) < 100


def test_restarted_ingest_reuses_parsed_details(spark, folder, deliver):
    details = table(spark, "detail_pages", [(1, "a", make_detail_html("Text"), at())])
    StreamIngest(folder, details, make_sample_units(spark))
    job = StreamIngest(folder, details.limit(0), make_sample_units(spark))
    deliver(job, search_pages=[page(1, cards("a"))])
    assert job.read().select("description").collect() == [("Text",)]


def test_recent_dedup_drops_no_rows_from_large_out_of_order_backlog(
    spark, tmp_path, deliver
):
    source_dir = tmp_path / "inbox/search_pages"
    source_dir.mkdir(parents=True)
    for n in range(2100):
        newest_first = [page(n, cards(f"u{n}"), days=20 - n / 105)]
        samples.write_table(source_dir / f"{n}.parquet", "search_pages", newest_first)
    job = RecentDedup(spark, tmp_path)
    deliver(job, files_per_batch=1000, search_pages=[])
    assert job.read().count() == 2100


def test_recent_dedup_does_not_read_output_outside_dedup_window(
    spark, tmp_path, deliver
):
    job = RecentDedup(spark, tmp_path)
    deliver(job, search_pages=[page(1, cards("a"))])
    with unreadable(tmp_path.glob("output/**/*.parquet")):
        deliver(
            job,
            search_pages=[page(2, cards("a"), days=15), page(3, cards("b"), days=-99)],
        )
    deliver(
        job, search_pages=[page(4, cards("a"), days=-6), page(5, cards("b"), days=-92)]
    )
    assert_rows(job.read().select("capture_id"), [(1,), (2,), (3,), (5,)])


def test_detail_join_does_not_scan_intervening_time_range_for_late_row(
    spark, tmp_path, deliver
):
    job = DetailJoin(spark, tmp_path)
    deliver(
        job,
        search_pages=[page(n, cards("a"), days=n) for n in range(9)],
        detail_pages=[],
    )
    with unreadable(tmp_path.glob("output/**/*.parquet")):
        out_of_range_pages = [
            page(10, cards("a"), days=-30),
            page(11, cards("a"), days=30),
        ]
        deliver(job, search_pages=out_of_range_pages, detail_pages=[])
    assert job.read().count() == 11


def test_batch_does_not_read_or_rewrite_live_table(
    spark, tmp_path, deliver, monkeypatch
):
    job = LiveMerge(spark, tmp_path)
    job.seed(table(spark, "job_postings", [record(f"u{n}") for n in range(500)]))
    crash_before_checkpoint_commit(
        job, deliver, monkeypatch, shard_lines=lines(1, line("a"))
    )
    deliver(job, shard_lines=[])
    with unreadable(tmp_path.glob("output/**/*.parquet")):
        deliver(job, shard_lines=lines(2, line("a"), line("u7"), line("b")))
    assert count_stored_rows(tmp_path / "output") == job.read().count() == 502


def test_batch_does_not_read_or_rewrite_existing_sessions(spark, tmp_path, deliver):
    job = DeviceSessions(spark, tmp_path)
    deliver(job, search_pages=[page(n, "", hours=n) for n in range(200)])
    with unreadable(tmp_path.glob("output/**/*.parquet")):
        deliver(job, search_pages=[page(200, "", minutes=30)])
    assert (count_stored_rows(tmp_path / "output"), job.read().count()) == (201, 199)


def test_batch_does_not_read_or_rewrite_cursor_table(spark, folder, tmp_path, deliver):
    folder.cursors.replace(
        table(spark, "saved_cursors", [("d", str(n), n) for n in range(200)])
    )
    job = CursorState(folder)
    deliver(job, cursor_events=[])
    with unreadable(tmp_path.glob("cursors/**/*.parquet")):
        deliver(job, cursor_events=[(1, "d", "7", "reset")])
    assert (count_stored_rows(tmp_path / "cursors"), job.read().count()) == (201, 199)
    job.compact()
    assert job.read().count() == 199


def test_batch_writes_changed_cursors_and_tombstones_but_not_raw_events(
    spark, folder, tmp_path, deliver
):
    def read_changes(batch_id):
        (path,) = tmp_path.glob(f"cursors/changes/*/batch={batch_id}")
        return spark.read.parquet(str(path)).filter("unit_id IS NOT NULL")

    folder.cursors.replace(
        table(spark, "saved_cursors", [("d", "a", 1), ("e", "a", 2)])
    )
    job, large_offset = CursorState(folder), 2**62 + 1
    set_events = [(seq, "d", "b", "set", large_offset + seq) for seq in range(3001)]
    query = deliver(job, cursor_events=set_events)
    assert read_changes(0).collect() == [("d", "b", large_offset + 3000, 3000, False)]
    assert count_shuffled_rows(spark, str(query.runId)) < 10
    deliver(
        job,
        cursor_events=[
            set_events[5],
            (4000, "d", None, "reset"),
            (4001, "d", "c", "set", 7),
        ],
    )
    tombstones = [("d", unit, None, None, True) for unit in "ab"]
    assert_rows(read_changes(1), [*tombstones, ("d", "c", 7, 4001, False)])


def test_batch_looks_up_descriptions_by_key(spark, folder, tmp_path, deliver):
    existing_details = [
        (n, f"u{n}", make_detail_html(f"Text {n}"), at()) for n in range(2000)
    ]
    job = StreamIngest(
        folder, table(spark, "detail_pages", existing_details), make_sample_units(spark)
    )
    deliver(job, search_pages=[])
    with unreadable(tmp_path.glob("parsed/**/*.parquet")):
        query = deliver(job, search_pages=[page(1, cards("u7", "u8", "unfetched"))])
    (state,) = query.lastProgress["stateOperators"]
    assert (state["numRowsUpdated"], state["numRowsTotal"]) == (6, 2004)

    new_details = [
        (5000, "u7", make_detail_html("Newer"), at(days=1)),
        (5001, "u8", make_detail_html("Older"), at(days=-1)),
    ]
    job.add_details(
        table(spark, "detail_pages", [*new_details, (5002, "u8", None, at(days=2))])
    )
    deliver(job, search_pages=[page(2, cards("u7", "u8"), device="dev2")])
    assert_rows(
        job.read().select("device_id", "description"),
        [("dev1", text) for text in ("Text 7", "Text 8", None)]
        + [("dev2", "Newer"), ("dev2", "Text 8")],
    )


@pytest.mark.parametrize("kind", [CaptureHealth, MarketCounts, RecentDedup, DetailJoin])
def test_compaction_preserves_results_for_remaining_jobs(
    spark, tmp_path, deliver, kind
):
    job = kind(spark, tmp_path)
    for n in (1, 2):
        inputs = {"search_pages": [page(n, cards("a", f"u{n}"), minutes=n)]}
        if kind is DetailJoin:
            inputs["detail_pages"] = [
                (n, "a", make_detail_html(f"Text {n}"), at(minutes=9 - n))
            ]
        if kind is MarketCounts:
            inputs = {"shard_lines": lines(2 * n, line("a"), line(f"u{n}"))}
        deliver(job, **inputs)
    before = job.read().collect()
    job.compact()
    assert (
        before
        and len({file.rpartition("/")[0] for file in job.read().inputFiles()}) == 1
    )
    assert_rows(job.read(), before)


def test_state_store_uses_rocksdb_and_batch_does_not_list_existing_output(
    spark, folder, tmp_path, deliver, monkeypatch
):
    live_merge = LiveMerge(spark, tmp_path / "live")
    ingest = StreamIngest(
        folder, table(spark, "detail_pages", []), make_sample_units(spark)
    )
    deliver(live_merge, shard_lines=lines(1, line("a")))
    deliver(ingest, search_pages=[page(1, cards("a"))])
    with monkeypatch.context() as patch:
        for module in (commits, output):
            patch.setattr(module, "matching_paths", None)
        patch.setattr(output.StreamOutput, "read", None)
        deliver(live_merge, shard_lines=lines(2, line("a"), line("b")))
        deliver(ingest, search_pages=[page(2, cards("a", "b"))])
    assert live_merge.read().count() == ingest.read().count() == 2
    for path in ("live", "streams/ingest"):
        suffixes = {
            file.suffix
            for file in (tmp_path / path / "progress/state").rglob("[0-9]*.*")
        }
        assert ".changelog" in suffixes and ".delta" not in suffixes


def test_append_to_existing_output_fails_without_original_checkpoint(
    spark, tmp_path, deliver
):
    job = RecentDedup(spark, tmp_path)
    job.output.advance(batch_id=5, query_id="another query")
    with pytest.raises(Exception, match="lost the progress"):
        deliver(job, search_pages=[page(1, cards("a"))])
