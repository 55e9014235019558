"""End-to-end tests for the CLI commands."""

import json

import pytest

from jobloom.__main__ import main
from jobloom.sources.data_folder import DataFolder
from tests.support.samples import UNIT, at, card, job, write_table


@pytest.fixture(autouse=True)
def session(spark, monkeypatch):
    monkeypatch.setattr("jobloom.__main__.build_session", lambda: spark)


def test_pipeline_from_ingest_to_stats(spark, folder, tmp_path):
    page = card("a", salary="€10 - €20") + card("b", salary="€30 - €40")
    write_table(
        tmp_path / "search_pages.parquet",
        "search_pages",
        [(1, "dev1", UNIT, 0, page, at())],
    )
    write_table(tmp_path / "detail_pages.parquet", "detail_pages", [])
    write_table(tmp_path / "countries.parquet", "countries", [("Germany", "DE", 0)])
    (tmp_path / "roles.json").write_text(
        json.dumps([{"name": "Tools", "jobs": [job("Tool Maker")]}])
    )
    data_arg = f"--data-dir={tmp_path}"

    tables_arg = f"--tables={tmp_path}"
    main(
        [
            "ingest",
            data_arg,
            tables_arg,
            f"--categories-file={tmp_path}/roles.json",
            "--hand-back",
        ]
    )
    assert json.loads((tmp_path / "checkpoints/dev1.json").read_text()) == {UNIT: 2}
    main(["compact", data_arg])
    main(["merge", data_arg])
    query_args = [
        "TOOL",
        "shed",
        "--country= germany",
        "--results=1",
        f"--output={tmp_path}/found",
    ]
    main(["search", data_arg, tables_arg, *query_args])
    result_df = spark.read.parquet(f"{tmp_path}/found").select(
        "result_rank", "job_url", "matches"
    )
    assert result_df.collect() == [(1, "a", 2)]
    for file_format in ("jsonl", "csv"):
        main(
            [
                "stats",
                data_arg,
                f"--copy={file_format}",
                f"--output={tmp_path}/{file_format}_stats",
            ]
        )
        stats = spark.read.parquet(f"{tmp_path}/{file_format}_stats").collect()
        assert stats == [("Germany", "Tools", "EUR", 2, 1, 1.0, 10, 25.0, 40)]

    assert folder.cursors.read().count() == 1
    main(["reset", data_arg, "--device-id=dev1"])
    assert folder.cursors.read().isEmpty()
    main(["handback", data_arg])
    assert json.loads((tmp_path / "checkpoints/dev1.json").read_text()) == {}


def test_multi_device_ingest_repair_refresh_and_study(spark, odd_tables, tmp_path):
    tables_arg = f"--tables={odd_tables.path}"
    repaired_data_arg = f"--data-dir={tmp_path}/new"
    main(
        [
            "ingest",
            tables_arg,
            f"--data-dir={tmp_path}/old",
            "--runs",
            f"--report-dir={tmp_path}",
        ]
    )
    main(["repair", f"--data-dir={tmp_path}/old", f"--into={tmp_path}/new"])
    main(["refresh", tables_arg, repaired_data_arg])
    main(["study", tables_arg, repaired_data_arg, f"--into={tmp_path}", "--copy=csv"])
    posting_count = DataFolder(spark, tmp_path / "new").canonical.read().count()
    for name in ("vacancies", "market_study"):
        rows = spark.read.parquet(f"{tmp_path}/tables/{name}").collect()
        assert sum(row.postings for row in rows) == posting_count > 0
    assert list(tmp_path.glob("runs/commit=*/part-*"))


def test_queries_are_listed_and_run_by_name(odd_tables, capsys):
    main(["list"])
    assert "top_employers" in capsys.readouterr().out
    main(["query", "top_employers", f"--tables={odd_tables.path}"])
    assert "market_concentration" in capsys.readouterr().out


def test_conflicting_flags_exit_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "ingest",
                f"--data-dir={tmp_path}",
                f"--tables={tmp_path}",
                "--device=5",
                "--of=4",
            ]
        )
    assert "no slice 5 of 4" in capsys.readouterr().err
