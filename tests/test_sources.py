"""Write/read round-trip tests for file storage."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, sha2
from jobloom.schemas import RECORD_FIELDS
from jobloom.sources.commits import CommitLog
from jobloom.sources.formats import FILE_FORMATS
from jobloom.sources.storage import matching_paths, scratch_table, get_shared_folder
from tests.support.samples import job, pay, record, table

EDGE_CASE_TEXTS = [
    *(
        '"',
        '""',
        'a "b", c',
        "\\",
        '\\"',
        "ends in \\",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        " outer\t ",
    ),
    *("#first", "null", "job_url", "ü\u2028🚀", "\x00\x1f", "\ufeffmark", ",", "'"),
]


def test_commit_is_visible_only_after_publish(spark, tmp_path):
    commits = CommitLog(spark, str(tmp_path))
    with commits.writing(".first") as committed_dir:
        spark.range(1).write.parquet(committed_dir)
    with pytest.raises(InterruptedError), commits.writing(".second") as aborted_dir:
        spark.range(2).write.parquet(aborted_dir)
        raise InterruptedError
    assert [Path(path).name for path in commits.published()] == [
        Path(committed_dir).name
    ]
    assert (
        commits.has(".first") and not commits.has(".second") and not commits.has(".fir")
    )
    assert commits.begin() > aborted_dir > committed_dir


def test_dataset_round_trip_preserves_values_and_order(spark, folder):
    records = [
        dict.fromkeys(RECORD_FIELDS, text) | {"salary": pay(n, None, text)}
        for n, text in enumerate(sorted(EDGE_CASE_TEXTS))
    ]
    records.insert(0, record(None))
    folder.canonical.replace(table(spark, "job_postings", records[::-1]))
    for file_format in FILE_FORMATS:
        rows = folder.canonical.read_ranked(file_format).orderBy("sort_rank").collect()
        expected = [
            {"sort_rank": rank} | fields for rank, fields in enumerate(records, 1)
        ]
        assert [row.asDict(recursive=True) for row in rows] == expected


def test_json_and_csv_outputs_are_readable_by_standard_parsers(spark, folder, tmp_path):
    fields = record("u", job_title='a "b",\nc\\', salary=pay(1, 2))
    folder.canonical.replace(table(spark, "job_postings", [fields]))
    (json_path,), (csv_path,) = (
        list(tmp_path.rglob(f"part-*.{suffix}")) for suffix in ("json", "csv")
    )
    assert list(json.loads(json_path.read_text()).items()) == list(fields.items())
    with csv_path.open(newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert tuple(row) == RECORD_FIELDS
    assert (row["job_title"], json.loads(row["salary"])) == (
        fields["job_title"],
        pay(1, 2),
    )


def test_append_adds_rows_without_modifying_existing_files(spark, folder, tmp_path):
    rows = [("007", "a", [1]), ("é_1", 'b,"\n', None), ("", None, [])]
    batch = spark.createDataFrame(
        rows, "shard_id string, note string, numbers array<int>"
    )
    assert folder.shards.append(batch, ["note", "numbers"]) == 3
    before = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    folder.shards.append(batch, ["note", "numbers"])
    assert folder.shards.append(batch.limit(0), ["note", "numbers"]) == 0

    assert len(folder.shards.commits.published()) == 2
    assert all(path.read_bytes() == content for path, content in before.items())
    for file_format in FILE_FORMATS:
        actual = folder.shards.read(
            "note string, numbers array<int>", file_format
        ).collect()
        assert sorted(map(tuple, actual), key=repr) == sorted(rows * 2, key=repr)


def test_append_accepts_arbitrary_columns_and_preserves_row_order(spark, folder):
    schema = "file_name string, commit int, _row string, place map<string, int>"
    rows = [("x y%", f"name {n}", n, "r", {"k": n}) for n in (5, 1, 9, 3)]
    batch = spark.createDataFrame(rows, f"shard_id string, {schema}")
    folder.shards.append(batch, batch.columns[1:])
    for file_format in FILE_FORMATS:
        actual = folder.shards.read(schema, file_format).collect()
        assert sorted(map(tuple, actual)) == sorted(rows)

    folder.shards.append(batch, ["commit"])
    lines = folder.shards.lines().orderBy("_block", "_row").collect()
    assert [json.loads(line.line_text)["commit"] for line in lines] == [5, 1, 9, 3] * 2
    assert {line.source for line in lines} == {"jobs.x y%.jsonl"}


def test_hot_shard_is_written_in_parallel_and_preserves_order(spark, folder, tmp_path):
    padding = sha2(col("id").cast("string"), 512).alias("padding")
    batch = spark.range(30_000).select(lit("busy").alias("shard_id"), "id", padding)
    folder.shards.append(batch.repartition(5), ["id", "padding"], order=["id"])
    assert len(list(tmp_path.rglob("part-*.json"))) > 2
    lines = folder.shards.lines().orderBy("_block", "_row").collect()
    assert [json.loads(line.line_text)["id"] for line in lines] == list(range(30_000))


def test_cursors_fall_back_to_json_files_until_table_exists(spark, folder, tmp_path):
    (tmp_path / "checkpoints").mkdir()
    (tmp_path / "checkpoints" / "lab pc+é.1.json").write_text(
        json.dumps({"a|b|c": 25}, indent=1)
    )
    assert folder.cursors.read().collect() == [("lab pc+é.1", "a|b|c", 25, None)]
    folder.cursors.replace(table(spark, "saved_cursors", [("dev1", "x", 40)]))
    assert folder.cursors.read().collect() == [("dev1", "x", 40, None)]


def test_scratch_table_uses_shared_folder_and_is_deleted_on_exit(spark):
    with scratch_table(spark, spark.range(3)) as df:
        file = df.inputFiles()[0]
        assert (
            df.count() == 3 and get_shared_folder(spark).removeprefix("file:") in file
        )
    assert not matching_paths(spark, file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
