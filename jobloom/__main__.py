"""The command line: `python -m jobloom COMMAND`, or this file under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobloom.analytics.market import market_stats
from jobloom.analytics.search import search_postings
from jobloom.analytics.vacancies import publish_market_study
from jobloom.catalog import discover_queries
from jobloom.operators.units import Selection
from jobloom.plans.compaction import FILE_BYTES, compact_parsed_pages, compact_shards
from jobloom.plans.cursor_updates import reset_cursors
from jobloom.plans.fleet import ingest_runs
from jobloom.plans.handback import hand_back
from jobloom.plans.ingest import Captures, ingest
from jobloom.plans.merge import merge
from jobloom.plans.refresh import refresh
from jobloom.plans.shard_repair import repair_shards
from jobloom.session import build_session
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.formats import FILE_FORMATS
from jobloom.sources.tables import read_table, read_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A request that makes no sense ends with a message instead of a trace."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except ValueError as error:
        parser.error(str(error))


def _ingest(options: argparse.Namespace) -> None:
    """Turn captured pages into records in per-device shards."""
    flags = options.countries, options.categories, options.device, options.of
    selection = Selection(*flags, options.full_countries, options.substring)
    of_one_run = options.device_id, options.override_checkpoint, options.max_pages
    if options.runs and any((*flags, options.full_countries, *of_one_run)):
        raise ValueError("--runs takes each run's flags from the run_requests table.")
    folder = _open_data_folder(options)
    captures = Captures.read(folder.spark, options.tables, options.categories_file)
    if options.runs:
        requests = read_table(folder.spark, options.tables, "run_requests")
        ingest_runs(folder, captures, requests, options.substring)
    else:
        ingest(
            folder,
            captures,
            selection,
            device_id=options.device_id,
            override_checkpoint=options.override_checkpoint,
            max_pages=options.max_pages,
        )
    if options.hand_back:
        hand_back(folder)
    if options.merge:
        merge(folder)


def _merge(options: argparse.Namespace) -> None:
    """Fold the shards into the canonical dataset."""
    merge(
        _open_data_folder(options),
        options.out_jsonl,
        options.out_csv,
        options.ignore_tracking,
    )


def _compact(options: argparse.Namespace) -> None:
    """Fold small appends and deliveries into few files, keeping every record and its order."""
    folder = _open_data_folder(options)
    compact_shards(folder, options.file_mb << 20)
    compact_parsed_pages(folder)


def _handback(options: argparse.Namespace) -> None:
    """Write the stored cursors to the checkpoint files that the collectors resume from."""
    hand_back(_open_data_folder(options))


def _search(options: argparse.Namespace) -> None:
    """Rank the postings of the canonical dataset in one country by some keywords."""
    folder = _open_data_folder(options)
    tables = folder.canonical.read(), read_table(
        folder.spark, options.tables, "countries"
    )
    found = search_postings(
        *tables, " ".join(options.keywords), options.country, options.results
    )
    _write_or_show(found, options.output, options.results)


def _refresh(options: argparse.Namespace) -> None:
    """Merge, and update every row from later captures, in one new version."""
    folder = _open_data_folder(options)
    refresh(
        folder,
        Captures.read(folder.spark, options.tables),
        options.out_jsonl,
        options.out_csv,
    )


def _repair(options: argparse.Namespace) -> None:
    """Copy the shards to a new data folder without their bad lines and replayed records."""
    folder = _open_data_folder(options)
    repair_shards(
        folder.shards, DataFolder(folder.spark, options.into, options.report_dir)
    )


def _study(options: argparse.Namespace) -> None:
    """Reduce the canonical dataset to distinct vacancies, and report on each country and role."""
    folder = _open_data_folder(options)
    catalogue = read_tables(folder.spark, options.tables, "taxonomy", "countries")
    output = DataFolder(folder.spark, options.into)
    publish_market_study(folder.canonical.read(options.copy), *catalogue, output)


def _reset(options: argparse.Namespace) -> None:
    """Make a device's searches, or one of them, start from the first page again."""
    reset_cursors(
        _open_data_folder(options).cursors, options.device_id, options.unit_id
    )


def _stats(options: argparse.Namespace) -> None:
    """Summarise the canonical dataset by country, category and currency."""
    _write_or_show(
        market_stats(build_session(), options.data_dir, options.copy), options.output
    )


def _query(options: argparse.Namespace) -> None:
    """Run one of the listed queries on a folder of tables."""
    query = discover_queries()[options.name]
    if options.report_dir and "report_dir" not in inspect.signature(query).parameters:
        raise ValueError(f"{options.name} writes no report.")
    chosen = {"report_dir": options.report_dir} if options.report_dir else {}
    _write_or_show(query(build_session(), options.tables, **chosen), options.output)


def _list(options: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _open_data_folder(options: argparse.Namespace) -> DataFolder:
    return DataFolder(build_session(), options.data_dir, options.report_dir)


def _write_or_show(rows: DataFrame, output: str | None, shown: int = 20) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(shown, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobloom")
    parser.set_defaults(report_dir=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "--tables": {"required": True, "help": "folder of NAME.parquet input tables"},
        "--data-dir": {
            "required": True,
            "help": "folder of shards, cursors and merged data",
        },
        "--output": {
            "help": "new folder for the rows as Parquet; without it a few are shown"
        },
        "--into": {"required": True, "help": "folder for the results"},
        "--report-dir": {"help": "write reports here instead"},
        "--out-jsonl": {"help": "publish the JSON-lines copy here instead"},
        "--out-csv": {"help": "publish the CSV copy here instead"},
        "--copy": {
            "choices": FILE_FORMATS,
            "default": "jsonl",
            "help": "which copy to read",
        },
    }

    def command(run, *shared_flags: str):
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        for name in shared_flags:
            added.add_argument(name, **shared[name])
        return added.add_argument

    flag = command(_ingest, "--tables", "--data-dir", "--report-dir")
    flag(
        "--runs",
        action="store_true",
        help="carry out every start in the run_requests table",
    )
    flag(
        "--categories-file", help="JSON catalogue to use in place of the taxonomy table"
    )
    flag("--countries", metavar="A,B", help="only searches in these countries")
    flag("--categories", metavar="A,B", help="only searches of these categories")
    flag("--substring", action="store_true", help="a name selects all that contain it")
    flag(
        "--full-countries",
        action="store_true",
        help="all countries, not just the default ones",
    )
    flag(
        "--device",
        type=int,
        metavar="N",
        help="only slice N of the searches; needs --of",
    )
    flag("--of", type=int, metavar="M", help="the number of slices")
    flag(
        "--device-id", help="only this device's pages and cursors; slice N implies devN"
    )
    flag(
        "--override-checkpoint",
        action="store_true",
        help="start from the first pages again",
    )
    flag(
        "--max-pages",
        type=int,
        help="leave each search's further pages to the next run",
    )
    flag(
        "--hand-back",
        action="store_true",
        help="update the collectors' checkpoints afterwards",
    )
    flag("--merge", action="store_true", help="merge the shards afterwards")

    flag = command(_merge, "--data-dir", "--report-dir", "--out-jsonl", "--out-csv")
    flag(
        "--ignore-tracking",
        action="store_true",
        help="compare URLs without query and fragment",
    )

    flag = command(_compact, "--data-dir", "--report-dir")
    flag(
        "--file-mb",
        type=int,
        default=FILE_BYTES >> 20,
        help="the size of file to aim for",
    )

    flag = command(_search, "--tables", "--data-dir", "--output")
    flag("keywords", nargs="+", metavar="WORD")
    flag("--country", required=True)
    flag("--results", type=int, default=25)

    flag = command(_reset, "--data-dir")
    flag("--device-id", required=True)
    flag("--unit-id", metavar="COUNTRY|CATEGORY|KEYWORD")

    command(_handback, "--data-dir", "--report-dir")
    command(
        _refresh, "--tables", "--data-dir", "--report-dir", "--out-jsonl", "--out-csv"
    )
    command(_repair, "--data-dir", "--into", "--report-dir")
    command(_study, "--tables", "--data-dir", "--into", "--copy")
    command(_stats, "--data-dir", "--output", "--copy")

    flag = command(_query, "--tables", "--output", "--report-dir")
    flag("name", choices=discover_queries(), metavar="NAME")

    command(_list)
    return parser


if __name__ == "__main__":
    main()
