"""Ingest a fleet's collector runs in one batch, with the same result as running them sequentially.

Checkpoint overrides split a device's runs into *epochs*. Within an epoch, the first run that owns a
search consumes all consecutive pages from the cursor, leaving none for later runs. Epoch 0 starts
from the stored cursor and all other epochs start from 0. Each search therefore has at most two
crawls regardless of the number of runs, and runs can be processed in parallel.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from jobloom.operators.chains import follow_chains
from jobloom.operators.cursors import advance_cursors
from jobloom.operators.keyed import lookup_join, bloom_filter_include
from jobloom.operators.listings import deduplicate_listings, valid_cards
from jobloom.operators.numbering import running_total
from jobloom.operators.paging import usable_pages
from jobloom.plans.ingest import (
    WRITE_ORDER,
    Captures,
    append_records,
    enriched_records,
    unwritten,
)
from jobloom.plans.runs import validate_requests, count_run_units, run_units
from jobloom.schemas import SEARCH_KEYS
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.storage import materialize

log = logging.getLogger(__name__)

_CRAWL_KEYS = [*SEARCH_KEYS, "origin"]
_METRIC_COLUMNS = (
    "units_total",
    "units_owned",
    "pages",
    "rows_saved",
    "cursors_stored",
)


def ingest_runs(
    folder: DataFolder, captures: Captures, requests: DataFrame, substring: bool = False
) -> DataFrame:
    """Process run requests as if in `run_id` order, and return one summary row per run.

    Each row has the run's `status`, `device_id`, `units_total`, `units_owned`, `pages` consumed and
    `rows_saved`, and the device's `cursors_stored` after the run. Rejected runs have no effect and
    null metrics. The summary is also written to the folder's `runs` report, with a notice for runs
    that own no units. Records are written before cursors, as in `ingest`.
    """
    validated = materialize(validate_requests(requests, captures.countries))
    accepted = validated.filter(col("status") == "ok")
    overrides = col("override_checkpoint").cast("int")
    runs = running_total(accepted, "epoch", overrides, ["run_id"], ["device_id"])
    runs = materialize(runs.select("run_id", "device_id", "epoch"))
    state = folder.cursors.state()
    cursors = state.dropna(subset="next_start")

    captures.deliver_to(folder)
    pages = materialize(usable_pages(folder.search_pages.read(), captures.units()))
    owned_units = run_units(validated, captures.taxonomy, substring).filter("owned")
    first_runs = materialize(
        _first_run_per_search_epoch(
            bloom_filter_include(owned_units, pages.select(*SEARCH_KEYS)), runs, cursors
        )
    )
    crawls = first_runs.groupBy(*_CRAWL_KEYS).agg(F.min("run_id").alias("run_id"))
    pending_pages = lookup_join(pages, crawls, SEARCH_KEYS, "inner").filter(
        col("start_index") >= col("origin")
    )
    consumed_pages = follow_chains(pending_pages, SEARCH_KEYS)
    crawl_stats = consumed_pages.groupBy(*_CRAWL_KEYS).agg(
        count("*").alias("pages"), F.max("next_start").alias("next_start")
    )
    search_progress = materialize(
        lookup_join(first_runs, crawl_stats, _CRAWL_KEYS, "inner")
    )

    listings = deduplicate_listings(
        valid_cards(consumed_pages), ["run_id", "start_index"]
    )
    new_listings = materialize(unwritten(listings, folder.shards))
    saved_count = append_records(
        folder.shards, enriched_records(new_listings, folder), ["run_id", *WRITE_ORDER]
    )
    folder.cursors.replace(_compute_final_cursors(state, runs, search_progress))
    log.info("Saved %d records to %s", saved_count, folder.shards.folder)

    unit_counts = count_run_units(validated, captures.taxonomy, substring).drop(
        "device_id"
    )
    metrics = _compute_run_metrics(runs, cursors, search_progress, new_listings).join(
        unit_counts, "run_id"
    )
    summary = validated.join(metrics, "run_id", "left")
    summary = materialize(
        summary.select("run_id", "status", "device_id", *_METRIC_COLUMNS)
    )
    notice = when(col("units_owned") == 0, "This run owns no search unit.")
    folder.reports.write("runs", summary.withColumn("notice", notice))
    return summary


def _first_run_per_search_epoch(
    owned_units: DataFrame, runs: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return the first run to own each search per epoch, with its `origin` and `had_cursor`."""
    with_epoch = lookup_join(owned_units, runs.drop("device_id"), ["run_id"], "inner")
    first_runs = with_epoch.groupBy(*SEARCH_KEYS, "epoch").agg(
        F.min("run_id").alias("run_id")
    )
    stored_cursor = when(col("epoch") == 0, col("next_start"))
    return lookup_join(first_runs, cursors, SEARCH_KEYS).select(
        *first_runs.columns,
        coalesce(stored_cursor, lit(0)).alias("origin"),
        stored_cursor.isNotNull().alias("had_cursor"),
    )


def _compute_final_cursors(
    state: DataFrame, runs: DataFrame, search_progress: DataFrame
) -> DataFrame:
    """Compute cursor state from each device's last epoch only. Reset markers are always kept."""
    last_epochs = runs.groupBy("device_id").agg(F.max("epoch").alias("epoch"))
    should_retain = (coalesce("epoch", lit(0)) == 0) | col("next_start").isNull()
    retained = lookup_join(state, last_epochs, ["device_id"]).filter(should_retain)
    return advance_cursors(
        retained,
        lookup_join(search_progress, last_epochs, ["device_id", "epoch"], "left_semi"),
    )


def _compute_run_metrics(
    runs: DataFrame,
    cursors: DataFrame,
    search_progress: DataFrame,
    new_listings: DataFrame,
) -> DataFrame:
    run_progress = search_progress.groupBy("run_id").agg(
        F.sum("pages").alias("pages"), count_if(~col("had_cursor")).alias("gained")
    )
    saved_counts = new_listings.groupBy("run_id").agg(count("*").alias("rows_saved"))
    initial_cursor_counts = cursors.groupBy("device_id").agg(count("*").alias("held"))
    per_run = runs.join(run_progress, "run_id", "left").join(
        saved_counts, "run_id", "left"
    )
    per_run = lookup_join(per_run, initial_cursor_counts, ["device_id"]).fillna(0)
    cumulative = running_total(
        per_run, "so_far", col("gained"), ["run_id"], ["device_id", "epoch"]
    )
    cursors_stored = col("so_far") + when(col("epoch") == 0, col("held")).otherwise(0)
    return cumulative.select(
        "run_id", "pages", "rows_saved", cursors_stored.alias("cursors_stored")
    )
