"""Refresh the canonical dataset: merge, enrich and backfill tags in a single new version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from jobloom.functions.columns import digest
from jobloom.operators.details import get_latest_offers, enrich_records
from jobloom.operators.keyed import bloom_filter_exclude, bloom_filter_include
from jobloom.operators.records import flatten_salary
from jobloom.plans.ingest import Captures
from jobloom.plans.merge import merge_sources
from jobloom.plans.repair import backfill_tags
from jobloom.schemas import RECORD_FIELDS, TAG_COLUMNS
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.datasets import RecordDataset
from jobloom.sources.merge_ledger import write_ledger
from jobloom.sources.storage import materialize


def refresh(
    folder: DataFolder,
    captures: Captures,
    out_jsonl: str | None = None,
    out_csv: str | None = None,
) -> RecordDataset | None:
    """Merge the shards, update every row from the captures, and publish a single new version.

    Uses every capture ever delivered to the folder, but only parses those not already processed by
    an ingest or refresh. Returns the target dataset. Unreadable sources are handled the same way
    as in `merge`.
    """
    sources = merge_sources(folder)
    if sources is None:
        return None
    captures.deliver_to(folder)
    records = sources.settled.unionByName(materialize(sources.added)).select(
        *RECORD_FIELDS
    )
    tagged = _with_tags(records, folder.search_pages.read(), captures.units())
    enriched = _with_details(tagged, folder.detail_pages.read())
    target = folder.canonical.redirected(out_jsonl, out_csv)
    version = target.stage(enriched)
    write_ledger(sources.ledger, version.paths[-1])
    version.publish()
    return target


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the flattened rows of `after` with a `change_type`: added, updated or unchanged."""
    before = flatten_salary(before)
    after = flatten_salary(after)
    row_hash = digest(*after.columns)
    previous_hashes = before.select(
        col("job_url").alias("old_url"), row_hash.alias("old_content")
    )
    change_type = (
        when(col("old_content").isNull(), "added")
        .when(col("old_content") == row_hash, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        previous_hashes, col("job_url").eqNullSafe(col("old_url")), "left"
    )
    return joined.select(change_type.alias("change_type"), *after.columns)


def _with_tags(
    records: DataFrame, parsed_pages: DataFrame, units: DataFrame
) -> DataFrame:
    """Backfill tags. Only fully untagged records are eligible, so the rest skip the join."""
    is_untagged = coalesce(*TAG_COLUMNS).isNull()
    backfilled = backfill_tags(records.filter(is_untagged), parsed_pages, units)
    return records.filter(~is_untagged).unionByName(
        materialize(backfilled.select(*records.columns))
    )


def _with_details(records: DataFrame, offers: DataFrame) -> DataFrame:
    """Enrich records, joining only those that may have a detail page. Assumes unique record URLs."""
    urls = offers.filter(~col("failed")).select("job_url")
    enriched = enrich_records(
        bloom_filter_include(records, urls), get_latest_offers(offers), unique_urls=True
    )
    return bloom_filter_exclude(records, urls).unionByName(enriched)
