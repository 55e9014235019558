"""Extract the main text of each web page, removing boilerplate repeated across its host's pages.

A host's pages are concatenated as token streams, and a suffix array finds the phrases that many
distinct pages share. Large hosts are sharded. A phrase that occurs on a given fraction of a host's
pages reaches that fraction in at least one shard (Savasere et al., 1995), so three passes give an
exact result: generate candidates per shard, count them across shards, and remove the frequent ones.

Repetition alone cannot distinguish a per-page advert from prose, or a republished article from a
template. `page_blocks` therefore first drops content that the markup identifies as boilerplate, and
higher thresholds apply to removing article prose. All other unique text is kept.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from jobloom.llm.arrays import Batches, collapse_duplicates, split_batches
from jobloom.llm.article import extract_article_text
from jobloom.llm.corpus import id_column, text_column
from jobloom.llm.host_suffix_array import HostSuffixArray
from jobloom.llm.page_blocks import Block, Page, parse_page
from jobloom.llm.url_filter import url_host
from jobloom.operators.keyed import broadcast_if_small, lookup_join
from jobloom.sources.storage import materialize

_PARSED_SCHEMA = "page_id long, url string, host string, copies long, packed binary"
_MIN_SHARD_PAGES = 50
_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a phrase as part of a host's template.

    A phrase is `phrase_tokens` words, or an entire shorter block. It must occur on at least
    `min_pages` and `min_percent` of the host's distinct pages. To be removed from article prose, it
    must also meet `prose_pages` and `prose_percent`. `shard_bytes` is the target HTML size per
    suffix array; it has no effect on the result.
    """

    phrase_tokens: int = 8
    min_pages: int = 2
    min_percent: int = 10
    prose_pages: int = 4
    prose_percent: int = 80
    shard_bytes: int = 2 * 1024 * 1024


def extract_main_text(
    pages: DataFrame, rules: TemplateRules | None = None
) -> DataFrame:
    """Extract the main text of each (`page_id`, `url`, `html`) row as (`page_id`, `url`, `text`).

    Character references are decoded, whitespace is collapsed, and the article's blocks are joined
    with spaces in page order. Pages are not truncated.

    Null or empty HTML gives an empty text. Pages without a host are grouped as one host. Null ids
    are preserved. Duplicate rows are preserved but count as one page, and are collapsed before the
    shuffle to avoid shard skew. If the markup declares two articles with equal amounts of unique
    text, the first is used. Other columns are ignored, and empty input gives an empty result.
    """
    rules = rules or TemplateRules()
    shards = _parse_and_shard_pages(pages, rules)

    def find_candidates(shard: pa.Table) -> pa.Table:
        return _find_candidate_phrases(shard, rules)

    def count_pages(shard: pa.Table, phrases: pa.Table) -> pa.Table:
        return _count_phrase_pages(shard, phrases, rules)

    def clean_shard(shard: pa.Table, boilerplate: pa.Table) -> pa.Table:
        return _remove_boilerplate(shard, boilerplate, rules)

    phrase_schema = "host string, shards long, phrase string"
    candidates = shards.applyInArrow(find_candidates, phrase_schema).distinct()
    counts = (
        shards.cogroup(_replicate_to_shards(candidates))
        .applyInArrow(count_pages, f"{phrase_schema}, found long, pages long")
        .groupBy("host", "shards", "phrase")
        .agg(F.sum("found").alias("found"), F.sum("pages").alias("pages"))
    )
    boilerplate = counts.filter(
        _meets_page_thresholds(rules.min_pages, rules.min_percent)
    ).withColumn(
        "in_prose", _meets_page_thresholds(rules.prose_pages, rules.prose_percent)
    )
    cogrouped = shards.cogroup(_replicate_to_shards(boilerplate))
    texts = cogrouped.applyInArrow(
        clean_shard, "page_id long, url string, copies long, text string"
    )
    return texts.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _meets_page_thresholds(min_pages: int, min_percent: int) -> Column:
    return (col("found") >= min_pages) & (
        100 * col("found") >= min_percent * col("pages")
    )


def _parse_and_shard_pages(pages: DataFrame, rules: TemplateRules) -> GroupedData:
    """Parse pages and group them by host and shard.

    Only the compressed blocks are shuffled, and all passes reuse that shuffle.
    """
    url = col("url").cast("string")
    rows = pages.select(
        id_column("page_id"), url, url_host().alias("host"), text_column("html")
    )
    target_shards = F.ceil(F.sum(octet_length("html") + 100) / rules.shard_bytes)
    distinct_pages = approx_count_distinct(xxhash64("page_id", "url", "html"), 0.1)
    shard_counts = rows.groupBy("host").agg(
        least(target_shards, F.ceil(distinct_pages / _MIN_SHARD_PAGES)).alias("shards")
    )
    large_hosts = broadcast_if_small(
        materialize(shard_counts.filter(col("shards") > 1))
    )
    parsed = rows.mapInArrow(_parse, _PARSED_SCHEMA)
    with_shard_counts = lookup_join(parsed, large_hosts, ["host"]).fillna(1, ["shards"])
    hashed = with_shard_counts.withColumn(
        "identity", xxhash64("page_id", "url", "packed")
    )
    return hashed.withColumn("shard", pmod("identity", "shards")).groupBy(
        "host", "shard"
    )


def _replicate_to_shards(phrases: DataFrame) -> GroupedData:
    shard = explode(sequence(lit(0), col("shards") - 1))
    return phrases.withColumn("shard", shard).groupBy("host", "shard")


def _parse(batches: Batches) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in collapse_duplicates(split_batches(batches, "html", _BATCH_BYTES)):
        pages = (
            json.dumps(parse_page(html.as_py()), ensure_ascii=False)
            for html in batch["html"]
        )
        compressed = pa.array(
            [compressor.compress(page.encode()) for page in pages], pa.binary()
        )
        yield batch.drop_columns("html").append_column("packed", compressed)


def _deduplicate_pages(shard: pa.Table) -> tuple[list[Page], np.ndarray]:
    """Return the shard's distinct pages and each row's index into that list."""
    _, first_rows, row_to_page = np.unique(
        shard["identity"], return_index=True, return_inverse=True
    )
    decompress = zstandard.ZstdDecompressor().decompress
    decoded = (
        json.loads(decompress(blob))
        for blob in shard["packed"].take(first_rows).to_pylist()
    )
    return [
        Page(list(map(Block._make, blocks)), *fields) for blocks, *fields in decoded
    ], row_to_page


def _build_suffix_array(
    pages: list[Page], rules: TemplateRules, probes: list[str]
) -> HostSuffixArray:
    block_texts = [[block.text for block in page.blocks] for page in pages]
    return HostSuffixArray(block_texts, rules.phrase_tokens, probes)


def _find_candidate_phrases(shard: pa.Table, rules: TemplateRules) -> pa.Table:
    pages, _ = _deduplicate_pages(shard)
    is_single_shard = shard["shards"][0].as_py() == 1
    min_support = max(
        ceil(len(pages) * rules.min_percent / 100), rules.min_pages * is_single_shard
    )
    phrases = pa.array(
        _build_suffix_array(pages, rules, []).phrases(min_support), pa.string()
    )
    hosts = shard.select(["host", "shards"]).take(np.zeros(len(phrases), np.int64))
    return hosts.append_column("phrase", phrases)


def _count_phrase_pages(
    shard: pa.Table, phrases: pa.Table, rules: TemplateRules
) -> pa.Table:
    pages = _deduplicate_pages(shard)[0] if len(phrases) else []
    counts = _build_suffix_array(
        pages, rules, phrases["phrase"].to_pylist()
    ).probe_counts()
    key_columns = {name: phrases[name] for name in ("host", "shards", "phrase")}
    return pa.table(
        {**key_columns, "found": counts, "pages": np.full(len(counts), len(pages))}
    )


def _remove_boilerplate(
    shard: pa.Table, boilerplate: pa.Table, rules: TemplateRules
) -> pa.Table:
    pages, row_to_page = _deduplicate_pages(shard)
    if len(boilerplate):
        suffixes = _build_suffix_array(pages, rules, boilerplate["phrase"].to_pylist())
        in_prose = boilerplate["in_prose"].to_numpy()
        coverage = zip(
            suffixes.coverage(np.ones_like(in_prose)), suffixes.coverage(in_prose)
        )
    else:
        coverage = repeat((np.zeros(1, bool),) * 2)
    texts = [
        extract_article_text(page, list(islice(coverage, len(page.blocks))))
        for page in pages
    ]
    row_texts = pa.array(texts, pa.string()).take(row_to_page)
    return shard.select(["page_id", "url", "copies"]).append_column("text", row_texts)
