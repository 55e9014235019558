"""Measure vocabulary divergence between sources of the same language.

A *group* is a (language, source) pair. For each of the language's V retained terms, its smoothed
rate is p = 1 + floor(10^9 * (count + 1) / (N + V)), where N is its total count over those terms.
The divergence of rate p from rate q is the chi-squared term floor((p - q)^2 / q). All arithmetic is
exact in 64-bit integers.

A merged stripe holds one term's counts for every source, so divergences are computed directly from
stripes without a self-join. A language's sources are hashed into *bands*, and a *tile* covers the
source pairs within one band or between two. Its stripes are processed in bounded blocks, each with
only that tile's group totals, so task memory does not grow with the number of terms or sources.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from jobloom.llm.corpus import text_column
from jobloom.llm.ragged import Ragged
from jobloom.llm.stripes import count_stripes
from jobloom.operators.keyed import lookup_join
from jobloom.sources.storage import materialize

_DIVERGENCE_SCHEMA = "lang string, source string, part string, item string, value long"
_BLOCK_KEY_COLUMNS = ("lang", "low", "high", "block")
_MATRIX_CELLS = 1 << 19


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    spill_cells: int = 1 << 20,
    block_cells: int = 1 << 17,
    band_sources: int = 256,
) -> DataFrame:
    """Compute pairwise source divergences and each source's most overrepresented terms.

    Takes (`text`, `lang`, `source`) and returns (`lang`, `source`, `part`, `item`, `value`, `rank`).

    A language's vocabulary is the terms that occur in at least `min_documents` of its rows. In part
    'pair', `item` is another source of the language and `value` is the group's divergence from it
    over that vocabulary. In part 'term', the items are the group's `top_terms` most overrepresented
    terms relative to its language. Ranks start at 1 in descending order of value, with ties broken
    by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string. Groups without terms still get
    'pair' rows. Texts are not truncated and rows are not deduplicated. Other columns are ignored,
    and empty input gives an empty result. The last three arguments only limit task memory.
    """
    stripes = materialize(count_stripes(docs, min_documents, spill_cells))
    groups = materialize(_build_group_stats(docs, stripes, block_cells, band_sources))

    def compute_divergences(block_stripes: pa.Table, tile_groups: pa.Table) -> pa.Table:
        return _TileBlock(block_stripes, tile_groups).divergences(top_terms)

    # A tile's output is far larger than its input, so AQE must not coalesce these partitions.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes_by_block, groups_by_block = (
        df.repartition(num_partitions, *_BLOCK_KEY_COLUMNS).groupBy(*_BLOCK_KEY_COLUMNS)
        for df in (
            _assign_stripes_to_tiles(stripes, groups),
            _assign_groups_to_blocks(groups),
        )
    )
    cogrouped = stripes_by_block.cogroup(groups_by_block)
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        desc("value"), "item"
    )
    ranked = (
        cogrouped.applyInArrow(compute_divergences, _DIVERGENCE_SCHEMA)
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .transform(materialize)
        .withColumn("rank", row_number().over(rank_window))
    )
    # A simple rank filter lets each task prune to its local top terms before the shuffle.
    terms = ranked.filter(col("part") == "term").filter(col("rank") <= top_terms)
    return ranked.filter(col("part") == "pair").unionByName(terms)


def compute_smoothed_rates(
    counts: np.ndarray | int, smoothed_totals: np.ndarray | int
) -> np.ndarray:
    """Compute p from counts and N + V, using long division as 10^9 * count may overflow int64."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, smoothed_totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _build_group_stats(
    docs: DataFrame, stripes: DataFrame, block_cells: int, band_sources: int
) -> DataFrame:
    """Return each group's `total` N and `band`, joined with its language's statistics.

    These are `language_total` and the numbers of `terms`, `bands` and `blocks` per tile.
    """
    cells = stripes.select("lang", inline(arrays_zip("sources", "counts")))
    zero_counts = docs.select(
        text_column("lang"), text_column("source"), lit(0).cast("long").alias("n")
    )
    agg_exprs = F.sum("n").alias("total"), count_if(col("n") > 0).alias("cells")
    totals = materialize(
        zero_counts.union(cells).groupBy("lang", "source").agg(*agg_exprs)
    )
    lang_stats = totals.groupBy("lang").agg(
        F.sum("total").alias("language_total"),
        ceil(count("*") / band_sources).alias("bands"),
    )
    banded = lookup_join(totals, lang_stats, ["lang"]).withColumn(
        "band", _source_band(col("source"))
    )
    # Derive the block count from each language's largest band so skewed tiles are split enough.
    band_sizes = banded.groupBy("lang", "band").agg(F.sum("cells").alias("cells"))
    block_counts = band_sizes.groupBy("lang").agg(
        floor(F.max("cells") / block_cells + 1).alias("blocks")
    )
    vocab_sizes = stripes.groupBy("lang").agg(count("*").alias("terms"))
    return lookup_join(
        banded.drop("cells"),
        block_counts.join(vocab_sizes, "lang", "left").fillna(0),
        ["lang"],
    )


def _source_band(source: Column) -> Column:
    return pmod(xxhash64(source), col("bands"))


def _band_tiles(band: Column) -> Column:
    """Return the tiles that include `band`, as (`low`, `high`) band structs."""

    def make_tile(other: Column) -> Column:
        return struct(
            least(band, other).alias("low"), greatest(band, other).alias("high")
        )

    return transform(sequence(lit(0), col("bands") - 1), make_tile)


def _assign_stripes_to_tiles(stripes: DataFrame, groups: DataFrame) -> DataFrame:
    """Replicate each stripe to the tiles that use its term, keeping only each tile's cells.

    `uses` is the term's total count across all sources of the language.
    """
    layouts = groups.select("lang", "bands", "blocks").distinct()
    bands = array_distinct(transform("sources", _source_band))
    tiled = lookup_join(stripes, layouts, ["lang"], "inner").select(
        *("lang", "bands", "term"),
        pmod(xxhash64("term"), "blocks").alias("block"),
        aggregate("counts", lit(0).cast("long"), lambda total, n: total + n).alias(
            "uses"
        ),
        arrays_zip("sources", "counts").alias("cells"),
        array_distinct(flatten(transform(bands, _band_tiles))).alias("tiles"),
    )
    tile_bands = col("tile.low"), col("tile.high")
    tile_cells = F.filter(
        "cells", lambda cell: _source_band(cell.sources).isin(*tile_bands)
    )
    exploded = tiled.withColumn("tile", explode("tiles")).withColumn(
        "cells", tile_cells
    )
    return exploded.select(
        "lang", "tile.*", "block", "term", "uses", "cells.sources", "cells.counts"
    )


def _assign_groups_to_blocks(groups: DataFrame) -> DataFrame:
    """Replicate each group to every block of its band's tiles."""
    tiled = groups.select("*", inline(_band_tiles(col("band"))))
    return tiled.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))


class _TileBlock:
    """One block of a tile's stripes, with the statistics of all groups in that tile."""

    def __init__(self, stripes: pa.Table, groups: pa.Table) -> None:
        (metadata,) = groups.slice(0, 1).to_pylist()
        self.lang = groups["lang"][0]
        self.sources = groups["source"].combine_chunks()
        self.bands = groups["band"].to_numpy()
        self.is_one_band = metadata["low"] == metadata["high"]
        self.terms = stripes["term"].combine_chunks()
        # A tile never receives terms that none of its sources use. To account for them, block 0
        # counts the whole vocabulary as absent and every block subtracts the terms it contains.
        self.absent_terms = (0 if metadata["block"] else metadata["terms"]) - len(
            stripes
        )
        vocab_size = max(1, metadata["terms"])
        totals = groups["total"].to_numpy()
        counts = Ragged.of(stripes["counts"].combine_chunks())
        source_names = stripes["sources"].combine_chunks().flatten()
        self.bounds = counts.bounds
        self.cell_term = np.repeat(np.arange(len(stripes)), counts.sizes)
        self.cell_source = pc.index_in(source_names, self.sources).to_numpy()
        self.cell_rate = compute_smoothed_rates(
            counts.values, totals[self.cell_source] + vocab_size
        )
        self.unused_rate = compute_smoothed_rates(0, totals + vocab_size)
        self.language_rate = compute_smoothed_rates(
            stripes["uses"].to_numpy(), metadata["language_total"] + vocab_size
        )

    def divergences(self, top_terms: int) -> pa.Table:
        """Return this block's partial pair sums, plus top-term candidates for single-band tiles."""
        absent_sums = self.absent_terms * _chi_square_term(
            self.unused_rate[:, None], self.unused_rate
        )
        sums = sum(self._pair_sums(), absent_sums)
        pair_keys = np.arange(len(self.sources)) if self.is_one_band else self.bands
        left, right = np.nonzero(pair_keys[:, None] != pair_keys)
        pairs = self._rows(left, "pair", self.sources.take(right), sums[left, right])
        return (
            pa.concat_tables([pairs, self._overused(top_terms)])
            if self.is_one_band
            else pairs
        )

    def _pair_sums(self) -> Iterator[np.ndarray]:
        """Yield a matrix of pairwise divergence sums for each chunk of terms.

        Terms that neither source uses all contribute equally, so cost scales with non-zero cells.
        """
        num_sources = len(self.sources)
        step = max(1, _MATRIX_CELLS // num_sources)
        for start in range(0, len(self.terms), step):
            size = min(step, len(self.terms) - start)
            cells = slice(self.bounds[start], self.bounds[start + size])
            coords = self.cell_term[cells] - start, self.cell_source[cells]
            rates = np.tile(self.unused_rate, (size, 1))
            is_unused = np.ones((size, num_sources), bool)
            rates[coords], is_unused[coords] = self.cell_rate[cells], False
            sums = np.zeros((num_sources, num_sources), np.int64)
            unused_counts = is_unused.sum(axis=0)
            for source in range(num_sources):
                is_used = ~is_unused[:, source]
                other_rates = rates[is_used]
                source_only = is_unused[is_used]
                source_rates = other_rates[:, source, None]
                both_unused = unused_counts - source_only.sum(axis=0)
                sums[source] += both_unused * _chi_square_term(
                    self.unused_rate[source], self.unused_rate
                )
                sums[source] += _chi_square_term(source_rates, other_rates).sum(axis=0)
                sums[:, source] += _chi_square_term(other_rates, source_rates).sum(
                    axis=0, where=source_only
                )
            yield sums

    def _overused(self, top_terms: int) -> pa.Table:
        baseline_rates = self.language_rate[self.cell_term]
        cells = np.flatnonzero(self.cell_rate > baseline_rates)
        source = self.cell_source[cells]
        item = self.terms.take(self.cell_term[cells])
        value = _chi_square_term(self.cell_rate[cells], baseline_rates[cells])
        keys = {"source": source, "value": -value, "item": item}
        order = np.asarray(
            pc.sort_indices(pa.table(keys), [(key, "ascending") for key in keys])
        )
        ranks = np.arange(len(order)) - np.searchsorted(source[order], source[order])
        top_indices = order[ranks < top_terms]
        return self._rows(
            source[top_indices], "term", item.take(top_indices), value[top_indices]
        )

    def _rows(
        self, source: np.ndarray, part: str, item: pa.Array, value: np.ndarray
    ) -> pa.Table:
        group = {
            "lang": pa.repeat(self.lang, len(value)),
            "source": self.sources.take(source),
        }
        return pa.table(
            group | {"part": pa.repeat(part, len(value)), "item": item, "value": value}
        )
