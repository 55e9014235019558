"""Near-duplicate detection using SimHash fingerprints of word shingles.

Fingerprints are deduplicated before the search, so any number of exact copies adds only one value
to it. See `pigeonhole` for the search itself.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnull,
    struct,
)

from jobloom.llm.corpus import id_column, row_key, text_column
from jobloom.llm.pigeonhole import BITS, link_fingerprints
from jobloom.operators.components import connected_components
from jobloom.operators.keyed import (
    bloom_filter_exclude,
    lookup_join,
    bloom_filter_include,
)
from jobloom.sources.storage import materialize

SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text_col: str = "text", shingle_size: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_size` words is a single shingle. Null text or text without words has fingerprint zero.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return arrow_udf(simhash_batch, "long")(text_column(text_col).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for each row of (`doc_id`, `text`).

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    identified by its minimum `doc_id`. Texts without words all belong to the same component.
    Duplicate rows are preserved. `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives an empty result.
    """
    members = _with_components(docs, shingle_size, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last, a digest of the text breaks ties, and duplicate rows are kept only once.
    """
    members = _with_components(docs, shingle_size, max_distance)
    sort_key = struct(isnull("doc_id"), "doc_id", "key")
    groups = members.groupBy("component").agg(
        F.min(sort_key)["key"].alias("key"), count("*").alias("rows")
    )
    dup_groups = materialize(groups.filter(col("rows") > 1))
    dup_keys = materialize(
        lookup_join(members, dup_groups, ["component"], "left_semi").select("key")
    )
    # Only the texts that may have a duplicate are shuffled.
    keyed_docs = docs.select(struct("*").alias("row"), row_key())
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    candidates = bloom_filter_include(keyed_docs, dup_keys).withColumn(
        "repeat_no", row_number
    )
    keys_to_drop = dup_keys.subtract(dup_groups.select("key"))
    deduped = candidates.filter(col("repeat_no") == 1).join(
        keys_to_drop, "key", "left_anti"
    )
    return (
        bloom_filter_exclude(keyed_docs, dup_keys)
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def _with_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_size).alias("fingerprint")
    fingerprints = materialize(docs.select(id_column(), row_key(), fingerprint_col))
    edges = link_fingerprints(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    node_col = explode(array("fingerprint", "root")).alias("node")
    star_edges = materialize(
        edges.select(node_col, col("root").alias("group")).distinct()
    )
    components = connected_components(star_edges).toDF("fingerprint", "component")
    labelled = lookup_join(fingerprints, materialize(components), ["fingerprint"])
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)
