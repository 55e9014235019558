"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Edges are represented as groups of mutually connected nodes, so a group of a million nodes takes a
million rows instead of one per pair. Each iteration merges every node into the lowest-ranked node
that shares a group with it. This contracts a group in one step and shortens paths by a constant
factor, so the number of iterations is logarithmic and each processes less data than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from jobloom.operators.keyed import lookup_join
from jobloom.sources.storage import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every connected node, given (`node`, `group`) rows.

    Each component is identified by one of its nodes. Isolated nodes are omitted.
    """
    merge_history = []
    linked = _linked_members(memberships, seed=0)
    while not merge_history or not linked.isEmpty():
        merges = linked.groupBy("node").agg(F.min("leader")["node"].alias("component"))
        merge_history.append(merges)
        merged = lookup_join(linked, merges, ["node"], "inner")
        memberships = merged.select(col("component").alias("node"), "group").distinct()
        linked = _linked_members(memberships, seed=len(merge_history))

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        joined = lookup_join(
            merges, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _linked_members(memberships: DataFrame, seed: int) -> DataFrame:
    """Keep groups with at least two distinct nodes, adding the lowest-ranked one as `leader`."""
    rank = struct(xxhash64("node", lit(seed)), "node")
    leaders = (
        memberships.groupBy("group")
        .agg(F.min(rank).alias("leader"), F.max(rank).alias("last"))
        .filter(col("leader") != col("last"))
        .drop("last")
    )
    return materialize(lookup_join(memberships, leaders, ["group"], "inner"))
