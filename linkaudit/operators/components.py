"""Group sources that are transitively connected through shared keys."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from linkaudit.operators.skew import HotKeys, hot_keys, lookup_join
from linkaudit.workspace import ScratchStorage, materialize


def group_sources(links: DataFrame) -> DataFrame:
    """Return one row per source in `links` (`source_id`, nullable `key`) with its group.

    `group_id` is the group's smallest source id; `n_sources` and `n_keys` give its size.
    """
    links = materialize(links.select("source_id", "key").distinct(), "links")
    # Use each source's smallest key as its anchor node, with edges to its other keys. Most sources
    # have a single key, so the graph stays small and avoids the fan-out of a catch-all key.
    anchors = links.groupBy("source_id").agg(
        F.min("key").alias("node"), F.count("key").alias("n")
    )
    anchors = materialize(anchors, "anchors")
    edges = lookup_join(links, anchors.filter(col("n") > 1), "source_id", "inner")
    components = connected_components(edges.select("node", col("key").alias("other")))

    component = coalesce("component", "node").alias("component")
    members = lookup_join(anchors, components, "node").select("source_id", component)
    members = materialize(members, "members")
    groups = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("source_id").alias("group_id"), F.count("*").alias("n_sources"))
        .join(components.groupBy("component").count(), "component", "left")
        .filter((col("n_sources") > 1) | col("count").isNotNull())
    )
    # Unmatched sources form singleton groups with at most one key.
    return lookup_join(members, groups, "component").select(
        "source_id",
        coalesce("group_id", "source_id").alias("group_id"),
        coalesce("n_sources", lit(1)).alias("n_sources"),
        coalesce("count", col("component").isNotNull().cast("long")).alias("n_keys"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each non-isolated `node` of the undirected edges (`node`, `other`).

    Each iteration merges every node into the lowest-hash node within two hops and drops the
    resulting self-loops. Paths shrink to about a third each time, so the number of iterations
    is logarithmic in the length of the longest path (local contraction; Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    symmetric_edges = inline(array(struct("node", "other"), reversed_edge))
    scratch = ScratchStorage("edges")
    edges = scratch.replace(_drop_self_loops(edges.select(symmetric_edges)))
    mappings = []
    for seed in count():
        # The edges are symmetric, so `node` and `other` have the same hot keys.
        hot_nodes = hot_keys(edges, "node")
        mappings.append(
            materialize(_assign_components(edges, hot_nodes, seed), "merges")
        )
        edges = scratch.replace(
            _drop_self_loops(_contract_edges(edges, hot_nodes, mappings[-1]))
        )
        if edges.isEmpty():
            break
    # Later iterations have fewer nodes, so it is cheaper to compose the mappings in reverse.
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = lookup_join(mapping, final_labels, "component").select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components, "components") if mappings else components


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("other")).distinct()


def _assign_components(edges: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    def rank_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("id")
        )

    one_hop_min = edges.groupBy("other").agg(
        F.min(least(rank_key("node"), rank_key("other"))).alias("best")
    )
    return (
        lookup_join(edges, one_hop_min, "other", "inner", hot_nodes)
        .groupBy("node")
        .agg(F.min("best")["id"].alias("component"))
    )


def _contract_edges(
    edges: DataFrame, hot_nodes: HotKeys, mapping: DataFrame
) -> DataFrame:
    joined = lookup_join(edges, mapping, "node", "inner", hot_nodes)
    mapped = lookup_join(
        joined, mapping.toDF("other", "neighbour"), "other", "inner", hot_nodes
    )
    return mapped.select("component", "neighbour").toDF("node", "other")
