"""Graph algorithms over membership tables, where two nodes are adjacent if they share a group.

Pairwise edges are never enumerated, since their number is quadratic in the group size. Per-group
and per-node minima are aggregated map-side instead, and joined back without skew.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import lookup_join
from txnrisk.workspace import materialize_with_cleanup, materialize, drop_scratch_tables

# Compact the visited BFS layers into one table at this interval to keep the query plan small.
_LAYERS_PER_TABLE = 32


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the lowest node ID it is connected to.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The number of iterations
    grows logarithmically with path length, and the number of edges never increases.
    """
    return materialize_with_cleanup(
        memberships.sparkSession, lambda: _contract_to_stars(memberships)
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops`` and the nearest ``source`` (lowest ID on ties) for every reachable ``node``.

    Runs a multi-source breadth-first search. A node's neighbours are at most one hop closer, so each
    iteration only needs to exclude the last two layers, and writes only the next one.
    """
    return materialize_with_cleanup(
        memberships.sparkSession, lambda: _breadth_first_search(memberships, sources)
    )


def _contract_to_stars(memberships: DataFrame) -> DataFrame:
    stars = _filter_shared_groups(memberships).select(
        F.col("node").alias("high"), F.col("lowest").alias("low")
    )
    edges = materialize(stars.filter("high > low").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges, previous_edges = materialize(step(edges)), edges
            drop_scratch_tables(previous_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _breadth_first_search(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    links = materialize(_filter_shared_groups(memberships).select("node", "group"))
    layers = [
        materialize(
            sources.select(
                "node", F.lit(0).alias("hops"), F.col("node").alias("source")
            )
        )
    ]
    min_source = F.min("source").alias("source")
    for hops in count(1):
        frontier_groups = materialize(
            lookup_join(links, layers[-1], "node", spread_by="group")
            .groupBy("group")
            .agg(min_source)
        )
        members = lookup_join(links, frontier_groups, "group", spread_by="node")
        neighbours = members.groupBy("node").agg(F.lit(hops).alias("hops"), min_source)
        layers.append(
            materialize(
                neighbours.join(
                    reduce(DataFrame.union, layers[-2:]), "node", "left_anti"
                )
            )
        )
        drop_scratch_tables(frontier_groups)
        if layers[-1].isEmpty():
            return reduce(DataFrame.union, layers)
        if hops % _LAYERS_PER_TABLE == 0:
            older_layers = layers[:-2]
            layers[:-2] = [materialize(reduce(DataFrame.union, older_layers))]
            drop_scratch_tables(*older_layers)


def _filter_shared_groups(memberships: DataFrame) -> DataFrame:
    """Keep memberships of groups with more than one member, adding each group's ``lowest`` node."""
    memberships = materialize(memberships)
    groups = memberships.groupBy("group").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return lookup_join(
        memberships,
        materialize(groups.filter("size > 1").drop("size")),
        "group",
        spread_by="node",
    )


def _parents(edges: DataFrame) -> DataFrame:
    """Return the lowest neighbour as ``parent`` for every node that has a lower neighbour."""
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of every edge with its parent, if it has one."""
    parents = _parents(edges).withColumnRenamed("high", "low")
    with_parents = lookup_join(edges, parents, "low", "left", spread_by="high")
    return with_parents.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its other lower neighbours to its parent."""
    with_parents = lookup_join(edges, _parents(edges), "high", spread_by="low")
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_parents.select(
        child.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "high").alias("is_child"),
    )
    return degrees.filter("is_child AND degree > 1").isEmpty()
