"""Graph algorithms on an edge list with the columns `source` and `target`.

Both algorithms converge in a number of iterations logarithmic in the longest path length. Each
iteration is checkpointed to shared storage, so executor loss costs a task retry, not a full rerun.
"""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from firmscope.frames import explode_range
from firmscope.session import shuffle_partitions
from firmscope.sources.scratch import materialized, workspace

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum Arrow batches a task holds in memory: 250,000 edges at Spark's default batch size.
_BATCHES_PER_RUN = 25

# Approximate number of sources, and of targets, per tile when joining the paths through a node.
_TILE_SIDE = 256


def connected_components(edges: DataFrame, path: str | None = None) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration gives the
    nodes a new pseudo-random rank and relabels each with the lowest-ranked node among itself, its
    neighbours and any nodes reachable through the edges read by one task. The resulting self-loops
    are dropped, so the graph shrinks by a constant factor per iteration until no edges remain.
    Node IDs are strings or numbers. The result is written to `path`, or to a new directory.
    """
    with workspace(edges.sparkSession, "components") as scratch:
        label_history: list[DataFrame] = []
        edges = scratch.store(_simplify_edges(edges))
        for iteration in count():
            labels = scratch.store(_find_representatives(edges, iteration))
            label_history.append(labels)
            edges, edge_count = scratch.counted(_relabel_edges(edges, labels))
            if not edge_count:
                break

        # Compose the label mappings in reverse order to keep most of the joins small.
        components = label_history.pop()
        for labels in reversed(label_history):
            final_labels = components.toDF("component", "final")
            components = labels.join(final_labels, "component", "left").select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialized(components, path)


def _relabel_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    return _simplify_edges(
        edges.join(names.toDF("source", "new_source"), "source")
        .join(names.toDF("target", "new_target"), "target")
        .select(col("new_source").alias("source"), col("new_target").alias("target"))
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("source", "target")
    return (
        edges.where(col("source") != col("target"))
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    node_type = edges.schema["source"].dataType.simpleString()
    endpoints = when(
        hash_node("source") < hash_node("target"), array("source", "target")
    )
    endpoints = endpoints.otherwise(array("target", "source"))
    return (
        edges.select(endpoints[0].alias("earlier"), endpoints[1].alias("later"))
        .withColumn("rank", hash_node("earlier"))
        .mapInPandas(_contract_partition, f"node {node_type}, component {node_type}")
        .groupBy("node")
        .agg(min_by("component", hash_node("component")).alias("component"))
    )


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to its lowest-ranked reachable node, using union-find on bounded chunks."""
    while chunk := list(islice(batches, _BATCHES_PER_RUN)):
        edges = pd.concat(chunk).sort_values("rank")
        node_indices, nodes = pd.factorize(
            np.concatenate([edges["earlier"], edges["later"]])
        )
        endpoints = node_indices.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pd.DataFrame({"node": nodes, "component": nodes[roots]})


def shortest_distances(edges: DataFrame, path: str | None = None) -> DataFrame:
    """Compute the shortest path length from each `source` to every other reachable `target`.

    Uses path doubling: once all distances up to n are known, a new path of length up to 2n is one
    of length n followed by a known path. Extending only pairs at distance n finds each path once.
    """
    pair_keys = ["source", "target"]
    is_not_self_loop = col("source") != col("target")
    one_hop = (
        edges.where(is_not_self_loop)
        .distinct()
        .withColumn("distance", lit(1).cast("bigint"))
    )
    with workspace(edges.sparkSession, "distances") as scratch:
        distances = new_distances = scratch.store(one_hop)
        for frontier_distance in (2**iteration for iteration in count()):
            frontier = new_distances.where(col("distance") == frontier_distance)
            incoming = frontier.select("source", col("target").alias("via"))
            outgoing = distances.withColumnRenamed("source", "via")
            grids, path_count = scratch.measured(
                _build_tile_grids(incoming, outgoing), F.sum("paths")
            )
            if not path_count:
                return materialized(distances, path)
            new_distances = scratch.store(
                _joined_in_tiles(incoming, outgoing, grids, path_count)
                .where(is_not_self_loop)
                .groupBy(pair_keys)
                .agg((F.min("distance") + frontier_distance).alias("distance"))
                .join(distances, pair_keys, "left_anti")
            )
            distances = distances.unionByName(new_distances)


def _build_tile_grids(arriving: DataFrame, leaving: DataFrame) -> DataFrame:
    """Compute the path count and tile grid dimensions for each intermediate node `via`."""
    source_counts = arriving.groupBy("via").agg(F.count("*").alias("sources"))
    target_counts = leaving.groupBy("via").agg(F.count("*").alias("targets"))
    return source_counts.join(target_counts, "via").select(
        "via",
        (col("sources") * col("targets")).alias("paths"),
        ceil(col("sources") / _TILE_SIDE).alias("rows"),
        ceil(col("targets") / _TILE_SIDE).alias("columns"),
    )


def _joined_in_tiles(
    arriving: DataFrame, leaving: DataFrame, grids: DataFrame, paths: int
) -> DataFrame:
    """Join on `via`, salting the key with tile coordinates to balance tasks by output size.

    Adaptive query execution sizes tasks by input, so it misses this skew: a high-degree node's
    join inputs are tiny compared with their Cartesian product.
    """
    tile_keys = ["via", "row", "column"]
    num_partitions = min(
        paths // _TILE_SIDE**2 + 1, shuffle_partitions(grids.sparkSession)
    )
    sources = arriving.join(grids, "via").select(
        "source",
        "via",
        pmod(xxhash64("source"), "rows").alias("row"),
        explode_range("columns").alias("column"),
    )
    targets = leaving.join(grids, "via").select(
        *leaving.columns,
        explode_range("rows").alias("row"),
        pmod(xxhash64("target"), "columns").alias("column"),
    )
    # Force a sort-merge join to keep the tile partitioning even when one side could be broadcast.
    return sources.repartition(num_partitions, *tile_keys).join(
        targets.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
    )
