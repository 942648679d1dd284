"""Jaccard join verification: count links within candidate groups without materializing pairs.

Candidate groups overlap, so each set is first assigned to one cell, keyed by its minimum leader.
Cells that share a group are compared, which visits each candidate pair exactly once. Each
comparison is split into tiles of bounded size, and a tile emits one row per set.

A very large cell consists mostly of near-duplicates of one template. Sets close enough to the
template are provably all linked to each other, so their links are counted without comparing them.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from firmscope.frames import broadcast_if_small, explode_range
from firmscope.llm.chosen_path import label_components
from firmscope.session import shuffle_partitions
from firmscope.sources.scratch import Workspace

# Approximate limits on shingles per block and on matrix entries a tile processes at a time.
_BLOCK_SHINGLES = 500_000
_MATRIX_ENTRIES = 1 << 22
_TILE_KEYS = ["part_a", "block_a", "part_b", "block_b"]


def assign_cells(groups: DataFrame) -> DataFrame:
    """Assign each `set` in the candidate groups to a `cell`, keyed by its minimum leader."""
    return groups.groupBy("set").agg(F.min("leader").alias("cell"))


def count_links(
    members: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
    block_size: int,
    ws: Workspace,
) -> DataFrame:
    """Return rows of `set`, a connected `root`, and a partial `links` count to be summed per set.

    `members` contains each candidate `set` with its `cell`, its distinct `shingles`, and the
    `weight` of a link to it. `block_size` is the approximate maximum number of sets per block.
    """
    members, parts = _partition_cells(members, threshold, block_size, ws)
    members = members.join(parts.drop("cell", "core"), "part")
    core_links = members.filter(col("core") & (col("sets") > 1)).select(
        "set", "root", (col("total_weight") - col("weight")).alias("links")
    )
    tile_links = (
        members.withColumn("block", pmod(xxhash64("set"), "blocks"))
        .join(_tiles(_find_cell_pairs(members, groups), parts), ["part", "block"])
        .select(*_TILE_KEYS, "side", "set", "weight", "shingles")
        .repartition(shuffle_partitions(members.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "set")
        .mapInArrow(
            partial(_compare_tiles, threshold), "set long, root long, links long"
        )
    )
    return tile_links.unionByName(core_links)


def _partition_cells(
    members: DataFrame, threshold: Fraction, block_size: int, ws: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split cells into core and non-core parts. Return members with `part`, and per-part stats."""
    large, num_large = ws.counted(
        members.groupBy("cell").count().filter(col("count") > block_size)
    )
    core_sets = members.select("set").limit(0)
    if num_large:
        core_sets = _find_cores(
            members, broadcast_if_small(large, num_large), threshold, ws
        )
    members = (
        members.join(core_sets.withColumn("core", lit(True)), "set", "left")
        .fillna({"core": False})
        .withColumn("part", 2 * col("cell") + col("core").cast("long"))
    )
    num_blocks = greatest(
        count("*") / block_size, F.sum(size("shingles")) / _BLOCK_SHINGLES
    )
    parts = members.groupBy("cell", "core", "part").agg(
        count("*").alias("sets"),
        least(ceil(num_blocks), count("*")).alias("blocks"),
        F.sum("weight").alias("total_weight"),
        F.min("set").alias("root"),
    )
    return members, ws.lookup(parts)


def _find_cores(
    members: DataFrame, large: DataFrame, threshold: Fraction, ws: Workspace
) -> DataFrame:
    """Find the sets in each large cell that are close to its template (its majority shingles).

    The intersection of two sets is at least the template minus the shingles either one lacks, and
    their union is at most the template plus the shingles either one adds. They are therefore linked
    if each uses at most half of the slack allowed by the threshold.
    """
    templates = ws.store(
        members.join(large.withColumnRenamed("count", "sets"), "cell")
        .select("cell", "sets", explode("shingles").alias("shingle"))
        .groupBy("cell", "sets", "shingle")
        .count()
        .filter(2 * col("count") > col("sets"))
        .groupBy("cell")
        .agg(collect_list("shingle").alias("template"))
    )
    template_size = size("template").cast("long")
    set_size = size("shingles").cast("long")
    overlap = size(array_intersect("template", "shingles"))
    numer = threshold.numerator
    denom = threshold.denominator
    slack_used = (template_size - overlap) * denom + (set_size - overlap) * numer
    core = members.join(templates, "cell").filter(
        2 * slack_used <= template_size * (denom - numer)
    )
    return ws.lookup(core.select("set"))


def _find_cell_pairs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the pairs of cells that share a group.

    Even a very large group spans few cells, because cells are keyed by lower leaders.
    """
    group_cells = (
        groups.join(members.select("set", "cell"), "set")
        .select("leader", "cell")
        .distinct()
    )
    pairs = group_cells.toDF("leader", "cell_a").join(
        group_cells.toDF("leader", "cell_b"), "leader"
    )
    return (
        pairs.filter(col("cell_a") <= col("cell_b"))
        .select("cell_a", "cell_b")
        .distinct()
    )


def _tiles(cell_pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the `part` and `block` for each `side` of each tile. Diagonal tiles have one side."""
    tiles = cell_pairs
    part_cols = ("cell", "core", "part", "blocks")
    for side in "ab":
        side_parts = parts.select(
            *(col(name).alias(f"{name}_{side}") for name in part_cols)
        )
        tiles = tiles.join(side_parts, f"cell_{side}")
    is_cross_part = col("part_a") < col("part_b")
    tiles = tiles.filter(
        is_cross_part | ((col("part_a") == col("part_b")) & ~col("core_a"))
    )
    for side in "ab":
        tiles = tiles.withColumn(f"block_{side}", explode_range(f"blocks_{side}"))
    sides = array_distinct(
        array(array("part_a", "block_a"), array("part_b", "block_b"))
    )
    return (
        tiles.filter(is_cross_part | (col("block_a") <= col("block_b")))
        .select(*_TILE_KEYS, posexplode(sides).alias("side", "own"))
        .select(
            *_TILE_KEYS,
            "side",
            get("own", 0).alias("part"),
            get("own", 1).alias("block"),
        )
    )


def _compare_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in b.columns] for b in batches
    )
    rows = (row for batch in columns for row in zip(*batch))
    tiles = groupby(rows, key=lambda row: row[: len(_TILE_KEYS)])
    link_counts = (
        row
        for tile, members in tiles
        for row in _count_tile_links(tile, members, threshold)
    )
    for chunk in batched(link_counts, 10_000):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), names=["set", "root", "links"]
        )


def _count_tile_links(
    tile: tuple, members: Iterator[tuple], threshold: Fraction
) -> Iterator[tuple]:
    """Count the links between a tile's two sides, or within the tile if it has only one side."""
    *_, sides, set_ids, weights, shingles = zip(*members)
    sizes = np.array([len(shingle_set) for shingle_set in shingles])
    intersection = _compute_overlaps(shingles, sizes)
    union = sizes[:, None] + sizes - intersection
    side_labels = np.arange(len(set_ids)) if tile[:2] == tile[2:] else np.array(sides)
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    adjacency = is_similar & (side_labels[:, None] != side_labels)
    for set_id, root, links in zip(
        set_ids, label_components(adjacency), adjacency @ np.array(weights)
    ):
        if links:
            yield set_id, set_ids[root], links


def _compute_overlaps(
    shingles: tuple[np.ndarray, ...], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over the repeated shingles."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingles), return_inverse=True, return_counts=True
    )
    is_repeated = counts > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_repeated[shingle_ids]]
    columns = (np.cumsum(is_repeated) - 1)[shingle_ids[is_repeated[shingle_ids]]]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    num_columns = is_repeated.sum()
    chunk_width = _MATRIX_ENTRIES // len(sizes)
    for start in range(0, num_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros(
            (len(sizes), min(chunk_width, num_columns - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps
