"""Tests for generic operators against brute-force references on random and worst-case input."""

import random
import statistics
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    md5,
    spark_partition_id,
)

from firmscope.frames import create_literal_df
from firmscope.operators import graphs
from firmscope.operators.graphs import connected_components, shortest_distances
from firmscope.operators.quantiles import exact_median
from firmscope.operators.similarity import find_fuzzy_matches
from firmscope.session import changed_settings
from tests.support import assert_same_rows


def compute_shortest_distances(source, adjacency) -> dict:
    distances, frontier = {source: 0}, [source]
    for node in frontier:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                frontier.append(neighbour)
    return distances


def build_mixed_graph_edges() -> list[tuple[str, str]]:
    """Build a long chain, a cycle, a star, a self-loop and sparse random edges with duplicates."""
    rng = random.Random(5)
    return [
        *((f"chain{n}", f"chain{n + 1}") for n in range(70)),
        *((f"ring{n}", f"ring{(n + 1) % 9}") for n in range(9)),
        *((f"spoke{n}", "hub") for n in range(100)),
        ("loop", "loop"),
        *[(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(130)] * 2,
    ]


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components(spark, monkeypatch, edges_per_batch):
    """A batch size of 1 simulates a huge graph, where a task sees only direct neighbours."""
    monkeypatch.setattr("firmscope.operators.graphs._BATCHES_PER_RUN", 1)
    adjacency = defaultdict(set)
    for a, b in build_mixed_graph_edges():
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    expected = {
        frozenset(compute_shortest_distances(node, adjacency)) for node in adjacency
    }

    edges_df = create_literal_df(
        spark, build_mixed_graph_edges(), "source string, target string"
    )
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        components_df = connected_components(edges_df)
    members = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, expected)
    )


def test_shortest_distances(spark):
    adjacency = defaultdict(set)
    for a, b in build_mixed_graph_edges():
        adjacency[a].add(b)
    expected = [
        (source, target, distance)
        for source in list(adjacency)
        for target, distance in compute_shortest_distances(source, adjacency).items()
        if distance
    ]
    edges_df = create_literal_df(
        spark, build_mixed_graph_edges(), "source string, target string"
    )
    assert_same_rows(shortest_distances(edges_df), expected)


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        current = [i]
        for j, y in enumerate(b):
            current.append(
                min(previous[j] + (x != y), previous[j + 1] + 1, current[j] + 1)
            )
        previous = current
    return previous[-1]


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "A", "Ç", "𝔸"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("bucket_size", [0, 32], ids=["split to the end", "default"])
def test_fuzzy_matching_finds_every_matching_pair(spark, bucket_size):
    rng = random.Random(7)
    groups = {}
    for key in range(150):
        base = "".join(rng.choices("ABÇ 𝔸", k=key % 25))
        groups[str(key)] = [
            add_typos(base, rng) for _ in range(rng.choice([1, 2, 5, 12, 20]))
        ]
    groups["hot"] = [
        "".join(rng.choices("ABÇ", k=rng.randrange(9))) for _ in range(300)
    ]
    expected = [
        (key, a, b, distance)
        for key, texts in groups.items()
        for a, b in combinations(sorted(set(texts)), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    rows = [(key, text) for key, texts in groups.items() for text in texts]
    rows += [("hot", None), (None, "A")]
    texts_df = create_literal_df(spark, rows, "k string, t string")
    assert_same_rows(find_fuzzy_matches(texts_df, "k", "t", bucket_size), expected)


def test_fuzzy_matching_compares_long_strings_without_truncation(spark):
    long_text = "AB" * 1250
    rows = [
        ("k", text) for text in (long_text, "X" + long_text + "X", long_text + "YYY")
    ]
    matches_df = find_fuzzy_matches(
        create_literal_df(spark, rows, "k string, t string"), "k", "t"
    )
    assert_same_rows(matches_df, [("k", long_text, "X" + long_text + "X", 2)])


@pytest.mark.parametrize(
    "common_start", ["", "MARIA APARECIDA " * 8], ids=["unlike", "alike"]
)
def test_fuzzy_matching_handles_hot_key_too_large_for_all_pairs(spark, common_start):
    name_col = concat(lit(common_start), md5(col("id").cast("string")))
    names_df = (
        spark.range(40_000)
        .select(name_col)
        .union(spark.range(3).select(concat(name_col, lit("!"))))
    )
    matches_df = find_fuzzy_matches(
        names_df.toDF("t").withColumn("k", lit("one")), "k", "t"
    )
    assert_same_rows(matches_df.select("distance"), [(1,)] * 3)


def test_exact_median(spark):
    rng = random.Random(11)
    value_generators = [
        lambda: rng.lognormvariate(8, 3),
        lambda: 1e6 + rng.randrange(50) / 100,
        lambda: float(rng.randrange(-2, 3)),
        lambda: rng.choice([1e-300, 1e300]),
    ]
    rows = [
        (
            str(key) if key else None,
            value_generators[key % 4](),
            rng.choice([1, 1, 2, 7]),
        )
        for key in range(80)
        for _ in range(rng.choice([1, 2, 3, 4, 60]))
    ]
    groups = defaultdict(list)
    for key, value, weight in rows:
        groups[key] += [value] * weight
    medians_df = exact_median(
        create_literal_df(spark, rows, "k string, v double, w bigint"), "k", "v", "w"
    )
    assert_same_rows(
        medians_df,
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


def test_shortest_distances_avoids_partition_skew_on_hub_node(spark, monkeypatch):
    original_join = graphs._joined_in_tiles
    paths_per_task = []

    def join_spy(*args):
        partition_counts_df = original_join(*args).groupBy(spark_partition_id()).count()
        paths_per_task.extend(row["count"] for row in partition_counts_df.collect())
        return original_join(*args)

    monkeypatch.setattr(graphs, "_joined_in_tiles", join_spy)
    edges = [
        edge
        for n in range(1500)
        for edge in ((f"held{n}", "hub"), ("hub", f"owner{n}"))
    ]
    distances_df = shortest_distances(
        create_literal_df(spark, edges, "source string, target string")
    )
    assert_same_rows(
        distances_df.groupBy("distance").count(), [(1, 3000), (2, 1500**2)]
    )
    assert sum(paths_per_task) == 1500**2 and max(paths_per_task) < 1500**2 / 3
