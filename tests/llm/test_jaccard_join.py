"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from firmscope.llm import set_links
from firmscope.llm.chosen_path import SearchConfig
from firmscope.llm.jaccard_join import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    create_documents_df,
    replace_words,
    generate_text,
    shingles,
    is_similar,
)
from tests.support import assert_same_rows


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    link_counts = [0] * len(rows)
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b]):
            link_counts[a] += 1
            link_counts[b] += 1
            if b not in clusters[a]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    canonical_ids = [min(rows[member][0] for member in members) for members in clusters]
    return [
        (doc_id, canonical_id, len(members), count, doc_id == canonical_id)
        for (doc_id, _), canonical_id, members, count in zip(
            rows, canonical_ids, clusters, link_counts
        )
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    rng = random.Random(0)
    dense_cluster = [
        replace_words(generate_text("crowd", 200), n, rng.choice([0, 1, 1, 2, 3, 4, 6]))
        for n in range(150)
    ]
    chain = [
        " ".join(generate_text("chain", 400).split()[6 * n : 6 * n + 100])
        for n in range(40)
    ]
    boilerplate = [
        f"{generate_text('passage', 80)} {generate_text(n, rng.randint(5, 60))}"
        for n in range(150)
    ]
    pairs = [replace_words(generate_text(-(n // 2), 100), n, n % 4) for n in range(60)]
    texts = [
        *dense_cluster,
        *chain,
        *boilerplate,
        *pairs,
        "Short, text",
        "short TEXT!",
        "short text too",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9100, replace_words(VERY_LONG_TEXT, 0, 100)),
    ]
    clusters_df = near_duplicate_classes(
        create_documents_df(spark, rows), recall=0.9999, bucket_size=16, block_size=20
    )
    assert_same_rows(clusters_df.drop("doc"), brute_force(rows))


def test_meets_recall_at_threshold_and_skips_comparisons_in_dense_cluster(
    spark, monkeypatch
):
    original_tiles, tile_counts = set_links._tiles, []

    def tiles_spy(*args):
        tile_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(set_links, "_tiles", tiles_spy)
    # Sharing 40 of 50 shingles exactly meets the Jaccard threshold; 39 falls below it.
    at_threshold = [
        (2 * n + k, generate_text(n, 44 + 10 * k)) for n in range(500) for k in (0, 1)
    ]
    below_threshold = [
        (2 * n + k, generate_text(n, 43 + 11 * k))
        for n in range(500, 600)
        for k in (0, 1)
    ]
    dense_cluster = [
        (n, replace_words(generate_text("crowd", 120), n, 1)) for n in range(2000, 3000)
    ]
    docs = create_documents_df(spark, at_threshold + below_threshold + dense_cluster)
    link_counts = dict(
        near_duplicate_classes(docs, block_size=20)
        .select("doc_id", "n_links")
        .collect()
    )
    assert sum(link_counts[doc_id] for doc_id, _ in at_threshold) >= 0.99 * len(
        at_threshold
    )
    assert {link_counts[doc_id] for doc_id, _ in below_threshold} == {0}
    assert {link_counts[doc_id] for doc_id, _ in dense_cluster} == {
        len(dense_cluster) - 1
    }
    assert sum(tile_counts) <= len(at_threshold + below_threshold) / 2


def test_run_count_increases_with_recall_and_set_count():
    cases = [(1000, 0.9), (1000, 0.99), (10**10, 0.99)]
    runs = [SearchConfig(num_sets, 0.8, recall, 128).runs for num_sets, recall in cases]
    assert runs == sorted(set(runs)) and SearchConfig(1000, 1.0, 0.99, 128).runs == 1
    with pytest.raises(ValueError):
        SearchConfig(1000, 0.8, 1.0, 128)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "...")]])
def test_handles_corpus_without_words(spark, rows):
    assert_same_rows(
        near_duplicate_classes(create_documents_df(spark, rows)).drop("doc"),
        brute_force(rows),
    )
