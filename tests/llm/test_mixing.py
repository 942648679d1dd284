"""Tests for raking to target weights and sampling with the calibrated probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from firmscope.llm import mixing, queries
from firmscope.llm.mixing import Marginal, mix_to_targets, phrase_topic
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, split_words
from tests.support import assert_same_rows, evaluate


def expected_tokens(rows: list, column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * row.probability
    return totals


def collect_flattened(mixed_df) -> list:
    return mixed_df.select(
        "doc_id", "strata.*", "n_tokens", "probability", "selected"
    ).collect()


def test_probabilities_and_sample_match_three_marginals(spark):
    rng = random.Random(0)
    source_langs = (
        [("web", "en")] * 6
        + [("web", "de")] * 6
        + [("books", "en")] * 3
        + [("books", "de")]
    )
    rows = [
        (n, "", *rng.choice(source_langs), rng.choice("xy"), rng.randint(1, 100))
        for n in range(6000)
    ]
    target_weights = {
        "source": {"web": 3, "books": 2},
        "lang": {"en": 1, "de": 1},
        "topic": {"x": 1, "y": 2},
    }
    docs_df = create_documents_df(
        spark, rows, "source string, lang string, topic string, size int"
    )
    marginals = [
        Marginal(column, weights) for column, weights in target_weights.items()
    ]
    mixed_rows = collect_flattened(
        mix_to_targets(docs_df, marginals, 0.25, tokens=col("size"))
    )

    budget = sum(row[-1] for row in rows) / 4
    for column, weights in target_weights.items():
        targets = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        assert expected_tokens(mixed_rows, column) == pytest.approx(targets, rel=1e-3)
        for name, target in targets.items():
            sampled_tokens = sum(
                row.n_tokens
                for row in mixed_rows
                if row.selected and row[column] == name
            )
            assert sampled_tokens == pytest.approx(target, rel=0.12)
    repartitioned_mix_df = mix_to_targets(
        docs_df.repartition(5), marginals, 0.25, tokens=col("size")
    )
    assert_same_rows(collect_flattened(repartitioned_mix_df), mixed_rows)


def test_small_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    rows = [
        (1, "a " * 10, "small"),
        (2, "a " * 90, "large"),
        (3, "a " * 50, "other"),
        (4, "a", None),
    ]
    marginal = Marginal("source", {"small": 1, "large": 1, "absent": 5})
    mixed_df = mix_to_targets(
        create_documents_df(spark, rows, "source string"), [marginal], 55 / 151
    )
    assert_same_rows(
        mixed_df.select("doc_id", "probability"),
        [(1, 1.0), (2, 0.5), (3, 0.0), (4, 0.0)],
    )


def test_counts_edge_case_rows_and_treats_null_as_a_stratum(spark):
    rows = [(*row, "big") for row in EDGE_CASE_ROWS]
    rows += [
        (1, "a b", "tied1"),
        (2, "a b", "tied2"),
        (3, "a b", None),
        (4, "", "hollow"),
    ]
    docs_df = create_documents_df(spark, rows, "source string")
    total_tokens = sum(len(split_words(row[1])) for row in rows)
    mixed_rows = collect_flattened(
        mix_to_targets(docs_df, [Marginal("source", exponent=0)], 3 / total_tokens)
    )
    assert sorted(row.n_tokens for row in mixed_rows) == sorted(
        len(split_words(row[1])) for row in rows
    )
    targets = {"big": 0.75, "tied1": 0.75, "tied2": 0.75, None: 0.75, "hollow": 0}
    assert expected_tokens(mixed_rows, "source") == pytest.approx(targets)


def test_meets_per_source_targets_at_high_cardinality(spark):
    sizes = {"hot": 49_950} | {f"small{n}": 100 for n in range(999)}
    rows = [(n, "", *source) for n, source in enumerate(sizes.items())]
    docs_df = create_documents_df(spark, rows, "source string, size int")
    mixed_rows = collect_flattened(
        mix_to_targets(docs_df, [Marginal("source")], tokens=col("size"))
    )
    scale = sum(sizes.values()) / 2 / sum(size**0.5 for size in sizes.values())
    targets = {name: scale * size**0.5 for name, size in sizes.items()}
    assert expected_tokens(mixed_rows, "source")["hot"] == pytest.approx(targets["hot"])
    assert expected_tokens(mixed_rows, "source") == pytest.approx(targets)


def test_join_based_raking_matches_single_task_raking(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (
            n,
            "",
            f"site{n % 1000}",
            rng.choice(["en", "en", "de", None]),
            rng.randint(1, 9) ** 3,
        )
        for n in range(4000)
    ]
    docs_df = create_documents_df(spark, rows, "source string, lang string, size int")
    marginals = [Marginal("lang", exponent=0.7), Marginal("source")]
    single_task_rows = collect_flattened(
        mix_to_targets(docs_df, marginals, tokens=col("size"))
    )
    monkeypatch.setattr(mixing, "_CELLS_IN_ONE_TASK", 0)
    join_based_rows = collect_flattened(
        mix_to_targets(docs_df, marginals, tokens=col("size"))
    )
    expected = {row.doc_id: row.probability for row in single_task_rows}
    assert {row.doc_id: row.probability for row in join_based_rows} == pytest.approx(
        expected
    )


def test_last_marginal_takes_precedence_when_targets_conflict(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a " * 50, "p", "p"), (2, "a " * 50, "q", "q")],
        "a string, b string",
    )
    marginals = [Marginal("a", {"p": 9, "q": 1}), Marginal("b", {"p": 1, "q": 4})]
    mixed_df = mix_to_targets(docs_df, marginals, 0.5, max_sweeps=5)
    assert_same_rows(mixed_df.select("doc_id", "probability"), [(1, 0.2), (2, 0.8)])


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "web")]])
def test_selects_nothing_when_corpus_has_no_tokens(spark, rows):
    mixed_df = mix_to_targets(
        create_documents_df(spark, rows, "source string"), [Marginal("source")]
    )
    assert_same_rows(
        mixed_df.select("probability", "selected"), [(0.0, False)] * len(rows)
    )


def test_assigns_topics_by_phrase_match(spark):
    texts = ["Under the MIT License, x = 1", "x = 1", "plain", "", None]
    assert evaluate(spark, phrase_topic, texts) == [
        "legal",
        "technical",
        *["general"] * 3,
    ]


def test_standard_mix_applies_temperature_scaling_to_every_marginal(spark, sample):
    mixed_rows = queries.source_mix(spark, sample).collect()
    for marginal in queries.STANDARD_MARGINALS:
        sizes = Counter()
        for row in mixed_rows:
            sizes[row[marginal.column]] += row.n_tokens
        low, high = 0, sizes.total()
        for _ in range(60):
            scale = (low + high) / 2
            targets = {
                name: min(scale * n**marginal.exponent, n) for name, n in sizes.items()
            }
            low, high = (
                (scale, high)
                if sum(targets.values()) < sizes.total() / 2
                else (low, scale)
            )
        assert expected_tokens(mixed_rows, marginal.column) == pytest.approx(
            targets, rel=1e-3
        )
