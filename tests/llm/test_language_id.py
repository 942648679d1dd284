"""Tests for language identification against a reference implementation and held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firmscope.llm import language_id, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
)


def generate_foreign_text(seed: object, word_count: int) -> str:
    return generate_text(seed, word_count).translate(
        str.maketrans("aeioulmn", "äüyökzwg")
    )


EXAMPLES = [(n, generate_text(n, 60), "aa") for n in range(60)]
EXAMPLES += [(n, generate_foreign_text(n, 60), "bb") for n in range(60, 120)]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(200, None, "aa"), (201, "123", "cc"), (None, "no label", None)]
    return language_id.fit_language_identifier(
        create_documents_df(spark, EXAMPLES + invalid_rows, "lang string"), 3
    )


def kneser_ney(texts: list[str]):
    """Return the probability function of a reference interpolated Kneser-Ney trigram model."""
    counts = {
        3: Counter(
            f"  {text} "[i : i + 3] for text in texts for i in range(len(text) + 1)
        )
    }
    for n in (2, 1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / 0x110000
        ngram_counts = counts[len(ngram)]
        lower_order_prob = probability(ngram[1:])
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        if not context_counts:
            return lower_order_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    return probability


def test_cross_entropies_match_reference_model(identifier):
    texts = [generate_text("new", 8), generate_foreign_text("new", 8), "q😀 a", ""]
    entropies, _ = identifier.cross_entropies(pa.array(texts))
    for column, model_lang in enumerate(identifier.models):
        probability = kneser_ney(
            [text for _, text, lang in EXAMPLES if lang == model_lang]
        )
        for text, actual in zip(texts, entropies[:, column]):
            bits = [
                -math.log2(probability(f"  {text} "[i : i + 3]))
                for i in range(len(text) + 1)
            ]
            assert actual == pytest.approx(np.mean(bits))


def test_chunked_scoring_matches_unchunked_scoring(identifier, monkeypatch):
    texts = pa.array([generate_text(1, 300), None, generate_foreign_text(2, 200)])
    expected, _ = identifier.cross_entropies(texts)
    monkeypatch.setattr(language_id, "_RUN_CHARS", 97)
    assert identifier.cross_entropies(texts)[0] == pytest.approx(expected)


@pytest.fixture(scope="module")
def in_parts(spark):
    training_df = create_documents_df(spark, EXAMPLES, "lang string")
    return language_id.fit_language_identifier(training_df, 3, max_entries=1200)


def test_model_shards_are_size_bounded_and_normalized(in_parts):
    shards = [in_parts.models_of(shard) for shard in in_parts.parts]
    sizes = [
        sum(len(model.shares.keys) for model in models.values()) for models in shards
    ]
    assert 100 < max(sizes) <= 1200 < sum(sizes)
    ngrams = np.full((0x110000, 3), ord("a"), np.uint32)
    ngrams[:, -1] = np.arange(0x110000)
    (model,) = (
        shard["aa"]
        for shard in shards
        if "aa" in shard and ord("a") in shard["aa"].pivots
    )
    assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_sharded_model_matches_in_memory_predictions(spark, identifier, in_parts):
    assert in_parts.typical == pytest.approx(identifier.typical)
    rows = [
        (1, generate_text("x", 30)),
        (2, generate_foreign_text("x", 30)),
        (3, "q😀 a"),
        (4, "слово " * 20),
    ]
    docs_df = create_documents_df(spark, rows + rows[:1] + EDGE_CASE_ROWS)
    expected = {
        (row.doc_id, row.text): row.found
        for row in identifier.identified(docs_df).collect()
    }
    predictions_df = in_parts.identified(docs_df)
    assert sorted(predictions_df.columns) == sorted({*docs_df.columns, "found"})
    actual = predictions_df.collect()
    assert len(actual) == len(rows) + 1 + len(EDGE_CASE_ROWS)
    for row in actual:
        assert row.found.asDict() == pytest.approx(
            expected[row.doc_id, row.text].asDict()
        )


def test_handles_edge_cases_and_unknown_languages(spark, identifier):
    mixed_language_text = f"{generate_text(3, 500)} {generate_foreign_text(3, 5000)}"
    rows = [
        (1, generate_text("x", 30)),
        (2, generate_foreign_text("x", 30)),
        (3, mixed_language_text),
        (4, "слово " * 20),
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    predictions = dict(docs_df.select("doc_id", identifier.identify("text")).collect())
    assert list(identifier.models) == ["aa", "bb"]
    assert [predictions[n].lang for n in (1, 2, 3, 9008)] == ["aa", "bb", "bb", "aa"]
    assert not any(predictions[n].rejected for n in (1, 2, 9005, 9008))
    assert predictions[4].rejected and predictions[4].lang in identifier.models
    assert {tuple(predictions[n]) for n in (9001, 9002, 9003, 9004)} == {
        ("und", 0.0, None, True)
    }


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [
        ([], ("und", 0.0, True)),
        ([(1, "same", "zz"), (2, "same", "yy")], ("yy", 0.5, False)),
    ],
    ids=["nothing learnt", "tie"],
)
def test_handles_empty_and_tied_training_sets(spark, rows, verdict):
    identify = language_id.fit_language_identifier(
        create_documents_df(spark, rows, "lang string")
    ).identify
    (prediction,) = (
        create_documents_df(spark, [(1, "same")]).select(identify("text")).first()
    )
    assert (prediction.lang, prediction.score, prediction.rejected) == verdict
    assert create_documents_df(spark, []).select(identify("text")).collect() == []


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = dict(read_table_rows(sample, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, sample).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.02
