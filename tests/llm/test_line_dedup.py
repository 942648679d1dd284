"""Tests for line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from firmscope.llm import line_dedup
from firmscope.llm.line_dedup import remove_similar_lines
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


def brute_force(rows: list[tuple], threshold: float, shingle_size: int) -> list[tuple]:
    seen_shingles, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            line_shingles = shingles(line.lower(), shingle_size)
            if any(
                is_similar(line_shingles, other, threshold) for other in seen_shingles
            ):
                removed.append(index)
            seen_shingles.append(line_shingles)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(lines), removed)
    return [results[row] for row in rows]


def test_removes_near_duplicate_lines_and_preserves_edge_case_rows(spark):
    rng = random.Random(0)
    originals = [
        generate_text(n, rng.choice([3, 9, 14, 50, 60, 120])) for n in range(25)
    ]

    def generate_line(seed: int) -> str:
        text = replace_words(rng.choice(originals), seed % 40, rng.choice([0, 1, 1, 2]))
        return rng.choice(
            [text, text.upper() + ".", text.rpartition(" ")[0], "", "---"]
        )

    rows = [
        (n, "\n".join(generate_line(5 * n + k) for k in range(5))) for n in range(120)
    ]
    rows += [*EDGE_CASE_ROWS, (9100, replace_words(VERY_LONG_TEXT, 1, 50))]
    expected = brute_force(rows, 0.8, 5)
    assert_same_rows(remove_similar_lines(create_documents_df(spark, rows)), expected)
    assert sum(len(row[3]) for row in expected) > 100


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_unigram_dedup_matches_brute_force_on_small_vocabulary(spark, threshold):
    rng = random.Random(threshold)
    lines = [
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 14)))
        for _ in range(600)
    ]
    rows = [(n, "\n".join(lines[n::100])) for n in range(100)]
    result_df = remove_similar_lines(
        create_documents_df(spark, rows), threshold, token_words=1
    )
    assert_same_rows(result_df, brute_force(rows, threshold, 1))


SKEWED_CORPORA = {
    "all alike": [f"{generate_text('footer', 30)} {n}" for n in range(1500)],
    "alike only to the first": [
        replace_words(generate_text("notice", 60), n, min(n, 1)) for n in range(1500)
    ],
}


@pytest.mark.parametrize("crowd", SKEWED_CORPORA)
def test_skewed_corpus_avoids_all_pairs_comparison(spark, monkeypatch, crowd):
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    rows = list(enumerate(SKEWED_CORPORA[crowd]))
    result_df = remove_similar_lines(create_documents_df(spark, rows))
    assert_same_rows(result_df.filter("text != ''").select("doc_id"), [(0,)])
    assert sum(pair_counts) < len(rows) ** 2 / 20


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(create_documents_df(spark, [])).collect() == []
