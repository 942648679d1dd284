"""Tests for exact deduplication and its underlying fuse filter and snapshot store."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import substring

from firmscope.llm import queries, queries_sql
from firmscope.llm.exact_dedup import SnapshotStore, group_exact_duplicates
from firmscope.llm.fuse_filter import build_filter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    ascii_lower,
    assert_agrees_with_sql,
    create_documents_df,
)
from tests.support import assert_same_rows, write_landing_files


@pytest.mark.parametrize("count", [0, 1, 2, 3, 17, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.arange(count) * 7
    absent_keys = -1 - np.arange(100_000)
    fuse_filter = build_filter(np.concatenate([keys, keys]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert len(fuse_filter.fingerprints) < 1.2 * count + 400


def test_exact_copies_query_matches_sql(spark, sample):
    assert_agrees_with_sql(
        queries.exact_copies(spark, sample), sample, queries_sql.EXACT_COPIES
    )


def test_handles_edge_cases_and_large_duplicate_group(spark):
    rows = [(n, "Hot" if n % 2 else "hOT") for n in range(500)] + EDGE_CASE_ROWS
    rows += [(600, "É"), (601, "é"), (602, "hot "), (603, VERY_LONG_TEXT.upper())]
    expected = []
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if len(other_text or "") == len(text or "")
            and ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id))
    assert_same_rows(
        group_exact_duplicates(create_documents_df(spark, rows), batches=3).drop(
            "digest"
        ),
        expected,
    )


def test_hash_collisions_are_resolved_by_content_and_snapshots_are_immutable(
    spark, tmp_path
):
    write_landing_files(tmp_path, {"stopped-8/texts/part-0.parquet": b"half a file"})
    store = SnapshotStore(
        spark, str(tmp_path), 1, digest=lambda body: substring(body, 1, 1)
    )

    def ingest_rows(rows: list[tuple]) -> dict:
        return dict(
            store.ingest(create_documents_df(spark, rows))
            .select("doc_id", "keep_id")
            .collect()
        )

    assert ingest_rows([(1, "ab"), (2, "AB"), (3, "ac"), (4, "b")]) == {
        1: 2,
        2: 2,
        3: 3,
        4: 4,
    }
    original_files = {
        path: path.read_bytes() for path in filter(Path.is_file, tmp_path.rglob("*"))
    }
    second_batch = [
        (5, "ac"),
        (6, "ad"),
        (7, "ad"),
        (8, "bb"),
        *((n, "B") for n in range(10, 30)),
    ]
    for _ in range(2):
        assert ingest_rows(second_batch) == {5: 3, 6: 7, 7: 7, 8: 8} | dict.fromkeys(
            range(10, 30), 4
        )
        assert len(store.snapshots()) == 2
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_snapshots_with_same_sharding_are_probed_in_one_pass(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for row in [(1, "one"), (2, "two")]:
        store.ingest(create_documents_df(spark, [row]))
    result_df = store.ingest(
        create_documents_df(spark, [(3, "ONE"), (4, "Two"), (5, "three")])
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(3, 1), (4, 2), (5, 5)])

    candidates_df = store._screened(result_df.select("digest"), 3)
    assert len(store.snapshots()) == candidates_df.count() == 3
    assert (
        candidates_df._jdf.queryExecution().optimizedPlan().toString().count("CoGroups")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(create_documents_df(spark, [])).collect() == []
