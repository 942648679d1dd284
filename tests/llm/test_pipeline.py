"""Per-stage and end-to-end tests for the corpus pipeline, using injected bad records."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from firmscope.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [(n, generate_text(n, 100)) for n in range(100)]
BAD_ROWS = [
    (100, "слово " * 50),
    (101, generate_text(1, 100)),
    (102, replace_words(generate_text(2, 100), 0, 1)),
    (103, f"{generate_text(103, 100)} {BENCHMARK_ITEM}"),
]
ROWS = [(*row, "aa", "hot" if row[0] % 5 else "rare", 1) for row in CLEAN_ROWS]
ROWS += [(*row, None, None, None) for row in BAD_ROWS + EDGE_CASE_ROWS]


@pytest.fixture
def tables(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def as_documents(spark, rows: list[tuple]):
    return create_documents_df(spark, rows, "lang string, source string, n_chars long")


def run_stage(stage, spark, data_dir: str) -> list[tuple]:
    output_df = stage(spark, as_documents(spark, ROWS), data_dir)
    assert output_df.dtypes == as_documents(spark, []).dtypes[:5]
    return collect_rows(output_df)


def test_identify_languages_drops_unidentified_texts_and_fills_labels(spark, tables):
    output_rows = run_stage(corpus_pipeline.identify_languages, spark, tables)
    ids = [row[0] for row in output_rows]
    assert {*range(100), None, 101, 102, 103, 9008} <= set(ids) and ids.count(9005) == 2
    assert not {100, 9001, 9002, 9003, 9004, 9009} & set(ids)
    assert {row[2] for row in output_rows} == {"aa"}


def test_keeps_one_row_per_duplicate_cluster(spark, tables):
    output_rows = run_stage(corpus_pipeline.drop_near_duplicates, spark, tables)
    assert_same_rows(output_rows, {row for row in ROWS if row[0] not in (101, 102)})


def test_drops_only_contaminated_documents(spark, tables):
    output_rows = run_stage(corpus_pipeline.drop_contaminated, spark, tables)
    assert_same_rows(output_rows, [row for row in ROWS if row[0] != 103])


def test_mixing_upweights_small_sources(spark, tables):
    output_rows = run_stage(corpus_pipeline.mix_sources, spark, tables)
    assert {row for row in ROWS if row[3] == "rare"} <= set(output_rows) < set(ROWS)


def test_every_row_is_packed(spark, tables):
    packed_df = corpus_pipeline.pack_tokens(spark, as_documents(spark, ROWS), tables)
    first_segments_df = packed_df.selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    ).filter("doc_offsets = 0")
    assert_same_rows(first_segments_df.select("doc_ids"), [row[:1] for row in ROWS])


@pytest.mark.parametrize("rows", [ROWS[:104], []], ids=["planted", "empty"])
def test_run_produces_output_and_cleans_up_intermediate_data(
    spark, tables, rows, monkeypatch
):
    as_documents(spark, rows).write.parquet(f"{tables}/documents.parquet")
    monkeypatch.setattr(scratch, "shared_root", lambda _: f"{tables}/shared")
    sequences = corpus_pipeline.run(spark, tables, f"{tables}/packed").collect()
    packed_ids = {doc_id for row in sequences for doc_id in row.doc_ids}
    assert packed_ids <= set(range(100)) and len(packed_ids) == pytest.approx(
        len(rows) / 2, abs=15
    )
    assert not list(Path(tables, "shared").iterdir())
