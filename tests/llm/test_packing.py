"""Tests for best-fit packing and the lossless round trip between texts and token sequences."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmscope.llm import queries
from firmscope.llm.packing import as_matrix, best_fit_decreasing, pack_documents
from firmscope.llm.tokenizer import Encoder, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, read_table_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return Encoder(vocabulary, np.dtype("<u2")).encode, vocabulary.encoding()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_decreasing_matches_linear_search(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 16), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(sizes, 16)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text("  \n\t'sta1.é😀  　—\x1f\x85", max_size=20)))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encode, reference_tokenizer = encoders
    actual = [ids.tolist()[:-1] for ids in encode(pa.array(texts, pa.string()))]
    assert actual == [reference_tokenizer.encode_ordinary(text or "") for text in texts]


def extract_segments(rows: list, length: int, pad_token_id: int) -> list[tuple]:
    """Validate position IDs and padding, and return (doc_id, offset, token IDs) per segment."""
    input_ids = as_matrix([row.input_ids for row in rows], length)
    position_ids = as_matrix([row.position_ids for row in rows], length)
    assert len({row.sequence_id for row in rows}) == len(rows) == len(input_ids)
    segments = []
    for row, tokens, positions in zip(rows, input_ids, position_ids):
        pad_start = row.cu_seqlens[-1]
        assert (
            row.cu_seqlens[0] == 0
            and (tokens[pad_start:] == pad_token_id).all()
            and not positions[pad_start:].any()
        )
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens)
        ):
            assert (positions[start:end] == np.arange(end - start)).all()
            segments.append((doc_id, offset, tokens[start:end].tolist()))
    return segments


@pytest.mark.parametrize("length", [100, 70_000])
def test_preserves_all_tokens_of_edge_case_rows(spark, vocabulary, length):
    packed_df = pack_documents(
        create_documents_df(spark, EDGE_CASE_ROWS),
        vocabulary,
        length,
        pool_tokens=50_000,
    )
    encoding = vocabulary.encoding()
    eot_token_id = vocabulary.end_of_text
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*encoding.encode_ordinary(text or ""), eot_token_id]
        expected += [
            (doc_id, offset, ids[offset : offset + length])
            for offset in range(0, len(ids), length)
        ]
    assert_same_rows(
        extract_segments(packed_df.collect(), length, eot_token_id), expected
    )


def test_written_sequences_round_trip_with_minimal_padding(
    spark, sample, vocabulary, tmp_path
):
    queries.packed_sequences(spark, sample, str(tmp_path / "packed"))
    rows = spark.read.parquet(str(tmp_path / "packed")).collect()
    tokens_by_doc = {}
    decode = vocabulary.encoding().decode
    for doc_id, _, ids in sorted(extract_segments(rows, 2048, vocabulary.end_of_text)):
        tokens_by_doc.setdefault(doc_id, []).extend(ids)
    texts = {doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()}
    assert texts == dict(read_table_rows(sample, "documents", "doc_id", "text"))
    assert np.mean([row.cu_seqlens[-1] for row in rows]) > 0.99 * 2048


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).collect() == []
