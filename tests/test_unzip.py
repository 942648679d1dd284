"""Tests for splitting ZIP archive contents into records. All corrupt input here is synthetic."""

import csv
import tracemalloc
import zipfile
from itertools import chain, repeat
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmscope.sources import unzip
from tests.support import zipped

field_strategy = st.text('a";\n\r\\ é\0', max_size=5)
records = st.lists(st.tuples(field_strategy, field_strategy), max_size=6)


def split_records(text: str, chunk_size: int = 1000) -> list[str]:
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]
    return [
        record for block in unzip.record_blocks(lambda: chunks, 2) for record in block
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    records, st.sampled_from(["\n", "\r\n", "\n\r\n"]), st.booleans(), st.integers(1, 9)
)
def test_records_are_preserved_across_chunk_boundaries(
    rows, line_ending, has_trailing_newline, chunk_size
):
    lines = [
        ";".join('"' + field.replace('"', '""') + '"' for field in row) for row in rows
    ]
    text = line_ending.join(lines) + line_ending * has_trailing_newline
    assert split_records(text, chunk_size) == lines


@settings(database=None, deadline=None, max_examples=2000)
@given(
    st.text('aa";;\n\r', max_size=16), st.integers(1, 5), st.sampled_from([0, 3, 100])
)
def test_records_and_errors_are_independent_of_chunk_and_buffer_size(
    text, chunk_size, buffer_size
):
    def get_records_or_error(size: int) -> list[str] | str:
        try:
            return split_records(text, size)
        except unzip.MalformedRecord as error:
            return str(error)

    with mock.patch.object(unzip, "HELD_CHARS", buffer_size):
        assert get_records_or_error(chunk_size) == get_records_or_error(1000)


@settings(database=None, deadline=None, max_examples=1000)
@given(st.text('a";\n', min_size=1, max_size=12))
def test_validation_matches_strict_csv_reader(text):
    try:
        rows = [
            row
            for row in csv.reader(text.splitlines(True), delimiter=";", strict=True)
            if row
        ]
    except csv.Error:
        rows = [[]]
    if all(len(row) == 2 for row in rows):
        assert len(split_records(text)) == len(rows)
    else:
        with pytest.raises(unzip.MalformedRecord):
            split_records(text)


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("1;a\n2\n3;c\n", "record 2 does not have 2 fields"),
        ("1;a;b", "record 1 does not have 2 fields"),
        ('1;a\n\n2;"b', "record 2 has an unclosed quote"),
    ],
)
def test_error_message_includes_record_number(text, reason):
    with pytest.raises(unzip.MalformedRecord, match=reason):
        split_records(text)


@pytest.mark.parametrize("start", ['1;"open', "1;2;3", "short\n"])
def test_input_after_malformed_record_is_consumed_with_bounded_memory(start):
    chunks = chain([start], repeat("x" * unzip.CHUNK_BYTES, 100))
    tracemalloc.start()
    with pytest.raises(unzip.MalformedRecord):
        list(unzip.record_blocks(lambda: chunks, 2))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert next(chunks, None) is None
    assert peak_bytes < 20 * unzip.CHUNK_BYTES


@pytest.mark.parametrize("on_disk", [False, True])
@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corruption_at_any_offset_raises_or_leaves_content_intact(
    tmp_path, compression, on_disk
):
    text = '"1";"AÇÃO"\n' * 5
    valid_zip = zipped(text, compression=compression)
    truncated = [valid_zip[:end] for end in range(len(valid_zip))]
    bit_flipped = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (0x01, 0x80, 0xFF)
    ]
    path = tmp_path / "with space%20.zip"
    for content in [*truncated, *bit_flipped]:
        path.write_bytes(content)
        archive = {"conteudo": None if on_disk else content, "uri": f"file:{path}"}
        try:
            assert "".join(unzip.member_text(archive)) == text
        except unzip.UnreadableArchive:
            continue
        assert content not in truncated


def test_storage_error_propagates_as_os_error(tmp_path):
    with pytest.raises(OSError):
        list(unzip.member_text({"conteudo": None, "uri": f"file:{tmp_path}/gone.zip"}))
