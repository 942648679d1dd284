"""Tests that splitting a large uncompressed CSV across tasks matches a single-task read."""

import pytest

from firmscope.plans.load import load_release
from firmscope.sources import archives, landing
from firmscope.sources.csv_files import read_csv
from firmscope.sources.unzip import CHUNK_BYTES, MalformedRecord

RECORDS = [(f"{code:05}", f'ação "{code}"\r\n;{"x" * 300}\n') for code in range(10_000)]


def to_csv_bytes(records: list[tuple[str, str]]) -> bytes:
    lines = (
        ";".join('"' + field.replace('"', '""') + '"' for field in row)
        for row in records
    )
    return "\r\n".join(lines).encode()


@pytest.fixture(autouse=True)
def small_sections(monkeypatch):
    monkeypatch.setattr(archives, "_BYTES_PER_TASK", CHUNK_BYTES)


def test_file_with_quoted_newlines_is_split_across_tasks(spark, tmp_path):
    path = tmp_path / "Cnaes.csv"
    path.write_bytes(to_csv_bytes(RECORDS))
    df = read_csv(spark, str(path), "cnaes")
    assert len(df.inputFiles()) > 2
    assert sorted(df.collect()) == RECORDS


def test_quoted_field_with_embedded_csv_is_not_split(spark, tmp_path):
    records = [("0", f"1;{'x' * 300}\n" * 8000), ("2", "b")]
    path = tmp_path / "Cnaes.csv"
    path.write_bytes(to_csv_bytes(records))
    assert sorted(read_csv(spark, str(path), "cnaes").collect()) == records


def test_malformed_record_number_is_relative_to_the_whole_file(spark, tmp_path):
    path = tmp_path / "Cnaes.csv"
    # Append a synthetic malformed record.
    path.write_bytes(to_csv_bytes(RECORDS) + b"\nshort\n")
    with pytest.raises(MalformedRecord, match="record 10001 does not have 2 fields"):
        read_csv(spark, str(path), "cnaes")


def test_load_report_lists_a_split_file_once(spark, tmp_path, warehouse):
    release_dir = tmp_path / "landing" / "2026-07-19"
    release_dir.mkdir(parents=True)
    (release_dir / "Cnaes.csv").write_bytes(to_csv_bytes(RECORDS))
    landing_files = landing.read_release(
        spark, str(release_dir.parent), release_dir.name
    )
    load_result = load_release(
        landing_files, warehouse, request=landing.FileRequest(extracted=True)
    )
    report_rows = [
        row for row in load_result.report.collect() if row.status != archives.SKIPPED
    ]
    assert [(row.status, row.linhas) for row in report_rows] == [
        (archives.OK, len(RECORDS))
    ]
    assert sorted(warehouse.staging("cnaes").read().collect()) == RECORDS
