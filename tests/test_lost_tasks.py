"""Test that tasks that crash mid-archive are retried without losing or duplicating records."""

import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from firmscope.plans.load import load_release
from firmscope.sources import unzip
from firmscope.sources.archives import extract_archives
from firmscope.sources.landing import FileRequest, landed_archives, read_landing
from tests.landed import NEW
from tests.support import assert_same_rows, to_csv_text, write_landing_files, zipped

RECORDS = [(str(code), "AÇÃO " * 20) for code in range(30_000)]


@pytest.fixture
def landing(spark, tmp_path, monkeypatch):
    """Provide a multi-chunk archive and crash the first task attempt after it reads one chunk."""
    member_text = unzip.member_text
    crash_marker = tmp_path / "killed"

    def crash_on_first_attempt(archive):
        for chunk in member_text(archive):
            yield chunk
            if TaskContext.get().attemptNumber() == 0:
                crash_marker.touch()
                os._exit(1)

    monkeypatch.setattr(unzip, "member_text", crash_on_first_attempt)
    files = {f"{NEW}/Cnaes.zip": zipped(to_csv_text(RECORDS))}
    yield read_landing(spark, write_landing_files(tmp_path / "landing", files))
    assert crash_marker.exists()


def test_load_recovers_from_task_failure(landing, warehouse):
    result = load_release(landing, warehouse, request=FileRequest(file="Cnaes"))
    assert_same_rows(result.report, [("Cnaes", "cnaes", "ok", len(RECORDS), None)])
    assert_same_rows(warehouse.staging("cnaes").read(), RECORDS)


def test_extraction_recovers_from_task_failure(landing, tmp_path):
    extract_archives(landed_archives(landing), str(tmp_path / "csv"))
    (csv_path,) = Path(tmp_path, "csv").rglob("*.csv")
    assert csv_path.read_bytes() == to_csv_text(RECORDS).encode()
