"""Test release listing, routing, extraction and scans against SQL and Python references."""

import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, count_distinct, sha1, spark_partition_id

from firmscope.queries import ingest, ingest_sql
from firmscope.sources import landing
from firmscope.sources.archives import extract_archives, repartition_by_size, unpack
from firmscope.sources.csv_files import read_csv
from firmscope.sources.landing import FileRequest
from firmscope.sources.unzip import MalformedRecord
from tests.landed import NEW, OLD, faulty_landing, read_archives
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_csv_text,
    write_landing_files,
    zipped,
)

parametrize_landing_folders = pytest.mark.parametrize(
    "folder", ["sample", "messy"], indirect=True
)

# Synthetic values that a misconfigured CSV reader would corrupt.
EDGE_CASE_RECORDS = [
    ("001", 'BAR "SOL" LTDA'),
    ("#02", "A;B\nC"),
    (" 3 ", "ends in \\"),
    ("4", "AÇÃO\0"),
    (None, '"'),
    ("6", None),
]


@parametrize_landing_folders
def test_release_listing_and_file_routing_match_sql(spark, folder):
    assert_matches_sql(
        ingest.list_releases(spark, folder), folder, ingest_sql.LIST_RELEASES
    )
    assert_matches_sql(
        ingest.route_files(spark, folder), folder, ingest_sql.ROUTE_FILES
    )


def test_landing_directory_matches_landing_table(spark, messy, tmp_path):
    files_df = landing.read_landing(
        spark, write_landing_files(tmp_path / "landing área", faulty_landing())
    )
    assert_matches_sql(landing.list_releases(files_df), messy, ingest_sql.LIST_RELEASES)
    assert_matches_sql(landing.route_files(files_df), messy, ingest_sql.ROUTE_FILES)


def test_list_releases_selects_requested_release(spark, messy):
    selected_df = (
        ingest.list_releases(spark, messy, OLD).filter("mais_recente").select("remessa")
    )
    assert_same_rows(selected_df, [(OLD,)])


@pytest.mark.parametrize("name", ["2020-01-01", "2026-09-13_teste", f"{NEW}/deeper"])
def test_list_releases_raises_on_unknown_release(spark, messy, name):
    with pytest.raises(FileNotFoundError, match=name):
        ingest.list_releases(spark, messy, name)


def test_list_releases_raises_on_empty_landing_area(spark, empty):
    with pytest.raises(FileNotFoundError, match="no release"):
        ingest.list_releases(spark, empty)


def test_route_files_filters_by_group_or_file(spark, messy):
    def route_request(**kwargs):
        return ingest.route_files(spark, messy, FileRequest(**kwargs))

    file_names = {
        row.arquivo for row in route_request(group="estabelecimentos").collect()
    }
    assert file_names == {f"Estabelecimentos{part}" for part in [*range(10), 12]}
    assert_same_rows(
        route_request(file="Cnaes", group="socios"), [("Cnaes", "refs", "cnaes", True)]
    )
    assert_same_rows(
        route_request(file="Socios77"), [("Socios77", None, "socios", False)]
    )


@pytest.mark.parametrize(
    "request_", [{"group": "outros"}, {"file": "Outros0"}, {"file": "empresas0"}]
)
def test_file_request_rejects_unknown_groups_and_prefixes(request_):
    with pytest.raises(ValueError):
        FileRequest(**request_)


@parametrize_landing_folders
def test_zip_scan_skips_and_logs_invalid_archives(spark, folder, caplog):
    archives = [
        archive
        for archive in read_archives(folder, NEW)
        if archive.table == "estabelecimentos"
    ]
    expected = [
        (archive.name, *record)
        for archive in archives
        for record in archive.records or ()
    ]
    assert_same_rows(ingest.zipped_establishments(spark, folder), expected)
    rejected_names = [archive.name for archive in archives if archive.records is None]
    assert rejected_names and all(f"{name}:" in caplog.text for name in rejected_names)


def test_large_archive_is_parsed_in_parallel_or_fully_rejected(spark, tmp_path):
    num_records = 120_000
    csv_text = to_csv_text(
        (code, hashlib.sha512(b"%d" % code).hexdigest()) for code in range(num_records)
    )
    files = {
        f"{NEW}/Cnaes.zip": zipped(csv_text),
        f"{NEW}/Cnaes1.zip": zipped(csv_text + "too;many;fields"),
    }
    archives_df = landing.landed_archives(
        landing.read_landing(spark, write_landing_files(tmp_path, files))
    )

    records_df = (
        unpack(archives_df).records("cnaes").withColumn("task", spark_partition_id())
    )
    row_count, distinct_code_count, partition_count = records_df.agg(
        count("*"), *map(count_distinct, ["codigo", "task"])
    ).first()
    assert row_count == distinct_code_count == num_records
    assert partition_count > 1


@parametrize_landing_folders
def test_extraction_writes_each_readable_archive_as_utf8(spark, folder, tmp_path):
    expected_rows, expected_files = [], {}
    for archive in read_archives(folder):
        path = f"{archive.release}/{archive.name}"
        if archive.text is None:
            expected_rows.append((f"{path}.zip", "erro", None, None))
        else:
            csv_bytes = expected_files[tmp_path / f"{path}.csv"] = archive.text.encode()
            expected_rows.append(
                (
                    f"{path}.zip",
                    "ok",
                    len(csv_bytes),
                    hashlib.sha256(csv_bytes).hexdigest(),
                )
            )

    assert_same_rows(
        ingest.extract_archives(spark, folder, str(tmp_path)), expected_rows
    )
    actual_files = {
        path: path.read_bytes() for path in filter(Path.is_file, tmp_path.rglob("*"))
    }
    assert actual_files == expected_files


def test_extraction_resumes_without_rewriting(spark, messy, tmp_path):
    archives_df = landing.landed_archives(ingest.landed_files(spark, messy))
    extract_archives(
        archives_df.filter(col("arquivo") == "Cnaes"), str(tmp_path / "resumed")
    )
    extracted_path = tmp_path / "resumed" / NEW / "Cnaes.csv"
    original_mtime_ns = extracted_path.stat().st_mtime_ns

    resumed_df = extract_archives(archives_df, str(tmp_path / "resumed"))
    assert_same_rows(
        resumed_df, extract_archives(archives_df, str(tmp_path / "unbroken"))
    )
    assert extracted_path.stat().st_mtime_ns == original_mtime_ns


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_read_csv_preserves_special_characters(spark, tmp_path, encoding):
    path = tmp_path / "Cnaes.csv"
    path.write_bytes(to_csv_text(EDGE_CASE_RECORDS).encode(encoding))
    assert_same_rows(read_csv(spark, str(path), "cnaes", encoding), EDGE_CASE_RECORDS)


def test_read_csv_handles_mixed_line_endings_and_quoted_newlines(spark, tmp_path):
    path = tmp_path / "with space%20.csv"
    path.write_bytes(b'1;"a\rb\r\nc\nd"\n2;e\r\n\r\n3;"f"\r\n4;g')
    expected = [("1", "a\rb\r\nc\nd"), ("2", "e"), ("3", "f"), ("4", "g")]
    assert_same_rows(read_csv(spark, str(path), "cnaes"), expected)


def test_read_csv_splits_large_file_across_partitions(spark, tmp_path):
    records = [
        (str(code), f"{hashlib.sha512(b'%d' % code).hexdigest()}\n;")
        for code in range(120_000)
    ]
    path = tmp_path / "Cnaes.csv"
    path.write_text(to_csv_text(records))
    records_df = read_csv(spark, str(path), "cnaes")
    assert records_df.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(records_df.toArrow(), records)


@pytest.mark.parametrize("bad_record", ["2", "2;b;c"])
def test_wrong_field_count_raises_despite_filter_and_projection(
    spark, tmp_path, bad_record
):
    path = tmp_path / "Cnaes.csv"
    path.write_text(f"1;a\n{bad_record}\n")
    with pytest.raises(
        MalformedRecord, match="Cnaes.csv: record 2 does not have 2 fields"
    ):
        read_csv(spark, str(path), "cnaes").filter("codigo = '1'").select(
            "codigo"
        ).collect()


def test_large_record_loads_without_truncation(spark, tmp_path):
    large_field = ("x" * 1020 + '";\nÇ') * (66 << 10)
    files = {
        f"{NEW}/Cnaes.zip": zipped(
            to_csv_text([("1", "a"), ("2", large_field), ("3", "c")])
        )
    }
    archives_df = landing.landed_archives(
        landing.read_landing(spark, write_landing_files(tmp_path, files))
    )
    digests_df = (
        unpack(archives_df).records("cnaes").select("codigo", sha1("descricao"))
    )
    expected = [
        hashlib.sha1(text.encode()).hexdigest() for text in ("a", large_field, "c")
    ]
    assert_same_rows(digests_df, zip("123", expected))


def test_repartition_by_size_isolates_each_large_archive(spark, tmp_path):
    large_files = {
        f"{NEW}/Estabelecimentos{part}.zip": bytes(9000 + part) for part in range(10)
    }
    small_files = {f"{NEW}/Socios{part}.zip": bytes(100) for part in range(27)}
    archives_df = landing.landed_archives(
        landing.read_landing(
            spark, write_landing_files(tmp_path, large_files | small_files)
        )
    )
    partition_by_path = dict(
        repartition_by_size(archives_df)
        .select("caminho", spark_partition_id())
        .collect()
    )
    assert partition_by_path.keys() == (large_files | small_files).keys()
    assert all(
        list(partition_by_path.values()).count(partition_by_path[path]) == 1
        for path in large_files
    )


@pytest.mark.parametrize(("asked", "listed"), [(None, NEW), (OLD, OLD)])
def test_read_release_lists_only_selected_release(spark, tmp_path, asked, listed):
    write_landing_files(
        tmp_path, {f"{OLD}/Cnaes.zip": b"", f"{NEW}/Cnaes.zip": b"", "2026-12-31": b""}
    )
    (tmp_path / "2026-11-30").mkdir()
    files_df = landing.read_release(spark, str(tmp_path), asked)
    assert_same_rows(files_df.select("caminho"), [(f"{listed}/Cnaes.zip",)])


@parametrize_landing_folders
def test_extracted_csv_load_stats_match_source_archives(spark, folder):
    expected = []
    for archive in read_archives(folder, NEW):
        fields = [field for record in archive.records or () for field in record]
        totals = (
            len(archive.records or ()),
            fields.count(None),
            len("".join(filter(None, fields))),
        )
        if archive.text is not None:
            expected.append(
                (
                    archive.name,
                    archive.table,
                    "erro" if archive.records is None else "ok",
                    *totals,
                )
            )
    assert_same_rows(ingest.load_extracted_csv(spark, folder), expected)
