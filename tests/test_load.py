"""Test creating staging tables and loading releases into them."""

from pathlib import Path

import pytest

from firmscope.plans.load import (
    REPORT_TABLE,
    LoadFailed,
    create_staging_tables,
    load_release,
    read_staging,
)
from firmscope.queries.ingest import landed_files
from firmscope.schemas import STAGING_COLUMNS
from firmscope.sources import scratch
from firmscope.sources.landing import FileRequest, expected_files, read_landing
from tests.landed import NEW, OLD, faulty_landing, valid_records, read_archives
from tests.support import (
    assert_same_rows,
    create_input_df,
    write_landing_files,
    collect_rows,
    stop_before_writing,
    zipped,
)

OLD_ROW = {"codigo": "01", "cnpj_basico": "1"}


def seed_staging_tables(warehouse, *tables):
    for name in tables:
        warehouse.staging(name).replace(
            create_input_df(warehouse.spark, name, [OLD_ROW])
        )


def test_create_staging_tables_creates_only_missing_tables(warehouse):
    seed_staging_tables(warehouse, "cnaes")
    create_staging_tables(warehouse)
    files = sorted(Path(warehouse.root).rglob("*"))
    create_staging_tables(warehouse)

    assert sorted(Path(warehouse.root).rglob("*")) == files
    for name, columns in STAGING_COLUMNS.items():
        (batch,) = warehouse.staging(name).batches()
        staging_df = warehouse.spark.read.parquet(batch.path)
        assert staging_df.dtypes == [(column, "string") for column in columns]
        assert staging_df.count() == (1 if name == "cnaes" else 0)


@pytest.mark.parametrize(
    ("folder", "as_files"),
    [("sample", False), ("messy", False), ("messy", True)],
    indirect=["folder"],
)
def test_each_file_loads_atomically(spark, folder, as_files, warehouse, tmp_path):
    if as_files:
        landing = read_landing(
            spark, write_landing_files(tmp_path / "landing", faulty_landing())
        )
    else:
        landing = landed_files(spark, folder)
    result = load_release(landing, warehouse)

    archives = read_archives(folder, NEW)
    expected = {
        name: (table, "pulado", 0)
        for name, _, table in collect_rows(expected_files(spark))
    }
    assert len(expected) == 37
    for file in archives:
        status = "erro" if file.records is None else "ok"
        expected[file.name] = (file.table, status, len(file.records or ()))
    assert_same_rows(
        result.report.drop("detalhe"), [(name, *row) for name, row in expected.items()]
    )
    assert all(
        (row.status == "erro") == bool(row.detalhe) for row in result.report.collect()
    )
    for name, staging_df in read_staging(warehouse).items():
        assert_same_rows(staging_df, valid_records(archives, name))

    assert warehouse.result(REPORT_TABLE).read().first().carga_falhou
    with pytest.raises(LoadFailed):
        result.raise_if_failed()


def test_missing_files_are_skipped_without_failing(spark, messy, warehouse):
    result = load_release(
        landed_files(spark, messy), warehouse, OLD, FileRequest("simples")
    )
    result.raise_if_failed()
    assert_same_rows(result.report, [("Simples", "simples", "pulado", 0, None)])


def test_repeated_load_appends_by_default(spark, messy, warehouse):
    seed_staging_tables(warehouse, "municipios")
    for _ in range(2):
        result = load_release(
            landed_files(spark, messy), warehouse, NEW, FileRequest(file="Municipios")
        )
    empty_tables = [
        (name, False, 0, 0, 0, 0) for name in STAGING_COLUMNS if name != "municipios"
    ]
    assert_same_rows(
        result.balance(), [("municipios", False, 4, 3, 7, 3), *empty_tables]
    )


def test_replace_overwrites_only_tables_with_readable_archive(spark, messy, warehouse):
    seed_staging_tables(warehouse, "municipios", "motivos", "paises", "naturezas")
    result = load_release(
        landed_files(spark, messy), warehouse, request=FileRequest("refs"), replace=True
    )
    assert_same_rows(
        result.balance().filter("linhas_antes > 0"),
        [
            ("municipios", True, 1, 3, 3, 3),
            ("motivos", True, 1, 0, 0, 0),
            ("paises", False, 1, 0, 1, 1),
            ("naturezas", False, 1, 0, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    "mode", [{"replace": True}, {"run_id": "july"}], ids=["replace", "append"]
)
def test_restart_does_not_duplicate_rows(spark, messy, warehouse, mode):
    with stop_before_writing("staging/empresas"):
        load_release(landed_files(spark, messy), warehouse, **mode)
    load_release(landed_files(spark, messy), warehouse, **mode)
    for name in ("empresas", "cnaes"):
        assert_same_rows(
            warehouse.staging(name).read(),
            valid_records(read_archives(messy, NEW), name),
        )


@pytest.mark.parametrize("suffix", ["zip", "csv"])
def test_same_run_id_appends_only_files_not_yet_loaded(
    spark, warehouse, tmp_path, suffix
):
    def load(files: dict[str, str], only: str | None = None) -> tuple[dict, list]:
        encode = zipped if suffix == "zip" else str.encode
        folder = write_landing_files(
            tmp_path,
            {f"{NEW}/{name}.{suffix}": encode(text) for name, text in files.items()},
        )
        request = FileRequest(file=only, extracted=suffix == "csv")
        result = load_release(
            read_landing(spark, folder), warehouse, request=request, run_id="july"
        )
        row_counts = dict(
            result.report.filter("status = 'ok'").select("arquivo", "linhas").collect()
        )
        return row_counts, sorted(
            row.codigo for row in warehouse.staging("cnaes").read().collect()
        )

    initial_files = {
        "Cnaes0": "1;a\n2;b",
        "Cnaes1": "3;c",
        "Cnaes2": "4;d\nbroken for the test",
    }
    assert load(initial_files, only="Cnaes0") == ({"Cnaes0": 2}, list("12"))
    assert load({}, only="Cnaes1") == ({"Cnaes1": 1}, list("123"))
    assert load({}) == ({"Cnaes0": 2, "Cnaes1": 1}, list("123"))
    expected_final = {"Cnaes0": 2, "Cnaes1": 1, "Cnaes2": 2, "Cnaes3": 1}, list(
        "123456"
    )
    assert load({"Cnaes2": "4;d\n5;repaired", "Cnaes3": "6;late"}) == expected_final
    assert load({}) == expected_final


def test_load_cleans_up_only_its_own_scratch_files(
    spark, messy, warehouse, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    write_landing_files(shared_dir, {"someone-elses.txt": b""})
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(shared_dir))
    load_release(
        landed_files(spark, messy), warehouse, request=FileRequest(file="Cnaes")
    )
    assert [path.name for path in shared_dir.iterdir()] == ["someone-elses.txt"]
