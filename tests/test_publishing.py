"""Test the monthly refresh job, mart rebuilds and exports."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmscope import schemas
from firmscope.plans import build
from firmscope.plans.refresh import (
    refresh_deliveries,
    refresh_release,
    summarize_warehouse,
)
from firmscope.queries import marts_sql, publishing, publishing_sql, quality_sql
from firmscope.queries.changes_sql import after_deliveries
from firmscope.queries.defaults import AS_OF, UPDATED_AS_OF
from firmscope.queries.marts import establishments
from firmscope.sources.exports import read_export, write_export
from firmscope.sources.inputs import read_inputs
from tests.landed import NEW, faulty_landing, valid_records, read_archives
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_landing_files,
    collect_rows,
    run_duckdb_query,
    stop_before_writing,
    write_tables,
)


def write_expected_staging_tables(folder: str, output_dir: Path) -> str:
    """Write the valid records of the latest release as input tables."""
    archives = read_archives(folder, NEW)
    tables = {
        name: [dict(zip(columns, record)) for record in valid_records(archives, name)]
        for name, columns in schemas.STAGING_COLUMNS.items()
    }
    return write_tables(output_dir, tables)


def get_expected_contents(staging_dir: str) -> list[tuple]:
    staging_queries = [
        f"SELECT 'staging', '{name}', count(*), NULL FROM {name}"
        for name in schemas.STAGING
    ]
    marts_query = f"SELECT 'marts', * FROM ({publishing_sql.BUILT_TABLE_SIZES})"
    return collect_rows(
        run_duckdb_query(
            staging_dir, " UNION ALL ".join([marts_query, *staging_queries])
        )
    )


def test_monthly_job_table_sizes_match_source_archives(spark, sample, tmp_path):
    expected = get_expected_contents(write_expected_staging_tables(sample, tmp_path))
    assert len(expected) == 25
    assert_same_rows(publishing.release_refresh(spark, sample), expected)


def test_monthly_job_can_restart_after_interruption(spark, messy, warehouse, tmp_path):
    landing = write_landing_files(tmp_path / "landing", faulty_landing())
    with stop_before_writing("marts/agg_situacao"):
        refresh_release(landing, warehouse, as_of=AS_OF)
    assert not Path(warehouse.export_folder).exists()
    result = refresh_release(landing, warehouse, as_of=AS_OF)

    staging_dir = write_expected_staging_tables(messy, tmp_path)
    assert result.load.failed_files == sum(
        file.records is None for file in read_archives(messy, NEW)
    )
    assert_same_rows(summarize_warehouse(warehouse), get_expected_contents(staging_dir))
    assert_matches_sql(result.quality, staging_dir, quality_sql.QUALITY_CHECKS)
    exported = read_export(
        spark, warehouse.export_folder, schemas.AGGREGATES
    ).aggregates
    for name, (statement, _) in publishing_sql.AGGREGATE_TABLES.items():
        assert_matches_sql(exported[name], staging_dir, statement)
    assert json.loads(Path(result.export_path, "meta.json").read_text()) == {
        "gerado_em": "2026-08-06",
        "remessa": NEW,
        "estabelecimentos_carregados": 270,
        "agregados": {name: df.count() for name, df in exported.items()},
    }


def test_rebuild_removes_stale_rows_and_exports_added_aggregates(
    spark, messy, nine_sites, warehouse
):
    for folder in (messy, nine_sites):
        build.build_marts(warehouse, AS_OF, read_inputs(spark, folder, schemas.STAGING))
    warehouse.mart("agg_extra").replace(spark.range(3))
    export_path = Path(build.export_aggregates(warehouse))

    mart_df = build.read_marts(warehouse)["estabelecimentos"]
    assert_matches_sql(mart_df, nine_sites, marts_sql.ESTABLISHMENTS)
    manifest = json.loads((export_path / "meta.json").read_text())
    entries = collect_rows(
        run_duckdb_query(nine_sites, publishing_sql.MANIFEST_ENTRIES)
    )
    expected_counts = {name: row_count for name, row_count, *_ in entries}
    assert manifest["agregados"] == expected_counts | {"agg_extra": 3}
    assert manifest["remessa"] == ""
    assert {path.stem for path in export_path.glob("*.parquet")} == {
        *schemas.AGGREGATES,
        "agg_extra",
    }


def test_readers_see_last_successful_export(spark, nine_sites, tmp_path):
    name = "agg_dominios_email"

    def export(accounts_expr: str) -> None:
        df = spark.range(1).selectExpr(
            "'x.example' AS dominio", f"bigint({accounts_expr}) AS contas"
        )
        write_export(
            str(tmp_path), {name: df}, establishments(spark, nine_sites), AS_OF
        )

    export("1")
    export("2")
    with pytest.raises(Exception, match="made to fail"):
        export("raise_error('made to fail')")
    assert_same_rows(
        read_export(spark, str(tmp_path), [name]).aggregates[name], [("x.example", 2)]
    )
    assert_same_rows(pq.read_table(tmp_path / f"{name}.parquet"), [("x.example", 2)])
    assert json.loads((tmp_path / "meta.json").read_text())["agregados"] == {name: 1}


def test_incremental_refresh_handles_restart_and_out_of_order_deliveries(spark, messy):
    warehouse = publishing.build_temp_warehouse(spark, messy)
    deliveries = read_inputs(spark, messy, ["atualizacoes"])["atualizacoes"]
    refresh_deliveries(warehouse, deliveries.filter("entrega_id % 2 = 1"), as_of=AS_OF)
    with stop_before_writing("marts/agg_municipios"):
        refresh_deliveries(warehouse, deliveries, as_of=UPDATED_AS_OF)
    refresh_deliveries(warehouse, deliveries, as_of=UPDATED_AS_OF)
    for name, (statement, _) in publishing_sql.AGGREGATE_TABLES.items():
        published = pq.read_table(f"{warehouse.export_folder}/{name}.parquet")
        assert_same_rows(
            published, run_duckdb_query(messy, after_deliveries(statement))
        )


def test_read_export_requires_aggregates_but_not_manifest(spark, tmp_path):
    name = "agg_dominios_email"
    df = spark.createDataFrame([("", 1), (None, 1)], schemas.AGGREGATES[name])
    df.write.parquet(str(tmp_path / f"{name}.parquet"))

    assert_same_rows(
        read_export(spark, str(tmp_path), [name]).profile(),
        [
            (name, "dominio", "string", 2, 1, 1, None),
            (name, "contas", "bigint", 2, 0, 1, None),
        ],
    )
    with pytest.raises(FileNotFoundError, match="agg_situacao"):
        read_export(spark, str(tmp_path))
