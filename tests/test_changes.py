"""Tests for release diffs, upserts, incremental counts, status history and validation."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from firmscope.operators.changes import status_history
from firmscope.plans import updates
from firmscope.plans.snapshots import diff_latest_releases
from firmscope.plans.validate import validate_establishments
from firmscope.queries import changes, changes_sql, marts, marts_sql
from firmscope.queries.defaults import AS_OF
from firmscope.queries.ingest import landed_files
from firmscope.sources.inputs import read_input, read_inputs
from tests.landed import NEW, OLD, valid_records, read_archives
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_input_df,
    run_duckdb_query,
    stop_before_writing,
)

REBUILT_COUNTS_SQL = f"""
SELECT uf, setor, situacao, depois AS estabelecimentos FROM ({changes_sql.STATUS_MOVEMENT})
WHERE depois > 0
"""


def read_record_sets(folder: str, release: str) -> dict[str, set]:
    records_by_cnpj = defaultdict(set)
    for record in valid_records(read_archives(folder, release), "estabelecimentos"):
        if None not in record[:3]:
            records_by_cnpj["".join(record[:3])].add(record)
    return records_by_cnpj


@pytest.mark.parametrize("folder", ["sample", "messy"], indirect=True)
def test_release_diff_compares_sets_of_records(spark, folder):
    def get_max_status(records):
        return max(filter(None, (record[5] for record in records)), default=None)

    old = read_record_sets(folder, OLD)
    new = read_record_sets(folder, NEW)
    change_types = {
        (False, True): "novo",
        (True, False): "removido",
        (True, True): "alterado",
    }
    expected = [
        (
            cnpj,
            change_types[bool(old[cnpj]), bool(new[cnpj])],
            get_max_status(old[cnpj]),
            get_max_status(new[cnpj]),
        )
        for cnpj in {*old, *new}
        if old[cnpj] != new[cnpj]
    ]
    assert {row[1] for row in expected} == set(change_types.values())
    assert_same_rows(changes.release_diff(spark, folder), expected)


def test_release_diff_reports_rejected_archives_from_both_releases(spark, messy):
    rejected_df = diff_latest_releases(landed_files(spark, messy)).rejected
    expected = [(OLD, "Estabelecimentos1"), (NEW, "Estabelecimentos2")]
    assert_same_rows(rejected_df.filter("detalhe != ''").drop("detalhe"), expected)


def test_release_diff_marks_all_keys_as_new_in_first_release(spark, messy):
    single_release_df = landed_files(spark, messy).filter(
        col("caminho").startswith(NEW)
    )
    actual = diff_latest_releases(single_release_df).rows.select("cnpj", "mudanca")
    assert_same_rows(actual, [(cnpj, "novo") for cnpj in read_record_sets(messy, NEW)])


@pytest.mark.parametrize("folder", ["sample", "messy"], indirect=True)
def test_release_volumes_count_only_loadable_records(spark, folder):
    old = read_archives(folder, OLD)
    new = read_archives(folder, NEW)
    expected = []
    for table in {file.table for file in old + new} - {None}:
        rejected_count = sum(
            file.table == table and file.records is None for file in new
        )
        before = len(valid_records(old, table))
        after = len(valid_records(new, table))
        pct_change = 100 * (after - before) / before if before else None
        expected.append((table, rejected_count, before, after, pct_change))
    assert_same_rows(changes.release_volumes(spark, folder), expected)


@pytest.fixture
def deliveries(spark, messy):
    return read_input(spark, messy, "atualizacoes")


@pytest.fixture
def mart(spark, messy, warehouse):
    """Populate the establishments mart and its status counts, and return the mart."""
    warehouse.mart("dim_cnae").replace(marts.dim_activity(spark, messy))
    warehouse.mart("estabelecimentos").replace(marts.establishments(spark, messy))
    updates.refresh_status_counts(warehouse)
    return warehouse.mart("estabelecimentos")


def test_upsert_is_idempotent_and_independent_of_batching_and_order(
    messy, warehouse, mart, deliveries
):
    def upsert_batch(batch_id):
        updates.upsert_establishments(
            warehouse, deliveries.filter(col("entrega_id") % 4 == batch_id)
        )

    upsert_batch(3)
    mart.compact()
    updates.refresh_status_counts(warehouse)
    upsert_batch(0)
    updates.refresh_status_counts(warehouse)
    for batch_id in (2, 1, 3):
        upsert_batch(batch_id)
    updates.refresh_status_counts(warehouse)

    assert_matches_sql(
        mart.read().drop("entrega_id"), messy, changes_sql.MERGED_ESTABLISHMENTS
    )
    assert_matches_sql(warehouse.mart("agg_situacao").read(), messy, REBUILT_COUNTS_SQL)
    null_key_sql = "SELECT DISTINCT entrega_id FROM atualizacoes WHERE cnpj_ordem || cnpj_dv ISNULL"
    quarantined_df = warehouse.result(updates.QUARANTINE_TABLE).read()
    assert_same_rows(
        quarantined_df.select("entrega_id"), run_duckdb_query(messy, null_key_sql)
    )


def test_interrupted_upsert_preserves_existing_tables_and_can_be_retried(
    messy, warehouse, mart, deliveries
):
    with stop_before_writing("marts/estabelecimentos"):
        updates.upsert_establishments(warehouse, deliveries)
    assert_matches_sql(
        mart.read().drop("remessa", "entrega_id"), messy, marts_sql.ESTABLISHMENTS
    )

    updates.upsert_establishments(warehouse, deliveries)
    with stop_before_writing("marts/agg_situacao"):
        updates.refresh_status_counts(warehouse)
    assert_matches_sql(
        updates.refresh_status_counts(warehouse), messy, changes_sql.STATUS_MOVEMENT
    )

    updates.upsert_establishments(warehouse, deliveries)
    assert mart.scan(mart.batches()[-1:]).isEmpty()
    assert updates.refresh_status_counts(warehouse).filter("variacao != 0").isEmpty()
    assert_matches_sql(warehouse.mart("agg_situacao").read(), messy, REBUILT_COUNTS_SQL)


def test_recurring_status_starts_a_new_history_period(spark):
    key = {"cnpj_basico": "1", "cnpj_ordem": "2", "cnpj_dv": "3"}
    staged_rows = [
        {**key, "situacao_cadastral": status} for status in (None, "02", "01")
    ]
    status_updates = [
        ("r2", 9, "02"),
        ("r3", 1, "08"),
        ("r3", 2, None),
        ("r4", 3, None),
        ("r5", 4, "02"),
    ]
    delivery_rows = [
        {**key, "remessa": r, "entrega_id": n, "situacao_cadastral": s}
        for r, n, s in status_updates
    ]
    history_df = status_history(
        create_input_df(spark, "estabelecimentos", staged_rows),
        "r1",
        create_input_df(spark, "atualizacoes", delivery_rows),
    )
    periods = [("r1", "r3", "Ativa"), ("r3", "r5", None), ("r5", None, "Ativa")]
    assert_same_rows(history_df, [("123", *period) for period in periods])


def test_validation_routes_each_row_unchanged_to_exactly_one_table(
    spark, sample, warehouse
):
    tables = read_inputs(spark, sample, ["estabelecimentos", "cnaes", "municipios"])
    valid_df, quarantined_df = validate_establishments(warehouse, **tables, as_of=AS_OF)
    assert valid_df.count() > quarantined_df.count() > 0
    assert_same_rows(
        valid_df.union(quarantined_df.drop("falhas")), tables["estabelecimentos"]
    )
