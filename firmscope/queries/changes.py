"""Change tracking across releases and incremental deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmscope.operators import changes
from firmscope.plans import updates
from firmscope.plans.deduplicate import deduplicate_establishments
from firmscope.plans.snapshots import compare_release_volumes, diff_latest_releases
from firmscope.queries.defaults import (
    AS_OF,
    STAGED_RELEASE,
    UPDATED_AS_OF,
    create_temp_warehouse,
)
from firmscope.queries.ingest import landed_files
from firmscope.queries.marts import dim_activity, establishments
from firmscope.sources.inputs import read_input
from firmscope.sources.warehouse import Warehouse


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments added, removed or changed between the two latest landed releases."""
    return diff_latest_releases(landed_files(spark, folder)).rows


def release_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each table's loadable record count between the two latest releases."""
    return compare_release_volumes(landed_files(spark, folder))


def merged_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Write the establishments mart, upsert the deliveries, and return the merged mart."""
    warehouse = create_temp_warehouse(spark)
    mart = warehouse.mart("estabelecimentos")
    mart.replace(establishments(spark, folder))
    updates.upsert_establishments(warehouse, read_input(spark, folder, "atualizacoes"))
    return mart.read().drop("entrega_id")


def current_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate establishments and return only the latest row for each."""
    return deduplicate_establishments(
        create_temp_warehouse(spark), establishments(spark, folder)
    ).kept


def _build_establishments_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    warehouse.mart("dim_cnae").replace(dim_activity(spark, folder))
    warehouse.mart("estabelecimentos").replace(establishments(spark, folder))
    return warehouse


def flow_movement(
    spark: SparkSession, folder: str, as_of: date = UPDATED_AS_OF
) -> DataFrame:
    """Write the monthly flows, apply the deliveries and a new as-of date, and return the deltas."""
    warehouse = _build_establishments_warehouse(spark, folder)
    updates.refresh_monthly_flows(warehouse, AS_OF)
    updates.upsert_establishments(warehouse, read_input(spark, folder, "atualizacoes"))
    return updates.refresh_monthly_flows(warehouse, as_of)


def status_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the status counts, apply the deliveries, and return the deltas."""
    warehouse = _build_establishments_warehouse(spark, folder)
    updates.refresh_status_counts(warehouse)
    updates.upsert_establishments(warehouse, read_input(spark, folder, "atualizacoes"))
    return updates.refresh_status_counts(warehouse)


def status_history(
    spark: SparkSession, folder: str, release: str = STAGED_RELEASE
) -> DataFrame:
    """Write and return each establishment's status history (SCD Type 2) across releases."""
    staged_df = read_input(spark, folder, "estabelecimentos")
    deliveries_df = read_input(spark, folder, "atualizacoes")
    return updates.write_status_history(
        create_temp_warehouse(spark), staged_df, release, deliveries_df
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments by release and status transition."""
    staged_df = read_input(spark, folder, "estabelecimentos")
    deliveries_df = read_input(spark, folder, "atualizacoes")
    return changes.status_transitions(
        changes.status_history(staged_df, STAGED_RELEASE, deliveries_df)
    )
