"""Data quality checks for the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmscope import schemas
from firmscope.functions.identifiers import CNPJ_PARTS
from firmscope.operators import quality
from firmscope.plans.validate import validate_establishments
from firmscope.queries import aggregates
from firmscope.queries.defaults import create_temp_warehouse, resolve_as_of_date
from firmscope.queries.marts import all_marts, dim_activity, establishments
from firmscope.sources.inputs import read_inputs
from firmscope.sources.warehouse import Warehouse


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts, missing start dates, orphan activities and statuses, one metric per row."""
    return quality.quality_checks(all_marts(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each mart."""
    return quality.row_counts(all_marts(spark, folder))


def missing_start_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of establishments without a valid start date."""
    return quality.missing_start_share(establishments(spark, folder))


def orphan_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Count the activity codes in use that are missing from the activity dimension."""
    return quality.orphan_activities(
        establishments(spark, folder), dim_activity(spark, folder)
    )


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments per status, sorted by descending count."""
    return quality.status_distribution(establishments(spark, folder))


def fact_reconciliation(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Reconcile the fact table's per-state totals against three other aggregates."""
    as_of_date = resolve_as_of_date(spark, folder, as_of)
    if not Warehouse(spark, folder).mart("agg_fato_empresas").exists():
        return quality.reconcile_marts(all_marts(spark, folder), as_of_date)
    return quality.fact_reconciliation(
        aggregates.fact_summary(spark, folder),
        aggregates.status_counts(spark, folder),
        aggregates.active_by_municipality(spark, folder),
        aggregates.monthly_openings(spark, folder, as_of_date),
        as_of_date,
    )


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count foreign key violations across the ten staging tables."""
    return quality.orphan_links(read_inputs(spark, folder, schemas.STAGING))


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in staging, from either identical rows or conflicting versions."""
    return quality.repeated_keys(read_inputs(spark, folder, quality.STAGING_KEYS))


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each staging column: null, empty and padded value counts, and maximum length."""
    return quality.column_completeness(read_inputs(spark, folder, schemas.STAGING))


def irregular_head_offices(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies whose establishments do not include exactly one head office."""
    return quality.irregular_head_offices(establishments(spark, folder))


def quarantined_establishments(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Validate the establishments and return the quarantined rows with their validation errors."""
    tables = read_inputs(spark, folder, ["estabelecimentos", "cnaes", "municipios"])
    as_of_date = resolve_as_of_date(spark, folder, as_of)
    result = validate_establishments(
        create_temp_warehouse(spark), **tables, as_of=as_of_date
    )
    return result.quarantined.select(*CNPJ_PARTS, "falhas")
