"""Queries for the eleven published aggregates, read from storage or computed from the marts."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from firmscope.frames import add_pushdown_barrier
from firmscope.operators import aggregates
from firmscope.queries.defaults import resolve_as_of_date
from firmscope.queries.marts import (
    active_establishments,
    companies,
    dim_activity,
    dim_municipality,
    establishments,
    opened_establishments,
)
from firmscope.sources.warehouse import Counted, Warehouse

_FIRST_YEAR = aggregates.OPENINGS_SINCE.year


def _read_or_compute_aggregate(
    spark: SparkSession,
    folder: str,
    name: str,
    aggregate_fn: Callable[..., DataFrame],
    *mart_readers: Callable[[SparkSession, str], DataFrame],
    as_of: date | None = None,
) -> DataFrame:
    """Read the stored aggregate if it matches the mart version and `as_of`, or else compute it."""
    warehouse = Warehouse(spark, folder)
    checkpoint = Counted.of(warehouse.mart(name))
    is_current = (
        checkpoint.version
        and checkpoint.version == warehouse.mart("estabelecimentos").version()
    )
    if is_current and as_of in (None, checkpoint.as_of):
        return warehouse.mart(name).read()
    inputs = [read_mart(spark, folder) for read_mart in mart_readers]
    return aggregate_fn(*inputs, as_of) if as_of else aggregate_fn(*inputs)


def _make_openings_reader(
    first_year: int, as_of: date
) -> Callable[[SparkSession, str], DataFrame]:
    return partial(
        opened_establishments,
        first=date(max(first_year, _FIRST_YEAR), 1, 1),
        last=as_of,
    )


def monthly_openings(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    first_year: int = _FIRST_YEAR,
) -> DataFrame:
    """Count establishments opened per month, state and sector."""
    as_of_date = resolve_as_of_date(spark, folder, as_of)
    plan = (
        aggregates.monthly_openings,
        _make_openings_reader(first_year, as_of_date),
        dim_activity,
    )
    openings_df = _read_or_compute_aggregate(
        spark, folder, "agg_abertura_mensal", *plan, as_of=as_of_date
    )
    return openings_df.filter(year("mes") >= first_year)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments per state, sector and status."""
    plan = aggregates.status_counts, establishments, dim_activity
    return _read_or_compute_aggregate(spark, folder, "agg_situacao", *plan)


def active_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments per state, sector and activity description."""
    plan = aggregates.active_by_activity, active_establishments, dim_activity
    return _read_or_compute_aggregate(spark, folder, "agg_atividades_ativas", *plan)


def monthly_flows(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Count openings and closures per month, state and sector."""
    as_of_date = resolve_as_of_date(spark, folder, as_of)
    plan = aggregates.monthly_flows, establishments, dim_activity
    return _read_or_compute_aggregate(
        spark, folder, "agg_saldo_mensal", *plan, as_of=as_of_date
    )


def cohort_survival(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    first_year: int = _FIRST_YEAR,
) -> DataFrame:
    """Count establishments opened per year, state and sector, and how many are still active."""
    as_of_date = resolve_as_of_date(spark, folder, as_of)
    plan = (
        aggregates.cohort_survival,
        _make_openings_reader(first_year, as_of_date),
        dim_activity,
    )
    cohorts_df = _read_or_compute_aggregate(
        spark, folder, "agg_sobrevivencia", *plan, as_of=as_of_date
    )
    return cohorts_df.filter(col("ano_abertura") >= first_year)


def active_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments per municipality name and state."""
    plan = aggregates.active_by_municipality, active_establishments, dim_municipality
    return _read_or_compute_aggregate(spark, folder, "agg_municipios", *plan)


def fact_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments per opening year, state, municipality, sector and status."""
    plan = aggregates.fact_summary, establishments, dim_activity, dim_municipality
    return _read_or_compute_aggregate(spark, folder, "agg_fato_empresas", *plan)


def trade_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most common trade names of active establishments."""
    plan = aggregates.trade_name_counts, active_establishments
    return _read_or_compute_aggregate(spark, folder, "agg_nomes_fantasia", *plan)


def email_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 email domains among those used by more than 1000 active establishments."""
    plan = aggregates.email_domains, active_establishments
    return _read_or_compute_aggregate(spark, folder, "agg_dominios_email", *plan)


def oldest_active(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 oldest active head offices with their legal names."""

    def get_oldest(active_df: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
        return aggregates.oldest_active(
            add_pushdown_barrier(active_df, "data_inicio"), *lookup_dfs
        )

    plan = get_oldest, active_establishments, companies, dim_activity
    return _read_or_compute_aggregate(spark, folder, "agg_mais_antigas", *plan)


def median_capital(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median share capital of active head offices per sector."""
    plan = aggregates.median_capital, active_establishments, companies, dim_activity
    return _read_or_compute_aggregate(spark, folder, "agg_capital_setor", *plan)
