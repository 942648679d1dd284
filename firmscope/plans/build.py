"""Rebuild the marts and aggregates, run quality checks, and export the aggregates."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from firmscope.operators import aggregates, marts, quality
from firmscope.schemas import DELIVERY_ORDER
from firmscope.session import run_concurrently
from firmscope.sources.exports import write_export
from firmscope.sources.scratch import workspace
from firmscope.sources.warehouse import Counted, Warehouse

# Maps each mart to its source staging table and the transform that produces its typed columns.
MART_SOURCES = {
    "dim_cnae": ("cnaes", marts.dim_activity),
    "dim_municipio": ("municipios", marts.dim_municipality),
    "empresas": ("empresas", marts.companies),
    "estabelecimentos": ("estabelecimentos", marts.establishments),
}

# Aggregates rolled up from one shared pre-aggregation of the establishments.
_OPENING_COUNT_ROLLUPS = {
    "agg_abertura_mensal": aggregates.openings_of,
    "agg_situacao": aggregates.stock_of,
    "agg_sobrevivencia": aggregates.cohorts_of,
}


def _active_count_rollups(
    tables: Mapping[str, DataFrame],
) -> dict[str, Callable[..., DataFrame]]:
    # Without a hint, Spark would broadcast the counts because they compress so well. Broadcast the
    # deduplicated dimensions instead: they have fewer rows and do not grow with the registry.
    activities = broadcast(tables["dim_cnae"])
    municipalities = broadcast(tables["dim_municipio"])
    get_oldest = partial(
        aggregates.oldest_active, tables["estabelecimentos"], tables["empresas"]
    )
    return {
        "agg_atividades_ativas": lambda counts: aggregates.active_by_activity(
            counts, activities
        ),
        "agg_municipios": lambda counts: aggregates.active_by_municipality(
            counts, municipalities
        ),
        "agg_mais_antigas": lambda counts: get_oldest(
            tables["dim_cnae"], counts=counts
        ),
    }


def _aggregate_plans(
    tables: Mapping[str, DataFrame], as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    establishments = tables["estabelecimentos"]
    companies = tables["empresas"]
    activities = tables["dim_cnae"]
    municipalities = tables["dim_municipio"]
    return {
        "agg_saldo_mensal": partial(
            aggregates.monthly_flows, establishments, activities, as_of
        ),
        "agg_fato_empresas": partial(
            aggregates.fact_summary, establishments, activities, municipalities
        ),
        "agg_nomes_fantasia": partial(aggregates.trade_name_counts, establishments),
        "agg_dominios_email": partial(aggregates.email_domains, establishments),
        "agg_capital_setor": partial(
            aggregates.median_capital, establishments, companies, activities
        ),
    }


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four marts, keyed by name, with any merged deliveries applied."""
    return {
        name: warehouse.mart(name).read().drop(*DELIVERY_ORDER) for name in MART_SOURCES
    }


def read_aggregates(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all stored aggregates, keyed by name."""
    return {name: warehouse.mart(name).read() for name in warehouse.aggregate_names()}


def build_marts(
    warehouse: Warehouse,
    as_of: date | None = None,
    staging: Mapping[str, DataFrame] | None = None,
) -> None:
    """Rebuild the four marts and the aggregates from `staging` or the warehouse's staging tables.

    Strings are parsed once when the marts are built, so each aggregate scans a few typed columns.
    """

    def build_mart(name: str) -> None:
        source_table, transform = MART_SOURCES[name]
        staging_df = (
            staging[source_table] if staging else warehouse.staging(source_table).read()
        )
        warehouse.mart(name).replace(transform(staging_df))

    run_concurrently(
        warehouse.spark, [partial(build_mart, name) for name in MART_SOURCES]
    )
    build_aggregates(warehouse, as_of)


def build_aggregates(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Rebuild the eleven aggregates from the stored marts. `as_of` defaults to today.

    Each aggregate is labelled with the establishments mart version and the as-of date, which serve
    as the checkpoint for incremental refreshes. The mart is compacted first, so merged deliveries
    are applied once instead of on every aggregate's read.
    """
    establishments_mart = warehouse.mart("estabelecimentos")
    establishments_mart.compact()
    spark, tables, as_of = warehouse.spark, read_marts(warehouse), as_of or date.today()
    label = Counted(establishments_mart.version(), as_of).label

    def build_aggregate(
        name: str, plan: Callable[..., DataFrame], *inputs: DataFrame
    ) -> None:
        warehouse.mart(name).replace(plan(*inputs), label)

    def build_rollups(counts: DataFrame, plans: Mapping[str, Callable]) -> None:
        with workspace(spark, "counts") as scratch:
            stored_df = scratch.store(counts)
            run_concurrently(
                spark,
                [
                    partial(build_aggregate, *entry, stored_df)
                    for entry in plans.items()
                ],
            )

    establishments = tables["estabelecimentos"]
    opening_counts_df = aggregates.opening_counts(
        establishments, tables["dim_cnae"], as_of
    )
    rollup_tasks = [
        partial(build_rollups, opening_counts_df, _OPENING_COUNT_ROLLUPS),
        partial(
            build_rollups,
            aggregates.active_counts(establishments),
            _active_count_rollups(tables),
        ),
    ]
    standalone_tasks = [
        partial(build_aggregate, *entry)
        for entry in _aggregate_plans(tables, as_of).items()
    ]
    run_concurrently(spark, [*rollup_tasks, *standalone_tasks])


def check_marts(warehouse: Warehouse) -> DataFrame:
    """Write and return data quality metrics for the marts. The metrics never fail the job."""
    return warehouse.store_result(
        "quality_checks", quality.quality_checks(read_marts(warehouse))
    )


def export_aggregates(
    warehouse: Warehouse,
    folder: str | None = None,
    release: str | None = None,
    today: date | None = None,
    establishment_count: int | None = None,
) -> str:
    """Export all stored aggregates, then the manifest, and return the new export's path.

    The establishments are counted for the manifest unless `establishment_count` is provided.
    """
    return write_export(
        folder or warehouse.export_folder,
        read_aggregates(warehouse),
        warehouse.mart("estabelecimentos").read(),
        today or date.today(),
        release,
        establishment_count,
    )
