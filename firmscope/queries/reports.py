"""Queries for the report tables and KPIs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmscope.frames import union_all
from firmscope.functions.dates import extract_year
from firmscope.operators import reports
from firmscope.operators.selection import (
    NATIONWIDE,
    Selection,
    slice_cohorts,
    slice_dimensions,
    slice_months,
)
from firmscope.queries import aggregates
from firmscope.queries.defaults import DEFAULT_SELECTION, resolve_as_of_date


def _resolve_date_and_selection(
    spark: SparkSession, folder: str, selection: Selection | None, as_of: date | None
) -> tuple[date, Selection]:
    """Resolve the as-of date and the selection, deriving the default year range from that date."""
    as_of_date = resolve_as_of_date(spark, folder, as_of)
    return as_of_date, selection or Selection.as_of(as_of_date)


def sliced_by_dimensions(
    spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Union three aggregates, filtering each on the selected dimensions that it contains."""
    renames_by_aggregate = {
        aggregates.status_counts: {
            "situacao": "detalhe",
            "estabelecimentos": "quantidade",
        },
        aggregates.active_by_municipality: {
            "municipio_nome": "detalhe",
            "ativos": "quantidade",
        },
        aggregates.median_capital: {"empresas": "quantidade"},
    }
    return union_all(
        slice_dimensions(aggregate(spark, folder), selection)
        .withColumnsRenamed(renames)
        .withColumn("agregado", lit(aggregate.__name__))
        for aggregate, renames in renames_by_aggregate.items()
    ).select("agregado", "uf", "setor", "detalhe", "quantidade")


def sliced_by_years(
    spark: SparkSession,
    folder: str,
    selection: Selection | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Union monthly and cohort openings for the selected years, excluding the incomplete cohort."""
    as_of, selection = _resolve_date_and_selection(spark, folder, selection, as_of)
    monthly_df = slice_months(
        aggregates.monthly_openings(spark, folder, as_of), selection
    ).withColumns(
        {"agregado": lit("monthly_openings"), "ano": extract_year(col("mes"))}
    )
    cohort_df = (
        slice_cohorts(aggregates.cohort_survival(spark, folder, as_of), selection)
        .withColumnsRenamed({"ano_abertura": "ano", "abertas": "aberturas"})
        .withColumn("agregado", lit("cohort_survival"))
    )
    return union_all([monthly_df, cohort_df]).select(
        "agregado", "ano", "mes", "uf", "setor", "aberturas"
    )


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """List the states and sectors available as report filters."""
    return reports.filter_options(aggregates.status_counts(spark, folder))


def kpi_stock(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the total and active establishment counts and the active percentage."""
    return reports.kpi_stock(aggregates.status_counts(spark, folder), selection)


def kpi_year_openings(
    spark: SparkSession,
    folder: str,
    selection: Selection | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return the openings in the last full year, in total and per business day."""
    as_of, selection = _resolve_date_and_selection(spark, folder, selection, as_of)
    openings_df = aggregates.monthly_openings(
        spark, folder, as_of, selection.last_full_year
    )
    return reports.kpi_year_openings(openings_df, selection)


def kpi_cohort_survival(
    spark: SparkSession,
    folder: str,
    selection: Selection | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return the percentage of establishments opened ten years ago that are still active."""
    as_of, selection = _resolve_date_and_selection(spark, folder, selection, as_of)
    cohort_df = aggregates.cohort_survival(
        spark, folder, as_of, selection.last_full_year - 9
    )
    return reports.kpi_cohort_survival(cohort_df, selection)


def openings_moving_avg(
    spark: SparkSession,
    folder: str,
    selection: Selection | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return monthly openings with a trailing 12-row moving average."""
    as_of, selection = _resolve_date_and_selection(spark, folder, selection, as_of)
    openings_df = aggregates.monthly_openings(
        spark, folder, as_of, selection.first_year
    )
    return reports.openings_moving_avg(openings_df, selection)


def net_balance(
    spark: SparkSession,
    folder: str,
    selection: Selection | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return monthly openings, closures and net change."""
    as_of, selection = _resolve_date_and_selection(spark, folder, selection, as_of)
    flows_df = aggregates.monthly_flows(spark, folder, as_of)
    return reports.net_balance(flows_df, selection)


def survival_curve(
    spark: SparkSession,
    folder: str,
    selection: Selection | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return the percentage of establishments still active in each opening-year cohort."""
    as_of, selection = _resolve_date_and_selection(spark, folder, selection, as_of)
    cohort_df = aggregates.cohort_survival(spark, folder, as_of, selection.first_year)
    return reports.survival_curve(cohort_df, selection)


def half_survival_cohort(
    spark: SparkSession,
    folder: str,
    selection: Selection | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return the earliest opening year with a survival rate of at least 50%."""
    as_of, selection = _resolve_date_and_selection(spark, folder, selection, as_of)
    cohort_df = aggregates.cohort_survival(spark, folder, as_of, selection.first_year)
    return reports.half_survival_cohort(cohort_df, selection)


def cohort_by_town(
    spark: SparkSession, folder: str, sector: str = "Construção", year: int = 2020
) -> DataFrame:
    """Count establishments by state, municipality and status for one sector and opening year."""
    return reports.fact_rollup(
        aggregates.fact_summary(spark, folder),
        by=["uf", "municipio_nome", "situacao"],
        where={"setor": sector, "ano_abertura": year},
    )


def sector_breakdown(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Count active establishments per sector."""
    return reports.sector_breakdown(
        aggregates.active_by_activity(spark, folder), selection
    )


def sector_drilldown(
    spark: SparkSession,
    folder: str,
    selection: Selection = Selection(sectors=DEFAULT_SELECTION.sectors),
) -> DataFrame:
    """Return the top 30 activities in the selected sectors by active establishment count."""
    return reports.sector_drilldown(
        aggregates.active_by_activity(spark, folder), selection
    )


def top_activities(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the ten activities with the most active establishments."""
    return reports.top_activities(
        aggregates.active_by_activity(spark, folder), selection
    )


def top_capital_sectors(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the ten sectors with the highest median share capital."""
    return reports.top_capital_sectors(
        aggregates.median_capital(spark, folder), selection
    )


def active_by_state(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Count active establishments per state."""
    return reports.active_by_state(aggregates.status_counts(spark, folder), selection)


def leading_state(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the state with the most active establishments and its share of the total."""
    return reports.leading_state(aggregates.status_counts(spark, folder), selection)


def top_municipalities(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the fifteen municipalities with the most active establishments."""
    return reports.top_municipalities(
        aggregates.active_by_municipality(spark, folder), selection
    )


def status_share(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the percentages of active, closed and other establishments per state."""
    return reports.status_share(aggregates.status_counts(spark, folder), selection)


def status_grid(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the cross product of states and status buckets, ordered by active share."""
    return reports.status_grid(aggregates.status_counts(spark, folder), selection)


def status_pivot(
    spark: SparkSession, folder: str, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Pivot status percentages into columns, with one row per state."""
    return reports.status_pivot(aggregates.status_counts(spark, folder), selection)


def top_trade_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent trade names."""
    return reports.top_trade_names(aggregates.trade_name_counts(spark, folder))


def oldest_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight oldest active companies with their founding year."""
    return reports.oldest_companies(aggregates.oldest_active(spark, folder))


def domain_share(
    spark: SparkSession, folder: str, domain: str = "correio.example"
) -> DataFrame:
    """Return a free email provider's share among the most common email domains."""
    return reports.domain_share(aggregates.email_domains(spark, folder), domain)


def labelled_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments per activity and add display labels in Brazilian format."""
    activities_df = reports.activity_totals(
        aggregates.active_by_activity(spark, folder)
    )
    return reports.with_labels(activities_df, "cnae_descricao", "ativos")
