"""Analyses beyond the published aggregates: companies, partners, activities and lifetimes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmscope.operators import (
    activities,
    companies,
    lifecycle,
    marts,
    partners,
    tax_regimes,
)
from firmscope.queries.defaults import resolve_as_of_date
from firmscope.queries.marts import (
    dated_establishments,
    dim_activity,
    dim_municipality,
    establishments,
)
from firmscope.sources.inputs import read_input, read_inputs


def company_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per company with registration, establishment, partner and tax regime data."""
    table_names = ["empresas", "estabelecimentos", "socios", "simples", "naturezas"]
    return companies.company_profile(**read_inputs(spark, folder, table_names))


def branch_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count active branches by head office state and branch state."""
    return companies.branch_reach(establishments(spark, folder))


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find email addresses shared by multiple active companies."""
    return companies.shared_emails(establishments(spark, folder))


def closure_sweeps(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Find mass closure dates that explain spikes in the closure series, with their top reason."""
    tables = read_inputs(spark, folder, ["estabelecimentos", "motivos"])
    return lifecycle.closure_sweeps(
        **tables, as_of=resolve_as_of_date(spark, folder, as_of)
    )


def lifetime_survival(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Estimate survival by sector and age, treating open establishments as right-censored."""
    dated_df = dated_establishments(spark, folder)
    cutoff = resolve_as_of_date(spark, folder, as_of)
    return lifecycle.lifetime_survival(dated_df, dim_activity(spark, folder), cutoff)


def mei_openings(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compute the micro-entrepreneur (MEI) share of new companies by month and state."""
    simples = read_input(spark, folder, "simples")
    cutoff = resolve_as_of_date(spark, folder, as_of)
    return tax_regimes.mei_openings(
        dated_establishments(spark, folder), simples, cutoff
    )


def tax_regime_stock(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Count the companies enrolled in each small-business tax regime at each month end."""
    simples = read_input(spark, folder, "simples")
    cutoff = resolve_as_of_date(spark, folder, as_of)
    return tax_regimes.tax_regime_stock(simples, cutoff)


def secondary_activity_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active establishments that list each activity as primary or secondary."""
    staged_df = read_input(spark, folder, "estabelecimentos")
    return activities.secondary_activity_reach(staged_df, dim_activity(spark, folder))


def activity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of activities."""
    return activities.activity_pairs(read_input(spark, folder, "estabelecimentos"))


def sector_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments by municipality code and sector."""
    return activities.sector_mix(
        establishments(spark, folder),
        dim_activity(spark, folder),
        dim_municipality(spark, folder),
    )


def local_specialties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each municipality's top three sectors by location quotient."""
    return activities.local_specialties(sector_mix(spark, folder))


def partner_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the partners of active companies by type, role and country."""
    tables = read_inputs(spark, folder, ["socios", "qualificacoes", "paises"])
    return partners.partner_mix(establishments=establishments(spark, folder), **tables)


def partner_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match names to find pairs that likely refer to the same partner."""
    return partners.partner_name_matches(read_input(spark, folder, "socios"))


def business_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies into connected components linked by ownership or shared partners."""
    return partners.business_groups(read_input(spark, folder, "socios"))


def ownership_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's direct and indirect corporate owners, flagging circular ownership."""
    return partners.ownership_chains(read_input(spark, folder, "socios"))


def group_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments and states, and sum share capital, per business group."""
    sites_df = marts.establishments(
        read_input(spark, folder, "estabelecimentos"), "cnpj_ordem"
    )
    companies_df = marts.companies(read_input(spark, folder, "empresas"))
    return partners.group_footprint(
        business_groups(spark, folder), sites_df, companies_df
    )


def successor_companies(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Find the next company opened by the partners of each closed company."""
    socios = read_input(spark, folder, "socios")
    cutoff = resolve_as_of_date(spark, folder, as_of)
    return partners.successor_companies(establishments(spark, folder), socios, cutoff)
