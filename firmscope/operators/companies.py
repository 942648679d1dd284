"""Company-level aggregates across sites, partners and tax regimes."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    floor,
    least,
    lit,
    lower,
    size,
)

from firmscope.operators import marts
from firmscope.operators.code_lists import with_description

# The registry numbers each company's sites starting here. Most companies have only this site.
_FIRST_SITE_NUMBER = "0001"


def company_profile(
    empresas: DataFrame,
    estabelecimentos: DataFrame,
    socios: DataFrame,
    simples: DataFrame,
    naturezas: DataFrame,
) -> DataFrame:
    """Build one lookup row per registered company from the staged tables, ignoring duplicates.

    Each table is first aggregated to one row per company. The four results are co-partitioned,
    so the joins need no extra shuffle and have no hot keys.
    """
    registration = (
        with_description(
            marts.companies(empresas), "natureza_juridica", naturezas, "natureza"
        )
        .groupBy("cnpj_basico")
        .agg(
            F.min("razao_social").alias("razao_social"),
            F.max("capital_social").alias("capital_social"),
            F.min("natureza").alias("natureza"),
        )
    )
    site_stats = _aggregate_site_stats(
        marts.establishments(estabelecimentos, "cnpj_ordem")
    )
    partner_counts = (
        socios.select("cnpj_basico", "nome_socio", "cnpj_cpf_socio")
        .distinct()
        .groupBy("cnpj_basico")
        .agg(count("*").alias("socios"))
    )
    in_simples = col("opcao_simples") == "S"
    in_mei = col("opcao_mei") == "S"
    tax_regimes = (
        simples.filter(in_simples | in_mei)
        .groupBy("cnpj_basico")
        .agg(bool_or(in_simples).alias("simples"), bool_or(in_mei).alias("mei"))
    )
    return (
        registration.join(site_stats, "cnpj_basico", "left")
        .join(partner_counts, "cnpj_basico", "left")
        .join(tax_regimes, "cnpj_basico", "left")
        .fillna(0, ["estabelecimentos", "ativos", "ufs", "socios"])
        .fillna(False, ["simples", "mei"])
    )


def _aggregate_site_stats(establishments: DataFrame) -> DataFrame:
    """Count distinct sites, active sites and states per company, and find its earliest start date.

    The first site needs only an existence check, so its rows go directly to the final aggregation.
    Only the other sites need an extra shuffle to deduplicate. Regardless of the number of sites,
    a company's aggregation buffer holds only counters and a set of `uf` values.
    """
    site_number = col("cnpj_ordem")
    is_active = col("active")
    sites = establishments.select(
        "cnpj_basico",
        "cnpj_ordem",
        "uf",
        marts.is_active().alias("active"),
        "data_inicio",
    )
    is_first = site_number.eqNullSafe(_FIRST_SITE_NUMBER)
    other_sites = _group_by_each_column(
        sites.filter(~is_first), "cnpj_basico", "cnpj_ordem", "uf"
    ).agg(bool_or(is_active).alias("active"), F.min("data_inicio").alias("data_inicio"))

    def count_distinct_sites(condition: Column) -> Column:
        first_site_count = least(count_if(is_first & condition), lit(1))
        return first_site_count + count_if(
            (site_number != _FIRST_SITE_NUMBER) & condition
        )

    return (
        sites.filter(is_first)
        .unionByName(other_sites)
        .groupBy("cnpj_basico")
        .agg(
            count_distinct_sites(lit(True)).alias("estabelecimentos"),
            count_distinct_sites(is_active).alias("ativos"),
            size(collect_set("uf")).cast("bigint").alias("ufs"),
            F.min("data_inicio").alias("data_inicio"),
        )
    )


def branch_reach(establishments: DataFrame) -> DataFrame:
    """Count active branches and their companies by head office state and branch state.

    Uses the alphabetically first state if a company has several head offices, or null if none.
    """
    head_office_states = (
        establishments.filter("eh_matriz")
        .groupBy("cnpj_basico")
        .agg(F.min("uf").alias("uf_matriz"))
    )
    return (
        establishments.filter(marts.is_active() & ~col("eh_matriz"))
        .groupBy("cnpj_basico", col("uf").alias("uf_filial"))
        .count()
        .join(head_office_states, "cnpj_basico", "left")
        .groupBy("uf_matriz", "uf_filial")
        .agg(F.sum("count").alias("filiais"), count("*").alias("empresas"))
    )


def shared_emails(establishments: DataFrame, min_companies: int = 2) -> DataFrame:
    """Find email addresses shared by active sites of several companies, such as an accountant's."""
    is_valid_email = col("email").rlike(r"\A[^@]++@[^@]++\z")
    sites = establishments.filter(marts.is_active() & is_valid_email)
    sites = sites.withColumn("email", lower("email"))
    return (
        _group_by_each_column(sites, "email", "cnpj_basico", "municipio_codigo")
        .count()
        .groupBy("email")
        .agg(
            count("cnpj_basico").alias("empresas"),
            # Each row was counted twice, once per grouping set (company and municipality).
            floor(F.sum("count") / 2).alias("estabelecimentos"),
            count("municipio_codigo").alias("municipios"),
        )
        .filter(col("empresas") >= min_companies)
    )


def _group_by_each_column(df: DataFrame, key: str, *columns: str) -> GroupedData:
    """Group by one `(key, column)` grouping set per column, leaving the other columns null.

    Counting a column's values per key afterwards gives its distinct count, and shuffles about half
    as many rows as several `count_distinct` calls would.
    """
    return df.groupingSets([[key, column] for column in columns], key, *columns)
