"""The eleven published aggregates, computed from the typed marts.

Null is a valid grouping value throughout, and duplicate rows are counted. The registry is a
snapshot that holds only the current status, so "survival" means being active in this release.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    upper,
    when,
)

from firmscope import codes
from firmscope.frames import (
    asc_nulls_last_order,
    broadcast_if_small,
    ranking_order,
    top_k_per_group,
)
from firmscope.functions.dates import truncate_to_month, is_in_date_range, extract_year
from firmscope.functions.numbers import total
from firmscope.functions.text import email_domain, is_real_name
from firmscope.operators.code_lists import WEIGHT, join_weighted, with_sector
from firmscope.operators.marts import is_active, is_active_head_office, is_closed
from firmscope.operators.quantiles import exact_median
from firmscope.sources.scratch import materialized, workspace

# Inclusive start dates of the openings series and the flows (openings and closures) series.
OPENINGS_SINCE = date(1990, 1, 1)
FLOWS_SINCE = date(1996, 1, 1)

# Start dates on or before this date are placeholders, not real founding dates.
PLACEHOLDER_START = date(1800, 1, 1)

OLDEST_FIRST = ("data_inicio", "razao_social", "uf", "setor")


def opened_between(establishments: DataFrame, since: date, as_of: date) -> DataFrame:
    return establishments.filter(is_in_date_range(col("data_inicio"), since, as_of))


def _with_sector_and_month(
    establishments: DataFrame, activities: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Add the sector and the opening month `mes`, which is null outside the date range."""
    start_date = col("data_inicio")
    month = when(
        is_in_date_range(start_date, since, as_of), truncate_to_month(start_date)
    )
    return with_sector(establishments, activities).withColumn("mes", month)


def opening_counts(
    establishments: DataFrame,
    activities: DataFrame,
    as_of: date,
    since: date = OPENINGS_SINCE,
) -> DataFrame:
    """Pre-aggregate counts so `openings_of`, `stock_of` and `cohorts_of` can share one scan."""
    return (
        _with_sector_and_month(establishments, activities, since, as_of)
        .groupBy("mes", "uf", "setor", "situacao")
        .agg(F.sum(WEIGHT).alias(WEIGHT))
    )


def openings_of(counts: DataFrame) -> DataFrame:
    opened = counts.filter(isnotnull("mes"))
    return opened.groupBy("mes", "uf", "setor").agg(F.sum(WEIGHT).alias("aberturas"))


def stock_of(counts: DataFrame) -> DataFrame:
    return counts.groupBy("uf", "setor", "situacao").agg(
        F.sum(WEIGHT).alias("estabelecimentos")
    )


def cohorts_of(counts: DataFrame) -> DataFrame:
    return (
        counts.filter(isnotnull("mes"))
        .groupBy(extract_year(col("mes")).alias("ano_abertura"), "uf", "setor")
        .agg(F.sum(WEIGHT).alias("abertas"), total(WEIGHT, is_active()).alias("ativas"))
    )


def monthly_openings(
    establishments: DataFrame,
    activities: DataFrame,
    as_of: date,
    since: date = OPENINGS_SINCE,
) -> DataFrame:
    """Count establishments opened per month, state and sector, regardless of current status."""
    opened = opened_between(establishments, since, as_of)
    return openings_of(_with_sector_and_month(opened, activities, since, as_of))


def status_counts(establishments: DataFrame, activities: DataFrame) -> DataFrame:
    """Count establishments per state, sector and status."""
    return stock_of(with_sector(establishments, activities))


def active_counts(establishments: DataFrame) -> DataFrame:
    """Count active establishments by activity, by municipality and by start date in one pass.

    `active_by_activity`, `active_by_municipality` and `oldest_active` accept the result to avoid a
    rescan. Their joins and filters drop rows from the other grouping sets, where their key is null.
    """
    grouping_sets = [
        ["uf", "cnae"],
        ["uf", "municipio_codigo"],
        ["eh_matriz", "data_inicio"],
    ]
    return (
        establishments.filter(is_active())
        .groupingSets(
            grouping_sets, "uf", "cnae", "municipio_codigo", "eh_matriz", "data_inicio"
        )
        .agg(count("*").alias(WEIGHT))
        .withColumn("situacao", lit(codes.ACTIVE))
    )


def active_by_activity(establishments: DataFrame, activities: DataFrame) -> DataFrame:
    """Count active establishments per state, sector and activity name, dropping unknown codes."""
    return (
        join_weighted(establishments.filter(is_active()), activities, "cnae", "inner")
        .groupBy("uf", "setor", "cnae_descricao")
        .agg(F.sum(WEIGHT).alias("ativos"))
    )


def flow_events(
    establishments: DataFrame,
    activities: DataFrame,
    as_of: date,
    since: date = FLOWS_SINCE,
) -> DataFrame:
    """Emit one row per opening or closure in one pass, with its weight in `aberturas` or `baixas`.

    Closures use the date the status was registered, so bulk administrative closures show as spikes.
    """
    event_dates = array("data_inicio", when(is_closed(), col("data_situacao")))
    is_opening = col("lado") == 0
    return (
        with_sector(establishments, activities)
        .select("uf", "setor", WEIGHT, posexplode(event_dates).alias("lado", "dia"))
        .filter(is_in_date_range(col("dia"), since, as_of))
        .select(
            truncate_to_month(col("dia")).alias("mes"),
            "uf",
            "setor",
            when(is_opening, col(WEIGHT)).otherwise(0).alias("aberturas"),
            when(is_opening, 0).otherwise(col(WEIGHT)).alias("baixas"),
        )
    )


def monthly_flows(
    establishments: DataFrame,
    activities: DataFrame,
    as_of: date,
    since: date = FLOWS_SINCE,
) -> DataFrame:
    """Count openings and closures per month, state and sector.

    Null states or sectors cannot be assumed to match, so those groups report their openings and
    closures in separate rows.
    """
    null_split_key = when(isnull("uf") | isnull("setor"), col("aberturas") > 0)
    return (
        flow_events(establishments, activities, as_of, since)
        .groupBy("mes", "uf", "setor", null_split_key.alias("lado"))
        .agg(F.sum("aberturas").alias("aberturas"), F.sum("baixas").alias("baixas"))
        .drop("lado")
    )


def cohort_survival(
    establishments: DataFrame,
    activities: DataFrame,
    as_of: date,
    since: date = OPENINGS_SINCE,
) -> DataFrame:
    """Count opened and still-active establishments per opening year, state and sector."""
    opened = opened_between(establishments, since, as_of)
    return cohorts_of(_with_sector_and_month(opened, activities, since, as_of))


def active_by_municipality(
    establishments: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count active establishments per municipality name and state, dropping unknown codes."""
    active = establishments.filter(is_active())
    return (
        join_weighted(active, municipalities, "municipio_codigo", "inner")
        .groupBy("municipio_nome", "uf")
        .agg(F.sum(WEIGHT).alias("ativos"))
    )


def fact_summary(
    establishments: DataFrame, activities: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count by opening year, state, municipality, sector and status, with no date filter."""
    with_year = establishments.withColumn(
        "ano_abertura", extract_year(col("data_inicio"))
    )
    return summarize_counts(with_sector(with_year, activities), municipalities)


def local_counts(
    establishments: DataFrame,
    activities: DataFrame,
    as_of: date,
    since: date = OPENINGS_SINCE,
) -> DataFrame:
    """Pre-aggregate the summary counts by municipality code, retaining unknown municipalities.

    `summarize_counts` and `stock_of` roll up the result without a rescan. `na_serie` flags openings
    covered by the monthly series. `linhas` is the row count, not inflated by duplicate activities.
    """
    start = col("data_inicio")
    year = extract_year(start).alias("ano_abertura")
    in_series = is_in_date_range(start, since, as_of)
    return (
        with_sector(establishments, activities)
        .groupBy(
            year,
            in_series.alias("na_serie"),
            "uf",
            "municipio_codigo",
            "setor",
            "situacao",
        )
        .agg(F.sum(WEIGHT).alias(WEIGHT), count("*").alias("linhas"))
    )


def summarize_counts(counts: DataFrame, municipalities: DataFrame) -> DataFrame:
    return (
        join_weighted(counts, municipalities, "municipio_codigo", "inner")
        .groupBy("ano_abertura", "uf", "municipio_nome", "setor", "situacao")
        .agg(F.sum(WEIGHT).alias("quantidade"))
    )


def filter_valid_trade_names(establishments: DataFrame) -> DataFrame:
    """Drop establishments with a masked or invalid trade name and uppercase the remaining names."""
    name = col("nome_fantasia")
    return establishments.filter(is_real_name(name)).withColumn(
        "nome_fantasia", upper(name)
    )


def trade_name_counts(establishments: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent trade names among active establishments."""
    return (
        filter_valid_trade_names(establishments.filter(is_active()))
        .groupBy("nome_fantasia")
        .agg(count("*").alias("ativos"))
        .orderBy(ranking_order("ativos", "nome_fantasia"))
        .limit(k)
    )


def email_domains(
    establishments: DataFrame, more_than: int = 1000, k: int = 25
) -> DataFrame:
    """Return the top `k` email domains of active establishments with a count above `more_than`."""
    return (
        establishments.filter(is_active() & col("email").contains("@"))
        .groupBy(email_domain(col("email")).alias("dominio"))
        .agg(count("*").alias("contas"))
        .filter(col("contas") > more_than)
        .orderBy(ranking_order("contas", "dominio"))
        .limit(k)
    )


def oldest_active(
    establishments: DataFrame,
    companies: DataFrame,
    activities: DataFrame,
    after: date = PLACEHOLDER_START,
    k: int = 20,
    earliest_days: int = 100,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the `k` oldest active head offices that match a company, with its legal name.

    The fast path uses only the first `earliest_days` distinct start dates. If they yield `k` rows,
    no later office can rank in the top `k`, and neither large table is shuffled. Otherwise, all
    head offices are joined. Both paths cap each company at its first `k` establishments and `k`
    names to bound the fan-out from duplicate join keys.
    Pass the output of `active_counts` as `counts` to find the start dates without a rescan.
    """
    join_keys = ["cnpj_basico"]
    names = companies.select(*join_keys, "razao_social")
    is_candidate = is_active_head_office() & (col("data_inicio") > after)
    head_offices = establishments.filter(is_candidate).select(
        *join_keys, "data_inicio", "uf", "cnae"
    )
    date_source = head_offices if counts is None else counts.filter(is_candidate)
    dates = (
        date_source.select("data_inicio")
        .distinct()
        .orderBy("data_inicio")
        .limit(earliest_days)
    )
    cutoff_date = dates.agg(F.max("data_inicio")).first()[0]
    with workspace(head_offices.sparkSession, "oldest") as scratch:
        oldest, row_count = scratch.counted(
            head_offices.filter(col("data_inicio") <= cutoff_date)
        )
        oldest_keys = broadcast_if_small(oldest.select(join_keys), row_count)
        oldest_names, row_count = scratch.counted(
            names.join(oldest_keys, join_keys, "left_semi")
        )
        if row_count >= k:
            return materialized(
                _top_k_head_office_pairs(oldest, oldest_names, activities, k)
            )
    return _top_k_head_office_pairs(head_offices, names, activities, k)


def _top_k_head_office_pairs(
    head_offices: DataFrame, names: DataFrame, activities: DataFrame, k: int
) -> DataFrame:
    join_keys = ["cnpj_basico"]
    offices = with_sector(head_offices, activities)
    top_offices = top_k_per_group(
        offices, join_keys, asc_nulls_last_order("data_inicio", "uf", "setor"), k
    )
    top_names = top_k_per_group(
        names, join_keys, asc_nulls_last_order("razao_social"), k
    )
    copy_indices = sequence(lit(1), least(WEIGHT, lit(k)))
    return (
        top_offices.drop("posicao")
        .join(top_names.drop("posicao"), join_keys)
        .withColumn("copy", explode(copy_indices))
        .select("razao_social", "data_inicio", "uf", "setor")
        .orderBy(asc_nulls_last_order(*OLDEST_FIRST))
        .limit(k)
    )


def head_office_capital(
    establishments: DataFrame,
    companies: DataFrame,
    activities: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Return the positive `capital_social` of active head offices by `group_keys`, with weights.

    Both sides are aggregated before the join, so a company duplicated a million times on each side
    yields a large weight instead of a trillion rows.
    """
    companies_with_capital = companies.filter(col("capital_social") > 0)
    return (
        with_sector(establishments.filter(is_active_head_office()), activities)
        .groupBy("cnpj_basico", *group_keys)
        .agg(F.sum(WEIGHT).alias("sites"))
        .join(
            companies_with_capital.groupBy("cnpj_basico", "capital_social").count(),
            "cnpj_basico",
        )
        .withColumn(WEIGHT, col("sites") * col("count"))
    )


def median_capital(
    establishments: DataFrame, companies: DataFrame, activities: DataFrame
) -> DataFrame:
    """Return the count and rounded exact median of active head offices' positive capital by sector."""
    weighted_capital = head_office_capital(
        establishments, companies, activities, ["setor"]
    )
    return exact_median(weighted_capital, "setor", "capital_social", WEIGHT).select(
        "setor",
        col("total").alias("empresas"),
        F.round("median").alias("capital_mediano"),
    )
