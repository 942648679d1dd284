"""Report tables and KPIs, each computed from one aggregate table and the user's filter selection.

Each docstring lists the selection filters that the report applies; the others are ignored.
Unpartitioned windows here process one row per month, state or activity, never per establishment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    format_string,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
    year,
)

from firmscope import codes
from firmscope.frames import asc_nulls_last_order, ranking_order, top_k
from firmscope.functions.dates import extract_year
from firmscope.functions.labels import (
    number_label,
    format_percent,
    shortened,
    title_case,
)
from firmscope.functions.numbers import percentage, total
from firmscope.operators.aggregates import OLDEST_FIRST
from firmscope.operators.marts import is_active
from firmscope.operators.selection import (
    NATIONWIDE,
    Selection,
    slice_cohorts,
    slice_dimensions,
    slice_months,
)

BUSINESS_DAYS = 252
OTHER_STATUSES = "Outras"
STATUS_BUCKETS = (codes.ACTIVE, codes.CLOSED, OTHER_STATUSES)
FACT_KEYS = ("ano_abertura", "uf", "municipio_nome", "setor", "situacao")


def _sum_by(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum `measures` by `keys`. Rows with a null key are dropped because they cannot be charted."""
    sums = (F.sum(measure).alias(measure) for measure in measures)
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*sums)


def _grand_total(measure: str) -> Column:
    return F.sum(measure).over(Window.partitionBy())


def filter_options(status_counts: DataFrame) -> DataFrame:
    """List the selectable states and sectors, numbered in lexicographic order per dimension."""
    position = row_number().over(Window.partitionBy("dimensao").orderBy("valor"))
    return (
        status_counts.unpivot([], ["uf", "setor"], "dimensao", "valor")
        .filter(col("valor") != "")
        .distinct()
        .withColumn("ordem", position.cast("bigint"))
    )


def kpi_stock(status_counts: DataFrame, selection: Selection = NATIONWIDE) -> DataFrame:
    """Return total and active establishments and the active share. Filters by state and sector."""
    return (
        slice_dimensions(status_counts, selection)
        .agg(
            total("estabelecimentos").alias("total"),
            total("estabelecimentos", is_active()).alias("ativos"),
        )
        .withColumn("pct", percentage(col("ativos"), col("total")))
    )


def kpi_year_openings(
    monthly_openings: DataFrame,
    selection: Selection = NATIONWIDE,
    business_days: int = BUSINESS_DAYS,
) -> DataFrame:
    """Return the last full year's openings, in total and per business day. Applies all filters."""
    return (
        slice_months(slice_dimensions(monthly_openings, selection), selection)
        .filter(year("mes") == selection.last_full_year)
        .agg(total("aberturas").alias("aberturas"))
        .withColumn("por_dia_util", col("aberturas") / business_days)
    )


def kpi_cohort_survival(
    cohort_survival: DataFrame, selection: Selection = NATIONWIDE, age: int = 10
) -> DataFrame:
    """Return the survival rate of the cohort aged `age` this year. Filters by state and sector."""
    return (
        slice_dimensions(cohort_survival, selection)
        .filter(col("ano_abertura") == selection.last_full_year + 1 - age)
        .agg(percentage(total("ativas"), total("abertas")).alias("pct"))
    )


def openings_moving_avg(
    monthly_openings: DataFrame, selection: Selection = NATIONWIDE, points: int = 12
) -> DataFrame:
    """Return monthly openings with a trailing moving average. Applies all filters.

    The window is row-based: months without openings are skipped rather than treated as 0.
    """
    filtered = slice_months(slice_dimensions(monthly_openings, selection), selection)
    trailing_window = Window.orderBy("mes").rowsBetween(1 - points, Window.currentRow)
    return _sum_by(filtered, ["mes"], "aberturas").withColumn(
        f"media{points}", avg("aberturas").over(trailing_window)
    )


def net_balance(
    monthly_flows: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return monthly openings, closures and net change. Applies all filters."""
    filtered = slice_months(slice_dimensions(monthly_flows, selection), selection)
    return (
        _sum_by(filtered, ["mes"], "aberturas", "baixas")
        .withColumn("saldo", col("aberturas") - col("baixas"))
        .orderBy("mes")
    )


def survival_curve(
    cohort_survival: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the percentage of each full-year cohort that is still active. Applies all filters."""
    cohorts = slice_cohorts(slice_dimensions(cohort_survival, selection), selection)
    return (
        _sum_by(cohorts, ["ano_abertura"], "abertas", "ativas")
        .filter(col("abertas") > 0)
        .withColumn("pct_ativas", percentage(col("ativas"), col("abertas")))
        .orderBy("ano_abertura")
    )


def half_survival_cohort(
    cohort_survival: DataFrame, selection: Selection = NATIONWIDE, threshold: float = 50
) -> DataFrame:
    """Return the earliest cohort year with at least `threshold` percent survival, or null if none.

    Later cohorts may fall below the threshold again. Applies all filters.
    """
    qualifying = survival_curve(cohort_survival, selection).filter(
        col("pct_ativas") >= threshold
    )
    return qualifying.agg(F.min("ano_abertura").alias("ano_abertura"))


def fact_rollup(
    fact_summary: DataFrame,
    by: Sequence[str],
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Filter the fact table and sum its counts, grouped by the keys in `by`.

    `where` maps any fact key to a value or a list of values; `None` matches null.
    """
    where = where or {}
    if unknown_keys := sorted({*by, *where} - {*FACT_KEYS}):
        raise ValueError(
            f"unknown keys {unknown_keys}; choose from {', '.join(FACT_KEYS)}"
        )
    for key, filter_value in where.items():
        values = (
            list(filter_value)
            if isinstance(filter_value, list | tuple | set)
            else [filter_value]
        )
        matches = col(key).isin([value for value in values if value is not None])
        fact_summary = fact_summary.filter(
            matches | isnull(key) if None in values else matches
        )
    return fact_summary.groupBy(*by).agg(total("quantidade").alias("quantidade"))


def sector_breakdown(
    active_by_activity: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Count active establishments per sector. Filters by state and sector."""
    return _sum_by(slice_dimensions(active_by_activity, selection), ["setor"], "ativos")


def activity_totals(
    active_by_activity: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Count active establishments per activity description. Filters by state and sector."""
    return _sum_by(
        slice_dimensions(active_by_activity, selection), ["cnae_descricao"], "ativos"
    )


def sector_drilldown(
    active_by_activity: DataFrame, selection: Selection, k: int = 30
) -> DataFrame:
    """Return the top `k` activities by active establishments. Filters by state and sector."""
    activities = activity_totals(active_by_activity, selection)
    return activities.orderBy(ranking_order("ativos", "cnae_descricao")).limit(k)


def sector_map(active_by_activity: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected sectors' top activities, or the sector breakdown if none are selected."""
    report_fn = sector_drilldown if selection.sectors else sector_breakdown
    return report_fn(active_by_activity, selection)


def top_activities(
    active_by_activity: DataFrame, selection: Selection = NATIONWIDE, k: int = 10
) -> DataFrame:
    """Return the top `k` activities with ranks and short labels. Filters by state and sector."""
    activities = activity_totals(active_by_activity, selection)
    ranked = top_k(activities, ranking_order("ativos", "cnae_descricao"), k)
    return ranked.withColumn("rotulo", shortened(col("cnae_descricao")))


def top_capital_sectors(
    median_capital: DataFrame, selection: Selection = NATIONWIDE, k: int = 10
) -> DataFrame:
    """Return the top `k` sectors by nationwide median share capital. Filters by sector."""
    sectors = slice_dimensions(median_capital, selection, by_state=False)
    return top_k(sectors, ranking_order("capital_mediano", "setor"), k)


def active_by_state(
    status_counts: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Count active establishments per state. Filters by sector only: the map shows every state."""
    active = slice_dimensions(status_counts, selection, by_state=False).filter(
        is_active()
    )
    return _sum_by(active, ["uf"], "estabelecimentos")


def leading_state(
    status_counts: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return the top state by active establishments and its overall share. Filters by sector."""
    share = percentage(col("estabelecimentos"), _grand_total("estabelecimentos"))
    return (
        active_by_state(status_counts, selection)
        .withColumn("pct", share)
        .orderBy(ranking_order("estabelecimentos", "uf"))
        .limit(1)
    )


def top_municipalities(
    active_by_municipality: DataFrame, selection: Selection = NATIONWIDE, k: int = 15
) -> DataFrame:
    """Return the top `k` municipalities by active establishments, with labels. Filters by state."""
    municipalities = slice_dimensions(
        active_by_municipality, selection, by_sector=False
    )
    known_municipalities = municipalities.dropna(subset=["municipio_nome", "uf"])
    label = format_string("%s (%s)", title_case(col("municipio_nome")), "uf")
    return top_k(
        known_municipalities, ranking_order("ativos", "municipio_nome", "uf"), k
    ).withColumn("rotulo", label)


def status_share(
    status_counts: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return each state's active, closed and other status shares. Filters by state and sector."""
    status = col("situacao")
    bucket = when(status.isin(codes.ACTIVE, codes.CLOSED), status).otherwise(
        OTHER_STATUSES
    )
    bucketed = slice_dimensions(status_counts, selection).withColumn("grupo", bucket)
    state_total = F.sum("estabelecimentos").over(Window.partitionBy("uf"))
    return _sum_by(bucketed, ["uf", "grupo"], "estabelecimentos").withColumn(
        "pct", percentage(col("estabelecimentos"), state_total)
    )


def _bucket_value(bucket: str, column: str) -> Column:
    return F.max(when(col("grupo") == bucket, col(column)))


def status_grid(
    status_counts: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Return all three status buckets for each state with active establishments.

    Missing cells are null. `ordem` ranks states by ascending active share. Filters by state and
    sector.
    """
    cells = [
        struct(
            lit(bucket).alias("grupo"),
            _bucket_value(bucket, "estabelecimentos").alias("estabelecimentos"),
            _bucket_value(bucket, "pct").alias("pct"),
        )
        for bucket in STATUS_BUCKETS
    ]
    position = row_number().over(Window.orderBy("pct_ativa", "uf")).cast("bigint")
    return (
        status_share(status_counts, selection)
        .groupBy("uf")
        .agg(
            _bucket_value(codes.ACTIVE, "pct").alias("pct_ativa"),
            array(*cells).alias("cells"),
        )
        .dropna(subset=["pct_ativa"])
        .withColumn("ordem", position)
        .select("uf", "ordem", inline("cells"))
        .select("uf", "grupo", "ordem", "estabelecimentos", "pct")
    )


def status_pivot(
    status_counts: DataFrame, selection: Selection = NATIONWIDE
) -> DataFrame:
    """Pivot status percentages per state, rounded to one decimal. Filters by state and sector."""
    columns = [
        bround(_bucket_value(bucket, "pct"), 1).alias(bucket.lower())
        for bucket in STATUS_BUCKETS
    ]
    return status_share(status_counts, selection).groupBy("uf").agg(*columns)


def top_trade_names(trade_name_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent trade names nationwide, with ranks and labels."""
    ranked = top_k(trade_name_counts, ranking_order("ativos", "nome_fantasia"), k)
    return ranked.withColumn("rotulo", title_case(col("nome_fantasia")))


def oldest_companies(oldest_active: DataFrame, k: int = 8) -> DataFrame:
    """Return the `k` oldest active companies nationwide, with rank and founding year."""
    return top_k(oldest_active, asc_nulls_last_order(*OLDEST_FIRST), k).select(
        "posicao",
        "razao_social",
        extract_year(col("data_inicio")).alias("fundacao"),
        "uf",
    )


def domain_share(email_domains: DataFrame, domain: str = "gmail.com") -> DataFrame:
    """Return the share of `domain` among the top email domains, not among all addresses."""
    domain_accounts = total("contas", col("dominio") == domain.lower())
    return email_domains.agg(percentage(domain_accounts, total("contas")).alias("pct"))


def with_labels(report: DataFrame, text_col: str, measure: str) -> DataFrame:
    """Add display labels for `text_col`, `measure`, its grand total and its share of the total."""
    grand_total = _grand_total(measure)
    return report.withColumns(
        {
            "rotulo": shortened(col(text_col)),
            "titulo": title_case(col(text_col)),
            f"{measure}_texto": number_label(col(measure)),
            "total_texto": number_label(grand_total),
            "pct_texto": format_percent(percentage(col(measure), grand_total)),
        }
    )
