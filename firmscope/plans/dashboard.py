"""Build the dashboard or a single report for a filter selection, using only the aggregates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, lit

from firmscope.frames import union_all
from firmscope.functions.numbers import total
from firmscope.operators import reports
from firmscope.operators.selection import NATIONWIDE, Selection, slice_dimensions
from firmscope.session import run_concurrently
from firmscope.sources.exports import read_export
from firmscope.sources.warehouse import Counted, Warehouse

# Report tables shown in the header and in each of the five tabs.
HEADER = ("filter_options", "kpi_stock", "kpi_year_openings", "kpi_cohort_survival")
TABS = {
    "panorama": ("openings_moving_avg", "net_balance"),
    "setores": ("sector_map", "top_activities", "top_capital_sectors"),
    "territorios": (
        "active_by_state",
        "leading_state",
        "top_municipalities",
        "status_grid",
        "status_pivot",
    ),
    "sobrevivencia": ("survival_curve", "half_survival_cohort"),
    "curiosidades": ("top_trade_names", "oldest_companies", "domain_share"),
}

# Source aggregate for each report.
SOURCES = {
    reports.filter_options: "agg_situacao",
    reports.kpi_stock: "agg_situacao",
    reports.kpi_year_openings: "agg_abertura_mensal",
    reports.kpi_cohort_survival: "agg_sobrevivencia",
    reports.openings_moving_avg: "agg_abertura_mensal",
    reports.net_balance: "agg_saldo_mensal",
    reports.sector_map: "agg_atividades_ativas",
    reports.top_activities: "agg_atividades_ativas",
    reports.top_capital_sectors: "agg_capital_setor",
    reports.active_by_state: "agg_situacao",
    reports.leading_state: "agg_situacao",
    reports.top_municipalities: "agg_municipios",
    reports.status_grid: "agg_situacao",
    reports.status_pivot: "agg_situacao",
    reports.survival_curve: "agg_sobrevivencia",
    reports.half_survival_cohort: "agg_sobrevivencia",
    reports.top_trade_names: "agg_nomes_fantasia",
    reports.oldest_companies: "agg_mais_antigas",
    reports.domain_share: "agg_dominios_email",
}
REPORTS = {report.__name__: report for report in SOURCES}
_UNFILTERED_REPORTS = ("filter_options", *TABS["curiosidades"])


@dataclass(frozen=True)
class Dashboard:
    """Dashboard report tables, keyed by name."""

    tables: dict[str, DataFrame]

    def tab(self, name: str) -> dict[str, DataFrame]:
        return {table: self.tables[table] for table in TABS[name]}

    def headlines(self) -> DataFrame:
        """Return the ten headline metrics. An empty ranking yields a null text and value."""
        tables = self.tables
        net_balance_df = tables["net_balance"].agg(total("saldo").alias("saldo"))
        return union_all(
            [
                _build_headline("total", tables["kpi_stock"], "total"),
                _build_headline("ativos", tables["kpi_stock"], "ativos"),
                _build_headline("sobrevivencia", tables["kpi_cohort_survival"], "pct"),
                _build_headline("aberturas", tables["kpi_year_openings"], "aberturas"),
                _build_headline("saldo", net_balance_df, "saldo"),
                _build_headline(
                    "meia_vida", tables["half_survival_cohort"], "ano_abertura"
                ),
                _build_headline(
                    "uf_lider", tables["leading_state"], "estabelecimentos", "uf"
                ),
                _build_headline(
                    "municipio_lider", tables["top_municipalities"], "ativos", "rotulo"
                ),
                _build_headline(
                    "nome_lider", tables["top_trade_names"], "ativos", "rotulo"
                ),
                _build_headline(
                    "mais_antiga",
                    tables["oldest_companies"],
                    "fundacao",
                    "razao_social",
                ),
            ]
        )


def _build_headline(
    name: str, report_df: DataFrame, value_col: str, text_col: str | None = None
) -> DataFrame:
    """Build exactly one metric row from a report with at most one row, or a ranking's top row."""
    if "posicao" in report_df.columns:
        report_df = report_df.filter(col("posicao") == 1)
    return report_df.agg(
        lit(name).alias("indicador"),
        (first(text_col) if text_col else lit(None)).cast("string").alias("texto"),
        first(value_col).cast("double").alias("valor"),
    )


def plan_dashboard(
    aggregates: Mapping[str, DataFrame], selection: Selection = NATIONWIDE
) -> Dashboard:
    """Build the dashboard as lazy DataFrames. Each report applies only the filters it supports."""
    source_dfs = {name: aggregates[SOURCES[report]] for name, report in REPORTS.items()}
    return Dashboard(
        {name: _build_report(name, df, selection) for name, df in source_dfs.items()}
    )


def _build_report(
    name: str, aggregate_df: DataFrame, selection: Selection
) -> DataFrame:
    report = REPORTS[name]
    return (
        report(aggregate_df)
        if name in _UNFILTERED_REPORTS
        else report(aggregate_df, selection)
    )


def build_report_from_warehouse(
    warehouse: Warehouse,
    name: str,
    as_of: date | None = None,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years: Sequence[int] | None = None,
    by: Sequence[str] = ("uf",),
) -> DataFrame:
    """Build one dashboard report, or `fact_rollup`, reading only its source aggregate.

    The default year range is derived from `as_of`, which defaults to the aggregate's as-of date.
    `fact_rollup` groups on the `by` columns and covers establishments opened within `years`, or in
    the as-of year if `years` is omitted.
    """
    if name not in (*REPORTS, "fact_rollup"):
        raise ValueError(
            f"unknown report {name!r}; choose fact_rollup or {', '.join(REPORTS)}"
        )
    table = warehouse.mart(
        SOURCES[REPORTS[name]] if name in REPORTS else "agg_fato_empresas"
    )
    as_of_date = as_of or Counted.of(table).as_of or date.today()
    selection = Selection.as_of(as_of_date, states, sectors, years)
    if name in REPORTS:
        return _build_report(name, table.read(), selection)
    openings_df = table.read().filter(
        col("ano_abertura").between(*(years or (as_of_date.year, as_of_date.year)))
    )
    return reports.fact_rollup(slice_dimensions(openings_df, selection), by)


def refresh_dashboard(
    export_folder: str, warehouse: Warehouse, selection: Selection = NATIONWIDE
) -> Dashboard:
    """Write every report as a result table in `warehouse` and return the stored dashboard."""
    report_dfs = plan_dashboard(
        read_export(warehouse.spark, export_folder).aggregates, selection
    ).tables
    write_tasks = [
        partial(warehouse.store_result, name, df) for name, df in report_dfs.items()
    ]
    return Dashboard(
        dict(zip(report_dfs, run_concurrently(warehouse.spark, write_tasks)))
    )
