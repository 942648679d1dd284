"""Tests for report output and selection filters, using small hand-written aggregates."""

from dataclasses import replace
from datetime import date

import pytest

from firmscope import schemas
from firmscope.frames import create_literal_df
from firmscope.operators import reports
from firmscope.operators.selection import (
    NATIONWIDE,
    Selection,
    slice_cohorts,
    slice_dimensions,
)
from firmscope.plans.dashboard import HEADER, TABS, plan_dashboard
from tests.support import assert_same_rows, collect_rows

TRADE, BUILDING = "Comércio", "Construção"

ROWS = {
    "agg_abertura_mensal": [
        (date(2005, 12, 1), "SP", TRADE, 100),
        (date(2016, 1, 1), "SP", TRADE, 3),
        (date(2025, 3, 1), "PR", BUILDING, 504),
        (date(2026, 5, 1), None, None, 3),
    ],
    "agg_situacao": [
        ("SP", TRADE, "Ativa", 1),
        ("SP", TRADE, "Baixada", 15),
        ("PR", BUILDING, "Ativa", 3),
        ("PR", BUILDING, None, 1),
        ("RJ", None, "Inapta", 1),
        (None, TRADE, "Ativa", 4),
    ],
    "agg_atividades_ativas": [
        ("SP", TRADE, "Mercados", 1),
        ("PR", BUILDING, "Obras", 3),
    ],
    "agg_saldo_mensal": [
        (date(2016, 1, 1), "SP", TRADE, 3, 5),
        (date(2025, 3, 1), "PR", BUILDING, 4, 0),
    ],
    "agg_sobrevivencia": [
        (2016, "SP", TRADE, 3, 1),
        (2016, "PR", BUILDING, 1, 1),
        (2020, "SP", TRADE, 5, 1),
        (2026, "SP", TRADE, 2, 2),
    ],
    "agg_municipios": [("EMBU-GUAÇU", "SP", 1), ("CURITIBA", "PR", 3), (None, "SP", 9)],
    "agg_fato_empresas": [
        (2020, "PR", "CURITIBA", BUILDING, "Ativa", 2),
        (2020, "PR", "CURITIBA", None, "Ativa", 3),
        (2021, "SP", "SANTOS", BUILDING, "Baixada", 7),
    ],
    "agg_nomes_fantasia": [("PADARIA SOL", 2), ("AÇÃO", 2)],
    "agg_dominios_email": [("gmail.com", 1), ("x.example", 3)],
    "agg_mais_antigas": [("BETA SA", date(1891, 3, 1), "PR", BUILDING)],
    "agg_capital_setor": [(TRADE, 2, 1501.0), (BUILDING, 1, 9000.0), (None, 1, 9000.0)],
}

# The selection filters that apply to each dashboard table: (u) states, (s) sectors, (y) years.
FILTERS_BY_REPORT = {
    "filter_options": "",
    "kpi_stock": "us",
    "kpi_year_openings": "usy",
    "kpi_cohort_survival": "us",
    "openings_moving_avg": "usy",
    "net_balance": "usy",
    "sector_map": "us",
    "top_activities": "us",
    "top_capital_sectors": "s",
    "active_by_state": "s",
    "leading_state": "s",
    "top_municipalities": "u",
    "status_grid": "us",
    "status_pivot": "us",
    "survival_curve": "usy",
    "half_survival_cohort": "usy",
    "top_trade_names": "",
    "oldest_companies": "",
    "domain_share": "",
}
SELECTIONS = {
    "u": Selection(states=["SP"]),
    "s": Selection(sectors=[TRADE]),
    "y": Selection(first_year=2018, last_year=2024),
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: create_literal_df(spark, ROWS[name], ddl)
        for name, ddl in schemas.AGGREGATES.items()
    }


def collect_report_rows(tables, selection):
    report_dfs = plan_dashboard(tables, selection).tables
    return {name: set(collect_rows(df)) for name, df in report_dfs.items()}


@pytest.fixture(scope="module")
def nationwide(tables):
    return collect_report_rows(tables, NATIONWIDE)


@pytest.mark.parametrize("part", SELECTIONS)
def test_each_report_applies_only_its_own_filters(tables, nationwide, part):
    filtered = collect_report_rows(tables, SELECTIONS[part])
    changed = {name for name in nationwide if filtered[name] != nationwide[name]}
    assert changed == {
        name for name, filters in FILTERS_BY_REPORT.items() if part in filters
    }


def test_each_report_appears_once_in_dashboard_layout(tables):
    dashboard = plan_dashboard(tables)
    layout_reports = [*HEADER, *(name for tab in TABS for name in dashboard.tab(tab))]
    assert (
        sorted(layout_reports) == sorted(dashboard.tables) == sorted(FILTERS_BY_REPORT)
    )


def test_nationwide_metrics(nationwide):
    assert nationwide["kpi_stock"] == {(25, 8, 32.0)}
    assert nationwide["kpi_year_openings"] == {(504, 2.0)}
    assert nationwide["kpi_cohort_survival"] == {(50.0,)}
    assert nationwide["half_survival_cohort"] == {(2016,)}
    assert nationwide["leading_state"] == {("PR", 3, 75.0)}
    assert nationwide["domain_share"] == {(25.0,)}


def test_moving_average_uses_only_rows_in_year_range(nationwide):
    assert sorted(nationwide["openings_moving_avg"]) == [
        (date(2016, 1, 1), 3, 3.0),
        (date(2025, 3, 1), 504, 253.5),
        (date(2026, 5, 1), 3, 170.0),
    ]


def test_ties_are_broken_by_name_ascending_with_nulls_last(nationwide):
    assert [row[1] for row in sorted(nationwide["top_capital_sectors"])] == [
        BUILDING,
        None,
        TRADE,
    ]
    assert [row[3] for row in sorted(nationwide["top_trade_names"])] == [
        "Ação",
        "Padaria Sol",
    ]


def test_missing_status_cells_are_null_and_pivot_rounds_half_to_even(nationwide):
    assert nationwide["status_pivot"] == {
        ("SP", 6.2, 93.8, None),
        ("PR", 75.0, None, 25.0),
        ("RJ", None, None, 100.0),
    }
    assert nationwide["status_grid"] == {
        ("SP", "Ativa", 1, 1, 6.25),
        ("SP", "Baixada", 1, 15, 93.75),
        ("SP", "Outras", 1, None, None),
        ("PR", "Ativa", 2, 3, 75.0),
        ("PR", "Baixada", 2, None, None),
        ("PR", "Outras", 2, 1, 25.0),
    }


def test_selection_with_no_matches_returns_all_ten_headlines(tables):
    unmatched_selection = Selection(states=["XX"], sectors=["Nenhum"])
    metrics = ["total", "ativos", "sobrevivencia", "aberturas", "saldo"]
    assert_same_rows(
        plan_dashboard(tables, unmatched_selection).headlines(),
        [
            *((name, None, 0.0) for name in metrics),
            *(
                (name, None, None)
                for name in ["meia_vida", "uf_lider", "municipio_lider"]
            ),
            ("nome_lider", "Ação", 2.0),
            ("mais_antiga", "BETA SA", 1891.0),
        ],
    )


def test_state_and_sector_filters_can_be_disabled_independently(tables):
    selection = Selection(states=["SP", "RJ"], sectors=[TRADE, BUILDING])
    counts_df = tables["agg_situacao"]
    assert slice_dimensions(counts_df, selection).count() == 2
    assert slice_dimensions(counts_df, selection, by_sector=False).count() == 3
    assert slice_dimensions(counts_df, selection, by_state=False).count() == 5


def test_excludes_cohorts_after_last_full_year(tables):
    cohorts_df = tables["agg_sobrevivencia"]
    assert slice_cohorts(cohorts_df, NATIONWIDE).count() == 3
    assert (
        slice_cohorts(cohorts_df, replace(NATIONWIDE, last_full_year=2026)).count() == 4
    )


def test_fact_rollup_groups_and_filters_by_dimensions(tables):
    fact_df = tables["agg_fato_empresas"]
    assert_same_rows(reports.fact_rollup(fact_df, []), [(12,)])
    assert_same_rows(
        reports.fact_rollup(fact_df, ["setor"]), [(BUILDING, 9), (None, 3)]
    )
    assert_same_rows(reports.fact_rollup(fact_df, ["uf"], {"setor": None}), [("PR", 3)])
    assert_same_rows(
        reports.fact_rollup(fact_df, [], {"uf": ["SP", "RJ"], "ano_abertura": 2021}),
        [(7,)],
    )
    with pytest.raises(ValueError, match="cep"):
        reports.fact_rollup(fact_df, ["cep"])
