"""Tests for aggregates and data quality metrics against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, format_string, lit

from firmscope.operators import aggregates
from firmscope.queries import aggregates as queries
from firmscope.queries import aggregates_sql, marts, quality
from tests.support import assert_matches_sql, assert_same_rows

TRADE = "Comércio"
BUILDING = "Construção"
UNCLASSIFIED = "Não classificado"
JAN_2016 = date(2016, 1, 1)
MAR_2020 = date(2020, 3, 1)
MAY_2025 = date(2025, 5, 1)

EXPECTED_COUNTS = {
    queries.monthly_openings: [
        (JAN_2016, "SP", TRADE, 3),
        (MAR_2020, "PR", BUILDING, 1),
        (MAR_2020, "PR", None, 1),
        (MAY_2025, "PR", BUILDING, 1),
    ],
    queries.status_counts: [
        ("SP", TRADE, "Ativa", 3),
        ("SP", TRADE, "Baixada", 1),
        ("SP", None, "99", 1),
        ("PR", BUILDING, "Ativa", 1),
        ("PR", BUILDING, "Inapta", 1),
        ("PR", None, "Baixada", 1),
        (None, UNCLASSIFIED, "Ativa", 1),
    ],
    queries.active_by_activity: [
        ("SP", TRADE, "Supermercados", 3),
        ("PR", BUILDING, "Edifícios", 1),
        (None, UNCLASSIFIED, "Lacuna", 1),
    ],
    queries.monthly_flows: [
        (JAN_2016, "SP", TRADE, 3, 0),
        (MAR_2020, "SP", TRADE, 0, 1),
        (MAR_2020, "PR", BUILDING, 1, 0),
        (MAR_2020, "PR", None, 1, 0),
        (MAR_2020, "PR", None, 0, 1),
        (MAY_2025, "PR", BUILDING, 1, 0),
    ],
    queries.cohort_survival: [
        (2016, "SP", TRADE, 3, 2),
        (2020, "PR", BUILDING, 1, 1),
        (2020, "PR", None, 1, 0),
        (2025, "PR", BUILDING, 1, 0),
    ],
    queries.active_by_municipality: [("SAO PAULO", "SP", 3), ("CURITIBA", "PR", 1)],
    queries.fact_summary: [
        (1891, "SP", "SAO PAULO", TRADE, "Ativa", 1),
        (2016, "SP", "SAO PAULO", TRADE, "Ativa", 2),
        (2016, "SP", "SAO PAULO", TRADE, "Baixada", 1),
        (2020, "PR", "CURITIBA", BUILDING, "Ativa", 1),
        (2020, "PR", "CURITIBA", None, "Baixada", 1),
        (2025, "PR", "CURITIBA", BUILDING, "Inapta", 1),
        (2027, "SP", "SAO PAULO", None, "99", 1),
    ],
    queries.trade_name_counts: [("PADARIA SOL", 2), ("AÇÃO", 1)],
    queries.email_domains: [],
    queries.oldest_active: [
        ("BETA SA", date(1891, 3, 1), "SP", TRADE),
        ("ALFA LTDA", date(2016, 1, 10), "SP", TRADE),
        ("GAMA ME", date(2020, 3, 1), "PR", BUILDING),
    ],
    queries.median_capital: [(TRADE, 2, 1501.0)],
    quality.row_counts: [
        ("empresas", 4),
        ("estabelecimentos", 9),
        ("dim_cnae", 3),
        ("dim_municipio", 2),
    ],
    quality.missing_start_share: [(11.11,)],
    quality.orphan_activities: [(1,)],
    quality.status_distribution: [
        ("Ativa", 5),
        ("Baixada", 2),
        ("Inapta", 1),
        ("99", 1),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_COUNTS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, nine_sites, query):
    assert_same_rows(query(spark, nine_sites), EXPECTED_COUNTS[query])


def test_email_domain_threshold_is_exclusive(spark, nine_sites):
    establishments_df = marts.establishments(spark, nine_sites)
    domain_counts = [("mail.example", 2), ("", 1), ("x.example", 1)]
    assert_same_rows(
        aggregates.email_domains(establishments_df, more_than=0), domain_counts
    )
    assert_same_rows(
        aggregates.email_domains(establishments_df, more_than=0, k=2), domain_counts[:2]
    )
    assert_same_rows(
        aggregates.email_domains(establishments_df, more_than=1), domain_counts[:1]
    )


@pytest.mark.parametrize("days", [0, 1, 25, 100_000])
@pytest.mark.parametrize("folder", ["sample", "messy"], indirect=True)
def test_date_prefilter_does_not_change_oldest_active(spark, folder, days):
    establishments_df = marts.establishments(spark, folder)
    companies_df = marts.companies(spark, folder)
    activities_df = marts.dim_activity(spark, folder)
    oldest_df = aggregates.oldest_active(
        establishments_df, companies_df, activities_df, earliest_days=days
    )
    assert_matches_sql(oldest_df, folder, aggregates_sql.OLDEST_ACTIVE)


@pytest.mark.parametrize("folder", ["sample", "messy", "empty"], indirect=True)
def test_results_from_preaggregated_active_counts_match_sql(spark, folder):
    tables = marts.all_marts(spark, folder)
    establishments_df = tables["estabelecimentos"]
    activities_df = tables["dim_cnae"]
    counts_df = aggregates.active_counts(establishments_df)

    by_activity_df = aggregates.active_by_activity(counts_df, activities_df)
    assert_matches_sql(by_activity_df, folder, aggregates_sql.ACTIVE_BY_ACTIVITY)
    by_municipality_df = aggregates.active_by_municipality(
        counts_df, tables["dim_municipio"]
    )
    assert_matches_sql(
        by_municipality_df, folder, aggregates_sql.ACTIVE_BY_MUNICIPALITY
    )
    oldest_df = aggregates.oldest_active(
        establishments_df, tables["empresas"], activities_df, counts=counts_df
    )
    assert_matches_sql(oldest_df, folder, aggregates_sql.OLDEST_ACTIVE)


def test_duplicate_keys_on_both_sides_avoid_join_explosion(spark, nine_sites):
    num_duplicates = 200_000
    duplicate_keys_df = spark.range(num_duplicates).withColumn(
        "cnpj_basico", lit("00000001")
    )
    establishment = {
        "eh_matriz": True,
        "situacao": "Ativa",
        "data_inicio": JAN_2016,
        "uf": "SP",
        "cnae": "4711302",
    }
    establishments_df = duplicate_keys_df.withColumns(
        {name: lit(value) for name, value in establishment.items()}
    )
    companies_df = duplicate_keys_df.withColumns(
        {"razao_social": format_string("%06d", "id"), "capital_social": col("id") + 1.0}
    )
    tables = establishments_df, companies_df, marts.dim_activity(spark, nine_sites)

    assert_same_rows(
        aggregates.median_capital(*tables), [(TRADE, num_duplicates**2, 100_001.0)]
    )
    assert_same_rows(
        aggregates.oldest_active(*tables), [("000000", JAN_2016, "SP", TRADE)] * 20
    )
