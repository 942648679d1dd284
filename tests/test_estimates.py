"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit, rand, when

from firmscope.operators import estimates as operators
from firmscope.queries import aggregates_sql, estimates, marts, marts_sql
from tests.support import collect_rows, run_duckdb_query, write_tables

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["larger", "crowded", "messy", "empty"], indirect=True
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a skewed synthetic registry with thousands of capital values for one company."""
    rng = random.Random(2)
    companies = ["hot"] * 5003 + [str(number) for number in range(4000)]
    head_office = {"identificador_matriz": "1", "situacao_cadastral": "02"}
    tables = {
        "empresas": [
            {
                "cnpj_basico": key,
                "capital_social": f"{rng.lognormvariate(len(key), 2):.2f}",
            }
            for key in companies
        ],
        "estabelecimentos": [
            {**head_office, "cnpj_basico": key, "uf": rng.choice(["SP", "RJ", None])}
            for key in companies[4996:]
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@parametrize_datasets
def test_quantile_rank_error_is_within_one_percent(spark, folder):
    capital_sql = f"""
    SELECT uf, setor, list(capital_social) FROM ({aggregates_sql.ACTIVE_HEAD_OFFICES})
    WHERE capital_social > 0 GROUP BY uf, setor
    """
    values_by_group = {
        (uf, setor): np.array(values)
        for uf, setor, values in collect_rows(run_duckdb_query(folder, capital_sql))
    }
    actual = estimates.approx_capital_quantiles(spark, folder).collect()

    assert Counter((row.uf, row.setor) for row in actual) == Counter(
        values_by_group.keys()
    )
    for row in actual:
        values = values_by_group[row.uf, row.setor]
        assert row.empresas == len(values)
        assert row.p25 <= row.p50 <= row.p75 <= row.p90
        for name, probability in operators.CAPITAL_QUANTILES.items():
            assert row[name] in values
            assert np.mean(values < row[name]) <= probability + 0.01
            assert np.mean(values <= row[name]) >= probability - 0.01


@parametrize_datasets
def test_distinct_company_counts_are_within_five_percent(spark, folder):
    establishment_counts = Counter()
    companies = defaultdict(set)
    active_sql = f"""
    SELECT uf, setor, cnpj_basico FROM ({marts_sql.ESTABLISHMENTS_WITH_SECTOR}) WHERE situacao = 'Ativa'
    """
    for uf, setor, company in collect_rows(run_duckdb_query(folder, active_sql)):
        group_keys = [("uf_setor", uf, setor), ("uf", uf, None), ("setor", None, setor)]
        for group in [*group_keys, ("total", None, None)]:
            establishment_counts[group] += 1
            companies[group].add(company)
    actual = estimates.approx_distinct_companies(spark, folder).collect()

    assert len(actual) == len(establishment_counts)
    for row in actual:
        exact_count = len(companies[row[:3]])
        assert row.estabelecimentos == establishment_counts[row[:3]]
        assert abs(row.empresas - exact_count) <= max(2, 0.05 * exact_count)


def assert_frequent_names(actual: list, exact_counts: Counter) -> None:
    totals = Counter()
    for (uf, _), count in exact_counts.items():
        totals[uf] += count
    reported = {(row.uf, row.nome_fantasia) for row in actual}
    assert len(reported) == len(actual)
    assert reported >= {
        key for key, count in exact_counts.items() if count >= 0.002 * totals[key[0]]
    }
    for row in actual:
        exact_count = exact_counts[row.uf, row.nome_fantasia]
        assert row.total == totals[row.uf]
        assert exact_count >= 0.001 * row.total
        assert abs(row.ativos - exact_count) <= 0.001 * row.total


@parametrize_datasets
def test_frequent_name_count_error_is_within_a_thousandth_of_state_total(spark, folder):
    names_sql = f"FROM ({aggregates_sql.ACTIVE_TRADE_NAMES}) WHERE uf IS NOT NULL"
    actual = estimates.approx_common_trade_names(spark, folder).collect()
    assert_frequent_names(
        actual, Counter(collect_rows(run_duckdb_query(folder, names_sql)))
    )


def test_sketch_error_bounds_hold_when_capacity_is_exceeded(spark, nine_sites):
    row_id = col("id")
    name_id = when(row_id % 3 == 0, floor(F.pow(rand(1), 3) * 400)).otherwise(
        row_id + 400
    )
    establishments_df = (
        spark.range(0, 300_000, numPartitions=7)
        .select(
            format_string("LOJA %d", name_id).alias("nome_fantasia"),
            floor(row_id / 2).cast("string").alias("cnpj_basico"),
        )
        .withColumns({"situacao": lit("Ativa"), "uf": lit("SP"), "cnae": lit("")})
    )
    exact_counts = Counter(
        collect_rows(establishments_df.select("uf", "nome_fantasia").toArrow())
    )
    assert_frequent_names(
        operators.approx_common_trade_names(establishments_df).collect(), exact_counts
    )
    cube_df = operators.approx_distinct_companies(
        establishments_df, marts.dim_activity(spark, nine_sites)
    )
    assert [row.empresas for row in cube_df.collect()] == [
        pytest.approx(150_000, rel=0.05)
    ] * 4
