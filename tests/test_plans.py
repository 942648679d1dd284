"""Test the physical plan properties that the queries rely on to scale."""

import re
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from firmscope.operators.aggregates import active_by_activity
from firmscope.operators.changes import pending_changes
from firmscope.operators.marts import is_active
from firmscope.plans import build
from firmscope.plans.refresh import refresh_deliveries
from firmscope.queries import (
    aggregates,
    analyses,
    estimates,
    ingest,
    marts,
    quality,
    reports,
)
from firmscope.queries.publishing import build_temp_warehouse
from firmscope.session import changed_settings
from firmscope.sources.exports import read_manifest
from firmscope.sources.inputs import read_input
from tests.support import assert_same_rows, write_tables


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@contextmanager
def stored_steps():
    """Capture DataFrames written to Parquet in the block, as the final plan omits their lineage."""
    steps = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args):
        steps.append(writer._df)
        original_write(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield steps


def operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def parse_scanned_columns(plan_text: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan_text)
    ]


def count_scanned_rows(df) -> list[int]:
    """Execute the plan and return the number of rows read by each scan."""
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    ]


def count_shuffled_rows(df) -> int:
    """Execute the plan and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "query",
    [
        aggregates.fact_summary,
        aggregates.median_capital,
        aggregates.oldest_active,
        reports.status_grid,
        reports.labelled_activities,
        quality.orphan_links,
        quality.repeated_keys,
        analyses.activity_pairs,
        analyses.company_profile,
        analyses.local_specialties,
        analyses.partner_name_matches,
        analyses.successor_companies,
        analyses.tax_regime_stock,
        estimates.approx_capital_quantiles,
    ],
    ids=lambda query: query.__name__,
)
def test_no_python_udfs_or_cross_joins(spark, sample, plan, query):
    with stored_steps() as steps:
        steps.append(query(spark, sample))
    operator_names = " ".join(name for step in steps for name in operators(plan(step)))
    assert "Scan" in operator_names
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", operator_names)


def test_monthly_flows_scan_five_columns_once_and_broadcast_lookup(spark, sample, plan):
    plan_text = plan(aggregates.monthly_flows(spark, sample))
    date_columns = {"data_situacao_cadastral", "data_inicio_atividade"}
    assert parse_scanned_columns(plan_text) == [
        {*date_columns, "situacao_cadastral", "cnae_fiscal_principal", "uf"},
        {"codigo"},
    ]
    assert [name for name in operators(plan_text) if "Join" in name] == [
        "BroadcastHashJoin"
    ]


def test_filtered_start_date_is_parsed_once(spark, sample, plan):
    assert plan(reports.kpi_year_openings(spark, sample)).count("try_cast") == 1


def test_filters_are_pushed_down_to_mart_scan(spark, sample, warehouse, plan):
    mart = warehouse.mart("estabelecimentos")
    mart.replace(marts.establishments(spark, sample))
    plan_text = plan(active_by_activity(mart.read(), marts.dim_activity(spark, sample)))
    assert "EqualTo(situacao,Ativa)" in plan_text
    assert parse_scanned_columns(plan_text)[0] == {"situacao", "cnae", "uf"}


def test_active_filter_scans_only_active_establishments(spark, sample, warehouse):
    mart = warehouse.mart("estabelecimentos")
    mart.replace(marts.establishments(spark, sample))
    initial_active_df = mart.read().where(is_active())
    mart.append(pending_changes(read_input(spark, sample, "atualizacoes"), mart.read()))
    mart.compact()
    for active_df in (initial_active_df, mart.read().where(is_active())):
        assert count_scanned_rows(active_df) == [active_df.count()]


def test_first_merge_scans_no_existing_establishments(spark, sample, warehouse):
    mart = warehouse.mart("estabelecimentos")
    deliveries = read_input(spark, sample, "atualizacoes")
    mart.replace(marts.establishments(spark, sample))
    assert count_scanned_rows(pending_changes(deliveries, mart.read())) == [
        deliveries.count(),
        0,
    ]


@pytest.mark.parametrize(
    "query", [aggregates.trade_name_counts, aggregates.email_domains]
)
def test_top_n_queries_avoid_global_sort(spark, sample, plan, query):
    operator_names = operators(plan(query(spark, sample)))
    assert "TakeOrderedAndProject" in operator_names and "Sort" not in operator_names


def test_file_routing_does_not_read_file_content(spark, sample, plan):
    assert parse_scanned_columns(plan(ingest.route_files(spark, sample))) == [
        {"caminho"}
    ]


def test_archive_records_are_parsed_once_and_never_shuffled(spark, sample, plan):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan_text = plan(ingest.zipped_establishments(spark, sample))
    assert "Exchange" not in operators(plan_text)
    assert plan_text.count("from_csv") == 1


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (aggregates.trade_name_counts, "In(situacao_cadastral, [02,Ativa])"),
        (
            reports.kpi_year_openings,
            "GreaterThanOrEqual(data_inicio_atividade,20250101)",
        ),
        (
            reports.kpi_cohort_survival,
            "GreaterThanOrEqual(data_inicio_atividade,20160101)",
        ),
    ],
)
def test_status_and_date_filters_are_pushed_down_to_staging(
    spark, sample, plan, query, pushed
):
    assert pushed in plan(query(spark, sample))


def test_quality_checks_scan_establishments_once(spark, sample, plan):
    assert (
        plan(quality.quality_checks(spark, sample)).count("estabelecimentos.parquet")
        == 1
    )


def test_reconciliation_scans_five_staged_columns_once(spark, sample, plan):
    with stored_steps() as steps:
        steps.append(quality.fact_reconciliation(spark, sample))
    plan_text = "".join(map(plan, steps))
    assert plan_text.count("estabelecimentos.parquet") == 1
    assert parse_scanned_columns(plan_text)[0] == {
        "situacao_cadastral",
        "data_inicio_atividade",
        "cnae_fiscal_principal",
        "uf",
        "municipio",
    }


def test_warehouse_reconciliation_reads_only_aggregates(spark, messy):
    result_df = quality.fact_reconciliation(
        spark, build_temp_warehouse(spark, messy).root
    )
    assert all("/marts/agg_" in path for path in result_df.inputFiles())
    assert_same_rows(result_df, quality.fact_reconciliation(spark, messy))


def test_stock_openings_and_cohorts_share_one_scan(spark, nine_sites):
    warehouse = build_temp_warehouse(spark, nine_sites)
    with stored_steps() as steps:
        build.build_aggregates(warehouse)
    aggregate_steps = [
        step
        for step in steps
        if step.columns[-1] in ("estabelecimentos", "aberturas", "ativas")
    ]
    (input_files,) = {tuple(step.inputFiles()) for step in aggregate_steps}
    assert len(aggregate_steps) == 3 and not any(
        "/marts/" in path for path in input_files
    )


def test_incremental_refresh_shares_establishment_scans(spark, nine_sites):
    def get_mart_query_columns(dfs) -> list[list[str]]:
        return [
            df.columns
            for df in dfs
            if "/marts/estabelecimentos/" in "".join(df.inputFiles())
        ]

    def spy_on(action: str):
        df_class = type(deliveries)
        return mock.patch.object(
            df_class, action, autospec=True, side_effect=getattr(df_class, action)
        )

    warehouse = build_temp_warehouse(spark, nine_sites)
    deliveries = read_input(spark, nine_sites, "atualizacoes")
    with stored_steps() as steps, spy_on("first") as first_spy, spy_on(
        "count"
    ) as count_spy:
        export_path = refresh_deliveries(warehouse, deliveries)

    written_columns = get_mart_query_columns(steps)
    assert ["uf", "setor", "cnae_descricao", "ativos"] not in written_columns
    assert ["municipio_nome", "uf", "ativos"] not in written_columns
    assert (
        len(
            get_mart_query_columns(
                call.args[0] for call in first_spy.mock_calls + count_spy.mock_calls
            )
        )
        == 1
    )
    assert read_manifest(spark, export_path).first().estabelecimentos_carregados == 9


def test_company_profile_deduplicates_sites_and_filters_regimes_before_shuffle(
    spark, tmp_path
):
    keys = [{"cnpj_basico": f"{number:08d}"} for number in [*range(50), *[7] * 200]]
    tables = {
        "empresas": keys[:1],
        "estabelecimentos": [key | {"cnpj_ordem": "0001", "uf": "SP"} for key in keys],
        "simples": [key | {"opcao_simples": "N", "opcao_mei": "N"} for key in keys],
    }
    assert (
        count_shuffled_rows(
            analyses.company_profile(spark, write_tables(tmp_path, tables))
        )
        == 1 + 50
    )
