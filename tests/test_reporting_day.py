"""Test that queries use the warehouse's as-of date unless the caller overrides it."""

from datetime import date

import pytest

from firmscope.plans.build import build_marts
from firmscope.queries import analyses, models, quality
from firmscope.schemas import STAGING
from firmscope.sources.warehouse import Warehouse
from tests.made_up import SAMPLE_REGISTRY
from tests.support import assert_same_rows, create_input_df, collect_rows

EARLIER = date(2026, 8, 6)
COUNTED = date(2027, 3, 31)


@pytest.fixture(scope="module")
def current(spark, tmp_path_factory) -> str:
    """Build a warehouse in which a company opens, closes and gets a successor, all in 2027."""
    head_office = SAMPLE_REGISTRY["estabelecimentos"][0]
    closed_head_office = head_office | {
        "data_inicio_atividade": "20270105",
        "situacao_cadastral": "08",
        "data_situacao_cadastral": "20270201",
    }
    branches = [
        closed_head_office
        | {"cnpj_ordem": f"{branch_number:04d}", "identificador_matriz": "2"}
        for branch_number in range(2, 11)
    ]
    successor = head_office | {
        "cnpj_basico": "00000002",
        "data_inicio_atividade": "20270301",
    }
    # A fictitious person who is a partner in both companies.
    partner = {
        "identificador_socio": "2",
        "nome_socio": "ANA LIMA",
        "cnpj_cpf_socio": "***1**",
    }
    tables = SAMPLE_REGISTRY | {
        "estabelecimentos": [closed_head_office, *branches, successor],
        "socios": [partner | {"cnpj_basico": key} for key in ("00000001", "00000002")],
        "simples": [{"cnpj_basico": "00000002", "data_opcao_simples": "20270301"}],
    }
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("current")))
    for name in STAGING:
        warehouse.staging(name).replace(
            create_input_df(spark, name, tables.get(name, []))
        )
    build_marts(warehouse, COUNTED)
    return warehouse.root


@pytest.mark.parametrize(
    "query",
    [
        analyses.closure_sweeps,
        analyses.lifetime_survival,
        analyses.mei_openings,
        analyses.tax_regime_stock,
        analyses.successor_companies,
        quality.fact_reconciliation,
        quality.quarantined_establishments,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_default_to_warehouse_as_of_date(spark, current, query):
    default_rows = collect_rows(query(spark, current))
    assert_same_rows(query(spark, current, COUNTED), default_rows)
    assert set(default_rows) != set(collect_rows(query(spark, current, EARLIER)))


def test_model_training_defaults_to_warehouse_as_of_date(
    current, warehouse, monkeypatch
):
    def echo_as_of_date(spark, folder, as_of, store):
        return spark.sql("SELECT :day AS dia", {"day": as_of})

    monkeypatch.setitem(
        models.MODELS, "survival", (echo_as_of_date, lambda output: output)
    )
    assert (
        models.train_model("survival", current, warehouse).output.first().dia == COUNTED
    )
