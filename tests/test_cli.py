"""End-to-end tests that run the CLI commands in typical workflow order."""

import pyarrow.parquet as pq
import pytest

from firmscope import cli
from firmscope.queries import reports
from tests.landed import NEW
from tests.made_up import SAMPLE_REGISTRY
from tests.support import build_zip_archive, arrow_table, write_landing_files

AS_OF = ["--as-of", "2026-08-06"]


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a command runner that checks the exit status and returns stdout without spaces."""
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run_command(*arguments, status=0) -> str:
        assert cli.main([str(argument) for argument in arguments]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def landing(tmp_path):
    files = {
        f"{NEW}/{name.title()}.zip": build_zip_archive(name, rows)
        for name, rows in SAMPLE_REGISTRY.items()
    }
    return write_landing_files(tmp_path / "landing", files)


def test_pipeline_commands_end_to_end(run, landing, warehouse, tmp_path):
    root = warehouse.root
    assert f"|{NEW}|4|" in run("releases", landing)
    assert "|ok|4|" in run("extract", landing, tmp_path / "csv")
    run("declare", root)
    assert "|Estabelecimentos|estabelecimentos|ok|9|" in run("load", landing, root)
    assert "|formato,data_inicio,situacao,cnae|1|" in run("validate", root, *AS_OF)
    run("rebuild", root, *AS_OF)
    assert "|pct_nulas|NULL|11.11|" in run("check", root)

    closure = SAMPLE_REGISTRY["estabelecimentos"][0] | {"situacao_cadastral": "08"}
    deliveries = arrow_table(
        "atualizacoes", [closure | {"remessa": "2026-08-16", "entrega_id": 1}]
    )
    pq.write_table(deliveries, tmp_path / "deliveries.parquet")
    assert "|Ativa|-1|" in run(
        "merge", tmp_path / "deliveries.parquet", root, "--compact"
    )
    assert "marts/estabelecimentos/000001-full" in run("superseded", root)

    run("rebuild", root, "--keep-marts", *AS_OF)
    run("export", root, "--release", NEW, *AS_OF)
    output = run(
        "dashboard", warehouse.export_folder, tmp_path / "reports", "--states", "SP"
    )
    assert "|ativos|NULL|2.0|" in output and "|sobrevivencia|NULL|33.3" in output
    assert "|mais_antiga|BETASA|1891.0|" in output


def test_reports_and_queries_reflect_merges_and_as_of_date(
    run, landing, warehouse, tmp_path
):
    root = warehouse.root
    run("extract", landing, tmp_path / "csv", "--release", NEW)
    assert "|Estabelecimentos|estabelecimentos|ok|9|" in run(
        "load", tmp_path / "csv", root, "--csv"
    )
    run("rebuild", root, *AS_OF)
    opening = {"cnpj_ordem": "0077", "data_inicio_atividade": "20270301", "uf": "AC"}
    delivery = (
        SAMPLE_REGISTRY["estabelecimentos"][0]
        | opening
        | {"remessa": "2027-03-14", "entrega_id": 1}
    )
    pq.write_table(
        arrow_table("atualizacoes", [delivery]), tmp_path / "deliveries.parquet"
    )
    run("merge", tmp_path / "deliveries.parquet", root, "--as-of", "2027-03-31")

    stock_df = reports.kpi_stock(warehouse.spark, root)
    assert stock_df.first()[:2] == (10, 6) and all(
        "agg_situacao" in path for path in stock_df.inputFiles()
    )
    assert "|2027-03-01|1|0|1|" in run("report", "net_balance", root, "--states", "AC")
    for as_of, expected_count in (("2027-02-28", 0), ("2027-03-01", 1)):
        run("query", "reports.net_balance", root, tmp_path / as_of, "--as-of", as_of)
        assert (
            str(pq.read_table(tmp_path / as_of)["mes"].to_pylist()).count("2027, 3, 1")
            == expected_count
        )

    run("update", tmp_path / "deliveries.parquet", root, "--as-of", "2027-03-31")
    assert "|AC|1|" in run("report", "fact_rollup", root)
    assert "|quarentena|1|" in run("deduplicate", root)
    assert "erro_ano_anterior" in run("learn", "forecast", root, root)
    run("follow", root)


def test_refresh_publishes_then_exits_nonzero_when_a_file_is_rejected(
    run, landing, warehouse, tmp_path
):
    write_landing_files(
        tmp_path / "landing", {f"{NEW}/Socios0.zip": b"made up: not a zip"}
    )
    assert "|linhas|estabelecimentos|9.0|" in run(
        "refresh", landing, warehouse.root, status=1
    )


def test_watch_loads_staging_tables_per_release(run, landing, warehouse, tmp_path):
    run("watch", landing, warehouse.root)
    run("query", "reports.kpi_stock", warehouse.release(NEW).root, tmp_path / "stock")
    assert pq.read_table(tmp_path / "stock").drop("pct").to_pylist() == [
        {"total": 9, "ativos": 5}
    ]


@pytest.mark.parametrize(
    "arguments",
    [["load", "a", "b", "--file", "Outros0"], ["query", "reports.unknown", "a", "b"]],
)
def test_unknown_names_are_usage_errors(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_missing_input_fails_with_a_message(run, warehouse, caplog):
    run("check", warehouse.root, status=1)
    assert "no table has been stored" in caplog.text
