"""Tests for analyses and quality checks on small synthetic inputs with hand-computed results."""

from datetime import date

import pytest

from firmscope.operators.marts import establishments
from firmscope.plans import updates
from firmscope.plans.deduplicate import deduplicate_establishments
from firmscope.queries import analyses, changes, marts, quality
from tests.support import assert_same_rows, create_input_df, write_tables

FARMING = "0111301"
TRADE = "4711301"
BUILDING = "4120400"
SCHOOL = "8511200"


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_establishment(
    company: str = "1", order: str | None = "0001", status: str = "02", **overrides
) -> dict:
    """Build a staging row. Order 0001 is the head office; overrides accept column aliases."""
    aliases = {
        "start": "data_inicio_atividade",
        "since": "data_situacao_cadastral",
        "main": "cnae_fiscal_principal",
        "others": "cnae_fiscal_secundaria",
        "reason": "motivo_situacao_cadastral",
        "email": "correio_eletronico",
    }
    key = {"cnpj_basico": company, "cnpj_ordem": order, "cnpj_dv": "00"}
    defaults = {
        "identificador_matriz": "1" if order == "0001" else "2",
        "situacao_cadastral": status,
    }
    return (
        key
        | defaults
        | {aliases.get(name, name): value for name, value in overrides.items()}
    )


def make_partner(company: str, name: str, **overrides) -> dict:
    identity = {
        "identificador_socio": "2",
        "nome_socio": name,
        "cnpj_cpf_socio": "***1**",
    }
    return {"cnpj_basico": company} | identity | overrides


def make_lookup_rows(*codes: str, label: str | None = None) -> list[dict]:
    return [{"codigo": code, "descricao": label} for code in codes]


def test_dim_activity_maps_every_division_to_its_sector(result):
    sectors = """01-03 Agropecuária; 05-09 Indústrias extrativas; 10-33 Indústria de transformação;
        35-35 Eletricidade e gás; 36-39 Água, esgoto e resíduos; 41-43 Construção; 45-47 Comércio;
        49-53 Transporte e correio; 55-56 Alojamento e alimentação; 58-63 Informação e comunicação;
        64-66 Atividades financeiras; 68-68 Atividades imobiliárias;
        69-75 Serviços profissionais e técnicos; 77-82 Serviços administrativos;
        84-84 Administração pública; 85-85 Educação; 86-88 Saúde e assistência social;
        90-93 Artes e recreação; 94-96 Outros serviços; 97-97 Serviços domésticos;
        99-99 Organismos internacionais"""
    expected = dict.fromkeys(range(100), "Não classificado")
    for entry in map(str.strip, sectors.split(";")):
        expected |= dict.fromkeys(range(int(entry[:2]), int(entry[3:5]) + 1), entry[6:])
    actual = result(
        marts.dim_activity, cnaes=make_lookup_rows(*(f"{n:02d}00000" for n in expected))
    )
    assert_same_rows(actual.selectExpr("int(divisao)", "setor"), expected.items())


def test_company_profile(result):
    actual = result(
        analyses.company_profile,
        empresas=[
            {"cnpj_basico": "1", "razao_social": "B", "capital_social": "9,50"},
            {"cnpj_basico": "1", "razao_social": " A ", "capital_social": "1.000,50"},
            {"cnpj_basico": "1", "natureza_juridica": "2062"},
            {"cnpj_basico": "2"},
        ],
        estabelecimentos=[
            *[make_establishment(uf="SP", start="20200101")] * 2,
            make_establishment(order="0002", status="08", uf="sp", start="19991231"),
            make_establishment(order=None, uf="", start="19000230"),
            make_establishment("3"),
        ],
        socios=[
            make_partner("1", "ANA"),
            make_partner("1", "ANA"),
            {"cnpj_basico": "1"},
        ],
        simples=[{"cnpj_basico": "1", "opcao_simples": "S", "opcao_mei": "s"}],
        naturezas=make_lookup_rows("2062", label="Ltda"),
    )
    assert_same_rows(
        actual,
        [
            ("1", "A", 9.5, "Ltda", 2, 1, 2, date(1999, 12, 31), 2, True, False),
            ("2", None, None, None, 0, 0, 0, None, 0, False, False),
        ],
    )


def test_company_profile_with_conflicting_duplicates_and_null_keys(result):
    actual = result(
        analyses.company_profile,
        empresas=[{"cnpj_basico": company} for company in ("1", "2", "3", "4", None)],
        estabelecimentos=[
            make_establishment(status="08", uf="SP"),
            make_establishment(uf="MG", start="20200101"),
            make_establishment(order="0002", status=None, uf="MG"),
            *[
                make_establishment("2", "", uf="BA"),
                make_establishment("2", "0002", "08", uf="BA"),
            ]
            * 2,
            make_establishment("2", "0002", uf="PR"),
            make_establishment("3", None, uf="RJ", start="20100101"),
            make_establishment("4", status=None),
            make_establishment(None, uf="SP"),
        ],
        simples=[
            {"cnpj_basico": "1", "opcao_mei": "S"},
            {"cnpj_basico": "2", "opcao_simples": "N", "opcao_mei": "N"},
            {"cnpj_basico": "2", "opcao_simples": "S"},
            {"cnpj_basico": "3"},
        ],
    )
    assert_same_rows(
        actual.drop("razao_social", "capital_social", "natureza", "socios"),
        [
            ("1", 2, 1, 2, date(2020, 1, 1), False, True),
            ("2", 2, 2, 2, None, True, False),
            ("3", 0, 0, 1, date(2010, 1, 1), False, False),
            ("4", 1, 0, 0, None, False, False),
            (None, 0, 0, 0, None, False, False),
        ],
    )


def test_branch_reach(result):
    rows = [
        make_establishment(uf="SP"),
        make_establishment(uf="MG", status="08"),
        make_establishment("2", uf="MG"),
        make_establishment("3", "0002", uf="BA"),
    ]
    rows += [
        make_establishment("1", "0002", uf="BA"),
        make_establishment("1", "0003", uf="BA"),
        make_establishment("2", "0002", uf="BA"),
    ]
    rows += [make_establishment("2", "0003", "08", uf="BA")]
    actual = result(analyses.branch_reach, estabelecimentos=rows)
    assert_same_rows(actual, [("MG", "BA", 3, 2), (None, "BA", 1, 1)])


def test_closure_sweeps_require_ten_closures_and_five_percent_of_annual_total(result):
    closures_by_day = {
        "20200301": 190,
        "20210101": 10,
        "20210301": 191,
        "20220101": 9,
        "20260807": 50,
    }
    rows = [
        make_establishment(status="08", since=day)
        for day, count in closures_by_day.items()
        for _ in range(count)
    ]
    rows += [
        make_establishment(status="08", since="20200101", reason=code)
        for code in ["71", "63"] * 5
    ]
    actual = result(
        analyses.closure_sweeps,
        estabelecimentos=rows,
        motivos=make_lookup_rows("63", label="X"),
    )
    assert_same_rows(
        actual,
        [
            (date(2020, 1, 1), 10, 5.0, "63", "X"),
            (date(2020, 3, 1), 190, 95.0, None, None),
            (date(2021, 3, 1), 191, 19100 / 201, None, None),
        ],
    )


def test_mei_openings_count_enrollments_through_end_of_opening_month(result):
    rows = [make_establishment(company, start="20090701") for company in "1234"]
    rows += [
        make_establishment("1", start="20090630"),
        make_establishment("1", "0002", start="20090701"),
    ]
    enrollments = [("1", "20090731"), ("1", "20090702"), ("2", "20090801"), ("3", "0")]
    simples = [
        {"cnpj_basico": company, "data_opcao_mei": day} for company, day in enrollments
    ]
    actual = result(analyses.mei_openings, estabelecimentos=rows, simples=simples)
    assert_same_rows(actual, [(date(2009, 7, 1), None, 4, 1, 25.0)])


def test_tax_regime_stock_includes_entry_date_and_excludes_exit_date(result):
    periods = [("1", "20200131", "20200331"), ("1", "20200201", "20200301")]
    periods += [("2", "20200229", "20200401"), ("3", "20200501", "20200101")]
    columns = ("cnpj_basico", "data_opcao_simples", "data_exclusao_simples")
    simples = [dict(zip(columns, period)) for period in periods]
    simples += [
        {
            "cnpj_basico": "4",
            "data_opcao_mei": "20260630",
            "data_exclusao_mei": "00000000",
        }
    ]
    actual = result(analyses.tax_regime_stock, simples=simples).collect()
    assert len(actual) == 458
    assert_same_rows(
        [row for row in actual if row.optantes],
        [
            *(
                ("Simples", date(2020, month, 1), n)
                for month, n in [(1, 1), (2, 2), (3, 1)]
            ),
            *(("MEI", date(2026, month, 1), 1) for month in (6, 7)),
        ],
    )


def test_partner_mix_filters_to_companies_with_an_active_head_office(result):
    actual = result(
        analyses.partner_mix,
        estabelecimentos=[
            make_establishment(),
            make_establishment(),
            make_establishment("2"),
            make_establishment("3", status="08"),
            make_establishment("3", "0002"),
        ],
        socios=[
            make_partner(company, "ANA", qualificacao_socio="49") for company in "1123"
        ]
        + [make_partner("1", "JO", qualificacao_socio="77", pais="249")],
        qualificacoes=make_lookup_rows("49", label="Z")
        + make_lookup_rows("49", label="Admin"),
        paises=make_lookup_rows("249", label="EUA"),
    )
    assert_same_rows(actual, [("2", "Admin", None, 3, 2), ("2", None, "EUA", 1, 1)])


MULTI_ACTIVITY_ESTABLISHMENTS = [
    make_establishment(main=FARMING, others=f" {TRADE},{TRADE}\xa0,,{FARMING}"),
    make_establishment(main=TRADE, others="9"),
    make_establishment(main="", others=TRADE),
    make_establishment(main=FARMING),
    make_establishment(),
    make_establishment(status="08", main=FARMING, others="9"),
]


def test_secondary_activity_reach(result):
    tables = {
        "estabelecimentos": MULTI_ACTIVITY_ESTABLISHMENTS,
        "cnaes": make_lookup_rows(FARMING, TRADE, TRADE),
    }
    assert_same_rows(
        result(analyses.secondary_activity_reach, **tables),
        [(FARMING, "Agropecuária", 2, 0), (TRADE, "Comércio", 1, 2), ("9", None, 0, 1)],
    )


def test_activity_pairs(result):
    actual = result(
        analyses.activity_pairs, estabelecimentos=MULTI_ACTIVITY_ESTABLISHMENTS
    )
    assert_same_rows(
        actual, [(FARMING, TRADE, 1, 4 / (2 * 3)), (TRADE, "9", 1, 4 / (3 * 1))]
    )


def test_local_specialties_require_five_establishments_and_break_ties_by_name(result):
    counts = {("A", code): 5 for code in (FARMING, TRADE, BUILDING, SCHOOL)}
    counts |= {("B", TRADE): 16, ("B", FARMING): 4, ("unlisted", SCHOOL): 9}
    actual = result(
        analyses.local_specialties,
        estabelecimentos=[
            make_establishment(municipio=municipality, main=code)
            for (municipality, code), n in counts.items()
            for _ in range(n)
        ],
        cnaes=make_lookup_rows(FARMING, TRADE, BUILDING, SCHOOL),
        municipios=make_lookup_rows("A", "B", "B"),
    )
    assert_same_rows(
        actual,
        [
            ("A", 1, "Construção", 5, 2.0),
            ("A", 2, "Educação", 5, 2.0),
            ("A", 3, "Agropecuária", 5, 10 / 9),
            ("B", 1, "Comércio", 16, 32 / 21),
        ],
    )


def test_lifetime_survival_counts_open_establishments_as_at_risk(result):
    closure_dates = ["20211231", "20220101", "20201231", "20260807"]
    rows = [
        make_establishment(status="08", start="20210101", since=day)
        for day in closure_dates
    ]
    rows += [
        make_establishment(start="20250806"),
        make_establishment(start="20230101"),
        make_establishment(start="19891231"),
    ]
    actual = result(analyses.lifetime_survival, estabelecimentos=rows)
    assert_same_rows(
        actual, [(None, 0, 4, 1, 0.75), (None, 1, 3, 1, 0.5), (None, 3, 1, 0, 0.5)]
    )


def test_shared_emails_require_two_companies_and_one_at_sign(result):
    rows = [
        make_establishment(company, email=address)
        for company in "12"
        for address in ("a@b@c", "@x", "x@")
    ]
    rows += [
        make_establishment("1", order, email="own@x.example")
        for order in ("0001", "0002")
    ]
    rows += [
        make_establishment("2", status="08", email="own@x.example"),
        make_establishment("2", email=" É@X.example\xa0"),
    ]
    rows += [make_establishment("1", email="é@x.example", municipio="7")] * 2
    assert_same_rows(
        result(analyses.shared_emails, estabelecimentos=rows),
        [("é@x.example", 2, 3, 1)],
    )


def test_fact_reconciliation_reports_unknown_municipalities_and_future_openings(result):
    rows = [
        make_establishment(municipio="A", start="20260806"),
        make_establishment(municipio="A", start="20260807"),
    ]
    rows += [make_establishment(municipio="unlisted", start="19900101", uf="SP")]
    assert_same_rows(
        result(
            quality.fact_reconciliation,
            estabelecimentos=rows,
            municipios=make_lookup_rows("A"),
        ),
        [
            ("situacao", None, 2, 2, 0),
            ("municipios", None, 2, 2, 0),
            ("aberturas", None, 2, 1, -1),
            ("situacao", "SP", 0, 1, 1),
            ("aberturas", "SP", 0, 1, 1),
        ],
    )


def test_orphan_links_check_each_foreign_key_against_its_parent_table(result):
    foreign_keys = {
        "estabelecimentos": {
            "cnpj_basico": "estabelecimentos",
            "cnae_fiscal_principal": "cnaes",
            "municipio": "municipios",
            "motivo_situacao_cadastral": "motivos",
            "pais": "paises",
        },
        "empresas": {
            "cnpj_basico": "empresas",
            "natureza_juridica": "naturezas",
            "qualificacao_responsavel": "qualificacoes",
        },
        "socios": {
            "cnpj_basico": "empresas",
            "qualificacao_socio": "qualificacoes",
            "pais": "paises",
        },
        "simples": {"cnpj_basico": "empresas"},
    }
    # Each table's only valid key is its own name, so a value matches only the table it names.
    lookup_tables = [
        "cnaes",
        "municipios",
        "motivos",
        "paises",
        "naturezas",
        "qualificacoes",
    ]
    tables = {name: make_lookup_rows(name, name) for name in lookup_tables}
    expected = []
    for table, row in foreign_keys.items():
        tables[table] = [
            row,
            *[dict.fromkeys(row, "") | {"cnpj_basico": f"no {table}"}] * 2,
        ]
        expected += [
            (table, c, 3, *((3, 2) if row[c] == table else (2, 1))) for c in row
        ]
    assert len(expected) == 12
    assert_same_rows(result(quality.orphan_links, **tables), expected)


def test_repeated_keys_distinguish_exact_duplicates_from_versions(result):
    actual = result(
        quality.repeated_keys,
        estabelecimentos=[
            make_establishment(),
            make_establishment(),
            make_establishment(uf=""),
            make_establishment("2"),
            *[make_establishment(order=None)] * 2,
        ],
        cnaes=make_lookup_rows("1", "1", "1 "),
        motivos=make_lookup_rows("1", "1"),
    )
    assert_same_rows(
        actual, [("estabelecimentos", "1000100", 3, 2), ("cnaes", "1", 2, 1)]
    )


def test_column_completeness(result):
    paises = [
        {"codigo": "1", "descricao": name}
        for name in (None, "", " ", "AÇÃO\xa0", "A B")
    ]
    assert_same_rows(
        result(quality.column_completeness, paises=paises).filter(
            "tabela IN ('paises', 'cnaes')"
        ),
        [
            ("paises", "codigo", 5, 0, 0, 0, 1),
            ("paises", "descricao", 5, 1, 1, 2, 5),
            *(
                ("cnaes", column, 0, 0, 0, 0, None)
                for column in ("codigo", "descricao")
            ),
        ],
    )


def test_irregular_head_offices(result):
    rows = [
        make_establishment(),
        make_establishment(),
        make_establishment("1", "0002"),
        make_establishment("2", "0002"),
        make_establishment("4", None),
    ]
    rows += [
        make_establishment("3"),
        make_establishment("3", "0002", identificador_matriz="1"),
        make_establishment("3", "0003"),
    ]
    actual = result(quality.irregular_head_offices, estabelecimentos=rows)
    assert_same_rows(actual, [("2", 1, 0), ("3", 3, 2)])


def make_delivered_establishment(
    delivery_id: int, release: str, *key, **overrides
) -> dict:
    return make_establishment(*key, **overrides) | {
        "entrega_id": delivery_id,
        "remessa": release,
    }


def test_status_transitions_use_the_latest_delivery_per_release(result):
    august, september = "2026-08-16", "2026-09-13"
    deliveries = [
        make_delivered_establishment(1, august, "1", status="03"),
        make_delivered_establishment(2, august, "1", status="08"),
    ]
    deliveries += [
        make_delivered_establishment(3, august, "2", status="08"),
        make_delivered_establishment(4, september, "2"),
    ]
    deliveries += [
        make_delivered_establishment(5, august, "3"),
        make_delivered_establishment(6, september, "new", status="08"),
    ]
    tables = {
        "estabelecimentos": [make_establishment(company) for company in "123"],
        "atualizacoes": deliveries,
    }
    assert_same_rows(
        result(changes.status_transitions, **tables),
        [(august, "Ativa", "Baixada", 2), (september, "Baixada", "Ativa", 1)],
    )


def test_group_footprint_counts_each_member_once(result):
    amounts = [("1", "10"), ("1", "30"), ("2", "-5"), ("3", "junk")]
    actual = result(
        analyses.group_footprint,
        socios=[
            make_partner("1", "ANA"),
            make_partner("2", "ANA"),
            make_partner("3", "JO"),
        ],
        estabelecimentos=[
            make_establishment(uf="SP"),
            make_establishment(uf="sp"),
            make_establishment("2", uf="SP"),
            make_establishment("2", None, uf="BA"),
        ]
        + [make_establishment("3", status="08", uf="MG"), make_establishment("4")],
        empresas=[
            {"cnpj_basico": company, "capital_social": amount}
            for company, amount in amounts
        ],
    )
    assert_same_rows(actual, [("1", 2, 2, 3, 25.0), ("3", 1, 0, 0, None)])


def test_successor_is_a_different_company_opened_strictly_after_closure(result):
    start_dates = {"2": "20200110", "3": "20200112", "4": "20200112", "5": "20260807"}
    rows = [
        make_establishment(company, start=day) for company, day in start_dates.items()
    ]
    rows += [make_establishment("1", status="08", start="20200111", since="20200110")]
    rows += [make_establishment("6", status="08", since="20250101")]
    socios = [make_partner(company, "ANA") for company in "1123456"] + [
        make_partner(c, "JO") for c in "13"
    ]
    socios += [make_partner(company, "EVA") for company in "14"] + [
        make_partner(c, " ") for c in "13"
    ]
    actual = result(analyses.successor_companies, estabelecimentos=rows, socios=socios)
    assert_same_rows(actual, [("1", date(2020, 1, 10), "3", date(2020, 1, 12), 2, 2)])


def test_deduplication_keeps_discards_or_quarantines_every_row(spark, warehouse):
    rows = [
        make_establishment(since="20200101", uf=state)
        for state in ("SP", "MG", "MG", None)
    ]
    rows += [
        make_establishment(uf="AC"),
        make_establishment("2", uf="BA"),
        make_establishment("2", None, uf="RJ"),
    ]
    typed_df = establishments(create_input_df(spark, "estabelecimentos", rows))
    deduplicated_df, rejected_df = deduplicate_establishments(warehouse, typed_df)
    assert_same_rows(
        deduplicated_df.select("uf", "descartadas"), [("MG", 4), ("BA", 0)]
    )
    discarded = [(state, "descartada") for state in ("SP", "MG", None, "AC")]
    assert_same_rows(
        rejected_df.select("uf", "motivo"), [*discarded, ("RJ", "quarentena")]
    )


def test_monthly_flows_leave_null_keys_unmatched_and_drop_reversed_closures(
    spark, warehouse
):
    rows = [
        make_establishment(company, status="08", start="20260801", since="20260802")
        for company in "12"
    ]
    rows += [
        make_establishment("3", status="08", since="20200101"),
        make_establishment("4", start="20260820"),
    ]
    warehouse.mart("dim_cnae").declare()
    typed_df = establishments(create_input_df(spark, "estabelecimentos", rows))
    warehouse.mart("estabelecimentos").replace(typed_df)
    updates.refresh_monthly_flows(warehouse, date(2026, 8, 6))
    updates.upsert_establishments(
        warehouse,
        create_input_df(
            spark, "atualizacoes", [make_delivered_establishment(1, "x", "3")]
        ),
    )
    august_key = date(2026, 8, 1), None, None
    for day, openings in [(20, 3), (20, 3), (19, 2)]:
        updates.refresh_monthly_flows(warehouse, date(2026, 8, day))
        stored_df = warehouse.mart("agg_saldo_mensal").read()
        assert_same_rows(stored_df, [(*august_key, openings, 0), (*august_key, 0, 2)])
