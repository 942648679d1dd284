"""Small synthetic registry datasets for tests. All names, numbers and addresses are fictitious."""

import random
from datetime import UTC, datetime, timedelta


def _parse_table(header: str, *lines: str) -> list[dict]:
    records = ([field or None for field in line.split(";")] for line in lines)
    return [dict(zip(header.split(), record, strict=True)) for record in records]


SAMPLE_REGISTRY = {
    "cnaes": _parse_table(
        "codigo descricao",
        "4711302;Supermercados",
        "4120400;Edifícios",
        "0400000;Lacuna",
    ),
    "municipios": _parse_table("codigo descricao", "7107;SAO PAULO", "7535;CURITIBA"),
    "empresas": _parse_table(
        "cnpj_basico razao_social natureza_juridica capital_social porte",
        "00000001; ALFA LTDA ;2062;1000,00;01",
        "00000002;BETA SA;2054;2001,00;05",
        "00000003;GAMA ME;2135;0,00;",
        "00000004;  ;2062;1.000,50;07",
    ),
    "estabelecimentos": _parse_table(
        "cnpj_basico cnpj_ordem cnpj_dv identificador_matriz nome_fantasia situacao_cadastral "
        "data_situacao_cadastral data_inicio_atividade cnae_fiscal_principal uf municipio "
        "correio_eletronico",
        "00000001;0001;11;1; Padaria Sol ;02;20160110;20160110;4711302;SP;7107;A@MAIL.EXAMPLE",
        "00000001;0002;12;2;PADARIA SOL;02;20160120;20160120;4711302;SP;7107;b@mail.example",
        "00000002;0001;21;1;****;02;0;18910301;4711302;SP;7107;c@x.example@y",
        "00000002;0002;22;2;;08;20200315;20160125;4711302;SP;7107;d@mail.example",
        "00000003;0001;31;1;AB;02;20200301;20200301;4120400;PR;7535;sem-arroba",
        "00000003;0002;32;2;;08;20200320;20200302;9999999;PR;7535;",
        "00000004;0001;41;1;AÇÃO;02;00000000;00000000;0400000;;9999;e@",
        "00000005;0001;51;1;;04;20250601;20250505;4120400;PR;7535;",
        "00000005;0002;;2;;99;20230230;20270101;;SP;7107;",
    ),
}

_NBSP = "\N{NO-BREAK SPACE}"
_COMPANIES = [f"{number:08d}" for number in range(40)]
_ACTIVITIES = ["4711302", "4711302", "4120400", "0400000", "7", "X100200", "8511200"]
_DATES = [
    "20160229",
    "20161231",
    "20200301",
    "20200301",
    "20200331",
    "20250101",
    "20251231",
    "20100615",
    "20240815",
    "20090701",
    "20090630",
    "20070731",
    "20060101",
    "20051231",
    "19960101",
    "19951231",
    "19900101",
    "19891231",
    "20260806",
    "20260807",
    "18000101",
    "18000102",
    "15000301",
    "31120101",
    "20230229",
    "00000101",
    "2019-05-03",
    "2020011 ",
    "0",
    "00000000",
    "",
    None,
]
_NAMES = [
    " Padaria Sol",
    f"PADARIA SOL{_NBSP}",
    "\tPADARIA SOL",
    "d'casa açaí-2x",
    'BAR "SOL"; FILHOS\\',
    "DUAS\nLINHAS",
    "****",
    "A & B",
    " ",
    "",
    None,
    "LOJA " + "MUITO " * 400,
]
_PEOPLE = [
    "ANA SOUZA",
    "ana souza ",
    "ANA SOUSA",
    "ANNA SOUSA",
    "JOÃO LIMA",
    "JOAO LIMA",
    "JO",
    "A",
    " ",
    "",
    None,
]

# Candidate values to sample for each column.
_VALUES = {
    "cnpj_basico": [*_COMPANIES, *["00000000"] * 20, "123", ""],
    "cnpj_ordem": ["0001", "0001", "0001", "0002", "", None],
    "cnpj_dv": ["91", "91", "91", "00", None],
    "identificador_matriz": ["1", "1", "1", "2", "", None],
    "nome_fantasia": _NAMES,
    "situacao_cadastral": [
        *["02"] * 9,
        *["08"] * 6,
        "01",
        "03",
        "04",
        "2",
        "99",
        "",
        None,
    ],
    "data_situacao_cadastral": _DATES,
    "motivo_situacao_cadastral": ["01", "02", "77", "", None],
    "pais": ["01", "03", "999", "", None],
    "data_inicio_atividade": _DATES,
    "cnae_fiscal_principal": [*_ACTIVITIES, "9999999", " 4711302", "", None],
    "cnae_fiscal_secundaria": [
        "4711302",
        f"4120400, 4711302{_NBSP},,4120400",
        "1,2,3,4,5,7",
        " , ",
        "",
        None,
    ],
    "cep": ["01001000", " ", "", None],
    "uf": ["SP", "SP", "SP", "MG", "PR", "sp", "RJ ", "", None],
    "municipio": ["01", "01", "02", "03", "04", "99", None],
    "correio_eletronico": [
        " A@CORREIO.EXAMPLE",
        "a@correio.example",
        "É@x.example",
        "é@x.example",
        "a@b@c",
        "a@",
        "@b",
        "sem-arroba",
        "",
        None,
    ],
    "razao_social": _NAMES,
    "natureza_juridica": ["01", "02", "03", "99", None],
    "qualificacao_responsavel": ["01", "99", "", None],
    "capital_social": [
        "1000,00",
        "2001,00",
        "000000000500,25",
        " 1,5e3 ",
        "+7",
        "0,00",
        "-500,00",
        "1.000,50",
        "999999999999,00",
        "1e999",
        "NaN",
        "1d",
        "N/D",
        "",
        None,
    ],
    "porte": ["00", "01", "03", "05", "07", "", None],
    "identificador_socio": ["1", "2", "2", "2", "3", None],
    "nome_socio": _PEOPLE,
    "cnpj_cpf_socio": [
        *(f"{company}000100" for company in _COMPANIES[:12]),
        *(f"***{number:06d}**" for number in range(30)),
        "77777777000100",
        "0000000100010",
        "",
        None,
    ],
    "qualificacao_socio": ["01", "02", "03", "99", None],
    "opcao_simples": ["S", "N", "s", None],
    "opcao_mei": ["S", "N", "N", None],
    **dict.fromkeys(
        [
            "data_opcao_simples",
            "data_exclusao_simples",
            "data_opcao_mei",
            "data_exclusao_mei",
        ],
        _DATES,
    ),
}


def generate_dirty_registry(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with boundary and malformed values, duplicate rows and conflicting keys."""
    rng = random.Random(seed)

    def generate_rows(count: int) -> list[dict]:
        rows = [
            {column: rng.choice(values) for column, values in _VALUES.items()}
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    releases = [
        "2026-07-19",
        "2026-08-16",
        "2026-09-13",
        "2026-10-18",
        "2026-02-30",
        "2026-9-1",
    ]
    start_time = datetime(2026, 8, 22, tzinfo=UTC)
    updates = [
        {
            **row,
            "entrega_id": delivery_id,
            "remessa": rng.choice(releases),
            "recebido_em": start_time
            + timedelta(hours=rng.randrange(72), microseconds=-1),
        }
        for delivery_id, row in enumerate(generate_rows(200))
    ]
    lookup_rows = _parse_table(
        "codigo descricao",
        "01;OLHO D'ÁGUA",
        "01;OLHO D'ÁGUA",
        "02;EMBU-GUAÇU",
        "02;BOM JESUS",
        "03;",
        "04;BOM JESUS",
    )
    long_description = "Comércio varejista de materiais  de construção, não especificados  anteriormente"
    descriptions = [
        "Mercados",
        long_description,
        "Mercados",
        None,
        "Obras",
        "",
        long_description,
    ]
    return {
        **dict.fromkeys(
            ["motivos", "municipios", "naturezas", "paises", "qualificacoes"],
            lookup_rows,
        ),
        "cnaes": [
            {"codigo": c, "descricao": d} for c, d in zip(_ACTIVITIES, descriptions)
        ]
        * 2,
        "empresas": generate_rows(80),
        "estabelecimentos": generate_rows(1000),
        "socios": generate_rows(150),
        "simples": generate_rows(100),
        "atualizacoes": updates + updates[:30] + updates[:1] * 120,
    }
