"""Schemas for all tables, from the registry's raw files to the published aggregates."""

_LOOKUP_COLUMNS = ("codigo", "descricao")

# Columns of the registry's source files. The files have no header, so columns map by position.
STAGING_COLUMNS: dict[str, tuple[str, ...]] = {
    "cnaes": _LOOKUP_COLUMNS,
    "motivos": _LOOKUP_COLUMNS,
    "municipios": _LOOKUP_COLUMNS,
    "naturezas": _LOOKUP_COLUMNS,
    "paises": _LOOKUP_COLUMNS,
    "qualificacoes": _LOOKUP_COLUMNS,
    "empresas": (
        "cnpj_basico",
        "razao_social",
        "natureza_juridica",
        "qualificacao_responsavel",
        "capital_social",
        "porte",
        "ente_federativo",
    ),
    "estabelecimentos": (
        "cnpj_basico",
        "cnpj_ordem",
        "cnpj_dv",
        "identificador_matriz",
        "nome_fantasia",
        "situacao_cadastral",
        "data_situacao_cadastral",
        "motivo_situacao_cadastral",
        "nome_cidade_exterior",
        "pais",
        "data_inicio_atividade",
        "cnae_fiscal_principal",
        "cnae_fiscal_secundaria",
        "tipo_logradouro",
        "logradouro",
        "numero",
        "complemento",
        "bairro",
        "cep",
        "uf",
        "municipio",
        "ddd_1",
        "telefone_1",
        "ddd_2",
        "telefone_2",
        "ddd_fax",
        "fax",
        "correio_eletronico",
        "situacao_especial",
        "data_situacao_especial",
    ),
    "socios": (
        "cnpj_basico",
        "identificador_socio",
        "nome_socio",
        "cnpj_cpf_socio",
        "qualificacao_socio",
        "data_entrada_sociedade",
        "pais",
        "representante_legal",
        "nome_representante",
        "qualificacao_representante",
        "faixa_etaria",
    ),
    "simples": (
        "cnpj_basico",
        "opcao_simples",
        "data_opcao_simples",
        "data_exclusao_simples",
        "opcao_mei",
        "data_opcao_mei",
        "data_exclusao_mei",
    ),
}

STAGING: dict[str, str] = {
    table: ", ".join(f"{column} string" for column in columns)
    for table, columns in STAGING_COLUMNS.items()
}

# Landing zone stored as a table: one row per file, with its binary content.
LANDED_FILES = "caminho string, modificado_em timestamp, conteudo binary"

# New or updated establishment records delivered after the staged release.
DELIVERIES = f"entrega_id bigint, remessa string, recebido_em timestamp, {STAGING['estabelecimentos']}"

# The latest record is determined by release, then by delivery ID. Arrival time is ignored.
DELIVERY_ORDER = ("remessa", "entrega_id")

MARTS: dict[str, str] = {
    "dim_cnae": "cnae string, cnae_descricao string, divisao string, setor string",
    "dim_municipio": "municipio_codigo string, municipio_nome string",
    "empresas": (
        "cnpj_basico string, razao_social string, natureza_juridica string, "
        "capital_social double, porte string"
    ),
    "estabelecimentos": (
        "cnpj string, cnpj_basico string, eh_matriz boolean, nome_fantasia string, "
        "situacao string, data_situacao date, data_inicio date, cnae string, uf string, "
        "municipio_codigo string, email string, cep string"
    ),
}

AGGREGATES: dict[str, str] = {
    "agg_abertura_mensal": "mes date, uf string, setor string, aberturas bigint",
    "agg_situacao": "uf string, setor string, situacao string, estabelecimentos bigint",
    "agg_atividades_ativas": "uf string, setor string, cnae_descricao string, ativos bigint",
    "agg_saldo_mensal": "mes date, uf string, setor string, aberturas bigint, baixas bigint",
    "agg_sobrevivencia": (
        "ano_abertura bigint, uf string, setor string, abertas bigint, ativas bigint"
    ),
    "agg_municipios": "municipio_nome string, uf string, ativos bigint",
    "agg_fato_empresas": (
        "ano_abertura bigint, uf string, municipio_nome string, setor string, situacao string, "
        "quantidade bigint"
    ),
    "agg_nomes_fantasia": "nome_fantasia string, ativos bigint",
    "agg_dominios_email": "dominio string, contas bigint",
    "agg_mais_antigas": "razao_social string, data_inicio date, uf string, setor string",
    "agg_capital_setor": "setor string, empresas bigint, capital_mediano double",
}

MANIFEST = (
    "gerado_em string, remessa string, estabelecimentos_carregados bigint, "
    "agregados map<string, bigint>"
)
