"""DuckDB SQL for the typed marts, plus fragments shared by the other queries."""

from firmscope import codes
from firmscope.queries.defaults import AS_OF

TODAY = f"DATE '{AS_OF}'"


def clean_text_sql(expr: str) -> str:
    return f"nullif(trim({expr}, ' ' || chr(160)), '')"


def parse_date_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} SIMILAR TO '[0-9]{{8}}' AND {expr} >= '0001' "
        f"THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END"
    )


def decode_sql(expr: str, labels: dict[str, str]) -> str:
    return f"coalesce((MAP {labels!r})[{expr}], {expr})"


def typed_establishments(table: str, *extra_columns: str) -> str:
    return f"""
SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, cnpj_basico,
       identificador_matriz = '{codes.HEAD_OFFICE}' AS eh_matriz,
       {clean_text_sql("nome_fantasia")} AS nome_fantasia,
       {decode_sql("situacao_cadastral", codes.STATUSES)} AS situacao,
       {parse_date_sql("data_situacao_cadastral")} AS data_situacao,
       {parse_date_sql("data_inicio_atividade")} AS data_inicio,
       cnae_fiscal_principal AS cnae, nullif(uf, '') AS uf, municipio AS municipio_codigo,
       {clean_text_sql("correio_eletronico")} AS email, nullif(cep, '') AS cep, {", ".join(extra_columns)}
FROM {table}
"""


DIM_ACTIVITY = f"""
WITH ranges(low, high, name) AS (VALUES {", ".join(map(repr, codes.SECTORS))})
SELECT codigo AS cnae, descricao AS cnae_descricao, left(codigo, 2) AS divisao,
       coalesce(name, '{codes.UNCLASSIFIED}') AS setor
FROM cnaes LEFT JOIN ranges ON left(codigo, 2) BETWEEN low AND high
"""

DIM_MUNICIPALITY = (
    "SELECT codigo AS municipio_codigo, descricao AS municipio_nome FROM municipios"
)

COMPANIES = f"""
SELECT cnpj_basico, {clean_text_sql("razao_social")} AS razao_social, natureza_juridica,
       CASE WHEN capital_social SIMILAR TO ' *[-+.,eE0-9]+ *' AND isfinite(amount) THEN amount END
           AS capital_social,
       {decode_sql("size_code", codes.SIZES)} AS porte
FROM (SELECT *, TRY_CAST(translate(capital_social, ',', '.') AS DOUBLE) AS amount,
             CASE WHEN porte <> '' THEN porte ELSE '00' END AS size_code
      FROM empresas)
"""

ESTABLISHMENTS = typed_establishments("estabelecimentos")

# The activity join fans out on duplicate codes; the deduplicated sector lookup does not.
ESTABLISHMENTS_WITH_ACTIVITY = (
    f"FROM ({ESTABLISHMENTS}) NATURAL LEFT JOIN ({DIM_ACTIVITY})"
)
SECTOR_LOOKUP = f"SELECT DISTINCT cnae, setor FROM ({DIM_ACTIVITY})"
ESTABLISHMENTS_WITH_SECTOR = (
    f"FROM ({ESTABLISHMENTS}) NATURAL LEFT JOIN ({SECTOR_LOOKUP})"
)
