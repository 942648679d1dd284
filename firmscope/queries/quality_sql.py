"""DuckDB SQL for the data quality checks."""

from itertools import chain

from firmscope.operators.quality import FOREIGN_KEYS, STAGING_KEYS
from firmscope.queries import aggregates_sql as aggregates
from firmscope.queries.marts_sql import ESTABLISHMENTS, TODAY, parse_date_sql
from firmscope.schemas import STAGING_COLUMNS

ROW_COUNTS = """
FROM (VALUES ('dim_cnae', (SELECT count(*) FROM cnaes)),
             ('dim_municipio', (SELECT count(*) FROM municipios)),
             ('empresas', (SELECT count(*) FROM empresas)),
             ('estabelecimentos', (SELECT count(*) FROM estabelecimentos))) AS sizes(tabela, linhas)
"""

MISSING_START_SHARE = f"""
SELECT (20000 * (count(*) - count(data_inicio)) + count(*)) // nullif(2 * count(*), 0) / 100
    AS pct_nulas
FROM ({ESTABLISHMENTS})
"""

ORPHAN_ACTIVITIES = """
SELECT count(code) AS cnaes_orfaos
FROM (SELECT cnae_fiscal_principal AS code FROM estabelecimentos EXCEPT SELECT codigo FROM cnaes)
"""

STATUS_DISTRIBUTION = (
    f"SELECT situacao, count(*) AS n FROM ({ESTABLISHMENTS}) GROUP BY situacao"
)

QUALITY_CHECKS = f"""
SELECT 'linhas' AS verificacao, tabela AS item, CAST(linhas AS DOUBLE) AS valor FROM ({ROW_COUNTS})
UNION ALL SELECT 'pct_nulas', NULL, pct_nulas FROM ({MISSING_START_SHARE})
UNION ALL SELECT 'cnaes_orfaos', NULL, cnaes_orfaos FROM ({ORPHAN_ACTIVITIES})
UNION ALL SELECT 'situacao', situacao, n FROM ({STATUS_DISTRIBUTION})
"""

FACT_RECONCILIATION = f"""
WITH fact AS ({aggregates.FACT_SUMMARY}),
sides(verificacao, uf, in_fact, in_aggregate) AS (
    SELECT 'situacao', uf, quantidade, 0 FROM fact
    UNION ALL SELECT 'municipios', uf, quantidade, 0 FROM fact WHERE situacao = 'Ativa'
    UNION ALL SELECT 'aberturas', uf, quantidade, 0 FROM fact
              WHERE ano_abertura BETWEEN 1990 AND 2026
    UNION ALL SELECT 'situacao', uf, 0, estabelecimentos FROM ({aggregates.STATUS_COUNTS})
    UNION ALL SELECT 'municipios', uf, 0, ativos FROM ({aggregates.ACTIVE_BY_MUNICIPALITY})
    UNION ALL SELECT 'aberturas', uf, 0, aberturas FROM ({aggregates.MONTHLY_OPENINGS}))
SELECT verificacao, uf, CAST(sum(in_fact) AS BIGINT) AS no_fato,
       CAST(sum(in_aggregate) AS BIGINT) AS no_agregado, no_agregado - no_fato AS diferenca
FROM sides GROUP BY verificacao, uf
"""

ORPHAN_LINKS = " UNION ALL ".join(f"""
SELECT '{table}' AS tabela, '{column}' AS coluna,
       (SELECT count({column}) FROM {table}) AS preenchidas,
       count(source.{column}) AS orfas, count(DISTINCT source.{column}) AS codigos_orfaos
FROM {table} source ANTI JOIN {referenced_table} target
     ON source.{column} = target.{STAGING_COLUMNS[referenced_table][0]}
""" for table, column, referenced_table in chain(*FOREIGN_KEYS))

REPEATED_KEYS = " UNION ALL ".join(f"""
SELECT '{table}' AS tabela, {" || ".join(key_columns)} AS chave, CAST(sum(copies) AS BIGINT) AS linhas,
       count(*) AS versoes
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
WHERE chave IS NOT NULL GROUP BY chave HAVING linhas > 1
""" for table, key_columns in STAGING_KEYS.items())

COLUMN_COMPLETENESS = " UNION ALL ".join(f"""
SELECT '{table}' AS tabela, '{column}' AS coluna, count(*) AS linhas,
       count(*) - count({column}) AS nulos, count(*) FILTER ({column} = '') AS vazios,
       count(*) FILTER (list_has_any([{column}[1], {column}[-1]], [' ', chr(160)])) AS com_espacos,
       max(length({column})) AS maior
FROM {table}
""" for table, columns in STAGING_COLUMNS.items() for column in columns)

IRREGULAR_HEAD_OFFICES = f"""
SELECT cnpj_basico, count(DISTINCT cnpj) AS estabelecimentos,
       count(DISTINCT cnpj) FILTER (eh_matriz) AS matrizes
FROM ({ESTABLISHMENTS}) GROUP BY cnpj_basico HAVING count(cnpj) > 0 AND matrizes <> 1
"""

_WITH_VALIDATION_ERRORS = f"""
WITH identified AS (
    SELECT *, CASE WHEN cnpj_basico SIMILAR TO '[0-9]{{8}}' AND cnpj_ordem SIMILAR TO '[0-9]{{4}}'
                        AND cnpj_dv SIMILAR TO '[0-9]{{2}}'
                   THEN cnpj_basico || cnpj_ordem || cnpj_dv END AS id,
           [list_sum([CAST(id[place - 1 - back] AS INT) * (2 + back % 8)
                      FOR back IN range(place - 1)]) % 11 FOR place IN [13, 14]] AS remainders
    FROM estabelecimentos)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, concat_ws(',',
    if(id IS NULL, 'formato', NULL),
    if(id[13:] <> array_to_string([if(r < 2, 0, 11 - r) FOR r IN remainders], ''), 'digito', NULL),
    if({parse_date_sql("data_inicio_atividade")} <= {TODAY}, NULL, 'data_inicio'),
    if(situacao_cadastral IN ('01', '02', '03', '04', '08'), NULL, 'situacao'),
    if(cnae_fiscal_principal IN (SELECT codigo FROM cnaes), NULL, 'cnae'),
    if(municipio IN (SELECT codigo FROM municipios), NULL, 'municipio')) AS falhas
FROM identified
"""

QUARANTINED_ESTABLISHMENTS = f"FROM ({_WITH_VALIDATION_ERRORS}) WHERE falhas <> ''"
