"""DuckDB SQL for the published aggregates, using plain joins and counts."""

from firmscope.functions.text import VALID_NAME_PATTERN
from firmscope.queries.marts_sql import (
    COMPANIES,
    DIM_MUNICIPALITY,
    ESTABLISHMENTS,
    ESTABLISHMENTS_WITH_ACTIVITY,
    TODAY,
)

_OPENED = f"{ESTABLISHMENTS_WITH_ACTIVITY} WHERE data_inicio BETWEEN DATE '1990-01-01' AND {TODAY}"
_ACTIVE = f"FROM ({ESTABLISHMENTS}) WHERE situacao = 'Ativa'"

ACTIVE_HEAD_OFFICES = f"""
FROM ({ESTABLISHMENTS_WITH_ACTIVITY}) NATURAL JOIN ({COMPANIES}) WHERE eh_matriz AND situacao = 'Ativa'
"""

MONTHLY_OPENINGS = f"""
SELECT CAST(date_trunc('month', data_inicio) AS DATE) AS mes, uf, setor, count(*) AS aberturas
FROM ({_OPENED}) GROUP BY mes, uf, setor
"""

STATUS_COUNTS = f"""
SELECT uf, setor, situacao, count(*) AS estabelecimentos
FROM ({ESTABLISHMENTS_WITH_ACTIVITY}) GROUP BY uf, setor, situacao
"""

ACTIVE_BY_ACTIVITY = f"""
SELECT uf, setor, cnae_descricao, count(*) AS ativos
FROM ({ESTABLISHMENTS_WITH_ACTIVITY}) WHERE setor IS NOT NULL AND situacao = 'Ativa'
GROUP BY uf, setor, cnae_descricao
"""

FLOW_EVENTS = f"""
WITH sites AS ({ESTABLISHMENTS_WITH_ACTIVITY})
SELECT CAST(date_trunc('month', day) AS DATE) AS mes, uf, setor, opening, closure
FROM (SELECT data_inicio AS day, uf, setor, 1 AS opening, NULL AS closure FROM sites
      UNION ALL SELECT data_situacao, uf, setor, NULL, 1 FROM sites WHERE situacao = 'Baixada')
WHERE day BETWEEN DATE '1996-01-01' AND {TODAY}
"""

MONTHLY_FLOWS = f"""
SELECT mes, uf, setor, count(opening) AS aberturas, count(closure) AS baixas
FROM ({FLOW_EVENTS}) GROUP BY mes, uf, setor, CASE WHEN uf || setor IS NULL THEN opening END
"""

COHORT_SURVIVAL = f"""
SELECT year(data_inicio) AS ano_abertura, uf, setor, count(*) AS abertas,
       count(CASE situacao WHEN 'Ativa' THEN 1 END) AS ativas
FROM ({_OPENED}) GROUP BY ano_abertura, uf, setor
"""

ACTIVE_BY_MUNICIPALITY = f"""
SELECT municipio_nome, uf, count(*) AS ativos
FROM ({_ACTIVE}) NATURAL JOIN ({DIM_MUNICIPALITY}) GROUP BY municipio_nome, uf
"""

FACT_SUMMARY = f"""
SELECT year(data_inicio) AS ano_abertura, uf, municipio_nome, setor, situacao,
       count(*) AS quantidade
FROM ({ESTABLISHMENTS_WITH_ACTIVITY}) NATURAL JOIN ({DIM_MUNICIPALITY})
GROUP BY ano_abertura, uf, municipio_nome, setor, situacao
"""

ACTIVE_TRADE_NAMES = f"""
SELECT uf, upper(nome_fantasia) AS nome_fantasia
FROM ({_ACTIVE}) WHERE regexp_matches(nome_fantasia, '{VALID_NAME_PATTERN}')
"""

TRADE_NAME_COUNTS = f"""
SELECT nome_fantasia, count(*) AS ativos FROM ({ACTIVE_TRADE_NAMES})
GROUP BY nome_fantasia ORDER BY ativos DESC, nome_fantasia LIMIT 100
"""

EMAIL_DOMAINS = f"""
FROM (SELECT lower(regexp_extract(email, '@([^@]*)', 1)) AS dominio, count(*) AS contas
      FROM ({_ACTIVE}) WHERE contains(email, '@') GROUP BY dominio)
WHERE contas > 1000 ORDER BY contas DESC, dominio LIMIT 25
"""

OLDEST_FIRST = "data_inicio, razao_social NULLS LAST, uf NULLS LAST, setor NULLS LAST"

OLDEST_ACTIVE = f"""
SELECT razao_social, data_inicio, uf, setor FROM ({ACTIVE_HEAD_OFFICES})
WHERE data_inicio > DATE '1800-01-01' ORDER BY {OLDEST_FIRST} LIMIT 20
"""

MEDIAN_CAPITAL = f"""
SELECT setor, count(*) AS empresas, round(median(capital_social)) AS capital_mediano
FROM ({ACTIVE_HEAD_OFFICES}) WHERE capital_social > 0 GROUP BY setor
"""
