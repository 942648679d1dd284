"""DuckDB SQL for the report tables and KPIs."""

from firmscope.queries import aggregates_sql as aggregates


def _sum(expr: str, condition: str = "true") -> str:
    return f"CAST(coalesce(sum({expr}) FILTER ({condition}), 0) AS BIGINT)"


def _percent(numerator: str, denominator: str) -> str:
    return f"coalesce(100 * CAST({numerator} AS DOUBLE) / nullif({denominator}, 0), 0)"


def _title_case(text: str) -> str:
    return (
        rf"array_to_string([upper(run[1]) || lower(run[2:]) "
        rf"FOR run IN regexp_extract_all({text}, '\pL+|\PL+')], '')"
    )


def _truncate_label(text: str) -> str:
    return (
        rf"CASE WHEN length({text}) <= 52 THEN {text} "
        rf"ELSE regexp_replace(left({text}, 32), '[\s\pZ]+$', '') || '… ' "
        rf"|| regexp_replace(right({text}, 16), '^[\s\pZ]+', '') END"
    )


def _top_k(query: str, order_by: str, k: int) -> str:
    rank_expr = f"row_number() OVER (ORDER BY {order_by})"
    return f"SELECT {rank_expr} AS posicao, * FROM ({query}) QUALIFY posicao <= {k}"


_STATES = "uf IN ('SP', 'MG', 'PR')"
_SECTORS = "setor IN ('Comércio', 'Construção')"
_IS_ACTIVE = "situacao = 'Ativa'"
_MONTHS = f"FROM ({aggregates.MONTHLY_OPENINGS}) WHERE year(mes) BETWEEN 2006 AND 2026"
_COHORTS = (
    f"FROM ({aggregates.COHORT_SURVIVAL}) WHERE ano_abertura BETWEEN 2006 AND 2025"
)

SLICED_BY_DIMENSIONS = f"""
SELECT 'status_counts' AS agregado, uf, setor, situacao AS detalhe, estabelecimentos AS quantidade
FROM ({aggregates.STATUS_COUNTS}) WHERE {_STATES} AND {_SECTORS}
UNION ALL SELECT 'active_by_municipality', uf, NULL, municipio_nome, ativos
FROM ({aggregates.ACTIVE_BY_MUNICIPALITY}) WHERE {_STATES}
UNION ALL SELECT 'median_capital', NULL, setor, NULL, empresas
FROM ({aggregates.MEDIAN_CAPITAL}) WHERE {_SECTORS}
"""

SLICED_BY_YEARS = f"""
SELECT 'monthly_openings' AS agregado, year(mes) AS ano, mes, uf, setor, aberturas FROM ({_MONTHS})
UNION ALL SELECT 'cohort_survival', ano_abertura, NULL, uf, setor, abertas FROM ({_COHORTS})
"""

FILTER_OPTIONS = f"""
WITH counts AS ({aggregates.STATUS_COUNTS})
SELECT *, row_number() OVER (PARTITION BY dimensao ORDER BY valor) AS ordem
FROM (SELECT 'uf' AS dimensao, uf AS valor FROM counts UNION SELECT 'setor', setor FROM counts)
WHERE valor <> ''
"""

KPI_STOCK = f"""
SELECT {_sum("estabelecimentos")} AS total, {_sum("estabelecimentos", _IS_ACTIVE)} AS ativos,
       {_percent("ativos", "total")} AS pct
FROM ({aggregates.STATUS_COUNTS})
"""

KPI_YEAR_OPENINGS = f"""
SELECT aberturas, aberturas / 252 AS por_dia_util
FROM (SELECT {_sum("aberturas", "year(mes) = 2025")} AS aberturas FROM ({_MONTHS}))
"""

KPI_COHORT_SURVIVAL = f"""
SELECT {_percent("sum(ativas)", "sum(abertas)")} AS pct FROM ({_COHORTS}) WHERE ano_abertura = 2016
"""

OPENINGS_MOVING_AVG = f"""
SELECT *, avg(aberturas) OVER (ORDER BY mes ROWS 11 PRECEDING) AS media12
FROM (SELECT mes, {_sum("aberturas")} AS aberturas FROM ({_MONTHS}) GROUP BY mes)
"""

NET_BALANCE = f"""
SELECT mes, {_sum("aberturas")} AS aberturas, {_sum("baixas")} AS baixas,
       {_sum("aberturas - baixas")} AS saldo
FROM ({aggregates.MONTHLY_FLOWS}) WHERE year(mes) BETWEEN 2006 AND 2026 GROUP BY mes
"""

SURVIVAL_CURVE = f"""
SELECT ano_abertura, {_sum("abertas")} AS abertas, {_sum("ativas")} AS ativas,
       {_percent("sum(ativas)", "sum(abertas)")} AS pct_ativas
FROM ({_COHORTS}) GROUP BY ano_abertura
"""

HALF_SURVIVAL_COHORT = f"""
SELECT min(ano_abertura) AS ano_abertura FROM ({SURVIVAL_CURVE}) WHERE 2 * ativas >= abertas
"""

COHORT_BY_TOWN = f"""
SELECT uf, municipio_nome, situacao, {_sum("quantidade")} AS quantidade
FROM ({aggregates.FACT_SUMMARY}) WHERE setor = 'Construção' AND ano_abertura = 2020
GROUP BY uf, municipio_nome, situacao
"""

SECTOR_BREAKDOWN = f"""
SELECT setor, {_sum("ativos")} AS ativos FROM ({aggregates.ACTIVE_BY_ACTIVITY}) GROUP BY setor
"""

SECTOR_DRILLDOWN = f"""
SELECT cnae_descricao, {_sum("ativos")} AS ativos FROM ({aggregates.ACTIVE_BY_ACTIVITY})
WHERE cnae_descricao IS NOT NULL AND {_SECTORS}
GROUP BY cnae_descricao ORDER BY 2 DESC, cnae_descricao LIMIT 30
"""

_ACTIVITY_TOTALS = f"""
SELECT cnae_descricao, {_sum("ativos")} AS ativos, {_truncate_label("cnae_descricao")} AS rotulo
FROM ({aggregates.ACTIVE_BY_ACTIVITY}) WHERE cnae_descricao IS NOT NULL GROUP BY cnae_descricao
"""

TOP_ACTIVITIES = _top_k(_ACTIVITY_TOTALS, "ativos DESC, cnae_descricao", 10)

TOP_CAPITAL_SECTORS = _top_k(
    aggregates.MEDIAN_CAPITAL, "capital_mediano DESC, setor NULLS LAST", 10
)

ACTIVE_BY_STATE = f"""
SELECT uf, {_sum("estabelecimentos")} AS estabelecimentos FROM ({aggregates.STATUS_COUNTS})
WHERE uf IS NOT NULL AND {_IS_ACTIVE} GROUP BY uf
"""

LEADING_STATE = f"""
SELECT *, {_percent("estabelecimentos", "sum(estabelecimentos) OVER ()")} AS pct
FROM ({ACTIVE_BY_STATE}) ORDER BY estabelecimentos DESC, uf LIMIT 1
"""

_LABELLED_MUNICIPALITIES = f"""
SELECT *, {_title_case("municipio_nome")} || ' (' || uf || ')' AS rotulo
FROM ({aggregates.ACTIVE_BY_MUNICIPALITY}) WHERE municipio_nome IS NOT NULL AND uf IS NOT NULL
"""

TOP_MUNICIPALITIES = _top_k(
    _LABELLED_MUNICIPALITIES, "ativos DESC, municipio_nome, uf", 15
)

STATUS_SHARE = f"""
SELECT *, {_percent("estabelecimentos", "sum(estabelecimentos) OVER (PARTITION BY uf)")} AS pct
FROM (SELECT uf, if(situacao IN ('Ativa', 'Baixada'), situacao, 'Outras') AS grupo,
             {_sum("estabelecimentos")} AS estabelecimentos
      FROM ({aggregates.STATUS_COUNTS}) WHERE uf IS NOT NULL GROUP BY uf, grupo)
"""

STATUS_GRID = f"""
WITH shares AS ({STATUS_SHARE}),
states AS (SELECT uf, row_number() OVER (ORDER BY pct, uf) AS ordem
           FROM shares WHERE grupo = 'Ativa')
FROM (SELECT uf, unnest(['Ativa', 'Baixada', 'Outras']) AS grupo, ordem FROM states)
NATURAL LEFT JOIN shares
"""

STATUS_PIVOT = f"""
SELECT uf, max(tenths) FILTER (grupo = 'Ativa') / 10 AS ativa,
       max(tenths) FILTER (grupo = 'Baixada') / 10 AS baixada,
       max(tenths) FILTER (grupo = 'Outras') / 10 AS outras
FROM (SELECT uf, grupo,
             round_even(1000 * estabelecimentos / sum(estabelecimentos) OVER (PARTITION BY uf), 0)
                 AS tenths
      FROM ({STATUS_SHARE}))
GROUP BY uf
"""

TOP_TRADE_NAMES = f"""
SELECT *, {_title_case("nome_fantasia")} AS rotulo
FROM ({_top_k(aggregates.TRADE_NAME_COUNTS, "ativos DESC, nome_fantasia", 10)})
"""

OLDEST_COMPANIES = f"""
SELECT posicao, razao_social, year(data_inicio) AS fundacao, uf
FROM ({_top_k(aggregates.OLDEST_ACTIVE, aggregates.OLDEST_FIRST, 8)})
"""

DOMAIN_SHARE = f"""
SELECT {_percent("sum(contas) FILTER (dominio = 'correio.example')", "sum(contas)")} AS pct
FROM ({aggregates.EMAIL_DOMAINS})
"""

LABELLED_ACTIVITIES = f"""
SELECT cnae_descricao, ativos, rotulo, {_title_case("cnae_descricao")} AS titulo,
       replace(printf('%,d', ativos), ',', '.') AS ativos_texto,
       replace(printf('%,d', total), ',', '.') AS total_texto,
       replace(printf('%.1f%%', {_percent("ativos", "total")}), '.', ',') AS pct_texto
FROM (SELECT *, CAST(sum(ativos) OVER () AS BIGINT) AS total FROM ({_ACTIVITY_TOTALS}))
"""

DASHBOARD_HEADLINES = f"""
WITH counts AS (FROM ({aggregates.STATUS_COUNTS}) WHERE {_SECTORS}),
cohorts AS (SELECT ano_abertura, {_percent("sum(ativas)", "sum(abertas)")} AS pct
            FROM ({_COHORTS}) WHERE {_STATES} AND {_SECTORS} GROUP BY ano_abertura)
SELECT 'total' AS indicador, CAST(NULL AS VARCHAR) AS texto,
       CAST({_sum("estabelecimentos", _STATES)} AS DOUBLE) AS valor FROM counts
UNION ALL SELECT 'ativos', NULL, {_sum("estabelecimentos", _STATES)} FROM counts WHERE {_IS_ACTIVE}
UNION ALL SELECT 'sobrevivencia', NULL, coalesce(max(pct), 0) FROM cohorts WHERE ano_abertura = 2016
UNION ALL SELECT 'aberturas', NULL, {_sum("aberturas", "year(mes) = 2025")}
    FROM ({_MONTHS}) WHERE {_STATES} AND {_SECTORS}
UNION ALL SELECT 'saldo', NULL, {_sum("aberturas - baixas", "year(mes) BETWEEN 2010 AND 2025")}
    FROM ({aggregates.MONTHLY_FLOWS}) WHERE {_STATES} AND {_SECTORS}
UNION ALL SELECT 'meia_vida', NULL, min(ano_abertura) FROM cohorts
    WHERE ano_abertura >= 2010 AND pct >= 50
UNION ALL SELECT 'uf_lider', first(uf ORDER BY n DESC, uf), max(n)
    FROM (SELECT uf, sum(estabelecimentos) AS n FROM counts
          WHERE uf IS NOT NULL AND {_IS_ACTIVE} GROUP BY uf)
UNION ALL SELECT 'municipio_lider', first(rotulo ORDER BY ativos DESC, municipio_nome, uf),
    max(ativos) FROM ({_LABELLED_MUNICIPALITIES}) WHERE {_STATES}
UNION ALL SELECT 'nome_lider', max(rotulo), max(ativos) FROM ({TOP_TRADE_NAMES}) WHERE posicao = 1
UNION ALL SELECT 'mais_antiga', max(razao_social), max(fundacao)
    FROM ({OLDEST_COMPANIES}) WHERE posicao = 1
"""
