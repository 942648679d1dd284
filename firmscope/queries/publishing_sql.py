"""DuckDB SQL for the build and export job summaries."""

from firmscope.queries import aggregates_sql as aggregates
from firmscope.queries import reports_sql as reports
from firmscope.queries.changes_sql import MERGED_ESTABLISHMENTS, after_deliveries
from firmscope.queries.defaults import AS_OF, STAGED_RELEASE, UPDATED_AS_OF
from firmscope.queries.quality_sql import ROW_COUNTS

# Maps each aggregate table to its query and the column summed for its control total.
AGGREGATE_TABLES = {
    "agg_abertura_mensal": (aggregates.MONTHLY_OPENINGS, "aberturas"),
    "agg_situacao": (aggregates.STATUS_COUNTS, "estabelecimentos"),
    "agg_atividades_ativas": (aggregates.ACTIVE_BY_ACTIVITY, "ativos"),
    "agg_saldo_mensal": (aggregates.MONTHLY_FLOWS, "baixas"),
    "agg_sobrevivencia": (aggregates.COHORT_SURVIVAL, "ativas"),
    "agg_municipios": (aggregates.ACTIVE_BY_MUNICIPALITY, "ativos"),
    "agg_fato_empresas": (aggregates.FACT_SUMMARY, "quantidade"),
    "agg_nomes_fantasia": (aggregates.TRADE_NAME_COUNTS, "ativos"),
    "agg_dominios_email": (aggregates.EMAIL_DOMAINS, "contas"),
    "agg_mais_antigas": (aggregates.OLDEST_ACTIVE, None),
    "agg_capital_setor": (aggregates.MEDIAN_CAPITAL, "empresas"),
}


def _table_size_sql(table_name: str, query: str, measure: str | None) -> str:
    total = f"coalesce(sum({measure}), 0)" if measure else "NULL"
    return f"""
SELECT '{table_name}' AS tabela, count(*) AS linhas, CAST({total} AS BIGINT) AS total FROM ({query})
"""


_AGGREGATE_SIZES = "UNION ALL".join(
    _table_size_sql(name, *spec) for name, spec in AGGREGATE_TABLES.items()
)

_MANIFEST_HEADER = f"""
'{AS_OF}' AS gerado_em, '{STAGED_RELEASE}' AS remessa,
(SELECT count(*) FROM estabelecimentos) AS estabelecimentos_carregados
"""

BUILT_TABLE_SIZES = (
    f"{_AGGREGATE_SIZES} UNION ALL SELECT tabela, linhas, NULL FROM ({ROW_COUNTS})"
)

MANIFEST_ENTRIES = f"""
SELECT tabela AS agregado, linhas, {_MANIFEST_HEADER} FROM ({_AGGREGATE_SIZES})
"""

MANIFEST = f"""
SELECT {_MANIFEST_HEADER},
       '{{' || string_agg(printf('"%s":%d', tabela, linhas), ',' ORDER BY tabela) || '}}'
           AS agregados
FROM ({_AGGREGATE_SIZES})
"""

REFRESHED_EXPORT = f"""
SELECT tabela AS agregado, first.linhas AS linhas_antes, second.linhas, second.total,
       '{UPDATED_AS_OF}' AS gerado_em, mart.*
FROM ({_AGGREGATE_SIZES}) first JOIN ({after_deliveries(_AGGREGATE_SIZES)}) second USING (tabela),
     (SELECT coalesce(max(remessa), '{STAGED_RELEASE}') AS remessa,
             count(*) AS estabelecimentos_carregados FROM ({MERGED_ESTABLISHMENTS})) mart
"""


def _unpivot_measures_sql(
    report_name: str, query: str, item_expr: str, *measures: str
) -> str:
    return f"""
SELECT '{report_name}' AS relatorio, CAST({item_expr} AS VARCHAR) AS item, unnest({list(measures)}) AS medida,
       CAST(unnest([{", ".join(measures)}]) AS DOUBLE) AS valor
FROM ({after_deliveries(query)})
"""


_OPENED_THIS_YEAR = f"""
SELECT uf, sum(quantidade) AS quantidade FROM ({aggregates.FACT_SUMMARY})
WHERE ano_abertura = {UPDATED_AS_OF.year} GROUP BY uf
"""

REPORT_FIGURES = "UNION ALL".join(
    [
        _unpivot_measures_sql(
            "kpi_stock", reports.KPI_STOCK, "NULL", "total", "ativos", "pct"
        ),
        _unpivot_measures_sql(
            "kpi_year_openings",
            reports.KPI_YEAR_OPENINGS,
            "NULL",
            "aberturas",
            "por_dia_util",
        ),
        _unpivot_measures_sql(
            "kpi_cohort_survival", reports.KPI_COHORT_SURVIVAL, "NULL", "pct"
        ),
        _unpivot_measures_sql(
            "net_balance", reports.NET_BALANCE, "mes", "aberturas", "baixas", "saldo"
        ),
        _unpivot_measures_sql("fact_rollup", _OPENED_THIS_YEAR, "uf", "quantidade"),
    ]
)
