"""DuckDB SQL for merges and status histories, each as a full recomputation."""

from firmscope.queries.aggregates_sql import (
    MONTHLY_FLOWS,
    MONTHLY_OPENINGS,
    STATUS_COUNTS,
)
from firmscope.queries.defaults import STAGED_RELEASE, UPDATED_AS_OF
from firmscope.queries.marts_sql import (
    DIM_ACTIVITY,
    ESTABLISHMENTS,
    TODAY,
    typed_establishments,
)

TYPED_DELIVERIES = typed_establishments("atualizacoes", "remessa", "entrega_id")

LATEST_DELIVERIES = f"""
SELECT DISTINCT ON (cnpj) * FROM ({TYPED_DELIVERIES}) WHERE cnpj IS NOT NULL
ORDER BY cnpj, remessa DESC, entrega_id DESC
"""

MERGED_ESTABLISHMENTS = f"""
WITH winners AS (SELECT * EXCLUDE (entrega_id) FROM ({LATEST_DELIVERIES}))
FROM winners UNION ALL SELECT *, NULL FROM ({ESTABLISHMENTS}) ANTI JOIN winners USING (cnpj)
"""

STATUS_MOVEMENT = f"""
SELECT uf, setor, situacao, CAST(sum(old_rows) AS BIGINT) AS antes,
       CAST(sum(new_rows) AS BIGINT) AS depois, depois - antes AS variacao
FROM (SELECT uf, setor, situacao, estabelecimentos AS old_rows, 0 AS new_rows FROM ({STATUS_COUNTS})
      UNION ALL SELECT uf, setor, situacao, 0, 1
      FROM ({MERGED_ESTABLISHMENTS}) NATURAL LEFT JOIN ({DIM_ACTIVITY}))
GROUP BY uf, setor, situacao
"""

_ALL_VERSIONS = f"""
(FROM atualizacoes UNION ALL BY NAME SELECT *, '{STAGED_RELEASE}' AS remessa FROM estabelecimentos)
"""

STATUS_HISTORY = f"""
WITH versions AS (
    SELECT DISTINCT ON (cnpj, remessa) cnpj, remessa, situacao
    FROM ({typed_establishments(_ALL_VERSIONS, "remessa", "entrega_id", "situacao_cadastral")})
    WHERE cnpj IS NOT NULL
    ORDER BY cnpj, remessa, entrega_id DESC NULLS LAST, situacao_cadastral DESC NULLS LAST),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY remessa)
              - row_number() OVER (PARTITION BY cnpj, situacao ORDER BY remessa) AS run
    FROM versions)
SELECT cnpj, min(remessa) AS valido_de,
       lead(min(remessa)) OVER (PARTITION BY cnpj ORDER BY min(remessa)) AS valido_ate, situacao
FROM runs GROUP BY cnpj, situacao, run
"""

STATUS_TRANSITIONS = f"""
WITH periods AS ({STATUS_HISTORY})
SELECT later.valido_de AS remessa, earlier.situacao AS situacao_antes,
       later.situacao AS situacao_depois, count(*) AS estabelecimentos
FROM periods earlier JOIN periods later
     ON earlier.cnpj = later.cnpj AND earlier.valido_ate = later.valido_de
GROUP BY remessa, situacao_antes, situacao_depois
"""

CURRENT_ESTABLISHMENTS = f"""
SELECT DISTINCT ON (cnpj) *, count(*) OVER (PARTITION BY cnpj) - 1 AS descartadas
FROM ({ESTABLISHMENTS}) WHERE cnpj IS NOT NULL
ORDER BY cnpj, data_situacao DESC NULLS LAST, cnpj_basico, eh_matriz, nome_fantasia, situacao,
         data_inicio, cnae, uf, municipio_codigo, email, cep
"""


def after_deliveries(query: str) -> str:
    """Rewrite a query to use the merged establishments and the `UPDATED_AS_OF` date."""
    merged_sql = f"SELECT * EXCLUDE (remessa) FROM ({MERGED_ESTABLISHMENTS})"
    return query.replace(ESTABLISHMENTS, merged_sql).replace(
        TODAY, f"DATE '{UPDATED_AS_OF}'"
    )


_MONTHLY_COUNTS = f"""
SELECT 'agg_abertura_mensal' AS agregado, 'aberturas' AS medida, mes, uf, setor, aberturas AS n
FROM ({MONTHLY_OPENINGS})
UNION ALL SELECT 'agg_saldo_mensal', 'aberturas', mes, uf, setor, aberturas FROM ({MONTHLY_FLOWS})
UNION ALL SELECT 'agg_saldo_mensal', 'baixas', mes, uf, setor, baixas FROM ({MONTHLY_FLOWS})
"""

FLOW_MOVEMENT = f"""
SELECT agregado, medida, mes, uf, setor, CAST(sum(n * (1 - later)) AS BIGINT) AS antes,
       CAST(sum(n * later) AS BIGINT) AS depois, depois - antes AS variacao
FROM (SELECT *, 0 AS later FROM ({_MONTHLY_COUNTS})
      UNION ALL SELECT *, 1 FROM ({after_deliveries(_MONTHLY_COUNTS)}))
WHERE n > 0 GROUP BY agregado, medida, mes, uf, setor
"""
