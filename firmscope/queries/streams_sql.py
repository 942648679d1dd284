"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from firmscope.queries.aggregates_sql import FLOW_EVENTS
from firmscope.queries.changes_sql import LATEST_DELIVERIES, TYPED_DELIVERIES
from firmscope.queries.marts_sql import parse_date_sql

LIVE_MONTHLY_FLOWS = f"""
SELECT mes, uf, setor, count(opening) AS aberturas, count(closure) AS baixas
FROM ({FLOW_EVENTS}) GROUP BY mes, uf, setor
"""

CURRENT_STATUS = f"""
SELECT cnpj, remessa, entrega_id, situacao, data_situacao, entregas
FROM ({LATEST_DELIVERIES}) NATURAL JOIN
     (SELECT cnpj, count(DISTINCT entrega_id) AS entregas FROM ({TYPED_DELIVERIES}) GROUP BY cnpj)
"""

DELIVERY_QUALITY = f"""
SELECT dia, remessa, count(*) AS entregas, count(*) FILTER (dia > released + 7) AS atrasadas,
       count(*) - count(started) AS sem_data,
       count(*) FILTER (activity NOT IN (SELECT codigo FROM cnaes) AND activity IS NOT NULL)
           AS cnae_orfao
FROM (SELECT DISTINCT entrega_id, remessa, cnae_fiscal_principal AS activity,
             CAST(make_timestamp(epoch_us(recebido_em)) AS DATE) AS dia,
             if(remessa LIKE '____-__-__', {parse_date_sql("replace(remessa, '-', '')")}, NULL)
                 AS released,
             {parse_date_sql("data_inicio_atividade")} AS started
      FROM atualizacoes)
GROUP BY dia, remessa
"""
