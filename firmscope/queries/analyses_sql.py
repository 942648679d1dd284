"""DuckDB SQL for the analyses, using naive self-joins and recursion suited to small inputs."""

from firmscope.queries.marts_sql import (
    COMPANIES,
    ESTABLISHMENTS,
    SECTOR_LOOKUP,
    ESTABLISHMENTS_WITH_SECTOR,
    TODAY,
    clean_text_sql,
    parse_date_sql,
    typed_establishments,
)

COMPANY_PROFILE = f"""
WITH registered AS (
    SELECT cnpj_basico, min(razao_social) AS razao_social, max(capital_social) AS capital_social,
           min(descricao) AS natureza
    FROM ({COMPANIES}) LEFT JOIN naturezas ON natureza_juridica = codigo GROUP BY cnpj_basico),
with_sites AS (
    SELECT registered.*, count(DISTINCT cnpj_ordem) AS estabelecimentos,
           count(DISTINCT cnpj_ordem) FILTER (situacao = 'Ativa') AS ativos,
           count(DISTINCT uf) AS ufs, min(data_inicio) AS data_inicio
    FROM registered NATURAL LEFT JOIN ({typed_establishments("estabelecimentos", "cnpj_ordem")})
    GROUP BY ALL)
SELECT *,
       (SELECT count(DISTINCT [nome_socio, cnpj_cpf_socio]) FROM socios
        WHERE socios.cnpj_basico = with_sites.cnpj_basico) AS socios,
       cnpj_basico IN (SELECT cnpj_basico FROM simples WHERE opcao_simples = 'S') AS simples,
       cnpj_basico IN (SELECT cnpj_basico FROM simples WHERE opcao_mei = 'S') AS mei
FROM with_sites
"""

BRANCH_REACH = f"""
WITH sites AS ({ESTABLISHMENTS})
SELECT uf_matriz, uf AS uf_filial, count(*) AS filiais, count(DISTINCT cnpj_basico) AS empresas
FROM (SELECT *, min(uf) FILTER (eh_matriz) OVER (PARTITION BY cnpj_basico) AS uf_matriz FROM sites)
WHERE situacao = 'Ativa' AND NOT eh_matriz GROUP BY uf_matriz, uf
"""

SHARED_EMAILS = f"""
SELECT lower(email) AS email, count(DISTINCT cnpj_basico) AS empresas, count(*) AS estabelecimentos,
       count(DISTINCT municipio_codigo) AS municipios
FROM ({ESTABLISHMENTS}) WHERE situacao = 'Ativa' AND email SIMILAR TO '[^@]+@[^@]+'
GROUP BY 1 HAVING empresas > 1
"""

CLOSURE_SWEEPS = f"""
WITH closures AS (
    SELECT {parse_date_sql("data_situacao_cadastral")} AS dia, motivo_situacao_cadastral AS motivo
    FROM estabelecimentos
    WHERE situacao_cadastral = '08' AND dia BETWEEN DATE '1996-01-01' AND {TODAY}),
days AS (
    SELECT dia, count(*) AS baixas, sum(count(*)) OVER (PARTITION BY year(dia)) AS in_year
    FROM closures GROUP BY dia),
reasons AS (
    SELECT dia, motivo FROM closures WHERE motivo IS NOT NULL GROUP BY dia, motivo
    QUALIFY row_number() OVER (PARTITION BY dia ORDER BY count(*) DESC, motivo) = 1)
SELECT dia, baixas, 100 * baixas / in_year AS pct_ano, motivo,
       (SELECT min(descricao) FROM motivos WHERE codigo = motivo) AS descricao
FROM days NATURAL LEFT JOIN reasons WHERE baixas >= 10 AND 20 * baixas >= in_year
"""

LIFETIME_SURVIVAL = f"""
WITH lives AS (
    SELECT setor, situacao, if(situacao = 'Baixada', data_situacao, {TODAY}) AS ended,
           (ended - data_inicio) // 365 AS idade
    FROM ({ESTABLISHMENTS_WITH_SECTOR})
    WHERE data_inicio >= DATE '1990-01-01' AND ended BETWEEN data_inicio AND {TODAY}),
ages AS (
    SELECT setor, idade,
           CAST(sum(count(*)) OVER (PARTITION BY setor ORDER BY idade DESC) AS BIGINT) AS em_risco,
           count(*) FILTER (situacao = 'Baixada') AS baixas
    FROM lives GROUP BY setor, idade)
SELECT *, product(1 - baixas / em_risco) OVER (PARTITION BY setor ORDER BY idade) AS sobrevivencia
FROM ages
"""

MEI_OPENINGS = f"""
WITH heads AS (
    SELECT uf, CAST(date_trunc('month', data_inicio) AS DATE) AS mes,
           EXISTS (FROM simples WHERE simples.cnpj_basico = sites.cnpj_basico
                   AND {parse_date_sql("data_opcao_mei")} <= last_day(data_inicio)) AS in_regime
    FROM ({ESTABLISHMENTS}) sites
    WHERE eh_matriz AND data_inicio BETWEEN DATE '2009-07-01' AND {TODAY})
SELECT mes, uf, count(*) AS aberturas, count(*) FILTER (in_regime) AS mei,
       100 * mei / aberturas AS pct_mei
FROM heads GROUP BY mes, uf
"""

TAX_REGIME_STOCK = f"""
WITH spells(name, company, entered, exited) AS (
    SELECT 'Simples', cnpj_basico, {parse_date_sql("data_opcao_simples")},
           {parse_date_sql("data_exclusao_simples")} FROM simples
    UNION ALL SELECT 'MEI', cnpj_basico, {parse_date_sql("data_opcao_mei")},
           {parse_date_sql("data_exclusao_mei")} FROM simples),
calendar AS (
    SELECT unnest(['Simples', 'MEI']) AS regime, CAST(month AS DATE) AS mes
    FROM generate_series(DATE '2007-07-01', DATE '2026-07-01', INTERVAL 1 MONTH) months(month))
SELECT regime, mes, count(DISTINCT company) AS optantes
FROM calendar LEFT JOIN spells ON name = regime AND entered <= last_day(mes)
                              AND coalesce(exited, DATE '9999-12-31') > last_day(mes)
GROUP BY regime, mes
"""

_ACTIVITIES_PER_ESTABLISHMENT = f"""
SELECT DISTINCT * FROM (
    SELECT site, main, unnest([main] || [{clean_text_sql("item")} FOR item IN items]) AS cnae
    FROM (SELECT row_number() OVER () AS site, nullif(cnae_fiscal_principal, '') AS main,
                 string_split(coalesce(cnae_fiscal_secundaria, ''), ',') AS items
          FROM estabelecimentos WHERE situacao_cadastral = '02'))
WHERE cnae IS NOT NULL
"""

SECONDARY_ACTIVITY_REACH = f"""
SELECT cnae, setor, count(*) FILTER (cnae = main) AS principal, count(*) - principal AS secundaria
FROM ({_ACTIVITIES_PER_ESTABLISHMENT}) NATURAL LEFT JOIN ({SECTOR_LOOKUP}) GROUP BY cnae, setor
"""

ACTIVITY_PAIRS = f"""
WITH carried AS MATERIALIZED (
    SELECT site, cnae, count(*) OVER (PARTITION BY cnae) AS reach FROM ({_ACTIVITIES_PER_ESTABLISHMENT}))
SELECT a.cnae AS cnae_a, b.cnae AS cnae_b, count(*) AS juntos,
       count(*) * (SELECT count(DISTINCT site) FROM carried) / (a.reach * b.reach) AS lift
FROM carried a JOIN carried b ON a.site = b.site AND a.cnae < b.cnae
GROUP BY a.cnae, b.cnae, a.reach, b.reach
"""

SECTOR_MIX = f"""
SELECT municipio_codigo AS municipio, setor, count(*) AS ativos FROM ({ESTABLISHMENTS_WITH_SECTOR})
WHERE situacao = 'Ativa' AND setor IS NOT NULL AND municipio IN (SELECT codigo FROM municipios)
GROUP BY municipio, setor
"""

LOCAL_SPECIALTIES = f"""
SELECT municipio,
       row_number() OVER (PARTITION BY municipio ORDER BY quociente DESC, setor) AS posicao,
       setor, ativos, quociente
FROM (SELECT *, ativos * sum(ativos) OVER ()
                / (sum(ativos) OVER (PARTITION BY municipio)
                   * sum(ativos) OVER (PARTITION BY setor)) AS quociente
      FROM ({SECTOR_MIX}))
WHERE ativos >= 5 QUALIFY posicao <= 3
"""

PARTNER_MIX = """
SELECT identificador_socio, qualificacao, country AS pais, count(*) AS vinculos,
       count(DISTINCT cnpj_basico) AS empresas
FROM (SELECT cnpj_basico, identificador_socio,
             (SELECT min(descricao) FROM qualificacoes WHERE codigo = qualificacao_socio)
                 AS qualificacao,
             (SELECT min(descricao) FROM paises WHERE codigo = socios.pais) AS country
      FROM socios)
WHERE cnpj_basico IN (SELECT cnpj_basico FROM estabelecimentos
                      WHERE situacao_cadastral = '02' AND identificador_matriz = '1')
GROUP BY identificador_socio, qualificacao, country
"""

# DuckDB measures edit distance in bytes, so map each pair to single-byte characters first.
PARTNER_NAME_MATCHES = f"""
WITH names AS (
    SELECT DISTINCT cnpj_cpf_socio, upper({clean_text_sql("nome_socio")}) AS name FROM socios
    WHERE identificador_socio = '2' AND cnpj_cpf_socio <> ''),
pairs AS (
    SELECT a.cnpj_cpf_socio, a.name AS nome_a, b.name AS nome_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           array_to_string([chr(CAST(code AS INT)) FOR code IN range(1, 128)], '') AS bytes
    FROM names a JOIN names b ON a.cnpj_cpf_socio = b.cnpj_cpf_socio AND a.name < b.name)
SELECT cnpj_cpf_socio, nome_a, nome_b,
       levenshtein(translate(nome_a, letters, bytes), translate(nome_b, letters, bytes))
           AS distancia
FROM pairs WHERE distancia <= 2
"""

_OWNERS = """
SELECT DISTINCT cnpj_basico AS company, left(cnpj_cpf_socio, 8) AS holder FROM socios
WHERE identificador_socio = '1' AND cnpj_cpf_socio SIMILAR TO '[0-9]{14}'
"""

BUSINESS_GROUPS = f"""
WITH RECURSIVE links(a, b) AS (
    FROM ({_OWNERS})
    UNION SELECT cnpj_basico, cnpj_basico FROM socios
    UNION SELECT cnpj_basico, min(cnpj_basico) OVER (PARTITION BY nome_socio, cnpj_cpf_socio)
    FROM socios
    WHERE identificador_socio = '2' AND trim(nome_socio, ' ') <> ''
          AND trim(cnpj_cpf_socio, ' ') <> ''),
neighbours(a, b) AS (FROM links UNION SELECT b, a FROM links),
reached(origin, company) AS (
    (SELECT a, a FROM neighbours GROUP BY a HAVING a <= min(b))
    UNION SELECT origin, b FROM reached JOIN neighbours ON company = a WHERE origin < b)
SELECT company AS cnpj_basico, min(origin) AS grupo,
       count(*) OVER (PARTITION BY min(origin)) AS tamanho
FROM reached GROUP BY company
"""

OWNERSHIP_CHAINS = f"""
WITH RECURSIVE owners AS (FROM ({_OWNERS}) WHERE company <> holder),
paths(path) AS (
    SELECT [company, holder] FROM owners
    UNION ALL SELECT path || [holder] FROM paths JOIN owners ON path[-1] = company
    WHERE NOT list_contains(path, holder)),
chains AS (
    SELECT path[1] AS cnpj_basico, path[-1] AS controladora, min(len(path)) - 1 AS distancia
    FROM paths GROUP BY 1, 2)
SELECT *, controladora NOT IN (SELECT company FROM owners) AS topo,
       [cnpj_basico, controladora] IN (SELECT [controladora, cnpj_basico] FROM chains) AS circular
FROM chains
"""

GROUP_FOOTPRINT = f"""
WITH members AS ({BUSINESS_GROUPS}),
sites AS (
    SELECT grupo,
           count(DISTINCT [cnpj_basico, cnpj_ordem]) FILTER (cnpj_ordem IS NOT NULL) AS sites,
           count(DISTINCT uf) AS states
    FROM members NATURAL JOIN ({typed_establishments("estabelecimentos", "cnpj_ordem")})
    WHERE situacao = 'Ativa' GROUP BY grupo),
capital AS (SELECT cnpj_basico, max(capital_social) AS amount FROM ({COMPANIES}) GROUP BY 1)
SELECT grupo, count(*) AS empresas, coalesce(max(sites), 0) AS ativos,
       coalesce(max(states), 0) AS ufs, sum(amount) AS capital_social
FROM members NATURAL LEFT JOIN sites NATURAL LEFT JOIN capital GROUP BY grupo
"""

SUCCESSOR_COMPANIES = f"""
WITH dates AS (
    SELECT cnpj_basico, min(data_inicio) FILTER (data_inicio <= {TODAY}) AS data_inicio,
           max(data_situacao) FILTER (situacao = 'Baixada' AND data_situacao <= {TODAY})
               AS data_baixa
    FROM ({ESTABLISHMENTS}) WHERE eh_matriz GROUP BY cnpj_basico),
seats AS (
    SELECT DISTINCT dates.*, nome_socio, cnpj_cpf_socio FROM socios NATURAL JOIN dates
    WHERE identificador_socio = '2' AND trim(nome_socio, ' ') <> ''
          AND trim(cnpj_cpf_socio, ' ') <> '')
SELECT DISTINCT ON (old.cnpj_basico) old.cnpj_basico, old.data_baixa, new.cnpj_basico AS sucessora,
       new.data_inicio, new.data_inicio - old.data_baixa AS dias, count(*) AS socios
FROM seats old JOIN seats new USING (nome_socio, cnpj_cpf_socio)
WHERE new.data_inicio > old.data_baixa AND new.cnpj_basico <> old.cnpj_basico
GROUP BY 1, 2, 3, 4 ORDER BY old.cnpj_basico, new.data_inicio, sucessora
"""
