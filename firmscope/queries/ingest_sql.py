"""DuckDB SQL for release listing and file routing. DuckDB cannot read inside the archives."""

_IN_RELEASES = """
SELECT split_part(caminho, '/', 1) AS remessa, octet_length(conteudo) AS size,
       CASE WHEN len(string_split(caminho, '/')) = 2 AND suffix(caminho, '.zip')
            THEN left(split_part(caminho, '/', 2), -4) END AS archive
FROM arquivos WHERE regexp_matches(caminho, '^20[0-9]{2}-[0-9]{2}-[0-9]{2}/')
"""

LIST_RELEASES = f"""
SELECT remessa, count(archive) AS arquivos,
       CAST(sum(if(archive IS NULL, 0, size)) AS BIGINT) AS bytes,
       remessa = max(remessa) OVER () AS mais_recente
FROM ({_IN_RELEASES}) GROUP BY remessa
"""

ROUTE_FILES = f"""
WITH kinds(prefix, grupo, parts) AS (
    VALUES ('Cnaes', 'refs', 1), ('Motivos', 'refs', 1), ('Municipios', 'refs', 1),
           ('Naturezas', 'refs', 1), ('Paises', 'refs', 1), ('Qualificacoes', 'refs', 1),
           ('Empresas', 'empresas', 10), ('Estabelecimentos', 'estabelecimentos', 10),
           ('Socios', 'socios', 10), ('Simples', 'simples', 1)),
expected AS (SELECT if(parts = 1, prefix, prefix || part) AS arquivo, grupo
             FROM (SELECT *, unnest(range(parts)) AS part FROM kinds)),
landed AS (SELECT archive FROM ({_IN_RELEASES})
           QUALIFY remessa = max(remessa) OVER () AND archive IS NOT NULL),
names AS (SELECT coalesce(arquivo, archive) AS arquivo, grupo, archive IS NOT NULL AS presente
          FROM expected FULL JOIN landed ON arquivo = archive)
SELECT arquivo, names.grupo, lower(prefix) AS tabela, presente
FROM names LEFT JOIN kinds ON prefix = regexp_extract(arquivo, '^[A-Za-z]*')
"""
