"""Typed marts built from all-string staging tables. Each keeps every row, including duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring

from firmscope import codes
from firmscope.functions.dates import parse_date
from firmscope.functions.identifiers import cnpj
from firmscope.functions.numbers import parse_amount
from firmscope.functions.text import (
    cleaned,
    map_code_to_label,
    empty_as_null,
    map_division_to_sector,
)


def dim_activity(cnaes: DataFrame) -> DataFrame:
    """Build the activity dimension, mapping codes to their division and economic sector."""
    return cnaes.select(
        col("codigo").alias("cnae"),
        col("descricao").alias("cnae_descricao"),
        substring("codigo", 1, 2).alias("divisao"),
    ).withColumn("setor", map_division_to_sector("divisao"))


def dim_municipality(municipios: DataFrame) -> DataFrame:
    """Build the municipality dimension, mapping codes to names."""
    return municipios.select(
        col("codigo").alias("municipio_codigo"),
        col("descricao").alias("municipio_nome"),
    )


def companies(empresas: DataFrame) -> DataFrame:
    """Return companies with a cleaned legal name, numeric share capital and decoded size class."""
    size = map_code_to_label(
        coalesce("porte", lit("")), {**codes.SIZES, "": codes.SIZE_NOT_REPORTED}
    )
    return empresas.select(
        "cnpj_basico",
        cleaned(col("razao_social")).alias("razao_social"),
        "natureza_juridica",
        parse_amount(col("capital_social")).alias("capital_social"),
        size.alias("porte"),
    )


def establishments(estabelecimentos: DataFrame, *extra: str) -> DataFrame:
    """Return establishments with a full identifier, decoded status, parsed dates and cleaned text.

    The `extra` input columns are passed through unchanged.
    """
    return estabelecimentos.select(
        cnpj().alias("cnpj"),
        "cnpj_basico",
        (col("identificador_matriz") == codes.HEAD_OFFICE).alias("eh_matriz"),
        cleaned(col("nome_fantasia")).alias("nome_fantasia"),
        map_code_to_label(col("situacao_cadastral"), codes.STATUSES).alias("situacao"),
        parse_date(col("data_situacao_cadastral")).alias("data_situacao"),
        parse_date(col("data_inicio_atividade")).alias("data_inicio"),
        col("cnae_fiscal_principal").alias("cnae"),
        empty_as_null(col("uf")).alias("uf"),
        col("municipio").alias("municipio_codigo"),
        cleaned(col("correio_eletronico")).alias("email"),
        empty_as_null(col("cep")).alias("cep"),
        *extra,
    )


def is_active() -> Column:
    return col("situacao") == codes.ACTIVE


def is_closed() -> Column:
    return col("situacao") == codes.CLOSED


def is_active_head_office() -> Column:
    return is_active() & col("eh_matriz")
