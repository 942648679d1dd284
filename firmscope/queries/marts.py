"""The four typed marts, read from a warehouse if present or else built from the staging tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from firmscope import codes
from firmscope.frames import add_pushdown_barrier
from firmscope.operators.aggregates import opened_between
from firmscope.operators.marts import is_active
from firmscope.plans.build import MART_SOURCES
from firmscope.schemas import DELIVERY_ORDER
from firmscope.sources.inputs import read_input
from firmscope.sources.warehouse import Warehouse


def _get_mart(
    spark: SparkSession, folder: str, name: str, predicate: Column | None = None
) -> DataFrame:
    """Read or build a mart. `predicate` filters raw staged rows only, enabling Parquet pushdown."""
    if (mart := Warehouse(spark, folder).mart(name)).exists():
        return mart.read().drop(*DELIVERY_ORDER)
    source, transform = MART_SOURCES[name]
    staged_df = read_input(spark, folder, source)
    return transform(staged_df if predicate is None else staged_df.filter(predicate))


def dim_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity codes with their division and sector."""
    return _get_mart(spark, folder, "dim_cnae")


def dim_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Return municipality codes with their names."""
    return _get_mart(spark, folder, "dim_municipio")


def companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return companies with cleaned names, numeric capital and decoded size."""
    return _get_mart(spark, folder, "empresas")


def establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments with full identifiers, decoded status and parsed dates."""
    return _get_mart(spark, folder, "estabelecimentos")


def active_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active establishments."""
    active_values = next(
        entry for entry in codes.STATUSES.items() if codes.ACTIVE in entry
    )
    predicate = col("situacao_cadastral").isin(*active_values)
    return _get_mart(spark, folder, "estabelecimentos", predicate).filter(is_active())


def dated_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments with a pushdown barrier so filters do not reparse the start date."""
    return add_pushdown_barrier(establishments(spark, folder), "data_inicio")


def opened_establishments(
    spark: SparkSession, folder: str, first: date, last: date
) -> DataFrame:
    """Return establishments opened between `first` and `last`, inclusive."""
    predicate = col("data_inicio_atividade").between(
        f"{first:%Y%m%d}", f"{last:%Y%m%d}"
    )
    df = add_pushdown_barrier(
        _get_mart(spark, folder, "estabelecimentos", predicate), "data_inicio"
    )
    return opened_between(df, first, last)


def all_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the four marts keyed by warehouse table name."""
    return {
        "dim_cnae": dim_activity(spark, folder),
        "dim_municipio": dim_municipality(spark, folder),
        "empresas": companies(spark, folder),
        "estabelecimentos": establishments(spark, folder),
    }
