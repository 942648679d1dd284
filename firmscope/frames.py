"""General-purpose DataFrame helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_KEYS = 500_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the partition count is below default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def broadcast_if_small(
    keys_df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` is at most `max_rows`.

    Otherwise Spark picks the join strategy. Its estimates use file sizes, which overstate the size
    of a small dataset written by many tasks.
    """
    return broadcast(keys_df) if row_count <= max_rows else keys_df


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on an expensive derived column so it is evaluated once per row.

    To push a filter down, Spark inlines the column's expression into every comparison. A generator
    prevents this, while filters on other columns are still pushed down. The data is unchanged.
    """
    return df.withColumn(column, explode(array(column)))


def explode_range(count: Column | str) -> Column:
    """Generate one row per integer from 0 to `count` - 1, e.g. to replicate rows across salts."""
    return explode(sequence(lit(0), greatest(count, lit(1)) - 1))


def asc_nulls_last_order(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions: `measure` descending, then tie-breakers ascending, nulls last."""
    return [desc(measure), *asc_nulls_last_order(*tie_breakers)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `posicao`. The limit runs before the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(row_number.alias("posicao"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `posicao`.

    Spark applies the limit map-side before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("posicao", row_number).where(col("posicao") <= k)
    return top_df.withColumn("posicao", col("posicao").cast("bigint"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the `order_by` columns, treating null as lowest."""
    values = struct(*(column for column in df.columns if column not in keys))
    latest_df = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("latest"))
    return latest_df.select(*keys, "latest.*")
