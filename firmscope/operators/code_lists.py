"""Lookup joins between large tables and the registry's code lists.

Loads are append-only, so a code list may contain duplicate rows. Every join here deduplicates the
list first, so duplicates never fan out the large side. No broadcast hints are used: Spark
broadcasts a list if its measured size is below the session threshold, and shuffles otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

# Row multiplicity. Summing it gives the row count of the same join without deduplication.
WEIGHT = "peso"


def join_weighted(
    df: DataFrame, code_list: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join a deduplicated code list, multiplying `WEIGHT` by each entry's occurrence count."""
    deduplicated = code_list.groupBy(code_list.columns).agg(count("*").alias("copies"))
    weight = coalesce("copies", lit(1))
    if WEIGHT in df.columns:
        weight *= col(WEIGHT)
    return (
        df.join(deduplicated, join_key, how).withColumn(WEIGHT, weight).drop("copies")
    )


def with_sector(df: DataFrame, activities: DataFrame, how: str = "left") -> DataFrame:
    """Add `setor` and `WEIGHT` by joining on `cnae`. Unmatched codes default to a null sector."""
    return join_weighted(df, activities.select("cnae", "setor"), "cnae", how)


def with_description(
    df: DataFrame, column: str, code_list: DataFrame, alias: str
) -> DataFrame:
    """Look up `column` in a staged code list and add its minimum description as `alias`."""
    labels = code_list.groupBy(col("codigo").alias(column)).agg(
        F.min("descricao").alias(alias)
    )
    return df.join(labels, column, "left")


def with_listed_flag(
    df: DataFrame, column: str, code_list: DataFrame, alias: str
) -> DataFrame:
    """Add a boolean `alias` indicating whether the value of `column` is in a staged code list."""
    lookup = code_list.select(
        col("codigo").alias(column), lit(True).alias(alias)
    ).distinct()
    return df.join(lookup, column, "left").withColumn(alias, col(alias).isNotNull())
