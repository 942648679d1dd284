"""Row counts and column statistics across multiple tables, for job summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct

from firmscope.frames import create_literal_df, union_all
from firmscope.functions.numbers import total


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (`linhas`) and control `total` of each table, including empty tables.

    The control total sums the table's last bigint column, and is null if there is no such column.
    """
    measure_dfs, default_rows = [], []
    for name, df in tables.items():
        bigint_cols = [column for column, dtype in df.dtypes if dtype == "bigint"]
        measure = col(bigint_cols[-1]) if bigint_cols else lit(None).cast("bigint")
        measure_dfs.append(
            df.select(lit(name), lit(1), measure).toDF("tabela", "linhas", "total")
        )
        default_rows.append((name, 0, 0 if bigint_cols else None))
    defaults_df = create_literal_df(
        measure_dfs[0].sparkSession,
        default_rows,
        "tabela string, linhas int, total bigint",
    )
    return (
        union_all([*measure_dfs, defaults_df])
        .groupBy("tabela")
        .agg(F.sum("linhas").alias("linhas"), F.sum("total").alias("total"))
    )


def column_layout(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's table, 1-based position, name and type, plus the table's row count."""
    row_counts_df = table_sizes(tables).drop("total")
    columns = [
        (name, position, column, dtype)
        for name, df in tables.items()
        for position, (column, dtype) in enumerate(df.dtypes, start=1)
    ]
    schema = "tabela string, posicao bigint, coluna string, tipo string"
    return create_literal_df(row_counts_df.sparkSession, columns, schema).join(
        row_counts_df, "tabela"
    )


def column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for every column, including those of empty tables."""
    columns = [(name, *column) for name, df in tables.items() for column in df.dtypes]

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        """Unpivot to (column ID, value) rows. Integer IDs are cheaper to shuffle than names."""
        entries = (
            struct(
                lit(column_id).alias("number"),
                col(column).cast("string").alias("valor"),
            )
            for column_id, (table, column, _) in enumerate(columns)
            if table == name
        )
        return df.select(inline(array(*entries)))

    stats_df = (
        union_all(unpivot(*table) for table in tables.items())
        .groupBy("number", "valor")
        .count()
        .groupBy("number")
        .agg(
            total("count").alias("linhas"),
            total("count", isnull("valor")).alias("nulos"),
            count("valor").alias("distintos"),
        )
    )
    metadata_df = create_literal_df(
        stats_df.sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "number int, tabela string, coluna string, tipo string",
    )
    return metadata_df.join(stats_df, "number", "left").drop("number").fillna(0)


def reconcile_load_counts(
    before_dfs: Mapping[str, DataFrame], after_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's rows before and after a load, and distinct keys in its first column."""
    old_counts_df = table_sizes(before_dfs).select(
        "tabela", col("linhas").alias("linhas_antes")
    )
    key_dfs = {name: df.select(df.columns[0]) for name, df in after_dfs.items()}
    new_counts_df = column_statistics(key_dfs).select(
        "tabela", col("linhas").alias("linhas_depois"), col("distintos").alias("chaves")
    )
    return old_counts_df.join(new_counts_df, "tabela")
