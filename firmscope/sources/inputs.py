"""Batch and streaming readers for input tables, each a Parquet file or dataset `NAME.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from firmscope import schemas
from firmscope.sources import files
from firmscope.sources.tables import Table
from firmscope.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    **schemas.STAGING,
    "atualizacoes": schemas.DELIVERIES,
    "arquivos": schemas.LANDED_FILES,
}


def input_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table. If `folder` is a warehouse, read from its staging tables."""
    if (
        table in schemas.STAGING
        and (staging := Warehouse(spark, folder).staging(table)).exists()
    ):
        return staging.read()
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(folder, table))


def read_inputs(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    return {table: read_input(spark, folder, table) for table in tables}


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark ignores files over a week late."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a folder that receives new files over time."""
    if Table(spark, path).exists():
        raise ValueError(
            f"{path} is a stored table; `follow_staging` streams its batches"
        )
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_stream_reader(spark, schema, files_per_batch).parquet(path)


def stream_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return stream_parquet(spark, input_path(folder, table), INPUT_SCHEMAS[table])
