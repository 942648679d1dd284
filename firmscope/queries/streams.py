"""Queries that run a streaming job over all available input and read its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmscope.queries.defaults import create_temp_warehouse, resolve_as_of_date
from firmscope.queries.marts import dim_activity
from firmscope.sources.inputs import input_path, read_input, stream_input
from firmscope.sources.warehouse import Warehouse
from firmscope.streaming import archive_load, deliveries, flows


def archive_load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed archives into per-release staging and return load totals per table."""
    warehouse = create_temp_warehouse(spark)
    archive_load.start_archive_load(
        input_path(folder, "arquivos"), warehouse
    ).awaitTermination()
    return archive_load.load_totals(archive_load.archive_log(warehouse).read())


def live_monthly_flows(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate the establishment stream into monthly openings and closures by state and sector."""
    warehouse = create_temp_warehouse(spark)
    staging = Warehouse(spark, folder).staging("estabelecimentos")
    job_args = (
        dim_activity(spark, folder),
        warehouse,
        resolve_as_of_date(spark, folder, as_of),
    )
    if staging.exists():
        query = flows.follow_staging(staging, *job_args)
    else:
        query = flows.start_monthly_flows(
            stream_input(spark, folder, "estabelecimentos"), *job_args
        )
    query.awaitTermination()
    return flows.live_flows(warehouse).read()


def current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Process the delivery stream and return each establishment's current status."""
    warehouse = create_temp_warehouse(spark)
    deliveries_df = stream_input(spark, folder, "atualizacoes")
    deliveries.start_current_status(deliveries_df, warehouse).awaitTermination()
    return deliveries.current_status(warehouse).read()


def delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count late arrivals, missing start dates and orphan activity codes per delivery day."""
    warehouse = create_temp_warehouse(spark)
    deliveries_df = stream_input(spark, folder, "atualizacoes")
    cnaes_df = read_input(spark, folder, "cnaes")
    deliveries.start_delivery_quality(
        deliveries_df, cnaes_df, warehouse
    ).awaitTermination()
    return deliveries.delivery_quality(warehouse).read()
