"""End-to-end jobs from landed archives or staging tables to published reports, with summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from firmscope import schemas
from firmscope.frames import union_all
from firmscope.operators.selection import Selection
from firmscope.plans import build
from firmscope.plans.dashboard import refresh_dashboard, build_report_from_warehouse
from firmscope.plans.refresh import (
    refresh_deliveries,
    refresh_release,
    summarize_warehouse,
)
from firmscope.profiling import table_sizes
from firmscope.queries.defaults import (
    AS_OF,
    DEFAULT_SELECTION,
    STAGED_RELEASE,
    UPDATED_AS_OF,
    create_temp_warehouse,
)
from firmscope.sources.exports import manifest_entries, read_manifest
from firmscope.sources.inputs import input_path, read_input, read_inputs
from firmscope.sources.warehouse import Warehouse


def build_temp_warehouse(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> Warehouse:
    """Build the marts and aggregates from the input tables in a temporary warehouse."""
    warehouse = create_temp_warehouse(spark)
    sources = [source for source, _ in build.MART_SOURCES.values()]
    build.build_marts(warehouse, as_of, read_inputs(spark, folder, sources))
    return warehouse


def build_and_publish_export(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> str:
    """Build and export the aggregates of the input tables, and return the export path."""
    warehouse = build_temp_warehouse(spark, folder, as_of)
    return build.export_aggregates(warehouse, release=STAGED_RELEASE, today=as_of)


def release_refresh(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Run the full monthly refresh on the landed archives and list the tables written."""
    warehouse = create_temp_warehouse(spark)
    refresh_release(input_path(folder, "arquivos"), warehouse, as_of=as_of)
    return summarize_warehouse(warehouse)


def build_marts(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Write the four marts and eleven aggregates, and return row counts and control totals."""
    warehouse = build_temp_warehouse(spark, folder, as_of)
    return table_sizes(build.read_marts(warehouse) | build.read_aggregates(warehouse))


def export_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the aggregates and return the manifest entry for each."""
    return manifest_entries(
        read_manifest(spark, build_and_publish_export(spark, folder))
    )


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the aggregates and return the manifest as one row, with counts serialized as JSON."""
    manifest_df = read_manifest(spark, build_and_publish_export(spark, folder))
    return manifest_df.withColumn("agregados", to_json("agregados"))


def dashboard_headlines(
    spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Publish the aggregates, write the dashboard tables, and return the ten headline KPIs."""
    export_path = build_and_publish_export(spark, folder)
    return refresh_dashboard(
        export_path, create_temp_warehouse(spark), selection
    ).headlines()


def delivery_refresh(
    spark: SparkSession, folder: str, as_of: date = UPDATED_AS_OF
) -> DataFrame:
    """Publish the aggregates, apply the deliveries, and compare the initial and updated exports."""
    warehouse = build_temp_warehouse(spark, folder)
    initial_export_path = build.export_aggregates(
        warehouse, release=STAGED_RELEASE, today=AS_OF
    )
    refresh_deliveries(
        warehouse, read_input(spark, folder, "atualizacoes"), as_of=as_of
    )
    export_path = warehouse.export_folder
    published_tables = {
        name: spark.read.schema(schema).parquet(f"{export_path}/{name}.parquet")
        for name, schema in schemas.AGGREGATES.items()
    }
    return (
        manifest_entries(read_manifest(spark, initial_export_path))
        .select("agregado", col("linhas").alias("linhas_antes"))
        .join(
            table_sizes(published_tables).withColumnRenamed("tabela", "agregado"),
            "agregado",
        )
        .join(
            manifest_entries(read_manifest(spark, export_path)).drop("linhas"),
            "agregado",
        )
    )


def stored_reports(
    spark: SparkSession, folder: str, as_of: date = UPDATED_AS_OF
) -> DataFrame:
    """Build five reports from an updated warehouse's stored aggregates, in long format."""
    warehouse = build_temp_warehouse(spark, folder)
    refresh_deliveries(
        warehouse, read_input(spark, folder, "atualizacoes"), as_of=as_of
    )

    def unpivot_report(name: str, key: str | None = None) -> DataFrame:
        report_df = build_report_from_warehouse(warehouse, name, as_of)
        item_col = (col(key) if key else lit(None)).cast("string").alias("item")
        value_cols = [
            col(column).cast("double") for column in report_df.columns if column != key
        ]
        wide_df = report_df.select(lit(name).alias("relatorio"), item_col, *value_cols)
        return wide_df.unpivot(["relatorio", "item"], None, "medida", "valor")

    kpi_dfs = map(
        unpivot_report, ["kpi_stock", "kpi_year_openings", "kpi_cohort_survival"]
    )
    return union_all(
        [
            *kpi_dfs,
            unpivot_report("net_balance", "mes"),
            unpivot_report("fact_rollup", "uf"),
        ]
    )
