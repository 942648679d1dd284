"""End-to-end jobs: the monthly refresh from landed archives to export, and interim updates."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from firmscope.frames import union_all
from firmscope.plans import build
from firmscope.plans.load import (
    LoadResult,
    create_staging_tables,
    load_release,
    read_staging,
)
from firmscope.plans.updates import upsert_establishments
from firmscope.profiling import table_sizes
from firmscope.sources.exports import read_export
from firmscope.sources.landing import read_release
from firmscope.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The load result, the stored data quality metrics, and the path of the new export."""

    load: LoadResult
    quality: DataFrame
    export_path: str


def refresh_release(
    landing_path: str,
    warehouse: Warehouse,
    release: str | None = None,
    as_of: date | None = None,
) -> RefreshResult:
    """Load a release (default: latest), then rebuild the marts, run quality checks and export.

    Every step fully overwrites its output, so the job is safe to rerun after any interruption.
    Rejected files are flagged in the load result and do not stop the later steps.
    """
    as_of = as_of or date.today()
    landing = read_release(warehouse.spark, landing_path, release)
    create_staging_tables(warehouse)
    load_result = load_release(landing, warehouse, release, replace=True)
    build.build_marts(warehouse, as_of)
    quality_df = build.check_marts(warehouse)
    export_path = build.export_aggregates(
        warehouse, release=load_result.release, today=as_of
    )
    return RefreshResult(load_result, quality_df, export_path)


def refresh_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    export_folder: str | None = None,
    as_of: date | None = None,
) -> str:
    """Upsert deliveries, rebuild and export the aggregates for `as_of`, and return the export path.

    Rankings and medians cannot be updated incrementally, so all aggregates are recomputed from the
    marts without reading staging. The manifest records the latest merged release, falling back to
    the previous manifest's release. Like the monthly job, it is safe to rerun if interrupted.
    """
    folder = export_folder or warehouse.export_folder
    as_of = as_of or date.today()
    upsert_establishments(warehouse, deliveries)
    build.build_aggregates(warehouse, as_of)
    merged_df = warehouse.mart("estabelecimentos").read()
    release, establishment_count = merged_df.agg(F.max("remessa"), count("*")).first()
    if release is None:
        previous_manifest = read_export(
            warehouse.spark, folder, names=()
        ).manifest.first()
        release = previous_manifest and previous_manifest.remessa
    return build.export_aggregates(
        warehouse, folder, release, as_of, establishment_count
    )


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count and control total of every staging table, mart and aggregate."""
    layers = {
        "staging": read_staging(warehouse),
        "marts": build.read_marts(warehouse) | build.read_aggregates(warehouse),
    }
    return union_all(
        table_sizes(tables).select(lit(layer).alias("camada"), "*")
        for layer, tables in layers.items()
    )
