"""Machine learning queries. Each writes its model output along with an evaluation report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmscope.models import forecast, sector_names, segments, survival
from firmscope.plans.learn import ModelResult, write_with_report
from firmscope.queries.analyses import sector_mix
from firmscope.queries.defaults import create_temp_warehouse, resolve_as_of_date
from firmscope.queries.marts import companies, dated_establishments, dim_activity
from firmscope.sources.inputs import read_input
from firmscope.sources.scratch import Store, workspace
from firmscope.sources.warehouse import Warehouse


def _run_survival_model(
    spark: SparkSession, folder: str, as_of: date, store: Store
) -> DataFrame:
    dated_df = dated_establishments(spark, folder)
    activities_df = dim_activity(spark, folder)
    features_df = survival.company_features(
        dated_df, companies(spark, folder), activities_df, as_of
    )
    return survival.predict_survival(features_df, store)


def _run_forecast_model(
    spark: SparkSession, folder: str, as_of: date, store: Store
) -> DataFrame:
    return forecast.forecast_openings(
        dated_establishments(spark, folder), as_of.year - 1, store
    )


def _run_segmentation_model(
    spark: SparkSession, folder: str, as_of: date, store: Store
) -> DataFrame:
    return segments.segment_municipalities(sector_mix(spark, folder), store=store)


def _run_sector_model(
    spark: SparkSession, folder: str, as_of: date, store: Store
) -> DataFrame:
    staged_df = read_input(spark, folder, "estabelecimentos")
    named_df = sector_names.named_establishments(staged_df, dim_activity(spark, folder))
    return sector_names.predict_sectors(named_df, store=store)


# Maps each model name to its training and evaluation functions.
MODELS = {
    "survival": (_run_survival_model, survival.survival_quality),
    "forecast": (_run_forecast_model, forecast.forecast_quality),
    "segments": (_run_segmentation_model, segments.segment_profiles),
    "sectors": (_run_sector_model, sector_names.sector_accuracy),
}


def train_model(
    name: str, folder: str, warehouse: Warehouse, as_of: date | None = None
) -> ModelResult:
    """Train one of the `MODELS`, persisting only its output and report to `warehouse`."""
    run_model, evaluate = MODELS[name]
    cutoff = resolve_as_of_date(warehouse.spark, folder, as_of)
    with workspace(warehouse.spark, name) as scratch:
        output_df = run_model(warehouse.spark, folder, cutoff, scratch.store)
        return write_with_report(warehouse, name, output_df, evaluate)


def survival_model(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Predict the probability that each company is still active, and report test set metrics."""
    result = train_model("survival", folder, create_temp_warehouse(spark), as_of)
    return result.output.select("cnpj_basico", "teste", "ativa", "probabilidade")


def openings_forecast(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return last year's forecast and actual openings by state and month, and report the error."""
    result = train_model("forecast", folder, create_temp_warehouse(spark), as_of)
    return result.output.select("uf", "mes", "aberturas", "previsao")


def municipality_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster municipalities into five segments by sector mix, and report each one's profile."""
    result = train_model("segments", folder, create_temp_warehouse(spark))
    return result.output.select("municipio", "ativos", "segmento", "distancia")


def sector_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the sector from each trade name, and report test set accuracy."""
    return train_model("sectors", folder, create_temp_warehouse(spark)).output
