"""Ingestion of landed archives: release listing, routing, extraction, scanning and loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmscope.plans.load import load_release
from firmscope.plans.snapshots import scan_release
from firmscope.queries.defaults import create_temp_warehouse
from firmscope.sources import archives, files, landing
from firmscope.sources.inputs import input_path
from firmscope.sources.landing import ALL_FILES, FileRequest
from firmscope.sources.scratch import new_scratch_path, workspace


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing zone files from the `arquivos` input table."""
    return landing.read_landing(spark, input_path(folder, "arquivos"))


def list_releases(
    spark: SparkSession, folder: str, release: str | None = None
) -> DataFrame:
    """List the landed releases and flag the one to load: `release` if given, else the latest."""
    return landing.list_releases(landed_files(spark, folder), release)


def route_files(
    spark: SparkSession, folder: str, request: FileRequest = ALL_FILES
) -> DataFrame:
    """Map the latest release's expected and landed files to their target tables."""
    return landing.route_files(landed_files(spark, folder), request=request)


def extract_archives(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Extract the archives of all releases to UTF-8 CSV files and return the status of each."""
    archives_df = landing.landed_archives(landed_files(spark, folder))
    return archives.extract_archives(
        archives_df, destination or new_scratch_path(spark, "csv")
    )


def zipped_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Read establishment records from the latest release, logging and skipping invalid archives."""
    return scan_release(landed_files(spark, folder), "estabelecimentos").rows


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest release and report each file as loaded, missing or failed."""
    return load_release(
        landed_files(spark, folder), create_temp_warehouse(spark)
    ).report


def load_extracted_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the latest release, load the CSV files, and list each with its control totals."""
    landed_df = landed_files(spark, folder)
    release = landing.resolve_release(landed_df)
    with workspace(spark, "csv") as scratch:
        extract_path = scratch.new_path()
        # Write a marker file so the release is detected even if no archive can be extracted.
        files.write_text(spark, f"{extract_path}/{release}/_EXTRACTED", "")
        archives.extract_archives(
            landing.landed_archives(landed_df, release),
            extract_path,
            scratch.new_path(),
        )
        result = load_release(
            landing.read_release(spark, extract_path, release),
            create_temp_warehouse(spark),
            request=FileRequest(extracted=True),
            control_totals=True,
        )
    return result.report.filter(col("status") != archives.SKIPPED).drop("detalhe")
