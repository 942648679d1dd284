"""Read and compare releases directly from their archives, without loading them into staging."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, try_divide

from firmscope.functions.numbers import total
from firmscope.operators import changes
from firmscope.sources.archives import ARCHIVE_KEY, FAILED, validate_archives, unpack
from firmscope.sources.landing import landed_archives, latest_releases, resolve_release
from firmscope.sources.scratch import materialized, workspace


class ArchiveScanResult(NamedTuple):
    """Rows derived from the valid archives, plus the rejected archives and their errors."""

    rows: DataFrame
    rejected: DataFrame


def scan_release(
    landing: DataFrame, table: str, release: str | None = None
) -> ArchiveScanResult:
    """Read a table from a release (default: latest), with the archive name as the first column."""
    records_df, rejected_df = _read_table(
        landed_archives(landing, resolve_release(landing, release)), table
    )
    return ArchiveScanResult(records_df.drop("remessa"), rejected_df)


def diff_latest_releases(landing: DataFrame) -> ArchiveScanResult:
    """Diff the establishments of the two latest releases, treating a missing release as empty."""
    releases = latest_releases(landing, 2)
    archives_df = landed_archives(landing).filter(col("remessa").isin(releases))
    with workspace(landing.sparkSession, "diff") as scratch:
        records_df, rejected_df = _read_table(
            archives_df, "estabelecimentos", scratch.new_path()
        )
        diff_df = changes.release_diff(records_df, newer=releases[0])
        return ArchiveScanResult(materialized(diff_df), materialized(rejected_df))


def compare_release_volumes(landing: DataFrame) -> DataFrame:
    """Compare valid record counts per table in the two latest releases, as a pre-load dry run.

    A release is a full snapshot, so a table that shrinks or has rejected archives is incomplete,
    and overwriting staging with it would lose rows. `variacao_pct` is null if the previous release
    has no records for the table.
    """
    releases = latest_releases(landing, 2)
    archives_df = landed_archives(landing).filter(col("remessa").isin(releases))
    is_newer = col("remessa") == releases[0]
    old_count = col("linhas_antes")
    new_count = col("linhas_depois")
    return (
        validate_archives(archives_df.filter(isnotnull("tabela")))
        .groupBy("tabela")
        .agg(
            count_if(is_newer & (col("status") == FAILED)).alias("arquivos_erro"),
            total("linhas", ~is_newer).alias("linhas_antes"),
            total("linhas", is_newer).alias("linhas_depois"),
        )
        .withColumn(
            "variacao_pct", try_divide(100.0 * (new_count - old_count), old_count)
        )
    )


def _read_table(
    archives_df: DataFrame, table: str, folder: str | None = None
) -> ArchiveScanResult:
    unpacked = unpack(archives_df.filter(col("tabela") == table), folder)
    unpacked.log_rejected()
    return ArchiveScanResult(
        unpacked.records(table), unpacked.rejected.select(*ARCHIVE_KEY, "detalhe")
    )
