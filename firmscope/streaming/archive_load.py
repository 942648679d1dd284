"""Exactly-once streaming ingestion of landed archives into a staging layer per release."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from firmscope.schemas import STAGING_COLUMNS
from firmscope.session import run_concurrently
from firmscope.sources.archives import (
    ARCHIVE_KEY,
    FAILED,
    OK,
    FILE_STATUS_SCHEMA,
    unpack,
)
from firmscope.sources.landing import (
    is_file_table,
    landed_archives,
    read_landing,
    stream_landing,
)
from firmscope.sources.scratch import workspace
from firmscope.sources.tables import Table
from firmscope.sources.warehouse import Warehouse
from firmscope.streaming.runner import start_stream

ARCHIVE_LOG = "archive_log"


def archive_log(warehouse: Warehouse) -> Table:
    """Return the log table: one row per processed archive, with the reason if it was rejected."""
    return warehouse.result(ARCHIVE_LOG, FILE_STATUS_SCHEMA)


def start_archive_load(
    landing_path: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    compact_after: int = 32,
) -> StreamingQuery:
    """Stream valid archives into the staging layer of `warehouse.release(...)`; log all archives.

    Each file is read only once, so it must not get its `.zip` name until it is fully written. The
    log is compacted into one batch after `compact_after` micro-batches.
    """
    spark = warehouse.spark
    log_table = archive_log(warehouse)
    log_table.declare()

    def write_batch(archives: DataFrame, label: str) -> None:
        if not is_file_table(landing_path):
            archives = archives.unionByName(
                _find_skipped_files(spark, landing_path, log_table)
            )
        load_batch(archives, warehouse, label)
        if len(log_table.batches()) > compact_after:
            log_table.replace(log_table.read(), label)

    archive_stream = landed_archives(
        stream_landing(spark, landing_path, files_per_batch)
    )
    return start_stream(
        archive_stream, warehouse, ARCHIVE_LOG, "append", write_batch, trigger_interval
    )


def _find_skipped_files(
    spark: SparkSession, landing_path: str, log_table: Table
) -> DataFrame:
    """Find unlogged empty or hidden files, which Spark's file source skips, to log them as failed."""
    is_skipped = (col("tamanho") == 0) | concat("arquivo", lit(".")).rlike(
        r"\A(\.|_[^=]*\z)"
    )
    skipped_df = landed_archives(read_landing(spark, landing_path)).filter(is_skipped)
    return skipped_df.join(log_table.read(), ARCHIVE_KEY, "left_anti")


def load_batch(archives: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Load a batch of archives. Appends are idempotent per label, so retries add only missing data."""
    with workspace(warehouse.spark, "stream-load") as scratch:
        unpacked = unpack(archives, scratch.new_path())

        def append_to_staging(release: str, table: str) -> None:
            records = unpacked.records(table).filter(col("remessa") == release)
            staging = warehouse.release(release).staging(table)
            staging.append(records.select(*STAGING_COLUMNS[table]), label)

        writes = [
            partial(append_to_staging, row.remessa, row.tabela)
            for row in unpacked.tally
            if row.good
        ]
        run_concurrently(warehouse.spark, writes)
        archive_log(warehouse).append(unpacked.verdicts.drop("legivel"), label)


def load_totals(log_df: DataFrame) -> DataFrame:
    """Count loaded archives, rejected archives and loaded records per release and table."""
    return log_df.groupBy("remessa", "tabela").agg(
        count_if(col("status") == OK).alias("arquivos_ok"),
        count_if(col("status") == FAILED).alias("arquivos_erro"),
        F.sum("linhas").alias("linhas"),
    )
