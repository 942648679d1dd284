"""Load a release's archives, or the CSV files extracted from them, into the staging tables."""

import logging
import uuid
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from firmscope import schemas
from firmscope.frames import union_all
from firmscope.profiling import reconcile_load_counts
from firmscope.session import run_concurrently
from firmscope.sources.archives import ARCHIVE_KEY, OK, SKIPPED, unpack, unpack_plain
from firmscope.sources.landing import (
    ALL_FILES,
    FileRequest,
    expected_files,
    landed_archives,
    resolve_release,
)
from firmscope.sources.scratch import workspace
from firmscope.sources.tables import validate_label
from firmscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "load_report"
REPORT_COLUMNS = ["arquivo", "tabela", "status", "linhas", "detalhe"]
CONTROL_COLUMNS = ["nulos", "caracteres"]


class LoadFailed(Exception):
    """Raised when some files in a release were rejected. The remaining files were loaded."""


@dataclass(frozen=True)
class LoadResult:
    """Load outcome: one `report` row per file and each table's (before, after) `versions`."""

    warehouse: Warehouse
    release: str
    report: DataFrame
    failed_files: int
    replaced: frozenset[str]
    versions: dict[str, tuple[int, int]]

    def raise_if_failed(self) -> None:
        if self.failed_files:
            raise LoadFailed(
                f"{self.failed_files} files of release {self.release} were rejected"
            )

    def balance(self) -> DataFrame:
        """Return row counts (before, loaded, after) and distinct key counts per staging table."""
        before_dfs, after_dfs = {}, {}
        for name, (old_version, new_version) in self.versions.items():
            table = self.warehouse.staging(name)
            after_dfs[name] = table.read(new_version)
            before_dfs[name] = (
                table.read(old_version) if old_version else after_dfs[name].limit(0)
            )
        is_replaced = col("tabela").isin(list(self.replaced))
        retained_count = when(is_replaced, 0).otherwise(col("linhas_antes"))
        return reconcile_load_counts(before_dfs, after_dfs).select(
            "tabela",
            is_replaced.alias("substituida"),
            "linhas_antes",
            (col("linhas_depois") - retained_count).alias("linhas_carregadas"),
            "linhas_depois",
            "chaves",
        )


def create_staging_tables(warehouse: Warehouse) -> None:
    """Create any missing staging tables, leaving existing ones unchanged."""
    run_concurrently(
        warehouse.spark, [warehouse.staging(name).declare for name in schemas.STAGING]
    )


def read_staging(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read a snapshot of each staging table. Later loads do not affect these DataFrames."""
    return {name: warehouse.staging(name).read() for name in schemas.STAGING}


def load_release(
    landing: DataFrame,
    warehouse: Warehouse,
    release: str | None = None,
    request: FileRequest = ALL_FILES,
    replace: bool = False,
    run_id: str | None = None,
    control_totals: bool = False,
) -> LoadResult:
    """Load the requested files of a release (default: latest). Each file is loaded atomically.

    Records are appended without deduplication. Retrying with the same `run_id` reads only the files
    that earlier attempts did not commit, including late-arriving and repaired ones. With `replace`,
    each table that has a readable file is overwritten instead, which is already idempotent.

    Missing files are skipped. A rejected file does not stop the others: the run is marked as failed
    afterwards, in the stored report and in the result. With `control_totals`, the report also
    counts each file's null fields and characters, at the cost of parsing it twice.
    """
    spark = warehouse.spark
    release = resolve_release(landing, release)
    attempt_id = run_id and f"{validate_label(run_id)}.{uuid.uuid4().hex[:8]}"
    committed_dfs = (
        _read_committed_file_statuses(warehouse, run_id)
        if run_id and not replace
        else []
    )
    loaded_dfs = [
        df.filter((col("remessa") == release) & request.covers())
        for df in committed_dfs
    ]
    pending_df = landed_archives(landing, release, request)
    if loaded_dfs:
        pending_df = pending_df.join(union_all(loaded_dfs), ARCHIVE_KEY, "left_anti")

    with workspace(spark, "load") as scratch:
        unpacked = (unpack_plain if request.extracted else unpack)(
            pending_df, scratch.new_path()
        )
        tables_to_load = {row.tabela for row in unpacked.tally if row.readable}
        failed_files = sum(row.rejected for row in unpacked.tally)
        status_df, columns = unpacked.verdicts, REPORT_COLUMNS
        if control_totals:
            status_df = status_df.join(
                scratch.store(unpacked.control_totals()), ARCHIVE_KEY, "left"
            )
            status_df, columns = (
                status_df.fillna(0, CONTROL_COLUMNS),
                columns + CONTROL_COLUMNS,
            )
        if attempt_id:
            warehouse.receipt(attempt_id).replace(status_df.filter(col("status") == OK))

        def load_table(name: str) -> tuple[str, tuple[int, int]]:
            table = warehouse.staging(name)
            old_version = table.version()
            if name in tables_to_load:
                records_df = unpacked.records(name).select(
                    *schemas.STAGING_COLUMNS[name]
                )
                (table.replace if replace else table.append)(records_df, attempt_id)
            else:
                table.declare()
            return name, (old_version, table.version())

        versions = dict(
            run_concurrently(
                spark, [partial(load_table, name) for name in schemas.STAGING]
            )
        )
        report_df = _build_file_report(
            union_all([status_df, *loaded_dfs]), request
        ).select(
            *columns,
            lit(release).alias("remessa"),
            lit(failed_files > 0).alias("carga_falhou"),
        )
        report_df = warehouse.store_result(REPORT_TABLE, report_df).select(columns)

    if failed_files:
        report_path = warehouse.result(REPORT_TABLE).folder
        log.error(
            "load of %s failed: %d files rejected, see %s",
            release,
            failed_files,
            report_path,
        )
    replaced_tables = frozenset(tables_to_load if replace else ())
    return LoadResult(
        warehouse, release, report_df, failed_files, replaced_tables, versions
    )


def _read_committed_file_statuses(warehouse: Warehouse, run_id: str) -> list[DataFrame]:
    """Read the statuses of the files committed by earlier attempts of this run.

    Each attempt records its valid files in a write-ahead manifest (`Warehouse.receipt`). An entry
    counts as committed only while its target table contains a committed batch labelled with that
    attempt's ID.
    """
    tables_by_attempt = defaultdict(list)
    for name in schemas.STAGING:
        for batch in warehouse.staging(name).batches():
            if (batch.label or "").rpartition(".")[0] == run_id:
                tables_by_attempt[batch.label].append(name)
    return [
        warehouse.receipt(attempt_id).read().filter(col("tabela").isin(tables))
        for attempt_id, tables in tables_by_attempt.items()
    ]


def _build_file_report(status_df: DataFrame, request: FileRequest) -> DataFrame:
    """Return the file statuses, adding a skipped row for each expected file without a status."""
    return (
        expected_files(status_df.sparkSession, request)
        .join(status_df, ["arquivo", "tabela"], "full")
        .fillna({"status": SKIPPED, "linhas": 0})
    )
