"""Command-line interface for running the jobs from a scheduler or `spark-submit`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmscope import schemas
from firmscope.operators.selection import Selection
from firmscope.plans import build, updates
from firmscope.plans.dashboard import (
    REPORTS,
    refresh_dashboard,
    build_report_from_warehouse,
)
from firmscope.plans.deduplicate import deduplicate_establishments
from firmscope.plans.load import (
    LoadFailed,
    create_staging_tables,
    load_release,
    read_staging,
)
from firmscope.plans.refresh import refresh_deliveries, refresh_release
from firmscope.plans.validate import validate_establishments
from firmscope.queries import marts, models
from firmscope.queries.defaults import resolve_as_of_date
from firmscope.session import start_session
from firmscope.sources import landing
from firmscope.sources.archives import extract_archives
from firmscope.sources.exports import read_export
from firmscope.sources.warehouse import Warehouse
from firmscope.streaming.archive_load import start_archive_load
from firmscope.streaming.flows import follow_staging

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100


def file_name(name: str) -> str:
    """Argparse type that rejects file names with no matching staging table."""
    return landing.FileRequest(file=name).file


def query_name(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Argparse type that resolves a name to a predefined query function."""
    try:
        return pkgutil.resolve_name(f"firmscope.queries.{name}")
    except AttributeError as error:
        raise ValueError(name) from error


_ARGUMENTS = {
    "name": {
        "type": query_name,
        "help": "module and function, such as analyses.business_groups",
    },
    "report": {"choices": [*REPORTS, "fact_rollup"]},
    "model": {"choices": models.MODELS},
    "tables": {"help": "a warehouse, or a folder of NAME.parquet tables"},
    "landing": {
        "help": "folder of RELEASE/NAME.zip files, or a Parquet table of such files"
    },
    "warehouse": {"help": "folder of the stored tables"},
    "destination": {"help": "folder for the output"},
    "deliveries": {"help": "Parquet table of new and changed establishments"},
    "export": {"help": "folder of the published aggregates"},
    "--release": {"help": "release as YYYY-MM-DD"},
    "--group": {"choices": landing.FILE_GROUPS, "help": "only this group of files"},
    "--file": {"type": file_name, "help": "only this file, such as Empresas3"},
    "--csv": {"action": "store_true", "help": "load extracted RELEASE/NAME.csv files"},
    "--replace": {
        "action": "store_true",
        "help": "replace the touched tables, do not append",
    },
    "--run-id": {
        "help": "a name for this load; repeating it resumes instead of appending again"
    },
    "--as-of": {"type": date.fromisoformat, "help": "the last day to report on"},
    "--to": {"help": "export folder; by default the warehouse's own"},
    "--compact": {
        "action": "store_true",
        "help": "then fold the changes into the mart",
    },
    "--keep-marts": {
        "action": "store_true",
        "help": "only the aggregates, as after a merge",
    },
    "--every": {"help": "keep watching at this interval, such as '5 minutes'"},
    "--states": {"nargs": "+", "default": ()},
    "--sectors": {"nargs": "+", "default": ()},
    "--by": {"nargs": "+", "default": ["uf"], "help": "the keys of fact_rollup"},
    "--output": {
        "help": "write the rows to this new Parquet folder instead of showing them"
    },
    "--years": {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")},
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def releases(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the releases in the landing zone."""
    _show(
        landing.list_releases(landing.read_landing(spark, args.landing)).orderBy(
            "remessa"
        )
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the archives of one or all releases to UTF-8 CSV files."""
    if args.release:
        landing_df = landing.read_release(spark, args.landing, args.release)
    else:
        landing_df = landing.read_landing(spark, args.landing)
    archives = landing.landed_archives(landing_df, args.release)
    _show(extract_archives(archives, args.destination).groupBy("status").count())


def declare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing staging tables."""
    create_staging_tables(Warehouse(spark, args.warehouse))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a release, by default the latest, into staging."""
    result = load_release(
        landing.read_release(spark, args.landing, args.release),
        Warehouse(spark, args.warehouse),
        args.release,
        landing.FileRequest(args.group, args.file, args.csv),
        args.replace,
        args.run_id,
    )
    _show(result.report.orderBy("status", "arquivo"))
    result.raise_if_failed()


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the staged establishments into valid and quarantined records."""
    warehouse = Warehouse(spark, args.warehouse)
    staging = read_staging(warehouse)
    result = validate_establishments(
        warehouse,
        staging["estabelecimentos"],
        staging["cnaes"],
        staging["municipios"],
        args.as_of,
    )
    _show(result.quarantined.groupBy("falhas").count())


def deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate to one current row per establishment and store the other rows separately."""
    establishments_df = marts.establishments(spark, args.warehouse)
    result = deduplicate_establishments(
        Warehouse(spark, args.warehouse), establishments_df
    )
    _show(result.set_aside.groupBy("motivo").count())


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the marts and aggregates from staging."""
    build_fn = build.build_aggregates if args.keep_marts else build.build_marts
    build_fn(Warehouse(spark, args.warehouse), args.as_of)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report data quality metrics for the marts."""
    _show(
        build.check_marts(Warehouse(spark, args.warehouse)).orderBy(
            "verificacao", "item"
        )
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the aggregates with their manifest."""
    warehouse = Warehouse(spark, args.warehouse)
    print(build.export_aggregates(warehouse, args.to, args.release, args.as_of))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full monthly pipeline: load, rebuild, check and export."""
    warehouse = Warehouse(spark, args.warehouse)
    result = refresh_release(args.landing, warehouse, args.release, args.as_of)
    _show(result.quality.orderBy("verificacao", "item"))
    print(result.export_path)
    result.load.raise_if_failed()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert incremental deliveries into establishments and refresh status and monthly counts."""
    warehouse = Warehouse(spark, args.warehouse)
    deliveries_df = spark.read.schema(schemas.DELIVERIES).parquet(args.deliveries)
    updates.upsert_establishments(warehouse, deliveries_df)
    _show(updates.refresh_status_counts(warehouse).groupBy("situacao").sum("variacao"))
    updates.refresh_monthly_flows(warehouse, args.as_of)
    if args.compact:
        warehouse.mart("estabelecimentos").compact()


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert incremental deliveries, then refresh and export all aggregates."""
    deliveries_df = spark.read.schema(schemas.DELIVERIES).parquet(args.deliveries)
    print(
        refresh_deliveries(
            Warehouse(spark, args.warehouse), deliveries_df, args.to, args.as_of
        )
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream newly staged establishments into the live monthly flows."""
    warehouse = Warehouse(spark, args.warehouse)
    activities_df = marts.dim_activity(spark, args.warehouse)
    source = warehouse.staging("estabelecimentos")
    as_of = args.as_of or date.today()
    follow_staging(
        source, activities_df, warehouse, as_of, args.every
    ).awaitTermination()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each archive that has landed since the last run into its release's staging tables."""
    warehouse = Warehouse(spark, args.warehouse)
    start_archive_load(args.landing, warehouse, args.every).awaitTermination()


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard tables for the selected filters and show the headline metrics."""
    as_of = read_export(spark, args.export).made_on() or date.today()
    selection = Selection.as_of(as_of, args.states, args.sectors, args.years)
    _show(
        refresh_dashboard(
            args.export, Warehouse(spark, args.destination), selection
        ).headlines()
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a single report from the stored aggregate it depends on."""
    report_args = args.as_of, args.states, args.sectors, args.years, args.by
    report_df = build_report_from_warehouse(
        Warehouse(spark, args.warehouse), args.report, *report_args
    )
    if args.output:
        report_df.write.parquet(args.output)
    else:
        _show(report_df)


def learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model, store its output in the warehouse, and show its evaluation report."""
    warehouse = Warehouse(spark, args.warehouse)
    as_of = resolve_as_of_date(spark, args.tables, args.as_of)
    _show(models.train_model(args.model, args.tables, warehouse, as_of).report)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a predefined query to a new Parquet directory."""
    accepts_as_of = "as_of" in inspect.signature(args.name).parameters
    query_kwargs = (
        {"as_of": resolve_as_of_date(spark, args.tables, args.as_of)}
        if accepts_as_of
        else {}
    )
    args.name(spark, args.tables, **query_kwargs).write.parquet(args.destination)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories superseded by later writes, for a retention job to delete."""
    for path in Warehouse(spark, args.warehouse).superseded():
        print(path)


_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], Sequence[str]] = {
    releases: ["landing"],
    extract: ["landing", "destination", "--release"],
    declare: ["warehouse"],
    load: [
        "landing",
        "warehouse",
        "--release",
        "--group",
        "--file",
        "--csv",
        "--replace",
        "--run-id",
    ],
    validate: ["warehouse", "--as-of"],
    deduplicate: ["warehouse"],
    rebuild: ["warehouse", "--as-of", "--keep-marts"],
    check: ["warehouse"],
    export: ["warehouse", "--to", "--release", "--as-of"],
    refresh: ["landing", "warehouse", "--release", "--as-of"],
    merge: ["deliveries", "warehouse", "--compact", "--as-of"],
    update: ["deliveries", "warehouse", "--to", "--as-of"],
    follow: ["warehouse", "--every", "--as-of"],
    watch: ["landing", "warehouse", "--every"],
    dashboard: ["export", "destination", "--states", "--sectors", "--years"],
    report: [
        "report",
        "warehouse",
        "--as-of",
        "--states",
        "--sectors",
        "--years",
        "--by",
        "--output",
    ],
    learn: ["model", "tables", "warehouse", "--as-of"],
    query: ["name", "tables", "destination", "--as-of"],
    superseded: ["warehouse"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if files were rejected or an input is missing."""
    parser = argparse.ArgumentParser(prog="firmscope", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmscope").setLevel(logging.INFO)
    try:
        args.run(start_session(), args)
    except (LoadFailed, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
