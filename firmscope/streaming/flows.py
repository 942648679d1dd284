"""Monthly openings and closures, updated incrementally as establishment rows are loaded."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmscope import schemas
from firmscope.operators import marts
from firmscope.operators.aggregates import flow_events
from firmscope.sources.inputs import create_stream_reader
from firmscope.sources.tables import Table
from firmscope.sources.warehouse import Counted, Warehouse
from firmscope.streaming.runner import start_stream

LIVE_FLOWS = "live_monthly_flows"


def live_flows(warehouse: Warehouse) -> Table:
    """Return the live monthly flows table.

    Unlike in the published flows, openings and closures for a null state or sector share one row.
    """
    return warehouse.result(LIVE_FLOWS, schemas.AGGREGATES["agg_saldo_mensal"])


def start_monthly_flows(
    estabelecimentos: DataFrame,
    activities: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of staged establishments into `live_flows` by month, state and sector.

    Any row may belong to any month, so there is no watermark. Streaming state is still bounded by
    the number of (month, state, sector) combinations.
    """
    table = live_flows(warehouse)
    table.declare()
    flows = _aggregate_flows(
        flow_events(marts.establishments(estabelecimentos), activities, as_of)
    )
    return start_stream(
        flows, warehouse, LIVE_FLOWS, "complete", table.replace, trigger_interval
    )


def follow_staging(
    source: Table,
    activities: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally refresh `live_flows` as the establishments staging table is loaded.

    The stream watches the table's versions, so it never reads an uncommitted batch. Appended batches
    are merged into the stored flows. An overwrite triggers a full recompute, as does a new `as_of`
    on the next load. The output is labelled with its source version and as-of date, so retries are
    idempotent.
    """
    table = live_flows(warehouse)
    table.declare()
    source.declare()

    def refresh_flows(_versions: DataFrame, _label: str) -> None:
        batches = source.batches()
        progress = Counted.of(table)
        is_incremental = (
            progress.as_of == as_of and progress.version >= batches[0].number
        )
        if pending := [
            batch
            for batch in batches
            if not is_incremental or batch.number > progress.version
        ]:
            events = flow_events(
                marts.establishments(source.scan(pending)), activities, as_of
            )
            flows = _aggregate_flows(
                events.unionByName(table.read()) if is_incremental else events
            )
            table.replace(flows, Counted(pending[-1].number, as_of).label)

    versions = create_stream_reader(source.spark, "value string", None).text(
        source.versions_folder
    )
    return start_stream(
        versions,
        warehouse,
        f"{LIVE_FLOWS}_of_staging",
        "append",
        refresh_flows,
        trigger_interval,
    )


def _aggregate_flows(events: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("aberturas", "baixas"))
    return events.groupBy("mes", "uf", "setor").agg(*sums)
