"""Apply incremental deliveries to the stored tables without a full rebuild."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from firmscope import schemas
from firmscope.frames import create_literal_df, union_all
from firmscope.functions.identifiers import cnpj
from firmscope.operators import aggregates, changes
from firmscope.session import run_concurrently
from firmscope.sources.warehouse import Counted, Warehouse

QUARANTINE_TABLE = "unidentified_deliveries"
HISTORY_TABLE = "status_history"

# Maps each monthly aggregate to its aggregation function and start date.
_MONTHLY_AGGREGATES = {
    "agg_abertura_mensal": (aggregates.monthly_openings, aggregates.OPENINGS_SINCE),
    "agg_saldo_mensal": (aggregates.monthly_flows, aggregates.FLOWS_SINCE),
}


def upsert_establishments(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert each establishment's latest delivery into the mart.

    Only changed rows are written, in one atomic commit. Deliveries that the mart already reflects
    are skipped, so they can be batched arbitrarily, arrive out of order or be replayed.
    Deliveries with an incomplete CNPJ are deduplicated and written to a quarantine table.
    """
    mart = warehouse.mart("estabelecimentos")
    quarantine = warehouse.result(QUARANTINE_TABLE, schemas.DELIVERIES)
    pending_df = changes.pending_changes(deliveries, mart.scan(mart.batches()))
    null_key_df = deliveries.filter(cnpj().isNull()).distinct()
    if quarantine.exists():
        null_key_df = null_key_df.join(quarantine.read(), "entrega_id", "left_anti")
    run_concurrently(
        warehouse.spark,
        [lambda: mart.append(pending_df), lambda: quarantine.append(null_key_df)],
    )


def refresh_status_counts(warehouse: Warehouse) -> DataFrame:
    """Refresh the stored status counts from the mart and return the changes."""
    return _refresh_aggregate(warehouse, "agg_situacao", aggregates.status_counts).drop(
        "medida"
    )


def refresh_monthly_flows(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Refresh stored openings and closures from the mart up to `as_of` and return the changes."""

    def refresh(name: str) -> DataFrame:
        diff_df = _refresh_aggregate(
            warehouse, name, *_MONTHLY_AGGREGATES[name], as_of or date.today()
        )
        return diff_df.select(lit(name).alias("agregado"), "*")

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(refresh, name) for name in _MONTHLY_AGGREGATES]
        )
    )


def _refresh_aggregate(
    warehouse: Warehouse,
    name: str,
    aggregate_fn: Callable[..., DataFrame],
    since: date | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Incrementally refresh an aggregate, optionally over the date range `since` to `as_of`.

    The aggregate's label is a checkpoint of the mart version and as-of date it reflects. For
    establishments upserted since then, the old counts are subtracted and the new counts added.
    Dates after the checkpoint are also added, so reruns and restarts are idempotent. The aggregate
    is fully recomputed if it has no checkpoint, the mart has since been rewritten, or `as_of` is
    earlier than the checkpoint date.
    """
    mart = warehouse.mart("estabelecimentos")
    aggregate = warehouse.mart(name)
    checkpoint = Counted.of(aggregate)
    target = Counted(mart.version(), as_of)
    activities, (base_batch, *delta_batches) = warehouse.mart(
        "dim_cnae"
    ).read(), mart.batches(target.version)
    empty_df = create_literal_df(warehouse.spark, [], aggregate.schema)
    before_df = aggregate.read() if aggregate.exists() else empty_df

    def compute_counts(
        establishments: DataFrame, *date_bounds: date | None
    ) -> DataFrame:
        return aggregate_fn(establishments, activities, *(date_bounds if as_of else ()))

    if checkpoint.version < base_batch.number or (as_of and as_of < checkpoint.as_of):
        aggregate.replace(
            compute_counts(mart.read(target.version), as_of), target.label
        )
    else:
        decrements, increments = empty_df, []
        if new_batches := [
            batch for batch in delta_batches if batch.number > checkpoint.version
        ]:
            superseded_df = mart.read(checkpoint.version).join(
                mart.scan(new_batches), "cnpj", "left_semi"
            )
            decrements = compute_counts(superseded_df, checkpoint.as_of)
            increments.append(
                compute_counts(mart.latest(new_batches), checkpoint.as_of)
            )
        if as_of and as_of > checkpoint.as_of:
            start_date = max(checkpoint.as_of + timedelta(days=1), since)
            increments.append(
                compute_counts(mart.read(target.version), as_of, start_date)
            )
        if increments:
            aggregate.replace(
                changes.apply_count_deltas(before_df, decrements, *increments),
                target.label,
            )
    return changes.compare_aggregates(before_df, aggregate.read())


def write_status_history(
    warehouse: Warehouse,
    estabelecimentos: DataFrame,
    release: str,
    deliveries: DataFrame,
) -> DataFrame:
    """Rebuild the history table from the staged rows of `release` and all later deliveries."""
    history_df = changes.status_history(estabelecimentos, release, deliveries)
    return warehouse.store_result(HISTORY_TABLE, history_df)
