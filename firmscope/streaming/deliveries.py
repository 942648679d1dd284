"""Streaming tables built from late, duplicate and out-of-order deliveries.

A delivery can be resent after any delay and late data must not be dropped, so these streams have
no watermark. Every delivery ID is retained in a disk-backed state store.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from firmscope.functions.dates import parse_dashed_date, parse_date, utc_day
from firmscope.operators.changes import identified_deliveries
from firmscope.operators.code_lists import with_listed_flag
from firmscope.schemas import DELIVERY_ORDER
from firmscope.sources.tables import KeyedTable, Table
from firmscope.sources.warehouse import Warehouse
from firmscope.streaming.runner import start_stream

CURRENT_STATUS = "current_status"
DELIVERY_QUALITY = "delivery_quality"


def current_status(warehouse: Warehouse) -> KeyedTable:
    """Return the status table, with one row per delivered establishment.

    The delivery count increases monotonically, so it is used to order updates.
    """
    schema = (
        "cnpj string, remessa string, entrega_id bigint, situacao string, data_situacao date, "
        "entregas bigint"
    )
    folder = warehouse.result(CURRENT_STATUS).folder
    return KeyedTable(
        warehouse.spark, folder, schema, key="cnpj", recency=("entregas",)
    )


def delivery_quality(warehouse: Warehouse) -> Table:
    """Return the data quality metrics table, with one row per arrival date and release."""
    schema = (
        "dia date, remessa string, entregas bigint, atrasadas bigint, sem_data bigint, "
        "cnae_orfao bigint"
    )
    return warehouse.result(DELIVERY_QUALITY, schema)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ID, regardless of how often or how late they are resent.

    Streaming deduplication shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated locally first to limit skew.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            delivery_ids = batch["entrega_id"]
            yield batch.take(pc.index_in(delivery_ids.unique(), delivery_ids))

    locally_deduplicated = deliveries.mapInArrow(
        deduplicate_within_batches, deliveries.schema
    )
    return locally_deduplicated.dropDuplicates(["entrega_id"])


def start_current_status(
    deliveries: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    compact_after: int = 32,
) -> StreamingQuery:
    """Stream each establishment's latest delivery and delivery count into `current_status`.

    Each micro-batch upserts only the changed establishments. The table is compacted after
    `compact_after` micro-batches.
    """
    table = current_status(warehouse)
    table.declare()
    latest = F.max(struct(*DELIVERY_ORDER, "situacao", "data_situacao"))
    statuses = (
        identified_deliveries(deliveries)
        .select("cnpj", *DELIVERY_ORDER, "situacao", "data_situacao")
        .transform(_deduplicate_deliveries)
        .groupBy("cnpj")
        .agg(latest.alias("latest"), count("*").alias("entregas"))
        .select("cnpj", "latest.*", "entregas")
    )

    def upsert(updates_df: DataFrame, label: str) -> None:
        # Write even on a retry: the upsert is idempotent, and the write is the action that makes
        # Spark compute and commit this batch's state.
        table.append(updates_df)
        if len(table.batches()) > compact_after:
            table.compact()

    return start_stream(
        statuses,
        warehouse,
        CURRENT_STATUS,
        "update",
        upsert,
        trigger_interval,
        large_state=True,
    )


def start_delivery_quality(
    deliveries: DataFrame,
    cnaes: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    grace_days: int = 7,
) -> StreamingQuery:
    """Stream delivery and failed-check counts per UTC day and release into `delivery_quality`.

    A delivery is late if it arrives more than `grace_days` after its release date.
    """
    table = delivery_quality(warehouse)
    table.declare()
    arrival_date = utc_day(col("recebido_em"))
    cnae_column = "cnae_fiscal_principal"
    checks = {
        "atrasadas": datediff(arrival_date, parse_dashed_date(col("remessa")))
        > grace_days,
        "sem_data": parse_date(col("data_inicio_atividade")).isNull(),
        "cnae_orfao": isnotnull(cnae_column) & ~col("listed"),
    }
    metrics_df = (
        with_listed_flag(deliveries, cnae_column, cnaes, "listed")
        .withColumns(checks)
        .select("entrega_id", arrival_date.alias("dia"), "remessa", *checks)
        .transform(_deduplicate_deliveries)
        .groupBy("dia", "remessa")
        .agg(
            count("*").alias("entregas"),
            *(count_if(name).alias(name) for name in checks)
        )
    )
    return start_stream(
        metrics_df,
        warehouse,
        DELIVERY_QUALITY,
        "complete",
        table.replace,
        trigger_interval,
        large_state=True,
    )
