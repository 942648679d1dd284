"""Change tracking between releases: incremental deliveries, snapshot diffs and status history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from firmscope import codes
from firmscope.frames import get_latest_per_key, union_all
from firmscope.functions.identifiers import cnpj, row_fingerprint
from firmscope.functions.numbers import total
from firmscope.functions.text import map_code_to_label
from firmscope.operators import marts
from firmscope.schemas import DELIVERY_ORDER, STAGING_COLUMNS


def identified_deliveries(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to typed establishments, dropping rows without a full identifier."""
    return marts.establishments(deliveries, *DELIVERY_ORDER).filter(isnotnull("cnpj"))


def pending_changes(deliveries: DataFrame, target: DataFrame) -> DataFrame:
    """Return each establishment's latest delivery, unless `target` has it or a later one."""
    latest = get_latest_per_key(
        identified_deliveries(deliveries), ["cnpj"], DELIVERY_ORDER
    )
    applied = target.filter(isnotnull("remessa")).select(
        col("cnpj").alias("applied_cnpj"), struct(*DELIVERY_ORDER).alias("applied")
    )
    is_stale = (col("cnpj") == col("applied_cnpj")) & (
        struct(*DELIVERY_ORDER) <= col("applied")
    )
    return latest.join(applied, is_stale, "left_anti")


def apply_count_deltas(
    counts: DataFrame, removed: DataFrame, *added: DataFrame
) -> DataFrame:
    """Subtract the `removed` counts from an aggregate, add the `added` ones and drop empty groups.

    As in the monthly flows, a group with a null state or sector has one row per measure.
    """
    keys, measures = _keys_and_measures(counts)
    negated = removed.withColumns({name: -col(name) for name in measures})
    null_split_key = when(isnull("uf") | isnull("setor"), col(measures[0]) != 0)
    return (
        union_all([counts, negated, *added])
        .groupBy(*keys, null_split_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter(sum(map(col, measures)) != 0)
        .select(counts.columns)
    )


def compare_aggregates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of an aggregate, with one row per group and nonzero `medida`."""
    keys, measures = _keys_and_measures(before)
    unpivoted = [
        before.unpivot(keys, measures, "medida", "antes"),
        after.unpivot(keys, measures, "medida", "depois"),
    ]
    return (
        union_all(unpivoted)
        .groupBy("medida", *keys)
        .agg(total("antes").alias("antes"), total("depois").alias("depois"))
        .filter(greatest("antes", "depois") > 0)
        .withColumn("variacao", col("depois") - col("antes"))
    )


def _keys_and_measures(counts: DataFrame) -> tuple[list[str], list[str]]:
    measures = [name for name, dtype in counts.dtypes if dtype == "bigint"]
    return [name for name in counts.columns if name not in measures], measures


def current_establishments(establishments: DataFrame) -> DataFrame:
    """Deduplicate by identifier, recording the number of discarded rows in `descartadas`.

    Keeps the entire row with the latest status date, breaking ties by each column in ascending
    order with nulls last. Rows without a full identifier cannot be deduplicated and are dropped.
    """
    columns = [column for column in establishments.columns if column != "cnpj"]
    sort_columns = [-unix_date("data_situacao"), *map(col, columns)]
    sort_key = struct(
        *(field for value in sort_columns for field in (value.isNull(), value))
    )
    return (
        establishments.filter(isnotnull("cnpj"))
        .groupBy("cnpj")
        .agg(F.min(sort_key).alias("kept"), (count("*") - 1).alias("descartadas"))
        .select("cnpj", *(f"kept.{column}" for column in columns), "descartadas")
    )


def release_diff(records: DataFrame, newer: str) -> DataFrame:
    """Return the establishments added, removed or changed between two snapshots.

    `records` holds the staged rows of both snapshots, distinguished by `remessa`. Each
    establishment's records are compared as sets, so duplicates and row order are ignored.
    """
    is_newer = col("remessa") == newer
    in_before = col("before")
    in_after = col("after")
    status = col("situacao_cadastral")
    change_type = when(~bool_or(in_before), "novo").when(~bool_or(in_after), "removido")
    return (
        records.withColumn("cnpj", cnpj())
        .groupBy("cnpj", status, *row_fingerprint(STAGING_COLUMNS["estabelecimentos"]))
        .agg(bool_or(~is_newer).alias("before"), bool_or(is_newer).alias("after"))
        .groupBy("cnpj")
        .agg(
            change_type.otherwise("alterado").alias("mudanca"),
            F.max(when(in_before, status)).alias("situacao_antes"),
            F.max(when(in_after, status)).alias("situacao_depois"),
            # A separate null filter on `cnpj` would be pushed down and parse each record twice.
            bool_or(isnotnull("cnpj") & (in_before != in_after)).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def status_history(
    estabelecimentos: DataFrame, release: str, deliveries: DataFrame
) -> DataFrame:
    """Build each establishment's SCD Type 2 status history from staged `release` and deliveries.

    A period runs from release `valido_de` until release `valido_ate`, which is null if current.
    Versions are deduplicated first, so each window partition has at most one row per release.
    """
    staged = estabelecimentos.withColumn("remessa", lit(release))
    versions = (
        union_all([staged, deliveries])
        .select(cnpj().alias("cnpj"), "remessa", "entrega_id", "situacao_cadastral")
        .filter(isnotnull("cnpj"))
    )
    release_window = Window.partitionBy("cnpj").orderBy("remessa")
    is_period_start = isnull(lag("remessa").over(release_window)) | ~equal_null(
        lag("situacao").over(release_window), "situacao"
    )
    return (
        get_latest_per_key(
            versions, ["cnpj", "remessa"], ["entrega_id", "situacao_cadastral"]
        )
        .withColumn(
            "situacao", map_code_to_label(col("situacao_cadastral"), codes.STATUSES)
        )
        .withColumn("opens_period", is_period_start)
        .filter("opens_period")
        .select(
            "cnpj",
            col("remessa").alias("valido_de"),
            lead("remessa").over(release_window).alias("valido_ate"),
            "situacao",
        )
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count establishments per release and status transition from `status_history` output."""
    previous = lag(struct("situacao")).over(
        Window.partitionBy("cnpj").orderBy("valido_de")
    )
    return (
        history.withColumn("earlier", previous)
        .filter(isnotnull("earlier"))
        .groupBy(
            col("valido_de").alias("remessa"),
            col("earlier.situacao").alias("situacao_antes"),
            col("situacao").alias("situacao_depois"),
        )
        .agg(count("*").alias("estabelecimentos"))
    )
