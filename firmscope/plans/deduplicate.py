"""Deduplicate records from repeated loads, keeping one current row per establishment."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from firmscope.frames import union_all
from firmscope.operators.changes import current_establishments
from firmscope.sources.scratch import workspace
from firmscope.sources.warehouse import Warehouse

KEPT_TABLE = "current_establishments"
SET_ASIDE_TABLE = "establishments_set_aside"

# Rejection reasons: another row with the same CNPJ was kept, or the CNPJ is incomplete.
DISCARDED = "descartada"
QUARANTINED = "quarentena"


class DeduplicationResult(NamedTuple):
    """All input rows, split into kept and rejected. `motivo` holds the rejection reason."""

    kept: DataFrame
    set_aside: DataFrame


def deduplicate_establishments(
    warehouse: Warehouse, establishments: DataFrame
) -> DeduplicationResult:
    """Deduplicate typed establishments and overwrite both result tables.

    The staging tables and marts are not modified.
    """
    deduped_df = warehouse.store_result(
        KEPT_TABLE, current_establishments(establishments)
    )
    kept_duplicates_df = deduped_df.filter(col("descartadas") > 0).drop("descartadas")
    with workspace(warehouse.spark, "repeats") as scratch:
        duplicates_df = establishments.join(
            scratch.lookup(kept_duplicates_df.select("cnpj")), "cnpj", "left_semi"
        )
        dfs_by_reason = {
            DISCARDED: duplicates_df.exceptAll(kept_duplicates_df),
            QUARANTINED: establishments.filter(isnull("cnpj")),
        }
        rejected_df = union_all(
            df.withColumn("motivo", lit(reason)) for reason, df in dfs_by_reason.items()
        )
        return DeduplicationResult(
            deduped_df, warehouse.store_result(SET_ASIDE_TABLE, rejected_df)
        )
