"""Approximate statistics using mergeable sketches, whose size is independent of group size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    xxhash64,
)

from firmscope.operators.aggregates import head_office_capital, filter_valid_trade_names
from firmscope.operators.code_lists import WEIGHT, with_sector
from firmscope.operators.marts import is_active
from firmscope.operators.quantiles import approx_quantiles

CAPITAL_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14

# Tracking this many names bounds each count's error to about 0.03% of its state's row count.
_MAX_TRACKED_NAMES = 10_000


def approx_capital_quantiles(
    establishments: DataFrame, companies: DataFrame, activities: DataFrame
) -> DataFrame:
    """Estimate quantiles of active head offices' positive share capital per state and sector."""
    keys = ["uf", "setor"]
    weighted_capital = head_office_capital(establishments, companies, activities, keys)
    quantiles = approx_quantiles(
        weighted_capital, keys, "capital_social", WEIGHT, CAPITAL_QUANTILES
    )
    return quantiles.withColumnRenamed("total", "empresas")


def approx_distinct_companies(
    establishments: DataFrame, activities: DataFrame
) -> DataFrame:
    """Count active establishments and estimate distinct companies over a state and sector cube.

    The input is scanned once; the three coarser levels merge the finest-grained sketches.
    """
    company_hash = xxhash64("cnpj_basico")
    levels = lit(["uf_setor", "uf", "setor", "total"])
    return (
        with_sector(establishments.filter(is_active()), activities)
        .groupBy("uf", "setor")
        .agg(
            count("*").alias("sites"),
            hll_sketch_agg(company_hash, _REGISTER_BITS).alias("sketch"),
        )
        .cube("uf", "setor")
        .agg(
            get(levels, grouping_id().cast("int")).alias("nivel"),
            F.sum("sites").alias("estabelecimentos"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("empresas"),
        )
        .select("nivel", "uf", "setor", "estabelecimentos", "empresas")
    )


def approx_common_trade_names(
    establishments: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find trade names used by an estimated `min_share` or more of a state's active, named sites."""
    top_k = math.ceil(1 / min_share)
    max_items_tracked = max(_MAX_TRACKED_NAMES, 10 * top_k)
    frequent_names = call_function(
        "approx_top_k", col("nome_fantasia"), lit(top_k), lit(max_items_tracked)
    )
    return (
        filter_valid_trade_names(establishments.filter(is_active() & isnotnull("uf")))
        .groupBy("uf")
        .agg(count("*").alias("total"), frequent_names.alias("frequent"))
        .select("uf", inline("frequent").alias("nome_fantasia", "ativos"), "total")
        .filter(col("ativos") >= min_share * col("total"))
    )
