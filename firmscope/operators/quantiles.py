"""Weighted medians and quantiles, computed without shuffling an entire group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    equal_null,
    explode,
    expr,
    floor,
    getbit,
    length,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    sequence,
    signum,
    when,
)

# Values within about 0.1% of each other share a histogram bin.
_BINS_PER_LOG_UNIT = 1024

# A sketch's rank error is at most 1/2000, and sampling it at 200 points adds at most 1/400.
_SKETCH_ACCURACY = 2000
_SKETCH_POINTS = 200


def exact_median(
    df: DataFrame, key_col: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute the `total` weight and exact weighted `median` per key, including the null key.

    Sorting an entire group would send it to a single task. Instead, a fine-grained histogram
    locates the one or two bins containing the median, and only their distinct values are sorted.
    """
    signed_log = signum(value_col) * log1p(F.abs(value_col))
    counts = (
        df.groupBy(key_col, value_col)
        .agg(F.sum(weight_col).alias("n"))
        .withColumn("band", floor(signed_log * _BINS_PER_LOG_UNIT))
    )
    group_window = Window.partitionBy(key_col)
    weight = col("n")
    weight_below = col("below")
    total_weight = col("total")
    median_bins = (
        counts.groupBy(key_col, "band")
        .agg(F.sum("n").alias("n"))
        .select(
            col(key_col).alias("middle_key"),
            col("band").alias("middle_band"),
            weight,
            (F.sum(weight).over(group_window.orderBy("band")) - weight).alias("below"),
            F.sum(weight).over(group_window).alias("total"),
        )
        .filter(total_weight.between(2 * weight_below, 2 * (weight_below + weight)))
        .drop("n")
    )
    in_median_bin = equal_null(key_col, "middle_key") & equal_null(
        "band", "middle_band"
    )
    cumulative_window = group_window.orderBy(value_col)
    rank = F.min(weight_below).over(cumulative_window) + F.sum(weight).over(
        cumulative_window
    )
    lower_median = F.min(when(2 * col("rank") >= total_weight, col(value_col)))
    upper_median = F.min(when(2 * col("rank") > total_weight, col(value_col)))
    return (
        counts.join(median_bins, in_median_bin)
        .withColumn("rank", rank)
        .groupBy(key_col, "total")
        .agg((lower_median / 2 + upper_median / 2).alias("median"))
    )


def _sketch_points(value_col: str) -> Column:
    """Build an aggregate expression that estimates the median of each equal-frequency bin."""
    probabilities = ", ".join(
        str((step + 0.5) / _SKETCH_POINTS) for step in range(_SKETCH_POINTS)
    )
    return percentile_approx(
        value_col, expr(f"array({probabilities})"), _SKETCH_ACCURACY
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's exact `total` weight and named quantiles, within 0.3% rank error.

    Spark's quantile sketch does not support weights, and replicating rows by weight is unbounded.
    Instead, each weight is decomposed into powers of two, one sketch is built per power, and each
    group's sketches are merged using evenly spaced sample points.
    """
    highest_bit = length(F.bin(weight_col)) - 1
    sketches = (
        df.withColumn("bit", explode(sequence(lit(0), highest_bit)))
        .filter(getbit(weight_col, "bit") == 1)
        .groupBy(*keys, "bit")
        .agg(
            call_function("shiftleft", count("*"), col("bit")).alias("mass"),
            _sketch_points(value_col).alias("points"),
        )
    )
    group_window = Window.partitionBy(*keys)
    cdf = F.sum("mass").over(group_window.orderBy(value_col)) / F.sum("mass").over(
        group_window
    )
    return (
        sketches.select(*keys, "mass", posexplode("points").alias("step", value_col))
        .withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(
            F.sum(when(col("step") == 0, col("mass"))).alias("total"),
            *(
                F.min(when(col("reached") >= probability, col(value_col))).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )
