"""Approximate statistics with a bounded error."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.operators import estimates
from firmscope.queries.marts import companies, dim_activity, establishments


def approx_capital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate share capital quantiles of active head offices by state and sector."""
    return estimates.approx_capital_quantiles(
        establishments(spark, folder),
        companies(spark, folder),
        dim_activity(spark, folder),
    )


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active company counts by state, by sector, by both and overall."""
    establishments_df = establishments(spark, folder)
    return estimates.approx_distinct_companies(
        establishments_df, dim_activity(spark, folder)
    )


def approx_common_trade_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent trade names in each state."""
    return estimates.approx_common_trade_names(establishments(spark, folder))
