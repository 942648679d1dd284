"""Forecast a year of openings per state from its own level and the national trend and seasonality.

Most states have too few monthly openings to estimate their own trend or seasonality, so both are
pooled. A forecast is the state's expected annual total multiplied by the month's national share.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from firmscope.functions.numbers import total
from firmscope.operators.aggregates import OPENINGS_SINCE, opened_between
from firmscope.sources.scratch import Store, materialized

# Exponential decay factors applied to a year's weight for each year of lag.
_LEVEL_DECAY = 0.6
_TREND_DECAY = 0.75

_MONTHS = range(1, 13)


def forecast_openings(
    establishments: DataFrame, year: int, store: Store = materialized
) -> DataFrame:
    """Forecast each month of `year` using only data from earlier years.

    Returns the forecast (`previsao`), actuals (`aberturas`) and a prior-year baseline
    (`ano_anterior`).
    """
    openings = opened_between(establishments, OPENINGS_SINCE, date(year, 12, 31))
    counts = store(
        openings.filter(isnotnull("uf"))
        .withColumns(
            {"lag": year - F.year("data_inicio"), "month": F.month("data_inicio")}
        )
        .groupBy("uf", "lag", "month")
        .count()
    )
    lag, month = col("lag"), col("month")
    # Safe to collect: one row per month of history, regardless of registry size.
    national_counts = counts.filter(lag > 0).groupBy(lag, month).sum("count").collect()
    year_weights, month_shares = _fit_national(national_counts)

    expected_total = F.sum(col("count") * get(lit(year_weights), lag))
    months = [
        struct(
            lit(date(year, month_num, 1)).alias("mes"),
            total("count", (lag == 0) & (month == month_num)).alias("aberturas"),
            (expected_total * share).alias("previsao"),
            total("count", (lag == 1) & (month == month_num)).alias("ano_anterior"),
        )
        for month_num, share in zip(_MONTHS, month_shares)
    ]
    return (
        counts.groupBy("uf")
        .agg(array(*months).alias("months"), (F.max(lag) > 0).alias("has_history"))
        .filter("has_history")
        .select("uf", inline("months"))
    )


def _fit_national(
    history: Sequence[tuple[int, int, int]],
) -> tuple[list[float], list[float]]:
    """Fit year weights (indexed by lag) and monthly shares from (year lag, month, openings) rows.

    The weights convert a state's annual openings into its expected total, adjusted for growth.
    The forecast year itself has weight 0.
    """
    num_years = max((lag for lag, _, _ in history), default=1)
    openings = np.zeros((num_years, len(_MONTHS)))
    for lag, month, count in history:
        openings[lag - 1, month - 1] = count
    lags = np.arange(1, num_years + 1)
    totals = openings.sum(axis=1) + 1

    fit_weights = np.sqrt(totals * _TREND_DECAY**lags)
    log_growth = (
        np.polyfit(-lags, np.log(totals), deg=1, w=fit_weights)[0]
        if num_years > 2
        else 0.0
    )
    recency = _LEVEL_DECAY**lags
    year_weights = recency / (recency @ np.exp(-log_growth * lags))
    month_totals = openings.sum(axis=0) + 1
    return [0.0, *year_weights.tolist()], (month_totals / month_totals.sum()).tolist()


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Return one row: total absolute error, the prior-year baseline's error, and their ratio."""
    error = F.sum(F.abs(col("previsao") - col("aberturas")))
    baseline_error = F.sum(F.abs(col("ano_anterior") - col("aberturas")))
    return forecast.agg(
        error.alias("erro"),
        baseline_error.alias("erro_ano_anterior"),
        try_divide(error, baseline_error).alias("razao"),
    )
