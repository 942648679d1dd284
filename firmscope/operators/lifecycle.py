"""Establishment closure analysis: survival by age and spikes from bulk administrative closures."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    product,
    struct,
    when,
    year,
)

from firmscope.functions.dates import is_in_date_range
from firmscope.functions.numbers import percentage
from firmscope.operators import marts
from firmscope.operators.aggregates import FLOWS_SINCE, OPENINGS_SINCE, opened_between
from firmscope.operators.code_lists import with_description, with_sector


def closure_sweeps(
    estabelecimentos: DataFrame,
    motivos: DataFrame,
    as_of: date,
    min_closures: int = 10,
    min_percent: float = 5,
) -> DataFrame:
    """Find days with at least `min_percent` of their year's closures, and each day's top reason."""
    establishments = marts.establishments(estabelecimentos, "motivo_situacao_cadastral")
    status_date = col("data_situacao")
    reason = col("motivo_situacao_cadastral")
    sort_key = struct((-col("count")).alias("rarity"), reason.alias("code"))
    top_reason = F.min(when(reason.isNotNull(), sort_key))["code"]
    yearly_closures = F.sum("baixas").over(Window.partitionBy(year("dia")))
    closure_spikes = (
        establishments.filter(
            marts.is_closed() & is_in_date_range(status_date, FLOWS_SINCE, as_of)
        )
        .groupBy(status_date.alias("dia"), reason)
        .count()
        .groupBy("dia")
        .agg(F.sum("count").alias("baixas"), top_reason.alias("motivo"))
        .withColumn("pct_ano", percentage(col("baixas"), yearly_closures))
        .filter((col("baixas") >= min_closures) & (col("pct_ano") >= min_percent))
    )
    return with_description(closure_spikes, "motivo", motivos, "descricao").select(
        "dia", "baixas", "pct_ano", "motivo", "descricao"
    )


def lifetime_survival(
    establishments: DataFrame,
    activities: DataFrame,
    as_of: date,
    since: date = OPENINGS_SINCE,
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate per sector and age in years.

    Establishments that have not closed are right-censored at `as_of`. Closed establishments
    without a plausible closing date are excluded.
    """
    start = col("data_inicio")
    end = when(marts.is_closed(), col("data_situacao")).otherwise(as_of)
    observations = opened_between(establishments, since, as_of).filter(
        end.between(start, as_of)
    )
    sector_window = Window.partitionBy("setor")
    survival_rate = 1 - col("baixas") / col("em_risco")
    return (
        with_sector(observations, activities)
        .groupBy("setor", floor(datediff(end, start) / 365).alias("idade"))
        .agg(count("*").alias("ending"), count_if(marts.is_closed()).alias("baixas"))
        .withColumn(
            "em_risco", F.sum("ending").over(sector_window.orderBy(desc("idade")))
        )
        .withColumn(
            "sobrevivencia", product(survival_rate).over(sector_window.orderBy("idade"))
        )
        .select("setor", "idade", "em_risco", "baixas", "sobrevivencia")
    )
