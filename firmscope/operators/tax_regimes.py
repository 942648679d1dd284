"""Metrics for the small-business tax regimes: Simples, and MEI for micro-entrepreneurs."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
)

from firmscope.frames import create_literal_df
from firmscope.functions.dates import truncate_to_month, months_since, parse_date
from firmscope.functions.numbers import percentage, total
from firmscope.operators.aggregates import opened_between

SIMPLES_CREATED = date(2007, 7, 1)
MEI_CREATED = date(2009, 7, 1)

# Entry and exit date columns for each regime.
REGIMES = {
    "Simples": ("data_opcao_simples", "data_exclusao_simples"),
    "MEI": ("data_opcao_mei", "data_exclusao_mei"),
}

_MONTHS_PER_BITMAP = 62


def mei_openings(
    establishments: DataFrame, simples: DataFrame, as_of: date
) -> DataFrame:
    """Count head office openings per month and state, and how many had joined MEI by that month."""
    mei_entries_df = (
        simples.select("cnpj_basico", parse_date(col("data_opcao_mei")).alias("entry"))
        .filter(isnotnull("entry"))
        .groupBy("cnpj_basico")
        .agg(truncate_to_month(F.min("entry")).alias("entry"))
    )
    return (
        opened_between(establishments.filter("eh_matriz"), MEI_CREATED, as_of)
        .groupBy(
            "cnpj_basico", truncate_to_month(col("data_inicio")).alias("mes"), "uf"
        )
        .count()
        .join(mei_entries_df, "cnpj_basico", "left")
        .groupBy("mes", "uf")
        .agg(
            F.sum("count").alias("aberturas"),
            total("count", col("entry") <= col("mes")).alias("mei"),
        )
        .withColumn("pct_mei", percentage(col("mei"), col("aberturas")))
    )


def tax_regime_stock(
    simples: DataFrame, as_of: date, since: date = SIMPLES_CREATED
) -> DataFrame:
    """Count the companies enrolled in each regime at every month end before `as_of`.

    An enrollment period includes its entry date and excludes its exit date. Each period is encoded
    as a bitmap of months, and a company's bitmaps are combined with bitwise OR. This counts
    overlapping periods once and avoids exploding the input into one row per month.
    """
    num_months = (as_of.year - since.year) * 12 + as_of.month - since.month
    bitmap_keys = list(
        product(REGIMES, range(0, max(num_months, 1), _MONTHS_PER_BITMAP))
    )

    # Map null dates past the end of the range: a null entry covers no months, and a null exit
    # leaves the period open-ended.
    month_offsets = {
        column: coalesce(months_since(since, parse_date(col(column))), lit(num_months))
        for columns in REGIMES.values()
        for column in columns
    }

    def build_bitmap(regime: str, offset: int) -> Column:
        entry_mask, exit_mask = (
            _low_bits_mask(col(column) - offset) for column in REGIMES[regime]
        )
        return struct(
            lit(regime).alias("regime"),
            lit(offset).alias("first"),
            bit_or(exit_mask.bitwiseAND(bitwise_not(entry_mask))).alias("bits"),
        )

    bitmap_counts_df = (
        simples.withColumns(month_offsets)
        .groupBy("cnpj_basico")
        .agg(array(*(build_bitmap(*key) for key in bitmap_keys)).alias("bitmaps"))
        .select(inline("bitmaps"))
        .groupBy("regime", "first", "bits")
        .count()
    )
    zero_counts_df = create_literal_df(
        simples.sparkSession,
        [(*key, 0, 0) for key in bitmap_keys],
        "regime string, first int, bits bigint, count bigint",
    )
    month_offset = col("first") + col("bit")
    return (
        bitmap_counts_df.unionByName(zero_counts_df)
        .withColumn("bit", explode(sequence(lit(0), lit(_MONTHS_PER_BITMAP - 1))))
        .filter(month_offset < num_months)
        .groupBy(
            "regime", add_months(lit(since.replace(day=1)), month_offset).alias("mes")
        )
        .agg(F.sum(col("count") * getbit("bits", "bit")).alias("optantes"))
    )


def _low_bits_mask(num_bits: Column) -> Column:
    """Return a mask with the lowest `num_bits` bits set, clamped to the bitmap width."""
    clamped_bits = least(greatest(num_bits, lit(0)), lit(_MONTHS_PER_BITMAP))
    return call_function("shiftleft", lit(1).cast("bigint"), clamped_bits) - 1
