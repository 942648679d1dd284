"""Activity metrics for active establishments: secondary codes, co-occurrence, local specialties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    count_if,
    equal_null,
    explode,
    explode_outer,
    isnotnull,
    posexplode,
    size,
    sort_array,
)

from firmscope.frames import ranking_order, top_k_per_group
from firmscope.functions.text import code_set, empty_as_null
from firmscope.operators import marts
from firmscope.operators.code_lists import with_sector
from firmscope.sources.scratch import materialized, workspace


def activity_sets(estabelecimentos: DataFrame) -> DataFrame:
    """Return the `main` code and all sorted, distinct `codes` per active staged establishment."""
    establishments = marts.establishments(estabelecimentos, "cnae_fiscal_secundaria")
    active = establishments.filter(marts.is_active())
    main = empty_as_null(col("cnae"))
    codes = array_union(array(main), code_set(col("cnae_fiscal_secundaria")))
    return active.select(
        main.alias("main"), sort_array(array_compact(codes)).alias("codes")
    )


def secondary_activity_reach(
    estabelecimentos: DataFrame, activities: DataFrame
) -> DataFrame:
    """Count the active establishments listing each code as a main or a secondary activity."""
    is_main = equal_null("cnae", "main")
    counts = (
        activity_sets(estabelecimentos)
        .select("main", explode_outer("codes").alias("cnae"))
        .filter(isnotnull("cnae"))
        .groupBy("cnae")
        .agg(
            count_if(is_main).alias("principal"), count_if(~is_main).alias("secundaria")
        )
    )
    return with_sector(counts, activities).select(
        "cnae", "setor", "principal", "secundaria"
    )


def activity_pairs(estabelecimentos: DataFrame) -> DataFrame:
    """Return co-occurrence counts and lift for activity code pairs in active establishments.

    Pairs are generated from each establishment's code list, avoiding a self-join. Identical lists
    are aggregated first, so a long list shared by all of a chain's establishments is exploded once.
    """
    with workspace(estabelecimentos.sparkSession, "activities") as ws:
        itemsets = ws.store(activity_sets(estabelecimentos).groupBy("codes").count())
        return materialized(_pairs_with_lift(itemsets))


def _pairs_with_lift(itemsets: DataFrame) -> DataFrame:
    total_count = itemsets.filter(size("codes") > 0).agg(F.sum("count")).scalar()
    support = (
        itemsets.select(explode("codes").alias("cnae"), "count")
        .groupBy("cnae")
        .sum("count")
    )
    later_codes = F.slice("codes", col("place") + 2, size("codes"))
    pair_counts = (
        itemsets.select("codes", "count", posexplode("codes").alias("place", "cnae_a"))
        .select("cnae_a", explode(later_codes).alias("cnae_b"), "count")
        .groupBy("cnae_a", "cnae_b")
        .agg(F.sum("count").alias("juntos"))
    )
    observed = col("juntos").cast("double") * total_count
    expected = col("reach_a").cast("double") * col("reach_b")
    return (
        pair_counts.join(support.toDF("cnae_a", "reach_a"), "cnae_a")
        .join(support.toDF("cnae_b", "reach_b"), "cnae_b")
        .select("cnae_a", "cnae_b", "juntos", (observed / expected).alias("lift"))
    )


def sector_mix(
    establishments: DataFrame, activities: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count active establishments by municipality code and sector, excluding unmatched codes."""
    active = establishments.filter(marts.is_active())
    matched = active.join(municipalities, "municipio_codigo", "left_semi")
    return (
        with_sector(matched, activities, "inner")
        .groupBy(col("municipio_codigo").alias("municipio"), "setor")
        .agg(F.count("*").alias("ativos"))
    )


def local_specialties(
    sector_counts: DataFrame, min_active: int = 5, k: int = 3
) -> DataFrame:
    """Return the top `k` sectors per municipality in `sector_mix`, ranked by location quotient.

    `quociente` is the sector's local share divided by its national share. Sectors with fewer than
    `min_active` local establishments count toward the shares but are not ranked.
    """
    count = col("ativos")
    sector_totals = (
        sector_counts.groupBy("setor")
        .agg(F.sum(count).alias("in_sector"))
        .withColumn("in_country", F.sum("in_sector").over(Window.partitionBy()))
    )
    municipality_total = F.sum(count).over(Window.partitionBy("municipio"))
    totals = sector_counts.join(sector_totals, "setor").withColumn(
        "in_town", municipality_total
    )
    location_quotient = (count / col("in_town")) / (
        col("in_sector") / col("in_country")
    )
    # Within a municipality, this share ranks sectors in the same order as the location quotient.
    # With 25 decimal places, only exactly equal shares tie.
    share_of_sector = count.cast("decimal(25, 12)") / col("in_sector").cast(
        "decimal(13, 0)"
    )
    candidates = totals.filter(count >= min_active).withColumn(
        "fraction", share_of_sector
    )
    return top_k_per_group(
        candidates, ["municipio"], ranking_order("fraction", "setor"), k
    ).select(
        "municipio", "posicao", "setor", "ativos", location_quotient.alias("quociente")
    )
