"""Segment municipalities by economic profile using k-means on their sector shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    zip_with,
)

from firmscope.codes import SECTOR_NAMES
from firmscope.functions.numbers import total
from firmscope.sources.scratch import Store, materialized


def segment_municipalities(
    sector_counts: DataFrame,
    groups: int = 5,
    min_active: int = 10,
    seed: int = 0,
    store: Store = materialized,
) -> DataFrame:
    """Cluster the municipalities in `sector_mix` with at least `min_active` active establishments.

    `segmento` is the cluster, `perfil` holds the sector shares, and `distancia` is their Euclidean
    distance from the cluster centroid.
    """
    num_active = F.sum("ativos")
    shares = array(
        *(total("ativos", col("setor") == name) / num_active for name in SECTOR_NAMES)
    )
    profiles = sector_counts.groupBy("municipio").agg(
        num_active.alias("ativos"), shares.alias("perfil")
    )
    profiles = store(profiles.filter(col("ativos") >= min_active))
    groups = profiles.select("perfil").distinct().limit(groups).count()
    if groups < 2:
        return profiles.withColumns(
            {"segmento": lit(0).cast("bigint"), "distancia": lit(0.0)}
        )

    features = profiles.withColumn("features", array_to_vector("perfil"))
    estimator = KMeans(predictionCol="segmento", k=groups, maxIter=100, seed=seed)
    clustered = estimator.fit(features).transform(features)
    centroids = clustered.groupBy("segmento").agg(_mean_profile().alias("mean"))
    diffs = zip_with("perfil", "mean", lambda share, mean: share - mean)
    squared_distance = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
    return clustered.join(centroids, "segmento").select(
        *profiles.columns,
        col("segmento").cast("bigint").alias("segmento"),
        sqrt(squared_distance).alias("distancia"),
    )


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Return each segment's municipality count and mean share per sector."""
    sector_shares = map_from_arrays(lit(list(SECTOR_NAMES)), _mean_profile())
    return (
        segments.groupBy("segmento")
        .agg(count("*").alias("municipios"), sector_shares.alias("shares"))
        .select(
            "segmento", "municipios", explode("shares").alias("setor", "participacao")
        )
    )


def _mean_profile() -> Column:
    return array(*(avg(col("perfil")[i]) for i in range(len(SECTOR_NAMES))))
