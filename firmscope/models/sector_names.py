"""Predict a sector from the words in a trade name using naive Bayes.

Words are hashed into a fixed number of features, which bounds the model size and avoids a
vocabulary join at prediction time.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    log,
    max_by,
    regexp_extract_all,
    struct,
    try_divide,
)

from firmscope.models.holdout import is_held_out
from firmscope.operators import marts
from firmscope.operators.aggregates import filter_valid_trade_names
from firmscope.operators.code_lists import with_sector
from firmscope.sources.scratch import Store, materialized


def named_establishments(
    estabelecimentos: DataFrame, activities: DataFrame
) -> DataFrame:
    """Return staged establishments with a valid trade name; `setor` is null for unknown codes."""
    valid = filter_valid_trade_names(
        marts.establishments(estabelecimentos, "cnpj_ordem")
    )
    return with_sector(valid, activities).select(
        "cnpj_basico",
        "cnpj_ordem",
        "nome_fantasia",
        "setor",
        is_held_out().alias("teste"),
    )


def predict_sectors(
    establishments: DataFrame, num_features: int = 1 << 15, store: Store = materialized
) -> DataFrame:
    """Train on labeled rows outside the holdout set and add `setor_previsto` to every row.

    Each name is weighted by its log-scaled row count, so large chains do not dominate training.
    """
    training = establishments.filter(~col("teste") & isnotnull("setor"))
    examples = store(
        training.groupBy("nome_fantasia", "setor").agg(
            (1 + log(count("*"))).alias("weight")
        )
    )
    sectors = sorted(row.setor for row in examples.select("setor").distinct().collect())
    if not sectors:
        return establishments.withColumn("setor_previsto", lit(None).cast("string"))

    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )

    def with_features(df: DataFrame) -> DataFrame:
        words = regexp_extract_all("nome_fantasia", lit(r"\p{L}+"), 0)
        return hasher.transform(df.withColumn("words", words))

    label = array_position(lit(sectors), col("setor")) - 1
    estimator = NaiveBayes(weightCol="weight", smoothing=0.1)
    model = estimator.fit(with_features(examples).withColumn("label", label))
    predicted_sector = get(lit(sectors), col("prediction").cast("int"))
    return model.transform(with_features(establishments)).select(
        *establishments.columns, predicted_sector.alias("setor_previsto")
    )


def sector_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout accuracy of the model and of a majority-class baseline."""
    is_test = col("teste")
    sector_counts = (
        predictions.filter(isnotnull("setor"))
        .groupBy("setor")
        .agg(
            count_if(~is_test).alias("trained"),
            count_if(is_test).alias("tested"),
            count_if(is_test & (col("setor") == col("setor_previsto"))).alias("right"),
        )
    )
    test_count = F.sum("tested")
    baseline_correct = max_by("tested", struct("trained", "setor"))
    return sector_counts.agg(
        test_count.alias("linhas"),
        try_divide(F.sum("right"), test_count).alias("acuracia"),
        try_divide(baseline_correct, test_count).alias("acuracia_base"),
    )
