"""Predict the probability that a company is still active using logistic regression."""

import json
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    from_json,
    get,
    lit,
    log10,
    log1p,
    struct,
    unwrap_udt,
    zip_with,
)

from firmscope.models.holdout import area_under_curve, is_held_out
from firmscope.operators.aggregates import OPENINGS_SINCE, opened_between
from firmscope.operators.code_lists import with_sector
from firmscope.operators.marts import is_active
from firmscope.sources.scratch import Store, materialized

# Status, status date and status reason are excluded to avoid target leakage.
FEATURES = [
    "age",
    "log_age",
    "setor",
    "uf",
    "porte",
    "natureza_juridica",
    "capital_digits",
]

_HASHED_FEATURES = 1 << 12


def company_features(
    establishments: DataFrame, companies: DataFrame, activities: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per company whose head office has an opening date.

    Each row holds the features, the label `ativa` and the holdout flag `teste`.
    """
    head_offices = opened_between(
        establishments.filter("eh_matriz"), OPENINGS_SINCE, as_of
    )
    labeled = (
        with_sector(head_offices, activities)
        .groupBy("cnpj_basico")
        .agg(
            (count_if(is_active()) > 0).alias("ativa"),
            F.min(struct("data_inicio", "setor", "uf")).alias("earliest"),
        )
        .select("cnpj_basico", is_held_out().alias("teste"), "ativa", "earliest.*")
    )
    registrations = companies.groupBy("cnpj_basico").agg(
        F.min("porte").alias("porte"),
        F.min("natureza_juridica").alias("natureza_juridica"),
        floor(log10(F.max("capital_social"))).cast("string").alias("capital_digits"),
    )
    age_years = floor(datediff(lit(as_of), "data_inicio") / 365)
    return labeled.join(registrations, "cnpj_basico", "left").withColumns(
        {"age": age_years, "log_age": log1p(age_years)}
    )


def predict_survival(features: DataFrame, store: Store = materialized) -> DataFrame:
    """Train on companies outside the holdout set and add `probabilidade` to every company.

    Companies with identical features are aggregated into one weighted example, so the cost of an
    optimizer iteration is independent of registry size.
    """
    features = store(features)
    label = col("ativa").cast("double").alias("label")
    examples = store(features.filter(~col("teste")).groupBy(*FEATURES, label).count())
    if examples.isEmpty():
        return features.withColumn("probabilidade", lit(0.5)).drop(*FEATURES)
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.01, tol=1e-4
    )
    probability = _probability(estimator.fit(hasher.transform(examples))).alias(
        "probabilidade"
    )
    return (
        hasher.transform(features)
        .select(*features.columns, probability)
        .drop(*FEATURES)
    )


def _probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as a column expression over the sparse `features` vector.

    Avoids `model.transform`, which serializes the session with its tasks. That fails on Spark 4.1
    once any job in the session has observed a metric.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = unwrap_udt("features")
    terms = zip_with(
        vector["indices"], vector["values"], lambda i, x: get(weights, i) * x
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, x: acc + x))
    )


def survival_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: model AUC, age-only baseline AUC, and calibration."""
    holdout = predictions.filter("teste")
    model_auc = area_under_curve(holdout, floor(col("probabilidade") * 10_000), "ativa")
    age_auc = area_under_curve(holdout, col("data_inicio"), "ativa")
    return holdout.agg(
        count("*").alias("empresas"),
        avg("probabilidade").alias("probabilidade_media"),
        avg(col("ativa").cast("int")).alias("fracao_ativas"),
    ).withColumns({"auc": model_auc, "auc_idade": age_auc})
