"""Test that the models beat their baselines on held-out data without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from firmscope.frames import create_literal_df
from firmscope.models import forecast, sector_names, segments, survival
from firmscope.queries import analyses, analyses_sql, marts, marts_sql, models
from firmscope.queries.defaults import AS_OF
from firmscope.sources.inputs import read_input
from tests.support import assert_same_rows, run_duckdb_query

parametrize_realistic_datasets = pytest.mark.parametrize(
    "folder", ["sample", "larger"], indirect=True
)
parametrize_edge_case_datasets = pytest.mark.parametrize(
    "folder", ["messy", "nine_sites", "empty"], indirect=True
)

LABELLED_COMPANIES_SQL = f"""
SELECT cnpj_basico, right(cnpj_basico, 1) IN ('0', '1') AS teste,
       count(*) FILTER (situacao = 'Ativa') > 0 AS ativa, min(data_inicio) AS started
FROM ({marts_sql.ESTABLISHMENTS})
WHERE eh_matriz AND data_inicio BETWEEN DATE '1990-01-01' AND {marts_sql.TODAY} GROUP BY cnpj_basico
"""

EXPECTED_MONTHLY_OPENINGS_SQL = f"""
WITH opened AS (
    SELECT uf, CAST(date_trunc('month', data_inicio) AS DATE) AS month
    FROM ({marts_sql.ESTABLISHMENTS}) WHERE uf IS NOT NULL AND year(data_inicio) >= 1990)
SELECT uf, mes, count(*) FILTER (month = mes) AS aberturas,
       count(*) FILTER (month = mes - INTERVAL 1 YEAR) AS last_year
FROM (SELECT DISTINCT uf, make_date(2025, unnest(range(1, 13)), 1) AS mes
      FROM opened WHERE year(month) < 2025) NATURAL JOIN opened
GROUP BY uf, mes
"""

NAMED_ESTABLISHMENTS_SQL = f"""
SELECT cnpj_basico, cnpj_ordem, upper(nome_fantasia), setor, right(cnpj_basico, 1) IN ('0', '1')
FROM ({marts_sql.typed_establishments("estabelecimentos", "cnpj_ordem")})
NATURAL LEFT JOIN ({marts_sql.SECTOR_LOOKUP})
WHERE regexp_matches(nome_fantasia, '[A-Za-zÀ-ÿ]{{3}}')
"""


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (~labels).sum()


@parametrize_realistic_datasets
def test_survival_model_beats_age_baseline_and_is_calibrated(spark, folder):
    ground_truth = run_duckdb_query(folder, LABELLED_COMPANIES_SQL).to_pandas()
    predictions = (
        models.survival_model(spark, folder).toArrow().to_pandas().merge(ground_truth)
    )
    assert len(predictions) == len(ground_truth)
    test = predictions[predictions.teste]
    assert auc(test.probabilidade, test.ativa) >= auc(test.started, test.ativa) + 0.03
    assert test.probabilidade.mean() == pytest.approx(test.ativa.mean(), abs=0.05)


@parametrize_edge_case_datasets
def test_survival_model_scores_every_company(spark, folder):
    predictions = models.survival_model(spark, folder)
    assert_same_rows(
        predictions.drop("probabilidade"),
        run_duckdb_query(folder, LABELLED_COMPANIES_SQL).drop("started"),
    )
    assert all(0 <= row.probabilidade <= 1 for row in predictions.collect())


def test_survival_model_uses_held_out_labels_only_for_evaluation(spark, sample):
    tables = marts.establishments(spark, sample), marts.companies(spark, sample)
    features = survival.company_features(
        *tables, marts.dim_activity(spark, sample), AS_OF
    )
    flipped_df = features.withColumn("ativa", col("ativa") != col("teste"))
    predictions = survival.predict_survival(features)
    scores, flipped_scores = (
        df.orderBy("cnpj_basico").toPandas()
        for df in (predictions, survival.predict_survival(flipped_df))
    )
    np.testing.assert_allclose(
        scores.probabilidade, flipped_scores.probabilidade, atol=1e-9
    )

    report = survival.survival_quality(predictions).first()
    test = scores[scores.teste]
    assert report.empresas == len(test)
    assert report.auc == pytest.approx(auc(test.probabilidade, test.ativa), abs=1e-3)
    assert report.auc_idade == pytest.approx(auc(test.data_inicio, test.ativa))


@parametrize_realistic_datasets
def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    ground_truth = run_duckdb_query(folder, EXPECTED_MONTHLY_OPENINGS_SQL).to_pandas()
    forecast_df = forecast.forecast_openings(marts.establishments(spark, folder), 2025)
    predictions = forecast_df.toPandas().merge(ground_truth)
    assert len(predictions) == len(ground_truth)
    absolute_error = (predictions.previsao - predictions.aberturas).abs().sum()
    error_ratio = (
        absolute_error / (predictions.last_year - predictions.aberturas).abs().sum()
    )
    assert error_ratio <= 0.95
    assert forecast.forecast_quality(forecast_df).first().razao == pytest.approx(
        error_ratio
    )


@parametrize_edge_case_datasets
def test_forecast_covers_twelve_months_for_each_state_with_history(spark, folder):
    predictions = models.openings_forecast(spark, folder)
    assert_same_rows(
        predictions.drop("previsao"),
        run_duckdb_query(folder, EXPECTED_MONTHLY_OPENINGS_SQL).drop("last_year"),
    )
    assert all(0 <= row.previsao < float("inf") for row in predictions.collect())


def test_forecast_logs_quality_report(spark, messy, caplog):
    caplog.set_level("INFO", "firmscope")
    models.openings_forecast(spark, messy)
    assert "erro_ano_anterior" in caplog.text


def test_forecast_excludes_target_year_from_training(spark, sample):
    full_df = marts.establishments(spark, sample)
    history_df = full_df.where(col("data_inicio") < date(2025, 1, 1))
    forecasts = (
        forecast.forecast_openings(df, 2025).drop("aberturas")
        for df in (full_df, history_df)
    )
    assert_same_rows(*forecasts)


def test_forecast_recovers_noise_free_trend_and_seasonality(spark):
    def expected_openings(year, month):
        return (150 if month == 1 else 50) * 1.2 ** (year - 2020)

    days = [
        date(year, month, 1) for year in range(2020, 2025) for month in range(1, 13)
    ]
    rows = [
        ("SP", day)
        for day in days
        for _ in range(int(expected_openings(day.year, day.month)))
    ]
    predictions = forecast.forecast_openings(
        create_literal_df(spark, rows, "uf string, data_inicio date"), 2025
    )
    for row in predictions.collect():
        assert row.previsao == pytest.approx(
            expected_openings(2025, row.mes.month), rel=0.02
        )


def compute_segment_distances(
    spark, folder
) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Return cluster assignments, reference profiles and all profile-to-centroid distances."""
    sector_mix = run_duckdb_query(folder, analyses_sql.SECTOR_MIX).to_pandas()
    counts = sector_mix.pivot(
        index="municipio", columns="setor", values="ativos"
    ).fillna(0)
    counts = counts[counts.sum(axis=1) >= 10]
    assignments = models.municipality_segments(spark, folder).toPandas()
    assignments = assignments.set_index("municipio").sort_index()
    assert assignments.ativos.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(assignments.ativos, axis=0)
    assigned_centroids = profiles.groupby(assignments.segmento).transform("mean")
    np.testing.assert_allclose(
        assignments.distancia,
        np.linalg.norm(profiles - assigned_centroids, axis=1),
        atol=1e-12,
    )
    differences = (
        profiles.to_numpy()[:, None] - assigned_centroids.drop_duplicates().to_numpy()
    )
    return assignments, profiles, np.linalg.norm(differences, axis=2)


@parametrize_realistic_datasets
def test_segments_are_compact_and_converged(spark, folder):
    assignments, profiles, centroid_distances = compute_segment_distances(spark, folder)
    assert set(assignments.segmento) == set(range(5))
    assert (
        np.mean(assignments.distancia <= centroid_distances.min(axis=1) + 1e-12) >= 0.95
    )
    assert (assignments.distancia**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@parametrize_edge_case_datasets
def test_segmentation_handles_fewer_municipalities_than_clusters(spark, folder):
    assignments, _, _ = compute_segment_distances(spark, folder)
    assert set(assignments.segmento) <= set(range(5))


def test_segment_profiles_cover_all_sectors(spark, messy):
    assignments = segments.segment_municipalities(
        analyses.sector_mix(spark, messy), groups=2
    )
    profiles_by_segment = (
        segments.segment_profiles(assignments).toPandas().groupby("segmento")
    )
    assert profiles_by_segment.size().tolist() == [22, 22]
    assert profiles_by_segment.participacao.sum().tolist() == pytest.approx([1, 1])
    assert profiles_by_segment.municipios.first().sum() == assignments.count()


@parametrize_realistic_datasets
def test_sector_model_beats_majority_class_baseline(spark, folder):
    predictions = models.sector_from_name(spark, folder)
    labelled = predictions.toArrow().to_pandas().dropna(subset="setor")
    test = labelled[labelled.teste]
    accuracy = (test.setor_previsto == test.setor).mean()
    baseline = (test.setor == labelled[~labelled.teste].setor.mode()[0]).mean()
    assert accuracy >= baseline + 0.3
    assert_same_rows(
        sector_names.sector_accuracy(predictions), [(len(test), accuracy, baseline)]
    )


@parametrize_edge_case_datasets
def test_every_name_gets_one_sector_seen_in_training(spark, folder):
    predictions = models.sector_from_name(spark, folder)
    assert_same_rows(
        predictions.drop("setor_previsto"),
        run_duckdb_query(folder, NAMED_ESTABLISHMENTS_SQL),
    )
    rows = predictions.collect()
    training_sectors = {row.setor for row in rows if row.setor and not row.teste}
    assert {row.setor_previsto for row in rows} <= training_sectors
    name_sector_pairs = {(row.nome_fantasia, row.setor_previsto) for row in rows}
    assert len(name_sector_pairs) == len(dict(name_sector_pairs))


def test_sector_model_ignores_held_out_labels(spark, sample):
    staging_df = read_input(spark, sample, "estabelecimentos")
    named_df = sector_names.named_establishments(
        staging_df, marts.dim_activity(spark, sample)
    )
    relabelled_df = named_df.withColumn(
        "setor", when(col("teste"), "Outro").otherwise(col("setor"))
    )
    assert_same_rows(
        *(
            sector_names.predict_sectors(df).drop("setor")
            for df in (named_df, relabelled_df)
        )
    )

    untrained_predictions = sector_names.predict_sectors(named_df.where("teste"))
    assert_same_rows(
        untrained_predictions.select("setor_previsto").distinct(), [(None,)]
    )
