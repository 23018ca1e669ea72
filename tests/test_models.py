"""Test that each model beats a simple baseline on held-out data and has no target leakage."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, desc, explode, expr, lit, when

from tellerstar.models import anomalies, churn, failure_risk, fees, forecast, segments
from tellerstar.schema import CHANNELS, DIM_CLIENT, FACT
from tellerstar.sources.tables import open_star
from tellerstar.star import Star
from tests.support import connect_duckdb, make_df, to_indexed_pandas

JULY = date(2023, 7, 1)
SEPTEMBER = date(2023, 9, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data(request, data_root) -> str:
    return str(data_root / request.param)


def dated_facts(data_dir: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql("FROM star_transactions JOIN star_date USING (date_id)")
        .df()
        .set_index("transaction_id")
    )


def filter_facts_before(star: Star, cutoff: date) -> Star:
    return star.with_facts(
        star.dated_facts.where(col("date_complete") < cutoff).select(FACT.columns)
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_failure_risk_beats_channel_baseline_and_is_calibrated(spark, data):
    facts = dated_facts(data).assign(failed=lambda df: df.statut == "Echouee")
    train = facts[facts.date_complete.dt.date < JULY]
    holdout = facts.drop(train.index).sort_index()
    scored = to_indexed_pandas(
        failure_risk.predict_failure_risk(open_star(spark, data)), "transaction_id"
    )
    assert scored.est_echec.equals(holdout.failed)
    channel_baseline = holdout.canal.map(train.groupby("canal").failed.mean())
    assert (
        area_under_curve(holdout.failed, scored.probabilite)
        > area_under_curve(holdout.failed, channel_baseline) + 0.02
    )
    assert scored.probabilite.mean() == pytest.approx(train.failed.mean(), rel=0.1)


def test_failure_risk_has_no_target_leakage(spark, sample_data):
    star = open_star(spark, sample_data)
    altered_status = when(col("date_complete") >= JULY, "Echouee").otherwise(
        col("statut")
    )
    altered_star = star.with_facts(
        star.dated_facts.withColumn("statut", altered_status).select(FACT.columns)
    )
    expected, actual = (
        to_indexed_pandas(
            failure_risk.predict_failure_risk(s), "transaction_id"
        ).probabilite
        for s in (star, altered_star)
    )
    np.testing.assert_allclose(expected, actual, atol=1e-9)


def test_churn_is_no_worse_than_recency_and_beats_constant_baseline(spark, data):
    facts = dated_facts(data)
    is_before_cutoff = facts.date_complete.dt.date < JULY
    days_inactive = (
        pd.Timestamp(JULY)
        - facts[is_before_cutoff].groupby("client_id").date_complete.max()
    ).dt.days
    scored = to_indexed_pandas(
        churn.predict_churn_risk(open_star(spark, data)), "client_id"
    )
    assert scored.jours_inactif.to_dict() == days_inactive.to_dict()
    assert (
        scored.est_parti != scored.index.isin(facts[~is_before_cutoff].client_id)
    ).all()
    assert area_under_curve(scored.est_parti, scored.probabilite) >= area_under_curve(
        scored.est_parti, days_inactive
    )
    assert (
        (scored.probabilite - scored.est_parti) ** 2
    ).mean() < 0.8 * scored.est_parti.var(ddof=0)


def test_churn_has_no_target_leakage(spark, sample_data):
    star = open_star(spark, sample_data)
    expected, actual = (
        to_indexed_pandas(churn.predict_churn_risk(s), "client_id").probabilite
        for s in (star, filter_facts_before(star, JULY))
    )
    np.testing.assert_allclose(expected, actual, atol=1e-9)


def test_segment_prediction_beats_birth_decade_baseline(spark, data):
    clients = (
        connect_duckdb(data)
        .sql(
            "SELECT segment, coalesce(year(date_naissance) // 10, 0) AS decade FROM star_client"
        )
        .df()
    )
    baseline_accuracy = clients.groupby("decade").segment.agg(
        lambda labels: labels.value_counts().max()
    ).sum() / len(clients)
    predicted = segments.predict_segments(open_star(spark, data)).toPandas()
    assert predicted.client_id.nunique() == len(predicted) == len(clients)
    assert predicted.a_revoir.equals(predicted.segment != predicted.segment_predit)
    assert 1 - predicted.a_revoir.mean() > baseline_accuracy + 0.05


def test_segment_prediction_has_no_target_leakage(spark, sample_data):
    star = open_star(spark, sample_data)
    most_active_id = (
        star.facts.groupBy("client_id").count().orderBy(desc("count")).first().client_id
    )
    segment = when(col("client_id") == most_active_id, "Unique").otherwise(
        col("segment")
    )
    relabelled = star.clients.withColumn("segment", segment)
    predicted = segments.predict_segments(
        Star({DIM_CLIENT: relabelled, FACT: star.facts}.get)
    )
    assert predicted.where("segment_predit = 'Unique'").isEmpty()


@pytest.mark.parametrize("size", [1, 2, 4])
def test_models_handle_very_small_datasets(spark, sample_data, size):
    star = open_star(spark, sample_data)
    facts = star.facts.orderBy("transaction_id").limit(size)
    clients = star.clients.join(facts, "client_id", "left_semi")
    small_star = Star(
        lambda table: {DIM_CLIENT: clients, FACT: facts}.get(table, star.table(table))
    )
    predicted = segments.predict_segments(small_star).toPandas()
    assert (
        len(predicted) == clients.count()
        and predicted.segment_predit.isin(predicted.segment).all()
    )
    assert (
        segments.cluster_by_behaviour(small_star).toPandas().groupe.between(1, 5).all()
    )
    assert (
        churn.predict_churn_risk(small_star).toPandas().probabilite.between(0, 1).all()
    )
    assert (
        forecast.forecast_branch_volume(small_star)
        .toPandas()
        .nb_prevu.between(0, size)
        .all()
    )


def test_behaviour_clusters_have_low_within_cluster_variance(spark, data):
    facts = dated_facts(data)
    amounts = facts.montant.abs().groupby(facts.client_id)
    channel_shares = [
        (facts.canal == channel).groupby(facts.client_id).mean() for channel in CHANNELS
    ]
    features = np.column_stack(
        [np.log1p(amounts.size()), np.log1p(amounts.mean()), *channel_shares]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = to_indexed_pandas(
        segments.cluster_by_behaviour(open_star(spark, data)), "client_id"
    )
    assert clusters.nb_transactions.to_dict() == amounts.size().to_dict() and set(
        clusters.groupe
    ) == {1, 2, 3, 4, 5}

    labels = clusters.groupe.to_numpy() - 1
    distances = np.column_stack(
        [
            ((scaled - scaled[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(5)
        ]
    )
    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    assert distances[np.arange(len(labels)), labels].sum() < 0.6 * (scaled**2).sum()


def assert_beats_four_week_baseline(star: Star, facts: pd.DataFrame) -> None:
    recent_facts = facts[facts.date_complete.between("2023-08-04", "2023-08-31")]
    weekday_means = (
        recent_facts.groupby(
            ["agence_id", recent_facts.date_complete.dt.weekday]
        ).size()
        / 4
    )
    true_counts = facts.groupby(["agence_id", facts.date_complete.dt.date]).size()
    predicted = to_indexed_pandas(
        forecast.forecast_branch_volume(star), "agence_id", "date_complete"
    )
    assert len(predicted) == 28 * star.branches.count()
    assert list(predicted.nb_transactions) == [
        true_counts.get(key, 0) for key in predicted.index
    ]
    baseline = [
        weekday_means.get((branch, day.weekday()), 0) for branch, day in predicted.index
    ]
    assert (predicted.nb_prevu >= 0).all()
    assert ((predicted.nb_transactions - predicted.nb_prevu) ** 2).mean() < 0.9 * (
        (predicted.nb_transactions - baseline) ** 2
    ).mean()


def test_forecast_beats_four_week_weekday_baseline(spark, data):
    assert_beats_four_week_baseline(open_star(spark, data), dated_facts(data))


# Synthetic volume scenarios: each SQL expression gives the number of copies of each fact row.
REGIME_CHANGES = {
    "step up": "int(date_complete >= '2023-07-01' OR transaction_id % 15 = 0)",
    "recent step up": "int(date_complete >= '2023-08-10' OR transaction_id % 15 = 0)",
    "step down": "int(date_complete < '2023-07-20' OR transaction_id % 15 = 0)",
    "some branches grow": "int(date_complete >= '2023-07-01' OR agence_id % 3 > 0 OR transaction_id % 15 = 0)",
    "one huge day": "if(date_complete = '2023-07-27', 300, 1)",
}


@pytest.mark.parametrize("upheaval", REGIME_CHANGES)
def test_forecast_adapts_to_level_shifts_and_ignores_one_day_spikes(
    spark, data_root, upheaval
):
    star = open_star(spark, str(data_root / "sf0.1"))
    facts = star.dated_facts.withColumn(
        "copy", explode(array_repeat(lit(0), expr(REGIME_CHANGES[upheaval])))
    )
    facts_pdf = (
        facts.select("agence_id", "date_complete")
        .toArrow()
        .to_pandas(date_as_object=False)
    )
    assert_beats_four_week_baseline(
        star.with_facts(facts.select(FACT.columns)), facts_pdf
    )


def test_forecast_has_no_target_leakage(spark, sample_data):
    star = open_star(spark, sample_data)
    stars = (star, filter_facts_before(star, SEPTEMBER))
    expected, actual = (
        to_indexed_pandas(
            forecast.forecast_branch_volume(s), "agence_id", "date_complete"
        ).nb_prevu
        for s in stars
    )
    np.testing.assert_allclose(expected, actual, atol=1e-9)


def test_fee_estimates_match_least_squares_fit(spark, sample_data):
    estimates = to_indexed_pandas(
        fees.estimate_missing_fees(open_star(spark, sample_data)), "transaction_id"
    )
    facts = dated_facts(sample_data)
    assert len(estimates) == facts.frais.isna().sum()
    for _, group in facts.groupby(fees.FEE_GROUP_COLUMNS):
        observed = group[group.frais.notna()]
        missing = group[group.frais.isna()]
        coefficients = np.polyfit(observed.montant, observed.frais, 1)
        np.testing.assert_allclose(
            estimates.frais_estime[missing.index],
            np.polyval(coefficients, missing.montant),
            atol=1e-9,
        )
        assert (estimates.nb_exemples[missing.index] == len(observed)).all()


def test_fee_estimates_handle_constant_amounts_and_no_training_rows(spark):
    examples = [
        *(("flat", "0.10", fee) for fee in ("1", "2", "6")),
        ("flat", "9", None),
        ("new", "9", None),
    ]
    facts = [
        (
            transaction_id,
            1,
            1,
            1,
            Decimal(amount),
            transaction_type,
            "GAB",
            "Effectuee",
            fee and Decimal(fee),
        )
        for transaction_id, (transaction_type, amount, fee) in enumerate(examples)
    ]
    estimates = (
        fees.estimate_missing_fees(Star({FACT: make_df(spark, FACT, facts)}.get))
        .orderBy("transaction_id")
        .collect()
    )
    assert [(row.nb_exemples, row.frais_estime) for row in estimates] == [
        (3, 3.0),
        (0, None),
    ]


def test_injected_outlier_has_highest_anomaly_score_for_its_client(spark, sample_data):
    star = open_star(spark, sample_data)
    facts = dated_facts(sample_data)
    active_clients = (
        facts.groupby("client_id")
        .filter(lambda group: 20 <= len(group) <= 60)
        .groupby("client_id")
    )
    sunday_id = int(facts[facts.jour_semaine == "Dimanche"].date_id.iloc[0])
    least_used_branch = int(facts.agence_id.value_counts().idxmin())
    # Synthetic fraud: a large withdrawal on a Sunday at the least-used branch.
    withdrawal = ("Retrait", "GAB", "Effectuee", None)
    fraud_rows = [
        (
            -i,
            int(client),
            least_used_branch,
            sunday_id,
            Decimal(int(100 * group.montant.median())),
            *withdrawal,
        )
        for i, (client, group) in enumerate(list(active_clients)[:20], start=1)
    ]
    star_with_fraud = star.with_facts(
        star.facts.union(make_df(spark, FACT, fraud_rows))
    )
    scores = to_indexed_pandas(
        anomalies.compute_anomaly_scores(star_with_fraud), "transaction_id"
    )
    assert (
        len(scores) == len(facts) + 20
        and np.isfinite(scores.score).all()
        and (scores.score >= 0).all()
    )
    assert area_under_curve(scores.index.to_series() < 0, scores.score) > 0.99
    assert sum(scores.groupby("client_id").score.idxmax() < 0) >= 18


def test_burst_of_typical_payments_gets_high_anomaly_scores(spark, sample_data):
    star = open_star(spark, sample_data)
    client_id = (
        star.totals("client_id")
        .where("nb_transactions BETWEEN 20 AND 60")
        .agg(F.min("client_id"))
        .first()[0]
    )
    typical_payment = (
        star.facts.where(col("client_id") == client_id).orderBy("montant").collect()[10]
    )
    # Synthetic fraud: repeat a typical payment for this client ten more times on the same day.
    burst_df = make_df(spark, FACT, [(-i, *typical_payment[1:]) for i in range(1, 11)])
    scores = to_indexed_pandas(
        anomalies.compute_anomaly_scores(star.with_facts(star.facts.union(burst_df))),
        "transaction_id",
    )
    burst_scores = scores[scores.index < 0]
    assert set(burst_scores.facteur_principal) == {
        "rafale"
    } and burst_scores.score.min() > scores.score.quantile(0.99)
