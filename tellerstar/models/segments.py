"""Client segment prediction and behavioural clustering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, get, isnull, lit, log1p

from tellerstar.functions.draws import DEFAULT_SEED, uniform
from tellerstar.models.learning import channel_shares, feature_vector, log_amount
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.ordered import with_window_measures, row_number
from tellerstar.operators.sizing import materialise
from tellerstar.session import run_concurrently
from tellerstar.star import Star

# Knots of the piecewise-linear birth year features; the model interpolates between adjacent knots.
BIRTH_YEAR_KNOTS = range(1920, 2021, 5)

# MLlib fails if it finds fewer than k initial centroids, which can happen with few init steps on a small dataset.
SEARCH_STEPS = 10


def predict_segments(
    star: Star, num_folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each client's segment from age and behaviour, and flag mismatches with the stored segment.

    Clients are assigned to folds round-robin, and each fold is scored by a model trained on the other folds.
    If there is only one client, its stored segment is used as the prediction.
    """
    features_df = materialise(
        _build_client_features(star).withColumn(
            "draw", uniform("client_id", "fold", seed)
        )
    )
    numbered = with_window_measures(
        features_df, [], ["draw", "client_id"], place=row_number()
    )
    clients = materialise(numbered.withColumn("fold", (col("place") - 1) % num_folds))
    fold_ids = range(min(num_folds, clients.count()))
    if len(fold_ids) > 1:
        predictions = _predict_out_of_fold(clients, fold_ids)
    else:
        predictions = clients.withColumn("segment_predit", col("segment"))
    is_mismatch = col("segment") != col("segment_predit")
    return predictions.select(
        "client_id", "segment", "segment_predit", is_mismatch.alias("a_revoir")
    )


def _build_client_features(star: Star) -> DataFrame:
    """Build ``(client_id, segment, features)`` from birth year, transaction count, amounts and channel usage."""
    measures = [
        log1p(F.count("*")),
        avg(log_amount()),
        avg(log_amount()) ** 2,
        *channel_shares(),
    ]
    behaviour = star.facts.groupBy("client_id").agg(array(*measures).alias("behaviour"))
    behaviour_features = [get("behaviour", i) for i in range(len(measures))]
    birth_year_features = [
        expr(
            f"greatest(0, 1 - abs(year(date_naissance) - {knot}) / {BIRTH_YEAR_KNOTS.step})"
        )
        for knot in BIRTH_YEAR_KNOTS
    ]
    features = feature_vector(
        [*birth_year_features, isnull("behaviour"), *behaviour_features]
    )
    return star.clients.join(behaviour, "client_id", "left").select(
        "client_id", "segment", features.alias("features")
    )


def _predict_out_of_fold(clients: DataFrame, folds: Sequence[int]) -> DataFrame:
    indexer = StringIndexer(
        inputCol="segment", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(clients)
    labelled = indexer.transform(clients)

    def predict(fold: int) -> DataFrame:
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=40, tol=1e-4
        )
        return estimator.fit(labelled.filter(col("fold") != fold)).transform(
            clients.filter(col("fold") == fold)
        )

    predictions = union_by_name(
        run_concurrently(
            clients.sparkSession, *(partial(predict, fold) for fold in folds)
        )
    )
    return predictions.withColumn(
        "segment_predit",
        get(lit(indexer.labelsArray[0]), col("prediction").cast("int")),
    )


def cluster_by_behaviour(
    star: Star, num_clusters: int = 5, num_runs: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each active client a 1-based cluster id from transaction frequency, amounts and channel usage.

    K-means runs on standardised features with several seeds, and the model with the lowest training cost is used.
    """
    count = F.count("*")
    features = feature_vector(
        [log1p(count), log1p(F.sum(F.abs("montant")) / count), *channel_shares()]
    )
    clients = materialise(
        star.facts.groupBy("client_id").agg(
            count.alias("nb_transactions"), features.alias("habits")
        )
    )
    k = clients.select("habits").distinct().limit(num_clusters).count()
    if k < 2:
        return clients.select("client_id", "nb_transactions", lit(1).alias("groupe"))

    scaled = (
        StandardScaler(inputCol="habits", outputCol="features", withMean=True)
        .fit(clients)
        .transform(clients)
    )
    estimator = KMeans(k=k, initSteps=SEARCH_STEPS, maxIter=30, tol=0.01)
    runs = (
        partial(estimator.fit, scaled, {estimator.seed: seed + i})
        for i in range(num_runs)
    )
    best_model = min(
        run_concurrently(clients.sparkSession, *runs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(
        "client_id", "nb_transactions", (col("prediction") + 1).alias("groupe")
    )
