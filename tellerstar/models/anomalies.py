"""Score how anomalous each transaction is for its client, to prioritise fraud review.

A score is the surprisal, in nats, of a transaction given the client's other transactions. Baselines are
leave-one-out so that an outlier cannot mask itself, and short histories are smoothed with a population prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    element_at,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    struct,
    when,
)

from tellerstar.models.learning import log_amount
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.star import Star

# Maps each feature name to its source column.
CATEGORICAL_FEATURES = {"canal": "canal", "agence": "agence_id", "jour": "jour_semaine"}

# Weight of the population prior, as an equivalent number of client transactions.
PRIOR_WEIGHT = 5
# Variance floor for log amounts, so a client with constant amounts is not flagged for a tiny deviation.
MIN_VARIANCE = 0.01
# Smooth each client's daily rate with one extra transaction over this many days, so new clients have a rate.
PRIOR_DAYS = 30


def compute_anomaly_scores(star: Star) -> DataFrame:
    """Return each dated transaction with its component scores, total score and top contributing factor.

    The components are amount, channel, branch, weekday and same-day burst (``rafale``).
    """
    enriched = _with_population_stats(
        star.with_calendar(star.facts, "date_complete", "jour_semaine")
    )
    score_exprs = {
        "montant": _amount_score(),
        **{
            feature: _categorical_score(column)
            for feature, column in CATEGORICAL_FEATURES.items()
        },
        "rafale": _burst_score(),
    }
    scored = lookup_join(
        _with_day_counts(enriched),
        materialise_if_large(_build_client_profiles(enriched)),
        "client_id",
    ).select(
        "transaction_id",
        "client_id",
        "date_complete",
        "montant",
        *(expr.alias(f"score_{name}") for name, expr in score_exprs.items()),
    )
    scores = {name: col(f"score_{name}") for name in score_exprs}
    max_score = greatest(*scores.values())
    main_factor = coalesce(
        *(when(score == max_score, name) for name, score in scores.items())
    )
    return scored.withColumns(
        {"score": sum(scores.values()), "facteur_principal": main_factor}
    )


def _baseline_weight() -> Column:
    """Return the baseline's effective sample size: the client's other transactions plus the prior weight."""
    return col("facts") - 1 + PRIOR_WEIGHT


def _amount_score() -> Column:
    """Return half the squared z-score of the log amount, after subtracting its transaction type's mean."""
    residual = col("excess")
    mean = (col("excess_sum") - residual) / _baseline_weight()
    mean_square = (
        col("excess_squares") - residual**2 + PRIOR_WEIGHT * col("type_variance")
    ) / _baseline_weight()
    variance = greatest(mean_square - mean**2, lit(MIN_VARIANCE))
    return (residual - mean) ** 2 / (2 * variance)


def _categorical_score(column: str) -> Column:
    """Return the negative log of the value's smoothed relative frequency in the client's history."""
    other_count = element_at(f"{column}_counts", col(column)) - 1
    return log(
        _baseline_weight() / (other_count + PRIOR_WEIGHT * col(f"{column}_share"))
    )


def _burst_score() -> Column:
    """Return half the Poisson deviance of the count of the client's other same-day transactions.

    The score is 0 unless that count exceeds the client's daily rate on other days.
    """
    other_count = col("same_day") - 1
    rate = (col("facts") - col("same_day") + 1) / (col("active_days") + PRIOR_DAYS)
    return when(
        other_count > rate, other_count * log(other_count / rate) - other_count + rate
    ).otherwise(0.0)


def _with_day_counts(facts: DataFrame) -> DataFrame:
    """Add ``same_day``, the client's transaction count for that day, or null if there is only one."""
    join_keys = ["client_id", "date_complete"]
    day_counts = (
        facts.groupBy(join_keys)
        .agg(count("*").alias("same_day"))
        .filter(col("same_day") > 1)
    )
    return lookup_join(facts, materialise_if_large(day_counts), join_keys, "left")


def _with_population_stats(facts: DataFrame) -> DataFrame:
    """Add each categorical value's population share and the log amount's residual from its type's mean."""
    group_stats = materialise(
        facts.groupBy("type_transaction", *CATEGORICAL_FEATURES.values()).agg(
            count("*").alias("facts"),
            F.sum(log_amount()).alias("sum"),
            F.sum(log_amount() ** 2).alias("squares"),
        )
    )
    total_count = group_stats.agg(F.sum("facts")).first()[0]
    for column in CATEGORICAL_FEATURES.values():
        shares = group_stats.groupBy(column).agg(
            (F.sum("facts") / total_count).alias(f"{column}_share")
        )
        facts = lookup_join(facts, shares, column)
    mean = F.sum("sum") / F.sum("facts")
    type_stats = group_stats.groupBy("type_transaction").agg(
        mean.alias("type_mean"),
        (F.sum("squares") / F.sum("facts") - mean**2).alias("type_variance"),
    )
    return lookup_join(facts, type_stats, "type_transaction").withColumn(
        "excess", log_amount() - col("type_mean")
    )


def _build_client_profiles(enriched: DataFrame) -> DataFrame:
    """Aggregate to one row per client. Map sizes are bounded by the number of channels, branches and weekdays."""
    columns = list(CATEGORICAL_FEATURES.values())
    value_stats = enriched.groupingSets(
        [["client_id", column] for column in columns], "client_id", *columns
    ).agg(
        count("*").alias("facts"),
        F.sum("excess").alias("excess_sum"),
        F.sum(col("excess") ** 2).alias("excess_squares"),
        F.min("date_complete").alias("first_day"),
        F.max("date_complete").alias("last_day"),
    )

    def collect_value_counts(column: str) -> Column:
        entries = collect_list(when(isnotnull(column), struct(column, "facts")))
        return map_from_entries(entries).alias(f"{column}_counts")

    # Each transaction is counted once per grouping set, so divide by the number of sets.
    totals = [
        (F.sum(name) / len(columns)).alias(name)
        for name in ("facts", "excess_sum", "excess_squares")
    ]
    active_days = datediff(F.max("last_day"), F.min("first_day")).alias("active_days")
    return value_stats.groupBy("client_id").agg(
        *map(collect_value_counts, columns), *totals, active_days
    )
