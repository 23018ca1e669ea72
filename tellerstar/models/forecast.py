"""Forecast daily transaction volume per branch, several weeks ahead."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    dayofmonth,
    greatest,
    inline,
    last,
    least,
    lit,
    log,
    percentile,
    struct,
    try_divide,
    when,
)

from tellerstar.functions.measures import zero_if_null
from tellerstar.models.learning import feature_vector
from tellerstar.operators.sizing import materialise
from tellerstar.star import Star

# Half-life of the exponential decay used to estimate a branch's baseline share.
HALF_LIFE_DAYS = 120
# Lookback window for the current volume, with more recent days weighted higher.
RECENT_DAYS = 28
# A branch's recent count is treated as a level shift beyond this many standard deviations from baseline.
Z_SCORE_THRESHOLD = 3
# The first days of a month, when salaries and standing orders are booked.
PAY_DAYS = 5
# Days above this multiple of the local volume are likely bulk bookings and are progressively downweighted.
OUTLIER_FACTOR = 2
# Changes lasting longer than this are treated as trend, and shorter ones as seasonality.
SEASON_DAYS = 75


def forecast_branch_volume(
    star: Star, first_day: date = date(2023, 9, 1), days: int = 28
) -> DataFrame:
    """Return actual and forecast counts per branch and day from ``first_day``, trained on all earlier days.

    A single branch has too few daily transactions to estimate seasonality. Seasonality and current volume are
    therefore estimated across the whole network, and the forecast is allocated to branches by share.
    """
    join_keys = ["agence_id", "date_complete"]
    is_training = col("date_complete") < first_day
    counts = materialise(
        star.dated_facts.groupBy(join_keys).agg(count("*").alias("nb_transactions"))
    )
    series = materialise(
        _with_seasonality(
            materialise(
                _build_daily_series(counts.filter(is_training), first_day, days)
            )
        )
    )

    recency_weight = col("weight") * greatest(RECENT_DAYS + 1 - col("age"), lit(0))
    volume = F.sum(recency_weight * col("total")) / F.sum(
        recency_weight * col("rhythm")
    )
    expected = (col("rhythm") * series.filter(is_training).agg(volume).scalar()).alias(
        "expected"
    )
    network_forecast = series.filter(col("age").between(1 - days, 0)).select(
        "date_complete", expected
    )
    branch_forecast = zero_if_null("share") * col("expected")
    return (
        star.branches.join(
            _estimate_branch_shares(counts, series.filter(is_training)),
            "agence_id",
            "left",
        )
        .withColumn(
            "days_ahead", network_forecast.agg(collect_list(struct("*"))).scalar()
        )
        .select("agence_id", "share", inline("days_ahead"))
        .join(counts, join_keys, "left")
        .select(
            *join_keys,
            zero_if_null("nb_transactions").alias("nb_transactions"),
            branch_forecast.alias("nb_prevu"),
        )
    )


def _estimate_branch_shares(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``(agence_id, share)``, adjusting the baseline toward the recent share if they differ significantly."""
    decay_weight = col("weight") * F.pow(0.5, col("age") / HALF_LIFE_DAYS)
    recent_weight = when(col("age") <= RECENT_DAYS, col("weight")).otherwise(0.0)
    network_total, recent_network_total = (
        history.agg(F.sum(weight * col("total"))).scalar()
        for weight in (decay_weight, recent_weight)
    )
    by_branch = counts.join(history, "date_complete").groupBy("agence_id")
    branch_totals = by_branch.agg(
        F.sum(decay_weight * col("nb_transactions")).alias("size"),
        F.sum(recent_weight * col("nb_transactions")).alias("recent"),
    )
    baseline_share = try_divide("size", network_total)
    residual = col("recent") - baseline_share * recent_network_total
    credibility = greatest(
        1
        - try_divide(
            Z_SCORE_THRESHOLD**2 * (baseline_share * recent_network_total + 1),
            residual**2,
        ),
        lit(0.0),
    )
    return branch_totals.select(
        "agence_id",
        (
            baseline_share
            + zero_if_null(try_divide(credibility * residual, recent_network_total))
        ).alias("share"),
    )


def _build_daily_series(history: DataFrame, first_day: date, days: int) -> DataFrame:
    """Build the network's daily series of ``age``, ``total``, outlier ``weight`` and trend ``level``.

    There is one row per day from the first transaction on, so window sizes are bounded by the date range.
    A rolling median tracks level shifts but ignores short spikes. Future days are forward-filled with the
    latest volume so that the median also tracks a recent shift.
    """
    daily = history.groupBy("date_complete").agg(
        F.sum("nb_transactions").alias("total")
    )
    history_start = daily.agg(F.min("date_complete")).first()[0] or first_day
    history_days = max((first_day - history_start).days, 7)
    calendar = history.sparkSession.range(
        -history_days, max(days, SEASON_DAYS), numPartitions=1
    ).select(
        date_add(lit(first_day), col("id").cast("int")).alias("date_complete"),
        (-col("id")).alias("age"),
    )
    total = when(col("age") > 0, zero_if_null("total"))
    series = calendar.join(daily, "date_complete", "left").withColumn("total", total)

    def rolling_median(column: str, radius: int, *partition_by: Column) -> Column:
        return percentile(column, 0.5).over(
            Window.partitionBy(*partition_by)
            .orderBy("age")
            .rowsBetween(-radius, radius)
        )

    local_volume = (
        greatest("weekly", rolling_median("total", 3, F.weekday("date_complete"))) + 1
    )
    weight = least(try_divide(OUTLIER_FACTOR * local_volume, "total") ** 2, lit(1.0))
    return (
        series.withColumn("weekly", when(col("age") > 3, rolling_median("total", 3)))
        .withColumn(
            "weekly",
            last("weekly", ignorenulls=True).over(Window.orderBy("date_complete")),
        )
        .withColumns({"weight": weight, "level": rolling_median("weekly", SEASON_DAYS)})
    )


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add ``rhythm``, the seasonal factor relative to the trend level, fitted by Poisson regression.

    A pseudo-count of 0.5 avoids taking the log of zero.
    """
    day = col("date_complete")
    weekdays = [F.weekday(day) == weekday for weekday in range(7)]
    months = [F.month(day) == month for month in range(1, 13)]
    features_df = series.withColumn(
        "features", feature_vector([*weekdays, *months, dayofmonth(day) <= PAY_DAYS])
    )
    training_df = features_df.withColumns(
        {"label": col("total") + 0.5, "offset": log(col("level") + 0.5)}
    )
    estimator = GeneralizedLinearRegression(
        family="poisson",
        regParam=1e-3,
        weightCol="weight",
        offsetCol="offset",
        predictionCol="rhythm",
    )
    model = estimator.fit(training_df.filter(col("age") > 0))
    return model.transform(features_df.withColumn("offset", lit(0.0))).select(
        *series.columns, "rhythm"
    )
