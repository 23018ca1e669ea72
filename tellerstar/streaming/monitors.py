"""Streaming jobs that maintain segment totals, failure rates, data quality metrics and velocity alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, trim, window

from tellerstar.analytics.reports import compute_failure_rates
from tellerstar.functions.measures import sum_amount, mean_amount
from tellerstar.functions.parsing import parse_amount, parse_date
from tellerstar.functions.standardise import clean_amount
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.joins import flag_matched, lookup_join
from tellerstar.operators.merging import (
    add_to_totals,
    latest_per_key,
    merge_latest,
    signed_changes,
    upsert,
)
from tellerstar.operators.sizing import materialise
from tellerstar.sources.warehouse import Draft, Release
from tellerstar.streaming.job import StreamJob
from tellerstar.streaming.repeats import (
    deduplicate_messages,
    deduplicate_within_partitions,
)

SEGMENT_TOTALS = "live_segment_totals"
SEGMENT_CONTRIBUTIONS = "live_segment_contributions"
FAILURE_RATES = "hourly_failure_rates"
FEED_QUALITY = "daily_feed_quality"
VELOCITY_ALERTS = "velocity_alerts"


def segment_totals(feed: DataFrame, clients: DataFrame) -> StreamJob:
    """Build a job that maintains per-segment totals from the latest valid message of each transaction.

    Each transaction's contribution is stored, so a correction can retract the old value before adding the new one.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        contributions = lookup_join(
            batch, clients.select("client_id", "segment"), "client_id"
        ).drop("client_id")
        latest = materialise(latest_per_key(contributions, ["transaction_id"]))
        merged = merge_latest(draft, SEGMENT_CONTRIBUTIONS, latest, "transaction_id")
        sign = col("sign")
        deltas = (
            signed_changes(merged, ["segment", "montant"])
            .groupBy("segment")
            .agg(
                F.sum(sign).alias("nb_transactions"),
                sum_amount(sign * col("montant")).alias("montant_total"),
            )
        )
        add_to_totals(draft, SEGMENT_TOTALS, deltas, ["segment"])

    valid_messages = (
        feed.filter(parse_date(col("date_transaction")).isNotNull())
        .select(
            "transaction_id",
            "client_id",
            clean_amount(col("montant")).alias("montant"),
            "message_id",
            "recu_le",
        )
        .dropna()
    )
    return StreamJob(
        "segment_totals", valid_messages, process_batch, copy_batches=False
    )


def read_segment_totals(release: Release) -> DataFrame:
    """Return the transaction count, total amount and mean amount of each segment that has transactions."""
    totals = release.read(SEGMENT_TOTALS).filter(col("nb_transactions") > 0)
    return totals.withColumn(
        "montant_moyen", mean_amount("montant_total", "nb_transactions")
    )


def channel_failure_rate(feed: DataFrame) -> StreamJob:
    """Build a job that maintains ``hourly_failure_rates``: messages, failures and failure rate by channel and hour received."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        upsert(draft, FAILURE_RATES, batch, ["heure", "canal"])

    deliveries = feed.select(
        "message_id",
        "recu_le",
        trim("canal").alias("canal"),
        trim("statut").alias("statut"),
    )
    hourly = compute_failure_rates(
        deduplicate_messages(deliveries), window("recu_le", "1 hour"), "canal"
    )
    rates = hourly.select(col("window.start").alias("heure"), "*").drop("window")
    return StreamJob("channel_failure_rate", rates, process_batch, output_mode="update")


def build_quality_monitor_job(feed: DataFrame, clients: DataFrame) -> StreamJob:
    """Build a job that maintains ``daily_feed_quality``: deliveries, distinct messages and quality issues by day received."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        transaction_date = parse_date(col("date_transaction"))
        amount = parse_amount(col("montant"))
        issue_flags = {
            "dates_invalides": transaction_date.isNull(),
            "montants_invalides": amount.isNull(),
            "montants_negatifs": amount < 0,
            "orphelines": ~col("client_is_known"),
            "en_retard": transaction_date < col("jour_recu"),
        }
        is_message = isnotnull("message_id")
        messages = flag_matched(
            batch.filter(is_message), clients.select("client_id"), "client_is_known"
        )
        counts = (
            union_by_name(
                [batch.filter(~is_message), messages.withColumns(issue_flags)]
            )
            .groupBy("jour_recu")
            .agg(
                count_if(~is_message).alias("nb_livraisons"),
                count_if(is_message).alias("nb_messages"),
                *(count_if(name).alias(name) for name in issue_flags),
            )
        )
        add_to_totals(draft, FEED_QUALITY, counts, ["jour_recu"])

    # Emit one date-only row per delivery, plus one full row per deduplicated message.
    received_on = col("recu_le").cast("date").alias("jour_recu")
    deliveries = feed.select(
        received_on, "message_id", "client_id", "date_transaction", "montant"
    )
    return StreamJob(
        "quality_monitor",
        union_by_name(
            [deduplicate_messages(deliveries), deliveries.select("jour_recu")]
        ),
        process_batch,
    )


def build_velocity_alerts_job(
    feed: DataFrame, threshold: int = 3, window_hours: int = 24, slide_hours: int = 6
) -> StreamJob:
    """Build a job that maintains ``velocity_alerts``: each client and window with at least ``threshold`` distinct transactions.

    Windows last ``window_hours`` and slide by ``slide_hours``. State holds one small entry per transaction
    and window rather than a growing set per client, so a skewed client is distributed across all tasks.
    """
    if window_hours % slide_hours:
        raise ValueError(
            f"a period of {window_hours} hours is not a whole number of steps of {slide_hours}"
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        upsert(draft, VELOCITY_ALERTS, batch, ["debut", "client_id"])

    messages = feed.select("client_id", "transaction_id", "recu_le").dropna()
    window_start = window("recu_le", f"{window_hours} hours", f"{slide_hours} hours")[
        "start"
    ].alias("debut")

    # A transaction's messages within one slide interval fall in the same windows, so keeping any one is enough.
    bucketed = messages.withColumn(
        "step", window("recu_le", f"{slide_hours} hours")["start"]
    )
    deduplicated = deduplicate_within_partitions(
        bucketed, ["client_id", "transaction_id", "step"]
    )

    # Count each transaction once per window, but use every message to compute the latest timestamp.
    distinct_transactions = deduplicated.select(
        "client_id", window_start, "transaction_id"
    ).dropDuplicates()
    alerts = (
        union_by_name(
            [
                distinct_transactions,
                messages.select("client_id", window_start, "recu_le"),
            ]
        )
        .groupBy("client_id", "debut")
        .agg(
            count("transaction_id").alias("nb_transactions"),
            F.max("recu_le").alias("dernier_recu_le"),
        )
        .filter(col("nb_transactions") >= threshold)
    )
    return StreamJob("velocity_alerts", alerts, process_batch, output_mode="update")
