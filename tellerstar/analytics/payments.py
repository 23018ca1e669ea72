"""Payment-level analytics: duplicates, retries, outliers, failure spikes and audit samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tellerstar.analytics.reports import count_failures
from tellerstar.functions.draws import DEFAULT_SEED
from tellerstar.functions.measures import has_failed, zero_if_null, integer_divide
from tellerstar.operators.joins import has_hot_key, filter_matched, lookup_join
from tellerstar.operators.ordered import (
    next_non_null,
    group_sum,
    with_window_measures,
    row_number,
    running_min,
)
from tellerstar.operators.sampling import exact_stratified_sample
from tellerstar.operators.sizing import is_small, materialise_if_large
from tellerstar.schema import AMOUNT_TOTAL_TYPE, STATUS_COMPLETED, STATUS_FAILED
from tellerstar.star import Star


def find_duplicate_payments(star: Star) -> DataFrame:
    """Find groups of non-failed payments with the same client, branch, date, amount, type and channel."""
    id_cols = ["premiere_transaction_id", "derniere_transaction_id"]
    return (
        star.facts.filter(~has_failed())
        .groupBy(
            "client_id", "agence_id", "date_id", "montant", "type_transaction", "canal"
        )
        .agg(
            F.min("transaction_id").alias("premiere_transaction_id"),
            F.max("transaction_id").alias("derniere_transaction_id"),
            count("*").alias("nb_transactions"),
        )
        .filter(col("nb_transactions") > 1)
        .select(*id_cols, "client_id", "date_id", "montant", "nb_transactions")
        .withColumn(
            "montant_en_trop",
            (col("montant") * (col("nb_transactions") - 1)).cast(AMOUNT_TOTAL_TYPE),
        )
    )


def find_failed_payment_retries(star: Star, within_days: int = 7) -> DataFrame:
    """Return each failed payment with its successful retry, if one occurred within ``within_days`` days.

    A retry is the client's next completed payment of the same type and amount. It is found with a
    forward-looking window over the sorted attempts, which avoids joining each failure to every success.
    Payment keys with no failures are filtered out before the sort, unless there is a hot key.
    """
    key_cols = ["client_id", "montant", "type_transaction"]
    order_cols = ["date_complete", "transaction_id"]
    attempts = star.dated_facts.filter(
        col("statut").isin(STATUS_FAILED, STATUS_COMPLETED)
    )
    outcomes = attempts.select(
        *key_cols,
        *order_cols,
        has_failed().alias("failed"),
        when(has_failed(), col("canal")).alias("canal"),
    )
    completed_attempt = when(~col("failed"), struct("transaction_id", "date_complete"))
    with_retry = with_window_measures(
        _prefilter_retry_candidates(outcomes, key_cols),
        by=key_cols,
        order=order_cols,
        retry=next_non_null(completed_attempt),
    )
    delay_days = datediff("retry.date_complete", "date_complete")
    return with_retry.filter("failed").select(
        "transaction_id",
        "client_id",
        "canal",
        "montant",
        when(delay_days <= within_days, col("retry.transaction_id")).alias(
            "reprise_id"
        ),
        when(delay_days <= within_days, delay_days).alias("delai_jours"),
    )


def _prefilter_retry_candidates(outcomes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return a superset of the rows whose payment key has a failure, in a form that is cheap to read repeatedly.

    Keys are matched by hash, which is compact and null-safe. A hash collision never drops rows:
    it only retains an extra key with no failures.
    """
    payment_hash = xxhash64(*key_cols)
    # The join would send a hot key to a single task and file, whereas ``with_window_measures`` splits it across tasks.
    if has_hot_key(outcomes, payment_hash):
        return outcomes
    failed_hashes = materialise_if_large(
        outcomes.filter("failed").select(payment_hash.alias("failed_hash")).distinct()
    )
    return materialise_if_large(filter_matched(outcomes, payment_hash, failed_hashes))


def find_amount_outliers(
    star: Star, factor: int = 10, min_history: int = 10
) -> DataFrame:
    """Find transactions above ``factor`` times the exact lower median amount for their client and type.

    Groups with fewer than ``min_history`` transactions are skipped. The ranking that finds the medians also
    filters out most rows, so only the remaining candidates need to be joined to their median.
    """
    group_cols = ["client_id", "type_transaction"]
    facts = star.facts.select("transaction_id", *group_cols, "montant")
    amount = col("montant")
    row_num = col("place")
    group_size = col("nb_transactions")
    ranked = with_window_measures(
        facts,
        by=group_cols,
        order=["montant", "transaction_id"],
        place=row_number(),
        lowest=running_min(amount),
        nb_transactions=group_sum(lit(1)),
    )
    median_row_num = integer_divide(group_size + 1, 2)
    is_median = (row_num == median_row_num) & (amount > 0)
    # For factor >= 1, an outlier must sort after the median and also exceed factor times the minimum amount.
    is_candidate = (
        (row_num > median_row_num) & (amount > factor * col("lowest"))
        if factor >= 1
        else lit(True)
    )
    filtered = ranked.filter((group_size >= min_history) & (is_median | is_candidate))
    medians_and_candidates = materialise_if_large(
        filtered.select(*facts.columns, group_size, is_median.alias("is_median"))
    )
    medians = medians_and_candidates.filter("is_median").select(
        *group_cols, amount.alias("montant_median"), group_size
    )
    # For a small table the filtered rows are not materialised, and rereading the facts is cheaper than reranking them.
    candidates = (
        facts if is_small(facts) else medians_and_candidates.select(facts.columns)
    )
    return (
        lookup_join(candidates, materialise_if_large(medians), group_cols)
        .filter(amount > factor * col("montant_median"))
        .select(*facts.columns, "montant_median", group_size)
    )


def flag_channel_failure_spikes(
    star: Star, days: int = 28, min_failures: int = 3, factor: int = 2
) -> DataFrame:
    """Flag the days on which a channel's failure rate exceeds ``factor`` times its rate over the previous ``days`` days."""
    daily_counts = count_failures(star.dated_facts, "canal", "date_complete")
    baseline_window = (
        Window.partitionBy("canal")
        .orderBy(unix_date("date_complete"))
        .rangeBetween(-days, -1)
    )
    baseline_total_col = f"total_{days}j"
    baseline_failures_col = f"nb_echecs_{days}j"
    with_baseline = daily_counts.withColumns(
        {
            baseline_total_col: zero_if_null(F.sum("total").over(baseline_window)),
            baseline_failures_col: zero_if_null(
                F.sum("nb_echecs").over(baseline_window)
            ),
        }
    )
    # Compare the rates by cross-multiplying, using decimals because products of counts can overflow 64 bits.
    failures = col("nb_echecs").cast("decimal(18,0)")
    total = col("total").cast("decimal(18,0)")
    exceeds_threshold = failures * col(baseline_total_col) > total * (
        factor * col(baseline_failures_col)
    )
    return with_baseline.withColumn(
        "est_pic", (failures >= min_failures) & exceeds_threshold
    )


def draw_audit_sample(
    star: Star, percent: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a deterministic stratified sample of exactly ``percent``% of transactions per channel and status, rounded up."""

    def compute_sample_size(stratum_size: Column) -> Column:
        return integer_divide(stratum_size * percent + 99, 100)

    facts = star.facts.select(
        "transaction_id", "client_id", "canal", "statut", "montant"
    )
    sample = exact_stratified_sample(
        facts, "transaction_id", ["canal", "statut"], compute_sample_size, seed
    )
    return sample.select(*facts.columns, col("stratum_size").alias("taille_strate"))
