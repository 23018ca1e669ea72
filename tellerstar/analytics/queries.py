"""Entry points that run the reports and analytics on the star schema at ``location``. Each documents its ``options``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerstar.analytics import branches, clients, estimates, payments, reports
from tellerstar.schema import STAGING_TRANSACTIONS
from tellerstar.sources.tables import open_star, read_table
from tellerstar.sources.warehouse import Warehouse


def segment_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return transaction counts, amounts and fees per client segment."""
    return reports.segment_totals(open_star(spark, location))


def branch_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return transaction counts, amounts and distinct clients per region and branch."""
    return reports.branch_performance(open_star(spark, location))


def monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return transaction counts and amounts per month."""
    return reports.monthly_trend(open_star(spark, location))


def type_channel_share(spark: SparkSession, location: str) -> DataFrame:
    """Return totals per transaction type and channel, with each pair's share of the transaction count."""
    return reports.type_channel_share(open_star(spark, location))


def top_clients(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return the top ``count`` clients (default 10) by total amount."""
    return reports.top_clients(open_star(spark, location), **options)


def weekday_weekend(spark: SparkSession, location: str) -> DataFrame:
    """Compare weekday and weekend activity."""
    return reports.weekday_weekend(open_star(spark, location))


def quarterly_region(spark: SparkSession, location: str) -> DataFrame:
    """Return transaction counts and amounts per region and quarter."""
    return reports.quarterly_region(open_star(spark, location))


def channel_failure_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return the transaction failure rate per channel."""
    return reports.channel_failure_rate(open_star(spark, location))


def age_bands(spark: SparkSession, location: str, **options) -> DataFrame:
    """Aggregate transactions by client age band on the ``as_of`` date."""
    return reports.age_bands(open_star(spark, location), **options)


def branch_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank all branches by total amount and by transaction count."""
    return reports.branch_ranking(open_star(spark, location))


def star_sample(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return the first ``count`` fact rows (default 10), joined to the client, branch and date dimensions."""
    return reports.star_sample(open_star(spark, location), **options)


def client_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return one activity summary per client."""
    return clients.summarise_clients(open_star(spark, location))


def client_running_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return each client's transactions with a sequence number and running total."""
    return clients.compute_client_running_totals(open_star(spark, location))


def client_value_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank clients by total amount, with the cumulative share of the overall amount."""
    return clients.rank_clients_by_value(open_star(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly retention for client cohorts defined by their first active month."""
    return clients.compute_cohort_retention(open_star(spark, location))


def activity_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate activity by region, segment and channel, with all subtotals."""
    return clients.build_activity_cube(open_star(spark, location))


def top_clients_per_branch(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return the top ``count`` clients (default 10) by total amount per branch and year."""
    return branches.get_top_clients_per_branch(open_star(spark, location), **options)


def branch_monthly_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return month-over-month and year-over-year changes in amount per branch."""
    return branches.compute_branch_monthly_growth(open_star(spark, location))


def branch_rolling_activity(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return each branch's rolling transaction count, amount and distinct clients over ``days`` days (default 30)."""
    return branches.compute_branch_rolling_activity(
        open_star(spark, location), **options
    )


def branch_client_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count the clients shared by each pair of branches."""
    return branches.compute_branch_client_overlap(open_star(spark, location))


def branch_hub_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score branches by PageRank over client transitions between branches."""
    return branches.compute_branch_hub_scores(open_star(spark, location))


def double_payments(spark: SparkSession, location: str) -> DataFrame:
    """Find likely duplicate payments recorded under different transaction ids."""
    return payments.find_duplicate_payments(open_star(spark, location))


def failed_payment_retries(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return each failed payment with its successful retry, if any, within ``within_days`` days (default 7)."""
    return payments.find_failed_payment_retries(open_star(spark, location), **options)


def amount_outliers(spark: SparkSession, location: str, **options) -> DataFrame:
    """Find transactions above ``factor`` times the median for their client and type, given at least ``min_history`` rows."""
    return payments.find_amount_outliers(open_star(spark, location), **options)


def channel_failure_spikes(spark: SparkSession, location: str, **options) -> DataFrame:
    """Flag the days on which a channel's failure rate exceeds ``factor`` times its rate over the previous ``days`` days."""
    return payments.flag_channel_failure_spikes(open_star(spark, location), **options)


def audit_sample(spark: SparkSession, location: str, **options) -> DataFrame:
    """Sample ``percent``% of transactions per channel and status, deterministically for a given ``seed``."""
    return payments.draw_audit_sample(open_star(spark, location), **options)


def approx_active_clients(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct clients per branch and month, with rollups from the same stored sketches."""
    release = estimates.publish_client_sketches(
        Warehouse.temporary(spark), open_star(spark, location)
    )
    return estimates.estimate_active_clients(release.read(estimates.CLIENT_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per segment and type."""
    return estimates.estimate_amount_quantiles(open_star(spark, location))


def approx_busiest_clients(spark: SparkSession, location: str, **options) -> DataFrame:
    """Estimate which client ids appear in at least ``min_share`` (default 0.001) of the staged transactions."""
    return estimates.estimate_frequent_clients(
        read_table(spark, location, STAGING_TRANSACTIONS), **options
    )
