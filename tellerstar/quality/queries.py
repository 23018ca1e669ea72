"""Data profiles and quality checks for the tables at ``location``. Each docstring lists the query's ``options``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerstar.operators.frames import row_counts
from tellerstar.operators.sizing import materialise_if_large
from tellerstar.plans import cleaning, refresh
from tellerstar.plans.star_load import Period
from tellerstar.quality import audit, constraints, profiling, reconciliation
from tellerstar.schema import (
    STAGING_CLIENTS,
    STAGING_TABLES,
    STAGING_TRANSACTIONS,
    STAR_TABLES,
    TRANSACTION_FEED,
)
from tellerstar.session import new_scratch_path
from tellerstar.sources.tables import (
    open_staging,
    open_star,
    make_table_reader,
    read_table,
)
from tellerstar.sources.warehouse import Warehouse


def warehouse_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each staging and star schema table."""
    open_table = make_table_reader(spark, location)
    return row_counts(
        {table.name: open_table(table) for table in (*STAGING_TABLES, *STAR_TABLES)}
    )


def raw_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count rows, empty and truncated emails, invalid dates, negative amounts and orphan transactions in staging."""
    return profiling.raw_profile(*open_staging(spark, location))


def gender_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count each gender value before and after cleaning."""
    return profiling.gender_profile(read_table(spark, location, STAGING_CLIENTS))


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return the null, blank, space-padded and distinct counts and the mode of each staging column."""
    open_table = make_table_reader(spark, location)
    return profiling.column_profile(
        {table.name: open_table(table) for table in STAGING_TABLES}
    )


def cleaning_rule_impact(spark: SparkSession, location: str) -> DataFrame:
    """Count the values in each staging column that cleaning leaves unchanged, modifies, sets to null or fills in."""
    return profiling.rule_impact(*open_staging(spark, location))


def label_variants(spark: SparkSession, location: str) -> DataFrame:
    """Find spelling variants of segments, branches, types, channels and statuses that would split report groups."""
    return profiling.find_label_variants(*open_staging(spark, location))


def orphan_client_ids(spark: SparkSession, location: str) -> DataFrame:
    """Find client ids in staged transactions that are missing from the CRM, with their total amounts."""
    return profiling.find_orphan_client_ids(*open_staging(spark, location))


def check_branch_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find branches that map to more than one region in staging."""
    return profiling.find_branch_conflicts(
        read_table(spark, location, STAGING_TRANSACTIONS)
    )


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in the cleaned tables for each column that the star schema requires."""
    return constraints.check_not_null(*_build_clean_tables(spark, location))


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Find primary key violations in cleaned clients and transactions, separating exact duplicates from conflicts."""
    return constraints.check_unique(*_build_clean_tables(spark, location))


def check_widths(spark: SparkSession, location: str) -> DataFrame:
    """Count staged values that do not fit the maximum length or numeric type of their star schema column."""
    return constraints.check_widths(*open_staging(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find stored facts and incoming transactions with no match in the client, branch or date dimension."""
    return constraints.check_foreign_keys(
        open_star(spark, location), read_table(spark, location, TRANSACTION_FEED)
    )


def transaction_reconciliation(
    spark: SparkSession, location: str, **options
) -> DataFrame:
    """Return staged transaction counts and amounts by outcome for a load from ``first_day`` to ``last_day``."""
    return reconciliation.reconcile_transactions(
        *open_staging(spark, location), Period(**options)
    )


def quarantine_summary(spark: SparkSession, location: str, **options) -> DataFrame:
    """Count the rows that a load from ``first_day`` to ``last_day`` would quarantine, by table, reason and column."""
    release = refresh.reload_star(
        Warehouse.temporary(spark), *open_staging(spark, location), Period(**options)
    )
    return reconciliation.quarantine_summary(release)


def _build_clean_tables(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    staged_clients, staged_transactions = open_staging(spark, location)
    clients = materialise_if_large(cleaning.clean_clients(staged_clients))
    return clients, cleaning.clean_transactions(
        staged_transactions, cleaning.distinct_client_ids(clients)
    )
