"""Dry runs of the batch jobs.

Each query reads the tables at ``location``, writes any output to its own temporary warehouse in the work directory,
and returns the result. The source tables are never modified. Each docstring lists the query's ``options``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellerstar.analytics import reports
from tellerstar.operators.joins import flag_matched
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.plans import (
    cleaning,
    defects,
    duplicates,
    history,
    refresh,
    retention,
    staging,
    star_load,
)
from tellerstar.plans.star_load import Period
from tellerstar.quality import audit, profiling
from tellerstar.schema import (
    CLIENT_LINES,
    CRM_FEED,
    DIM_BRANCH,
    DIM_CLIENT,
    FACT,
    STAGING_CLIENTS,
    STAGING_TABLES,
    STAGING_TRANSACTIONS,
    TRANSACTION_FEED,
    TRANSACTION_LINES,
)
from tellerstar.session import run_concurrently, new_scratch_path
from tellerstar.sources.csv_files import CsvExport, read_csv, write_csv
from tellerstar.sources.tables import open_staging, open_star, read_table, table_path
from tellerstar.sources.warehouse import Warehouse


def ingest_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return the CSV records rejected during staging, with their file, line number and rejection reason."""
    exports = {
        STAGING_CLIENTS: CsvExport.from_lines(
            read_table(spark, location, CLIENT_LINES)
        ),
        STAGING_TRANSACTIONS: CsvExport.from_lines(
            read_table(spark, location, TRANSACTION_LINES)
        ),
    }
    return staging.rejected_records(
        staging.validate_exports(Warehouse.temporary(spark), exports)
    )


def clean_clients(spark: SparkSession, location: str) -> DataFrame:
    """Parse and standardise the staged clients, and deduplicate them to one record per person."""
    draft = Warehouse.temporary(spark).draft()
    clients = cleaning.write_clean_clients(
        draft, read_table(spark, location, STAGING_CLIENTS)
    )
    draft.publish()
    return clients


def clean_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Parse and standardise the staged transactions, dropping orphans and rows with invalid dates."""
    staged_clients, staged_transactions = open_staging(spark, location)
    draft = Warehouse.temporary(spark).draft()
    client_ids = materialise_if_large(cleaning.surviving_client_ids(staged_clients))
    transactions = cleaning.write_clean_transactions(
        draft, staged_transactions, client_ids
    )
    draft.publish()
    return transactions


def cleaning_run(spark: SparkSession, location: str) -> DataFrame:
    """Run the cleaning stage and return row counts before and after, the amount range and the remaining orphan count."""
    release = refresh.run_cleaning(
        Warehouse.temporary(spark), *open_staging(spark, location)
    )
    return release.read(audit.CLEANING_SUMMARY)


def client_duplicate_map(spark: SparkSession, location: str) -> DataFrame:
    """Map each client id removed by deduplication to the surviving id for the same person."""
    return duplicates.build_duplicate_map(read_table(spark, location, STAGING_CLIENTS))


def recover_lost_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Return the transactions orphaned by client deduplication, remapped to the surviving client id."""
    return duplicates.recover_lost_transactions(*open_staging(spark, location))


def client_merged_records(spark: SparkSession, location: str) -> DataFrame:
    """Return one record per person, filling the surviving record's missing values from its duplicates."""
    return duplicates.merge_duplicate_clients(
        read_table(spark, location, STAGING_CLIENTS)
    )


def load_dim_date(spark: SparkSession, location: str, **options) -> DataFrame:
    """Load the date dimension from ``first_day`` to ``last_day`` and return it with daily staged transaction counts."""
    draft = Warehouse.temporary(spark).draft()
    calendar = star_load.write_calendar(draft, Period(**options))
    draft.publish()
    return profiling.calendar_coverage(
        calendar, read_table(spark, location, STAGING_TRANSACTIONS)
    )


def load_dim_client(spark: SparkSession, location: str) -> DataFrame:
    """Load the client dimension with the clean clients that satisfy its key, not-null and length constraints."""
    draft = Warehouse.temporary(spark).draft()
    cleaned_df = materialise(
        cleaning.clean_clients(read_table(spark, location, STAGING_CLIENTS))
    )
    clients = star_load.write_clients(draft, cleaned_df)
    draft.publish()
    return clients


def load_dim_agence(spark: SparkSession, location: str) -> DataFrame:
    """Load the branch dimension from the clean transactions, assigning surrogate keys."""
    staged_clients, staged_transactions = open_staging(spark, location)
    draft = Warehouse.temporary(spark).draft()
    cleaned_df = cleaning.clean_transactions(
        staged_transactions,
        materialise_if_large(cleaning.surviving_client_ids(staged_clients)),
    )
    branches = star_load.write_branches(draft, cleaned_df)
    draft.publish()
    return branches


def load_fact_transactions(spark: SparkSession, location: str, **options) -> DataFrame:
    """Load the star schema from staging for ``first_day`` to ``last_day`` and return the fact table."""
    release = refresh.reload_star(
        Warehouse.temporary(spark), *open_staging(spark, location), Period(**options)
    )
    return release.read(FACT.name)


def star_strict_reload(spark: SparkSession, location: str, **options) -> DataFrame:
    """Attempt an all-or-nothing reload of the star schema for ``first_day`` to ``last_day`` and report the outcome."""
    warehouse = Warehouse.temporary(spark)
    refresh.import_star(warehouse, open_star(spark, location))
    return refresh.reload_star_strictly(
        warehouse, *open_staging(spark, location), Period(**options)
    )


def segment_totals_from_raw(spark: SparkSession, location: str, **options) -> DataFrame:
    """Compute segment totals for ``first_day`` to ``last_day`` directly from staging, using the star schema's load rules."""
    return reports.segment_totals(
        star_load.star_from_staged(*open_staging(spark, location), Period(**options))
    )


def star_retention_purge(
    spark: SparkSession, location: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Purge facts before ``cutoff`` and report, per client, archived and retained facts and whether the client remains."""
    star = open_star(spark, location)
    warehouse = Warehouse.temporary(spark)
    refresh.import_star(warehouse, star)
    return retention.purge_report(retention.purge(warehouse, cutoff), star.clients)


def dim_client_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the SCD type 2 history of each client's segment and city."""
    clients = read_table(spark, location, DIM_CLIENT)
    crm_feed = read_table(spark, location, CRM_FEED)
    return history.publish_client_history(
        Warehouse.temporary(spark), clients, crm_feed
    ).read(history.CLIENT_HISTORY)


def segment_at_transaction_time(spark: SparkSession, location: str) -> DataFrame:
    """Return each transaction message with its client's segment as of receipt."""
    tables = (
        read_table(spark, location, table)
        for table in (TRANSACTION_FEED, CRM_FEED, DIM_CLIENT)
    )
    return history.segment_at_transaction_time(*tables)


def inject_client_defects(spark: SparkSession, location: str) -> DataFrame:
    """Return the client dimension with injected nulls, truncated emails and inconsistent gender spellings."""
    return defects.inject_client_defects(read_table(spark, location, DIM_CLIENT))


def inject_transaction_defects(spark: SparkSession, location: str) -> DataFrame:
    """Return the facts with injected orphans, invalid dates, negative amounts, null fees and resampled statuses."""
    return defects.inject_transaction_defects(open_star(spark, location))


def inject_duplicate_clients(spark: SparkSession, location: str) -> DataFrame:
    """Return the client dimension with 3% of its rows duplicated under new ids."""
    return defects.inject_duplicate_clients(read_table(spark, location, DIM_CLIENT))
