"""Warehouse refresh jobs. Each job publishes once, at the end, after its checks have passed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from tellerstar.functions.measures import zero_if_null
from tellerstar.operators.frames import (
    conform_to_schema,
    empty_frame,
    row_counts,
    union_by_name,
)
from tellerstar.operators.screening import (
    schema_rules,
    is_invalid,
    get_valid_rows,
    validate_rows,
)
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.plans import cleaning, staging, star_load
from tellerstar.plans.star_load import Period
from tellerstar.quality import integrity, profiling
from tellerstar.quality.audit import (
    CLEANING_SUMMARY,
    REFRESH_AUDIT,
    STAGING_PROFILE,
    source_audit,
    star_audit,
)
from tellerstar.schema import (
    CLEAN_CLIENTS,
    CLEAN_TRANSACTIONS,
    DIM_BRANCH,
    DIM_CLIENT,
    DIM_DATE,
    FACT,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)
from tellerstar.session import run_concurrently, work_scope
from tellerstar.sources.files import fingerprint_files
from tellerstar.sources.warehouse import Draft, Release, Warehouse
from tellerstar.star import Star

logger = logging.getLogger(__name__)


def _log_step(step: str) -> None:
    logger.info("full refresh: %s", step)


def full_refresh(
    warehouse: Warehouse,
    clients_path: str,
    transactions_path: str,
    period: Period = Period(),
    *,
    on_step: Callable[[str], None] = _log_step,
) -> Release:
    """Rebuild every table from two CSV exports, calling ``on_step`` with each step's name as it starts.

    Readers see the previous star schema until the new one is complete, validated and published together with
    ``refresh_audit``. Rerunning an interrupted refresh resumes after its last completed step, unless the exports
    or the arguments have changed.
    """

    def read_staging_tables(draft: Draft) -> list[DataFrame]:
        return [draft.read(table.name) for table in STAGING_TABLES]

    def audit_sources(draft: Draft) -> None:
        _verify_cleaning(draft, *read_staging_tables(draft))
        draft.write(REFRESH_AUDIT, source_audit(draft))

    steps = {
        "staging": lambda draft: staging.stage_files(
            draft, clients_path, transactions_path
        ),
        "cleaning and dimensions": _parallel_step(
            lambda draft: _clean_and_load_dimensions(
                draft, *read_staging_tables(draft), period
            ),
            lambda draft: draft.write(
                STAGING_PROFILE, profiling.raw_profile(*read_staging_tables(draft))
            ),
        ),
        "facts": _parallel_step(star_load.write_facts, audit_sources),
        "checks": _parallel_step(
            lambda draft: integrity.require_sound_star(Star.of(draft)),
            lambda draft: draft.write(REFRESH_AUDIT, star_audit(draft), append=True),
        ),
    }
    run_key = repr(
        (
            clients_path,
            period,
            fingerprint_files(warehouse.spark, clients_path, transactions_path),
        )
    )
    return warehouse.run_steps(run_key, steps, on_step).publish()


def table_counts(release: Release) -> DataFrame:
    """Return the row count of each staging, clean and star schema table."""
    table_names = [
        *(t.name for t in STAGING_TABLES),
        CLEAN_CLIENTS,
        CLEAN_TRANSACTIONS,
        *(t.name for t in STAR_TABLES),
    ]
    return row_counts(
        {name: release.read(name) for name in table_names if name in release}
    )


def run_cleaning(
    warehouse: Warehouse, staged_clients: DataFrame, staged_transactions: DataFrame
) -> Release:
    """Profile the staging tables, overwrite both clean tables, and store their validation summary."""
    draft = warehouse.draft()
    run_concurrently(
        warehouse.spark,
        lambda: cleaning.write_clean_tables(draft, staged_clients, staged_transactions),
        lambda: draft.write(
            STAGING_PROFILE, profiling.raw_profile(staged_clients, staged_transactions)
        ),
    )
    _verify_cleaning(draft, staged_clients, staged_transactions)
    return draft.publish()


def reload_star(
    warehouse: Warehouse,
    staged_clients: DataFrame,
    staged_transactions: DataFrame,
    period: Period = Period(),
) -> Release:
    """Clean the staging tables and reload the star schema. Invalid rows are rejected without failing the run."""
    draft = warehouse.draft()
    with work_scope(warehouse.spark):
        _clean_and_load_dimensions(draft, staged_clients, staged_transactions, period)
        return _load_facts_and_publish(draft)


def reload_star_strictly(
    warehouse: Warehouse,
    staged_clients: DataFrame,
    staged_transactions: DataFrame,
    period: Period = Period(),
) -> DataFrame:
    """Like :func:`reload_star`, but any invalid row aborts the load and leaves the published star schema unchanged.

    Returns, per table, the candidate and invalid row counts, whether the load was published, and the row count
    now visible to readers.
    """
    draft = warehouse.draft()
    cleaning.write_clean_tables(draft, staged_clients, staged_transactions)
    counts = materialise(
        _count_invalid_candidates(
            draft.read(CLEAN_CLIENTS), draft.read(CLEAN_TRANSACTIONS), period
        )
    )
    all_valid = counts.filter(col("nb_fautifs") > 0).isEmpty()
    release = _load_and_publish(draft, period) if all_valid else warehouse.current()
    published_tables = {
        t.name: release.read_or(t.name, empty_frame(warehouse.spark, t.schema))
        for t in STAR_TABLES
    }
    return counts.withColumn("publie", lit(all_valid)).join(
        row_counts(published_tables), "table_name"
    )


def import_star(warehouse: Warehouse, star: Star) -> Release:
    """Publish an as-is copy of an existing star schema."""
    draft = warehouse.draft()

    def copy_table(table: Table) -> None:
        draft.write_sorted(
            table.name,
            conform_to_schema(star.table(table), table),
            [table.key],
            as_it_is=True,
        )

    run_concurrently(
        warehouse.spark, *(partial(copy_table, table) for table in STAR_TABLES)
    )
    return draft.publish()


def _parallel_step(*tasks: Callable[[Draft], object]) -> Callable[[Draft], object]:
    """Build a step that runs ``tasks`` concurrently. They must not read or write each other's output tables."""
    return lambda draft: run_concurrently(
        draft.spark, *(partial(task, draft) for task in tasks)
    )


def _clean_and_load_dimensions(
    draft: Draft,
    staged_clients: DataFrame,
    staged_transactions: DataFrame,
    period: Period,
) -> None:
    """Overwrite the clean tables and dimensions, and truncate the fact table, whose foreign keys are now stale.

    Transactions depend only on the client ids that pass cleaning, so they do not wait for the client write.
    """

    def process_clients() -> None:
        star_load.write_clients(
            draft, cleaning.write_clean_clients(draft, staged_clients)
        )

    def process_transactions() -> None:
        client_ids = materialise_if_large(cleaning.surviving_client_ids(staged_clients))
        star_load.write_branches(
            draft,
            cleaning.write_clean_transactions(draft, staged_transactions, client_ids),
        )

    draft.create(FACT)
    run_concurrently(
        draft.spark,
        process_transactions,
        process_clients,
        lambda: star_load.write_calendar(draft, period),
    )


def _verify_cleaning(
    draft: Draft, staged_clients: DataFrame, staged_transactions: DataFrame
) -> None:
    summary = integrity.cleaning_summary(
        staged_clients,
        staged_transactions,
        draft.read(CLEAN_CLIENTS),
        draft.read(CLEAN_TRANSACTIONS),
    )
    integrity.require_sound_cleaning(draft.write(CLEANING_SUMMARY, summary))


def _load_and_publish(draft: Draft, period: Period) -> Release:
    with work_scope(draft.spark):
        star_load.write_dimensions(draft, period)
        return _load_facts_and_publish(draft)


def _load_facts_and_publish(draft: Draft) -> Release:
    star_load.write_facts(draft)
    integrity.require_sound_star(Star.of(draft))
    return draft.publish()


def _count_invalid_candidates(
    clean_clients: DataFrame, clean_transactions: DataFrame, period: Period
) -> DataFrame:
    """Return ``(table_name, nb_candidats, nb_fautifs)`` per table, before constraint violations are filtered out."""
    calendar = validate_rows(
        star_load.build_calendar(clean_clients.sparkSession, period),
        schema_rules(DIM_DATE),
    )
    clients = star_load.validate_clients(clean_clients)
    branches = materialise(star_load.validate_branches(clean_transactions))

    # A transaction counts as one candidate per matching branch. The branch key is irrelevant, so use a placeholder.
    matched = get_valid_rows(
        star_load.with_dimension_keys(
            clean_transactions, branches.withColumn("agence_id", lit(0)), calendar
        )
    )
    fact_key_stats = (
        validate_rows(matched, schema_rules(FACT))
        .groupBy(FACT.key)
        .agg(
            F.sum("nb_agences").alias("rows"), bool_or(is_invalid()).alias("has_fault")
        )
    )

    def count_candidates(
        table: Table, df: DataFrame, row_count: Column, has_violation: Column
    ) -> DataFrame:
        return df.agg(
            lit(table.name).alias("table_name"),
            zero_if_null(F.sum(row_count)).alias("nb_candidats"),
            zero_if_null(F.sum(when(has_violation, row_count))).alias("nb_fautifs"),
        )

    return union_by_name(
        [
            count_candidates(DIM_DATE, calendar, lit(1), is_invalid()),
            count_candidates(DIM_CLIENT, clients, lit(1), is_invalid()),
            count_candidates(DIM_BRANCH, branches, lit(1), is_invalid()),
            count_candidates(
                FACT, fact_key_stats, col("rows"), col("has_fault") | (col("rows") > 1)
            ),
        ]
    )
