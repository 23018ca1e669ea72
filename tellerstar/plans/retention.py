"""Data retention: archive expired facts and delete clients with no remaining facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tellerstar.functions.measures import sum_amount
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise
from tellerstar.quality.integrity import IntegrityError
from tellerstar.schema import DIM_CLIENT, FACT
from tellerstar.session import run_concurrently, work_scope
from tellerstar.sources.warehouse import Draft, Release, Warehouse
from tellerstar.star import Star

ARCHIVE = f"{FACT.name}_archive"


def purge(warehouse: Warehouse, cutoff: date, archive_table: str = ARCHIVE) -> Release:
    """Move facts dated before ``cutoff`` from the fact table to ``archive_table`` in a single release.

    Clients whose facts have all been archived are deleted. Clients who never had a fact are retained, as are facts
    with no calendar row. Only the affected files are rewritten. Nothing is published unless the combined row count
    and total amount of the fact and archive tables are unchanged.
    """
    previous_release = warehouse.current()
    draft = warehouse.draft()
    with work_scope(warehouse.spark):
        _archive_facts(draft, cutoff, archive_table)
        _, totals_before, totals_after = run_concurrently(
            warehouse.spark,
            lambda: _erase_clients(draft, archive_table),
            lambda: _control_totals(previous_release, archive_table),
            lambda: _control_totals(draft, archive_table),
        )
    if totals_before != totals_after:
        raise IntegrityError(
            f"the facts and their amount were {totals_before} and would be {totals_after}"
        )
    return draft.publish()


def purge_report(
    release: Release, previous_clients: DataFrame, archive_table: str = ARCHIVE
) -> DataFrame:
    """Report archived and retained fact totals per client, and whether the client is still in the dimension.

    Covers ``previous_clients``, current clients, and any client referenced by an archived or retained fact.
    """
    star = Star.of(release)
    source = col("place")
    amount = col("montant")
    sources = {
        "earlier": previous_clients.select("client_id"),
        "clients": star.clients.select("client_id"),
        "archive": release.read(archive_table).select("client_id", amount),
        "facts": star.facts.select("client_id", amount),
    }
    return (
        union_by_name(df.withColumn("place", lit(name)) for name, df in sources.items())
        .groupBy("client_id")
        .agg(
            count_if(source == "archive").alias("nb_archivees"),
            sum_amount(when(source == "archive", amount)).alias("montant_archive"),
            count_if(source == "facts").alias("nb_conservees"),
            sum_amount(when(source == "facts", amount)).alias("montant_conserve"),
            bool_or(source == "clients").alias("est_present"),
        )
    )


def _archive_facts(draft: Draft, cutoff: date, archive_table: str) -> None:
    expired_dates = (
        Star.of(draft).calendar.filter(col("date_complete") < cutoff).select("date_id")
    )
    facts = draft.detach(FACT.name, expired_dates)
    run_concurrently(
        draft.spark,
        lambda: draft.write(
            archive_table,
            lookup_join(facts, expired_dates, "date_id", "left_semi").select(
                facts.columns
            ),
            append=True,
        ),
        lambda: draft.write_sorted(
            FACT.name,
            lookup_join(facts, expired_dates, "date_id", "left_anti"),
            [FACT.key],
            append=True,
        ),
    )


def _erase_clients(draft: Draft, archive_table: str) -> None:
    archived_ids, active_ids = (
        draft.read(name).select("client_id").distinct()
        for name in (archive_table, FACT.name)
    )
    ids_to_delete = materialise(archived_ids.join(active_ids, "client_id", "left_anti"))
    retained_clients = draft.detach(DIM_CLIENT.name, ids_to_delete).join(
        ids_to_delete, "client_id", "left_anti"
    )
    draft.write_sorted(DIM_CLIENT.name, retained_clients, [DIM_CLIENT.key], append=True)


def _control_totals(release: Release, archive_table: str) -> tuple:
    amounts = union_by_name(
        release.read(name).select("montant")
        for name in (FACT.name, archive_table)
        if name in release
    )
    return tuple(amounts.agg(count("*"), sum_amount("montant")).first())
