"""Tests for the full refresh, reports, crash recovery and publish validation on a hand-written bank dataset."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, expr, lit

from tellerstar.analytics import reports
from tellerstar.catalog import get_named_queries
from tellerstar.plans import refresh, staging
from tellerstar.plans.star_load import Period
from tellerstar.quality.audit import REFRESH_AUDIT
from tellerstar.quality.reconciliation import quarantine_summary
from tellerstar.schema import CLEAN_CLIENTS, CLEAN_TRANSACTIONS, FACT
from tellerstar.sources.tables import open_staging, open_star
from tellerstar.sources.warehouse import Warehouse, rejects_table_name
from tellerstar.star import Star
from tests import small_bank
from tests.support import to_row_multiset, format_rows, rows

TABLE_COUNTS = {
    "staging_clients": 10,
    "staging_transactions": 14,
    "staging_clients_clean": 7,
    "staging_transactions_clean": 8,
    "dim_date": 731,
    "dim_client": 7,
    "dim_agence": 4,
    "fact_transactions": 7,
}

# Calculated by hand from the exports. Semicolons separate rows.
EXPECTED_RESULTS = {
    "raw_profile": "10, 2, 1, 14, 1, 2, 3",
    "cleaning_run": "10, 7, 14, 8, 0.40, 150.25, 45.99, 0",
    "client_duplicate_map": "4, 3; 10, 9",
    "transaction_reconciliation": "bad_date, 2, 15.00; no_amount, 1, 0.00; unknown_client, 2, 13.00; "
    "duplicate_client, 1, 999.00; outside_calendar, 1, 7.00; loaded, 7, 360.91",
    "segment_totals": "Premium, 3, 150.65, 50.22, 1.50; Etudiant, 1, 150.25, 150.25, 0.50; "
    "Particulier, 1, 30.00, 30.00, 3.00; Professionnel, 1, 20.00, 20.00, 0.10; Senior, 1, 10.01, 10.01, 2.00",
    "branch_performance": "Nord, Agence A, 2, 150.25, 75.13, 1; Sud, Agence B, 1, 150.25, 150.25, 1; "
    "Sud, Agence C, 4, 60.41, 15.10, 4",
    "monthly_trend": "2024, 1, Janvier, 2, 150.25, 75.13; 2024, 2, Fevrier, 1, 150.25, 150.25; "
    "2024, 7, Juillet, 1, 0.40, 0.40; 2025, 4, Avril, 2, 50.00, 25.00; 2025, 12, Decembre, 1, 10.01, 10.01",
    "type_channel_share": "Virement, Mobile, 3, 140.01, 42.86; Depot, Guichet, 1, 150.25, 14.29; "
    "Paiement carte, En ligne, 1, 0.40, 14.29; Prelevement, En ligne, 1, 20.00, 14.29; Retrait, GAB, 1, 50.25, 14.29",
    "weekday_weekend": "Semaine, 5, 310.26, 62.05; Weekend, 2, 50.65, 25.33",
    "quarterly_region": "2024, 1, Nord, 2, 150.25; 2024, 1, Sud, 1, 150.25; 2024, 3, Sud, 1, 0.40; "
    "2025, 2, Sud, 2, 50.00; 2025, 4, Sud, 1, 10.01",
    "channel_failure_rate": "GAB, 1, 1, 100.00; En ligne, 2, 1, 50.00; Guichet, 1, 0, 0.00; Mobile, 3, 0, 0.00",
    "age_bands": "18-24, 1, 150.25, 150.25; 35-49, 3, 50.22, 150.65; 50-64, 1, 30.00, 30.00; 65+, 1, 10.01, 10.01",
    "branch_ranking": "Agence A, Nord, 150.25, 2, 1, 2; Agence B, Sud, 150.25, 1, 1, 3; Agence C, Sud, 60.41, 4, 3, 1",
}

# Expected sort key for each ordered query result.
SORT_KEYS = {
    "segment_totals": lambda row: -row.montant_total,
    "branch_performance": lambda row: (
        row.region.replace("Î", "I"),
        -row.montant_total,
    ),
    "monthly_trend": lambda row: (row.annee, row.mois),
    "type_channel_share": lambda row: -row.nb_transactions,
    "top_clients": lambda row: (-row.montant_total, row.client_id),
    "weekday_weekend": lambda row: row.periode == "Weekend",
    "quarterly_region": lambda row: (row.annee, row.trimestre, -row.montant_total),
    "channel_failure_rate": lambda row: -row.taux_echec_pct,
    "age_bands": lambda row: row.tranche_age,
    "branch_ranking": lambda row: row.rang_montant,
    "star_sample": lambda row: row.transaction_id,
    "gender_profile": lambda row: (row.etape == "clean", -row.nb_occurences),
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_before_facts(step: str) -> None:
    if step == "facts":
        raise SimulatedCrash


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("bank")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    refresh.full_refresh(warehouse, *small_bank.write_exports(base_dir))
    return warehouse


def test_table_counts(bank):
    assert dict(rows(refresh.table_counts(bank.current()))) == TABLE_COUNTS


def test_audit_is_published_with_star_schema(bank):
    audit = {
        (row.etape, row.mesure): row.valeur
        for row in bank.current().read(REFRESH_AUDIT).collect()
    }
    expected_metrics = {
        ("staging", "rejets"): 0,
        ("raw", "transactions_orphelines"): 3,
        ("raw_genre", "F"): 1,
        ("clean", "montant_moyen"): Decimal("45.99"),
        ("clean_genre", None): 3,
        ("star", "fact_transactions"): 7,
    }
    assert (
        len(audit) == 2 + 7 + 10 + 8 + 3 + 4
        and expected_metrics.items() < audit.items()
    )


def test_dimensions(bank):
    star = Star.of(bank.current())
    assert format_rows(star.clients.orderBy("client_id")) == [
        "1, Martin, Jean-Pierre, 1980-05-17, Homme, jp@example.com, 0100000001, Saint-Étienne, Premium",
        "2, D'Arc, Élodie, 2001-01-02, Femme, None, 0100000002, Lyon, Etudiant",
        "3, Petit, Anne, None, Femme, None, 0100000003, Lille, Particulier",
        "5, Roux, Camille, 1991-01-01, None, @., 0100000005, Paris, Premium",
        "6, Blanc, Alex, None, None, None, None, None, Professionnel",
        "7, Noir, Sam, 1970-06-15, None, sam@example.net, 0100000007, Nantes, Particulier",
        "9, Durand, Luc, 1955-03-01, Homme, None, 0100000009, Nice, Senior",
    ]
    cities_df = star.branches.select("agence_id", "ville")
    assert sorted(rows(cities_df)) == [
        (1, "Paris"),
        (2, "Lyon"),
        (3, "Nice"),
        (4, "Lille"),
    ]
    assert format_rows(star.calendar.filter("date_id = 60")) == [
        "60, 2024-02-29, 29, 2, Fevrier, 1, 2024, Jeudi, False"
    ]
    assert star.calendar.filter("est_weekend").count() == 208


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_named_queries_return_expected_results(spark, bank, name):
    assert sorted(format_rows(get_named_queries()[name](spark, bank.root))) == sorted(
        EXPECTED_RESULTS[name].split("; ")
    )


def test_rejected_rows_are_quarantined_with_reason(bank):
    assert sorted(format_rows(quarantine_summary(bank.current()))) == [
        "fact_transactions, outside_calendar, date_transaction, 1",
        "staging_clients_clean, missing_value, client_id, 1",
        "staging_transactions_clean, bad_date, date_transaction, 2",
        "staging_transactions_clean, no_amount, montant, 1",
        "staging_transactions_clean, unknown_client, client_id, 3",
    ]
    bad_dates_df = (
        bank.current()
        .read(rejects_table_name(CLEAN_TRANSACTIONS))
        .filter("motif = 'bad_date'")
    )
    assert sorted(format_rows(bad_dates_df.select("source.date_transaction"))) == [
        "2024-1-5",
        "2025-13-45",
    ]


def test_fact_rejection_reasons(warehouse, tmp_path):
    clients_csv = small_bank.CLIENTS.replace("Etudiant", "")
    transactions_csv = small_bank.TRANSACTIONS + (
        "4,9,Agence C,Nice,Sud,2025-12-31,Virement,10.005,Mobile,Effectuee,2.00\n"
        "14,7,Agence C,Nice,Sud,2025-04-02,Virement,-30,Mobile,Effectuee,3\n"
        "15,1,Agence A,Paris,Sud,2024-01-01,Depot,1,GAB,Effectuee,0\n"
        "16,1,Agence E,Pau,,2024-01-01,Depot,1,GAB,Effectuee,0\n"
        "17,1,Agence C,Nice,Sud,2024-01-01,Depot,1,,Effectuee,0\n"
    )
    release = refresh.full_refresh(
        warehouse, *small_bank.write_exports(tmp_path, clients_csv, transactions_csv)
    )
    assert sorted(rows(release.read(FACT.name).select(FACT.key))) == [
        (10,),
        (12,),
        (14,),
    ]
    assert sorted(
        rows(release.read(rejects_table_name(FACT.name)).select(FACT.key, "motif"))
    ) == [
        (1, "ambiguous_branch"),
        (2, "ambiguous_branch"),
        (3, "refused_client"),
        (4, "conflicting_versions"),
        (4, "conflicting_versions"),
        (9, "outside_calendar"),
        (15, "ambiguous_branch"),
        (16, "unknown_branch"),
        (17, "missing_value"),
    ]


def test_interrupted_refresh_stays_unpublished_and_resumes_from_failed_step(
    bank, warehouse, tmp_path
):
    export_paths = small_bank.write_exports(tmp_path)
    previous_release = refresh.import_star(
        warehouse,
        Star.of(bank.current()).with_facts(Star.of(bank.current()).facts.limit(1)),
    )
    with pytest.raises(SimulatedCrash):
        refresh.full_refresh(warehouse, *export_paths, on_step=crash_before_facts)
    assert warehouse.current().tables == previous_release.tables

    executed_steps = []
    release = refresh.full_refresh(
        warehouse, *export_paths, on_step=executed_steps.append
    )
    assert executed_steps == ["facts", "checks"]
    for table_name in TABLE_COUNTS:
        assert to_row_multiset(release.read(table_name)) == to_row_multiset(
            bank.current().read(table_name)
        )


def test_interrupted_refresh_restarts_when_export_changes(warehouse, tmp_path):
    with pytest.raises(SimulatedCrash):
        refresh.full_refresh(
            warehouse, *small_bank.write_exports(tmp_path), on_step=crash_before_facts
        )
    corrected_csv = small_bank.TRANSACTIONS.replace("2025-13-45", "2025-12-05")
    release = refresh.full_refresh(
        warehouse, *small_bank.write_exports(tmp_path, transactions=corrected_csv)
    )
    assert release.read(FACT.name).count() == 8


def test_header_only_exports_overwrite_existing_data(bank, warehouse, tmp_path):
    refresh.import_star(warehouse, Star.of(bank.current()))
    headers = (
        csv_text.partition("\n")[0]
        for csv_text in (small_bank.CLIENTS, small_bank.TRANSACTIONS)
    )
    one_week = Period(date(2030, 1, 1), date(2030, 1, 7))
    release = refresh.full_refresh(
        warehouse, *small_bank.write_exports(tmp_path, *headers), one_week
    )
    assert dict(rows(refresh.table_counts(release))) == {
        **dict.fromkeys(TABLE_COUNTS, 0),
        "dim_date": 7,
    }


def test_interrupted_run_restarts_when_steps_change(warehouse):
    def make_noop_steps(*step_names: str) -> dict:
        return dict.fromkeys(step_names, lambda draft: None)

    with pytest.raises(SimulatedCrash):
        warehouse.run_steps(
            "same key",
            make_noop_steps("staging", "profile", "facts"),
            crash_before_facts,
        )
    executed_steps = []
    warehouse.run_steps(
        "same key", make_noop_steps("staging", "facts"), executed_steps.append
    )
    assert executed_steps == ["staging", "facts"]


def test_strict_reload_publishes_only_when_all_rows_are_valid(spark, bank, warehouse):
    clients_df, transactions_df = open_staging(spark, bank.root)
    success_report_df = refresh.reload_star_strictly(
        warehouse, clients_df, transactions_df
    )
    assert "fact_transactions, 7, 0, True, 7" in format_rows(success_report_df)

    with_duplicate_df = transactions_df.filter("transaction_id IN ('1', '2')").union(
        transactions_df.filter("transaction_id = '1'")
    )
    failure_report_df = refresh.reload_star_strictly(
        warehouse, clients_df, with_duplicate_df
    )
    assert {"fact_transactions, 3, 2, False, 7", "dim_agence, 1, 0, False, 4"} <= set(
        format_rows(failure_report_df)
    )
    assert to_row_multiset(open_star(spark, warehouse.root).facts) == to_row_multiset(
        open_star(spark, bank.root).facts
    )


def test_staging_load_truncates_star_tables_and_reports_per_file(
    bank, warehouse, tmp_path
):
    refresh.import_star(warehouse, Star.of(bank.current()))
    long_phone_csv = small_bank.CLIENTS.replace("0100000007", "0" * 31)
    release = staging.load_staging(
        warehouse, *small_bank.write_exports(tmp_path, clients=long_phone_csv)
    )
    assert sorted(format_rows(staging.load_report(release))) == [
        "staging_clients, clients.csv, 9, 1, 9",
        "staging_transactions, transactions.csv, 14, 0, 14",
    ]
    rejected_df = staging.rejected_records(release).drop("line")
    assert format_rows(rejected_df) == [
        "staging_clients, clients.csv, 8, too_long, telephone"
    ]
    assert release.read(staging.PREVIEW).count() == 10
    assert release.read(FACT.name).isEmpty()


def test_sample_star_skips_any_number_of_orphan_facts(spark, bank, as_if_large):
    star = Star.of(bank.current())
    orphan_facts_df = star.facts.limit(1).withColumns(
        {FACT.key: explode(expr("sequence(-500, -1)")), "date_id": lit(0)}
    )
    sample_df = reports.star_sample(
        star.with_facts(star.facts.unionByName(orphan_facts_df)), count=3
    )
    assert [row.transaction_id for row in sample_df.collect()] == [1, 2, 3]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2025, 1, 2), date(2025, 1, 1))
