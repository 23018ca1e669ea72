"""Test the CLI end to end. All feed messages are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tellerstar.catalog import get_named_queries
from tellerstar.cli import main
from tellerstar.schema import CRM_FEED, TRANSACTION_FEED
from tests import small_bank
from tests.support import write_part

RECEIVED_AT = datetime(2025, 12, 31, 12)
NEW_CLIENT = (
    1,
    RECEIVED_AT,
    20,
    "vert",
    "lou",
    None,
    "F",
    None,
    None,
    "Albi",
    "Senior",
)
NEW_BRANCH = ("Agence N", "Albi", "Sud")
KNOWN_BRANCH = ("Agence A", "Paris", "Nord")
MESSAGES = [
    (
        1,
        RECEIVED_AT,
        100,
        20,
        *NEW_BRANCH,
        "2025-12-30",
        "Depot",
        "5",
        "GAB",
        "Effectuee",
        "",
    ),
    (
        2,
        RECEIVED_AT,
        1,
        1,
        *KNOWN_BRANCH,
        "2024-01-01",
        "Virement",
        "110",
        "Mobile",
        "Effectuee",
        "1.50",
    ),
]


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command, checks its exit status and returns stdout with spaces removed to ignore table padding."""

    def run_command(*argv: object, status: int = 0) -> str:
        assert main([str(arg) for arg in argv]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> list[str]:
    clients_path, transactions_path = small_bank.write_exports(
        tmp_path_factory.mktemp("exports")
    )
    return ["--clients", clients_path, "--transactions", transactions_path]


@pytest.fixture(scope="module")
def bank(spark, exports, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("bank"))
    assert main(["refresh", "--warehouse", warehouse_dir, *exports]) == 0
    return warehouse_dir


@pytest.fixture
def target(tmp_path) -> list[str]:
    return ["--warehouse", str(tmp_path / "target")]


@pytest.fixture
def crm_feed(tmp_path) -> list[str]:
    return ["--clients", write_part(tmp_path / "crm", CRM_FEED, [NEW_CLIENT])]


@pytest.fixture
def transaction_feed(tmp_path) -> list[str]:
    return ["--transactions", write_part(tmp_path / "feed", TRANSACTION_FEED, MESSAGES)]


def test_list_describes_every_query(run):
    assert [line.partition(":")[0] for line in run("list").splitlines()] == list(
        get_named_queries()
    )


def test_query_prints_results_or_writes_parquet(spark, run, bank, tmp_path):
    assert "|Weekend|2|50.65|25.33|" in run("query", "weekday_weekend", "--data", bank)
    run("query", "top_clients", "--data", bank, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 6


def test_query_accepts_parameter_overrides(run, bank):
    assert "|65+|6|56.82|340.91|" in run(
        "query", "age_bands", "--data", bank, "--set", "as_of=2100-01-01"
    )
    top_client = run("query", "top_clients", "--data", bank, "--set", "count=1")
    assert "Martin" in top_client and "Arc" not in top_client


def test_refresh_steps_run_as_separate_commands(run, exports, target):
    assert "|staging_clients|clients.csv|10|0|10|" in run("stage", *target, *exports)
    assert "|10|7|14|8|0.40|150.25|45.99|0|" in run("clean", *target)
    assert "|fact_transactions|8|" in run("load", *target, "--first-day", "2023-12-31")
    assert "|367.91|" in run(
        "sql", "SELECT sum(montant) FROM fact_transactions", *target
    )
    assert {
        Path(line).parent.name
        for line in run("expired", *target, "--keep", 1).splitlines()
    } == {
        "staging_clients_clean",
        "staging_clients_clean_rejects",
        "staging_transactions_clean",
    }


def test_invalid_exports_are_reported_and_fail_strict_load(run, target, tmp_path):
    invalid_clients = small_bank.CLIENTS.replace("0100000007", "0" * 31).replace(
        "Etudiant", ""
    )
    clients_path, transactions_path = small_bank.write_exports(
        tmp_path, clients=invalid_clients
    )
    args = [*target, "--clients", clients_path, "--transactions", transactions_path]
    assert "|staging_clients|clients.csv|8|too_long|telephone|" in run(
        "check-exports", *args
    )
    run("stage", *args)
    assert "|dim_client|6|1|false|0|" in run("load-strictly", *target, status=1)


def test_applies_feeds_and_compacts_fact_table(
    run, bank, target, crm_feed, transaction_feed
):
    output_lines = run(
        "apply-feeds", *target, "--source", bank, *crm_feed, *transaction_feed
    ).splitlines()
    assert {
        "|dim_client|1|0|7|8|",
        "|dim_agence|1|0|4|5|",
        "|fact_transactions|1|1|6|8|",
    } <= set(output_lines)
    run("compact", "fact_transactions", *target)
    assert "|8|375.91|" in run(
        "sql", "SELECT count(*), sum(montant) FROM fact_transactions", *target
    )


def test_reports_are_stored_and_restated(run, bank, target, transaction_feed):
    assert "|monthly_trend|5|7|360.91|" in run(
        "reports", *target, "--source", bank, "--as-of", "2026-01-01"
    )
    assert "|2024|1|2|2|150.25|160.25|" in run(
        "restate", *target, "--source", bank, *transaction_feed
    )


def test_replays_quarantined_message_and_purges_old_facts(
    run, bank, target, crm_feed, tmp_path
):
    next_year_message = (
        3,
        RECEIVED_AT,
        101,
        1,
        *KNOWN_BRANCH,
        "2026-01-02",
        "Depot",
        "1",
        "GAB",
        "Effectuee",
        "",
    )
    feed_dir = write_part(tmp_path / "feed", TRANSACTION_FEED, [next_year_message])
    run("apply-feeds", *target, "--source", bank, *crm_feed, "--transactions", feed_dir)
    assert "|loaded|1|" in run("replay", *target, "--last-day", "2026-12-31")
    assert "|fact_transactions|4|" in run("purge", *target, "--cutoff", "2025-01-01")


def test_export_commands_write_to_specified_directories(run, bank, tmp_path):
    run("extract", "--data", bank, "--to", tmp_path / "flat")
    assert (tmp_path / "flat" / "annee=2024" / "mois=2").is_dir()
    run("export", "dim_agence", "--data", bank, "--to", tmp_path / "branches")
    output_dirs = [
        tmp_path / "branches",
        *run("dirty-exports", "--data", bank, "--to", tmp_path).split(),
    ]
    first_columns = [
        min(Path(output_dir).glob("*.csv")).read_text().partition(",")[0]
        for output_dir in output_dirs
    ]
    assert first_columns == ["agence_id", "client_id", "transaction_id"]


def test_stream_commands_process_available_data(
    run, bank, exports, target, crm_feed, transaction_feed
):
    run("stream", "segment-totals", *target, "--source", bank, *transaction_feed)
    run("stream-orphans", *target, "--source", bank, *crm_feed, *transaction_feed)
    run("stream-files", *target, *exports[2:])
    assert "|Premium|1|110.00|" in run("sql", "TABLE live_segment_totals", *target)
    assert "|20|known|" in run(
        "sql", "SELECT client_id, etat FROM orphan_transactions", *target
    )
    assert "|14|" in run("sql", "SELECT count(*) FROM staging_transactions", *target)
