"""A minimal star schema with factory helpers for fact rows and messages. All test data is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tellerstar.schema import (
    DIM_BRANCH,
    DIM_CLIENT,
    DIM_DATE,
    STATUS_COMPLETED,
    FACT,
    TRANSACTION_FEED,
)

START = datetime(2023, 1, 1)

# Each date key is the offset in days from 2023-01-01 (day 0).
DAYS = {n: date(2023, 1, 1) + timedelta(n) for n in range(-10, 400)}
DIMENSIONS = {
    DIM_DATE: [
        (n, day, day.day, day.month, "M", 1, day.year, "J", False)
        for n, day in DAYS.items()
    ],
    DIM_BRANCH: [(1, "A", "Paris", "Nord"), (2, "B", "Lyon", "Sud")],
    DIM_CLIENT: [
        (client_id, "Roux", "Lou", None, None, None, None, "Pau", "Senior")
        for client_id in (1, 2, 3)
    ],
}


def make_fact(
    txn_id: int,
    day: int = 0,
    amount: int | str = 1,
    client: int = 1,
    branch: int = 1,
    **overrides,
) -> dict:
    base_values = (
        txn_id,
        client,
        branch,
        day,
        Decimal(amount),
        "Depot",
        "GAB",
        STATUS_COMPLETED,
        None,
    )
    return dict(zip(FACT.columns, base_values)) | overrides


def make_transaction_message(
    msg_id: int,
    txn_id: int | None,
    hours: float = 0,
    client: int | None = 1,
    **overrides,
) -> dict:
    """Build a transaction message received ``hours`` after the start of day 0."""
    base_values = (
        msg_id,
        received_at(hours),
        txn_id,
        client,
        "A",
        "Paris",
        "Nord",
        "2023-01-01",
        "Depot",
        "1",
        "GAB",
        STATUS_COMPLETED,
    )
    return dict(zip(TRANSACTION_FEED.columns, base_values)) | overrides


def make_crm_message(
    msg_id: int,
    client: int,
    hours: float = 0,
    segment: str | None = "Senior",
    **overrides,
) -> dict:
    base_fields = {"nom": "Roux", "prenom": "Lou", "ville": "Pau", "segment": segment}
    return (
        {"message_id": msg_id, "recu_le": received_at(hours), "client_id": client}
        | base_fields
        | overrides
    )


def received_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)
