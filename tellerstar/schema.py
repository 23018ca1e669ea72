"""Warehouse table schemas and categorical column values.

Table and column names are in French to match the source systems and reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
ID = LongType()
INTEGER = IntegerType()
DATE = DateType()
AMOUNT = DecimalType(12, 2)
FEE_TYPE = DecimalType(8, 2)
AMOUNT_TOTAL_TYPE = DecimalType(22, 2)
FEE_TOTAL_TYPE = DecimalType(18, 2)
PERCENT_TYPE = DecimalType(5, 2)

# Transaction status and channel values, as exported by the payment system.
STATUS_COMPLETED = "Effectuee"
STATUS_PENDING = "En cours"
STATUS_FAILED = "Echouee"
CHANNELS = ("Guichet", "En ligne", "Mobile", "GAB")

# Sentinel value that the payment system exports for a missing transaction date.
INVALID_DATE = "2025-13-45"


@dataclass(frozen=True)
class Field:
    """A column definition: type, maximum length in code points, nullability, and default for inserts that omit it."""

    name: str
    type: DataType = TEXT
    width: int | None = None
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table definition: columns and an optional primary key."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name != self.key]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


STAGING_CLIENTS = Table(
    "staging_clients",
    (
        Field("client_id", width=20),
        Field("nom", width=100),
        Field("prenom", width=100),
        Field("date_naissance", width=20),
        Field("genre", width=20),
        Field("email", width=150),
        Field("telephone", width=30),
        Field("ville", width=100),
        Field("segment", width=50),
    ),
)

STAGING_TRANSACTIONS = Table(
    "staging_transactions",
    (
        Field("transaction_id", width=20),
        Field("client_id", width=20),
        Field("nom_agence", width=150),
        Field("ville_agence", width=100),
        Field("region_agence", width=100),
        Field("date_transaction", width=20),
        Field("type_transaction", width=50),
        Field("montant", width=20),
        Field("canal", width=30),
        Field("statut", width=20),
        Field("frais", width=20),
    ),
)

CLEAN_CLIENTS = "staging_clients_clean"
CLEAN_TRANSACTIONS = "staging_transactions_clean"

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_id", ID, required=True),
        Field("date_complete", DATE, required=True),
        Field("jour", INTEGER, required=True),
        Field("mois", INTEGER, required=True),
        Field("nom_mois", width=20, required=True),
        Field("trimestre", INTEGER, required=True),
        Field("annee", INTEGER, required=True),
        Field("jour_semaine", width=20, required=True),
        Field("est_weekend", BooleanType(), required=True),
    ),
    key="date_id",
)

DIM_CLIENT = Table(
    "dim_client",
    (
        Field("client_id", ID, required=True),
        Field("nom", width=100, required=True),
        Field("prenom", width=100, required=True),
        Field("date_naissance", DATE),
        Field("genre", width=10),
        Field("email", width=150),
        Field("telephone", width=20),
        Field("ville", width=100),
        Field("segment", width=50, required=True),
    ),
    key="client_id",
)

DIM_BRANCH = Table(
    "dim_agence",
    (
        Field("agence_id", ID, required=True),
        Field("nom_agence", width=150, required=True),
        Field("ville", width=100, required=True),
        Field("region", width=100, required=True),
    ),
    key="agence_id",
)

FACT = Table(
    "fact_transactions",
    (
        Field("transaction_id", ID, required=True),
        Field("client_id", ID, required=True),
        Field("agence_id", ID, required=True),
        Field("date_id", ID, required=True),
        Field("montant", AMOUNT, required=True),
        Field("type_transaction", width=50, required=True),
        Field("canal", width=30, required=True),
        Field("statut", width=20, required=True),
        Field("frais", FEE_TYPE, default=0),
    ),
    key="transaction_id",
)

DIMENSIONS = (DIM_DATE, DIM_CLIENT, DIM_BRANCH)
STAR_TABLES = (*DIMENSIONS, FACT)
STAGING_TABLES = (STAGING_CLIENTS, STAGING_TRANSACTIONS)

# Maps transaction column names to branch dimension column names.
BRANCH_COLUMN_MAPPING = {
    "nom_agence": "nom_agence",
    "ville_agence": "ville",
    "region_agence": "region",
}

# Every feed message starts with its id and received timestamp.
ENVELOPE_FIELDS = (
    Field("message_id", ID, required=True),
    Field("recu_le", TimestampNTZType(), required=True),
)

CRM_FEED = Table(
    "crm_feed", (*ENVELOPE_FIELDS, Field("client_id", ID), *STAGING_CLIENTS.fields[1:])
)

TRANSACTION_FEED = Table(
    "transaction_feed",
    (
        *ENVELOPE_FIELDS,
        Field("transaction_id", ID),
        Field("client_id", ID),
        *STAGING_TRANSACTIONS.fields[2:],
    ),
)

# Raw CSV files stored as a table, one row per line.
_LINE_FIELDS = (
    Field("file_name", required=True),
    Field("line_no", ID, required=True),
    Field("line", required=True),
)
CLIENT_LINES = Table("clients_csv", _LINE_FIELDS)
TRANSACTION_LINES = Table("transactions_csv", _LINE_FIELDS)
