"""Inject typical source-system defects into clean tables to test the cleaning stage at any scale.

Row selection is deterministic: it depends only on the row key and the seed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    lit,
    substring_index,
    try_add,
    when,
)

from tellerstar.functions.draws import DEFAULT_SEED, uniform, weighted_choice
from tellerstar.functions.measures import zero_if_null, integer_divide
from tellerstar.functions.standardise import GENDER_SPELLINGS
from tellerstar.operators.frames import conform_to_schema
from tellerstar.operators.sampling import exact_stratified_sample
from tellerstar.operators.sizing import materialise
from tellerstar.schema import (
    BRANCH_COLUMN_MAPPING,
    STATUS_COMPLETED,
    STATUS_FAILED,
    INVALID_DATE,
    STATUS_PENDING,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
    Table,
)
from tellerstar.star import Star

# Sampling weight of each status, in percent.
STATUS_WEIGHTS = {STATUS_COMPLETED: 90, STATUS_PENDING: 5, STATUS_FAILED: 5}

# Size of the pool of unknown client ids assigned to orphan transactions.
ORPHAN_IDS = 1000


@dataclass(frozen=True)
class DefectRates:
    """Fraction of eligible rows affected by each defect."""

    missing_email: float = 0.10
    cut_off_email: float = 0.05
    missing_birth_date: float = 0.08
    orphan: float = 0.03
    invalid_date: float = 0.02
    negative_amount: float = 0.02
    missing_fee: float = 0.05


def inject_client_defects(
    clients: DataFrame, rates: DefectRates = DefectRates(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Null out some emails and birth dates, truncate other emails after the @, and assign random gender spellings."""

    def draw_uniform(salt: str) -> Column:
        return uniform("client_id", salt, seed)

    truncated_email = concat(substring_index("email", "@", 1), lit("@"))
    email = (
        when(draw_uniform("email") < rates.missing_email, None)
        .when(
            draw_uniform("email") < rates.missing_email + rates.cut_off_email,
            truncated_email,
        )
        .otherwise(col("email"))
    )
    birth_date = when(
        draw_uniform("birth date") >= rates.missing_birth_date, col("date_naissance")
    )
    spellings = [spelling for group in GENDER_SPELLINGS.values() for spelling in group]
    gender = weighted_choice(
        draw_uniform("gender"), dict.fromkeys([*spellings, None], 1)
    )
    return clients.withColumns(
        {"email": email, "date_naissance": birth_date, "genre": gender}
    )


def inject_duplicate_clients(
    clients: DataFrame, percent: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append duplicates of ``percent``% of the clients with new sequential ids. ``copie_de`` holds the original id."""
    sampled_df = exact_stratified_sample(
        clients,
        "client_id",
        [],
        lambda count: integer_divide(count * percent, 100),
        seed,
    )
    new_id = clients.agg(F.max("client_id")).scalar() + col("draw_no")
    duplicates_df = sampled_df.withColumns(
        {"copie_de": col("client_id"), "client_id": new_id}
    )
    return clients.unionByName(
        duplicates_df.select(*clients.columns, "copie_de"), allowMissingColumns=True
    )


def inject_transaction_defects(
    star: Star, rates: DefectRates = DefectRates(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject unknown client ids, invalid dates, negative amounts and null fees, and resample every fact's status."""
    columns = [
        name
        for name in STAGING_TRANSACTIONS.columns
        if name not in BRANCH_COLUMN_MAPPING
    ]
    return _inject_fact_defects(star.dated_facts, star.clients, rates, seed).select(
        columns
    )


def build_dirty_exports(
    star: Star, rates: DefectRates = DefectRates(), seed: int = DEFAULT_SEED
) -> dict[Table, DataFrame]:
    """Simulate the CRM and payment system exports for ``star``: strings in the staging schemas, with all defects."""
    dirty_clients = inject_client_defects(star.clients, rates, seed)
    clients = materialise(inject_duplicate_clients(dirty_clients, seed=seed))
    facts = star.with_branch(
        star.dated_facts,
        *(
            col(dim_name).alias(staging_name)
            for staging_name, dim_name in BRANCH_COLUMN_MAPPING.items()
        ),
    )
    return {
        STAGING_CLIENTS: conform_to_schema(clients, STAGING_CLIENTS),
        STAGING_TRANSACTIONS: conform_to_schema(
            _inject_fact_defects(facts, clients, rates, seed), STAGING_TRANSACTIONS
        ),
    }


def _inject_fact_defects(
    dated_facts: DataFrame, clients: DataFrame, rates: DefectRates, seed: int
) -> DataFrame:
    def draw_uniform(salt: str) -> Column:
        return uniform("transaction_id", salt, seed)

    # Generate orphan ids above the maximum client id, or below the minimum on 64-bit overflow.
    id_range = clients.agg(
        array(zero_if_null(F.min("client_id")), zero_if_null(F.max("client_id")))
    ).scalar()
    offset = floor(draw_uniform("orphan id") * ORPHAN_IDS) + 1
    orphan_id = coalesce(try_add(id_range[1], offset), id_range[0] - offset)

    date_string = col("date_complete").cast("string")
    amount = col("montant")
    return dated_facts.withColumns(
        {
            "client_id": when(
                draw_uniform("orphan") < rates.orphan, orphan_id
            ).otherwise(col("client_id")),
            "date_transaction": when(
                draw_uniform("date") < rates.invalid_date, INVALID_DATE
            ).otherwise(date_string),
            "montant": when(
                draw_uniform("sign") < rates.negative_amount, -amount
            ).otherwise(amount),
            "statut": weighted_choice(draw_uniform("status"), STATUS_WEIGHTS),
            "frais": when(draw_uniform("fee") >= rates.missing_fee, col("frais")),
        }
    )
