"""Load the star schema: three dimensions, then the fact table. Rows that violate a constraint are quarantined."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dayofmonth,
    lit,
    month,
    quarter,
    struct,
    year,
)

from tellerstar.functions.dates import is_weekend, month_name, weekday_name
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.joins import flag_matched, lookup_join
from tellerstar.operators.ordered import with_window_measures, row_number
from tellerstar.operators.screening import (
    Rule,
    schema_rules,
    not_null_rules,
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
    max_length_rules,
)
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.plans import cleaning
from tellerstar.schema import (
    BRANCH_COLUMN_MAPPING,
    CLEAN_CLIENTS,
    CLEAN_TRANSACTIONS,
    DIM_BRANCH,
    DIM_CLIENT,
    DIM_DATE,
    FACT,
)
from tellerstar.session import run_concurrently
from tellerstar.sources.warehouse import Draft, rejects_table_name
from tellerstar.star import Star

# Validation rules for loading clean rows. The first matching rule determines the rejection reason.
CLIENT_RULES = [
    *schema_rules(DIM_CLIENT),
    Rule("repeated_key", "client_id", "id_is_shared"),
]
BRANCH_RULES = not_null_rules(DIM_BRANCH.attributes) + max_length_rules(
    DIM_BRANCH.widths
)
LOOKUP_RULES = [
    Rule("outside_calendar", "date_transaction", "date_id IS NULL"),
    Rule("unknown_branch", "nom_agence", "agence_id IS NULL"),
]
FACT_RULES = [
    *schema_rules(FACT),
    Rule("refused_client", "client_id", "client_is_refused"),
]
CONFLICTING_VERSIONS = Rule("conflicting_versions", "transaction_id", "id_is_disputed")
AMBIGUOUS_BRANCH = Rule("ambiguous_branch", "nom_agence", "nb_agences > 1")


@dataclass(frozen=True)
class Period:
    """The inclusive date range covered by the calendar dimension."""

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2025, 12, 31)

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar would end on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build the calendar dimension with one row per day and ``date_id`` starting at 1."""
    day = date_add(lit(period.first_day), col("id").cast("int"))
    return spark.range(period.days, numPartitions=1).select(
        (col("id") + 1).alias("date_id"),
        day.alias("date_complete"),
        dayofmonth(day).alias("jour"),
        month(day).alias("mois"),
        month_name(day).alias("nom_mois"),
        quarter(day).alias("trimestre"),
        year(day).alias("annee"),
        weekday_name(day).alias("jour_semaine"),
        is_weekend(day).alias("est_weekend"),
    )


def validate_clients(clean_clients: DataFrame) -> DataFrame:
    """Flag clean clients that violate the dimension's constraints. All rows with a duplicate id are rejected."""
    duplicate_ids = materialise_if_large(
        clean_clients.groupBy("client_id")
        .count()
        .filter(col("count") > 1)
        .select("client_id")
    )
    return validate_rows(
        flag_matched(clean_clients, duplicate_ids, "id_is_shared"), CLIENT_RULES
    ).drop("id_is_shared")


def validate_branches(clean_transactions: DataFrame) -> DataFrame:
    """Extract the distinct branches from transactions and flag not-null and maximum length violations."""
    branches = (
        clean_transactions.select(*BRANCH_COLUMN_MAPPING)
        .withColumnsRenamed(BRANCH_COLUMN_MAPPING)
        .distinct()
    )
    return validate_rows(branches, BRANCH_RULES)


def assign_branch_keys(branches: DataFrame) -> DataFrame:
    """Assign surrogate keys from 1, ordered by name, city and region so that reloads are deterministic."""
    return with_window_measures(
        branches, by=[], order=DIM_BRANCH.attributes, agence_id=row_number()
    ).select(DIM_BRANCH.columns)


def with_dimension_keys(
    transactions: DataFrame, branches: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Look up ``date_id`` and ``agence_id``, and flag unmatched transactions.

    Branches are joined on name and city. Matches are counted in ``nb_agences`` so that a branch listed under
    several regions does not cause join fan-out. A duplicate date resolves to its smallest key.
    """
    date_lookup = calendar.groupBy(col("date_complete").alias("date_transaction")).agg(
        F.min("date_id").alias("date_id")
    )
    branch_lookup = branches.groupBy(
        "nom_agence", col("ville").alias("ville_agence")
    ).agg(F.min("agence_id").alias("agence_id"), count("*").alias("nb_agences"))
    with_date_id = lookup_join(transactions, date_lookup, "date_transaction", "left")
    return validate_rows(
        lookup_join(
            with_date_id, branch_lookup, ["nom_agence", "ville_agence"], "left"
        ),
        LOOKUP_RULES,
    )


def validate_facts(
    clean_transactions: DataFrame, dimensions: Star, rejected_clients: DataFrame
) -> DataFrame:
    """Add dimension keys to clean transactions and flag row-level violations of the fact table's constraints.

    Every clean transaction references a clean client, so checking against the small set of rejected clients
    is sufficient. This avoids a second shuffle of all transactions by client.
    """
    flagged = flag_matched(
        clean_transactions,
        materialise_if_large(cleaning.distinct_client_ids(rejected_clients)),
        "client_is_refused",
    )
    return validate_rows(
        with_dimension_keys(flagged, dimensions.branches, dimensions.calendar),
        FACT_RULES,
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a duplicate id, typically a small set. Only ids are shuffled to find them."""
    duplicate_ids = (
        transactions.groupBy(FACT.key).count().filter(col("count") > 1).select(FACT.key)
    )
    return lookup_join(
        transactions, materialise_if_large(duplicate_ids), FACT.key, "left_semi"
    )


def resolve_duplicates(candidates: DataFrame) -> DataFrame:
    """Deduplicate valid candidates by id, adding ``copies`` and ``id_is_disputed``.

    ``id_is_disputed`` marks ids with conflicting versions, since none takes precedence. Comparing the min and
    max versions detects a conflict, and both are partially aggregated before the shuffle, even for skewed ids.
    """
    version = struct(*FACT.attributes, "nb_agences")
    return (
        get_valid_rows(candidates)
        .groupBy(FACT.key)
        .agg(
            F.min(version).alias("least"),
            F.max(version).alias("greatest"),
            count("*").alias("copies"),
        )
        .select(
            FACT.key,
            "least.*",
            "copies",
            (col("least") != col("greatest")).alias("id_is_disputed"),
        )
    )


def select_valid_facts(
    candidates: DataFrame, resolved_duplicates: DataFrame
) -> DataFrame:
    """Return valid, deduplicated facts with their ``copies``, excluding conflicting ids and ambiguous branches."""
    unique_facts = lookup_join(
        get_valid_rows(candidates),
        resolved_duplicates.select(FACT.key),
        FACT.key,
        "left_anti",
    ).withColumn("copies", lit(1))
    deduplicated = union_by_name(
        [unique_facts, resolved_duplicates.filter(~col("id_is_disputed"))]
    )
    return deduplicated.filter(col("nb_agences") == 1).select(*FACT.columns, "copies")


def write_calendar(draft: Draft, period: Period) -> DataFrame:
    """Overwrite the calendar dimension and return it."""
    return draft.replace(DIM_DATE, build_calendar(draft.spark, period))


def write_clients(draft: Draft, clean_clients: DataFrame) -> DataFrame:
    """Overwrite the client dimension (sorted by id) and its rejects table, and return the dimension."""
    validated = validate_clients(clean_clients)
    clients, _ = run_concurrently(
        draft.spark,
        lambda: draft.write_sorted(
            DIM_CLIENT.name,
            get_valid_rows(validated).select(DIM_CLIENT.columns),
            [DIM_CLIENT.key],
        ),
        lambda: draft.write(
            rejects_table_name(DIM_CLIENT.name),
            get_rejected_rows(validated, DIM_CLIENT.columns),
        ),
    )
    return clients


def write_branches(draft: Draft, clean_transactions: DataFrame) -> DataFrame:
    """Overwrite the branch dimension and its rejects table, and return the dimension."""
    validated = materialise(validate_branches(clean_transactions))
    branches, _ = run_concurrently(
        draft.spark,
        lambda: draft.replace(
            DIM_BRANCH, assign_branch_keys(get_valid_rows(validated))
        ),
        lambda: draft.write(
            rejects_table_name(DIM_BRANCH.name),
            get_rejected_rows(validated, DIM_BRANCH.attributes),
        ),
    )
    return branches


def write_dimensions(draft: Draft, period: Period) -> None:
    """Rebuild the dimensions from the draft's clean tables. Truncates the fact table, as its foreign keys go stale."""
    draft.create(FACT)
    run_concurrently(
        draft.spark,
        lambda: write_calendar(draft, period),
        lambda: write_clients(draft, draft.read(CLEAN_CLIENTS)),
        lambda: write_branches(draft, draft.read(CLEAN_TRANSACTIONS)),
    )


def write_facts(draft: Draft) -> None:
    """Rebuild the fact table (sorted by id) from the draft's clean transactions, and quarantine rejected rows."""
    transactions = draft.read(CLEAN_TRANSACTIONS)
    dimensions = Star.of(draft)
    rejected_clients = draft.read(rejects_table_name(DIM_CLIENT.name))
    candidates, resolved_duplicates = run_concurrently(
        draft.spark,
        lambda: materialise(validate_facts(transactions, dimensions, rejected_clients)),
        lambda: materialise(
            resolve_duplicates(
                validate_facts(
                    find_duplicate_transactions(transactions),
                    dimensions,
                    rejected_clients,
                )
            )
        ),
    )
    flagged = flag_matched(
        candidates,
        resolved_duplicates.filter("id_is_disputed").select(FACT.key),
        "id_is_disputed",
    )
    validated = validate_rows(flagged, [CONFLICTING_VERSIONS, AMBIGUOUS_BRANCH])
    run_concurrently(
        draft.spark,
        lambda: draft.write_sorted(
            FACT.name,
            select_valid_facts(candidates, resolved_duplicates).drop("copies"),
            [FACT.key],
        ),
        lambda: draft.write(
            rejects_table_name(FACT.name),
            get_rejected_rows(validated, transactions.columns),
        ),
    )


def star_from_clean(
    clean_clients: DataFrame, clean_transactions: DataFrame, period: Period
) -> Star:
    """Build the star schema from clean tables without a warehouse. The facts include an extra ``copies`` column."""
    spark = clean_clients.sparkSession
    clients, branches = run_concurrently(
        spark,
        lambda: materialise(validate_clients(clean_clients)),
        lambda: materialise(get_valid_rows(validate_branches(clean_transactions))),
    )
    calendar = build_calendar(spark, period)
    dimensions = Star(
        {
            DIM_DATE: calendar,
            DIM_CLIENT: get_valid_rows(clients),
            DIM_BRANCH: assign_branch_keys(branches),
        }.get
    )
    candidates, duplicates = (
        validate_facts(df, dimensions, get_rejected_rows(clients, ["client_id"]))
        for df in (clean_transactions, find_duplicate_transactions(clean_transactions))
    )
    return dimensions.with_facts(
        select_valid_facts(candidates, materialise(resolve_duplicates(duplicates)))
    )


def star_from_staged(
    staged_clients: DataFrame, staged_transactions: DataFrame, period: Period = Period()
) -> Star:
    """Clean staged data and build its star schema, so that reports can run on it without publishing."""

    def clean_clients() -> DataFrame:
        return materialise(cleaning.clean_clients(staged_clients))

    def clean_transactions() -> DataFrame:
        client_ids = materialise_if_large(cleaning.surviving_client_ids(staged_clients))
        return get_valid_rows(
            materialise(
                cleaning.validate_transactions(staged_transactions, client_ids).drop(
                    cleaning.SOURCE
                )
            )
        )

    return star_from_clean(
        *run_concurrently(
            staged_clients.sparkSession, clean_clients, clean_transactions
        ),
        period,
    )
