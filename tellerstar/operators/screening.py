"""Row-level validation: tag each row with the first rule it violates, so it can be rejected with a reason."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull

from tellerstar.schema import Table

# Holds a row's violation as a struct of ``motif`` and ``colonne``, or null if the row is valid.
VIOLATION_COLUMN = "fault"


class Rule(NamedTuple):
    """A validation rule: the rejection reason, the column checked, and a Spark SQL predicate matching invalid rows."""

    reason: str
    column: str
    broken_if: str


def not_null_rules(columns: Iterable[str]) -> list[Rule]:
    """Build a not-null rule for each required column."""
    return [Rule("missing_value", name, f"{name} IS NULL") for name in columns]


def max_length_rules(max_lengths: Mapping[str, int]) -> list[Rule]:
    """Build max-length rules, in code points. A cheaper byte-length check short-circuits for nearly all values."""
    return [
        Rule(
            "too_long",
            name,
            f"octet_length({name}) > {max_length} AND length({name}) > {max_length}",
        )
        for name, max_length in max_lengths.items()
    ]


def schema_rules(table: Table) -> list[Rule]:
    """Build the not-null and max-length rules for a table's schema."""
    return not_null_rules(table.required) + max_length_rules(table.widths)


def validate_rows(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Set the ``fault`` column to the first violated rule, or null. Violations from earlier passes are preserved."""
    cases = (
        f"WHEN {r.broken_if} THEN struct('{r.reason}' AS motif, '{r.column}' AS colonne)"
        for r in rules
    )
    violation = expr(f"CASE {' '.join(cases)} END")
    return df.withColumn(
        VIOLATION_COLUMN,
        (
            coalesce(VIOLATION_COLUMN, violation)
            if VIOLATION_COLUMN in df.columns
            else violation
        ),
    )


def is_invalid() -> Column:
    """Return a predicate matching rows that failed validation."""
    return isnotnull(VIOLATION_COLUMN)


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(~is_invalid()).drop(VIOLATION_COLUMN)


def get_rejected_rows(validated: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the given columns of the rows that failed validation, followed by ``motif`` and ``colonne``."""
    return validated.filter(is_invalid()).select(*columns, f"{VIOLATION_COLUMN}.*")


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(motif, colonne, violations)`` per rule in a single scan. A row counts under every rule it violates."""
    stack_args = ", ".join(
        f"'{rule.reason}', '{rule.column}', count_if({rule.broken_if})"
        for rule in rules
    )
    return df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (motif, colonne, violations)"
    )
