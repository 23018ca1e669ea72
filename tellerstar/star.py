"""Read access to the star schema for reports, checks and models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame

from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import is_small, materialise
from tellerstar.operators.totals import as_totals, roll_up
from tellerstar.schema import DIM_BRANCH, DIM_CLIENT, DIM_DATE, FACT, Table
from tellerstar.session import run_concurrently
from tellerstar.sources.warehouse import Release


class Star:
    """A snapshot of the fact table and its three dimensions, each loaded lazily."""

    def __init__(
        self,
        load_table: Callable[[Table], DataFrame],
        summaries: Sequence[DataFrame] = (),
    ):
        self.table = cache(load_table)
        self._summaries = summaries

    @classmethod
    def of(cls, release: Release) -> Star:
        """Return the star schema of a release or a draft."""
        return cls(lambda table: release.read(table.name).select(table.columns))

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT)

    @property
    def clients(self) -> DataFrame:
        return self.table(DIM_CLIENT)

    @property
    def branches(self) -> DataFrame:
        return self.table(DIM_BRANCH)

    @property
    def calendar(self) -> DataFrame:
        return self.table(DIM_DATE)

    @property
    def dated_facts(self) -> DataFrame:
        """The fact rows that match the date dimension, with ``date_complete`` added."""
        return self.with_calendar(self.facts, "date_complete")

    def with_facts(self, facts: DataFrame) -> Star:
        """Return a star schema with the same dimensions and a different fact table."""
        return Star(lambda table: facts if table == FACT else self.table(table))

    def with_client(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Add client dimension columns by joining on ``client_id``."""
        return lookup_join(df, self.clients.select("client_id", *columns), "client_id")

    def with_branch(
        self, df: DataFrame, *columns: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Add branch dimension columns by joining on ``agence_id``."""
        return lookup_join(
            df, self.branches.select("agence_id", *columns), "agence_id", how
        )

    def with_calendar(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Add date dimension columns by joining on ``date_id``."""
        return lookup_join(df, self.calendar.select("date_id", *columns), "date_id")

    def partial_totals(self, *keys: str) -> DataFrame:
        """Return totals that can be rolled up to the fact columns ``keys``, from a matching summary or else the facts."""
        for summary in self._summaries:
            if set(keys) <= set(summary.columns):
                return summary
        return as_totals(self.facts)

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate the count, amount and fees, grouped by the fact columns ``keys``."""
        return roll_up(self.partial_totals(*keys), *keys)

    def summarised(self, *grains: Sequence[str]) -> Star:
        """Return a star schema with totals materialised per grain for reuse across reports, if the fact table is large."""
        if is_small(self.facts):
            return self
        write_tasks = [partial(materialise, self.totals(*grain)) for grain in grains]
        return Star(self.table, run_concurrently(self.facts.sparkSession, *write_tasks))
