"""Read tables by name from a warehouse or from a plain directory with one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerstar.schema import (
    DIM_BRANCH,
    DIM_CLIENT,
    DIM_DATE,
    FACT,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
    Table,
)
from tellerstar.sources.warehouse import Warehouse
from tellerstar.star import Star

# File names of the star schema tables in a plain directory.
STAR_FILES = {
    DIM_DATE: "star_date",
    DIM_CLIENT: "star_client",
    DIM_BRANCH: "star_agence",
    FACT: "star_transactions",
}


def table_path(folder: str, table: Table) -> str:
    """Return a table's Parquet path in a plain directory."""
    return f"{folder.rstrip('/')}/{STAR_FILES.get(table, table.name)}.parquet"


def make_table_reader(
    spark: SparkSession, location: str
) -> Callable[[Table], DataFrame]:
    """Return a function that reads declared tables. For a warehouse, all reads are pinned to the current release."""
    release = Warehouse(spark, location).current()

    def load_table(table: Table) -> DataFrame:
        if table.name in release:
            return release.read(table.name).select(table.columns)
        return spark.read.schema(table.schema).parquet(table_path(location, table))

    return load_table


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a single declared table."""
    return make_table_reader(spark, location)(table)


def open_star(spark: SparkSession, location: str) -> Star:
    """Return the star schema (fact table and dimensions) stored at ``location``."""
    return Star(make_table_reader(spark, location))


def open_staging(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Read the client and transaction staging tables."""
    load_table = make_table_reader(spark, location)
    return load_table(STAGING_CLIENTS), load_table(STAGING_TRANSACTIONS)
