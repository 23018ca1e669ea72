"""DataFrame helpers for schema conformance, unions and row counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import StructType

from tellerstar.schema import Table


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Spark can prune from joins and unions, unlike one from ``createDataFrame``."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast columns to match the table schema, filling missing columns with their defaults."""
    defaults = {
        field.name: lit(field.default)
        for field in table.fields
        if field.name not in df.columns
    }
    return df.withColumns(defaults).select(
        [col(field.name).cast(field.type) for field in table.fields]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as ``(table_name, nb_lignes)``."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("nb_lignes"))
        for name, df in tables.items()
    )


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Compute one output row per spec in a single scan. Each spec maps column names to aggregates or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
