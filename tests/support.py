"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tellerstar.schema import Table
from tellerstar.sources.tables import table_path

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}
_MAX_CONCURRENT_CHECKS = 6


def make_arrow_table(table: Table, records: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in column order or from mappings. Missing columns are null."""
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(table.columns, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, table: Table, records: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), table.schema)


def write_tables(
    data_dir: Path, tables: Mapping[Table, Sequence], files: int = 1
) -> str:
    """Write plain Parquet tables to a directory, distributing each table's records round-robin across ``files`` files."""
    for table, records in tables.items():
        for file_index in range(files):
            write_part(
                Path(table_path(str(data_dir), table)),
                table,
                records[file_index::files],
            )
    return str(data_dir)


def write_part(
    table_dir: Path, table: Table, records: Iterable[Sequence | Mapping]
) -> str:
    """Add one Parquet part file to a table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def to_row_multiset(result: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to nine significant digits."""
    records = result.collect() if isinstance(result, DataFrame) else result
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in record)
        for record in records
    )


def format_rows(df: DataFrame) -> list[str]:
    """Collect the rows as comma-separated strings, preserving their order."""
    return [", ".join(map(str, row)) for row in df.collect()]


def to_indexed_pandas(df: DataFrame, *key: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by the key columns."""
    return df.toPandas().set_index(list(key)).sort_index()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each plain Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        actual_rows = to_row_multiset(actual_df)
        expected_rows = to_row_multiset(expected.fetchall())
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}; missing: {list(expected_rows - actual_rows)[:3]}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().simpleString()


def get_scanned_files(df: DataFrame) -> set[str]:
    """Return the files the rows are read from. ``inputFiles`` would also list superseded files, which are never opened."""
    return {path for (path,) in df.select(input_file_name()).distinct().collect()}


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    counts = [
        row["count"]
        for row in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` with the parameters of each selected test in the module that uses the calling fixture.

    A small Spark job leaves most cores idle, so checks run in a thread pool. Each test waits on its own future.
    """
    tests = [
        t
        for t in request.session.items
        if t.module is request.module and request.fixturename in t.fixturenames
    ]
    cases = [tuple(test.callspec.params.values()) for test in tests]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CHECKS)
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
