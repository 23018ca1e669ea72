"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORDS = [
    prefix + suffix
    for prefix in "bdfgklmnprst"
    for suffix in ("a", "el", "io", "ou", "ün", "ar", "is", "um")
]


def table(
    spark: SparkSession, schema_ddl: str, records: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_documents_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` records."""
    return table(spark, "doc_id long, text string, lang string", records)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a string column for each space-separated name, to test collisions with an operator's own columns."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")
