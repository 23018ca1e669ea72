"""Data skipping: use min/max statistics to find the files that may contain a key without opening them.

The statistics hold each file's min and max key per block (about a million ids, or one day). Keys are matched to
ranges with an equi-join on the block, and a file with a few outlier keys does not match the blocks in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    shiftright,
    substring_index,
    to_date,
)
from pyspark.sql.types import IntegralType

from tellerstar.operators.joins import lookup_join

BLOCK_BITS = 20


def source_file_path() -> Column:
    """Return the path of each row's source file, relative to the warehouse's ``tables`` directory."""
    return substring_index("_metadata.file_path", "/tables/", -1)


def compute_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Compute ``(file, block, low, high)`` statistics for an id or time column."""
    groups = df.groupBy(source_file_path().alias("file"), _key_block(df, key))
    return groups.agg(F.min(key).alias("low"), F.max(key).alias("high"))


def find_candidate_files(ranges: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the ``file`` of each range that contains one of the keys."""
    joined = lookup_join(keys.select(key, _key_block(keys, key)), ranges, "block")
    return joined.filter(
        col(key).between(col("low"), col("high")) | isnull(key)
    ).select("file")


def _key_block(df: DataFrame, key: str) -> Column:
    """Return the key's block, wrapped in an array so that joins on it are null-safe."""
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    return array(
        shiftright(col(key).cast("long"), BLOCK_BITS) if is_integral else to_date(key)
    ).alias("block")
