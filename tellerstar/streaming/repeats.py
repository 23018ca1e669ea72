"""Stream deduplication that tolerates skew, such as a single message being redelivered many times.

Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so all duplicates would go to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def deduplicate_within_partitions(
    stream: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate with the partition ID as a salt, keeping at least one row per key and at most one per key and partition."""
    return (
        stream.withColumn("_salt", spark_partition_id())
        .dropDuplicates([*key_columns, "_salt"])
        .drop("_salt")
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Return one row per ``message_id``."""
    return deduplicate_within_partitions(feed, ["message_id"]).dropDuplicates(
        ["message_id"]
    )
