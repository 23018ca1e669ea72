"""Store token ids in ORC files, sorted by document, for stripe-level scans and lookups by id.

A store is a directory with two ORC tables. ``shards`` has one row per document: ``doc_id``, ``shard``,
``offset`` (token offset within the shard), ``n_tokens`` and ``ids``. Each file covers one range of documents.
ORC run-length encodes the integers and keeps a row index and a Bloom filter on ``doc_id`` for every
thousand rows, so lookups can skip files, stripes and row groups. ``index`` has one row per shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    size,
    spark_partition_id,
    xxhash64,
)

from tellerstar.llm.arrays import lengths_to_offsets
from tellerstar.llm.corpus import limit_arrow_batch_size, select_texts
from tellerstar.llm.tokens import encode_texts
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.ordered import with_window_measures, running_sum
from tellerstar.operators.sizing import materialise, estimate_num_tasks

STRIPE_BYTES = 8 << 20
ROWS_PER_INDEX_ENTRY = 1000
# Target bytes of stored input text per shard.
SHARD_BYTES = 128 << 20

_SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_INDEX_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


def write_token_files(
    documents: DataFrame,
    store_dir: str,
    vocab_path: str,
    end_id: int = 0,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write in ascending ``doc_id`` order.

    The store must not already exist, and is complete once its index is written. Null or empty text encodes to
    just ``end_id``. Null ``doc_id`` values sort first; duplicates are all kept and ordered by text hash.
    Empty input produces an empty store. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned = texts.repartitionByRange(
        estimate_num_tasks(texts, SHARD_BYTES), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encoded = encode_texts(partitioned, vocab_path, end_id)
    shards = encoded.select(
        "doc_id",
        spark_partition_id().alias("shard"),
        "offset",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    shards.write.options(**options).orc(f"{store_dir}/shards")
    _build_index(_read_shards(spark, store_dir)).write.orc(f"{store_dir}/index")


def read_token_files(
    spark: SparkSession, store_dir: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` from the store, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. Spark splits each file's stripes across tasks.
    """
    shards = _read_shards(spark, store_dir)
    if doc_ids is not None:
        shards = shards.filter(col("doc_id").isin(list(doc_ids)))
    with_shard_start = lookup_join(
        shards, read_index(spark, store_dir).select("shard", "start"), "shard"
    )
    return with_shard_start.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each shard's document range, size and global token offset."""
    return spark.read.schema(_INDEX_SCHEMA).orc(f"{store_dir}/index")


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("ids_crc32", checksum("ids")).drop("ids")


def _read_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{store_dir}/shards")


def _build_index(shards: DataFrame) -> DataFrame:
    shard_stats = shards.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    running_totals = with_window_measures(
        materialise(shard_stats), [], ["shard"], end=running_sum(col("n_tokens"))
    )
    return running_totals.withColumn("start", col("end") - col("n_tokens")).drop("end")
