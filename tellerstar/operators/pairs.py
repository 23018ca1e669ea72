"""Exhaustive pair generation that distributes the pairs of large groups across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise
from tellerstar.session import get_shuffle_partitions

BLOCK_SIZE = 200


def generate_member_pairs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(group, other, left, right)``, pairing each member of ``group`` with each member of a linked ``other``.

    ``members`` is a materialised DataFrame of distinct ``(group, member)``; ``links`` has distinct ``(group, other)``.
    A group linked to itself yields each unordered pair once. Groups are split into blocks of about
    ``BLOCK_SIZE`` members, and the block pairs are distributed across all tasks.
    """
    block_counts = members.groupBy("group").agg(
        ceil(count("*") / BLOCK_SIZE).alias("blocks")
    )
    joined = lookup_join(
        members, block_counts.filter(col("blocks") > 1), "group", "left"
    )
    block_id = pmod(xxhash64("member"), coalesce("blocks", lit(1))).alias("block")
    blocks = materialise(
        joined.groupBy("group", block_id).agg(collect_list("member").alias("members"))
    )
    other_blocks = blocks.toDF("other", "other_block", "other_members")

    is_same_group = col("group") == col("other")
    pair_keys = lookup_join(
        lookup_join(links, blocks.drop("members"), "group"),
        other_blocks.drop("other_members"),
        "other",
    )
    block_pairs = (
        pair_keys.filter(~is_same_group | (col("block") <= col("other_block")))
        .join(blocks, ["group", "block"])
        .join(other_blocks, ["other", "other_block"])
        .repartition(
            get_shuffle_partitions(members.sparkSession),
            "group",
            "block",
            "other",
            "other_block",
        )
    )
    # Within one block, a member is paired only with those after it.
    start = when(
        is_same_group & (col("block") == col("other_block")), col("place") + 2
    ).otherwise(1)
    exploded = block_pairs.select("*", posexplode("members").alias("place", "left"))
    right_member = explode(F.slice("other_members", start, size("other_members")))
    return exploded.select("group", "other", "left", right_member.alias("right"))
