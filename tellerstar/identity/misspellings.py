"""Find clients with the same birth date whose names are within edit distance 1.

Avoids pairwise comparison, even within a birth date, since a placeholder date may be shared by millions of
clients. Instead, each name is expanded into patterns with a single wildcard that matches zero or one
character. Two different names share a pattern if and only if their edit distance is 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    sequence,
    struct,
    substr,
    trim,
    xxhash64,
)

from tellerstar.operators.graphs import link_by_shared_key
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.pairs import generate_member_pairs
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.session import get_shuffle_partitions

_SPELLING_COLUMNS = ["date_naissance", "nom", "prenom"]


def near_duplicates(clients: DataFrame) -> DataFrame:
    """Return all near-duplicate client pairs, smaller id first, with the edit ``distance`` of their names (0 or 1)."""
    normalised = _normalise_names(clients)
    spellings = _deduplicate_spellings(normalised)
    blocking_keys = _build_blocking_keys(spellings)

    # A shared blocking key guarantees a match, so this join produces no false positives to filter out.
    fuzzy_matches = (
        blocking_keys.join(
            blocking_keys.withColumnRenamed("spelling", "other"),
            ["block", "head", "tail"],
        )
        .filter(col("spelling") < col("other"))
        .select("spelling", "other")
        .distinct()
    )
    exact_matches = spellings.filter(col("clients") > 1).select(
        "spelling", col("spelling").alias("other")
    )
    links = materialise(fuzzy_matches.unionByName(exact_matches).toDF("group", "other"))

    matched_ids = links.select(explode(array("group", "other")).alias("spelling"))
    members = lookup_join(
        normalised,
        materialise_if_large(spellings.join(matched_ids, "spelling", "left_semi")),
        _SPELLING_COLUMNS,
    )
    return generate_member_pairs(
        materialise(members.select("spelling", "client_id").toDF("group", "member")),
        links,
    ).select(
        least("left", "right").alias("client_id_a"),
        greatest("left", "right").alias("client_id_b"),
        (col("group") != col("other")).cast("int").alias("distance"),
    )


def build_near_duplicate_edges(clients: DataFrame) -> DataFrame:
    """Return O(n) edges ``(a, b)`` with the same connected components as :func:`near_duplicates`."""
    normalised = _normalise_names(clients)
    fuzzy_edges = link_by_shared_key(
        _build_blocking_keys(_deduplicate_spellings(normalised)), "spelling"
    )
    return link_by_shared_key(normalised, "client_id").unionByName(fuzzy_edges)


def _normalise_names(clients: DataFrame) -> DataFrame:
    names = (lower(trim(name)).alias(name) for name in ("nom", "prenom"))
    return clients.dropna(subset="date_naissance").select(
        "client_id", "date_naissance", *names
    )


def _deduplicate_spellings(normalised: DataFrame) -> DataFrame:
    """Return the distinct spellings, each identified by its smallest client id."""
    spellings = normalised.groupBy(_SPELLING_COLUMNS).agg(
        F.min("client_id").alias("spelling"), count("*").alias("clients")
    )
    return materialise_if_large(spellings)


def _build_blocking_keys(spellings: DataFrame) -> DataFrame:
    """Return shared patterns as ``(spelling, block, head, tail)``, with the wildcard between ``head`` and ``tail``.

    A single edit changes only one of the two names, so spellings are blocked on birth date and the unchanged
    name. Nearly all blocks are singletons and are dropped before expansion. The rest are repartitioned first,
    because exploding them multiplies the row count.
    """

    def build_block_entry(varying_col: str, fixed_col: str) -> Column:
        block = struct(
            "date_naissance",
            lit(varying_col).alias("varying"),
            col(fixed_col).alias("intact"),
        )
        return struct(block.alias("block"), col(varying_col).alias("text"))

    names = spellings.select(
        "spelling",
        inline(
            array(
                build_block_entry("nom", "prenom"), build_block_entry("prenom", "nom")
            )
        ),
    )
    tail_offset = col("start") + col("gap")
    patterns = (
        _drop_singletons(names, "block")
        .repartition(get_shuffle_partitions(spellings.sparkSession), "spelling")
        .withColumn("start", explode(sequence(lit(0), length("text"))))
        .withColumn("gap", explode(lit([0, 1])))
        .filter(tail_offset <= length("text"))
        .select(
            "spelling",
            "block",
            left("text", "start").alias("head"),
            substr("text", tail_offset + 1).alias("tail"),
        )
    )
    return _drop_singletons(patterns, "block", "head", "tail")


def _drop_singletons(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows that are unique on ``columns`` and materialise the result.

    Counts key hashes, which are cheap to shuffle. At worst, a hash collision retains a singleton.
    """
    hashed = df.withColumn("digest", xxhash64(*columns))
    duplicate_hashes = materialise(
        hashed.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    return materialise(
        lookup_join(hashed, duplicate_hashes, "digest", "left_semi").drop("digest")
    )
