"""Identity resolution queries over the tables at ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerstar.identity import groups, matching, misspellings
from tellerstar.schema import DIM_CLIENT, STAGING_CLIENTS
from tellerstar.sources.tables import open_star, read_table


def client_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Find client pairs that exact deduplication misses because a name is misspelt."""
    return misspellings.near_duplicates(read_table(spark, location, DIM_CLIENT))


def client_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster transitively linked near-duplicate clients into identities, with each identity's transactions."""
    return groups.build_identity_clusters(open_star(spark, location))


def client_contact_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group clients linked by shared emails or phone numbers to find households and multiple accounts."""
    return groups.build_contact_groups(read_table(spark, location, DIM_CLIENT))


def client_match_probabilities(
    spark: SparkSession, location: str, **options
) -> DataFrame:
    """Return all staged client pairs that a trained match model scores at least ``min_probability`` (default 0.01)."""
    return matching.compute_match_probabilities(
        read_table(spark, location, STAGING_CLIENTS), **options
    )
