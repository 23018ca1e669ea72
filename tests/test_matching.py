"""Test probabilistic record linkage against brute-force results and injected duplicates."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, substr, upper, when

from tellerstar.identity import groups, matching, misspellings
from tellerstar.schema import DIM_CLIENT, FACT
from tellerstar.session import get_shuffle_partitions
from tellerstar.sources.tables import open_star, read_table
from tellerstar.star import Star
from tests.support import largest_task_share


def agreement_pattern(left, right) -> int:
    return sum(
        2**i
        for i, name in enumerate(matching.MATCH_FIELDS)
        if left[name] is not None and left[name] == right[name]
    )


def test_pairs_of_identical_clients_are_balanced_across_partitions(spark):
    shared_attributes = {
        "nom": lit("Roux"),
        "prenom": lit("Lou"),
        "date_naissance": lit(date(1900, 1, 1)),
    }
    pairs_df = misspellings.near_duplicates(
        spark.range(4000, numPartitions=1)
        .toDF("client_id")
        .withColumns(shared_attributes)
    )
    assert (
        pairs_df.filter("client_id_a < client_id_b AND distance = 0").count()
        == 7_998_000
    )
    assert largest_task_share(pairs_df) < 2 / get_shuffle_partitions(spark)


def test_matches_injected_duplicates_but_not_clients_sharing_only_a_name(
    spark, sample_data
):
    clients = (
        read_table(spark, sample_data, DIM_CLIENT)
        .dropna()
        .dropDuplicates(["prenom", "date_naissance"])
    )
    key = col("client_id")
    # Synthetic records: each duplicate has one defect, and each namesake shares only the first and last name.
    duplicates = clients.filter(key % 10 == 0).withColumns(
        {
            "client_id": -key,
            "nom": when(key % 40 == 0, substr("nom", lit(2))).otherwise(upper("nom")),
            "email": when(key % 40 != 10, col("email")),
            "ville": when(key % 40 == 20, "Ailleurs").otherwise(col("ville")),
            "date_naissance": when(key % 40 != 30, col("date_naissance")),
        }
    )
    namesakes = clients.filter(key % 100 == 1).select(
        (-key).alias("client_id"), "nom", "prenom"
    )
    all_clients = clients.unionByName(duplicates).unionByName(
        namesakes, allowMissingColumns=True
    )
    matches = matching.compute_match_probabilities(
        all_clients.select(*(col(name).cast("string") for name in clients.columns))
    )
    matched_ids = {
        row.client_id_b
        for row in matches.filter(
            "client_id_a = -client_id_b AND probabilite > 0.9"
        ).collect()
    }
    assert len(matched_ids) >= 0.97 * duplicates.count()
    assert all(client_id % 10 == 0 for client_id in matched_ids)


def test_large_duplicate_group_is_linked_without_generating_all_pairs(
    spark, sample_data
):
    star = open_star(spark, sample_data)
    source_client = star.clients.dropna().orderBy("client_id").first().asDict()
    attributes = {name: lit(source_client[name]) for name in DIM_CLIENT.attributes}
    duplicates = spark.range(30_000).toDF("client_id").withColumns(attributes)
    clients = star.clients.unionByName(duplicates)
    assert groups.build_contact_groups(clients).filter("groupe_id = 0").count() > 30_000
    clusters = groups.build_identity_clusters(
        Star({DIM_CLIENT: clients, FACT: star.facts}.get)
    )
    assert clusters.filter("personne_id = 0").count() > 30_000
    staging_df = clients.select(*(col(name).cast("string") for name in clients.columns))
    assert (
        30_000
        <= matching.compute_match_probabilities(staging_df, fold_copies=True).count()
        < 32_000
    )
