"""Cluster client records into persons and households using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lower, posexplode, trim

from tellerstar.functions.measures import sum_amount, zero_if_null
from tellerstar.functions.standardise import phone_digits
from tellerstar.identity.misspellings import build_near_duplicate_edges
from tellerstar.operators.graphs import connected_components, link_by_shared_key
from tellerstar.operators.joins import lookup_join
from tellerstar.star import Star


def build_identity_clusters(star: Star) -> DataFrame:
    """Cluster near-duplicates transitively and return each client with its person id and that person's totals."""
    client_clusters = _assign_group_ids(
        star.clients,
        connected_components(build_near_duplicate_edges(star.clients)),
        "personne_id",
    )
    person_totals = (
        client_clusters.join(star.totals("client_id"), "client_id", "left")
        .groupBy("personne_id")
        .agg(
            count("*").alias("nb_fiches"),
            zero_if_null(F.sum("nb_transactions")).alias("nb_transactions"),
            sum_amount("montant_total").alias("montant_total"),
        )
    )
    return lookup_join(client_clusters, person_totals, "personne_id").select(
        "client_id", *person_totals.columns
    )


def build_contact_groups(clients: DataFrame) -> DataFrame:
    """Group clients transitively by shared email or phone number and return each client's group id and size."""
    email = lower(trim("email"))
    phone = phone_digits(col("telephone"))
    contacts = clients.select(
        "client_id", posexplode(array(email, phone)).alias("kind", "contact")
    )
    components = connected_components(
        link_by_shared_key(contacts.filter(col("contact") != ""), "client_id")
    )
    sizes = components.groupBy("component").agg(count("*").alias("nb_clients"))
    return _assign_group_ids(
        clients, lookup_join(components, sizes, "component"), "groupe_id"
    ).fillna({"nb_clients": 1})


def _assign_group_ids(
    clients: DataFrame, components: DataFrame, group_col: str
) -> DataFrame:
    """Return each client id with its component id in ``group_col``. Unlinked clients form singleton groups."""
    memberships = components.withColumnsRenamed(
        {"node": "client_id", "component": group_col}
    )
    return (
        clients.select("client_id")
        .join(memberships, "client_id", "left")
        .withColumn(group_col, coalesce(group_col, "client_id"))
    )
