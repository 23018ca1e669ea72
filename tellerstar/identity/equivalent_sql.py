"""What identity resolution returns, stated by brute force in DuckDB SQL. Tests compare the two on small tables."""

from __future__ import annotations

from tellerstar.functions.equivalent_sql import total_sql, trim_sql


def _edit_distance_sql(a: str, b: str) -> str:
    """The edit distance in code points, or 2 for anything above 1. DuckDB's own counts bytes."""
    one_edit = f"{a}[:i - 1] = {b}[:i - 1] AND ({a}[i + 1:] IN ({b}[i:], {b}[i + 1:]) OR {a}[i:] = {b}[i + 1:])"
    places = f"generate_series(1, greatest(length({a}), length({b})))"
    return f"CASE WHEN {a} = {b} THEN 0 WHEN list_contains([{one_edit} FOR i IN {places}], true) THEN 1 ELSE 2 END"


def _connected_components_sql(links: str) -> str:
    """Defines ``grouped``: each client with the smallest client it reaches through ``links``."""
    return f"""
links(a, b) AS ({links}),
reached(client_id, other) AS (
    SELECT client_id, client_id FROM star_client
    UNION
    SELECT client_id, b FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = other
),
grouped AS (SELECT client_id, min(other) AS smallest, count(*) AS members FROM reached GROUP BY client_id)"""


CLIENT_NEAR_DUPLICATES = f"""
WITH spelled AS (
    SELECT client_id, date_naissance, lower({trim_sql("nom")}) AS nom, lower({trim_sql("prenom")}) AS prenom
    FROM star_client
)
SELECT a.client_id AS client_id_a, b.client_id AS client_id_b,
       {_edit_distance_sql("a.nom", "b.nom")} + {_edit_distance_sql("a.prenom", "b.prenom")} AS distance
FROM spelled a JOIN spelled b ON a.date_naissance = b.date_naissance AND a.client_id < b.client_id
WHERE distance <= 1
"""

CLIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_connected_components_sql(f"SELECT client_id_a, client_id_b FROM ({CLIENT_NEAR_DUPLICATES})")},
totals AS (
    SELECT smallest, count(transaction_id) AS nb_transactions, {total_sql("montant")} AS montant_total
    FROM grouped LEFT JOIN star_transactions USING (client_id)
    GROUP BY smallest
)
SELECT client_id, smallest AS personne_id, members AS nb_fiches, nb_transactions, montant_total
FROM grouped JOIN totals USING (smallest)
"""

_SHARED_CONTACTS = " UNION ".join(
    f"SELECT client_id, min(client_id) OVER (PARTITION BY {contact}) FROM star_client WHERE {contact} <> ''"
    for contact in (
        f"lower({trim_sql('email')})",
        "regexp_replace(telephone, '[^0-9]', '', 'g')",
    )
)

CLIENT_CONTACT_GROUPS = f"""
WITH RECURSIVE {_connected_components_sql(_SHARED_CONTACTS)}
SELECT client_id, smallest AS groupe_id, members AS nb_clients FROM grouped
"""
