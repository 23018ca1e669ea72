"""DuckDB batch queries equivalent to the streaming jobs. Tests compare them with the streams' final results."""

from __future__ import annotations

from tellerstar.functions.equivalent_sql import (
    parse_date_sql,
    mean_sql,
    money_of,
    percentage_sql,
    count_if_sql,
    total_sql,
    trim_sql,
)
from tellerstar.plans.equivalent_sql import (
    FACT_MERGE_STEPS,
    CLEAN_TRANSACTION_EXPRESSIONS,
)

_MESSAGES_SQL = f"""(
    SELECT DISTINCT message_id, recu_le, transaction_id, client_id, {CLEAN_TRANSACTION_EXPRESSIONS} FROM transaction_feed
)"""
_FAILURE_COUNT_SQL = count_if_sql("statut = 'Echouee'")

STREAM_CLEAN_TRANSACTIONS = f"""
FROM {_MESSAGES_SQL} SEMI JOIN star_client USING (client_id)
WHERE date_transaction IS NOT NULL AND montant IS NOT NULL AND frais IS NOT NULL
"""

STREAM_FACT_UPSERT = f"WITH {FACT_MERGE_STEPS} FROM fact_winners"

STREAM_SEGMENT_TOTALS = f"""
SELECT segment, count(*) AS nb_transactions, {total_sql("montant")} AS montant_total,
       {mean_sql("montant")} AS montant_moyen
FROM (
    FROM {_MESSAGES_SQL} JOIN star_client USING (client_id)
    WHERE transaction_id IS NOT NULL AND date_transaction IS NOT NULL AND montant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recu_le DESC, message_id DESC) = 1
)
GROUP BY segment
"""

STREAM_CHANNEL_FAILURE_RATE = f"""
SELECT date_trunc('hour', recu_le) AS heure, canal, count(*) AS total, {_FAILURE_COUNT_SQL} AS nb_echecs,
       {percentage_sql(_FAILURE_COUNT_SQL, "count(*)")} AS taux_echec_pct
FROM {_MESSAGES_SQL}
GROUP BY heure, canal
"""

STREAM_QUALITY_MONITOR = f"""
SELECT recu_le::DATE AS jour_recu, count(*) AS nb_livraisons, count(DISTINCT message_id) AS nb_messages,
       count(DISTINCT message_id) FILTER (day IS NULL) AS dates_invalides,
       count(DISTINCT message_id) FILTER (amount IS NULL) AS montants_invalides,
       count(DISTINCT message_id) FILTER (amount < 0) AS montants_negatifs,
       count(DISTINCT message_id) FILTER (segment IS NULL) AS orphelines,
       count(DISTINCT message_id) FILTER (day < recu_le::DATE) AS en_retard
FROM (SELECT *, {parse_date_sql("date_transaction")} AS day, {money_of("montant")} AS amount FROM transaction_feed)
LEFT JOIN star_client USING (client_id)
GROUP BY jour_recu
"""

STREAM_VELOCITY_ALERTS = """
SELECT client_id, debut, count(DISTINCT transaction_id) AS nb_transactions, max(recu_le) AS dernier_recu_le
FROM (
    SELECT *, date_trunc('day', recu_le) + to_hours(hour(recu_le) // 6 * 6 - unnest([0, 6, 12, 18])) AS debut
    FROM transaction_feed
    WHERE client_id IS NOT NULL AND transaction_id IS NOT NULL
)
GROUP BY client_id, debut
HAVING nb_transactions >= 3
"""

STREAM_ORPHAN_RELEASE = """
SELECT DISTINCT message_id, client_id, recu_le, connu_le,
       CASE WHEN connu_le <= recu_le THEN 'known' WHEN connu_le > recu_le THEN 'released' ELSE 'held' END AS etat
FROM transaction_feed
ANTI JOIN star_client USING (client_id)
LEFT JOIN (SELECT client_id, min(recu_le) AS connu_le FROM crm_feed GROUP BY client_id) USING (client_id)
WHERE client_id IS NOT NULL
"""

STREAM_PENDING_SETTLEMENT = f"""
WITH statuses AS (SELECT transaction_id, recu_le, message_id, {trim_sql("statut")} AS statut FROM transaction_feed),
pending AS (
    SELECT transaction_id, min(recu_le) AS en_cours_le FROM statuses
    WHERE statut = 'En cours' AND transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT p.transaction_id, en_cours_le, recu_le AS regle_le, coalesce(statut, 'En cours') AS statut_final
FROM pending p
LEFT JOIN (FROM statuses WHERE statut IN ('Effectuee', 'Echouee')) s
    ON s.transaction_id = p.transaction_id AND recu_le BETWEEN en_cours_le AND en_cours_le + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY recu_le, message_id) = 1
"""
