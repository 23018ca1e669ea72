"""What the reports and analyses return, stated as plainly as possible in DuckDB SQL. Tests compare the two."""

from __future__ import annotations

from tellerstar.functions.equivalent_sql import (
    mean_sql,
    percentage_sql,
    count_if_sql,
    total_sql,
)

_COUNT = "count(*) AS nb_transactions"
_TOTAL = f"{total_sql('montant')} AS montant_total"
_MEAN = f"{mean_sql('montant')} AS montant_moyen"
_FEES = "sum(frais)::DECIMAL(18, 2) AS frais_total"
_FAILURE_COUNT = count_if_sql("statut = 'Echouee'")
_FACTS_WITH_DATES = "star_transactions JOIN star_date USING (date_id)"

SEGMENT_TOTALS = f"""
SELECT segment, {_COUNT}, {_TOTAL}, {_MEAN}, {_FEES}
FROM star_transactions JOIN star_client USING (client_id)
GROUP BY segment
"""

BRANCH_PERFORMANCE = f"""
SELECT region, nom_agence, {_COUNT}, {_TOTAL}, {_MEAN}, count(DISTINCT client_id) AS nb_clients_uniques
FROM star_transactions JOIN star_agence USING (agence_id)
GROUP BY region, nom_agence
"""

MONTHLY_TREND = f"""
SELECT annee, mois, nom_mois, {_COUNT}, {_TOTAL}, {_MEAN} FROM {_FACTS_WITH_DATES} GROUP BY annee, mois, nom_mois
"""

TYPE_CHANNEL_SHARE = f"""
SELECT type_transaction, canal, {_COUNT}, {_TOTAL},
       {percentage_sql("count(*)", "(SELECT count(*) FROM star_transactions)")} AS pourcentage
FROM star_transactions
GROUP BY type_transaction, canal
"""

TOP_CLIENTS = f"""
SELECT client_id, nom || ' ' || prenom AS client, segment, ville, {_COUNT}, {_TOTAL}, {_FEES}
FROM star_transactions JOIN star_client USING (client_id)
GROUP BY ALL
ORDER BY montant_total DESC, client_id
LIMIT 10
"""

WEEKDAY_WEEKEND = f"""
SELECT if(est_weekend, 'Weekend', 'Semaine') AS periode, {_COUNT}, {_TOTAL}, {_MEAN} FROM {_FACTS_WITH_DATES} GROUP BY periode
"""

QUARTERLY_REGION = f"""
SELECT annee, trimestre, region, {_COUNT}, {_TOTAL}
FROM {_FACTS_WITH_DATES} JOIN star_agence USING (agence_id)
GROUP BY annee, trimestre, region
"""

CHANNEL_FAILURE_RATE = f"""
SELECT canal, count(*) AS total, {_FAILURE_COUNT} AS nb_echecs, {percentage_sql(_FAILURE_COUNT, "count(*)")} AS taux_echec_pct
FROM star_transactions
GROUP BY canal
"""

AGE_BANDS = f"""
SELECT CASE WHEN date_naissance > DATE '2001-01-01' THEN '18-24'
            WHEN date_naissance > DATE '1991-01-01' THEN '25-34'
            WHEN date_naissance > DATE '1976-01-01' THEN '35-49'
            WHEN date_naissance > DATE '1961-01-01' THEN '50-64'
            ELSE '65+' END AS tranche_age,
       {_COUNT}, {_MEAN}, {_TOTAL}
FROM star_transactions JOIN star_client USING (client_id)
WHERE date_naissance IS NOT NULL
GROUP BY tranche_age
"""

BRANCH_RANKING = f"""
SELECT nom_agence, region, {_TOTAL}, {_COUNT},
       rank() OVER (ORDER BY montant_total DESC) AS rang_montant,
       rank() OVER (ORDER BY nb_transactions DESC) AS rang_volume
FROM star_transactions JOIN star_agence USING (agence_id)
GROUP BY nom_agence, region
"""

STAR_SAMPLE = f"""
SELECT transaction_id, nom || ' ' || prenom AS client, segment, nom_agence, region, date_complete, nom_mois,
       trimestre, montant, type_transaction, canal, statut, frais
FROM {_FACTS_WITH_DATES} JOIN star_client USING (client_id) JOIN star_agence USING (agence_id)
ORDER BY transaction_id
LIMIT 10
"""

CLIENT_SUMMARY = f"""
WITH dated AS (FROM {_FACTS_WITH_DATES})
SELECT c.client_id, segment, count(transaction_id) AS nb_transactions, {_FAILURE_COUNT} AS nb_echecs,
       count(DISTINCT agence_id) AS nb_agences, {_TOTAL}, coalesce(sum(frais), 0)::DECIMAL(18, 2) AS frais_total,
       min(date_complete) AS premiere_date, max(date_complete) AS derniere_date,
       (SELECT canal FROM dated WHERE client_id = c.client_id
        GROUP BY canal ORDER BY count(*) DESC, canal LIMIT 1) AS canal_prefere
FROM star_client c LEFT JOIN dated USING (client_id)
GROUP BY c.client_id, segment
"""

CLIENT_RUNNING_TOTALS = f"""
SELECT transaction_id, client_id, date_complete, montant, row_number() OVER statement AS numero,
       (sum(montant) OVER statement)::DECIMAL(22, 2) AS montant_cumule,
       (date_complete - lag(date_complete) OVER statement)::INTEGER AS jours_ecoules
FROM {_FACTS_WITH_DATES}
WINDOW statement AS (PARTITION BY client_id ORDER BY date_complete, transaction_id)
"""

CLIENT_VALUE_RANKING = f"""
SELECT client_id, montant_total, rank() OVER richest_first AS rang,
       (1 + 10 * (rang - 1) // count(*) OVER ())::INTEGER AS decile,
       sum(montant_total) OVER richest_first / nullif(sum(montant_total) OVER (), 0) AS part_cumulee
FROM (SELECT client_id, {_TOTAL} FROM star_transactions GROUP BY client_id)
WINDOW richest_first AS (ORDER BY montant_total DESC)
"""

COHORT_RETENTION = f"""
WITH active AS (SELECT DISTINCT client_id, date_trunc('month', date_complete)::DATE AS month FROM {_FACTS_WITH_DATES}),
joined AS (SELECT client_id, min(month) AS cohorte FROM active GROUP BY client_id),
sizes AS (SELECT cohorte, count(*) AS taille_cohorte FROM joined GROUP BY cohorte)
SELECT cohorte, date_diff('month', cohorte, month)::INTEGER AS mois_ecoules, count(*) AS nb_clients, taille_cohorte,
       {percentage_sql("count(*)", "taille_cohorte")} AS retention_pct
FROM active JOIN joined USING (client_id) JOIN sizes USING (cohorte)
GROUP BY cohorte, month, taille_cohorte
"""

ACTIVITY_CUBE = f"""
SELECT region, segment, canal, {_COUNT}, {_TOTAL}, count(DISTINCT client_id) AS nb_clients_uniques
FROM star_transactions JOIN star_client USING (client_id) JOIN star_agence USING (agence_id)
GROUP BY CUBE (region, segment, canal)
HAVING count(*) > 0
"""

TOP_CLIENTS_PER_BRANCH = f"""
SELECT agence_id, annee, client_id,
       (row_number() OVER (PARTITION BY agence_id, annee ORDER BY sum(montant) DESC, client_id))::INTEGER AS rang,
       {_COUNT}, {_TOTAL}
FROM {_FACTS_WITH_DATES}
GROUP BY agence_id, annee, client_id
QUALIFY rang <= 10
"""

BRANCH_MONTHLY_GROWTH = f"""
WITH facts AS (SELECT *, date_trunc('month', date_complete)::DATE AS debut_mois FROM {_FACTS_WITH_DATES}),
months AS (
    SELECT unnest(generate_series(min(debut_mois), max(debut_mois), INTERVAL 1 MONTH))::DATE AS debut_mois FROM facts
),
totals AS (
    SELECT agence_id, debut_mois, count(transaction_id) AS nb_transactions, {_TOTAL}
    FROM (SELECT agence_id, unnest((SELECT list(debut_mois) FROM months)) AS debut_mois FROM star_agence)
    LEFT JOIN facts USING (agence_id, debut_mois)
    GROUP BY agence_id, debut_mois
)
SELECT *, (montant_total - lag(montant_total, 1) OVER history)::DECIMAL(22, 2) AS ecart_mois,
       (montant_total - lag(montant_total, 12) OVER history)::DECIMAL(22, 2) AS ecart_annee,
       (sum(montant_total) OVER (PARTITION BY agence_id, year(debut_mois) ORDER BY debut_mois))::DECIMAL(22, 2)
           AS cumul_annee
FROM totals
WINDOW history AS (PARTITION BY agence_id ORDER BY debut_mois)
"""

BRANCH_ROLLING_ACTIVITY = f"""
WITH facts AS (FROM {_FACTS_WITH_DATES})
SELECT day.agence_id, day.date_complete, {count_if_sql("f.date_complete = day.date_complete")} AS nb_transactions,
       count(*) AS nb_transactions_30j, {total_sql("montant")} AS montant_30j,
       count(DISTINCT client_id) AS nb_clients_30j
FROM (SELECT DISTINCT agence_id, date_complete FROM facts) day
JOIN facts f ON f.agence_id = day.agence_id AND day.date_complete - f.date_complete BETWEEN 0 AND 29
GROUP BY day.agence_id, day.date_complete
"""

BRANCH_CLIENT_OVERLAP = """
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY agence_id) AS clientele
    FROM (SELECT DISTINCT client_id, agence_id FROM star_transactions)
)
SELECT a.agence_id AS agence_id_a, b.agence_id AS agence_id_b, count(*) AS nb_clients_communs,
       count(*) / (a.clientele + b.clientele - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.client_id = b.client_id AND a.agence_id < b.agence_id
GROUP BY a.agence_id, b.agence_id, a.clientele, b.clientele
"""

DOUBLE_PAYMENTS = f"""
SELECT min(transaction_id) AS premiere_transaction_id, max(transaction_id) AS derniere_transaction_id,
       client_id, date_id, montant, {_COUNT}, (montant * (count(*) - 1))::DECIMAL(22, 2) AS montant_en_trop
FROM star_transactions
WHERE statut <> 'Echouee'
GROUP BY client_id, agence_id, date_id, montant, type_transaction, canal
HAVING count(*) > 1
"""

FAILED_PAYMENT_RETRIES = f"""
WITH facts AS (FROM {_FACTS_WITH_DATES})
SELECT f.transaction_id, f.client_id, f.canal, f.montant, retry.transaction_id AS reprise_id,
       (retry.date_complete - f.date_complete)::INTEGER AS delai_jours
FROM (FROM facts WHERE statut = 'Echouee') f
LEFT JOIN (FROM facts WHERE statut = 'Effectuee') retry
    ON retry.client_id = f.client_id AND retry.type_transaction = f.type_transaction AND retry.montant = f.montant
    AND (retry.date_complete, retry.transaction_id) > (f.date_complete, f.transaction_id)
    AND retry.date_complete - f.date_complete <= 7
QUALIFY row_number() OVER (PARTITION BY f.transaction_id ORDER BY retry.date_complete, retry.transaction_id) = 1
"""

AMOUNT_OUTLIERS = f"""
WITH usual AS (
    SELECT client_id, type_transaction, {_COUNT}, list(montant ORDER BY montant)[(count(*) + 1) // 2] AS montant_median
    FROM star_transactions
    GROUP BY client_id, type_transaction
)
SELECT transaction_id, client_id, type_transaction, montant, montant_median, nb_transactions
FROM star_transactions JOIN usual USING (client_id, type_transaction)
WHERE nb_transactions >= 10 AND montant_median > 0 AND montant > 10 * montant_median
"""

CHANNEL_FAILURE_SPIKES = f"""
WITH daily AS (SELECT canal, date_complete, count(*) AS total, {_FAILURE_COUNT} AS nb_echecs FROM {_FACTS_WITH_DATES} GROUP BY ALL),
compared AS (
    SELECT day.*, coalesce(sum(past.total), 0)::BIGINT AS total_28j,
           coalesce(sum(past.nb_echecs), 0)::BIGINT AS nb_echecs_28j
    FROM daily day
    LEFT JOIN daily past ON past.canal = day.canal AND day.date_complete - past.date_complete BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, nb_echecs >= 3 AND total_28j > 0 AND nb_echecs * total_28j > 2 * nb_echecs_28j * total AS est_pic
FROM compared
"""
