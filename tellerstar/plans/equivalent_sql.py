"""What the batch jobs return, stated as plainly as possible in DuckDB SQL. Tests compare the two.

Constants ending in ``_STEPS`` are common table expressions that later statements build on.
"""

from __future__ import annotations

from tellerstar.analytics import equivalent_sql as reports
from tellerstar.functions.equivalent_sql import (
    parse_date_sql,
    fee_of,
    id_of,
    mean_sql,
    money_of,
    standardise_name_sql,
    count_if_sql,
    total_sql,
    trim_sql,
)
from tellerstar.schema import STAGING_CLIENTS, STAGING_TRANSACTIONS, Table


def _staging_steps(lines: str, table: Table) -> str:
    """Defines ``<table>_records``, each with its ``missing`` or ``too_long`` column, and the table itself."""
    fields = """regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    unquoted = """if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)"""
    values = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in table.columns
    )
    missing = " ".join(
        f"WHEN NOT list_contains(header, '{name}') THEN '{name}'"
        for name in table.columns
    )
    too_long = " ".join(
        f"WHEN length({name}) > {width} THEN '{name}'"
        for name, width in table.widths.items()
    )
    return f"""
{table.name}_records AS (
    SELECT file_name, line_no, line, {values}, CASE {missing} END AS missing, CASE {too_long} END AS too_long
    FROM (
        SELECT *, first(fields) OVER file AS header, row_number() OVER file AS place
        FROM (SELECT *, [{unquoted} FOR field IN {fields}] AS fields FROM {lines})
        WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    )
    WHERE place > 1 AND line <> ''
),
{table.name} AS (
    SELECT {", ".join(table.columns)} FROM {table.name}_records WHERE missing IS NULL AND too_long IS NULL
)"""


CLIENT_STAGING_STEPS = _staging_steps("clients_csv", STAGING_CLIENTS)
TRANSACTION_STAGING_STEPS = _staging_steps("transactions_csv", STAGING_TRANSACTIONS)

CLEAN_CLIENT_EXPRESSIONS = f"""
    {standardise_name_sql("nom")} AS nom, {standardise_name_sql("prenom")} AS prenom, {parse_date_sql("date_naissance")} AS date_naissance,
    CASE WHEN genre IN ('Homme', 'H', 'M', 'Masculin', 'Male') THEN 'Homme'
         WHEN genre IN ('Femme', 'F', 'Feminin', 'Female') THEN 'Femme' END AS genre,
    CASE WHEN email LIKE '%@%.%' THEN lower({trim_sql("email")}) END AS email,
    {trim_sql("telephone")} AS telephone, {standardise_name_sql("ville")} AS ville, {trim_sql("segment")} AS segment"""

CLEAN_TRANSACTION_EXPRESSIONS = f"""
    {trim_sql("nom_agence")} AS nom_agence, {trim_sql("ville_agence")} AS ville_agence,
    {trim_sql("region_agence")} AS region_agence, {parse_date_sql("date_transaction")} AS date_transaction,
    {trim_sql("type_transaction")} AS type_transaction, abs({money_of("montant")}) AS montant,
    {trim_sql("canal")} AS canal, {trim_sql("statut")} AS statut, {fee_of("frais")} AS frais"""

_CLIENT_IS_VALID = """coalesce(
    length(nom) <= 100 AND length(prenom) <= 100 AND length(segment) <= 50 AND length(coalesce(ville, '')) <= 100
    AND length(coalesce(telephone, '')) <= 20 AND length(coalesce(email, '')) <= 150, false)"""
_BRANCH_IS_VALID = "coalesce(length(nom_agence) <= 150 AND length(ville) <= 100 AND length(region) <= 100, false)"
_FACT_IS_VALID = """coalesce(
    transaction_id IS NOT NULL
    AND length(type_transaction) <= 50 AND length(canal) <= 30 AND length(statut) <= 20, false)"""
_FACT_COLUMNS = "transaction_id, client_id, agence_id, date_id, montant, type_transaction, canal, statut, frais"
_ORDER_BY_LATEST = "ORDER BY recu_le DESC, message_id DESC"

CLIENT_CLEANING_STEPS = f"""
typed_clients AS (SELECT {id_of("client_id")} AS client_id, {CLEAN_CLIENT_EXPRESSIONS} FROM staging_clients),
staging_clients_clean AS (
    FROM typed_clients
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nom, prenom, date_naissance ORDER BY client_id, genre, email, telephone, ville, segment) = 1
)"""

CLEANING_STEPS = f"""{CLIENT_CLEANING_STEPS},
typed_transactions AS (
    SELECT {id_of("transaction_id")} AS transaction_id, {id_of("client_id")} AS client_id, {CLEAN_TRANSACTION_EXPRESSIONS}, staged
    FROM staging_transactions staged
),
sound_transactions AS (
    SELECT * EXCLUDE (staged) FROM typed_transactions
    WHERE date_transaction IS NOT NULL AND montant IS NOT NULL AND frais IS NOT NULL
      AND (transaction_id IS NOT NULL OR staged.transaction_id IS NULL)
),
staging_transactions_clean AS (
    FROM sound_transactions WHERE client_id IN (SELECT client_id FROM staging_clients_clean)
)"""

_CALENDAR_STEPS = """
dim_date AS (
    SELECT day - DATE '2024-01-01' + 1 AS date_id, day AS date_complete,
           day(day)::INTEGER AS jour, month(day)::INTEGER AS mois,
           ['Janvier', 'Fevrier', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Aout', 'Septembre', 'Octobre',
            'Novembre', 'Decembre'][month(day)] AS nom_mois,
           quarter(day)::INTEGER AS trimestre, year(day)::INTEGER AS annee,
           ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(day)] AS jour_semaine,
           isodow(day) > 5 AS est_weekend
    FROM (SELECT DATE '2024-01-01' + range::INTEGER AS day FROM range(731))
)"""

STAR_STEPS = f"""{CLEANING_STEPS}, {_CALENDAR_STEPS},
judged_clients AS (
    SELECT *, {_CLIENT_IS_VALID} AND count(*) OVER (PARTITION BY client_id) = 1 AS fits FROM staging_clients_clean
),
dim_client AS (SELECT * EXCLUDE (fits) FROM judged_clients WHERE fits),
named_branches AS (
    SELECT DISTINCT nom_agence, ville_agence AS ville, region_agence AS region FROM staging_transactions_clean
),
dim_agence AS (
    SELECT row_number() OVER (ORDER BY nom_agence, ville, region) AS agence_id, *
    FROM named_branches
    WHERE {_BRANCH_IS_VALID}
),
fact_candidates AS (
    SELECT {_FACT_COLUMNS}
    FROM staging_transactions_clean t
    JOIN dim_agence a ON a.nom_agence = t.nom_agence AND a.ville = t.ville_agence
    JOIN dim_date ON date_complete = date_transaction
    WHERE {_FACT_IS_VALID} AND client_id IN (SELECT client_id FROM dim_client)
),
fact_transactions AS (
    FROM (SELECT DISTINCT * FROM fact_candidates) QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
)"""

INGEST_REJECTS = f"""
WITH {CLIENT_STAGING_STEPS}, {TRANSACTION_STAGING_STEPS}
SELECT table_name, file_name, line_no, if(missing IS NULL, 'too_long', 'missing_column') AS motif,
       coalesce(missing, too_long) AS colonne, line
FROM (SELECT 'staging_clients' AS table_name, * FROM staging_clients_records
      UNION ALL BY NAME SELECT 'staging_transactions' AS table_name, * FROM staging_transactions_records)
WHERE colonne IS NOT NULL
"""

CSV_EXPORT = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in STAGING_TRANSACTIONS.columns)} FROM staging_transactions
"""

CLEAN_CLIENTS = f"WITH {CLIENT_CLEANING_STEPS} FROM staging_clients_clean"

CLEAN_TRANSACTIONS = f"WITH {CLEANING_STEPS} FROM staging_transactions_clean"

CLEANING_RUN = f"""
WITH {CLEANING_STEPS}
SELECT (SELECT count(*) FROM staging_clients) AS clients_avant,
       (SELECT count(*) FROM staging_clients_clean) AS clients_apres,
       (SELECT count(*) FROM staging_transactions) AS transactions_avant, count(*) AS transactions_apres,
       min(montant) AS montant_min, max(montant) AS montant_max, {mean_sql("montant")} AS montant_moyen,
       {count_if_sql("client_id NOT IN (SELECT client_id FROM staging_clients_clean)")} AS orphelines_restantes
FROM staging_transactions_clean
"""

_DUPLICATE_STEPS = """
duplicates AS (
    SELECT client_id, min(survivor) AS client_id_conserve
    FROM (SELECT client_id, min(client_id) OVER (PARTITION BY nom, prenom, date_naissance) AS survivor
          FROM typed_clients)
    WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM staging_clients_clean)
    GROUP BY client_id
)"""

CLIENT_DUPLICATE_MAP = (
    f"WITH {CLIENT_CLEANING_STEPS}, {_DUPLICATE_STEPS} FROM duplicates"
)

RECOVER_LOST_TRANSACTIONS = f"""
WITH {CLEANING_STEPS}, {_DUPLICATE_STEPS}
SELECT t.* REPLACE (client_id_conserve AS client_id), t.client_id AS client_id_origine
FROM sound_transactions t JOIN duplicates USING (client_id)
"""

_FIRST_NON_EMPTY_ATTRIBUTES = ", ".join(
    f"first({name} ORDER BY client_id, {name}) FILTER ({name} <> '') AS {name}"
    for name in ("genre", "email", "telephone", "ville", "segment")
)

CLIENT_MERGED_RECORDS = f"""
WITH {CLIENT_CLEANING_STEPS}
SELECT min(client_id) AS client_id, nom, prenom, date_naissance, {_FIRST_NON_EMPTY_ATTRIBUTES}, count(*) AS nb_fiches
FROM typed_clients
WHERE client_id IS NOT NULL
GROUP BY nom, prenom, date_naissance
"""

LOAD_DIM_DATE = f"""
WITH {_CALENDAR_STEPS}
SELECT *,
       (SELECT count(*) FROM staging_transactions WHERE date_transaction = date_complete::VARCHAR) AS nb_lignes_brutes
FROM dim_date
"""

LOAD_DIM_CLIENT = f"WITH {STAR_STEPS} FROM dim_client"

LOAD_DIM_AGENCE = f"WITH {STAR_STEPS} FROM dim_agence"

LOAD_FACT_TRANSACTIONS = f"WITH {STAR_STEPS} FROM fact_transactions"

STAR_STRICT_RELOAD = f"""
WITH {STAR_STEPS},
judged_facts AS (
    SELECT {_FACT_IS_VALID} AND count(*) OVER (PARTITION BY transaction_id) = 1 AS fits
    FROM staging_transactions_clean t
    JOIN named_branches a ON a.nom_agence = t.nom_agence AND a.ville = t.ville_agence
    JOIN dim_date ON date_complete = date_transaction
),
verdict(table_name, nb_candidats, nb_fautifs, earlier) AS (
    SELECT 'dim_date', count(*), 0, (SELECT count(*) FROM star_date) FROM dim_date
    UNION ALL
    SELECT 'dim_client', count(*), {count_if_sql("NOT fits")}, (SELECT count(*) FROM star_client) FROM judged_clients
    UNION ALL
    SELECT 'dim_agence', count(*), {count_if_sql(f"NOT {_BRANCH_IS_VALID}")}, (SELECT count(*) FROM star_agence)
    FROM named_branches
    UNION ALL
    SELECT 'fact_transactions', count(*), {count_if_sql("NOT fits")}, (SELECT count(*) FROM star_transactions)
    FROM judged_facts
)
SELECT table_name, nb_candidats, nb_fautifs, max(nb_fautifs) OVER () = 0 AS publie,
       if(publie, nb_candidats, earlier) AS nb_lignes
FROM verdict
"""

SEGMENT_TOTALS_FROM_RAW = f"""
WITH {STAR_STEPS}, star_transactions AS (FROM fact_transactions), star_client AS (FROM dim_client)
{reports.SEGMENT_TOTALS}
"""


def _merge_sql(stored: str, winners: str, key: str) -> str:
    """The rows after a merge, each with its ``effet``."""
    return f"""
    SELECT fresh.*, CASE WHEN kept.{key} IS NULL THEN 'inserted'
                         WHEN fresh IS DISTINCT FROM kept THEN 'updated' ELSE 'unchanged' END AS effet
    FROM (SELECT * EXCLUDE (message_id, recu_le) FROM {winners}) fresh
    LEFT JOIN {stored} kept ON fresh.{key} = kept.{key}
    UNION ALL
    SELECT *, 'unchanged' FROM {stored} ANTI JOIN {winners} USING ({key})"""


def _valid_messages_sql(
    clients: str, branches: str, calendar: str = "star_date"
) -> str:
    return f"""
    SELECT {_FACT_COLUMNS}, message_id, recu_le
    FROM (SELECT message_id, recu_le, transaction_id, client_id, {CLEAN_TRANSACTION_EXPRESSIONS} FROM transaction_feed) m
    JOIN (FROM {branches} QUALIFY count(*) OVER (PARTITION BY nom_agence, ville) = 1) a
        ON a.nom_agence = m.nom_agence AND a.ville = m.ville_agence
    JOIN {calendar} ON date_complete = date_transaction
    WHERE {_FACT_IS_VALID} AND montant IS NOT NULL AND frais IS NOT NULL
      AND client_id IN (SELECT client_id FROM {clients})"""


def _fact_merge_steps(*dimensions: str) -> str:
    return f"""
fact_winners AS (
    {_valid_messages_sql(*dimensions)}
    QUALIFY row_number() OVER (PARTITION BY transaction_id {_ORDER_BY_LATEST}) = 1
),
merged_facts AS ({_merge_sql("star_transactions", "fact_winners", "transaction_id")})"""


FACT_MERGE_STEPS = _fact_merge_steps("star_client", "star_agence")

_CLIENT_MERGE_STEPS = f"""
client_winners AS (
    FROM (SELECT client_id, {CLEAN_CLIENT_EXPRESSIONS}, message_id, recu_le FROM crm_feed)
    WHERE client_id IS NOT NULL AND {_CLIENT_IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY client_id {_ORDER_BY_LATEST}) = 1
),
merged_clients AS ({_merge_sql("star_client", "client_winners", "client_id")})"""

_BRANCH_MERGE_STEPS = f"""
new_branches AS (
    FROM (SELECT message_id, recu_le, {trim_sql("nom_agence")} AS nom_agence, {trim_sql("ville_agence")} AS ville,
                 {trim_sql("region_agence")} AS region FROM transaction_feed)
    ANTI JOIN star_agence USING (nom_agence, ville)
    WHERE {_BRANCH_IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY nom_agence, ville {_ORDER_BY_LATEST}) = 1
),
merged_branches AS (
    SELECT *, false AS est_nouvelle FROM star_agence
    UNION ALL
    SELECT (SELECT coalesce(max(agence_id), 0) FROM star_agence) + row_number() OVER (ORDER BY nom_agence, ville),
           nom_agence, ville, region, true
    FROM new_branches
)"""

DIM_CLIENT_UPSERT = f"WITH {_CLIENT_MERGE_STEPS} FROM merged_clients"

DIM_AGENCE_EXTEND = f"WITH {_BRANCH_MERGE_STEPS} FROM merged_branches"

FACT_UPSERT = f"WITH {FACT_MERGE_STEPS} FROM merged_facts"

WAREHOUSE_INCREMENTAL_REFRESH = f"""
WITH {_CLIENT_MERGE_STEPS}, {_BRANCH_MERGE_STEPS}, {_fact_merge_steps("merged_clients", "merged_branches")},
effects(table_name, effet) AS (
    SELECT 'dim_client', effet FROM merged_clients
    UNION ALL SELECT 'dim_agence', if(est_nouvelle, 'inserted', 'unchanged') FROM merged_branches
    UNION ALL SELECT 'fact_transactions', effet FROM merged_facts
    UNION ALL SELECT unnest(['dim_client', 'dim_agence', 'fact_transactions']), NULL
)
SELECT table_name, {count_if_sql("effet = 'inserted'")} AS nb_inserees, {count_if_sql("effet = 'updated'")} AS nb_modifiees,
       {count_if_sql("effet = 'unchanged'")} AS nb_inchangees, count(effet) AS nb_lignes
FROM effects
GROUP BY table_name
"""

_EXTENDED_DIMENSIONS = ("merged_clients", "merged_branches", "extended_calendar")

QUARANTINE_REPLAY = f"""
WITH {_CLIENT_MERGE_STEPS}, {_BRANCH_MERGE_STEPS},
extended_calendar AS (
    SELECT date_id, date_complete FROM star_date
    UNION ALL
    SELECT last_id + later, last_day + later::INTEGER
    FROM (SELECT *, unnest(generate_series(1, DATE '2024-12-31' - last_day)) AS later
          FROM (SELECT max(date_id) AS last_id, max(date_complete) AS last_day FROM star_date))
),
{_fact_merge_steps(*_EXTENDED_DIMENSIONS)},
quarantined AS (
    SELECT DISTINCT message_id, transaction_id FROM transaction_feed
    WHERE message_id NOT IN (SELECT message_id FROM ({_valid_messages_sql("star_client", "star_agence")}))
)
SELECT message_id, transaction_id,
       CASE WHEN message_id IN (SELECT message_id FROM fact_winners) THEN 'loaded'
            WHEN message_id IN (SELECT message_id FROM ({_valid_messages_sql(*_EXTENDED_DIMENSIONS)})) THEN 'superseded'
            ELSE 'held' END AS etat,
       client_id, agence_id, date_id, montant, statut
FROM quarantined LEFT JOIN merged_facts USING (transaction_id)
"""

STAR_RETENTION_PURGE = f"""
WITH facts AS (
    SELECT client_id, if(is_old, montant, NULL) AS archived, if(is_old, NULL, montant) AS kept
    FROM (SELECT *, date_id IN (SELECT date_id FROM star_date WHERE date_complete < DATE '2023-01-01') AS is_old
          FROM star_transactions)
)
SELECT client_id, count(archived) AS nb_archivees, {total_sql("archived")} AS montant_archive,
       count(kept) AS nb_conservees, {total_sql("kept")} AS montant_conserve,
       count(nom) > 0 AND (nb_archivees = 0 OR nb_conservees > 0) AS est_present
FROM star_client FULL JOIN facts USING (client_id)
GROUP BY client_id
"""

MONTHLY_TREND_RESTATEMENT = f"""
WITH {FACT_MERGE_STEPS},
both_sides AS (
    SELECT date_id, montant AS avant, NULL AS apres FROM star_transactions
    UNION ALL SELECT date_id, NULL, montant FROM merged_facts
)
SELECT annee, mois, count(avant) AS nb_avant, count(apres) AS nb_apres,
       {total_sql("avant")} AS montant_avant, {total_sql("apres")} AS montant_apres
FROM both_sides JOIN star_date USING (date_id)
GROUP BY annee, mois
HAVING nb_avant <> nb_apres OR montant_avant <> montant_apres
"""

DIM_CLIENT_HISTORY = f"""
WITH states AS (
    SELECT client_id, segment, ville, NULL::TIMESTAMP AS valide_du FROM star_client
    UNION ALL
    SELECT client_id, {trim_sql("segment")}, {standardise_name_sql("ville")}, recu_le FROM crm_feed
    WHERE client_id IS NOT NULL AND segment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, recu_le ORDER BY message_id DESC) = 1
),
openings AS (
    FROM states
    WINDOW earlier AS (PARTITION BY client_id ORDER BY valide_du NULLS FIRST)
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER earlier OR ville IS DISTINCT FROM lag(ville) OVER earlier
)
SELECT client_id, (row_number() OVER versions)::INTEGER AS numero_version, segment, ville, valide_du,
       lead(valide_du) OVER versions AS valide_au, valide_au IS NULL AS est_actuelle
FROM openings
WINDOW versions AS (PARTITION BY client_id ORDER BY valide_du NULLS FIRST)
"""

SEGMENT_AT_TRANSACTION_TIME = f"""
SELECT message_id, client_id, recu_le, coalesce(from_crm, segment) AS segment,
       CASE WHEN from_crm IS NOT NULL THEN 'crm' WHEN segment IS NOT NULL THEN 'star' ELSE 'none' END AS origine
FROM (
    SELECT *, (SELECT {trim_sql("segment")} FROM crm_feed
               WHERE client_id = m.client_id AND segment IS NOT NULL AND recu_le <= m.recu_le
               {_ORDER_BY_LATEST} LIMIT 1) AS from_crm
    FROM (SELECT DISTINCT message_id, client_id, recu_le FROM transaction_feed) m
)
LEFT JOIN star_client USING (client_id)
"""


def _control_totals_sql(
    name: str,
    report: str,
    count: str = "nb_transactions",
    amount: str = "sum(montant_total)",
) -> str:
    return f"""
    SELECT '{name}' AS rapport, count(*) AS nb_lignes, coalesce(sum({count}), 0)::BIGINT AS nb_transactions,
           {amount}::DECIMAL(22, 2) AS montant_total
    FROM ({report})"""


REPORT_PACK = " UNION ALL ".join(
    [
        _control_totals_sql("segment_totals", reports.SEGMENT_TOTALS),
        _control_totals_sql("branch_performance", reports.BRANCH_PERFORMANCE),
        _control_totals_sql("monthly_trend", reports.MONTHLY_TREND),
        _control_totals_sql("type_channel_share", reports.TYPE_CHANNEL_SHARE),
        _control_totals_sql("top_clients", reports.TOP_CLIENTS),
        _control_totals_sql("weekday_weekend", reports.WEEKDAY_WEEKEND),
        _control_totals_sql("quarterly_region", reports.QUARTERLY_REGION),
        _control_totals_sql(
            "channel_failure_rate",
            reports.CHANNEL_FAILURE_RATE,
            count="total",
            amount="NULL",
        ),
        _control_totals_sql("age_bands", reports.AGE_BANDS),
        _control_totals_sql("branch_ranking", reports.BRANCH_RANKING),
    ]
)

STAR_FLAT_EXTRACT = """
SELECT transaction_id, client_id, nom || ' ' || prenom AS client, segment, nom_agence, region, date_complete,
       montant, type_transaction, canal, statut, frais, annee, mois
FROM star_transactions
JOIN star_client USING (client_id)
JOIN star_agence USING (agence_id)
JOIN star_date USING (date_id)
"""
