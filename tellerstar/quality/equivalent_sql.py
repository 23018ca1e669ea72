"""What the profiles and checks return, stated as plainly as possible in DuckDB SQL. Tests compare the two."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tellerstar.functions.equivalent_sql import (
    parse_date_sql,
    fee_of,
    id_of,
    money_of,
    count_if_sql,
    total_sql,
    trim_sql,
)
from tellerstar.plans.equivalent_sql import (
    CLEANING_RUN,
    CLEANING_STEPS,
    CLIENT_CLEANING_STEPS,
    CLEAN_CLIENT_EXPRESSIONS,
    STAR_STEPS,
)
from tellerstar.schema import (
    DIM_DATE,
    DIMENSIONS,
    FACT,
    STAGING_CLIENTS,
    STAGING_TABLES,
    STAGING_TRANSACTIONS,
    STAR_TABLES,
    Table,
)
from tellerstar.sources.tables import STAR_FILES


def _union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


WAREHOUSE_COUNTS = _union_all(
    f"SELECT '{table.name}' AS table_name, count(*) AS nb_lignes FROM {STAR_FILES.get(table, table.name)}"
    for table in (*STAGING_TABLES, *STAR_FILES)
)

RAW_PROFILE = """
SELECT (SELECT count(*) FROM staging_clients) AS total_clients,
       (SELECT sum(if(coalesce(email, '') = '', 1, 0))::BIGINT FROM staging_clients) AS emails_vides,
       (SELECT sum(if(regexp_full_match(email, '[^@]*(@[^.]*)?@'), 1, 0))::BIGINT FROM staging_clients)
           AS emails_invalides,
       count(*) AS total_transactions,
       sum(if(date_transaction = '2025-13-45', 1, 0))::BIGINT AS dates_invalides,
       sum(if(regexp_full_match(montant, ' *-[0-9]*[.]?[0-9]* *') AND regexp_matches(montant, '[1-9]'), 1, 0))::BIGINT
           AS montants_negatifs,
       (SELECT count(*) FROM staging_transactions ANTI JOIN staging_clients USING (client_id))
           AS transactions_orphelines
FROM staging_transactions
"""

GENDER_PROFILE = f"""
WITH {CLIENT_CLEANING_STEPS}
SELECT 'raw' AS etape, genre, count(*) AS nb_occurences FROM staging_clients GROUP BY genre
UNION ALL
SELECT 'clean', genre, count(*) FROM staging_clients_clean GROUP BY genre
"""

COLUMN_PROFILE = _union_all(f"""(
    WITH cells AS (SELECT {column} AS cell FROM {table.name}),
    commonest AS (
        SELECT cell, count(*) AS n FROM cells WHERE cell IS NOT NULL GROUP BY cell ORDER BY n DESC, cell LIMIT 1
    )
    SELECT '{table.name}' AS table_name, '{column}' AS colonne, count(*) AS nb_lignes,
           {count_if_sql("cell IS NULL")} AS nb_nuls, {count_if_sql("regexp_full_match(cell, ' *')")} AS nb_blancs,
           {count_if_sql("(cell LIKE ' %' OR cell LIKE '% ') AND NOT regexp_full_match(cell, ' *')")} AS nb_avec_espaces,
           count(DISTINCT cell) AS nb_distincts, (SELECT cell FROM commonest) AS valeur_frequente,
           coalesce((SELECT n FROM commonest), 0) AS nb_occurences
    FROM cells)""" for table in STAGING_TABLES for column in table.columns)

CLEANING_RULE_IMPACT = f"""
WITH {CLEANING_STEPS},
compared_clients AS (SELECT {id_of("client_id")} AS client_id, {CLEAN_CLIENT_EXPRESSIONS}, staged FROM staging_clients staged)
""" + _union_all(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS colonne,
           {count_if_sql("before IS NOT DISTINCT FROM after")} AS nb_inchangees,
           {count_if_sql("before <> after")} AS nb_reecrites,
           {count_if_sql("before IS NOT NULL AND after IS NULL")} AS nb_annulees,
           {count_if_sql("before IS NULL AND after IS NOT NULL")} AS nb_completees
    FROM (SELECT staged.{column} AS before, {column}::VARCHAR AS after FROM {compared})"""
    for table, compared in {
        STAGING_CLIENTS: "compared_clients",
        STAGING_TRANSACTIONS: "typed_transactions",
    }.items()
    for column in table.columns
)

LABEL_VARIANTS = rf"""
WITH labels AS (
    SELECT 'segment' AS colonne, segment AS label FROM staging_clients
    UNION ALL
    FROM (UNPIVOT (SELECT nom_agence, region_agence, type_transaction, canal, statut FROM staging_transactions)
          ON COLUMNS(*) INTO NAME colonne VALUE label)
)
SELECT colonne, valeur, first(valeur) OVER alike AS valeur_usuelle, nb_lignes
FROM (SELECT colonne, {trim_sql("label")} AS valeur, count(*) AS nb_lignes FROM labels GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY colonne, regexp_replace(strip_accents(lower(valeur)), '[^\pL\p{{Nd}}]', '', 'g')
    ORDER BY nb_lignes DESC, valeur
)
QUALIFY valeur <> valeur_usuelle
"""

ORPHAN_CLIENT_IDS = f"""
SELECT client_id, count(*) AS nb_transactions, {total_sql(f"abs({money_of('montant')})")} AS montant_total,
       coalesce({id_of("client_id")} IN (SELECT {id_of("c.client_id")} FROM staging_clients c), false)
           AS connu_en_nombre
FROM staging_transactions ANTI JOIN staging_clients USING (client_id)
GROUP BY client_id
"""

CHECK_BRANCH_CONFLICTS = f"""
SELECT *, row_number() OVER (branch ORDER BY nb_lignes DESC, region_agence) = 1 AS est_majoritaire
FROM (
    SELECT {trim_sql("nom_agence")} AS nom_agence, {trim_sql("ville_agence")} AS ville_agence,
           {trim_sql("region_agence")} AS region_agence, count(*) AS nb_lignes
    FROM staging_transactions
    WHERE nom_agence || ville_agence || region_agence IS NOT NULL
    GROUP BY ALL
)
WINDOW branch AS (PARTITION BY nom_agence, ville_agence)
QUALIFY count(*) OVER branch > 1
"""

_REQUIRED_COLUMNS = {
    "staging_clients_clean": "client_id nom prenom segment",
    "staging_transactions_clean": "transaction_id client_id nom_agence ville_agence region_agence date_transaction "
    "type_transaction montant canal statut",
}

CHECK_NOT_NULL = f"WITH {CLEANING_STEPS}\n" + _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS colonne, count(*) AS nb_lignes,
               count(*) - count({column}) AS violations FROM {table}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

CHECK_UNIQUE = f"WITH {CLEANING_STEPS}\n" + _union_all(
    f"""SELECT '{table}' AS table_name, {key} AS cle, count(*) AS nb_lignes, count(DISTINCT whole_row) AS nb_versions
        FROM {table} whole_row GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for table, key in {
        "staging_clients_clean": "client_id",
        "staging_transactions_clean": "transaction_id",
    }.items()
)

# Per staged column, the star's width or the reader that must accept the value.
_COLUMN_CONSTRAINTS = {
    "staging_clients": {
        "client_id": id_of,
        "nom": 100,
        "prenom": 100,
        "email": 150,
        "telephone": 20,
        "ville": 100,
        "segment": 50,
    },
    "staging_transactions": {
        "transaction_id": id_of,
        "client_id": id_of,
        "nom_agence": 150,
        "ville_agence": 100,
        "region_agence": 100,
        "type_transaction": 50,
        "montant": money_of,
        "canal": 30,
        "statut": 20,
        "frais": fee_of,
    },
}


def _violation_predicate(column: str, limit: int | Callable[[str], str]) -> str:
    return f"{limit(column)} IS NULL" if callable(limit) else f"size > {limit}"


CHECK_WIDTHS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS colonne,
               count({column}) FILTER ({_violation_predicate(column, limit)}) AS violations,
               max(size)::INTEGER AS longueur_max
        FROM (SELECT {column}, length({trim_sql(column)}) AS size FROM {table})"""
    for table, limits in _COLUMN_CONSTRAINTS.items()
    for column, limit in limits.items()
)

CHECK_FOREIGN_KEYS = f"""
WITH messages AS (
    SELECT DISTINCT message_id, client_id, {trim_sql("nom_agence")} AS nom_agence, {trim_sql("ville_agence")} AS ville,
           {parse_date_sql("date_transaction")} AS date_complete
    FROM transaction_feed
)
SELECT 'star_transactions' AS table_name, transaction_id AS cle, 'client' AS dimension
FROM star_transactions ANTI JOIN star_client USING (client_id)
UNION ALL
SELECT 'star_transactions', transaction_id, 'agence' FROM star_transactions ANTI JOIN star_agence USING (agence_id)
UNION ALL
SELECT 'star_transactions', transaction_id, 'date' FROM star_transactions ANTI JOIN star_date USING (date_id)
UNION ALL
SELECT 'transaction_feed', message_id, 'client' FROM messages ANTI JOIN star_client USING (client_id)
UNION ALL
SELECT 'transaction_feed', message_id, 'agence' FROM messages ANTI JOIN star_agence USING (nom_agence, ville)
UNION ALL
SELECT 'transaction_feed', message_id, 'date' FROM messages ANTI JOIN star_date USING (date_complete)
"""


def _violation_count_sql(
    table: Table, reason: str, column: str, clause: str = "", count: str = "count(*)"
) -> str:
    return f"""
    SELECT '{table.name}' AS table_name, '{reason}' AS motif, '{column}' AS colonne, {count} AS violations
    FROM {STAR_FILES[table]} {clause}"""


def _star_constraint_queries() -> Iterable[str]:
    for table in STAR_TABLES:
        for column in table.required:
            yield _violation_count_sql(
                table, "missing_value", column, f"WHERE {column} IS NULL"
            )
        for column, width in table.widths.items():
            yield _violation_count_sql(
                table, "too_long", column, f"WHERE length({column}) > {width}"
            )
    for table, key in [
        *((table, table.key) for table in STAR_TABLES),
        (DIM_DATE, "date_complete"),
    ]:
        yield _violation_count_sql(
            table, "repeated_key", key, count=f"count({key}) - count(DISTINCT {key})"
        )
    for table in DIMENSIONS:
        yield _violation_count_sql(
            FACT,
            "dangling_key",
            table.key,
            f"ANTI JOIN {STAR_FILES[table]} USING ({table.key})",
        )


STAR_INTEGRITY = _union_all(_star_constraint_queries())

TRANSACTION_RECONCILIATION = f"""
WITH {STAR_STEPS},
described_facts AS (FROM fact_transactions JOIN dim_agence USING (agence_id) JOIN dim_date USING (date_id)),
fates AS (
    SELECT t.montant, CASE
        WHEN t.date_transaction IS NULL THEN 'bad_date'
        WHEN t.staged.montant IS NULL THEN 'no_amount'
        WHEN NOT EXISTS (FROM typed_clients c WHERE c.client_id = t.client_id) THEN 'unknown_client'
        WHEN NOT EXISTS (FROM staging_clients_clean c WHERE c.client_id = t.client_id) THEN 'duplicate_client'
        WHEN t.montant IS NULL OR t.frais IS NULL
             OR (t.transaction_id IS NULL AND t.staged.transaction_id IS NOT NULL) THEN 'malformed'
        WHEN year(t.date_transaction) NOT IN (2024, 2025) THEN 'outside_calendar'
        WHEN f.transaction_id IS NULL THEN 'refused'
        WHEN row_number() OVER (PARTITION BY f.transaction_id) = 1 THEN 'loaded'
        ELSE 'repeat' END AS motif
    FROM typed_transactions t
    LEFT JOIN described_facts f ON f.transaction_id = t.transaction_id
        AND f.client_id = t.client_id AND f.nom_agence = t.nom_agence AND f.ville = t.ville_agence
        AND f.date_complete = t.date_transaction AND f.montant = t.montant AND f.type_transaction = t.type_transaction
        AND f.canal = t.canal AND f.statut = t.statut AND f.frais = t.frais
)
SELECT motif, count(*) AS nb_lignes, {total_sql("montant")} AS montant_total FROM fates GROUP BY motif
"""


def _csv_round_trip_steps(table: Table) -> str:
    """Defines ``<table>_exported`` with whether each row ``fits``, and the table as staged from the export."""
    values = ", ".join(f"nullif({name}, '') AS {name}" for name in table.columns)
    fits = " AND ".join(
        f"length(coalesce({name}, '')) <= {width}"
        for name, width in table.widths.items()
    )
    return f"""
{table.name}_exported AS (
    SELECT {values}, {fits} AS fits, regexp_matches(concat({", ".join(table.columns)}), '[\\r\\n]') AS has_break
    FROM main.{table.name}
),
{table.name} AS (SELECT * EXCLUDE (fits, has_break) FROM {table.name}_exported WHERE fits)"""


def _unpivot_metrics_sql(stage: str, one_row: str) -> str:
    return f"""
    SELECT '{stage}', mesure, valeur
    FROM (SELECT COLUMNS(*)::DECIMAL(22, 2) FROM ({one_row}))
    UNPIVOT INCLUDE NULLS (valeur FOR mesure IN (COLUMNS(*)))"""


REFRESH_AUDIT_TRAIL = f"""
WITH {_csv_round_trip_steps(STAGING_CLIENTS)}, {_csv_round_trip_steps(STAGING_TRANSACTIONS)}, {STAR_STEPS},
exported AS (FROM staging_clients_exported UNION ALL BY NAME FROM staging_transactions_exported),
figures(etape, mesure, valeur) AS (
    SELECT 'staging', 'rejets', {count_if_sql("NOT fits")} FROM exported
    UNION ALL SELECT 'staging', 'multilignes', {count_if_sql("fits AND has_break")} FROM exported
    UNION ALL {_unpivot_metrics_sql("raw", RAW_PROFILE)}
    UNION ALL {_unpivot_metrics_sql("clean", CLEANING_RUN)}
    UNION ALL SELECT 'raw_genre', genre, count(*) FROM staging_clients GROUP BY genre
    UNION ALL SELECT 'clean_genre', genre, count(*) FROM staging_clients_clean GROUP BY genre
    {" ".join(f"UNION ALL SELECT 'star', '{table.name}', count(*) FROM {table.name}" for table in STAR_TABLES)}
)
SELECT etape, mesure, valeur::DECIMAL(22, 2) AS valeur FROM figures
"""
