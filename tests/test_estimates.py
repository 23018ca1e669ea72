"""Test approximate aggregates against exact results, and sampling and defect injection against their target rates."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, sqrt, trim

from tellerstar.analytics import estimates, payments, queries
from tellerstar.plans import cleaning, defects
from tellerstar.schema import STAGING_TRANSACTIONS
from tellerstar.sources.tables import open_star, read_table
from tests.support import to_row_multiset, connect_duckdb, to_indexed_pandas, setting


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return str(data_root / "sf0.1")


def assert_proportion_close(observed: int, total: int, expected_rate: float) -> None:
    assert (
        abs(observed - total * expected_rate)
        <= 5 * math.sqrt(total * expected_rate) + 1
    )


def test_approx_active_clients_is_within_tolerance_at_every_cube_level(spark, data):
    exact = connect_duckdb(data).sql("""
        SELECT agence_id, date_trunc('month', date_complete)::DATE AS month, count(*), count(DISTINCT client_id)
        FROM star_transactions JOIN star_date USING (date_id) GROUP BY CUBE (agence_id, month)
        """)
    actual = {
        row[:2]: row[2:] for row in queries.approx_active_clients(spark, data).collect()
    }
    errors = []
    for branch, month, exact_transactions, exact_clients in exact.fetchall():
        transaction_count, approx_clients = actual.pop((branch, month))
        assert transaction_count == exact_transactions
        errors.append((abs(approx_clients - exact_clients) - 2) / exact_clients)
    assert not actual and max(errors) <= 0.05


def test_approx_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    exact = connect_duckdb(data).sql("""
        SELECT segment, type_transaction, list(montant ORDER BY montant)
        FROM star_transactions JOIN star_client USING (client_id) GROUP BY ALL
        """)
    amounts_by_group = {
        (segment, transaction_type): amounts
        for segment, transaction_type, amounts in exact.fetchall()
    }
    for row in queries.approx_amount_quantiles(spark, data).collect():
        amounts = amounts_by_group.pop((row.segment, row.type_transaction))
        assert (row.nb_transactions, row.montant_min, row.montant_max) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in estimates.QUANTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.001) * len(amounts) + 1
                and upper_rank >= (quantile - 0.001) * len(amounts) - 1
            )
    assert not amounts_by_group


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_finds_frequent_clients_when_cardinality_exceeds_sketch_capacity(
    spark, data, adaptive
):
    singleton_ids = spark.range(400_000, numPartitions=3).select(
        concat(lit("once "), "id")
    )
    borderline_ids = spark.range(40_000, numPartitions=3).select(
        concat(floor(sqrt(col("id") / 5)), lit("x "))
    )
    ids = (
        read_table(spark, data, STAGING_TRANSACTIONS)
        .select("client_id")
        .union(singleton_ids)
        .union(borderline_ids)
    )
    total = ids.dropna().count()
    exact = dict(
        ids.dropna().groupBy(trim("client_id")).count().where("count > 1").collect()
    )
    with setting(spark, "spark.sql.adaptive.enabled", adaptive):
        actual = dict(estimates.estimate_frequent_clients(ids).collect())
    assert {
        client for client, count in exact.items() if count >= 0.001 * total
    } <= actual.keys()
    for client, estimate in actual.items():
        assert (
            exact[client] >= 0.0005 * total
            and abs(estimate - exact[client]) <= 0.0005 * total
        )


def test_audit_sample_is_exactly_sized_uniform_and_deterministic(spark, data):
    star = open_star(spark, data)
    sample = payments.draw_audit_sample(star).collect()
    strata_sql = "SELECT canal, statut, count(*), median(transaction_id) FROM star_transactions GROUP BY ALL"
    for channel, status, size, median_id in (
        connect_duckdb(data).sql(strata_sql).fetchall()
    ):
        sampled_rows = [
            row
            for row in sample
            if (row.canal, row.statut, row.taille_strate) == (channel, status, size)
        ]
        assert (
            len({row.transaction_id for row in sampled_rows})
            == len(sampled_rows)
            == math.ceil(size / 100)
        )
        below_median_count = sum(row.transaction_id < median_id for row in sampled_rows)
        assert (
            abs(below_median_count - len(sampled_rows) / 2)
            <= 2.5 * math.sqrt(len(sampled_rows)) + 1
        )
    assert to_row_multiset(
        payments.draw_audit_sample(star.with_facts(star.facts.repartition(5)))
    ) == to_row_multiset(sample)


def test_client_defects_are_injected_deterministically_at_target_rates(spark, data):
    clients = open_star(spark, data).clients
    before, after = (
        to_indexed_pandas(df, "client_id")
        for df in (clients, defects.inject_client_defects(clients))
    )
    emails = after.email[before.email.notna()]
    birth_dates = after.date_naissance[before.date_naissance.notna()]
    assert_proportion_close(emails.isna().sum(), len(emails), 0.10)
    assert_proportion_close(
        (after.email == before.email.str.split("@").str[0] + "@").sum(),
        len(emails),
        0.05,
    )
    assert_proportion_close(birth_dates.isna().sum(), len(birth_dates), 0.08)
    assert after.email[before.email.isna()].isna().all()
    gender_counts = after.genre.value_counts(dropna=False)
    assert len(gender_counts) == 10
    for count in gender_counts:
        assert_proportion_close(count, len(after), 0.10)
    unchanged_columns = ["nom", "prenom", "telephone", "ville", "segment"]
    assert after[unchanged_columns].equals(before[unchanged_columns])
    assert to_row_multiset(
        defects.inject_client_defects(clients.repartition(5))
    ) == to_row_multiset(defects.inject_client_defects(clients))


def test_transaction_defects_are_injected_at_target_rates(spark, data):
    star = open_star(spark, data)
    before, after = (
        to_indexed_pandas(df, "transaction_id")
        for df in (star.facts, defects.inject_transaction_defects(star))
    )
    is_orphan = ~after.client_id.isin(star.clients.toPandas().client_id)
    assert is_orphan.equals(after.client_id != before.client_id)
    expected_rates = [
        (is_orphan, 0.03),
        (after.date_transaction == "2025-13-45", 0.02),
        (after.montant == -before.montant, 0.02),
        (after.frais[before.frais.notna()].isna(), 0.05),
        (after.statut == "En cours", 0.05),
        (after.statut == "Echouee", 0.05),
        (is_orphan & (after.statut == "Echouee"), 0.03 * 0.05),
    ]
    for mask, rate in expected_rates:
        assert_proportion_close(mask.sum(), len(mask), rate)


def test_injected_duplicates_get_sequential_ids_and_are_removed_by_cleaning(
    spark, sample_data, either_size
):
    clients = open_star(spark, sample_data).clients.where("client_id % 97 > 0")
    originals = {row.client_id: row[1:] for row in clients.collect()}
    dirty_df = defects.inject_duplicate_clients(clients)
    duplicates = dirty_df.dropna(subset="copie_de").collect()
    assert to_row_multiset(
        dirty_df.where("copie_de IS NULL").drop("copie_de")
    ) == to_row_multiset(clients)
    assert sorted(row.client_id - max(originals) for row in duplicates) == list(
        range(1, len(originals) * 3 // 100 + 1)
    )
    assert all(row[1:-1] == originals[row.copie_de] for row in duplicates)

    staging_df = dirty_df.select(
        *(col(name).cast("string") for name in clients.columns)
    )
    assert cleaning.clean_clients(staging_df).agg(F.max("client_id")).first()[0] <= max(
        originals
    )
