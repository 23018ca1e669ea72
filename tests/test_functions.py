"""Unit tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, count, explode, lit, when

from tellerstar.functions import draws, measures, parsing, standardise
from tests.support import rows, setting

CASES = {
    parsing.parse_id: {
        "7": 7,
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "7.0", "1e1", "\t7", "7\n", "٧", "+", "", None]
        ),
    },
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(["2025-02-29", "2025-13-45", "0000-01-01"]),
        **dict.fromkeys(["2024-1-5", "2024", " 2024-01-05", "2024-01-05\n", None]),
    },
    parsing.parse_amount: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " .5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "0.00" + "4" + "9" * 60: Decimal("0.00"),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            ["9999999999.995", "9" * 60, "12,5", "1e2", ".", "NaN", "", None]
        ),
    },
    parsing.is_negative_number: {
        **dict.fromkeys(["-0.004", " -" + "9" * 60], True),
        **dict.fromkeys(["-0.00", "1-", "5"], False),
        None: None,
    },
    standardise.clean_amount: {"-50.25": Decimal("50.25"), "x": None},
    standardise.clean_fee: {None: 0, "": 0, "-1": -1, " ": None, "1000000": None},
    standardise.clean_name: {
        " jean-PIERRE ": "Jean-Pierre",
        "d'ARC": "D'Arc",
        "saint-étienne-sur-mer": "Saint-Étienne-Sur-Mer",
        "3RD b2B": "3rd B2b",
        "𡈽AB 𡈽AB": "𡈽ab 𡈽ab",
        "e\u0301va": "E\u0301Va",
        "\tⅷ\u00a0x": "\tⅷ\u00a0X",
        "  ": "",
        None: None,
    },
    standardise.clean_gender: {
        "H": "Homme",
        "Male": "Homme",
        "Feminin": "Femme",
        "m": None,
        " F": None,
        "": None,
    },
    standardise.clean_email: {
        " A@B.test ": "a@b.test",
        "@.": "@.",
        "a.b@c": None,
        "a@": None,
        None: None,
    },
    standardise.plain_letters: {
        " D'Éva-ç ": "devac",
        "e\u0301va": "eva",
        "Жук 2": "жук2",
    },
    standardise.phone_digits: {"+99 (0)1.02": "990102", "٣": ""},
    standardise.empty_to_null: {"": None, " ": " "},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_parsing_and_standardisation_rules(spark, rule, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        input_df = spark.range(1).select(explode(lit(list(CASES[rule]))).alias("text"))
        assert dict(rows(input_df.select("text", rule(col("text"))))) == CASES[rule]


def test_mean_amount_avoids_intermediate_rounding_to_six_decimals(spark):
    amount = when(col("id") < 10_000, 0.01).otherwise(0).cast("decimal(12,2)")
    assert (
        spark.range(20_001)
        .agg(measures.mean_amount(F.sum(amount), count("*")))
        .first()[0]
        == 0
    )


def test_measures_round_half_away_from_zero(spark):
    mean = measures.mean_amount(lit(Decimal("-0.05")), lit(2))
    percentage = measures.percentage(lit(2**55), lit(2**60))
    assert rows(spark.range(1).select(mean, percentage)) == [
        (Decimal("-0.03"), Decimal("3.13"))
    ]


def test_draws_with_different_salts_are_uniform_and_independent(spark):
    draws_df = spark.range(50_000).select(
        draws.uniform("id", "a").alias("a"), draws.uniform("id", "b").alias("b")
    )
    minimum, maximum, mean, correlation = draws_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= minimum and maximum < 1
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.02)
