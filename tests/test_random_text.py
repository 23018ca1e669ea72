"""Fuzz the text parsers against pure-Python reference implementations using thousands of synthetic strings."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tellerstar.functions import parsing, standardise
from tests.support import rows

NUMBER_FRAGMENTS = [
    *"0015599",
    *" +-..e,\t\n٣",
    "0" * 40,
    "9" * 9,
    "995",
    "922337203685477580",
]
NAME_FRAGMENTS = [
    *"aAbZéÉçœŒжЖ𡈽3٣²ⅷ '-_.\t\n",
    "\N{NO-BREAK SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
]
YEARS = [
    "0000",
    "0001",
    "1500",
    "1582",
    "1900",
    "2000",
    "2024",
    "2025",
    "9999",
    "10000",
    "024",
    " 2024",
]


def random_strings(fragments: list[str]) -> set[str]:
    rng = random.Random(1)
    return {"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(20_000)}


def date_like_strings() -> set[str]:
    parts = [*(f"{number:02}" for number in range(33)), "1", "01 ", "٠١"]
    return {
        f"{year}-{month}-{day}" for year in YEARS for month in parts for day in parts
    }


def is_number(text: str, points: int) -> bool:
    trimmed = text.strip(" ")
    digits = (trimmed[1:] if trimmed.startswith(("+", "-")) else trimmed).replace(
        ".", "", points
    )
    return digits.isascii() and digits.isdigit()


def id_of(text: str) -> int | None:
    return (
        int(text)
        if is_number(text, points=0) and -(2**63) <= int(text) < 2**63
        else None
    )


def amount_of(text: str) -> Decimal | None:
    if not is_number(text, points=1):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=500))
    return amount if abs(amount) < 10**10 else None


def date_of(text: str) -> date | None:
    try:
        parsed_date = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def name_of(text: str) -> str:
    runs = groupby(text.strip(" "), lambda char: char.isalpha() or char.isdecimal())
    return "".join(
        "".join(run).capitalize() if is_word else "".join(run) for is_word, run in runs
    )


CASES = {
    parsing.parse_id: (id_of, random_strings(NUMBER_FRAGMENTS)),
    parsing.parse_amount: (amount_of, random_strings(NUMBER_FRAGMENTS)),
    parsing.parse_date: (date_of, date_like_strings()),
    standardise.clean_name: (name_of, random_strings(NAME_FRAGMENTS)),
}


@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_spark_parser_matches_python_reference(spark, reader):
    reference_parser, inputs = CASES[reader]
    parsed_df = spark.createDataFrame(pa.table({"text": sorted(inputs)})).select(
        "text", reader(col("text"))
    )
    assert [
        (text, value)
        for text, value in rows(parsed_df)
        if value != reference_parser(text)
    ] == []
