"""Tests that pseudonymisation is reversible and preserves format, validity and referential integrity. All PII is synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tellerstar.llm import queries
from tellerstar.llm.pseudonyms import feistel_permute, pseudonymise, depseudonymise
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_pandas_table,
    table,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, physical_plan, rows

KEY = "a key made up for the tests"


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def is_card(text: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


def is_iban(text: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (text[4:] + text[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def format_mask(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


RNG = random.Random(1)
# Maps each PII type to sample values and a validator that their pseudonyms must also pass.
VALID_PII = {
    "card": (
        [
            "4111 1111 1111 1111",
            "3782-822463-10005",
            *filter(is_card, map(str, range(4 * 10**15, 4 * 10**15 + 500))),
        ],
        is_card,
    ),
    "iban": (
        [
            "GB82WEST12345698765432",
            "DE89 3704 0044 0532 0130 00",
            "FR14 2004 1010 0505 0001 3M02 606",
        ],
        is_iban,
    ),
    "date": (
        [
            str(date(1900, 1, 1) + timedelta(n))
            for n in (*range(0, 73_049, 499), 73_048)
        ],
        date.fromisoformat,
    ),
    "month first": (
        [
            "02/29/2024",
            *(
                f"{date(1900, 1, 13) + timedelta(n):%m/%d/%Y}"
                for n in (*range(19), 73_036)
            ),
        ],
        lambda text: datetime.strptime(text, "%m/%d/%Y").day > 12,
    ),
    "ip": (
        ["1.20.255.0", *(str(ip_address(RNG.getrandbits(32))) for _ in range(99))],
        ip_address,
    ),
    "social": (
        [f"{area:03}-01-9999" for area in (*range(1, 900, 9), 665, 899)],
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    "phone": (
        ["+1 (415) 555-0100", "+14155550101", "+1-415-555-0102"],
        re.compile(r"\+1").match,
    ),
    "abroad": (["+33 6 12 34 56 78", "+33612345679"], re.compile(r"\+33").match),
    "email": (
        ["Jean.Dupont+7@mail.example.com", "élodie_9@mail.example.com"],
        re.compile(".*@mail.example.com").match,
    ),
}
EQUIVALENT_FORMATS = [
    ["4111111111111111", "4111-1111-1111-1111", "4111 1111 1111 1111"],
    ["415-555-0100", "(415) 555-0100", "415.555.0100"],
    ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
    ["29/02/2024", "29.02.2024", "29-02-2024"],
]
NON_PII_VALUES = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "2023-02-29",
        "31/04/2024",
        "1066-10-14",
        "256.1.1.1",
    ),
    *(
        "1.2.3.4.5",
        "666-12-3456",
        "123-00-4567",
        "+1 23",
        "version 4.0",
        "a4111111111111111",
    ),
    *("@home", "3.1415926535897", "02/29/1900", "02/30/2024", "13/13/2024"),
]


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    value_groups = [
        *(values for values, _ in VALID_PII.values()),
        *EQUIVALENT_FORMATS,
        NON_PII_VALUES,
    ]
    values = [
        *{value for group in value_groups for value in group},
        "2024-02-29",
        "JEAN.DUPONT+7@mail.example.com",
    ]
    corpus = make_documents_df(
        spark, enumerate(f"See {value}.\nOr ({value})" for value in values)
    )
    pseudonymised = dict(rows(pseudonymise(corpus, KEY).select("doc_id", "text")))
    assert to_row_multiset(
        depseudonymise(make_documents_df(spark, pseudonymised.items()), KEY)
    ) == to_row_multiset(corpus)
    return {
        value: re.fullmatch(r"See (.*)\.\nOr \(\1\)", pseudonymised[doc_id])[1]
        for doc_id, value in enumerate(values)
    }


@pytest.mark.parametrize("kind", VALID_PII)
def test_pseudonyms_are_valid_unique_and_format_preserving(pseudonyms, kind):
    values, is_valid = VALID_PII[kind]
    pseudonymised = [pseudonyms[value] for value in values]
    assert all(map(is_valid, pseudonymised)) and len(set(pseudonymised)) == len(values)
    assert all(
        old != new and format_mask(old) == format_mask(new)
        for old, new in zip(values, pseudonymised)
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert all(
        len({extract_digits(pseudonyms[value]) for value in group}) == 1
        for group in EQUIVALENT_FORMATS
    )
    assert (
        pseudonyms["2024-02-29"].split("-") == pseudonyms["29.02.2024"].split(".")[::-1]
    )
    assert pseudonyms["+1 (415) 555-0100"] == "+1 " + pseudonyms["(415) 555-0100"]
    assert (
        len(
            {
                pseudonyms[f"{name}+7@mail.example.com"].lower()
                for name in ("Jean.Dupont", "JEAN.DUPONT")
            }
        )
        == 1
    )


def test_values_failing_validation_are_unchanged(pseudonyms):
    assert [pseudonyms[value] for value in NON_PII_VALUES] == NON_PII_VALUES


def test_feistel_network_is_a_keyed_permutation(spark):
    radices = [3, 1, 10, 7, 2]
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    permuted_columns = (
        feistel_permute(col("symbols"), lit(radices), lit(secret)) for secret in "ab"
    )
    permutation_a, permutation_b = zip(
        *rows(table(spark, "symbols array<int>", zip(domain)).select(*permuted_columns))
    )
    assert sorted(permutation_a) == sorted(permutation_b) == domain
    assert sum(a == b for a, b in zip(permutation_a, permutation_b)) < 10


def test_replaces_all_pii_in_corpus_and_preserves_other_text(spark, sample_data):
    result = queries.feistel_pseudonyms(spark, sample_data)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    pii_pattern = re.compile(
        r"\S+@\S+|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b(\d{16})\b"
    )
    pseudonymised = dict(rows(result.select("doc_id", "text")))
    match_count = 0
    for row in read_pandas_table(sample_data, "documents").itertuples():
        assert pii_pattern.sub("", pseudonymised[row.doc_id]) == pii_pattern.sub(
            "", row.text
        )
        for match in pii_pattern.finditer(row.text):
            assert (match[0] in pseudonymised[row.doc_id]) == bool(
                match[1] and not is_card(match[1])
            )
            match_count += 1
    assert match_count > 20


def test_handles_edge_case_documents(spark, pseudonyms):
    card = "4111111111111111"
    long_text = random_text(1, 100_000) + " " + "a" * 100_000 + " " + "1" * 100_000
    records = [
        (None, card),
        (1, None),
        (2, ""),
        (3, card),
        (3, card),
        (4, f"{long_text} {card}"),
    ]
    corpus = with_conflicting_columns(
        make_documents_df(spark, records), "symbols radices value"
    )
    expected = [
        (doc_id, text and text.removesuffix(card) + pseudonyms[card])
        for doc_id, text in records
    ]
    result = pseudonymise(corpus, KEY)
    assert rows(result) == rows(
        with_conflicting_columns(
            make_documents_df(spark, expected), "symbols radices value"
        )
    )
    assert rows(pseudonymise(make_documents_df(spark, []), KEY)) == []


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError):
        pseudonymise(make_documents_df(spark, []), "")
