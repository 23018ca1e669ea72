"""A small, complete set of test tables with edge cases, ties, duplicates, orphaned foreign keys and one skewed client.

All people, contact details and deliberately corrupted values are synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date

from tellerstar import schema
from tellerstar.schema import Table

SKEWED_CLIENT_ID = 7

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    " 8 ",
    "+9",
    "-3",
    "7.0",
    "1e1",
    "\t4",
    "5\n",
    "٣",
    str(2**63 - 1),
    str(2**63),
]
EDGE_CASE_DATES = [
    *(None, "", "2025-13-45", "2025-02-30", "0000-01-01", "0001-01-01", "1582-10-10"),
    *("2024-1-5", " 2024-01-05", "2024-01-05\n", "2024"),
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        " ",
        ".5",
        "5.",
        ".",
        "-.005",
        "-0.004",
        "-0.00",
        "1.005",
        " 2.50 ",
        "+3",
    ),
    *("1,5", "1e2", "1.2.3", "\t1", "NaN"),
]
LARGE_AMOUNTS = [
    "999999.994",
    "999999.995",
    "9999999999.994",
    "9999999999.995",
    "-" + "9" * 45,
]
MISSPELLINGS = ["martin", " MARTIN ", "marti", "martn", "artin", "xmartin", "martyn"]
SURNAMES = [
    *MISSPELLINGS,
    "d'ARC",
    "le goff",
    "",
    " ",
    "a",
    "𡈽ab",
    "e\u0301a",
    "ⅷ b",
    "жук",
]
FIRST_NAMES = ["anne", "ANNE ", "ane", "jean-pierre", "élodie", "b2b\tc", "o\u00a0neil"]
MALFORMED_EMAILS = ["", " ", "a@", "a@b", "@.", "a.b@", "a@b.c@", "a@\n.b"]
EMAILS = [
    *MALFORMED_EMAILS,
    " Shared@Example.test ",
    "shared@example.test",
    "0102",
    "x" * 150 + "@a.b",
]
PHONES = ["", "n/a", "01 02", " (01)-02 ", "0" * 20, "0" * 21, " " + "0" * 20, "0" * 31]
SEGMENTS = ["Particulier", "Premium", " Premium ", "PREMIUM", "Senior", ""]
TRANSACTION_TYPES = ["Virement", "Retrait"]
STATUSES = [
    schema.STATUS_COMPLETED,
    schema.STATUS_COMPLETED,
    schema.STATUS_FAILED,
    schema.STATUS_PENDING,
]
BRANCHES = [
    ("Agence A", "Paris", "Île-de-France"),
    ("Agence A", "Meaux", "Île-de-France"),
    ("Agence B", "Brest", "Bretagne"),
    ("Agence É", "Albi", "Occitanie"),
    ("Agence Ａ", "Albi", "Occitanie"),
    ("Agence 𡈽", "Albi", "Occitanie"),
    ("Agence C", "Nice", "Sud"),
    ("Agence C", "Nice", "Nord"),
]
IDLE_BRANCH = ("Idle", "Sète", "Sud")
