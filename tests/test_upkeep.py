"""Tests for replaying quarantined rows and purging old facts. All test data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tellerstar.plans import refresh, retention
from tellerstar.schema import FACT
from tellerstar.sources.tables import open_star
from tellerstar.sources.warehouse import Release
from tellerstar.star import Star
from tests.support import to_row_multiset, format_rows, rows, write_tables
from tests.tiny_star import DAYS, DIMENSIONS, make_fact

FACTS = [
    make_fact(1, -1, 5),
    make_fact(2, 0, 7),
    make_fact(3, -2, 11, client=2),
    make_fact(4, 999, 13),
]


@pytest.fixture
def star(spark, warehouse, tmp_path) -> Star:
    source_star = open_star(
        spark, write_tables(tmp_path / "given", DIMENSIONS | {FACT: FACTS})
    )
    return Star.of(refresh.import_star(warehouse, source_star))


def collect_tables(release: Release) -> dict:
    return {
        table_name: to_row_multiset(release.read(table_name))
        for table_name in release.tables
    }


def test_purge_appends_to_archive_and_is_idempotent(warehouse, star):
    retention.purge(warehouse, DAYS[-1])
    release = retention.purge(warehouse, DAYS[0])
    assert sorted(format_rows(retention.purge_report(release, star.clients))) == [
        "1, 1, 5.00, 2, 20.00, True",
        "2, 1, 11.00, 0, 0.00, False",
        "3, 0, 0.00, 0, 0.00, True",
    ]
    assert to_row_multiset(
        release.read(retention.ARCHIVE).unionByName(release.read(FACT.name))
    ) == to_row_multiset(star.facts)
    assert collect_tables(retention.purge(warehouse, DAYS[0])) == collect_tables(
        release
    )
