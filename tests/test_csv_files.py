"""Test CSV staging and export using files on disk. All records are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tellerstar.operators.screening import get_valid_rows
from tellerstar.operators.sizing import materialise
from tellerstar.plans import staging
from tellerstar.schema import CLIENT_LINES, Field, Table
from tellerstar.sources.csv_files import CsvExport, read_csv, write_csv
from tellerstar.sources.warehouse import rejects_table_name
from tests.support import to_row_multiset, make_df, physical_plan, rows, setting

NOTES_TABLE = Table(
    "notes", (Field("a", width=5), Field("b", width=5), Field("c", width=5))
)

LINE_BREAKS = ["a\nb", "a\r\nb", "a\r", "\n"]
EDGE_CASE_VALUES = [
    *LINE_BREAKS,
    " a ",
    "\t",
    "",
    None,
    'a"b',
    '"',
    '""',
    "a,b",
    "\\",
    'a\\"',
    "#a",
    "é𡈽",
    "null",
]
CSV_FRAGMENTS = [*'aé𡈽 ,,""\\\n\r\t#\0\x85\u2028\uffff\ufeff', "\r\n", '",', ',"']


def stage_csv(warehouse, path: Path | str):
    release = staging.load_table(warehouse, NOTES_TABLE, str(path))
    return release.read(NOTES_TABLE.name), release.read(
        rejects_table_name(NOTES_TABLE.name)
    )


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    files = {
        "plain.csv": 'a,b,c\n1, 2 ,""\n\n3\n4,5,6,surplus field\na,b,c\n  \n12345,𡈽𡈽𡈽𡈽𡈽,\n',
        "day 2/é+%.csv": '\ufeff"c","x,y",a,"b"\r\n"1,""2",ignored however long,\\,"\\"\r\n123456,,,123456\r\n',
        "misnamed.csv": "a,B,C\n1,2,3",
        "header only.csv": "a,b,c\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    (tmp_path / "in" / "packed.csv.gz").write_bytes(gzip.compress(b"b,a,c\n1,2,3\n"))

    staged_df, rejected_df = stage_csv(warehouse, tmp_path / "in")
    assert to_row_multiset(staged_df) == to_row_multiset(
        [
            ("plain.csv", "1", " 2 ", None),
            ("plain.csv", "3", None, None),
            ("plain.csv", "4", "5", "6"),
            ("plain.csv", "a", "b", "c"),
            ("plain.csv", "  ", None, None),
            ("plain.csv", "12345", "𡈽𡈽𡈽𡈽𡈽", None),
            ("day 2/é+%.csv", "\\", "\\", '1,"2'),
            ("packed.csv.gz", "2", "1", "3"),
        ]
    )
    assert sorted(rows(rejected_df)) == [
        ("day 2/é+%.csv", 3, "123456,,,123456", "too_long", "b"),
        ("misnamed.csv", 2, "1,2,3", "missing_column", "b"),
    ]


def test_lines_are_parsed_once_across_all_validation_rules(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c\n1,2,3\n")
    export = CsvExport.from_files(spark, str(tmp_path))
    validated_df = staging.validate_records(
        NOTES_TABLE, export, materialise(export.layouts(NOTES_TABLE.columns))
    )
    assert physical_plan(get_valid_rows(validated_df)).count("split(") == 1


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, either_size):
    lines_by_file = {
        name: ["" if n % 50 == 7 else f"{name}{n}" * (n % 5 + 1) for n in range(800)]
        for name in ("a", "b")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        export = CsvExport.from_files(spark, str(tmp_path))
        expected = [
            (name, n, text)
            for name in lines_by_file
            for n, text in enumerate(lines_by_file[name], 1)
        ]
        assert sorted(rows(export.lines)) == expected
        assert sorted(rows(export.headers)) == [("a", 1, "a0"), ("b", 1, "b0")]


def test_line_numbering_fails_if_splits_change_after_counting(spark, tmp_path):
    (tmp_path / "a").write_text("line\n" * 1000)
    export = CsvExport.from_files(spark, str(tmp_path))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"), pytest.raises(
        Exception, match="a file changed"
    ):
        export.lines.collect()


def test_export_overwrites_and_round_trips_through_spark_python_and_staging(
    spark, warehouse, tmp_path
):
    records = [(value, "x", value) for value in EDGE_CASE_VALUES] + [
        (None, None, None),
        (" ", None, " "),
    ] * 2
    expected = to_row_multiset(
        [tuple(value or None for value in record) for record in records]
    )
    output_dir = tmp_path / "notes.csv"
    for num_partitions in (5, 3):
        write_csv(
            make_df(spark, NOTES_TABLE, records).repartition(num_partitions),
            str(output_dir),
        )
    assert to_row_multiset(read_csv(spark, str(output_dir), NOTES_TABLE)) == expected

    actual = []
    for path in output_dir.rglob("[!._]*"):
        assert path.suffix == ".csv"
        assert path.read_bytes().startswith(
            b"a,b,c\r\n"
        ) and path.read_bytes().endswith(b"\r\n")
        with path.open(encoding="utf-8", newline="") as file:
            actual += [
                [value or None for value in record.values()]
                for record in csv.DictReader(file)
            ]
    assert to_row_multiset(actual) == expected

    staged_df, rejected_df = stage_csv(warehouse, output_dir)
    assert (
        to_row_multiset(staged_df.drop("file_name")) == expected
        and rejected_df.isEmpty()
    )


def test_previous_export_is_preserved_on_failure_and_archived_on_overwrite(
    spark, tmp_path
):
    target = tmp_path / "notes.csv"
    target.write_text("earlier")
    with pytest.raises(Exception, match="made to fail"):
        write_csv(
            spark.range(1).select(raise_error("made to fail").alias("a")), str(target)
        )
    assert target.read_text() == "earlier"

    write_csv(make_df(spark, NOTES_TABLE, []), str(target))
    assert [path.read_bytes() for path in target.glob("*.csv")] == [b"a,b,c\r\n"]
    assert [path.read_text() for path in (tmp_path / "_replaced").iterdir()] == [
        "earlier"
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_parses_multiline_fields_with_lf_and_crlf_line_endings(
    warehouse, tmp_path, end
):
    (tmp_path / "in.csv").write_bytes(
        f'c,b,a,"d{end}e"{end}1,"x\ny","3"{end}{end}4,5,"too{end}long"{end}'.encode()
    )
    staged_df, rejected_df = stage_csv(warehouse, tmp_path / "in.csv")
    assert rows(staged_df) == [("in.csv", "3", "x\ny", "1")]
    assert rows(rejected_df) == [("in.csv", 6, f'4,5,"too{end}long"', "too_long", "a")]


def test_read_csv_matches_python_csv_on_random_input_across_splits(
    spark, tmp_path, either_size
):
    rng, buffer = random.Random(1), io.StringIO()
    buffer.write("a,b,c\r\n" + '5" disk,"quoted"tail,"two\nlines"\r\n')
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL) * 1000:
        values = [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 5))
        ]
        csv.writer(buffer, quoting=quoting).writerow(values)
    (tmp_path / "in.csv").write_bytes(buffer.getvalue().encode())
    records = csv.DictReader(io.StringIO(buffer.getvalue(), newline=""))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        actual = to_row_multiset(read_csv(spark, str(tmp_path), NOTES_TABLE))
    assert actual == to_row_multiset(
        [[record[name] or None for name in NOTES_TABLE.columns] for record in records]
    )


def test_stages_wide_file_with_multiline_fields(warehouse, tmp_path):
    extra_columns = ",".join(map(str, range(197)))
    (tmp_path / "in.csv").write_text(
        f'{extra_columns},a,b,c\n{extra_columns},1,"x\ny",3\n'
    )
    staged_df, rejected_df = stage_csv(warehouse, tmp_path / "in.csv")
    assert rows(staged_df) == [("in.csv", "1", "x\ny", "3")] and rejected_df.isEmpty()


def test_unclosed_quote_rejects_only_its_line_in_files_and_line_tables(
    spark, warehouse, tmp_path
):
    lines = [
        "\ufeffa,b,c",
        "1,A\uffffB,x",
        '2,"open,x',
        "3,y,z",
        '4,"p',
        'q",z',
        "too long,,",
        '5,"also open',
    ]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode())
    staged_df, rejected_df = stage_csv(warehouse, tmp_path / "in.csv")
    assert sorted(rows(staged_df.drop("file_name"))) == [
        ("1", "A\uffffB", "x"),
        ("3", "y", "z"),
        ("4", "p\r\nq", "z"),
    ]
    expected_rejects = [(3, "unclosed_quote"), (7, "too_long"), (8, "unclosed_quote")]
    assert sorted(rows(rejected_df.select("line_no", "motif"))) == expected_rejects

    table_export = CsvExport.from_lines(
        make_df(
            spark, CLIENT_LINES, [("in.csv", *line) for line in enumerate(lines, 1)]
        )
    )
    assert to_row_multiset(
        staging.validate_exports(warehouse, {NOTES_TABLE: table_export}).read(
            rejects_table_name(NOTES_TABLE.name)
        )
    ) == to_row_multiset(rejected_df)


def test_reports_hidden_files_skipped_by_spark(warehouse, tmp_path):
    (tmp_path / "in" / "day 2").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", "day 2/.c.csv", "_SUCCESS"):
        (tmp_path / "in" / name).write_text("a,b,c\n1,2,3\n")
    staged_df, rejected_df = stage_csv(warehouse, tmp_path / "in")
    assert staged_df.count() == 1
    assert dict(rows(rejected_df.select("file_name", "motif"))) == dict.fromkeys(
        ["_b.csv", "day 2/.c.csv"], "hidden_file"
    )
