"""Column expressions for the CSV dialect: comma-delimited, quotes escaped by doubling, no whitespace trimming.

A quote opens a quoted value only at the start of a field, and backslashes are not escape characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"({_QUOTED_CONTENT_PATTERN})"|(?!"))([^,]*+)'
_STRICT_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^,"]*+)'


def split_fields(record: Column) -> Column:
    """Split a record into an array of field values. Text after a closing quote is preserved."""
    quoted, unquoted = (
        regexp_extract_all(
            concat(record, lit(",")), lit(rf"\G{_FIELD_PATTERN},"), group
        )
        for group in (1, 2)
    )
    values = zip_with(
        quoted,
        unquoted,
        lambda content, suffix: concat(replace(content, lit('""'), lit('"')), suffix),
    )
    return when(record.contains('"'), values).otherwise(split(record, ","))


def leaves_quote_open(line: Column) -> Column:
    """Check whether a line, parsed as the start of a record, ends inside a quoted value."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def closes_quote(line: Column) -> Column:
    """Check whether a line starting inside a quoted value closes it and is a well-formed end of a record."""
    return line.contains('"') & line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_STRICT_FIELD_PATTERN})*+\z'
    )


def keeps_quote_open(line: Column) -> Column:
    """Check whether a line starting inside a quoted value closes it correctly and ends inside another."""
    return line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}",(?:{_STRICT_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def format_record(columns: Sequence[str]) -> Column:
    """Format the columns as one CSV record. Nulls and empty strings both become empty fields."""

    def format_field(name: str) -> Column:
        text = coalesce(col(name).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, columns))
