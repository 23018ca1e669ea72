"""DuckDB SQL equivalents of the column expressions, used in the reference SQL that queries are tested against."""

from __future__ import annotations


def trim_sql(text: str) -> str:
    return f"trim({text}, ' ')"


def id_of(text: str) -> str:
    return f"CASE WHEN regexp_full_match({trim_sql(text)}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def parse_date_sql(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN TRY_CAST({text} AS DATE) END"


def money_of(text: str, digits: int = 12) -> str:
    value = f"TRY_CAST(TRY_CAST({text} AS DECIMAL(18, 2)) AS DECIMAL({digits}, 2))"
    return f"CASE WHEN regexp_full_match({trim_sql(text)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN {value} END"


def fee_of(text: str) -> str:
    return f"CASE WHEN coalesce({text}, '') = '' THEN 0::DECIMAL(8, 2) ELSE {money_of(text, 8)} END"


def standardise_name_sql(text: str) -> str:
    tokens = rf"regexp_extract_all({trim_sql(text)}, '[\p{{L}}\p{{Nd}}]+|[^\p{{L}}\p{{Nd}}]+')"
    capitalised = r"CASE WHEN regexp_matches(run, '^[\p{L}\p{Nd}]') THEN upper(run[1]) || lower(run[2:]) ELSE run END"
    return f"CASE WHEN {trim_sql(text)} = '' THEN '' ELSE array_to_string([{capitalised} FOR run IN {tokens}], '') END"


def rounded_divide_sql(dividend: str, divisor: str, digits: int) -> str:
    """Build SQL for exact division to two decimals, rounding half away from zero. DuckDB's ``/`` uses floats."""
    cents = f"((abs({dividend}) * 200)::HUGEINT + {divisor}) // (2 * {divisor})"
    return (
        f"((sign({dividend}) * ({cents}))::DECIMAL(18, 0) * 0.01)::DECIMAL({digits}, 2)"
    )


def mean_sql(amount: str) -> str:
    return rounded_divide_sql(f"sum({amount})", f"count({amount})", 12)


def percentage_sql(numerator: str, denominator: str) -> str:
    return rounded_divide_sql(f"100 * {numerator}", denominator, 5)


def total_sql(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(22, 2)"


def count_if_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"
