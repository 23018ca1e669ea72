"""Format-preserving pseudonymisation of PII (identifiers, dates and addresses) in pure Spark SQL.

Each value that passes validation is encoded as an array of symbols, each with its own radix. A keyed Feistel
network permutes the array, and the result is rendered in the original format with recomputed check digits.
The mapping is deterministic across documents regardless of spacing, collision-free, and reversible by anyone
who holds the key.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    expr,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    month,
    pmod,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_char,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tellerstar.llm.expressions import let

FEISTEL_ROUNDS = 10

# Maps a value's symbols and their radices to the permuted symbols.
Permute = Callable[[Column, Column], Column]

# Each character is replaced by one from the same alphabet.
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
# The years 1900 to 2099 span 73,049 days, which factors exactly as 17 * 4,297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# Maps a prefix regex to its date format. Ambiguous dates are parsed as day-first.
_DATE_FORMATS = {
    r"^\d{4}-": "yyyy-MM-dd",
    r"^\d{4}/": "yyyy/MM/dd",
    r"^\d\d/": "dd/MM/yyyy",
    r"^\d\d\.": "dd.MM.yyyy",
    r"^\d\d-": "dd-MM-yyyy",
}
# International calling codes: try the one-digit and two-digit codes, then fall back to three digits.
_CALLING_CODE_PATTERN = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)


@dataclass(frozen=True)
class PiiFormat:
    """A PII type's regex and its pseudonym function, which returns null for values that fail validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permute], Column]


def feistel_permute(
    symbols: Column, radices: Column, secret: Column, undo: bool = False
) -> Column:
    """Apply a permutation keyed by ``secret`` over arrays whose i-th symbol is less than the i-th radix.

    The Feistel halves are the even and odd indices. Each round hashes one half with the secret and adds the
    result to the other half, element-wise and modulo the radix. ``undo`` applies the inverse permutation.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(
            state["symbols"], lambda _, index: (index + round_index) % 2 == 1
        )
        inputs = [
            part.cast("string") for part in (round_index, state["radices"], fixed_half)
        ]
        digest = sha2(concat_ws("|", secret, *inputs), 256)

        def shift_symbols(round_digest: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                radix = get(state["radices"], index)
                shift = when(
                    (index + round_index) % 2 == 0,
                    pmod(xxhash64(index, round_digest), radix),
                ).otherwise(0)
                return pmod(symbol - shift if undo else symbol + shift, radix).cast(
                    "int"
                )

            return transform(state["symbols"], shift_symbol)

        return struct(
            let(digest, shift_symbols).alias("symbols"),
            state["radices"].alias("radices"),
        )

    rounds = list(range(FEISTEL_ROUNDS))
    initial_state = struct(symbols, radices).cast(
        "struct<symbols array<int>, radices array<int>>"
    )
    return aggregate(lit(rounds[::-1] if undo else rounds), initial_state, apply_round)[
        "symbols"
    ]


def _pseudonymise_email(value: Column, permute: Permute) -> Column:
    """Pseudonymise the local part of an email address, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(
        _permute_characters(local_part, permute, _ALPHABETS), lit("@"), domain
    )


def _pseudonymise_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymise an IBAN, preserving the country code and any letters."""

    def mod97(account: Column, prefix: Column) -> Column:
        def update_remainder(acc: Column, character: Column) -> Column:
            return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

        return aggregate(
            _extract_matches(concat(account, prefix), "[0-9A-Z]"),
            lit(0),
            update_remainder,
        )

    def build_iban(account: Column) -> Column:
        check_digits = 98 - mod97(account, concat(country, lit("00")))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    country = left(value, lit(2))
    account = substr(value, lit(5))
    return when(
        build_iban(account) == value,
        let(_permute_characters(account, permute), build_iban),
    )


def _pseudonymise_card(value: Column, permute: Permute) -> Column:
    """Pseudonymise a card number, preserving the first digit, which identifies the card network."""

    def append_luhn_digit(payload: Column) -> Column:
        digits = reverse(_extract_matches(payload, r"\d").cast("array<int>"))
        weighted = transform(digits, lambda digit, index: digit * (2 - index % 2))
        total = aggregate(
            weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    network = left(value, lit(1))
    middle = substr(value, lit(2), length(value) - 2)
    is_valid = append_luhn_digit(concat(network, middle)) == value
    return when(
        is_valid,
        let(concat(network, _permute_characters(middle, permute)), append_luhn_digit),
    )


def _pseudonymise_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymise a phone number, preserving the calling code so the number maps the same with or without it."""
    code = regexp_extract(value, _CALLING_CODE_PATTERN, 0)
    number = regexp_replace(value, _CALLING_CODE_PATTERN, "")
    return when(
        regexp_count(value, lit(r"\d")).between(8, 15),
        concat(code, _permute_characters(number, permute)),
    )


def _pseudonymise_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymise an SSN. Valid areas are 1 to 899, excluding 666; group and serial numbers start at 1."""

    def format_ssn(permuted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    def permute_parts(parts: Column) -> Column:
        symbols = array(
            parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
        )
        is_valid = (array_min(parts) > 0) & (parts[0] < 900) & (parts[0] != 666)
        return when(is_valid, let(permute(symbols, lit([898, 99, 9999])), format_ssn))

    return let(split(value, "-").cast("array<int>"), permute_parts)


def _pseudonymise_ip_address(value: Column, permute: Permute) -> Column:
    """Pseudonymise an IPv4 address. Each octet keeps its digit count and stays below 256."""

    def permute_octets(octets: Column) -> Column:
        offsets = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        symbols = permute(
            zip_with(octets, offsets, lambda octet, offset: octet - offset), radices
        )
        new_octets = zip_with(
            symbols, offsets, lambda symbol, offset: (symbol + offset).cast("string")
        )
        return when(array_max(octets) < 256, array_join(new_octets, "."))

    return let(split(value, r"\.").cast("array<int>"), permute_octets)


def _pseudonymise_date(value: Column, permute: Permute) -> Column:
    """Map a valid date to another valid date, consistently across date formats."""
    first_day = lit(_FIRST_DAY)
    low_radix = _DAY_RADICES[1]

    def parse_day_offset(parts: Column) -> Column:
        iso_parts = when(length(parts[0]) == 4, parts).otherwise(reverse(parts))
        return datediff(array_join(iso_parts, "-").try_cast("date"), first_day)

    def format_date(permuted: Column) -> Column:
        day = date_add(first_day, permuted[0] * low_radix + permuted[1]).cast(
            "timestamp_ntz"
        )
        return coalesce(
            *(
                when(value.rlike(prefix), to_char(day, lit(fmt)))
                for prefix, fmt in _DATE_FORMATS.items()
            )
        )

    def permute_day_offset(day_offset: Column) -> Column:
        symbols = array(floor(day_offset / low_radix), day_offset % low_radix)
        return when(
            day_offset.isNotNull(),
            let(permute(symbols, lit(list(_DAY_RADICES))), format_date),
        )

    return let(let(split(value, "[-/.]"), parse_day_offset), permute_day_offset)


def _pseudonymise_month_first_date(value: Column, permute: Permute) -> Column:
    """Map a date after the 12th of the month, e.g. 12/25/2024, to another such date. Leap days map to leap days."""
    non_leap_dates = sequence(lit(date(2001, 1, 1)), lit(date(2001, 12, 31)))
    unambiguous_dates = F.filter(non_leap_dates, lambda day: dayofmonth(day) > 12)
    month_day = left(value, lit(5))
    year_offset = right(value, lit(4)).cast("int") - _FIRST_DAY.year

    def format_month_day(day: Column) -> Column:
        return format_string("%02d/%02d", month(day), dayofmonth(day))

    def permute_date(month_days: Column, first_year: int, step: int) -> Column:
        def format_date(permuted: Column) -> Column:
            return format_string(
                "%s/%d",
                get(month_days, permuted[0]),
                _FIRST_DAY.year + first_year + step * permuted[1],
            )

        day_index = array_position(month_days, month_day) - 1
        n_years = len(range(first_year, 200, step))
        is_valid = (
            (day_index >= 0) & (year_offset >= first_year) & (year_offset % step == 0)
        )
        symbols = array(day_index, (year_offset - first_year) / step)
        radices = array(size(month_days), lit(n_years))
        return when(is_valid, let(permute(symbols, radices), format_date))

    non_leap_pseudonym = let(
        transform(unambiguous_dates, format_month_day),
        lambda month_days: permute_date(month_days, first_year=0, step=1),
    )
    return coalesce(
        non_leap_pseudonym, permute_date(lit(["02/29"]), first_year=4, step=4)
    )


def _with_token_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds so it does not match inside a longer word or number."""
    return rf"(?<![0-9A-Za-z])(?<!\d[.-])(?:{pattern})(?![0-9A-Za-z]|[.-]\d)"


_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_US_PHONE_PATTERN = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+\d{8,15}|\+\d{1,3}(?:[ .-](?:\d{1,8}|\(\d{1,4}\))){1,5}"
)
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        _with_token_boundaries(
            r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){1,6} [0-9A-Z]{0,3}\d)"
        ),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        _with_token_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymise_card,
    ),
    PiiFormat(
        "ip_address",
        _with_token_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "social_security",
        _with_token_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "month_first_date",
        _with_token_boundaries(rf"\d\d/(?:1[3-9]|[23]\d)/{_YEAR}"),
        _pseudonymise_month_first_date,
    ),
    PiiFormat(
        "date",
        _with_token_boundaries(
            rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d|\d\d(?:/\d\d/|\.\d\d\.|-\d\d-){_YEAR}"
        ),
        _pseudonymise_date,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(f"{_US_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}"),
        _pseudonymise_phone,
    ),
)


def pseudonymise(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace each valid PII value in ``text`` with a pseudonym of the same length.

    Everything else is unchanged, including values that fail validation and null or empty texts. Rows are
    processed independently, so duplicate rows stay identical and no shuffle is needed. The key appears in the
    query plan, so treat event logs as being as sensitive as the key.
    """
    return documents.withColumn(
        "text", _replace_pii(col("text"), key, formats, undo=False)
    )


def depseudonymise(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Restore the original values replaced by :func:`pseudonymise`."""
    return documents.withColumn(
        "text", _replace_pii(col("text"), key, formats, undo=True)
    )


def _replace_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], undo: bool
) -> Column:
    if not key:
        raise ValueError("the key must not be empty")
    pii_pattern = "|".join(fmt.pattern for fmt in formats)

    def replace_value(fmt: PiiFormat, value: Column) -> Column:
        secret = sha2(lit(f"{fmt.name}|{key}"), 256)
        replacement = fmt.pseudonym(
            value,
            lambda symbols, radices: feistel_permute(symbols, radices, secret, undo),
        )
        return when(value.rlike(rf"\A(?:{fmt.pattern})\z"), replacement)

    def rewrite_line(line: Column) -> Column:
        values = transform(
            _extract_matches(line, pii_pattern),
            lambda v: coalesce(*(replace_value(fmt, v) for fmt in formats), v),
        )
        return when(
            _may_contain_pii(line), _interleave(split(line, pii_pattern), values)
        ).otherwise(line)

    # Process line by line: matches never span lines, and most lines can skip the full regex.
    lines = transform(split(text, "\n"), rewrite_line)
    return when(_may_contain_pii(text), array_join(lines, "\n")).otherwise(text)


def _permute_characters(
    text: Column, permute: Permute, alphabets: Sequence[str] = (string.digits,)
) -> Column:
    """Jointly permute the characters of ``text`` found in ``alphabets``, preserving case and all other characters."""
    charset = "".join(alphabets)
    char_pattern = f"[{charset}{charset.upper()}]"
    radices = [len(alphabet) for alphabet in alphabets for _ in alphabet]
    offsets = [charset.index(alphabet) for alphabet in alphabets for _ in alphabet]

    def look_up(indices: Column, table: list[int]) -> Column:
        lookup_array = expr(f"array({', '.join(map(str, table))})")
        return transform(indices, lambda index: get(lookup_array, index))

    def permute_indices(indices: Column) -> Column:
        symbols = zip_with(
            indices, look_up(indices, offsets), lambda index, offset: index - offset
        )
        return zip_with(
            permute(symbols, look_up(indices, radices)),
            look_up(indices, offsets),
            lambda a, b: a + b,
        )

    def decode_with_case(original: Column, index: Column) -> Column:
        replacement = substr(lit(charset), index + 1, lit(1))
        return when(original == lower(original), replacement).otherwise(
            upper(replacement)
        )

    def replace_characters(characters: Column) -> Column:
        indices = transform(
            characters, lambda character: position(lower(character), lit(charset)) - 1
        )
        return zip_with(characters, let(indices, permute_indices), decode_with_case)

    return _interleave(
        split(text, char_pattern),
        let(_extract_matches(text, char_pattern), replace_characters),
    )


def _may_contain_pii(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _interleave(segments: Column, values: Column) -> Column:
    """Concatenate ``segments``, inserting the corresponding value after each one except the last."""
    return array_join(
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
        "",
    )
