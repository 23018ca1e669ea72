"""Column-level cleaning and standardisation rules."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

from tellerstar.functions.parsing import parse_amount, parse_fee
from tellerstar.schema import FEE_TYPE

# The spellings that the CRM uses for each gender.
GENDER_SPELLINGS = {
    "Homme": ("Homme", "H", "M", "Masculin", "Male"),
    "Femme": ("Femme", "F", "Feminin", "Female"),
}

# Basic email format check: an @ with a dot somewhere after it.
EMAIL_LIKE_PATTERN = "%@%.%"

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"


def _capitalise(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def title_case(text: Column) -> Column:
    """Capitalise each alphanumeric token. Unlike ``initcap``, this handles ``Jean-Pierre`` and ``D'Arc``."""
    tokens = regexp_extract_all(text, lit(f"{_WORD_PATTERN}|{_SEPARATOR_PATTERN}"), 0)
    capitalised = transform(
        tokens,
        lambda token: when(token.rlike(_SEPARATOR_PATTERN), token).otherwise(
            _capitalise(token)
        ),
    )
    return when(text.rlike(_SEPARATOR_PATTERN), array_join(capitalised, "")).otherwise(
        _capitalise(text)
    )


def clean_name(text: Column) -> Column:
    """Trim and title-case a person or place name."""
    return title_case(trim(text))


def clean_gender(text: Column) -> Column:
    """Map known spellings to ``Homme`` or ``Femme`` by exact match, and anything else to null."""
    return coalesce(
        *(
            when(text.isin(*spellings), gender)
            for gender, spellings in GENDER_SPELLINGS.items()
        )
    )


def clean_email(text: Column) -> Column:
    """Trim and lowercase an email, or return null if it fails the basic format check."""
    return when(text.like(EMAIL_LIKE_PATTERN), lower(trim(text)))


def clean_amount(text: Column) -> Column:
    """Return the absolute amount. The transaction type sets the direction, so a minus sign is a data entry error."""
    return F.abs(parse_amount(text))


def clean_fee(text: Column) -> Column:
    """Parse a fee, returning 0.00 if missing and null if malformed. Negative fees are refunds and are preserved."""
    return when(text != "", parse_fee(text)).otherwise(lit(0).cast(FEE_TYPE))


def plain_letters(text: Column) -> Column:
    """Normalise a name for matching: lowercase it and strip non-alphanumeric characters and Latin accents."""
    accented = "".join(map(chr, range(ord("à"), ord("ž") + 1)))
    unaccented = "".join(unicodedata.normalize("NFD", letter)[0] for letter in accented)
    return translate(
        regexp_replace(lower(text), _SEPARATOR_PATTERN, ""), accented, unaccented
    )


def phone_digits(text: Column) -> Column:
    """Strip non-digit characters from a phone number."""
    return regexp_replace(text, "[^0-9]+", "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))
