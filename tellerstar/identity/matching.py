"""Probabilistic record linkage for dirty client records, using an unsupervised Fellegi-Sunter model.

Comparing two records on six fields gives 64 possible agreement patterns, and the model needs only the
pair count for each. These counts are derived from group sizes: n records that share a set of fields form
n(n-1)/2 pairs agreeing on at least that set. The model is thus trained on all pairs without generating them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    getbit,
    greatest,
    least,
    lit,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)

from tellerstar.functions.parsing import parse_date, parse_id
from tellerstar.functions.standardise import (
    clean_email,
    empty_to_null,
    phone_digits,
    plain_letters,
)
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.joins import flag_matched, lookup_join
from tellerstar.operators.ordered import first_per_key
from tellerstar.operators.pairs import generate_member_pairs
from tellerstar.operators.sizing import materialise, materialise_if_large

# Sentinel value the CRM uses for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)

# Normaliser applied to each field before comparison. Nulls never count as an agreement.
MATCH_FIELDS = {
    "nom": plain_letters,
    "prenom": plain_letters,
    "date_naissance": lambda text: nullif(
        parse_date(text), lit(UNKNOWN_BIRTH_DATE)
    ).cast("string"),
    "email": clean_email,
    "telephone": phone_digits,
    "ville": plain_letters,
}

# An agreement pattern is a bitmask with bit i set if field i agrees. This matrix has one row of bits per pattern.
_AGREEMENT_MATRIX = (
    np.arange(2 ** len(MATCH_FIELDS))[:, None] >> np.arange(len(MATCH_FIELDS))
) & 1 == 1


@dataclass(frozen=True)
class MatchModel:
    """The prior match probability and per-field agreement probabilities for matches (m) and non-matches (u)."""

    match_share: float
    same_person: np.ndarray
    different_persons: np.ndarray

    @classmethod
    def fit(cls, pair_counts: np.ndarray, num_iterations: int = 200) -> MatchModel:
        """Fit the model by expectation-maximisation on the pair counts per agreement pattern.

        Pairs that agree on most fields are initialised as matches. Pseudocounts keep every probability
        away from 0 and 1, and m is floored at u so that agreeing on a field never counts against a match.
        """
        match_probs = (_AGREEMENT_MATRIX.mean(axis=1) > 0.5).astype(float)
        for _ in range(num_iterations):
            matches = pair_counts * match_probs
            non_matches = pair_counts * (1 - match_probs)
            u_probs = (non_matches @ _AGREEMENT_MATRIX + 0.1) / (non_matches.sum() + 10)
            m_probs = np.maximum(
                (matches @ _AGREEMENT_MATRIX + 9) / (matches.sum() + 10), u_probs
            )
            model = cls(
                (matches.sum() + 0.1) / (pair_counts.sum() + 10), m_probs, u_probs
            )
            match_probs = model.probabilities
        return model

    @property
    def weights(self) -> np.ndarray:
        """The match weight (log2 likelihood ratio) for each agreement pattern."""
        agreement_ratios = self.same_person / self.different_persons
        disagreement_ratios = (1 - self.same_person) / (1 - self.different_persons)
        return np.log2(
            np.where(_AGREEMENT_MATRIX, agreement_ratios, disagreement_ratios)
        ).sum(axis=1)

    @property
    def probabilities(self) -> np.ndarray:
        """The posterior match probability for each agreement pattern."""
        return 1 / (
            1 + (1 - self.match_share) / self.match_share * np.exp2(-self.weights)
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add agreement flags, ``poids`` and ``probabilite`` to pairs of normalised ``left`` and ``right`` structs."""
        agreements = {
            f"meme_{name}": flag
            for name, flag in zip(MATCH_FIELDS, _field_agreement_flags())
        }
        pattern = _to_bitmask(_field_agreement_flags())
        weight = get(lit(self.weights.tolist()), pattern)
        probability = get(lit(self.probabilities.tolist()), pattern)
        return pairs.withColumns(
            {**agreements, "poids": weight, "probabilite": probability}
        )


def normalise_records(staged_clients: DataFrame) -> DataFrame:
    """Normalise the match fields, drop records with invalid ids, deduplicate, and add a ``record`` hash key."""
    fields = (
        empty_to_null(normalise(col(name))).alias(name)
        for name, normalise in MATCH_FIELDS.items()
    )
    records = staged_clients.select(
        parse_id(col("client_id")).alias("client_id"), *fields
    ).dropna(subset="client_id")
    return records.distinct().withColumn("record", xxhash64(to_json(struct("*"))))


def count_pairs_by_pattern(records: DataFrame) -> np.ndarray:
    """Count all record pairs by their exact agreement pattern."""
    size = col("count").cast("decimal(18,0)")
    blocks = (
        _build_blocking_keys(records, range(len(_AGREEMENT_MATRIX)))
        .groupBy("pattern", "values")
        .count()
    )
    ordered_pair_counts = dict(
        blocks.groupBy("pattern").agg(F.sum(size * (size - 1))).collect()
    )
    pair_counts = [
        int(ordered_pair_counts.get(pattern, 0)) // 2
        for pattern in range(len(_AGREEMENT_MATRIX))
    ]
    # Use inclusion-exclusion to convert counts for "at least these fields" to "exactly these fields".
    for field_index in range(len(MATCH_FIELDS)):
        for pattern in np.flatnonzero(~_AGREEMENT_MATRIX[:, field_index]):
            pair_counts[pattern] -= pair_counts[pattern | 1 << field_index]
    return np.array(pair_counts, dtype=float).clip(min=0)


def compute_match_probabilities(
    staged_clients: DataFrame, min_probability: float = 0.01, fold_copies: bool = False
) -> DataFrame:
    """Return client id pairs with a match probability of at least ``min_probability``, and their agreement flags.

    An id may have several records, so each id pair is scored by its best-matching record pair. With
    ``fold_copies``, ids with identical match fields are paired only with the smallest of them, which
    represents the group in all other comparisons; n exact duplicates then produce n - 1 pairs.
    """
    records = materialise(
        _nullify_unique_contacts(materialise(normalise_records(staged_clients)))
    )
    model = MatchModel.fit(count_pairs_by_pattern(records))
    duplicate_pairs = []
    if fold_copies:
        canonical = materialise(
            first_per_key(records, list(MATCH_FIELDS), ["client_id"])
        )
        duplicate_pairs.append(
            lookup_join(
                _key_by_content(records, "left"),
                _key_by_content(canonical, "right"),
                "content",
            ).drop("content")
        )
        records = canonical
    pairs = union_by_name(
        [
            *duplicate_pairs,
            _find_candidate_pairs(
                records, _find_minimal_patterns(model.probabilities >= min_probability)
            ),
        ]
    )

    id_columns = ("left.client_id", "right.client_id")
    with_ids = pairs.withColumns(
        {"client_id_a": least(*id_columns), "client_id_b": greatest(*id_columns)}
    )
    scored = model.score(
        with_ids.filter(col("client_id_a") != col("client_id_b"))
    ).drop(*pairs.columns)
    sort_order = [desc("poids"), *(f"meme_{name}" for name in MATCH_FIELDS)]
    matches = scored.filter(col("probabilite") >= min_probability)
    return first_per_key(matches, ["client_id_a", "client_id_b"], sort_order)


def _find_minimal_patterns(meets_threshold: np.ndarray) -> list[int]:
    """Return the patterns that meet the threshold and have no proper subset that also does.

    An extra agreement never lowers the match probability, so these and their supersets are the eligible patterns.
    """
    eligible = np.flatnonzero(meets_threshold).tolist()
    return [
        pattern
        for pattern in eligible
        if not any(other != pattern and other & pattern == other for other in eligible)
    ]


def _find_candidate_pairs(records: DataFrame, patterns: Sequence[int]) -> DataFrame:
    """Return the unique ``(left, right)`` record pairs that agree on all fields of at least one pattern."""
    blocking_keys = _build_blocking_keys(records, patterns).select(
        "record", struct("pattern", "values").alias("group")
    )
    shared_keys = materialise(
        blocking_keys.groupBy("group").count().filter(col("count") > 1).select("group")
    )
    details = records.select(
        "record", struct("client_id", *MATCH_FIELDS).alias("member")
    )
    members = materialise(
        lookup_join(blocking_keys, shared_keys, "group", "left_semi")
        .join(details, "record")
        .drop("record")
    )
    pairs = generate_member_pairs(
        members, shared_keys.withColumn("other", col("group"))
    )

    # A pair is generated once per pattern it satisfies. Deduplicate by keeping only the first such pattern.
    agreement_mask = col("shown")
    first_pattern = coalesce(
        *(
            when(agreement_mask.bitwiseAND(pattern) == pattern, pattern)
            for pattern in patterns
        ),
        lit(-1),
    )
    with_mask = pairs.withColumn("shown", _to_bitmask(_field_agreement_flags()))
    return with_mask.filter(first_pattern == col("group.pattern")).select(
        "left", "right"
    )


def _key_by_content(records: DataFrame, side: str) -> DataFrame:
    return records.select(
        struct(*MATCH_FIELDS).alias("content"),
        struct("client_id", *MATCH_FIELDS).alias(side),
    )


def _field_agreement_flags() -> list[Column]:
    return [
        (col("left")[name] == col("right")[name]).eqNullSafe(True)
        for name in MATCH_FIELDS
    ]


def _nullify_unique_contacts(records: DataFrame) -> DataFrame:
    """Set emails and phone numbers that appear in only one record to null.

    This leaves agreements unchanged but eliminates most blocking keys for most records.
    """
    pruned = records
    for name in ("email", "telephone"):
        shared_values = materialise_if_large(
            records.groupBy(name).count().filter(col("count") > 1).select(name)
        )
        pruned = flag_matched(pruned, shared_values, "is_shared").withColumn(
            name, when(col("is_shared"), col(name))
        )
        pruned = pruned.drop("is_shared")
    return pruned


def _build_blocking_keys(records: DataFrame, patterns: Sequence[int]) -> DataFrame:
    """Return ``(record, pattern, values)`` rows hashing each pattern's fields, skipping those with a null field."""
    pattern = col("pattern")
    hashed = records.select(
        "record",
        _to_bitmask([col(name).isNotNull() for name in MATCH_FIELDS]).alias("present"),
        *(xxhash64(name).alias(name) for name in MATCH_FIELDS),
    )
    blocking_key = xxhash64(
        *(
            when(getbit(pattern, lit(i)) == 1, col(name))
            for i, name in enumerate(MATCH_FIELDS)
        )
    )
    return (
        hashed.withColumn("pattern", explode(lit(list(patterns)).cast("array<int>")))
        .filter(pattern.bitwiseAND(col("present")) == pattern)
        .select("record", "pattern", blocking_key.alias("values"))
    )


def _to_bitmask(flags: Sequence[Column]) -> Column:
    return sum(flag.cast("int") * 2**i for i, flag in enumerate(flags))
