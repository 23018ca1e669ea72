"""Filter web pages by allow/block rules and host reputation, using only Spark SQL.

Host reputation is a beta posterior over the host's share of bad pages. The estimate starts from the global
share among labelled pages and is refined by public suffix, registered domain and finally host. Each level
uses its parent's posterior mean as its prior mean and excludes the evidence added at the next level, to avoid
double counting. Prior strength is estimated per level from the observed variance between siblings. It also
caps each child's contribution to its parent, so one very large host cannot dominate its siblings' estimates.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from tellerstar.functions.measures import zero_if_null
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise

ALLOW, BLOCK = "allow", "block"
MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95
# Prior strength in pseudo-counts (pages): minimum, fallback when it cannot be estimated, and maximum.
LEAST_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MOST_STRENGTH = 1000.0

LEVELS = ("site", "domain", "suffix")
# Second-level labels under which many country-code TLDs register domains, as in co.uk.
_SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gouv",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, bad_share, bad_share_bound)`` for each ``(page_id, url)`` row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked
    when its host's share of bad pages exceeds ``max_bad_share`` at the given ``confidence``. See
    :func:`compute_host_reputation` for ``outcomes`` and ``suffixes``.

    A null URL, or one without ``://``, has an empty host and path, matches no rule, and is scored as an unknown
    host. Null and duplicate ids pass through, and other columns are ignored.
    """
    parsed = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    reputation = materialise(
        compute_host_reputation(parsed, outcomes, confidence, suffixes)
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    matched_rule = coalesce(*rule_matches, lit(None).cast("array<string>"))
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return lookup_join(parsed, reputation, "host").select(
        *parsed.columns,
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return ``(host, domain, suffix, bad_share, bad_share_bound)`` for each distinct ``host``, labelled or not.

    ``outcomes`` has a ``url`` and a boolean ``bad`` per labelled page. Rows missing a host or label are dropped,
    and rows are not deduplicated. ``bad_share`` is the posterior mean and ``bad_share_bound`` is its Wilson
    lower bound. With no labelled pages, every share is 0.5. ``suffixes`` lists public suffixes in addition to
    top-level domains and the common country-code suffixes.
    """
    labelled = (
        outcomes.select(extract_host(col("url")).alias("host"), "bad")
        .dropna()
        .filter(col("host") != "")
    )
    host_counts = labelled.groupBy("host").agg(
        count("*").alias("n"), count_if("bad").alias("bad")
    )
    evidence = _with_domain_hierarchy(host_counts, suffixes).withColumn("root", lit(""))
    host_stats = _with_domain_hierarchy(
        materialise(hosts.select("host").distinct()), suffixes
    )
    strengths = {}
    for i, level in enumerate(LEVELS):
        group_keys = [*LEVELS[i:], "root"]
        counts = materialise(
            evidence.groupBy(group_keys).agg(
                F.sum("n").alias("n"), F.sum("bad").alias("bad")
            )
        )
        strengths[level] = estimate_prior_strength(counts, parent=group_keys[1])
        evidence = counts.withColumns(
            _parent_pseudo_counts(col("n"), col("bad"), strengths[level])
        )
        host_stats = lookup_join(
            host_stats,
            counts.select(level, struct("n", "bad").alias(f"of_{level}")),
            level,
            "left",
        )

    level_counts = {
        level: [coalesce(f"of_{level}.{field}", lit(0)) for field in ("n", "bad")]
        for level in LEVELS
    }
    mean = evidence.agg(
        (zero_if_null(F.sum("bad")) + 1) / (zero_if_null(F.sum("n")) + 2)
    ).scalar()
    for level, child in zip_longest(LEVELS[::-1], LEVELS[-2::-1]):
        child_contribution = (
            _parent_pseudo_counts(*level_counts[child], strengths[child])
            if child
            else {"n": 0, "bad": 0}
        )
        n, bad = level_counts[level]
        weight = strengths[level] + n - child_contribution["n"]
        mean = (strengths[level] * mean + bad - child_contribution["bad"]) / weight
    posterior = host_stats.select(
        "host", "domain", "suffix", mean.alias("bad_share"), weight.alias("weight")
    )
    lower_bound = _wilson_lower_bound(col("bad_share"), col("weight"), confidence)
    return posterior.withColumn("bad_share_bound", lower_bound).drop("weight")


def estimate_prior_strength(counts: DataFrame, parent: str) -> float:
    """Estimate beta prior strength, in pages, from ``(n, bad)`` rows by the method of moments (Williams, 1982).

    Greater overdispersion of sibling shares around their parent's share gives a weaker prior.
    """
    n, share = col("n"), col("share")
    parents = counts.groupBy(parent).agg(
        F.sum(n).alias("parent_n"), (F.sum("bad") / F.sum(n)).alias("share")
    )
    siblings = lookup_join(counts, parents, parent).filter(
        (share > 0) & (share < 1) & (n < col("parent_n"))
    )
    dof = 1 - n / col("parent_n")
    overdispersion = (col("bad") - n * share) ** 2 / (n * share * (1 - share)) - dof
    (correlation,) = siblings.agg(
        try_divide(F.sum(overdispersion), F.sum(dof * (n - 1)))
    ).first()
    if correlation is None:
        return DEFAULT_STRENGTH
    return max(LEAST_STRENGTH, 1 / max(correlation, 1 / (MOST_STRENGTH + 1)) - 1)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)


def _with_domain_hierarchy(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without userinfo, port or trailing dot), its registered ``domain`` and its ``suffix``.

    An IP address or single-label hostname is used as its own domain, with an empty suffix.
    """
    suffix_pattern = "".join(f"{re.escape(suffix)}|" for suffix in suffixes)
    domain_pattern = rf"(?:^|\.)([^.]+\.({suffix_pattern}(?:{'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}|[^.\d][^.]*))\z"
    sites = hosts.withColumn(
        "site", regexp_replace("host", r"(?s)^.*@|\.?(?::\d*)?\z", "")
    )
    domain, suffix = (regexp_extract("site", domain_pattern, group) for group in (1, 2))
    return sites.withColumns(
        {"domain": coalesce(nullif(domain, lit("")), "site"), "suffix": suffix}
    )


def _parent_pseudo_counts(n: Column, bad: Column, strength: float) -> dict[str, Column]:
    """Return the pseudo-counts a child contributes to its parent, bounded by ``strength + 1``."""
    discount = (strength + 1) / (strength + n)
    return {"n": n * discount, "bad": bad * discount}


def _wilson_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    z = NormalDist().inv_cdf(confidence)
    margin = z * sqrt(weight * mean * (1 - mean) + z * z / 4)
    return (weight * mean + z * z / 2 - margin) / (weight + z * z)
