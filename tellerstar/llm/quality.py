"""Perplexity-based quality filtering using a language model trained on trusted text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from tellerstar.llm import kneser_ney
from tellerstar.llm.corpus import filter_by_ids, exclude_ids
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise, materialise_and_clean_up

# Fallback settings, used only when a language's labels do not determine a cutoff.
QUANTILE = 0.99
SLACK = 2.0
# Bin width, in nats, of the histogram of all documents used to compute quantiles.
BIN_WIDTH_NATS = 0.001


def evaluate_quality(
    documents: DataFrame,
    trusted: DataFrame,
    quantile: float = QUANTILE,
    slack: float = SLACK,
    order: int = kneser_ney.ORDER,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, lang, n_tokens, perplexity, cutoff, keep)`` for each id in ``(doc_id, text, lang)``.

    ``trusted`` and ``rejected`` list the ``doc_id`` of good and bad documents; an id in both counts as good.
    All good documents are used both to train a single Kneser-Ney model and to calibrate the cutoffs. Perplexity is
    biased low on training data, so good documents are scored leave-one-out, with their own counts subtracted.
    A language's ``cutoff`` is the lowest quantile of its good documents that minimises misclassifications of its
    labelled documents. Small samples underestimate the perplexity that good text can reach, so the cutoff is then
    raised by ``1 / (1 + sqrt(n))`` of the gap to the next bad document, where ``n`` is the number of good ones.

    If no bad document scores higher, the cutoff is ``slack`` times the ``quantile`` of the good documents, or
    ``slack`` times the language's median if it has no good documents. The cutoff is inclusive.

    A null ``lang`` is treated as a separate language. Null texts and texts without tokens are not kept. Rows that
    share an id, including null, form one document with their minimum ``lang``. Other columns are ignored.
    """
    trusted_ids = materialise(
        trusted.select(col("doc_id").cast("long")).dropna().distinct()
    )
    scores = materialise_and_clean_up(
        documents.sparkSession,
        partial(_score_leave_one_out, documents, trusted_ids, order),
    )

    doc_metadata = documents.groupBy(col("doc_id").cast("long").alias("id")).agg(
        F.min("lang").alias("lang"), count("*").alias("n_rows")
    )
    labels = trusted_ids.withColumn("is_good", lit(True))
    if rejected is not None:
        rejected_ids = (
            rejected.select(col("doc_id").cast("long"))
            .distinct()
            .join(trusted_ids, "doc_id", "left_anti")
        )
        labels = labels.unionByName(rejected_ids.withColumn("is_good", lit(False)))
    scored = scores.join(doc_metadata, col("doc_id").eqNullSafe(col("id"))).join(
        labels, "doc_id", "left"
    )
    scored = materialise(scored.drop("id")).withColumn("language", array("lang"))

    with_cutoffs = lookup_join(
        scored,
        materialise(_compute_cutoffs(scored.filter(_has_tokens()), quantile, slack)),
        "language",
        "left",
    )
    keep = _has_tokens() & (col("perplexity") <= col("cutoff"))
    return with_cutoffs.select(
        "doc_id", "lang", "n_tokens", "perplexity", "cutoff", keep.alias("keep")
    )


def drop_low_quality(documents: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, unchanged."""
    return exclude_ids(
        documents, evaluate_quality(documents, trusted, **options).filter(~col("keep"))
    )


def filter_trusted_labels(labels: DataFrame) -> DataFrame:
    """Return the ``(doc_id, quality, toxic)`` rows labelled high quality and not flagged as toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))


def filter_rejected_labels(labels: DataFrame) -> DataFrame:
    """Return the ``(doc_id, quality)`` rows labelled low quality. Toxicity is ignored, as toxic text can be fluent."""
    return labels.filter(col("quality") == 0)


def _score_leave_one_out(
    documents: DataFrame, trusted: DataFrame, order: int
) -> DataFrame:
    """Compute each document's perplexity under a model trained on all trusted documents except itself."""
    texts = documents.select("doc_id", "text")
    return kneser_ney.compute_perplexities(
        texts, kneser_ney.train(filter_by_ids(texts, trusted), order), seen=trusted
    )


def _has_tokens() -> Column:
    """Check whether a document has tokens other than each row's end marker."""
    return col("n_tokens") > col("n_rows")


def _compute_cutoffs(scored: DataFrame, quantile: float, slack: float) -> DataFrame:
    histogram = scored.groupBy(
        "language", ceil(log("perplexity") / BIN_WIDTH_NATS).alias("bin")
    ).agg(
        count_if("is_good").alias("good"),
        count_if(~col("is_good")).alias("bad"),
        count("*").alias("all"),
    )
    language_window = Window.partitionBy("language")
    cumulative_window = language_window.orderBy("bin")
    higher_bins_window = language_window.orderBy(desc("bin")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def cumulative_share(column: str) -> Column:
        return try_divide(
            F.sum(column).over(cumulative_window), F.sum(column).over(language_window)
        ).alias(f"{column}_share")

    def quantile_bin(column: str, min_share: float) -> Column:
        return F.min(when(col(f"{column}_share") >= min_share, col("bin")))

    n_good = F.sum("good").over(language_window)
    n_misclassified = (
        n_good
        - F.sum("good").over(cumulative_window)
        + F.sum("bad").over(cumulative_window)
    )
    gap = F.min(when(col("bad") > 0, col("bin"))).over(higher_bins_window) - col("bin")
    candidate = struct(
        n_misclassified.alias("mistakes"),
        "bin",
        (col("bin") + gap / (1 + sqrt(n_good))).alias("edge"),
    )
    bin_stats = histogram.select(
        "language",
        "bin",
        cumulative_share("good"),
        cumulative_share("all"),
        when(col("good") > 0, candidate).alias("choice"),
    )
    label_cutoff = exp(F.min("choice")["edge"] * BIN_WIDTH_NATS)
    fallback_cutoff = slack * exp(
        coalesce(quantile_bin("good", quantile), quantile_bin("all", 0.5))
        * BIN_WIDTH_NATS
    )
    return bin_stats.groupBy("language").agg(
        coalesce(label_cutoff, fallback_cutoff).alias("cutoff")
    )
