"""Queries that run each operator on a full table from a corpus directory, using standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, greatest, regexp_extract

from tellerstar.llm import (
    decontamination,
    languages,
    neighbours,
    packing,
    pseudonyms,
    quality,
    simhash,
    token_files,
)
from tellerstar.llm.corpus import read_table, repartition_if_small
from tellerstar.llm.tokens import default_vocabulary
from tellerstar.llm.urls import ALLOW, BLOCK, Rule, filter_urls, extract_path
from tellerstar.operators.joins import lookup_join
from tellerstar.session import new_scratch_path

# Spark redacts settings whose names contain "secret" from its logs.
KEY_SETTING = "spark.tellerstar.pseudonyms.secret"
# For experimentation only: anyone can reverse pseudonyms generated with this key.
PUBLIC_TRIAL_KEY = "public trial key"

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def length_bucket_batches(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Pack each document's tokens into batches of similar-length sequences."""
    return packing.pack_documents(
        read_table(spark, corpus_path, "documents"), default_vocabulary()
    )


def orc_token_files(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Write token ids to ORC, then read them back and return each document's position, size and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, corpus_path, "documents"),
        output_path,
        default_vocabulary(),
        end_id=0,
    )
    return token_files.with_checksums(token_files.read_token_files(spark, output_path))


def perplexity_quality(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on the trusted documents."""
    documents, labels = (
        read_table(spark, corpus_path, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(
        documents,
        quality.filter_trusted_labels(labels),
        rejected=quality.filter_rejected_labels(labels),
    )


def feistel_pseudonyms(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Pseudonymise personal identifiers, dates and addresses in the documents."""
    return pseudonyms.pseudonymise(
        repartition_if_small(read_table(spark, corpus_path, "documents")),
        get_pseudonym_key(spark),
    )


def simhash_groups(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_table(spark, corpus_path, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def collision_neighbours(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, corpus_path, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter(col("vec_id") % 50 == 0), vectors, count=5
    )


def cross_parsed_languages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split, and flag the held-out documents."""
    documents = read_table(spark, corpus_path, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = languages.identify_languages(
        documents, languages.train_language_automata(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def host_reputation_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Classify each page using ``URL_RULES``, falling back to host reputation derived from labelled pages."""
    pages = read_table(spark, corpus_path, "pages")
    return filter_urls(
        pages, label_pages(pages, read_table(spark, corpus_path, "labels")), URL_RULES
    )


def benchmark_tiling(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Flag documents that contain most of a benchmark item or a long passage from one, and identify the item."""
    documents, benchmark_items = (
        read_table(spark, corpus_path, name) for name in ("documents", "benchmark")
    )
    return decontamination.screen_documents(documents, benchmark_items)


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(url, bad)`` for pages whose path ends in a labelled ``doc_id``. ``bad`` means low quality or toxic."""
    doc_id = regexp_extract(
        extract_path(col("url")), r"/(\d+)(?:\.html)?/?\z", 1
    ).try_cast("long")
    pages_with_ids = pages.select("url", doc_id.alias("doc_id")).dropna()
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    return lookup_join(
        pages_with_ids, labels.select("doc_id", is_bad.alias("bad")), "doc_id"
    ).select("url", "bad")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, falling back to the public trial key."""
    return spark.conf.get(KEY_SETTING, PUBLIC_TRIAL_KEY)
