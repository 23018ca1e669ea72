"""Build training batches from raw documents: quality filtering, deduplication, decontamination, pseudonymisation, packing.

Each stage takes the session, the previous stage's output, and the corpus directory, which also contains
``labels`` and ``benchmark``. All stages but the last preserve the input columns, including extra ones, and an
empty input produces an empty result. See the operators' docstrings for how nulls, ties and duplicates are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tellerstar.llm import decontamination, packing, pseudonyms, quality, simhash
from tellerstar.llm.corpus import read_table
from tellerstar.llm.queries import get_pseudonym_key
from tellerstar.llm.tokens import default_vocabulary
from tellerstar.session import build_session, new_scratch_path, work_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank, or above the perplexity threshold derived from their language's labels."""
    labels = read_table(spark, sf_dir, "labels")
    return quality.drop_low_quality(
        docs,
        quality.filter_trusted_labels(labels),
        rejected=quality.filter_rejected_labels(labels),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing half of a benchmark item or 13 consecutive words of one. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving every row and the length of each text."""
    return pseudonyms.pseudonymise(docs, get_pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into batches, returning one row per sequence."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pseudonyms", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes Parquet to its own subdirectory of ``output_dir`` or a scratch path."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_path = f"{output_dir}/{name}"
        with work_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a corpus into batches for training.")
    parser.add_argument(
        "corpus",
        help="the folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new folder for each stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
