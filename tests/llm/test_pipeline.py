"""Tests for each corpus pipeline stage on clean and edge-case rows. All texts and addresses are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tellerstar.llm import kneser_ney
from tellerstar.operators.sizing import materialise
from tests.llm.support import (
    make_documents_df,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows

ITEM = random_text(1000, 30)
ADDRESS = "someone.42@example.com"
CLEAN_DOCUMENTS = [
    (doc_id, random_text(doc_id, 300), "aa") for doc_id in range(100, 160)
]
EDGE_CASE_DOCUMENTS = [
    (None, random_text(1, 300), "aa"),
    (1, None, "aa"),
    (2, "", None),
    (3, "$$ ## !! " * 30, "aa"),
    (4, random_text(4, 100_000), None),
    (5, random_text(4, 100_000) + " ba", None),
    (6, random_text(6, 300), "aa"),
    (6, random_text(6, 300), "aa"),
    (7, f"{random_text(7, 200)} {ITEM}", "aa"),
    (8, f"{random_text(8, 300)} {ADDRESS}", "aa"),
]
CONFLICTING_COLUMNS = "keep fingerprint component_id coverage n_tokens bucket id_key"


def write_corpus(spark, data_dir, records) -> str:
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(spark, records), CONFLICTING_COLUMNS
        ),
        "labels": table(
            spark,
            "doc_id long, quality int, toxic int",
            [(doc_id, 1, 0) for doc_id, *_ in CLEAN_DOCUMENTS],
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, data_dir))
        results[name] = docs.orderBy("doc_id").collect()

    clean_ids = [doc_id for doc_id, *_ in CLEAN_DOCUMENTS]
    ids_by_stage = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }
    assert ids_by_stage["quality"] == [None, 4, 5, 6, 6, 7, 8, *clean_ids]
    assert ids_by_stage["near_duplicates"] == [None, 4, 6, 7, 8, *clean_ids]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pseudonyms"]
        == [None, 4, 6, 8, *clean_ids]
    )
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["pseudonyms"])
    (changed_row,) = set(results["pseudonyms"]) - set(results["decontamination"])
    assert changed_row.doc_id == 8 and ADDRESS not in changed_row.text


def test_quality_stage_trains_on_every_trusted_document(spark, tmp_path, monkeypatch):
    training_ids = []
    original_train = kneser_ney.train

    def train_spy(texts, *args):
        training_ids.extend(row.doc_id for row in texts.select("doc_id").collect())
        return original_train(texts, *args)

    monkeypatch.setattr(kneser_ney, "train", train_spy)
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS[:4])
    corpus_pipeline.filter_quality(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted(training_ids) == [doc_id for doc_id, *_ in CLEAN_DOCUMENTS]


def test_quality_stage_trains_single_model_on_all_trusted_documents(
    spark, tmp_path, monkeypatch
):
    training_sizes = []
    original_train = kneser_ney.train

    def train_spy(texts, *args):
        training_sizes.append(texts.count())
        return original_train(texts, *args)

    monkeypatch.setattr(kneser_ney, "train", train_spy)
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS[:4])
    corpus_pipeline.filter_quality(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert training_sizes == [len(CLEAN_DOCUMENTS)]


def test_handles_empty_corpus(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert "batch_id" in packed.columns and rows(packed) == []
