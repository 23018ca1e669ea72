"""Tests for release publishing, table writes and merges, and scratch directories."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, nullif

from tellerstar.operators.merging import add_to_totals, insert_new, upsert
from tellerstar.schema import FACT
from tellerstar.session import run_concurrently, new_scratch_path, work_scope
from tellerstar.sources.files import Folder
from tests.support import to_row_multiset, get_scanned_files, format_rows, rows


def test_draft_writes_are_published_atomically(spark, warehouse):
    draft = warehouse.draft()
    draft.write("a", spark.range(2))
    draft.write("b", spark.range(3))
    assert not warehouse.current().tables
    draft.publish()
    assert [warehouse.current().read(table_name).count() for table_name in "ab"] == [
        2,
        3,
    ]


def test_earlier_releases_stay_readable(spark, warehouse):
    for row_count in range(1, 6):
        draft = warehouse.draft()
        draft.write("a", spark.range(row_count))
        draft.publish()
        assert warehouse.current().number == row_count
    assert [
        warehouse.release(release_number).read("a").count() for release_number in (1, 5)
    ] == [1, 5]


def test_stale_draft_cannot_publish(spark, warehouse):
    slow_draft = warehouse.draft()
    fast_draft = warehouse.draft()
    fast_draft.publish(winner="fast")
    with pytest.raises(FileExistsError):
        slow_draft.publish(winner="slow")
    assert warehouse.current().notes == {"winner": "fast"}


def test_created_table_is_empty_with_declared_schema(spark, warehouse):
    draft = warehouse.draft()
    draft.write(FACT.name, spark.range(3))
    draft.create(FACT)
    facts_df = draft.publish().read(FACT.name)
    assert facts_df.schema == FACT.schema and facts_df.isEmpty()


def test_insert_applies_declared_types_and_defaults(spark, warehouse):
    draft = warehouse.draft()
    draft.replace(
        FACT,
        spark.sql(
            "SELECT '1.005' AS montant, 1 AS transaction_id, 'ignored' AS remark"
        ),
    )
    draft.insert(FACT, spark.sql("SELECT 2 AS transaction_id, NULL AS frais"))
    facts_df = draft.read(FACT.name)
    assert facts_df.schema == FACT.schema
    assert sorted(format_rows(facts_df.select(FACT.key, "montant", "frais"))) == [
        "1, 1.01, 0.00",
        "2, None, None",
    ]


def test_append_merges_schemas(spark, warehouse):
    draft = warehouse.draft()
    draft.write("a", spark.sql("SELECT 1 AS id, 'x' AS early"))
    draft.write("a", spark.sql("SELECT 'y' AS late, 2 AS id"), append=True)
    assert sorted(rows(draft.read("a"))) == [(1, "x", None), (2, None, "y")]


def test_compaction_merges_small_files_and_skips_large_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tellerstar.sources.warehouse.SMALL_FILE_BYTES", 10_000)
    draft = warehouse.draft()
    large_df = draft.write("a", spark.range(10_000, numPartitions=1))
    for row_count in (0, 5, 20):
        draft.write("a", spark.range(row_count), append=True)
    expected_rows = to_row_multiset(draft.read("a"))
    draft.compact("a")
    compacted_df = draft.read("a")
    assert to_row_multiset(compacted_df) == expected_rows
    assert len(compacted_df.inputFiles()) == 2 and set(large_df.inputFiles()) < set(
        compacted_df.inputFiles()
    )


def test_folder_expires_only_when_no_retained_release_references_its_files(
    spark, warehouse
):
    draft = warehouse.draft()
    for table_name in ("replaced", "changed", "untouched"):
        draft.write(table_name, spark.range(10, numPartitions=2))
    first_release = draft.publish()
    draft = warehouse.draft()
    draft.write("replaced", spark.range(1))
    upsert(draft, "changed", spark.range(1), ["id"])
    draft.publish()
    assert warehouse.expired_folders(keep=1) == first_release.paths("replaced")
    assert warehouse.expired_folders(keep=2) == []


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table dim_date"):
        warehouse.current().read("dim_date")


def test_upsert_rewrites_only_files_with_matching_keys(spark, warehouse, either_size):
    draft = warehouse.draft()
    key_col = nullif(col("id"), lit(0)).alias("key")
    original_df = draft.write(
        "a", spark.range(40, numPartitions=4).select(key_col, lit("old").alias("age"))
    )
    upsert(
        draft,
        "a",
        spark.range(0, 80, 35).select(key_col, lit("new").alias("age")),
        ["key"],
    )
    upserted_df = draft.publish().read("a")
    assert len(set(original_df.inputFiles()) & get_scanned_files(upserted_df)) == 2
    assert to_row_multiset(upserted_df) == to_row_multiset(
        {
            **dict.fromkeys(range(1, 40), "old"),
            None: "new",
            35: "new",
            70: "new",
        }.items()
    )


def test_file_is_pruned_for_keys_between_its_outliers(spark, warehouse):
    draft = warehouse.draft()
    draft.write_sorted(
        "a", spark.sql("VALUES (-5L), (9000000L), (NULL)").toDF("id"), ["id"]
    )
    pruned_dfs = [
        draft.read_around("a", spark.sql(f"SELECT bigint({key}) AS id"))
        for key in (-5, "NULL", 0, 9000001)
    ]
    assert [len(df.inputFiles()) for df in pruned_dfs] == [1, 1, 0, 0]


def test_insert_new_and_add_to_totals(spark, warehouse):
    draft = warehouse.draft()
    for batch_df in (spark.range(3), spark.range(2, 4)):
        insert_new(draft, "seen", batch_df, "id")
        add_to_totals(draft, "totals", batch_df.withColumn("times", lit(1)), ["id"])
    assert sorted(rows(draft.read("seen"))) == [(0,), (1,), (2,), (3,)]
    assert sorted(rows(draft.read("totals"))) == [(0, 1), (1, 1), (2, 2), (3, 1)]


def test_work_scope_deletes_only_scratch_dirs_created_in_scope(spark):
    def create_scratch_dir() -> Folder:
        path = new_scratch_path(spark, "test")
        spark.range(1).write.parquet(path)
        return Folder(spark.sparkContext, path)

    unscoped_dir = create_scratch_dir()
    with work_scope(spark):
        scoped_dirs = run_concurrently(spark, create_scratch_dir, create_scratch_dir)
        assert all(folder.exists() for folder in scoped_dirs)
    assert unscoped_dir.exists() and not any(folder.exists() for folder in scoped_dirs)


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir", "/")
    )
