"""Load CSV exports into staging tables as raw strings. Invalid records or files never block valid ones."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, struct, to_json

from tellerstar.operators.frames import row_count_subquery, union_by_name
from tellerstar.operators.screening import (
    Rule,
    get_rejected_rows,
    validate_rows,
    max_length_rules,
)
from tellerstar.operators.sizing import materialise
from tellerstar.schema import (
    STAGING_CLIENTS,
    STAGING_TABLES,
    STAGING_TRANSACTIONS,
    STAR_TABLES,
    Table,
)
from tellerstar.session import run_concurrently
from tellerstar.sources.csv_files import CsvExport
from tellerstar.sources.warehouse import Draft, Release, Warehouse, rejects_table_name

logger = logging.getLogger(__name__)

PREVIEW = "staging_preview"
PREVIEW_ROWS = 5

# Columns stored in the rejects table for each rejected record.
PROVENANCE_COLUMNS = ["file_name", "line_no", "line"]


def files_table_name(table: Table) -> str:
    """Return the name of the table that lists the files staged into ``table`` and their layouts."""
    return f"{table.name}_files"


def validate_records(table: Table, export: CsvExport, layouts: DataFrame) -> DataFrame:
    """Validate an export's records, flagging missing header columns, unclosed quotes and values that are too long.

    A hidden file cannot be read under its name, so it produces a single flagged row with no line.
    """
    header_rules = [
        Rule("missing_column", name, f"positions[{i}] = 0")
        for i, name in enumerate(table.columns)
    ]
    rules = [
        *header_rules,
        Rule("unclosed_quote", "line", "is_open"),
        *max_length_rules(table.widths),
    ]
    validated = validate_rows(export.records(layouts, table.columns), rules)
    if not export.hidden_files:
        return validated
    hidden_files = validated.sparkSession.range(1).select(
        explode(lit(list(export.hidden_files))).alias("file_name")
    )
    return union_by_name(
        [
            validated,
            validate_rows(hidden_files, [Rule("hidden_file", "file_name", "true")]),
        ]
    )


def stage_export(
    draft: Draft, table: Table, export: CsvExport, *, append: bool = False
) -> None:
    """Write valid records to the staging table and the rest to its rejects table, each with its source file name."""
    layouts = draft.write(
        files_table_name(table), export.layouts(table.columns), append=append
    )
    validated = validate_records(table, export, layouts)
    draft.write_screened(
        table.name,
        validated,
        ["file_name", *table.columns],
        PROVENANCE_COLUMNS,
        append=append,
    )


def stage_path(draft: Draft, table: Table, path: str) -> int:
    """Stage a CSV file or directory and return the number of rejected records."""
    stage_export(draft, table, CsvExport.from_files(draft.spark, path))
    rejected_count = draft.read(rejects_table_name(table.name)).count()
    logger.info(
        "%s: %d records refused, see %s",
        path,
        rejected_count,
        rejects_table_name(table.name),
    )
    return rejected_count


def stage_files(draft: Draft, clients_path: str, transactions_path: str) -> None:
    """Recreate empty staging and star schema tables, then load staging from two CSV files or directories."""
    draft.create(*STAGING_TABLES, *STAR_TABLES)
    run_concurrently(
        draft.spark,
        lambda: stage_path(draft, STAGING_CLIENTS, clients_path),
        lambda: stage_path(draft, STAGING_TRANSACTIONS, transactions_path),
    )


def load_table(warehouse: Warehouse, table: Table, path: str) -> Release:
    """Overwrite one staging table with the records from a CSV file or directory."""
    draft = warehouse.draft()
    stage_path(draft, table, path)
    return draft.publish()


def load_staging(
    warehouse: Warehouse, clients_path: str, transactions_path: str
) -> Release:
    """Run only the staging load and store a preview. The star schema is left empty until it is reloaded."""
    draft = warehouse.draft()
    stage_files(draft, clients_path, transactions_path)
    draft.write(PREVIEW, preview(draft))
    return draft.publish()


def validate_exports(
    warehouse: Warehouse, exports: Mapping[Table, CsvExport]
) -> Release:
    """Overwrite the rejects tables with the records that staging would reject, without loading the valid ones."""

    def write_rejects(table: Table, export: CsvExport) -> None:
        validated = validate_records(
            table, export, materialise(export.layouts(table.columns))
        )
        draft.write(
            rejects_table_name(table.name),
            get_rejected_rows(validated, PROVENANCE_COLUMNS),
        )

    draft = warehouse.draft()
    run_concurrently(
        warehouse.spark,
        *(partial(write_rejects, table, export) for table, export in exports.items()),
    )
    return draft.publish()


def load_report(release: Release) -> DataFrame:
    """Report inserted and rejected record counts per staging table and file, with the table's total row count."""

    def build_table_report(table: Table) -> DataFrame:
        staged = release.read(table.name)
        files = release.read(files_table_name(table)).select("file_name")
        accepted = staged.select("file_name", lit(True).alias("inserted"))
        rejected = release.read(rejects_table_name(table.name)).select(
            "file_name", lit(False).alias("inserted")
        )
        return (
            union_by_name([files, accepted, rejected])
            .groupBy(lit(table.name).alias("table_name"), "file_name")
            .agg(
                count_if("inserted").alias("lignes_inserees"),
                count_if(~col("inserted")).alias("lignes_erreur"),
            )
            .withColumn("nb_lignes_table", row_count_subquery(staged))
        )

    return union_by_name(map(build_table_report, STAGING_TABLES))


def rejected_records(release: Release) -> DataFrame:
    """Return all staging rejects with their file, line number and reason, for correction in the source system."""
    return union_by_name(
        release.read(rejects_table_name(table.name)).select(
            lit(table.name).alias("table_name"),
            "file_name",
            "line_no",
            "motif",
            "colonne",
            "line",
        )
        for table in STAGING_TABLES
    )


def preview(release: Release, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows per staging table as ``(table_name, ligne)``, with each row as JSON."""
    return union_by_name(
        release.read(table.name)
        .limit(num_rows)
        .select(
            lit(table.name).alias("table_name"),
            to_json(struct(*table.columns)).alias("ligne"),
        )
        for table in STAGING_TABLES
    )
