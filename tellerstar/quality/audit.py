"""Refresh audit metrics for the staging, clean and star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, count, inline, lit, struct

from tellerstar.operators.frames import row_counts, union_by_name
from tellerstar.schema import (
    AMOUNT_TOTAL_TYPE,
    CLEAN_CLIENTS,
    STAGING_CLIENTS,
    STAGING_TABLES,
    STAR_TABLES,
)
from tellerstar.sources.warehouse import Release, rejects_table_name

STAGING_PROFILE = "staging_profile"
CLEANING_SUMMARY = "cleaning_summary"
REFRESH_AUDIT = "refresh_audit"


def source_audit(release: Release) -> DataFrame:
    """Return ``(etape, mesure, valeur)`` metrics for the staging and clean tables, including null-valued metrics."""

    def unpivot_metrics(stage: str, table_name: str) -> DataFrame:
        summary = release.read(table_name)
        metrics = summary.select(
            [col(column).cast(AMOUNT_TOTAL_TYPE) for column in summary.columns]
        )
        return metrics.unpivot([], summary.columns, "mesure", "valeur").withColumn(
            "etape", lit(stage)
        )

    counts = (
        _build_metric_rows(release)
        .groupBy("etape", "mesure")
        .agg(count("row").cast(AMOUNT_TOTAL_TYPE).alias("valeur"))
    )
    return union_by_name(
        [
            counts,
            unpivot_metrics("raw", STAGING_PROFILE),
            unpivot_metrics("clean", CLEANING_SUMMARY),
        ]
    )


def star_audit(release: Release) -> DataFrame:
    """Return the row count of each star schema table, with the same columns as :func:`source_audit`."""
    counts = row_counts({table.name: release.read(table.name) for table in STAR_TABLES})
    metrics = counts.select(
        lit("star"), "table_name", col("nb_lignes").cast(AMOUNT_TOTAL_TYPE)
    )
    return metrics.toDF("etape", "mesure", "valeur")


def _build_metric_rows(release: Release) -> DataFrame:
    """Return ``(etape, mesure, row)`` for each row counted by a metric.

    Each staging metric also gets a placeholder with a null ``row``, so it is reported even when its count is 0.
    """
    multiline_records = (
        release.read(t.name).filter(concat_ws("", *t.columns).rlike("[\r\n]"))
        for t in STAGING_TABLES
    )
    rows_by_metric = {
        ("staging", "rejets"): union_by_name(
            release.read(rejects_table_name(table.name)) for table in STAGING_TABLES
        ),
        ("staging", "multilignes"): union_by_name(multiline_records),
    }
    clients_by_stage = {
        "raw_genre": release.read(STAGING_CLIENTS.name),
        "clean_genre": release.read(CLEAN_CLIENTS),
    }
    placeholders = array(
        *(
            struct(lit(stage), lit(metric), lit(None).cast("int"))
            for stage, metric in rows_by_metric
        )
    )
    metric_dfs = [
        release.spark.range(1, numPartitions=1).select(inline(placeholders)),
        *(
            df.select(lit(stage), lit(metric), lit(1))
            for (stage, metric), df in rows_by_metric.items()
        ),
        *(
            df.select(lit(stage), "genre", lit(1))
            for stage, df in clients_by_stage.items()
        ),
    ]
    return union_by_name(df.toDF("etape", "mesure", "row") for df in metric_dfs)
