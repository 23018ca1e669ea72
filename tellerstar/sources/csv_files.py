"""Read and write CSV exports in which every file has its own header.

Spark's CSV source applies one column order to a whole directory, does not expose line numbers, and reads
each file in a single task in multiline mode. Exports are therefore read as text with line numbers.
Lines spanned by a quoted value are merged into one record, and each record is parsed using its
file's header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    when,
)

from tellerstar.functions.measures import zero_if_null
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.ordered import (
    with_window_measures,
    previous_non_null,
    running_sum,
)
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.schema import Table
from tellerstar.session import set_defaults
from tellerstar.sources.csv_syntax import (
    closes_quote,
    keeps_quote_open,
    leaves_quote_open,
    format_record,
    split_fields,
)
from tellerstar.sources.files import Folder

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# A quote left open for more lines than this is treated as unmatched and invalidates only its own line.
MAX_RECORD_LINES = 2**17

# Spark skips files whose names start with an underscore or a dot.
_HIDDEN_CSV_GLOB = "[_.]*.{csv,CSV,csv.gz}"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower bits.
_ROW_BITS = 33

_LINE_KEY_COLUMNS = ["file_name", "line_no"]


@dataclass(frozen=True)
class CsvExport:
    """The ``lines`` (including headers) and ``headers`` of CSV files, both as ``(file_name, line_no, line)``.

    A multiline record is a single row with the number of its first line. ``hidden_files`` lists
    the files that Spark skips.
    """

    lines: DataFrame
    headers: DataFrame
    hidden_files: Sequence[str] = ()

    @classmethod
    def from_lines(cls, lines: DataFrame) -> CsvExport:
        """Build an export from a table of numbered lines."""
        first_lines = materialise_if_large(
            lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
        )
        quote_boundaries = lines.select(
            *_LINE_KEY_COLUMNS, _quote_boundary_flags().alias("edge")
        ).dropna()
        terminated_lines = lines.withColumn("line_end", lit("\r\n"))
        return cls._assembled(
            terminated_lines,
            lookup_join(lines, first_lines, _LINE_KEY_COLUMNS, "left_semi"),
            quote_boundaries,
        )

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> CsvExport:
        """Read a CSV file or a directory of CSV files. Large files are split across tasks."""
        export = cls.from_splits(
            with_line_metadata(spark.read.options(**TEXT_OPTIONS).text(path)), path
        )
        return replace(
            export, hidden_files=Folder(spark.sparkContext, path).find(_HIDDEN_CSV_GLOB)
        )

    @classmethod
    def from_splits(cls, raw_lines: DataFrame, root: str) -> CsvExport:
        """Number the lines from :func:`with_line_metadata`, using per-split counts to avoid shuffling them."""
        spark = raw_lines.sparkSession
        # The files are rescanned and must produce the same splits, even if the executor count changes between scans.
        set_defaults(
            spark,
            {
                "spark.sql.files.minPartitionNum": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )

        indexed_lines = raw_lines.withColumn("ordinal", monotonically_increasing_id())
        file_name = _relative_file_name(col("path"), Folder(spark.sparkContext, root))
        splits = materialise(
            _describe_splits(indexed_lines).withColumn("file_name", file_name)
        )

        position_in_split = col("ordinal") - col("first_ordinal") + 1
        is_in_bounds = position_in_split.between(1, col("lines"))
        error = raise_error(
            concat(lit("a file changed while it was being read: "), "path")
        )
        line_no = (
            when(is_in_bounds, col("earlier_lines") + position_in_split)
            .otherwise(error)
            .alias("line_no")
        )
        lines = lookup_join(
            indexed_lines,
            splits.drop("header", "edges"),
            ["path", "split_start"],
            "left",
        )
        first_splits = splits.filter(col("split_start") == 0)
        return cls._assembled(
            lines.select("file_name", line_no, "line", "line_end"),
            first_splits.select(
                "file_name",
                lit(1).cast("long").alias("line_no"),
                col("header").alias("line"),
            ),
            splits.select("*", inline("edges")).select("file_name", line_no, "edge"),
        )

    @classmethod
    def _assembled(
        cls, lines: DataFrame, headers: DataFrame, quote_boundaries: DataFrame
    ) -> CsvExport:
        """Merge the lines of each multiline record into one row. Only those lines are shuffled."""
        if quote_boundaries.isEmpty():
            return cls(lines.drop("line_end"), headers)
        multiline_spans = materialise(_find_multiline_spans(quote_boundaries))
        sorted_lines = sort_array(
            collect_list(struct("line_no", concat("line", "line_end").alias("text")))
        )
        records = materialise(
            lookup_join(lines, multiline_spans, _LINE_KEY_COLUMNS)
            .withColumn(
                "line_end",
                when(col("line_no") < col("last_no"), col("line_end")).otherwise(""),
            )
            .groupBy("file_name", "first_no")
            .agg(array_join(sorted_lines["text"], "").alias("record"))
            .withColumnRenamed("first_no", "line_no")
        )
        single_lines = lookup_join(
            lines.drop("line_end"), multiline_spans, _LINE_KEY_COLUMNS, "left_anti"
        )
        return cls(
            single_lines.unionByName(records.withColumnRenamed("record", "line")),
            headers.join(records, _LINE_KEY_COLUMNS, "left").select(
                *_LINE_KEY_COLUMNS, coalesce("record", "line").alias("line")
            ),
        )

    def layouts(self, columns: Sequence[str]) -> DataFrame:
        """Return each file's ``header_no`` and the 1-based ``positions`` of ``columns`` in its header (0 if missing).

        A leading byte-order mark is stripped from the header.
        """
        positions = transform(
            lit(list(columns)), lambda name: array_position("names", name).cast("int")
        )
        parsed_headers = self.headers.withColumn(
            "names", split_fields(ltrim("line", lit("\N{BYTE ORDER MARK}")))
        )
        return parsed_headers.select(
            "file_name", col("line_no").alias("header_no"), positions.alias("positions")
        )

    def records(self, layouts: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Parse the non-empty records after each header into ``columns``, keeping the file's ``positions``.

        Empty and missing fields become null, and extra fields are ignored. ``is_open`` flags an unclosed quote.
        """
        values = [
            expr(f"nullif(get(fields, positions[{i}] - 1), '')").alias(name)
            for i, name in enumerate(columns)
        ]
        parsed = struct(*values, leaves_quote_open(col("line")).alias("is_open"))
        return (
            lookup_join(self.lines, layouts, "file_name")
            .filter((col("line_no") > col("header_no")) & (col("line") != ""))
            .withColumn("fields", split_fields(col("line")))
            # The generator blocks predicate pushdown, which would otherwise re-parse the line for every condition.
            .select(*_LINE_KEY_COLUMNS, "line", "positions", inline(array(parsed)))
        )


def with_line_metadata(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text source to ``(path, split_start, line, line_end)``, handling LF and CRLF."""
    value = col("value")
    without_last_byte = substring(
        value.cast("binary"), 1, octet_length(value) - 1
    ).cast("string")
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        when(value.endswith("\r"), without_last_byte).otherwise(value).alias("line"),
        when(value.endswith("\r"), "\r\n").otherwise("\n").alias("line_end"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of UTF-8 ``.csv`` files to ``path``, with CRLF line endings and a header in each file.

    Records are written as text because Spark's CSV sink would also convert line feeds inside values to CRLF.
    A header-only first file keeps an empty export readable.
    """
    header = ",".join(df.columns)
    is_first_in_partition = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), _ROW_BITS
    )
    records = df.select(
        concat(
            when(is_first_in_partition, f"{header}\r\n").otherwise(""),
            format_record(df.columns),
        )
    )
    header_df = df.sparkSession.range(1, numPartitions=1).select(lit(header))
    with Folder(df.sparkSession.sparkContext, path).replacement() as temp_folder:
        header_df.union(records).write.option("maxRecordsPerFile", 0).text(
            temp_folder.path, lineSep="\r\n"
        )
        temp_folder.change_extensions(".txt", ".csv")


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Parse an export as staging does, returning the table's columns as strings without rejecting any records."""
    export = CsvExport.from_files(spark, path)
    return export.records(export.layouts(table.columns), table.columns).select(
        table.columns
    )


def _quote_boundary_flags() -> Column:
    """Return ``(opens, closes, keeps_open)`` for a line that could start or end a multiline record, otherwise null."""
    line = col("line")
    opens = leaves_quote_open(line)
    closes = closes_quote(line)
    flags = struct(
        opens.alias("opens"),
        closes.alias("closes"),
        keeps_quote_open(line).alias("keeps_open"),
    )
    return when(opens | closes, flags)


def _find_multiline_spans(quote_boundaries: DataFrame) -> DataFrame:
    """Return ``(file_name, first_no, last_no, line_no)`` for every line of each multiline record.

    Most boundaries only open or only close a quote, which sets the quote state. One that could do both toggles it,
    so the state before any boundary is derived from the last unambiguous one and the number of toggles since.
    """

    def with_file_window(df: DataFrame, **measures) -> DataFrame:
        return with_window_measures(
            materialise_if_large(df), ["file_name"], ["line_no"], **measures
        )

    opens = col("edge.opens")
    closes = col("edge.closes")
    toggle_count = col("flips")
    toggle = (opens & closes).cast("long")
    with_toggle_count = with_file_window(quote_boundaries, flips=running_sum(toggle))
    with_quote_state = with_file_window(
        with_toggle_count,
        state=previous_non_null(when(toggle == 0, opens.cast("long") + toggle_count)),
    )
    in_quotes = (zero_if_null("state") + toggle_count - toggle) % 2 == 1
    is_record_start = opens & ~(in_quotes & (closes | col("edge.keeps_open")))
    with_record_start = with_file_window(
        with_quote_state,
        first_no=previous_non_null(when(is_record_start, col("line_no"))),
    )
    record_ends = with_record_start.filter(
        in_quotes & closes & (col("line_no") - col("first_no") < MAX_RECORD_LINES)
    )
    line_numbers = explode(sequence("first_no", "line_no"))
    return record_ends.select(
        "file_name",
        "first_no",
        col("line_no").alias("last_no"),
        line_numbers.alias("line_no"),
    )


def _describe_splits(indexed_lines: DataFrame) -> DataFrame:
    """Return one row per split with its first ordinal, line count, line offset, quote boundaries and header, if any."""
    boundary = col("edge")
    splits = indexed_lines.withColumn("edge", _quote_boundary_flags()).groupBy(
        "path", "split_start"
    )
    split_stats = splits.agg(
        F.min("ordinal").alias("first_ordinal"),
        count("*").alias("lines"),
        min_by(when(col("split_start") == 0, col("line")), "ordinal").alias("header"),
        collect_list(when(boundary.isNotNull(), struct("ordinal", boundary))).alias(
            "edges"
        ),
    )
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return split_stats.withColumn(
        "earlier_lines", zero_if_null(F.sum("lines").over(preceding_splits))
    )


def _relative_file_name(uri: Column, root: Folder) -> Column:
    """Return a file's path relative to ``root``, or its base name if ``root`` is the file itself."""
    parent = root.uri.rpartition("/")[0] if root.is_file() else root.uri
    encoded = substr(uri, lit(len(parent) + 2))
    return url_decode(F.replace(encoded, lit("+"), lit("%2B")))
