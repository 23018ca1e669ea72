"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no multi-table transactions, so a job writes to new directories and then publishes a release:
a small JSON manifest listing each table's directories and the files in them that merges have retired
(logically deleted). Readers use the latest release and never see uncommitted writes. Nothing is
overwritten or physically deleted, so earlier releases stay readable::

    <root>/tables/<table>/<write id>/    Parquet files; if sorted, under by_<key>/, with by_<key>_ranges/
    <root>/releases/<n>.json             published release manifests
    <root>/progress/<run>/<n>.json       checkpoints for the completed steps of an unpublished run

A warehouse supports one writer at a time. Publishing fails if another job has published in the meantime.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tellerstar.operators.frames import conform_to_schema, empty_frame, union_by_name
from tellerstar.operators.joins import null_safe_join
from tellerstar.operators.screening import VIOLATION_COLUMN, is_invalid
from tellerstar.schema import Table
from tellerstar.session import (
    CONCURRENT_WRITER_SETTINGS,
    set_defaults,
    new_scratch_path,
    work_scope,
)
from tellerstar.sources import key_ranges
from tellerstar.sources.files import Folder, list_files

# Compaction rewrites files smaller than this.
SMALL_FILE_BYTES = 16 * 2**20


def rejects_table_name(name: str) -> str:
    """Return the name of the quarantine table for a table's rejected rows."""
    return f"{name}_rejects"


class Warehouse:
    """Manages the releases stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.releases = _Journal(spark, f"{self.root}/releases")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the scratch directory for a dry run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return self.release(self.releases.last_number())

    def release(self, number: int) -> Release:
        """Return the release with the given number. Numbering starts at 1."""
        return Release(self, number, self.releases.read(number))

    def draft(self) -> Draft:
        """Start a draft of the next release from the latest release's tables."""
        number = self.releases.last_number()
        return Draft(self, number + 1, self.releases.read(number))

    def run_steps(
        self,
        run_key: str,
        steps: Mapping[str, Callable[[Draft], object]],
        on_step: Callable[[str], None],
    ) -> Draft:
        """Apply named steps to a draft, resuming any unpublished run with the same key and steps from its checkpoint."""
        draft = self.draft()
        checkpoints = _Journal(
            self.spark,
            f"{self.root}/progress/{draft.number}-{_digest(repr([run_key, *steps]))}",
        )
        completed_count = checkpoints.last_number()
        if completed_count:
            draft = Draft(self, draft.number, checkpoints.read(completed_count))
        for number, name in enumerate(
            list(steps)[completed_count:], start=completed_count + 1
        ):
            on_step(name)
            with work_scope(self.spark):
                steps[name](draft)
            checkpoints.write(number, draft.content)
        return draft

    def expired_folders(self, keep: int) -> list[str]:
        """List directories referenced only by releases before the last ``keep``, for a retention policy to remove."""
        if keep < 1:
            raise ValueError("the latest release must be kept")
        latest_number = self.releases.last_number()
        older, retained = set(), set()
        for number in range(1, latest_number + 1):
            (retained if number > latest_number - keep else older).update(
                self.release(number).folders()
            )
        return sorted(older - retained)


class Release:
    """An immutable snapshot of a warehouse.

    ``tables`` holds each table's schema, directories, retired files and sort order. ``notes`` holds state that
    jobs save for their next run. Paths are relative, so a warehouse can be moved.
    """

    def __init__(self, warehouse: Warehouse, number: int, content: Mapping[str, dict]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.tables = dict(content.get("tables", {}))
        self.notes = dict(content.get("notes", {}))

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def content(self) -> dict[str, dict]:
        """The contents of the release's JSON manifest."""
        return {"tables": self.tables, "notes": self.notes}

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``LookupError`` if it does not exist."""
        return self._read_folders(name, self.paths(name))

    def read_around(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a superset of the table's rows that match the first column of ``keys``.

        For data written sorted by that column, files whose ranges contain none of the keys are skipped.
        """
        return union_by_name(
            [
                empty_frame(self.spark, self._schema(name)),
                *self._scans_around(name, keys),
            ]
        )

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        """Read a table, or return ``default`` if it does not exist."""
        return self.read(name) if name in self else default

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def paths(self, name: str) -> list[str]:
        """Return a table's directories. They may contain retired files, so use :meth:`read` to load the data."""
        return [self._absolute(path) for path in self._entry(name)["paths"]]

    def folders(self) -> set[str]:
        """Return every write directory that this release references."""
        paths = [path for table in self.tables.values() for path in table["paths"]]
        return {self._absolute("/".join(path.split("/")[:2])) for path in paths}

    def version_of(self, name: str) -> str:
        """Return a version hash that changes whenever the table is written."""
        return _digest(repr([self._entry(name)["paths"], self._retired(name)]))

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise LookupError(
                f"release {self.number} of {self.warehouse.root} has no table {name}"
            )
        return self.tables[name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def _retired(self, name: str) -> list[str]:
        return self._entry(name).get("retired", [])

    def _scans_around(self, name: str, keys: DataFrame) -> Iterator[DataFrame]:
        key = keys.columns[0]
        indexed_paths = {
            path for path in self.paths(name) if path.endswith(f"/by_{key}")
        }
        if unindexed_paths := set(self.paths(name)) - indexed_paths:
            yield self._read_folders(name, sorted(unindexed_paths))
        if indexed_paths:
            ranges = self.spark.read.parquet(
                *(f"{path}_ranges" for path in sorted(indexed_paths))
            )
            if files := _collect_file_names(
                key_ranges.find_candidate_files(ranges, keys, key)
            ) - set(self._retired(name)):
                yield self._read_files(name, files)

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the active files in ``folders``. Spark filters its file listing by path, so retired files are never opened."""
        df = self._scan(self._schema(name), folders)
        retired = self._retired(name)
        return (
            df.filter(~key_ranges.source_file_path().isin(retired))
            if folders and retired
            else df
        )

    def _read_files(self, name: str, files: set[str]) -> DataFrame:
        return self._scan(
            self._schema(name), [self._absolute(path) for path in sorted(files)]
        )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def _absolute(self, path: str) -> str:
        return f"{self.warehouse.root}/tables/{path}"


class Draft(Release):
    """An uncommitted release. Its writes are visible only through the draft until it is published."""

    def create(self, *tables: Table) -> None:
        """Create empty tables, replacing any existing ones."""
        for table in tables:
            self._register(table.name, table.schema, [])

    def insert(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a declared table, applying its types and defaults, and return them read back from storage."""
        return self.write(table.name, conform_to_schema(df, table), append=True)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Like :meth:`insert`, but overwrite the table's existing rows."""
        self.create(table)
        return self.insert(table, df)

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        columns: Sequence[str] | None = None,
        append: bool = False,
        **options,
    ) -> DataFrame:
        """Overwrite or append to a table, and return the written rows read back from storage.

        If ``columns`` is given, only those are registered in the schema. ``options`` go to ``DataFrameWriter.save``.
        """
        folder = self._new_folder(name)
        df.write.save(folder, format="parquet", **options)
        self._register(
            name, df.select(*columns or df.columns).schema, [folder], append=append
        )
        return self._scan(df.schema, [folder])

    def write_sorted(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str],
        *,
        columns: Sequence[str] | None = None,
        append: bool = False,
        as_it_is: bool = False,
    ) -> DataFrame:
        """Like :meth:`write`, but range-partition the files by ``order``, which must start with an id or time column.

        Later updates then read and rewrite only the files containing the affected keys. ``as_it_is`` skips
        the sort and its shuffle, but key ranges are still recorded.
        """
        folder = f"{self._new_folder(name)}/by_{order[0]}"
        (df if as_it_is else df.orderBy(*order)).write.parquet(folder)
        written_df = self._scan(df.schema, [folder])
        key_ranges.compute_key_ranges(written_df, order[0]).write.parquet(
            f"{folder}_ranges"
        )
        self._register(
            name,
            df.select(*columns or df.columns).schema,
            [folder],
            append=append,
            order=list(order),
        )
        return written_df

    def write_screened(
        self,
        name: str,
        validated_df: DataFrame,
        columns: Sequence[str],
        evidence: Sequence[str],
        *,
        append: bool = False,
    ) -> None:
        """Write ``columns`` of valid rows to a table and ``evidence`` columns of rejected rows to its quarantine table.

        Both are partitions of a single write, so the input is computed once. Each task keeps a file open per
        partition to avoid buffering rows, unless the session sets its own limit on concurrent writers.
        """
        set_defaults(validated_df.sparkSession, CONCURRENT_WRITER_SETTINGS)
        is_rejected = is_invalid()
        output_df = validated_df.select(
            *(c for c in columns if c in evidence),
            *(
                when(~is_rejected, col(c)).alias(c)
                for c in columns
                if c not in evidence
            ),
            *(when(is_rejected, col(c)).alias(c) for c in evidence if c not in columns),
            f"{VIOLATION_COLUMN}.*",
            is_rejected.alias("refused"),
        )
        folder = Folder(self.spark.sparkContext, self._new_folder(name))
        output_df.write.partitionBy("refused").parquet(folder.path)

        def register_partition(
            table_name: str, table_columns: Sequence[str], partition: str
        ) -> None:
            paths = [f"{folder.path}/{partition}"] if folder.has(partition) else []
            self._register(
                table_name,
                StructType([output_df.schema[c] for c in table_columns]),
                paths,
                append=append,
            )

        register_partition(name, columns, "refused=false")
        register_partition(
            rejects_table_name(name), [*evidence, "motif", "colonne"], "refused=true"
        )

    def detach(self, name: str, keys: DataFrame) -> DataFrame:
        """Retire the table's files that contain any of ``keys`` and return all their rows for rewriting.

        To find these files, only the key columns of the candidate files are scanned.
        """
        matched_files: set[str] = set()
        for scan in self._scans_around(name, keys):
            keys_with_file = scan.select(
                *keys.columns, key_ranges.source_file_path().alias("_file")
            )
            matched_files |= _collect_file_names(
                null_safe_join(keys_with_file, keys, keys.columns, "left_semi").select(
                    "_file"
                )
            )
        return self._retire(name, matched_files)

    def compact(self, name: str) -> None:
        """Compact the small files left by appends and merges, preserving the table's sort order."""
        if len(self.paths(name)) < 2:
            return
        small_files = list_files(self.spark, self.paths(name)).filter(
            col("length") < SMALL_FILE_BYTES
        )
        df = self._retire(
            name,
            set(
                map(
                    _relative_table_path,
                    _collect_file_names(small_files.select("path")),
                )
            )
            - set(self._retired(name)),
        )
        if order := self._entry(name).get("order"):
            self.write_sorted(name, df, order, append=True)
        else:
            self.write(name, df.hint("rebalance"), append=True)

    def publish(self, **notes) -> Release:
        """Atomically commit all writes as a new release."""
        self.notes.update(notes)
        self.warehouse.releases.write(self.number, self.content)
        return Release(self.warehouse, self.number, self.content)

    def _retire(self, name: str, files: set[str]) -> DataFrame:
        """Logically delete files and return their rows. Directories with no active files are dropped from the manifest."""
        retired = files.union(self._retired(name))
        retired_counts = Counter(map(posixpath.dirname, retired))
        retired_folders = {
            path
            for path in set(map(posixpath.dirname, files))
            if Folder(self.spark.sparkContext, self._absolute(path)).count("part-*")
            == retired_counts[path]
        }
        self.tables[name] = self._entry(name) | {
            "paths": [
                path
                for path in self._entry(name)["paths"]
                if path not in retired_folders
            ],
            "retired": sorted(
                path
                for path in retired
                if posixpath.dirname(path) not in retired_folders
            ),
        }
        return self._read_files(name, files)

    def _new_folder(self, name: str) -> str:
        return self._absolute(f"{name}/{uuid.uuid4().hex}")

    def _register(
        self,
        name: str,
        schema: StructType,
        paths: Sequence[str],
        *,
        append: bool = False,
        **metadata,
    ) -> None:
        """Record a table in the manifest. Appends merge schemas, and columns missing from a file read as null."""
        if append and name in self:
            existing_schema = self._schema(name)
            schema = StructType(
                [
                    *existing_schema,
                    *(
                        field
                        for field in schema
                        if field.name not in existing_schema.names
                    ),
                ]
            )
            paths, metadata = [*self.paths(name), *paths], self._entry(name) | metadata
        self.tables[name] = metadata | {
            "schema": schema.jsonValue(),
            "paths": [_relative_table_path(path) for path in paths],
        }


class _Journal:
    """An append-only log of JSON files, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark.sparkContext, path)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses binary search, as a stream may write many entries."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._has(number)
        )

    def read(self, number: int) -> dict:
        return json.loads(self._folder.read_text(f"{number}.json")) if number else {}

    def write(self, number: int, content: dict) -> None:
        self._folder.create_text(f"{number}.json", json.dumps(content))

    def _has(self, number: int) -> bool:
        return self._folder.has(f"{number}.json")


def _collect_file_names(files: DataFrame) -> set[str]:
    """Collect distinct file paths to the driver. Used only for files a job is about to read, never skipped ones."""
    return {path for (path,) in files.distinct().collect()}


def _relative_table_path(path: str) -> str:
    """Convert a path or URI to a path relative to the warehouse's ``tables`` directory."""
    return path.rpartition("/tables/")[2]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
