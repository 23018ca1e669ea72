"""Spark session configuration, shared scratch directories and concurrent execution of independent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from tellerstar.sources.files import Folder

# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load or micro-batch overflows the default codegen cache, and the next needs the same generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# A table and its quarantine are written in one pass; concurrent writers avoid a sort in that pass.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Spark regenerates the plan description for its event log after every stage, and the verbose format is slow.
    "spark.sql.ui.explainMode": "simple",
    **CONCURRENT_WRITER_SETTINGS,
    # Data can arrive arbitrarily late, so streaming state is unbounded. Store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("work_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's recommended settings. All jobs also accept your own session."""
    builder = SparkSession.builder.appName("tellerstar").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, DEFAULT_SETTINGS)
    if _is_local(spark.sparkContext):
        # Local mode needs one shuffle partition per core, and file opens are cheap enough to split even small files.
        cores = str(spark.sparkContext.defaultParallelism)
        set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": cores,
                "spark.sql.files.openCostInBytes": "512k",
            },
        )
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the session already has a value for it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path for intermediate data under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`work_scope` ends or, outside one, until the application does.
    """
    parent = _scope.get() or _get_scratch_root(
        spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch directories on exit, so they do not accumulate in long-running jobs."""
    with Folder(
        spark.sparkContext, new_scratch_path(spark, "scope")
    ).created_for_a_while() as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in this context, unless the session explicitly disables it."""
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    set_defaults(spark, {_SHUFFLE_CLEANUP_KEY: "true"})
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


@cache
def _get_scratch_root(context: SparkContext, configured: str | None) -> str:
    """Return the application's scratch root in the shared checkpoint directory (required except in local mode)."""
    shared_dir = configured or context.getCheckpointDir()
    if not shared_dir:
        if not _is_local(context):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.gettempdir()
    root = Folder(context, f"{shared_dir.rstrip('/')}/tellerstar-{uuid.uuid4().hex}")
    root.create_until_exit()
    return root.path


def _is_local(context: SparkContext) -> bool:
    return context.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
