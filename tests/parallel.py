"""Run test modules in parallel processes, since the small Spark jobs of a single process leave most cores idle.

Setting ``TEST_WORKERS=1`` or selecting a single module runs all tests in the main pytest process.
"""

from __future__ import annotations

import multiprocessing
import os
from contextlib import suppress
from itertools import chain, groupby, pairwise
from queue import Empty

import pytest
from _pytest.runner import runtestprotocol

WORKERS = int(os.environ.get("TEST_WORKERS", min(3, (os.cpu_count() or 1) // 2)))


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    config = session.config
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    modules.sort(key=len, reverse=True)
    num_workers = min(WORKERS, len(modules))
    if (
        num_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None

    # Create the base temp directory before forking so workers share it. Each starts its own Spark session after the fork.
    config._tmp_path_factory.getbasetemp()
    context = multiprocessing.get_context("fork")
    task_queue = context.SimpleQueue()
    result_queue = context.Queue()
    for module_index in [*range(len(modules)), *[None] * num_workers]:
        task_queue.put(module_index)
    workers = [
        context.Process(
            target=_run_worker, args=(config, modules, task_queue, result_queue)
        )
        for _ in range(num_workers)
    ]
    for worker in workers:
        worker.start()
    try:
        _report_results(session, workers, result_queue)
    finally:
        for worker in workers:
            worker.terminate()
    return True


def _run_worker(
    config: pytest.Config, modules: list[list[pytest.Item]], waiting, outcomes
) -> None:
    capture_manager = config.pluginmanager.getplugin("capturemanager")
    capture_manager.stop_global_capturing()
    capture_manager.start_global_capturing()
    items = chain.from_iterable(
        modules[module_index] for module_index in iter(waiting.get, None)
    )
    for item, next_item in pairwise(chain(items, [None])):
        reports = runtestprotocol(item, log=False, nextitem=next_item)
        outcomes.put(
            [
                config.hook.pytest_report_to_serializable(config=config, report=report)
                for report in reports
            ]
        )


def _report_results(session: pytest.Session, workers: list, outcomes) -> None:
    hook = session.config.hook
    remaining = len(session.items)
    while remaining and not session.shouldfail:
        if any(worker.exitcode for worker in workers):
            raise session.Failed("a test process died")
        with suppress(Empty):
            for data in outcomes.get(timeout=1):
                report = hook.pytest_report_from_serializable(
                    config=session.config, data=data
                )
                hook.pytest_runtest_logreport(report=report)
            hook.pytest_runtest_logfinish(
                nodeid=report.nodeid, location=report.location
            )
            remaining -= 1
