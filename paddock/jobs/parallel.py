"""Submitting independent Spark jobs side by side.

Spark schedules jobs from several driver threads at once, so independent
loads (different feeds, different gold tables) share the cluster instead of
waiting for each other. The first failure is raised after all have ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def concurrently(tasks: Sequence[Callable[[], object]], max_workers: int = 8) -> list:
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
