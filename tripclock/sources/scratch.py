"""Lifecycle management for scratch tables.

A scratch table is stored as Parquet in the cluster's shared folder, so it survives executor loss. It is
owned by the innermost active :class:`Workspace`, which deletes it on exit unless a result depends on it::

    with Workspace():
        trips = materialize(parsed_trips)
        store.save_table("summary", summarize(trips))
    # The materialized trips have been deleted.

Every job and every streaming micro-batch runs in its own workspace. Tables that a job's result depends
on are transferred to the caller's workspace, or left in place if there is none. A workspace deletes only
folders with generated scratch names.
"""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripclock.sources.files import WorkingFolder

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_log = logging.getLogger(__name__)
_current_workspace: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


class Workspace:
    """Context manager that owns the scratch tables and caches created in its block, including in nested calls."""

    def __init__(self, is_job: bool = False) -> None:
        self._outer: Workspace | None = None
        # Keyed by basename, which is unique and, unlike the full path, identical in every form of the URI.
        self._folders: dict[str, WorkingFolder] = {}
        self._caches: list[DataFrame] = []
        self._shared: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, threading.Lock] = defaultdict(threading.Lock)
        self._is_job = is_job

    def __enter__(self) -> Workspace:
        self._outer = _current_workspace.get()
        self._token = _current_workspace.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _current_workspace.reset(self._token)
        for df in self._caches:
            df.unpersist()
        self._remove(list(self._folders))

    def keep(self, result: DataFrame) -> DataFrame:
        """Transfer the scratch tables that ``result`` depends on to the enclosing workspace."""
        self._hand_over(result, self._outer)
        return result

    def _hand_over(self, result: DataFrame, new_owner: Workspace | None) -> None:
        for name in self._read_by(result):
            folder = self._folders.pop(name)
            if new_owner:
                new_owner._folders[name] = folder

    def _read_by(self, rows: DataFrame) -> list[str]:
        paths = _iter_scanned_paths(rows) if self._folders else ()
        return list(
            {
                name
                for path in paths
                for name in path.split("/")
                if name in self._folders
            }
        )

    def _remove(self, names: list[str]) -> None:
        for folder in map(self._folders.pop, names):
            try:
                folder.remove()
            except Py4JJavaError as error:
                # A cleanup failure must not fail a successful job or mask the original exception.
                _log.warning(
                    "could not remove the working table %s: %s",
                    folder.path,
                    error.java_exception,
                )

    def _outermost_job(self) -> Workspace | None:
        return (self._outer and self._outer._outermost_job()) or (
            self if self._is_job else None
        )


def _iter_scala_seq(sequence: Any) -> Iterator[Any]:
    return (sequence.apply(i) for i in range(sequence.size()))


def _iter_scanned_paths(rows: DataFrame) -> Iterator[str]:
    """Yield the root paths scanned by ``rows``. ``inputFiles`` would list every file and miss subqueries."""
    plan = rows._jdf.queryExecution().analyzed()
    for query in (plan, *_iter_scala_seq(plan.subqueriesAll())):
        for leaf in _iter_scala_seq(query.collectLeaves()):
            if leaf.nodeName() == "LogicalRelation" and leaf.catalogTable().isEmpty():
                relation = leaf.relation()
                if relation.getClass().getSimpleName() == "HadoopFsRelation":
                    yield from relation.location().rootPaths().mkString(
                        "\n"
                    ).splitlines()


def scoped(function: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Run ``function`` in its own workspace, retaining only the scratch tables that a returned DataFrame reads."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with Workspace(is_job=True) as workspace:
            result = function(*args, **kwargs)
            return workspace.keep(result) if isinstance(result, DataFrame) else result

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that every later read sees the same data."""
    folder = WorkingFolder(rows.sparkSession)
    if workspace := _current_workspace.get():
        workspace._folders[folder.path.rpartition("/")[2]] = folder
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, *metrics: str
) -> tuple[DataFrame, list[Any]]:
    """Like :func:`materialize`, but also return the given SQL aggregates, computed in the same pass."""
    observation = Observation()
    metric_columns = (
        F.expr(metric).alias(f"measure_{i}") for i, metric in enumerate(metrics)
    )
    materialized = materialize(rows.observe(observation, *metric_columns))
    try:
        return materialized, [
            observation.get[f"measure_{i}"] for i in range(len(metrics))
        ]
    except (KeyError, Py4JJavaError):
        # Spark drops the observation from a plan that it can prove to be empty.
        return materialized, list(materialized.selectExpr(*metrics).first())


def cached(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` until the current workspace exits.

    Lost partitions are recomputed, so use this only for deterministic DataFrames.
    """
    workspace = _current_workspace.get()
    if workspace is None:
        raise RuntimeError("a cache needs a workspace that releases it")
    if not (rows.storageLevel.useMemory or rows.storageLevel.useDisk):
        workspace._caches.append(rows.persist())
    return rows


def release(*dfs: DataFrame) -> None:
    """Immediately delete the scratch tables that ``dfs`` read, except those owned by enclosing workspaces."""
    if workspace := _current_workspace.get():
        for df in dfs:
            workspace._remove(workspace._read_by(df))


def once_per_job(key: Hashable, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` once and share it among all steps of a job that request ``key``.

    The next job recomputes it, since the input may have changed.
    """
    workspace = _current_workspace.get()
    job_workspace = workspace and workspace._outermost_job()
    if job_workspace is None:
        return scoped(once_per_job)(key, compute)
    with job_workspace._locks[key]:
        if key not in job_workspace._shared:
            with Workspace() as temp_workspace:
                job_workspace._shared[key] = materialize(compute())
                temp_workspace._hand_over(job_workspace._shared[key], job_workspace)
    return job_workspace._shared[key]
