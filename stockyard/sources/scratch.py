"""Intermediate tables in shared storage under ``spark.checkpoint.dir``.

A materialized table truncates lineage, survives executor loss and gives the planner accurate size
statistics. A session's scratch tables share one folder, which is deleted on application exit along
with any tables not cleaned up earlier.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from stockyard.sources.files import ManagedFolder, write_and_read

_INTERMEDIATES: ContextVar[list[ManagedFolder]] = ContextVar("intermediates")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


@functools.cache
def _session_folder(spark: SparkSession) -> str:
    folder = ManagedFolder(
        spark, f"{_get_checkpoint_dir(spark)}/stockyard-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder.path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that is cleaned up on application exit."""
    return f"{_session_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, scratch_path(spark, "table"))
    _INTERMEDIATES.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a DataFrame that scans it."""
    return write_and_read(
        rows, f"{_create_scratch_folder(rows.sparkSession).path}/rows"
    )


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """Delete the scratch tables written inside the block when it exits."""
    scratch_folders: list[ManagedFolder] = []
    token = _INTERMEDIATES.set(scratch_folders)
    try:
        yield
    finally:
        _INTERMEDIATES.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialized(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with freeing_scratch():
            return caller_context.run(materialize, operator(*args, **kwargs))

    return wrapper


class IterationCheckpointer:
    """Checkpoints the state of a loop. Saving a checkpoint deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._current: ManagedFolder | None = None

    def save(self, state_df: DataFrame) -> DataFrame:
        folder = _create_scratch_folder(self._spark)
        state_df.write.parquet(f"{folder.path}/rows")
        if self._current:
            self._current.remove()
        self._current = folder
        return self._spark.read.schema(state_df.schema).parquet(f"{folder.path}/rows")

    def take(self, step: Callable[..., DataFrame], *args) -> DataFrame:
        """Run ``step``, checkpoint its result and delete its intermediate tables."""
        caller_context = copy_context()
        with freeing_scratch():
            return caller_context.run(self.save, step(*args))
