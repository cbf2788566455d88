"""Scratch tables stored in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_single_process
from tillhouse.sources.files import Folder
from tillhouse.sources.target import Target

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active `freeing_shuffles` blocks and the config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_app_scratch_dir(spark: SparkSession, checkpoint_dir: str) -> str:
    return Folder(spark, checkpoint_dir).temporary_folder("tillhouse-")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors and deleted on application exit."""
    return f"{_get_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{label}-{uuid4().hex}"


def scratch_target(spark: SparkSession, label: str) -> Target:
    """Return an empty target for a dry run. It is deleted on application exit."""
    return Target(spark, scratch_path(spark, label))


def materialize(
    df: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write `df` to a scratch table with the given Parquet options and read it back.

    This truncates the lineage and gives every later use the same rows. Unlike a checkpoint, the
    table supports column pruning and has accurate size statistics for join planning.
    """
    return _write_and_read_back(
        df, scratch_path(df.sparkSession, "rows"), partition_by, **options
    )


@contextmanager
def briefly_materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits, for long-running jobs."""
    with Workspace(df.sparkSession) as workspace:
        yield workspace.store(df)


class Workspace:
    """Manages the scratch tables of an iterative job, retaining only those still needed.

    Storing a table cleans up its upstream shuffle files. A table is deleted when it is released or
    when the `with` block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._held: dict[int, tuple[DataFrame, Folder]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*[table for table, _ in self._held.values()])

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        """Write `df` with the given Parquet options and read it back."""
        folder = Folder(self._spark, get_checkpoint_dir(self._spark))
        try:
            with freeing_shuffles(self._spark):
                table = _write_and_read_back(
                    df, folder / folder.fresh_name("tillhouse-"), **options
                )
        except BaseException:
            folder.remove_fresh()
            raise
        self._held[id(table)] = table, folder
        return table

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a result that remains available after the workspace is closed."""
        with freeing_shuffles(self._spark):
            return materialize(df)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`."""
        for table in tables:
            self._held.pop(id(table))[1].remove_fresh()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for GC."""
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df
