"""Spark session setup and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE use a shuffled hash join when build-side partitions are small, to avoid sorting sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid the overhead of capturing expression call sites and rendering full plans on each replan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults; spark-submit sets `master` if omitted."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` concurrently for all items, so that small tables do not leave the cluster idle.

    Waits for every job, then raises the first failure if there was one.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_with_dependencies(
    spark: SparkSession,
    job: Callable[[Item, Callable[[], None]], None],
    dependencies: Mapping[Item, Iterable[Item]],
) -> None:
    """Like `run_concurrently`, but also pass each job a callback that awaits its dependencies."""
    futures: dict[Item, Future] = {}

    def wait_for(items: Iterable[Item]) -> None:
        for item in items:
            futures[item].result()

    with ThreadPoolExecutor(len(dependencies) or 1) as pool:
        for item in TopologicalSorter(dependencies).static_order():
            wait = partial(wait_for, dependencies[item])
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(job), item, wait
            )
    wait_for(futures)
