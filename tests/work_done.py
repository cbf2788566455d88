"""Collect input, shuffle and memory metrics for Spark jobs from a dedicated event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import mkdtemp
from typing import NamedTuple

from pyspark.sql import SparkSession


class WorkloadMetrics(NamedTuple):
    read: int
    shuffled: int
    shuffled_bytes: int
    most_received: int
    most_memory: int


def work_of(
    spark: SparkSession, temp_dir: Path, job: Callable[[], object]
) -> WorkloadMetrics:
    log_dir = Path(mkdtemp(dir=temp_dir))
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    events = map(json.loads, (log_dir / "work").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return WorkloadMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        max(
            (
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            ),
            default=0,
        ),
        max((task["Peak Execution Memory"] for task in task_metrics), default=0),
    )
