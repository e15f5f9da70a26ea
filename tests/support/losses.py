"""Fault injection that simulates lost shuffle output in Spark."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly drop all shuffle output to simulate losing the only executor, then assert a stage was retried."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    job_group = uuid.uuid4().hex

    def drop_shuffle_output() -> None:
        # Back off exponentially so that jobs can finish even on a slow machine.
        delay = 0.2
        while not stop_event.wait(delay):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            delay *= 1.01

    fault_thread = threading.Thread(target=drop_shuffle_output)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    status = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job in status.getJobIdsForGroup(job_group)
        for stage in status.getJobInfo(job).stageIds
    ]
    assert (
        sum(info.currentAttemptId for info in map(status.getStageInfo, stages) if info)
        > 0
    )
