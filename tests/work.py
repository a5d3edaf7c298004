"""Collect stage metrics for an action from Spark's status store."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int
    bytes_written: int
    rows_scanned: int


def run_with_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, list[StageMetrics]]:
    """Run ``action`` and return its result and per-stage metrics. ``rows_read`` counts shuffle read records."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store = jvm_sc.statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # A full status store evicts skipped stages first, even recent ones. They did no work, but all others must be present.
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    num_completed = sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    assert sum(stage.status().name() == "COMPLETE" for stage in stages) == num_completed
    return result, [
        StageMetrics(
            s.numTasks(),
            s.shuffleReadRecords(),
            s.shuffleWriteRecords(),
            s.shuffleWriteBytes(),
            s.outputBytes(),
            s.inputRecords(),
        )
        for s in stages
    ]
