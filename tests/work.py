"""Collect Spark input and shuffle metrics for a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def measured(spark):
    """Yield a dict populated on exit with ``read`` and ``shuffled`` rows and ``shuffled_bytes``."""
    start_job_id, metrics = _run_marker_job(spark), {}
    yield metrics
    tracker = spark.sparkContext.statusTracker()
    store = spark._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in range(start_job_id + 1, _run_marker_job(spark))
    ]
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["shuffled_bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)


def _run_marker_job(spark) -> int:
    """Run a trivial job and return its ID once the listener bus has recorded all earlier jobs."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    spark.range(1, numPartitions=1).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return max(context.statusTracker().getJobIdsForGroup(group_id))
