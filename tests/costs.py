"""Collect Spark stage metrics for the jobs triggered by an action."""

import uuid


def sum_stage_metric(spark, metric: str, action) -> int:
    """Run `action` and sum `metric`, such as inputRecords or shuffleWriteBytes, over all of its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        getattr(store.lastStageAttempt(stage), metric)()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
