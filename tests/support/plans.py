"""Helpers for inspecting Spark query plans and stage metrics."""

import uuid
from contextlib import contextmanager


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, overrides):
    """Temporarily override the session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_stage_ids():
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
        return {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }

    stages, job_tag = [], uuid.uuid4().hex
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield stages
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, get_stage_ids()
    )
    stages += map(jvm_context.statusStore().lastStageAttempt, tracked_stage_ids)
