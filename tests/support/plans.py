"""Helpers for inspecting Spark physical plans and stage metrics."""

import uuid
from contextlib import contextmanager


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Run the query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).partition("\n+- == Initial Plan")[0]


def get_shuffled_columns(df):
    """Return the names of all columns in shuffle exchanges. Requires AQE to be disabled."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return columns


@contextmanager
def job_group(spark):
    """Run the enclosed Spark jobs in a unique job group and yield its ID."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def count_shuffled_rows(spark, job_group):
    """Count the shuffle records written by a job group's finished jobs.

    A streaming query's run ID is also a job group ID.
    """
    return sum(
        stage.shuffleWriteRecords() for stage in get_completed_stages(spark, job_group)
    )


def get_completed_stages(spark, job_group):
    """Return the completed stages of a job group's finished jobs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # A full status store evicts skipped stages first, regardless of age. They wrote no
    # records, so they are safe to ignore.
    stages = [
        store.lastStageAttempt(sid) for sid in stage_ids if tracker.getStageInfo(sid)
    ]
    completed = [stage for stage in stages if stage.status().name() == "COMPLETE"]
    assert len(completed) == sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return completed


def assert_no_slow_operators(df):
    plan = get_physical_plan(df)
    assert not [
        name for name in ("Cartesian", "NestedLoop", "BatchEvalPython") if name in plan
    ]
