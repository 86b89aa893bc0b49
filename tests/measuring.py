"""Collect Spark execution metrics and query plans for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with 'stages' and 'tasks' counts and 'shuffled' and 'written' bytes."""
    context = spark.sparkContext._jsc.sc()

    def iter_latest_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    metrics = Counter()
    last_stage_id = next((stage.stageId() for stage in iter_latest_stages()), -1)
    yield metrics
    for stage in iter_latest_stages():
        if stage.stageId() <= last_stage_id:
            break
        metrics.update(stages=1, tasks=stage.numCompleteTasks())
        metrics.update(shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes())


@contextmanager
def shuffle_shares(spark: SparkSession, plan_substring: str) -> Iterator[list[int]]:
    """Yield a list populated on exit with shuffle records read per task, for plans containing `plan_substring`."""
    context = spark.sparkContext._jsc.sc()
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_jvm(iterator):
        while iterator.hasNext():
            yield iterator.next()

    def iter_latest_queries():
        context.listenerBus().waitUntilEmpty()
        return iter_jvm(store.executionsList().reverseIterator())

    records_per_task = []
    last_execution_id = next(
        (query.executionId() for query in iter_latest_queries()), -1
    )
    yield records_per_task
    for query in iter_latest_queries():
        if query.executionId() <= last_execution_id:
            break
        if plan_substring in query.physicalPlanDescription():
            for stage_id in iter_jvm(query.stages().iterator()):
                for task in iter_jvm(
                    context.statusStore().taskList(stage_id, 0, 10_000).iterator()
                ):
                    task_metrics = iter_jvm(task.taskMetrics().iterator())
                    records_per_task.extend(
                        metrics.shuffleReadMetrics().recordsRead()
                        for metrics in task_metrics
                    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of each query executed in the block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_latest_queries():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        queries = store.executionsList().reverseIterator()
        while queries.hasNext():
            yield queries.next()

    plans = []
    last_execution_id = next(
        (query.executionId() for query in iter_latest_queries()), -1
    )
    yield plans
    for query in iter_latest_queries():
        if query.executionId() <= last_execution_id:
            break
        plans.append(query.physicalPlanDescription())
