"""Capture the file scans of a Spark job, including those of its intermediate actions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_METADATA_LENGTH_KEY = "spark.sql.maxMetadataStringLength"
EXPLAIN_MODE_KEY = "spark.sql.ui.explainMode"


@contextmanager
def capture_scans(spark: SparkSession, step: str = "FileScan") -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan line of each file scan in the block.

    Set ``step`` to capture a different physical plan operator instead.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def get_latest_executions(count: int) -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - count), count
        )
        return [executions.apply(index) for index in range(executions.size())]

    previous_execution_id = max(
        (execution.executionId() for execution in get_latest_executions(1)), default=-1
    )
    settings = {
        MAX_METADATA_LENGTH_KEY: "5000",
        EXPLAIN_MODE_KEY: "simple",
        "spark.sql.adaptive.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield scans
    finally:
        for name in settings:
            spark.conf.unset(name)
    for execution in get_latest_executions(100):
        if execution.executionId() > previous_execution_id:
            plan_lines = execution.physicalPlanDescription().splitlines()
            scans += [line for line in plan_lines if step in line]
