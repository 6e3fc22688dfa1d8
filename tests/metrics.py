"""Collect stage metrics and query plans for a block of test code from Spark's status stores."""

from __future__ import annotations

import re
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Measured:
    """Context manager that sets ``rows_read``, ``rows_shuffled`` and physical ``plans`` on exit."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext._jsc.sc()
        self._queries = spark._jsparkSession.sharedState().statusStore()

    def _marks(self) -> tuple[int, int]:
        self._context.listenerBus().waitUntilEmpty()
        executions = self._queries.executionsList()
        next_query_id = (
            executions.last().executionId() + 1 if executions.nonEmpty() else 0
        )
        return self._context.dagScheduler().numTotalJobs(), next_query_id

    def __enter__(self) -> Measured:
        self._first_job, self._first_query = self._marks()
        return self

    def __exit__(self, *_) -> None:
        (next_job_id, next_query_id), store = self._marks(), self._context.statusStore()
        jobs = (store.job(job_id) for job_id in range(self._first_job, next_job_id))
        stage_ids = {
            int(n) for job in jobs for n in job.stageIds().mkString(" ").split()
        }
        stages = []
        for stage_id in stage_ids:
            # Spark evicts skipped stages early. They process no rows, so they are safe to ignore.
            with suppress(Py4JJavaError):
                stages.append(store.lastStageAttempt(stage_id))
        self.rows_read = sum(stage.inputRecords() for stage in stages)
        self.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
        queries = (
            self._queries.execution(n) for n in range(self._first_query, next_query_id)
        )
        self.plans = [
            query.get().physicalPlanDescription()
            for query in queries
            if query.isDefined()
        ]

    def shuffles_of(self, column: str) -> int:
        """Count the executed exchanges that include ``column``. Requires ``formatted`` plans."""
        exchange_inputs = (
            plan[plan.index(f"\n({node_id}) Exchange") :].splitlines()[2]
            for plan in self.plans
            for node_id in re.findall(
                r"- Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
            )
        )
        return sum(f"{column}#" in columns for columns in exchange_inputs)
