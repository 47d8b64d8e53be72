"""Task attempt log, used to track run state and resume interrupted runs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlake.sources.tables import LogTable, utc_now_naive

DOWNLOAD, LOAD, VALIDATE, BUILD, TEST = TASKS = (
    "download",
    "load_bronze",
    "validate_bronze",
    "build_models",
    "test_models",
)


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt's `task_state` and `try_number` for each month and task."""
    return attempts.groupBy("year_month", "task_name").agg(
        F.max_by("task_state", F.struct("try_number", "attempt_id")).alias(
            "task_state"
        ),
        F.max("try_number").alias("try_number"),
        F.max("attempt_id").alias("highest_id"),
    )


@dataclass(frozen=True)
class RunState:
    """The latest state of each attempted task in one month's run."""

    states: dict[str, str | None]

    def is_tested(self) -> bool:
        return self.states.get(TEST) == "success"

    @property
    def open_task(self) -> str | None:
        return next(
            (task for task in TASKS if self.states.get(task) != "success"), None
        )

    @property
    def failed_task(self) -> str | None:
        return next((task for task in TASKS if self.states.get(task) == "failed"), None)

    @property
    def remaining_tasks(self) -> list[str]:
        """Unfinished tasks upstream of the first failure, which requires manual intervention."""
        runnable_tasks = (
            TASKS[: TASKS.index(self.failed_task)] if self.failed_task else TASKS
        )
        return [task for task in runnable_tasks if self.states.get(task) != "success"]


def get_run_states(latest_attempts: Iterable[Row]) -> dict[str, RunState]:
    """Build run states from `get_latest_attempts` rows, keyed by month in ascending order."""
    runs: dict[str, RunState] = {}
    for row in sorted(latest_attempts):
        runs.setdefault(row.year_month, RunState({})).states[
            row.task_name
        ] = row.task_state
    return runs


def seed_task_log(table: LogTable, attempts: DataFrame) -> None:
    """Initialize the log with attempts recorded by an external scheduler."""
    table.replace(attempts.withColumn("job", F.lit(None).cast("string")))


def get_months_by_task_state(attempts: DataFrame, task: str, *states: str) -> list[str]:
    """Return the months whose latest attempt at `task` is in one of the given states."""
    latest_attempts = get_latest_attempts(attempts.filter(F.col("task_name") == task))
    return sorted(
        row.year_month for row in latest_attempts.collect() if row.task_state in states
    )


class TaskLog:
    """Log writer for one job run. Reads the stored log once, then numbers and appends attempts."""

    def __init__(self, table: LogTable, job: str):
        self._table, self.job = table, job
        latest_attempts = (
            get_latest_attempts(table.read()).collect() if table.exists() else []
        )
        self._tries = {
            (row.year_month, row.task_name): row.try_number for row in latest_attempts
        }
        self._last_id = max((row.highest_id for row in latest_attempts), default=0)
        self.earlier_runs = get_run_states(latest_attempts)

    def schedule(self, tasks: Iterable[tuple[str, str]]) -> None:
        """Mark (month, task) pairs as scheduled, so a resumed run ignores stale successes."""
        self._table.append(
            [self._entry(month, task, "scheduled") for month, task in tasks]
        )

    def finish(
        self, task: str, errors: dict[str, str | None], started_at: datetime
    ) -> None:
        """Log the task's outcome for each month: 'failed' if it has an error, else 'success'."""
        timestamps = {"started_at": started_at, "ended_at": utc_now_naive()}
        self._table.append(
            self._entry(
                month,
                task,
                "failed" if error else "success",
                log_text=error,
                **timestamps
            )
            for month, error in errors.items()
        )

    def _entry(self, month: str, task: str, state: str, **extra_fields) -> dict:
        self._last_id += 1
        return {
            "attempt_id": self._last_id,
            "year_month": month,
            "task_name": task,
            "try_number": self._tries.get((month, task), 0) + 1,
            "task_state": state,
            "job": self.job,
            **extra_fields,
        }
