"""Pipeline recovery: backfill missed months and resume interrupted runs."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.months import checked_months, month_range
from meterlake.layers import bronze, gold
from meterlake.plans import task_log
from meterlake.plans.monthly import get_run_status, run_tasks, with_row_counts
from meterlake.plans.task_log import (
    DOWNLOAD,
    LOAD,
    TASKS,
    TEST,
    RunState,
    TaskLog,
    get_months_by_task_state,
)
from meterlake.quality import integrity
from meterlake.schemas import BOOLEAN, LONG, STRING, schema_of
from meterlake.session import run_concurrently
from meterlake.sources.dataset import get_distinct_months
from meterlake.sources.landing import ArchiveLandingZone, LandingZone
from meterlake.sources.tables import from_records, repartition_for_monthly_write
from meterlake.sources.warehouse import Warehouse

BACKFILL_REPORT = schema_of(
    year_month=STRING, action=STRING, loaded_rows=LONG, bronze_rows=LONG
)
RESUME_REPORT = schema_of(
    year_month=STRING,
    action=STRING,
    open_task=STRING,
    failed_task=STRING,
    halted_at=STRING,
)


def get_backfilled_months(warehouse: Warehouse) -> set[str]:
    """Return the months a backfill skips: those that passed tests or were already backfilled."""
    attempts = warehouse.task_attempts.read()
    backfill_attempts = attempts.filter(F.col("job") == "backfill")
    return {
        *get_months_by_task_state(attempts, TEST, "success"),
        *get_months_by_task_state(backfill_attempts, LOAD, "success"),
    }


def backfill(
    landing: LandingZone, warehouse: Warehouse, months: Iterable[str]
) -> DataFrame:
    """Load each pending month into bronze, from the earliest to the latest of `months`.

    Months are loaded and logged individually, so an interruption or bad file affects only one
    month. Downstream tasks are left scheduled for `resume`. Each month is reported as 'skipped',
    'missing', 'unreadable' or 'loaded'.
    """
    completed_months = get_backfilled_months(warehouse)
    attempt_log = TaskLog(warehouse.task_attempts, "backfill")

    def backfill_month(month: str) -> str:
        if month in completed_months:
            return "skipped"
        if not landing.has_month(month):
            return "missing"
        attempt_log.schedule(
            (month, task) for task in TASKS if task not in (DOWNLOAD, LOAD)
        )
        failures = run_tasks(landing, warehouse, attempt_log, {month: (DOWNLOAD, LOAD)})
        return "unreadable" if failures else "loaded"

    actions = {month: backfill_month(month) for month in month_range(months)}
    row_counts = warehouse.bronze_trips.rows_by_month(actions)
    records = [
        {
            "year_month": month,
            "action": action,
            "loaded_rows": row_counts.get(month, 0) if action == "loaded" else 0,
            "bronze_rows": row_counts.get(month, 0),
        }
        for month, action in actions.items()
    ]
    return from_records(warehouse.spark, records, BACKFILL_REPORT)


class CatchUpJob:
    """Run the full pipeline for missed months, including building and testing gold.

    Months that already passed tests are skipped. Others restart regardless of scheduler-logged
    state, skipping only tasks completed by this library. Missing or unreadable files are retried,
    while quality gate and test failures require manual intervention.
    """

    JOB = "catch_up"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        attempts = warehouse.task_attempts.read()
        tested_months, catch_up_months, internal_attempts = run_concurrently(
            warehouse.spark,
            lambda: get_months_by_task_state(attempts, TEST, "success"),
            lambda: get_distinct_months(attempts.filter(F.col("job") == self.JOB)),
            task_log.get_latest_attempts(attempts.dropna(subset="job")).collect,
        )
        self.skipped = set(tested_months) - set(catch_up_months)
        self._runs = task_log.get_run_states(internal_attempts)

    def needing_no_file(self) -> list[str]:
        """Return the months that have no pending load and so need no input file."""
        return [
            month
            for month in {*self.skipped, *self._runs}
            if LOAD not in self._due(month)
        ]

    def run(self, landing: LandingZone, months: Iterable[str]) -> None:
        """Run the pending tasks for the given months."""
        pending_tasks = {month: self._due(month) for month in months}
        run_tasks(
            landing,
            self.warehouse,
            TaskLog(self.warehouse.task_attempts, self.JOB),
            pending_tasks,
        )
        if not self.warehouse.test_results.exists():
            integrity.check_changes(self.warehouse)

    def report(self, months: Iterable[str]) -> DataFrame:
        """Return each month's run status and row counts, marking 'skipped' and 'missing' (no rows)."""
        records = [
            {"year_month": month, "skipped": month in self.skipped} for month in months
        ]
        schema = schema_of(year_month=STRING, skipped=BOOLEAN)
        status = F.coalesce("status", F.lit("unfinished"))
        is_empty = (status == "gate_failed") & (F.col("bronze_rows") == 0)
        report_status = F.when(F.col("skipped"), "skipped")
        report_status = report_status.when(
            (status == "input_missing") | is_empty, "missing"
        ).otherwise(status)
        return (
            from_records(self.warehouse.spark, records, schema)
            .join(get_run_status(self.warehouse), "year_month", "left")
            .select(
                "year_month", report_status.alias("status"), "bronze_rows", "fact_rows"
            )
            .fillna(0)
        )

    def _due(self, month: str) -> list[str]:
        run = self._runs.get(month, RunState({}))
        if month in self.skipped:
            return []
        return (
            list(TASKS) if run.failed_task in (DOWNLOAD, LOAD) else run.remaining_tasks
        )


def get_months_awaiting_files(attempts: DataFrame) -> list[str]:
    """Return the months for which `resume` needs a file in the landing zone."""
    runs = task_log.get_run_states(task_log.get_latest_attempts(attempts).collect())
    return [
        month
        for month, run in runs.items()
        if {DOWNLOAD, LOAD} & set(run.remaining_tasks)
    ]


def resume(
    landing: LandingZone, warehouse: Warehouse, months: Iterable[str] | None = None
) -> DataFrame:
    """Run unfinished tasks for `months` (default: all logged), stopping before any failed task.

    `action` ('complete', 'blocked' or 'resumed'), `open_task` and `failed_task` reflect the state
    before resuming. `halted_at` is the failed task that blocks the month afterwards, if any.
    """
    attempt_log = TaskLog(warehouse.task_attempts, "resume")
    target_months = (
        list(attempt_log.earlier_runs) if months is None else checked_months(months)
    )
    if unknown := [
        month for month in target_months if month not in attempt_log.earlier_runs
    ]:
        raise ValueError(f"there is no run to resume for {', '.join(unknown)}")
    runs = {month: attempt_log.earlier_runs[month] for month in target_months}
    pending_tasks = {month: run.remaining_tasks for month, run in runs.items()}
    failures = run_tasks(landing, warehouse, attempt_log, pending_tasks)
    records = [
        {
            "year_month": month,
            "action": _get_resume_action(run),
            "open_task": run.open_task,
            "failed_task": run.failed_task,
            "halted_at": failures[month].task if month in failures else run.failed_task,
        }
        for month, run in runs.items()
    ]
    report = from_records(warehouse.spark, records, RESUME_REPORT)
    return with_row_counts(report, bronze_rows=warehouse.bronze_trips)


def restore_from_task_log(
    warehouse: Warehouse,
    landing: ArchiveLandingZone,
    is_loaded: Callable[[RunState], bool],
    is_published: Callable[[RunState], bool] | None = None,
) -> None:
    """Restore missing warehouse tables to the state recorded in the dataset's task log.

    Seed the log and load matching months into bronze and optionally gold, bypassing the gate.
    """
    log_table = warehouse.task_attempts
    trips = landing.dataset.trips()
    warehouse.fill_if_absent(
        log_table,
        lambda: task_log.seed_task_log(log_table, landing.dataset.task_attempts()),
    )
    runs = task_log.get_run_states(
        task_log.get_latest_attempts(log_table.read().filter("job IS NULL")).collect()
    )

    def filter_trips(predicate: Callable[[RunState], bool]) -> DataFrame:
        return trips.filter(
            trips.year_month.isin([month for month in runs if predicate(runs[month])])
        )

    def load_bronze() -> None:
        warehouse.bronze_trips.replace(
            repartition_for_monthly_write(filter_trips(is_loaded))
        )

    def publish_gold() -> None:
        bronze.load_lookups(landing, warehouse)
        gold.rebuild(warehouse, filter_trips(is_published))

    restore_tasks = [
        partial(warehouse.fill_if_absent, warehouse.bronze_trips, load_bronze)
    ]
    if is_published:
        restore_tasks.append(
            partial(warehouse.fill_if_absent, warehouse.silver_trips, publish_gold)
        )
    run_concurrently(warehouse.spark, *restore_tasks)


def _get_resume_action(run: RunState) -> str:
    if run.open_task is None:
        return "complete"
    return "resumed" if run.remaining_tasks else "blocked"
