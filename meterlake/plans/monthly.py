"""The monthly pipeline: find the input file, load it, validate it, build gold and test the result.

Each task processes multiple months as a single Spark job instead of one job per month. The result
is the same as running the months sequentially in ascending order.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterlake.functions.months import checked_months
from meterlake.layers import bronze, gold, marts
from meterlake.plans import task_log
from meterlake.plans.task_log import (
    BUILD,
    DOWNLOAD,
    LOAD,
    TASKS,
    TEST,
    VALIDATE,
    TaskLog,
)
from meterlake.quality import gate, integrity, profiling
from meterlake.reports import demand
from meterlake.session import run_concurrently
from meterlake.sources.landing import LandingZone
from meterlake.sources.tables import MonthlyTable, utc_now_naive
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A task's error messages, keyed by month. Successful months are omitted.
ErrorsByMonth = dict[str, str]
_READ_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)

FAILURE_STATUS = {
    DOWNLOAD: "input_missing",
    LOAD: "load_failed",
    VALIDATE: "gate_failed",
    BUILD: "build_failed",
    TEST: "tests_failed",
}


@dataclass(frozen=True)
class TaskFailure:
    """The task that failed for a month, and the reason."""

    task: str
    reason: str


@dataclass(frozen=True)
class MonthReport:
    """The result of `run_single_month`. `top_zones` is empty if a task failed."""

    halt: TaskFailure | None
    profile: Row | None
    top_zones: DataFrame


def run_months(
    landing: LandingZone, warehouse: Warehouse, months: Iterable[str]
) -> dict[str, TaskFailure]:
    """Run all tasks for `months` and return the failures by month. Safe to rerun."""
    pending_tasks = dict.fromkeys(months, TASKS)
    return run_tasks(
        landing, warehouse, TaskLog(warehouse.task_attempts, "run"), pending_tasks
    )


def run_single_month(
    landing: LandingZone, warehouse: Warehouse, month: str
) -> MonthReport:
    """Profile and run one month, then report its three busiest pickup zones from gold."""
    profile = None
    if landing.has_month(month):
        profile = profiling.profile_months(landing.read_month(month)).first()
        log.info("profile: %s", profile)
    failure = run_months(landing, warehouse, [month]).get(month)
    facts = warehouse.fact_trips.read_months([] if failure else [month])
    return MonthReport(
        failure, profile, demand.top_pickup_zones(facts, warehouse.dim_location.read())
    )


def run_tasks(
    landing: LandingZone,
    warehouse: Warehouse,
    attempt_log: TaskLog,
    pending_tasks: Mapping[str, Collection[str]],
) -> dict[str, TaskFailure]:
    """Run each month's pending tasks in order and log every outcome.

    A month stops at its first failure, without rolling back its earlier tasks or blocking other
    months. Errors not attributable to a month, such as a corrupt lookup table or a cluster failure,
    are raised and leave the unfinished tasks scheduled so that they can be resumed.
    """
    sorted_months = checked_months(pending_tasks)
    if any(BUILD in tasks for tasks in pending_tasks.values()):
        bronze.load_lookups(landing, warehouse)
    if any(pending_tasks.values()):
        attempt_log.schedule(
            (month, task) for month in sorted_months for task in pending_tasks[month]
        )
    handlers = {
        DOWNLOAD: partial(_find_missing_inputs, landing),
        LOAD: partial(_load, landing, warehouse, attempt_log.job),
        VALIDATE: partial(_validate, warehouse),
        BUILD: partial(_run_build_stage, warehouse),
        TEST: partial(_run_test_stage, warehouse),
    }
    failures: dict[str, TaskFailure] = {}
    for task, handler in handlers.items():
        months = [
            month
            for month in sorted_months
            if task in pending_tasks[month] and month not in failures
        ]
        if not months:
            continue
        started_at = utc_now_naive()
        errors = handler(months)
        attempt_log.finish(
            task, {month: errors.get(month) for month in months}, started_at
        )
        for month, reason in sorted(errors.items()):
            log.warning("%s stopped at %s: %s", month, task, reason)
            failures[month] = TaskFailure(task, reason)
    return failures


def get_run_status(warehouse: Warehouse) -> DataFrame:
    """Return each logged month's latest run status and its bronze and fact row counts."""

    def has_task_state(task: str, state: str) -> Column:
        return (
            F.count_if((F.col("task_name") == task) & (F.col("task_state") == state))
            > 0
        )

    status = F.coalesce(
        *[
            F.when(has_task_state(task, "failed"), name)
            for task, name in FAILURE_STATUS.items()
        ],
        F.when(has_task_state(TEST, "success"), "success").otherwise("unfinished"),
    )
    attempts = task_log.get_latest_attempts(warehouse.task_attempts.read())
    months = attempts.groupBy("year_month").agg(status.alias("status"))
    return with_row_counts(
        months, bronze_rows=warehouse.bronze_trips, fact_rows=warehouse.fact_trips
    )


def with_row_counts(months: DataFrame, **tables: MonthlyTable) -> DataFrame:
    """Add each table's row count for the month, in a column named after its keyword argument."""
    for name, table in tables.items():
        counts = table.read().groupBy("year_month").agg(F.count("*").alias(name))
        months = months.join(counts, "year_month", "left")
    return months.fillna(0, list(tables))


def _find_missing_inputs(landing: LandingZone, months: list[str]) -> ErrorsByMonth:
    return {
        month: "its file has not landed"
        for month in months
        if not landing.has_month(month)
    }


def _load(
    landing: LandingZone, warehouse: Warehouse, job: str, months: list[str]
) -> ErrorsByMonth:
    """Load all months in one write. On failure, report unreadable files and retry the rest."""
    try:
        bronze.load_months(landing, warehouse, months, job)
        return {}
    except _READ_ERRORS:
        read_results = run_concurrently(
            landing.spark, *[partial(_get_read_error, landing, m) for m in months]
        )
        errors = {month: error for month, error in zip(months, read_results) if error}
        if not errors:
            raise
    if readable_months := [month for month in months if month not in errors]:
        bronze.load_months(landing, warehouse, readable_months, job)
    return errors


def _get_read_error(landing: LandingZone, month: str) -> str | None:
    try:
        landing.read_month(month).write.format("noop").mode("append").save()
    except _READ_ERRORS as error:
        return f"{type(error).__name__}: {error}"
    return None


def _validate(warehouse: Warehouse, months: list[str]) -> ErrorsByMonth:
    report = gate.validate_months(
        warehouse, warehouse.bronze_trips.read_months(months), months
    )
    return {
        m: f"failed checks: {', '.join(names)}"
        for m, names in report.failed_checks.items()
    }


def _run_build_stage(warehouse: Warehouse, months: list[str]) -> ErrorsByMonth:
    gold.publish_months(warehouse, months)
    if warehouse.daily_zones.exists():
        marts.refresh_daily_zones(warehouse, months)
    return {}


def _run_test_stage(warehouse: Warehouse, months: list[str]) -> ErrorsByMonth:
    report = integrity.check_changes(warehouse)
    failed_tests = {
        month: report.errors_without(months[n:])
        for n, month in enumerate(months, start=1)
    }
    return {
        month: f"failed tests: {', '.join(names)}"
        for month, names in failed_tests.items()
        if names
    }
