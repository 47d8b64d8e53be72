"""Not-null, uniqueness, accepted-value and foreign-key tests on the silver and gold layers.

Failure counts are additive across months: a trip key includes the pickup time, so duplicates can
only occur within a month, and likewise within a calendar month for datetime keys. Counts from the
trip-level tests are therefore cached, and stay valid until a file they depend on is replaced.
Results always cover the whole warehouse, but testing after a monthly run scans only one month.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterlake.functions.keys import pack_key
from meterlake.functions.months import month_of
from meterlake.layers import time_dimension
from meterlake.layers.silver import SILVER_VIEW
from meterlake.operators.reshape import explode_records, value_counts
from meterlake.schemas import CODE_COLUMNS, TEST_FAILURE, PAYMENT_CODES, ROUTE_COLUMNS
from meterlake.session import bounded_tasks, run_concurrently
from meterlake.sources import files
from meterlake.sources.tables import Table, from_records
from meterlake.sources.warehouse import Warehouse

FACTS, TIMES = "fact_trips", "dim_datetime"
REQUIRED_IN_SILVER = (
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
    "fare_amount",
)
TIME_KEYS = ("pickup_datetime_key", "dropoff_datetime_key")
PRIMARY_KEYS = {
    FACTS: "trip_key",
    TIMES: "datetime_key",
    "dim_location": "location_id",
    "dim_vendor": "vendor_id",
    "dim_payment": "payment_type",
}
SMALL_DIMENSIONS = {
    "dim_location": ROUTE_COLUMNS,
    "dim_vendor": ("vendor_id",),
    "dim_payment": ("payment_type",),
}

# Every test as (table, column, test).
TESTS = (
    *[(SILVER_VIEW, column, "not_null") for column in REQUIRED_IN_SILVER],
    *[
        (table, key, test)
        for table, key in PRIMARY_KEYS.items()
        for test in ("not_null", "unique")
    ],
    ("dim_payment", "payment_type", "accepted_values"),
    *[
        (FACTS, column, test)
        for column in (*CODE_COLUMNS, *TIME_KEYS)
        for test in ("not_null", "relationships")
    ],
)
# Distinct trips can match on every column in this key, so duplicates are only a warning.
WARN_ONLY_TEST = (FACTS, "trip_key", "unique")


@dataclass(frozen=True)
class IntegrityReport:
    """Persisted results of all tests, plus the per-month failures of error-level tests."""

    results: DataFrame
    errors: list[Row]

    @property
    def passed(self) -> bool:
        return not self.errors

    def errors_without(self, months: Collection[str]) -> list[str]:
        """Return the tests that would still fail if `months` had not been published."""
        remaining = [error for error in self.errors if error.year_month not in months]
        return sorted(
            {f"{e.test_name}({e.model_name}.{e.column_name})" for e in remaining}
        )


def check_warehouse(warehouse: Warehouse) -> IntegrityReport:
    """Run every test on the full silver and gold tables and persist the results.

    `first_month` is the earliest month with failing trips, or null for a lookup table failure.
    """
    return _run_integrity_tests(warehouse, [])


def check_changes(warehouse: Warehouse) -> IntegrityReport:
    """Return the same results as `check_warehouse`, reading only new or changed months."""

    def is_cache_valid(entry: Row) -> bool:
        paths = [warehouse.root + path for path in entry.witnesses]
        return all(files.exists(warehouse.spark, path) for path in paths)

    cached = (
        warehouse.tested_months.read().collect()
        if warehouse.tested_months.exists()
        else []
    )
    return _run_integrity_tests(warehouse, list(filter(is_cache_valid, cached)))


def _run_integrity_tests(warehouse: Warehouse, cached: list[Row]) -> IntegrityReport:
    def get_untested_months(table: str, months: Iterable[str]) -> set[str]:
        return set(months) - {
            entry.year_month for entry in cached if entry.part == table
        }

    months = get_untested_months(
        FACTS, [*warehouse.fact_trips.months(), *warehouse.silver_trips.months()]
    )
    month_dependencies = time_dimension.get_calendar_months(warehouse, months)
    calendar_months = get_untested_months(TIMES, warehouse.dim_datetime.months()).union(
        *month_dependencies.values()
    )
    cached = [
        row
        for row in cached
        if row.part == FACTS or row.year_month not in calendar_months
    ]

    facts = _pack_keys(
        warehouse.fact_trips.read_months(months), PRIMARY_KEYS[FACTS], *TIME_KEYS
    )
    time_dim = _pack_keys(
        warehouse.dim_datetime.read_months(calendar_months), PRIMARY_KEYS[TIMES]
    )
    with bounded_tasks(warehouse.spark, len(TIME_KEYS) * facts.count()):
        code_failures, time_failures, *trip_failure_lists = run_concurrently(
            warehouse.spark,
            _find_small_dimension_failures(warehouse, facts, months).collect,
            _find_primary_key_failures(
                TIMES, time_dim, F.trunc("trip_date", "month")
            ).collect,
            _find_primary_key_failures(FACTS, facts, F.col("year_month")).collect,
            _find_silver_failures(warehouse.silver_trips.read_months(months)).collect,
            lambda: _find_time_key_failures(facts, time_dim),
        )
    new_failures = {
        TIMES: time_failures,
        FACTS: [row for rows in trip_failure_lists for row in rows],
    }
    updated_cache = [row.asDict() for row in cached] + [
        {
            "part": table,
            "year_month": month,
            "witnesses": [path.removeprefix(warehouse.root) for path in paths],
            "faults": [
                failure
                for failure in new_failures[table]
                if failure.year_month == month
            ],
        }
        for (table, month), paths in _get_file_dependencies(
            warehouse, month_dependencies, calendar_months
        ).items()
    ]
    failures = [
        *code_failures,
        *time_failures,
        *new_failures[FACTS],
        *[f for row in cached for f in row.faults],
    ]
    run_concurrently(
        warehouse.spark,
        lambda: _overwrite_table(
            warehouse.test_results,
            [_build_test_result(test, failures) for test in TESTS],
        ),
        lambda: _overwrite_table(warehouse.tested_months, updated_cache),
    )
    errors = [failure for failure in failures if failure[:3] != WARN_ONLY_TEST]
    return IntegrityReport(warehouse.test_results.read(), errors)


def _pack_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.withColumns({key: pack_key(key) for key in keys})


def _get_file_dependencies(
    warehouse: Warehouse,
    month_dependencies: dict[str, set[str]],
    calendar_months: set[str],
) -> dict[tuple[str, str], list[str]]:
    """Map each tested (table, month) to one file from every partition its tests read."""
    time_dim_files = warehouse.dim_datetime.witnesses(calendar_months)
    paths = defaultdict(
        list, {(TIMES, month): [path] for month, path in time_dim_files.items()}
    )
    for table in (warehouse.silver_trips, warehouse.fact_trips):
        for month, path in table.witnesses(month_dependencies).items():
            paths[FACTS, month].append(path)
    for month, referenced_months in month_dependencies.items():
        paths[FACTS, month] += [
            time_dim_files[m] for m in sorted(referenced_months & time_dim_files.keys())
        ]
    return paths


def _build_test_result(test: tuple[str, str, str], failures: list[Row]) -> dict:
    test_failures = [failure for failure in failures if failure[:3] == test]
    return dict(zip(TEST_FAILURE.names, test)) | {
        "failures": sum(row.failures for row in test_failures),
        "status": (
            "pass"
            if not test_failures
            else "warn" if test == WARN_ONLY_TEST else "error"
        ),
        "first_month": min(
            filter(None, (row.year_month for row in test_failures)), default=None
        ),
    }


def _overwrite_table(table: Table, records: list[dict]) -> None:
    table.replace(from_records(table.spark, records, table.schema))


def _find_silver_failures(trips: DataFrame) -> DataFrame:
    tests = [
        (name, "not_null", F.count_if(F.isnull(name))) for name in REQUIRED_IN_SILVER
    ]
    return _count_failures_by_month(trips, SILVER_VIEW, tests)


def _find_primary_key_failures(table: str, df: DataFrame, month: Column) -> DataFrame:
    """Count primary key failures. Rows sharing a key must share a `month` (date or string)."""
    key_column = PRIMARY_KEYS[table]
    value = F.col("value")
    row_count = F.col("count")
    failure_conditions = {
        "not_null": value.isNull(),
        "unique": value.isNotNull() & (row_count > 1),
    }
    if table == "dim_payment":
        failure_conditions["accepted_values"] = ~value.isin(list(PAYMENT_CODES))
    invalid_keys = (
        df.groupBy(month.alias("month"), F.col(key_column).alias("value"))
        .count()
        .filter(reduce(or_, failure_conditions.values()))
        .withColumn("year_month", month_of("month"))
    )
    weight = F.when(value.isNull(), row_count).otherwise(1)
    tests = [
        (key_column, test, F.sum(F.when(condition, weight)))
        for test, condition in failure_conditions.items()
    ]
    return _count_failures_by_month(invalid_keys, table, tests)


def _find_time_key_failures(facts: DataFrame, time_dim: DataFrame) -> list[Row]:
    """Count null and orphan datetime keys, pre-aggregating before each shuffle to avoid skew.

    Attributing failures to a month and column needs extra shuffles, so it is skipped if none exist.
    """
    dim_keys = time_dim.select(F.col(PRIMARY_KEYS[TIMES]).alias("value"))
    if _all_keys_exist(
        facts.select(F.explode(F.array(*TIME_KEYS)).alias("value")), dim_keys
    ):
        return []
    key_counts = value_counts(facts, ["year_month"], TIME_KEYS)
    return _count_foreign_key_failures(
        key_counts.join(dim_keys, "value", "left_anti")
    ).collect()


def _all_keys_exist(fact_keys: DataFrame, dim_keys: DataFrame) -> bool:
    """Check in a single shuffle that every fact key is in `dim_keys` and neither side has nulls."""
    all_keys = fact_keys.withColumn("is_listed", F.lit(False)).union(
        dim_keys.withColumn("is_listed", F.isnotnull("value"))
    )
    distinct_keys = all_keys.groupBy("value").agg(F.max("is_listed").alias("is_listed"))
    return distinct_keys.agg(F.count_if(~F.col("is_listed"))).first()[0] == 0


def _find_small_dimension_failures(
    warehouse: Warehouse, facts: DataFrame, months: set[str]
) -> DataFrame:
    """Count failures in the small dimensions' primary keys and the foreign keys referencing them.

    Not cached, as any dimension change affects all months. Months not in `facts` use stored counts.
    """
    stored_counts = warehouse.code_usage.read_months(
        set(warehouse.code_usage.months()) - months
    )
    key_counts = value_counts(facts, ["year_month"], CODE_COLUMNS).unionByName(
        stored_counts
    )
    dimensions = {
        name: warehouse.star_schema()[name].read() for name in SMALL_DIMENSIONS
    }
    dim_keys = [
        dimensions[name].select(F.explode(F.lit(list(columns))), PRIMARY_KEYS[name])
        for name, columns in SMALL_DIMENSIONS.items()
    ]
    join_keys = ["column_name", "value"]
    unmatched_keys = key_counts.join(
        reduce(DataFrame.union, dim_keys).toDF(*join_keys), join_keys, "left_anti"
    )

    # dim_vendor is derived from trips, so attribute its failures to the vendor's first month.
    vendor_usage = warehouse.code_usage.read().filter(
        F.col("column_name") == "vendor_id"
    )
    first_months = vendor_usage.groupBy("value").agg(
        F.min("year_month").alias("first_use")
    )
    vendors = dimensions["dim_vendor"].join(
        first_months, F.expr("vendor_id <=> value"), "left"
    )
    null_month = F.lit(None).cast("string")
    return (
        _count_foreign_key_failures(unmatched_keys)
        .union(_find_primary_key_failures("dim_vendor", vendors, F.col("first_use")))
        .union(
            _find_primary_key_failures(
                "dim_location", dimensions["dim_location"], null_month
            )
        )
        .union(
            _find_primary_key_failures(
                "dim_payment", dimensions["dim_payment"], null_month
            )
        )
    )


def _count_foreign_key_failures(unmatched_keys: DataFrame) -> DataFrame:
    test = F.when(F.isnull("value"), "not_null").otherwise("relationships")
    failures = unmatched_keys.groupBy(
        F.lit(FACTS), "column_name", test, "year_month"
    ).sum("row_count")
    return failures.toDF(*TEST_FAILURE.names)


def _count_failures_by_month(
    df: DataFrame, table: str, tests: list[tuple[str, str, Column]]
) -> DataFrame:
    """Return nonzero monthly failure counts for (column, test name, count aggregate) tuples."""
    counts = df.groupBy("year_month").agg(
        F.array(*[expr for _, _, expr in tests]).alias("counts")
    )
    failure_records = [
        dict(
            zip(
                TEST_FAILURE.names,
                (table, column, test, F.col("year_month"), F.col("counts")[index]),
            )
        )
        for index, (column, test, _) in enumerate(tests)
    ]
    return counts.select(explode_records(failure_records)).filter(F.col("failures") > 0)
