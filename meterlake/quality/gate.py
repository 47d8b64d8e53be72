"""Quality gate: five checks that a month of raw data must pass before promotion to gold.

Row-level cleaning removes individual invalid rows. The gate catches file-level problems, such as
distances in the wrong unit, where each row may look valid on its own.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.months import checked_months, next_month
from meterlake.quality.rules import Rule, evaluate_rules
from meterlake.schemas import GATE_RESULTS, STRING, schema_of
from meterlake.sources.tables import from_records
from meterlake.sources.warehouse import Warehouse

# Expected ranges for fares (dollars) and distances (miles) in a valid month.
FARE_MEAN = Rule("mean", "mean", "fare_amount", low=15, high=22)
FARE_MEDIAN = Rule("median", "quantile", "fare_amount", low=10, high=16, level=0.5)
DISTANCE_MEDIAN = Rule(
    "quantile", "quantile", "trip_distance", low=1, high=3, level=0.5
)
DISTANCE_RANGE = Rule(
    "between", "between", "trip_distance", low=0, high=100, mostly=0.95
)
FARE_PRESENT = Rule("not_null", "not_null", "fare_amount")
GATE_RULES = (FARE_MEAN, FARE_MEDIAN, DISTANCE_MEDIAN, DISTANCE_RANGE, FARE_PRESENT)

_TRACKED_METRICS = {
    "fare_mean": FARE_MEAN,
    "fare_median": FARE_MEDIAN,
    "distance_median": DISTANCE_MEDIAN,
}


@dataclass(frozen=True)
class GateReport:
    """Stored validation results and the names of the failed checks by month."""

    results: DataFrame
    failed_checks: dict[str, list[str]]

    @property
    def passed(self) -> bool:
        return not self.failed_checks


def all_checks_passed() -> Column:
    """Return a boolean column that is true when all of a group's `checks` passed."""
    return F.forall("checks", lambda check: check.passed.eqNullSafe(True))


def validate_months(
    warehouse: Warehouse,
    bronze: DataFrame,
    months: Iterable[str] | None = None,
    rules: Sequence[Rule] = GATE_RULES,
) -> GateReport:
    """Validate `months` of `bronze` (default: all) and overwrite results for those months only.

    A requested month with no rows fails validation.
    """
    spark, expected_months = warehouse.spark, None
    if months is not None:
        months = checked_months(months)
        bronze = bronze.filter(F.col("year_month").isin(months))
        records = [{"year_month": month} for month in months]
        expected_months = from_records(spark, records, schema_of(year_month=STRING))
    results = (
        evaluate_rules(bronze, ["year_month"], rules, expected_months)
        .select("year_month", F.inline("checks"), all_checks_passed())
        .toDF(*GATE_RESULTS.names)
        .collect()
    )
    months = {result.year_month for result in results}
    results_df = from_records(
        spark, [result.asDict() for result in results], GATE_RESULTS
    )
    warehouse.gate_results.replace_months(results_df, months)

    failed_checks: dict[str, list[str]] = {}
    for result in results:
        if not result.success:
            failed_checks.setdefault(result.year_month, []).append(result.check_name)
    return GateReport(warehouse.gate_results.read_months(months), failed_checks)


def validate_by_vendor(
    bronze: DataFrame, rules: Sequence[Rule] = GATE_RULES
) -> DataFrame:
    """Run gate checks per month and vendor to separate vendor-specific from file-wide issues."""
    group_keys = ["year_month", "vendorid"]
    checks = evaluate_rules(bronze, group_keys, rules).select(
        *group_keys, F.inline("checks")
    )
    return checks.toDF(
        "year_month",
        "vendor_id",
        "check_name",
        "column_name",
        "observed_value",
        "success",
    )


def update_history(warehouse: Warehouse) -> DataFrame:
    """Rebuild the monthly quality history table from the stored gate results, and return it.

    All rows are recomputed because revalidating a month also changes the next month's ratios.
    """
    metric_exprs = [
        F.max(F.when(F.col("check_name") == rule.name, F.col("observed_value"))).alias(
            name
        )
        for name, rule in _TRACKED_METRICS.items()
    ]
    results = warehouse.gate_results.read()
    monthly_metrics = results.groupBy("year_month").agg(
        *metric_exprs, F.min("month_success").alias("passed")
    )
    previous_metrics = monthly_metrics.select(
        next_month("year_month").alias("year_month"),
        *[F.col(name).alias(f"previous_{name}") for name in _TRACKED_METRICS],
    )
    ratios = {
        f"{name}_ratio": F.try_divide(name, f"previous_{name}")
        for name in _TRACKED_METRICS
    }
    history = monthly_metrics.join(previous_metrics, "year_month", "left").withColumns(
        ratios
    )
    warehouse.quality_history.replace(history)
    return warehouse.quality_history.read()
