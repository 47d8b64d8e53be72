"""Statistical data quality checks on numeric columns, evaluated together in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meterlake.operators import quantiles
from meterlake.operators.joins import join_null_safe
from meterlake.operators.reshape import value_counts
from meterlake.schemas import QUALITY_RULES
from meterlake.session import bounded_tasks
from meterlake.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A data quality check on one column. Bounds are inclusive, and None means unbounded.

    - 'mean': the column's mean is within the bounds.
    - 'quantile': the exact quantile at `level` is within the bounds.
    - 'between': the fraction of non-null values within the bounds is at least `mostly` (default 1).
    - 'not_null': the fraction of rows with a non-null value is at least `mostly` (default 1).
    """

    name: str | int
    kind: str
    column: str
    low: float | None = None
    high: float | None = None
    level: float | None = None
    mostly: float | None = None

    def is_well_formed(self) -> bool:
        if self.kind == "quantile":
            return self.level is not None and 0 <= self.level <= 1
        return self.kind in ("mean", "between", "not_null")

    def statistic(self) -> Column:
        """Return the observed value as an aggregate over the output of `quantiles.rank_values`."""
        if self.kind == "mean":
            return quantiles.mean()
        if self.kind == "quantile":
            return quantiles.quantile(self.level)
        if self.kind == "between":
            return F.try_divide(
                quantiles.count_rows_where(self._bounds(F.col("value"))),
                F.sum("values"),
            )
        return F.try_divide(F.sum("values"), F.sum("row_count"))

    def accepts(self, observed: Column) -> Column:
        """Return whether the observed value passes the check. A null statistic fails."""
        if self.kind in ("mean", "quantile"):
            return self._bounds(observed)
        return observed.isNotNull() & (
            observed >= (1.0 if self.mostly is None else self.mostly)
        )

    def _bounds(self, value: Column) -> Column:
        low = float("-inf") if self.low is None else self.low
        high = float("inf") if self.high is None else self.high
        return value.isNotNull() & value.between(low, high)


def rules_from_table(table: DataFrame) -> list[Rule]:
    """Load rules from the analyst-maintained rule table, one per row."""
    return [Rule(*row) for row in table.select(*QUALITY_RULES.names).collect()]


def evaluate_rules(
    df: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return a `checks` array per group with each rule's `name`, `column`, `observed` and `passed`.

    `passed` is null if a rule is malformed or its column is missing or non-numeric. If given,
    `groups` lists the groups to report, and any group with no rows fails every check.
    """
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    valid_rules = {
        f"observed_{index}": rule
        for index, rule in enumerate(rules)
        if rule.is_well_formed() and rule.column in numeric_columns
    }
    metrics = (
        _compute_rule_metrics(df, keys, valid_rules)
        if valid_rules
        else df.select(*keys).distinct()
    )
    if groups is not None:
        metrics = join_null_safe(groups, metrics, keys, "left")

    def build_check_result(name: str, rule: Rule) -> Column:
        observed = F.col(name) if name in valid_rules else F.lit(None).cast("double")
        passed = (
            rule.accepts(observed)
            if name in valid_rules
            else F.lit(None).cast("boolean")
        )
        return F.struct(
            F.lit(rule.name).alias("name"),
            F.lit(rule.column).alias("column"),
            observed.alias("observed"),
            passed.alias("passed"),
        )

    checks = F.array(
        *[
            build_check_result(f"observed_{index}", rule)
            for index, rule in enumerate(rules)
        ]
    )
    checks_type = (
        "array<struct<name: string, column: string, observed: double, passed: boolean>>"
    )
    return metrics.withColumn("checks", checks.cast(checks_type)).drop(*valid_rules)


def _compute_rule_metrics(
    df: DataFrame, keys: Sequence[str], rules: dict[str, Rule]
) -> DataFrame:
    """Compute each rule's statistic per group, using the keys of `rules` as column names."""
    columns = sorted({rule.column for rule in rules.values()})
    counts = value_counts(df, keys, columns).withColumn(
        "value", F.col("value").cast("double")
    )
    group_keys = [*keys, "column_name"]
    statistics = [rule.statistic().alias(name) for name, rule in rules.items()]
    pivot_exprs = [
        F.max(F.when(F.col("column_name") == rule.column, F.col(name))).alias(name)
        for name, rule in rules.items()
    ]
    # Unrounded measurements have high cardinality, so a column can yield one count per input row.
    with bounded_tasks(df.sparkSession, len(columns) * df.count()):
        ranked = quantiles.rank_value_counts(counts, group_keys)
        column_metrics = ranked.groupBy(*group_keys).agg(*statistics)
        return materialize(column_metrics.groupBy(*keys).agg(*pivot_exprs))


def run_suite(bronze: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the observed value and status ('pass', 'fail' or 'invalid') per month and rule id."""
    checks = evaluate_rules(bronze, ["year_month"], rules).select(
        "year_month", F.inline("checks")
    )
    status = (
        F.when(F.isnull("passed"), "invalid")
        .when(F.col("passed"), "pass")
        .otherwise("fail")
    )
    return checks.select(
        "year_month",
        F.col("name").cast("long").alias("rule_id"),
        F.col("observed").alias("observed_value"),
        status.alias("status"),
    )
