"""Redelivery handling. Each file replaces its entire month, so an empty file clears the month."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from meterlake.functions.money import cents
from meterlake.layers import bronze, gold, silver
from meterlake.operators.joins import join_null_safe
from meterlake.quality import gate, rules
from meterlake.schemas import BOOLEAN, BRONZE_TRIPS, LONG, RAW_TRIPS, STRING, schema_of
from meterlake.session import bounded_tasks, run_concurrently
from meterlake.sources.dataset import get_distinct_months
from meterlake.sources.drift import conform_trips, find_unknown_columns
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import from_records, repartition_for_monthly_write
from meterlake.sources.warehouse import Warehouse

# Columns that identify and order a month's versions. Delivery columns are null for the original.
VERSION_KEY = ("year_month", "delivery_id")
ARRIVAL_ORDER = ("delivered_at", "delivery_id")


class Redeliveries:
    """Redelivered files: a manifest with one entry per file, and their rows keyed by `delivery_id`.

    Rows from files that are not in the manifest are ignored.
    """

    def __init__(self, deliveries: DataFrame, rows: DataFrame):
        self.files = deliveries.select("delivery_id", "year_month", "delivered_at")
        self.months = get_distinct_months(self.files)
        self.dropped_columns = find_unknown_columns(rows, "delivery_id")
        self._rows = conform_trips(rows, "delivery_id")

    def all_rows(self) -> DataFrame:
        """Return the bronze rows of every file in the manifest, with their `delivery_id`."""
        return self._rows.join(self.files, "delivery_id").select(
            *BRONZE_TRIPS.names, "delivery_id"
        )

    def rows_of(self, delivery_ids: Iterable[int]) -> DataFrame:
        """Return the bronze rows for a small set of deliveries, such as one per month."""
        selected_rows = self.all_rows().filter(
            F.col("delivery_id").isin(list(delivery_ids))
        )
        return selected_rows.drop("delivery_id")

    def latest_rows(self) -> DataFrame:
        """Return the bronze rows from each month's latest redelivery."""
        latest_deliveries = self.files.groupBy("year_month").agg(
            F.max_by("delivery_id", F.struct(*ARRIVAL_ORDER))
        )
        return self.rows_of(
            delivery_id for _, delivery_id in latest_deliveries.collect()
        )

    def applied_to(self, original_trips: DataFrame) -> DataFrame:
        """Return the bronze snapshot that loading all files in arrival order would produce."""
        unaffected_rows = original_trips.filter(~F.col("year_month").isin(self.months))
        return unaffected_rows.unionByName(self.latest_rows())


def reload_months(
    warehouse: Warehouse, redeliveries: Redeliveries, files: Iterable[Row] | None = None
) -> list[bronze.LoadResult]:
    """Load `files` (default: all) into bronze in arrival order, and audit each load.

    Months are independent, so writes are batched: the first batch contains the first file of
    every month, the second batch contains the second file, and so on.
    """
    files = redeliveries.files.collect() if files is None else files
    files = sorted(files, key=lambda file: (file.delivered_at, file.delivery_id))
    files_by_month = defaultdict(list)
    for file in files:
        files_by_month[file.year_month].append(file)
    table, counts_by_delivery = warehouse.bronze_trips, {}
    counts_before = table.rows_by_month()
    for batch in zip_longest(*files_by_month.values()):
        month_by_delivery = {
            file.delivery_id: file.year_month for file in batch if file is not None
        }
        months = month_by_delivery.values()
        table.replace_months(
            repartition_for_monthly_write(
                redeliveries.rows_of(month_by_delivery), months
            ),
            months,
        )
        counts = table.rows_by_month(months)
        counts_by_delivery |= {
            delivery_id: counts.get(month, 0)
            for delivery_id, month in month_by_delivery.items()
        }
    dropped_columns = redeliveries.dropped_columns
    loads = [
        (
            f.year_month,
            counts_by_delivery[f.delivery_id],
            f.delivery_id,
            dropped_columns,
        )
        for f in files
    ]
    return bronze.audit_loads(warehouse, "redelivery", counts_before, loads)


def validate_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the quality gate `checks` and an overall `passed` flag for each version."""
    results = rules.evaluate_rules(rows, VERSION_KEY, gate.GATE_RULES, versions)
    return materialize(results.withColumn("passed", gate.all_checks_passed()))


def record_rejected_versions(warehouse: Warehouse, gate_results: DataFrame) -> None:
    """Replace the stored failed checks for these versions, preserving those of other versions."""
    table = warehouse.refused_versions
    months = get_distinct_months(gate_results)
    failed_checks = (
        gate_results.select(*VERSION_KEY, F.inline("checks"))
        .filter(~F.col("passed"))
        .drop("passed")
    )
    retained_checks = join_null_safe(
        table.read_months(months), gate_results, VERSION_KEY, "left_anti"
    )
    table.replace_months(retained_checks.union(failed_checks), months)


def diff_redeliveries(
    original_trips: DataFrame, redeliveries: Redeliveries
) -> DataFrame:
    """Return unchanged, removed and added row counts and the revenue change per redelivery.

    Rows have no ID, so they are compared by value and count: an update is a delete plus an insert.
    Each distinct row is stored once with a count per version, regardless of the number of files.
    """
    month_window = Window.partitionBy("year_month").orderBy("delivery_id")
    manifest = redeliveries.files.drop("delivered_at").withColumn(
        "version", F.row_number().over(month_window)
    )
    versions = range(1 + (manifest.agg(F.max("version")).first()[0] or 0))
    baseline_rows = original_trips.filter(F.col("year_month").isin(redeliveries.months))
    redelivered_rows = (
        redeliveries.all_rows()
        .join(manifest.drop("year_month"), "delivery_id")
        .drop("delivery_id")
    )
    rows = baseline_rows.withColumn("version", F.lit(0)).unionByName(redelivered_rows)
    counts_by_version = F.array(
        *[F.count_if(F.col("version") == version) for version in versions]
    )
    count_before = F.col("copies")[0]
    count_after = F.col("after")
    differences = (
        rows.groupBy("year_month", *RAW_TRIPS.names)
        .agg(counts_by_version.alias("copies"))
        .select("*", F.posexplode("copies").alias("version", "after"))
        .groupBy("year_month", "version")
        .agg(
            F.sum(F.least(count_before, count_after)).alias("unchanged_rows"),
            F.sum(F.greatest(count_before - count_after, F.lit(0))).alias(
                "removed_rows"
            ),
            F.sum(F.greatest(count_after - count_before, F.lit(0))).alias("added_rows"),
            F.sum((count_after - count_before) * cents("total_amount")).alias(
                "total_change_cents"
            ),
        )
    )
    with bounded_tasks(rows.sparkSession, rows.count()):
        differences = materialize(differences)
    report = manifest.join(differences, ["year_month", "version"], "left").fillna(0)
    return report.select("delivery_id", *differences.drop("version").columns)


def publish_latest_valid_versions(
    warehouse: Warehouse, original_trips: DataFrame, redeliveries: Redeliveries
) -> DataFrame:
    """Write each month's latest version that passes the gate to bronze, and report the selection.

    Versions are validated before writing, so readers never see an invalid one. Failed checks are
    stored for rejected versions. A month with no passing version keeps its existing bronze data.
    """
    original_rows = original_trips.withColumn("delivery_id", F.lit(None).cast("long"))
    versions = redeliveries.files.unionByName(
        original_rows.select(*VERSION_KEY).distinct(), True
    )
    gate_results = validate_versions(
        original_rows.unionByName(redeliveries.all_rows()), versions
    )

    latest_valid = F.max(F.when(F.col("passed"), F.struct(*ARRIVAL_ORDER)))
    origin = F.when(latest_valid.isNull(), "none").when(
        latest_valid.delivery_id.isNull(), "original"
    )
    selected_versions = gate_results.groupBy("year_month").agg(
        F.count("*").alias("versions"),
        F.count_if("passed").alias("passing_versions"),
        origin.otherwise("redelivery").alias("origin"),
        latest_valid.delivery_id.alias("delivery_id"),
    )
    delivery_by_month = dict(
        selected_versions.filter(F.col("origin") != "none")
        .select(*VERSION_KEY)
        .collect()
    )
    original_months = [
        month for month, delivery_id in delivery_by_month.items() if delivery_id is None
    ]
    output_rows = original_trips.filter(F.col("year_month").isin(original_months))
    output_rows = output_rows.unionByName(
        redeliveries.rows_of(set(delivery_by_month.values()) - {None})
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.bronze_trips.replace_months(
            repartition_for_monthly_write(output_rows, delivery_by_month),
            delivery_by_month,
        ),
        lambda: record_rejected_versions(warehouse, gate_results),
    )
    return selected_versions


def refresh_facts(
    warehouse: Warehouse, redeliveries: Redeliveries, months: Sequence[str]
) -> DataFrame:
    """Rebuild facts for redelivered months only, and report on those months plus `months`.

    If silver exists, it is updated along with the dimensions to preserve referential integrity.
    """
    facts = warehouse.fact_trips
    counts_before = facts.rows_by_month()
    latest_rows = repartition_for_monthly_write(
        redeliveries.latest_rows(), redeliveries.months
    )
    if warehouse.silver_trips.exists():
        gold.publish(warehouse, redeliveries.months, latest_rows)
    else:
        facts.replace_months(
            gold.fact_rows(silver.valid_trips(latest_rows)), redeliveries.months
        )

    records = [
        {
            "year_month": m,
            "refreshed": m in redeliveries.months,
            "rows_before": counts_before.get(m, 0),
        }
        for m in sorted({*months, *redeliveries.months})
    ]
    schema = schema_of(year_month=STRING, refreshed=BOOLEAN, rows_before=LONG)
    revenue = F.sum(cents("total_amount")).alias("revenue_after_cents")
    totals_after = (
        facts.read()
        .groupBy("year_month")
        .agg(F.count("*").alias("rows_after"), revenue)
    )
    report = from_records(warehouse.spark, records, schema)
    return report.join(totals_after, "year_month", "left").fillna(0)
