"""Bronze layer: raw data from the landing zone. A load overwrites only its own month partition."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from meterlake.functions.months import checked_months
from meterlake.session import run_concurrently
from meterlake.sources.landing import LandingZone
from meterlake.sources.scratch import materialize_with_count
from meterlake.sources.tables import from_records, utc_now_naive
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The publisher's vendor and payment codes, used when the warehouse has no custom lookup.
DEFAULT_LOOKUPS = {
    "vendor_lookup": {
        1: "Creative Mobile Technologies (CMT)",
        2: "Curb Mobility / VeriFone",
    },
    "payment_lookup": {
        0: "Unrecorded",
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
}


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one file: its month's row counts before and after, and the new table total.

    `dropped_columns` lists any source columns that are not in the bronze schema.
    """

    year_month: str
    replaced_rows: int
    loaded_rows: int
    total_rows: int
    delivery_id: int | None = None
    dropped_columns: str | None = None


def load_months(
    landing: LandingZone, warehouse: Warehouse, months: Iterable[str], job: str = "load"
) -> list[LoadResult]:
    """Load the landing files for `months` in a single write and record them in the load audit.

    If any input is missing, `FileNotFoundError` is raised before anything is written.
    """
    months = checked_months(months)
    raw_df, dropped_cols = landing.read_noting_drift(months)
    rows_before = warehouse.bronze_trips.rows_by_month()
    warehouse.bronze_trips.replace_months(raw_df, months)
    rows_after = warehouse.bronze_trips.rows_by_month(months)
    loads = [
        (month, rows_after.get(month, 0), None, dropped_cols[month]) for month in months
    ]
    return audit_loads(warehouse, job, rows_before, loads)


def audit_loads(
    warehouse: Warehouse,
    job: str,
    rows_before: Mapping[str, int],
    loads: Iterable[tuple[str, int, int | None, list[str]]],
) -> list[LoadResult]:
    """Append ordered (month, row count, delivery id, dropped columns) loads to the audit table."""
    row_counts = dict(rows_before)
    results = []
    for month, count, delivery_id, dropped_cols in loads:
        replaced_rows, row_counts[month] = row_counts.get(month, 0), count
        dropped_names = ", ".join(dropped_cols) or None
        results.append(
            LoadResult(
                month,
                replaced_rows,
                count,
                sum(row_counts.values()),
                delivery_id,
                dropped_names,
            )
        )
        log.log(
            logging.WARNING if dropped_cols else logging.INFO,
            "%s: %s",
            job,
            results[-1],
        )
    audit_fields = {"job": job, "loaded_at": utc_now_naive()}
    warehouse.load_audit.append(asdict(result) | audit_fields for result in results)
    return results


def load_lookup(landing: LandingZone, warehouse: Warehouse, name: str) -> int:
    """Overwrite a lookup table from its landing CSV file and return the row count.

    The file is fully parsed first, so a missing or malformed file leaves the table unchanged.
    """
    lookup_df, count = materialize_with_count(landing.read_lookup(name))
    warehouse.lookups[name].replace(lookup_df)
    log.info("%s: %d rows", name, count)
    return count


def load_lookups(landing: LandingZone, warehouse: Warehouse) -> dict[str, int]:
    """Load the zone, vendor and payment lookups and return their row counts.

    A missing vendor or payment file falls back to the existing table, then to `DEFAULT_LOOKUPS`.
    """

    def load_with_fallback(name: str) -> int:
        if landing.has_lookup(name) or name not in DEFAULT_LOOKUPS:
            return load_lookup(landing, warehouse, name)
        table = warehouse.lookups[name]
        if not table.exists():
            records = [
                dict(zip(table.schema.names, row))
                for row in DEFAULT_LOOKUPS[name].items()
            ]
            table.replace(from_records(warehouse.spark, records, table.schema))
        return table.read().count()

    tasks = [partial(load_with_fallback, name) for name in warehouse.lookups]
    return dict(
        zip(warehouse.lookups, run_concurrently(warehouse.spark, *tasks), strict=True)
    )
