"""Run warehouse jobs. Exits with 1 if a monthly run halts or a check fails, 2 on invalid input."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.catalog import STREAM_JOBS, all_queries
from meterlake.functions.months import month_range
from meterlake.layers import bronze, gold, marts, silver
from meterlake.plans import compaction, intake, monthly, recovery
from meterlake.quality import gate, integrity, profiling
from meterlake.reports.dashboard import CHARTS
from meterlake.schemas import LOOKUPS
from meterlake.session import build_session
from meterlake.sources import files
from meterlake.sources.dataset import Dataset
from meterlake.sources.landing import LandingZone
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.inbox import read_inbox_stream

log = logging.getLogger(__name__)


class Commands:
    """CLI command handlers, one method per command. Each returns True on success."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @property
    def warehouse(self) -> Warehouse:
        """The target warehouse. Only ingestion commands may create it, to catch mistyped paths."""
        root = self.options.warehouse
        ingests_data = "landing" in self.options or "inbox" in self.options
        if not (ingests_data or files.exists(self.spark, root)):
            raise FileNotFoundError(f"there is no warehouse at {root}")
        return Warehouse(self.spark, root)

    @property
    def landing(self) -> LandingZone:
        lookup_files = {lookup: getattr(self.options, lookup) for lookup in LOOKUPS}
        return LandingZone(
            self.spark, self.options.landing, self.options.trips_name, lookup_files
        )

    def run(self) -> bool:
        """Load, validate, build and test the given months."""
        halted = monthly.run_months(self.landing, self.warehouse, self.options.months)
        gate.update_history(self.warehouse)
        return self.status() and not halted

    def tour(self) -> bool:
        """Profile and run one month, then show its three busiest pickup zones."""
        report = monthly.run_single_month(
            self.landing, self.warehouse, self.options.month
        )
        if report.halt:
            print(f"stopped at {report.halt.task}: {report.halt.reason}")
            return False
        return self._emit(report.top_zones)

    def backfill(self) -> bool:
        """Backfill pending months between the earliest and latest given months."""
        report = recovery.backfill(self.landing, self.warehouse, self.options.months)
        self._emit(report.orderBy("year_month"))
        return report.filter(report.action.isin("missing", "unreadable")).isEmpty()

    def catch_up(self) -> bool:
        """Process missed months through to gold, between the earliest and latest given months."""
        job = recovery.CatchUpJob(self.warehouse)
        months = month_range(self.options.months)
        job.run(self.landing, months)
        report = job.report(months)
        self._emit(report.orderBy("year_month"))
        return report.filter(~report.status.isin("skipped", "success")).isEmpty()

    def resume(self) -> bool:
        """Resume interrupted runs for the given months (default: all) until they finish or fail."""
        report = recovery.resume(
            self.landing, self.warehouse, self.options.months or None
        )
        self._emit(report.orderBy("year_month"))
        return report.dropna(subset="halted_at").isEmpty()

    def apply(self) -> bool:
        """Validate a dataset's incremental files, apply them to all layers and test the result."""
        warehouse = self.warehouse
        dataset = Dataset(self.spark, self.options.data)
        intake.apply_files(warehouse, dataset)
        self._emit(intake.build_layer_report(warehouse).orderBy("year_month"))
        return warehouse.test_results.read().filter("status = 'error'").isEmpty()

    def compact(self) -> bool:
        """Compact small files in bronze."""
        report = compaction.Compaction(self.warehouse, self.options.target_rows).run()
        return self._emit(report.orderBy("year_month"))

    def status(self) -> bool:
        """Show the status of each month's latest run."""
        return self._emit(monthly.get_run_status(self.warehouse).orderBy("year_month"))

    def profile(self) -> bool:
        """Show the columns and statistics of monthly landing files without loading them."""
        for month in self.options.months:
            print(
                f"{month}: {profiling.describe_columns(self.landing.read_as_published(month))}"
            )
        return self._emit(
            profiling.profile_months(self.landing.read_months(self.options.months))
        )

    def load(self) -> bool:
        """Load the given months and the lookups from the landing zone into bronze."""
        bronze.load_months(self.landing, self.warehouse, self.options.months)
        bronze.load_lookups(self.landing, self.warehouse)
        return True

    def validate(self) -> bool:
        """Run the quality gate on the given bronze months and update the quality history."""
        warehouse = self.warehouse
        months = self.options.months
        report = gate.validate_months(
            warehouse, warehouse.bronze_trips.read_months(months), months
        )
        gate.update_history(warehouse)
        return self._emit(report.results) and report.passed

    def quarantine(self) -> bool:
        """Quarantine the bronze rows that fail the cleaning rules in the given months."""
        warehouse = self.warehouse
        months = self.options.months
        silver.quarantine(warehouse, warehouse.bronze_trips.read_months(months), months)
        counts = (
            warehouse.quarantine.read_months(months)
            .groupBy("year_month", "reasons")
            .count()
        )
        return self._emit(counts)

    def rebuild(self) -> bool:
        """Rebuild gold from all of bronze, ignoring quality gate results."""
        gold.rebuild(self.warehouse, self.warehouse.bronze_trips.read())
        return self._emit(gold.count_gold_rows_and_keys(self.warehouse))

    def test(self) -> bool:
        """Run integrity tests on silver and gold. Warnings do not fail the command."""
        report = integrity.check_warehouse(self.warehouse)
        return self._emit(report.results) and report.passed

    def export(self) -> bool:
        """Export the published trips as a denormalized table with all dimension labels."""
        warehouse = self.warehouse
        dims = [warehouse.dim_location, warehouse.dim_vendor, warehouse.dim_payment]
        mart_df = marts.build_trip_mart(
            gold.read_published_trips(warehouse), *[t.read() for t in dims]
        )
        print(marts.export(mart_df, self.options.export_dir).path)
        return True

    def chart(self) -> bool:
        """Run a dashboard chart's query against gold."""
        return self._emit(CHARTS[self.options.chart](self.warehouse))

    def sql(self) -> bool:
        """Run Spark SQL over bronze_trips, stg_trips, fact_trips, the dim_ tables and the logs."""
        for name, table in self.warehouse.all_tables().items():
            table.read().createOrReplaceTempView(name)
        gold.read_published_trips(self.warehouse)
        return self._emit(self.spark.sql(self.options.statement))

    def stream(self) -> bool:
        """Run a streaming job over the files in an inbox, storing its tables in the warehouse."""
        job = STREAM_JOBS[self.options.job](self.warehouse)
        stream_df = read_inbox_stream(
            self.spark, self.options.inbox, self.options.files_per_batch
        )
        if self.options.follow:
            job.follow(stream_df)
        else:
            job.catch_up(stream_df)
        return self._emit(job.result())

    def query(self) -> bool:
        """Run a named query on a dataset directory."""
        return self._emit(
            all_queries()[self.options.name](self.spark, self.options.data)
        )

    def _emit(self, result: DataFrame) -> bool:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=False)
        return True


# Options accepted by each command, as defined in `_add_option`.
_OPTIONS = {
    "run": ("landing", "warehouse", "months"),
    "tour": ("landing", "warehouse", "month"),
    "backfill": ("landing", "warehouse", "months"),
    "catch-up": ("landing", "warehouse", "months"),
    "resume": ("landing", "warehouse", "any-months"),
    "apply": ("data", "warehouse"),
    "compact": ("warehouse", "target-rows"),
    "status": ("warehouse",),
    "profile": ("landing", "months"),
    "load": ("landing", "warehouse", "months"),
    "validate": ("warehouse", "months"),
    "quarantine": ("warehouse", "months"),
    "rebuild": ("warehouse",),
    "test": ("warehouse",),
    "export": ("warehouse", "export-dir"),
    "chart": ("warehouse", "chart"),
    "sql": ("warehouse", "statement"),
    "stream": ("warehouse", "inbox", "job"),
    "query": ("data", "name"),
}


def _add_option(subparser: argparse.ArgumentParser, option: str) -> None:
    match option:
        case "warehouse" | "data" | "export-dir":
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        case "landing":
            subparser.add_argument("--landing", required=True, metavar="FOLDER")
            subparser.add_argument(
                "--trips-name", default=LandingZone.trips_name, metavar="PATTERN"
            )
            for lookup in LOOKUPS:
                flag = f"--{lookup.replace('_', '-')}"
                subparser.add_argument(flag, default=f"{lookup}.csv", metavar="FILE")
        case "months":
            subparser.add_argument("months", nargs="+", metavar="YYYY-MM")
        case "any-months":
            subparser.add_argument("months", nargs="*", metavar="YYYY-MM")
        case "target-rows":
            subparser.add_argument(
                "--target-rows", type=int, default=compaction.TARGET_ROWS
            )
        case "month":
            subparser.add_argument("month", metavar="YYYY-MM")
        case "chart":
            subparser.add_argument("chart", choices=CHARTS)
        case "name":
            subparser.add_argument(
                "name", choices=all_queries(), metavar="NAME", help="%(choices)s"
            )
        case "inbox":
            subparser.add_argument("--inbox", required=True, metavar="FOLDER")
            subparser.add_argument("--files-per-batch", type=int, metavar="N")
            subparser.add_argument(
                "--follow", action="store_true", help="keep waiting for files"
            )
        case "job":
            subparser.add_argument("job", choices=STREAM_JOBS)
        case "statement":
            subparser.add_argument("statement")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the result as new Parquet files"
    )
    parser.add_argument(
        "--rows", type=int, default=60, help="rows to print without --output"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, options in _OPTIONS.items():
        method = getattr(Commands, name.replace("-", "_"))
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for option in options:
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.cores)
    try:
        return 0 if options.method(Commands(spark, options)) else 1
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 2
