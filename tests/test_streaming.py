"""Streaming tests covering small micro-batches, out-of-order rows, restarts and batch retries."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterlake.catalog import STREAM_JOBS
from meterlake.definitions import load_package_definitions
from meterlake.layers import silver
from meterlake.layers.from_dataset import read_locations
from meterlake.schemas import BRONZE_TRIPS
from meterlake.session import overridden
from meterlake.sources.dataset import Dataset
from meterlake.sources.tables import MonthlyTable
from meterlake.streaming import figures, inbox, ingest, sinks
from meterlake.streaming.refunds import MatchLedger, RefundAlerts
from meterlake.streaming.spells import BusySpells
from tests.builders import arrow, bronze, make_month_of_trips, trip
from tests.comparing import assert_same_rows, run_sql


class InboxProducer:
    """Writes files to an inbox and runs a streaming job on them, one file per micro-batch."""

    def __init__(self, job, base_dir: Path):
        self.job = job
        self.folder = base_dir / "inbox"
        self.sent = 0
        self.folder.mkdir()

    def send(self, *batches) -> None:
        for rows in batches:
            self.sent += 1
            path = self.folder / f"{self.sent}.parquet"
            pq.write_table(
                arrow(rows, BRONZE_TRIPS) if isinstance(rows, list) else rows, path
            )
            os.utime(path, (self.sent, self.sent))
        self.job.catch_up(
            inbox.read_inbox_stream(self.job.spark, str(self.folder), files_per_batch=1)
        )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_batching_and_restarts_do_not_affect_results(
    spark, tmp_path, awkward_dir, warehouse, name
):
    history = pq.read_table(Path(awkward_dir, "trip_records.parquet"))
    history = history.take(pc.sort_indices(history["year_month"]))
    batch_size = history.num_rows // 7 + 1
    batches = [
        history.slice(start, batch_size)
        for start in range(0, history.num_rows, batch_size)
    ]

    warehouse.dim_location.replace(read_locations(spark, awkward_dir))
    job = STREAM_JOBS[name](warehouse)
    producer = InboxProducer(job, tmp_path)
    producer.send(*batches[:3])
    producer.send(*batches[3:])
    producer.send()

    expected = run_sql(
        awkward_dir, load_package_definitions("streaming")[f"stream_{name}"]
    )
    raw_trips = Dataset(spark, awkward_dir).trips()
    if isinstance(job, ingest.BronzeIngest):
        assert_same_rows(job.result(), raw_trips)
    else:
        assert_same_rows(job.result().select(*expected.column_names), expected)
    if isinstance(job, ingest.SilverFeed):
        assert_same_rows(job.quarantine(), silver.get_rejected_rows(raw_trips))


@pytest.mark.parametrize(
    ("kind", "sink"),
    [
        (figures.DailyRevenue, "upsert"),
        (ingest.RepeatFilter, "append_batch"),
        (RefundAlerts, "append_batch"),
    ],
)
def test_batch_retry_after_write_is_idempotent(
    spark, tmp_path, monkeypatch, kind, sink
):
    first_batch = [
        *make_month_of_trips("2023-01"),
        trip("2023-01-09 08:00", fare_amount=-15.5),
    ]
    second_batch = [
        *make_month_of_trips("2023-01", 9)[2:],
        trip("2023-01-01 08:00", fare_amount=-15.5),
    ]
    original_write = getattr(sinks, sink)

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("made-up failure")

    producer = InboxProducer(kind(spark, str(tmp_path / "job")), tmp_path)
    producer.send(first_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, sink, write_and_fail)
        producer.send(second_batch)
    producer.send()

    baseline_job = kind(spark, str(tmp_path / "undisturbed"))
    baseline_job.catch_up(inbox.read_inbox_stream(spark, str(producer.folder)))
    assert not baseline_job.result().isEmpty()
    assert_same_rows(producer.job.result(), baseline_job.result())


def test_upsert_retry_restores_partition_lost_mid_overwrite(
    spark, tmp_path, monkeypatch
):
    def make_df(*pairs):
        records = [("2023-01", *pair) for pair in pairs]
        return spark.createDataFrame(records, "year_month string, key int, total int")

    table = MonthlyTable(spark, str(tmp_path / "table"), make_df().schema)
    upsert = partial(sinks.upsert, table, ["key"], str(tmp_path / "staging"))
    upsert(make_df((1, 10), (None, 20)), 0)
    original_replace = MonthlyTable.replace_months
    with monkeypatch.context() as patch:
        patch.setattr(
            MonthlyTable,
            "replace_months",
            lambda self, _, months: original_replace(self, make_df(), months),
        )
        upsert(make_df((None, 25), (3, 30)), 1)
    assert table.read().isEmpty()
    upsert(make_df((None, 25), (3, 30)), 1)
    assert_same_rows(table.read(), make_df((1, 10), (None, 25), (3, 30)))


def test_replay_restarts_job_and_restores_spark_conf(spark, tmp_path):
    history = bronze(
        spark, make_month_of_trips("2023-01", 1) + make_month_of_trips("2023-02", 9)
    )
    job = BusySpells(spark, str(tmp_path / "job"))
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        conf_before = spark.conf.getAll
        inbox.replay(history, str(tmp_path / "inbox"), job)
        assert spark.conf.getAll == conf_before
    assert len(list(tmp_path.glob("job/progress/spells/commits/[0-9]"))) == 2
    assert job.result().count() == 10


def test_late_pickup_merges_two_sessions(spark, tmp_path):
    producer = InboxProducer(BusySpells(spark, str(tmp_path / "job")), tmp_path)
    assert producer.job.result().isEmpty()
    producer.send(
        [trip("2023-01-01 00:00"), trip("2023-01-01 00:30"), trip("2023-01-31 23:59")]
    )
    assert producer.job.result().count() == 3
    producer.send([trip("2023-01-01 00:15")], [trip("2023-02-01 00:14:00.000001")])
    assert sorted(row.trips for row in producer.job.result().collect()) == [1, 1, 3]


def test_follow_processes_new_files_until_stopped(spark, tmp_path):
    producer = InboxProducer(
        figures.QualityMonitor(spark, str(tmp_path / "job")), tmp_path
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            producer.job.follow, inbox.read_inbox_stream(spark, str(producer.folder))
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for fare, expected_alert in [(15.5, False), (None, True)]:
                df = bronze(spark, [trip(fare_amount=fare)])
                df.write.mode("append").parquet(str(producer.folder))
                query.processAllAvailable()
                assert producer.job.result().first().alert == expected_alert
        finally:
            query.stop()
    future.result()


@pytest.mark.parametrize(
    ("kind", "last_late", "first_open"),
    [
        (figures.DailyRevenue, "04-29 23:59:59.999999", "04-30 00:00"),
        (figures.HourlyZoneDemand, "04-30 07:59:59.999999", "04-30 08:00"),
        (BusySpells, "04-30 07:45", "04-30 07:45:00.000001"),
        (ingest.RepeatFilter, "04-30 08:00", "04-30 08:00:00.000001"),
    ],
)
def test_every_valid_trip_is_counted_or_recorded_as_late_after_failure(
    spark, tmp_path, monkeypatch, kind, last_late, first_open
):
    def fail(*_):
        raise OSError("made-up failure")

    late_trips = [
        *make_month_of_trips("2023-01"),
        trip(f"2023-{last_late}", pulocationid=2),
    ]
    producer = InboxProducer(kind(spark, str(tmp_path / "job")), tmp_path)
    producer.send([trip("2023-06-01 08:00")], [trip("2023-05-20")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(kind, "_set_aside", fail)
        producer.send([*late_trips, trip(f"2023-{first_open}"), trip(fare_amount=0.0)])
    producer.send()
    assert producer.job.result().count() == 3
    assert_same_rows(producer.job.late_rows(), bronze(spark, late_trips))


def test_single_month_replay_restarts_job(spark, tmp_path):
    history = bronze(spark, [trip()] * 2)
    job = ingest.BronzeIngest(spark, str(tmp_path / "job"))
    inbox.replay(history, str(tmp_path / "inbox"), job)
    assert len(list(tmp_path.glob("job/progress/bronze/trips/commits/[0-9]"))) == 2
    assert_same_rows(job.result(), history)


def test_refund_ledger_prunes_partitions_and_expires_old_rows(
    spark, tmp_path, monkeypatch
):
    def make_refund(day: int) -> dict:
        return trip(f"2023-01-0{day} 08:00", fare_amount=-15.5, year_month="2023-02")

    producer = InboxProducer(
        job := RefundAlerts(spark, str(tmp_path / "job")), tmp_path
    )
    scanned_paths = []
    original_scan = MatchLedger._scan
    with monkeypatch.context() as patch:
        patch.setattr(
            MatchLedger,
            "_scan",
            lambda self, paths: scanned_paths.extend(paths)
            or original_scan(self, paths),
        )
        producer.send(
            make_month_of_trips("2023-01"),
            [make_refund(2), *make_month_of_trips("2023-02")],
        )
    assert [path.partition("side=")[2] for path in scanned_paths] == [
        "trip/pickup_date=2023-01-02"
    ]

    producer.send(make_month_of_trips("2023-03"), [make_refund(3)])
    assert {row.year_month for row in job.ledger().read().collect()} == {
        "2023-02",
        "2023-03",
    }
    assert job.result().count() == 1
    assert_same_rows(job.late_rows(), bronze(spark, [make_refund(3)]))


def test_streamed_bronze_is_read_only_for_batch_jobs(spark, tmp_path, warehouse):
    producer = InboxProducer(ingest.BronzeIngest(spark, warehouse.root), tmp_path)
    producer.send(make_month_of_trips("2023-02"), make_month_of_trips("2023-01", 2))
    january = warehouse.bronze_trips.read_months(["2023-01"])
    assert january.count() == 2
    with pytest.raises(RuntimeError, match="fed by a stream"):
        warehouse.bronze_trips.replace(january)
