"""Builders for small test datasets. All trips, names and logs are synthetic."""

import csv
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meterlake import schemas
from meterlake.layers import silver
from meterlake.plans.task_log import TASKS
from meterlake.sources.landing import LandingZone
from meterlake.sources.tables import from_records

DRIFTED_TYPES = {"passenger_count": schemas.LONG, "ratecodeid": schemas.LONG}
SCHEMAS = {
    "trip_records": schemas.BRONZE_TRIPS,
    "trip_redeliveries": schemas.schema_of(
        delivery_id=schemas.LONG,
        **schemas.columns_of(schemas.RAW_TRIPS) | DRIFTED_TYPES,
    ),
    "deliveries": schemas.DELIVERIES,
    "task_attempts": schemas.TASK_ATTEMPTS,
    "quality_rules": schemas.QUALITY_RULES,
    **schemas.LOOKUPS,
}
LOOKUPS = {
    "zone_lookup": [
        (1, "North", "Market", "Core"),
        (2, "North", "Market", "Core"),
        (3, "South", 'Field "A", \\ east\r\nend ', "Airport"),
        (4, None, None, None),
        (5, "", " Ünter ", "airport"),
        (6, "Unknown", "n/a", ""),
    ],
    "vendor_lookup": [(1, "Acme"), (2, "Acme"), (3, None), (4, "Idle")],
    "payment_lookup": [
        (0, ""),
        (1, "Card"),
        (2, " Cash, «coins» "),
        (3, None),
        (4, "Two\nlines"),
    ],
}


def trip(
    pickup: str | datetime = "2023-01-10 08:00", seconds: float = 600, **changes
) -> dict:
    """Build a bronze row from valid defaults that pass the quality gate, then apply `changes`."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    row = {
        "year_month": f"{start:%Y-%m}",
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        **dict.fromkeys(schemas.AMOUNT_COLUMNS, 0.0),
        "fare_amount": 15.5,
        "total_amount": 15.5,
    }
    assert changes.keys() <= row.keys()
    return row | changes


def make_month_of_trips(month: str, count: int = 4, **changes) -> list[dict]:
    return [trip(f"{month}-{day:02d} 08:00", **changes) for day in range(1, count + 1)]


def bronze(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return from_records(spark, rows, schemas.BRONZE_TRIPS)


def make_valid_trips(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return silver.valid_trips(bronze(spark, rows))


def arrow(rows: Iterable, schema) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_dataset(data_dir: Path, **tables: Iterable) -> str:
    """Write the given tables and default lookups as Parquet, with all other tables empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, LOOKUPS.get(name, ()))
        pq.write_table(arrow(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_landing_files(
    spark: SparkSession, landing_dir: Path, rows_by_month: Mapping[str, list[dict]]
) -> LandingZone:
    """Write monthly trip files and default lookups to a landing zone, overwriting on conflict."""
    landing_dir.mkdir(exist_ok=True)
    for month, rows in rows_by_month.items():
        pq.write_table(
            arrow(rows, schemas.RAW_TRIPS), landing_dir / f"cab_trips_{month}.parquet"
        )
    for name, rows in LOOKUPS.items():
        with open(
            landing_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
            writer.writerows([schemas.LOOKUPS[name].names, *rows])
    return LandingZone(spark, str(landing_dir))


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    """Write a dataset sampled from a small set of values to force ties, nulls and edge cases."""
    rng = random.Random(seed)
    base_trips = [
        *make_month_of_trips("2023-01", 9),
        *make_month_of_trips("2023-01", 9, pulocationid=4, fare_amount=16.0),
        *make_month_of_trips("2023-01", 9, pulocationid=5, seconds=86_400),
        *make_month_of_trips("2023-01", 5, pulocationid=3),
        *make_month_of_trips("2023-06", dolocationid=99),
        *make_month_of_trips("2023-07"),
        *make_month_of_trips(
            "2023-09", fare_amount=None, trip_distance=None, total_amount=None
        ),
    ]
    messy = {
        m: _make_messy_month(rng, m)
        for m in ("2022-12", "2023-02", "2023-03", "2023-11")
    }
    trips = [*base_trips, *[row for rows in messy.values() for row in rows]]
    trips += [
        row | {"year_month": "2023-03"} for row in rng.sample(messy["2023-02"], 60)
    ]
    trips += [
        row | {"year_month": "2023-02"} for row in rng.sample(messy["2022-12"], 30)
    ]
    trips += [trip("2023-03-12 02:30", payment_type=2)] * (len(trips) // 2)
    rng.shuffle(trips)

    deliveries = {
        (11, "2023-02", 1): [
            *rng.sample(messy["2023-02"], 200),
            *_make_messy_month(rng, "2023-02"),
        ],
        (12, "2023-03", 3): [],
        (13, "2023-03", 2): make_month_of_trips("2023-03"),
        (14, "2024-01", 2): make_month_of_trips("2024-01", fare_amount=90.0),
        (15, "2024-01", 2): make_month_of_trips("2024-01", seconds=40 * 86_400),
        (16, "2023-07", 1): make_month_of_trips("2023-07", 6, total_amount=20.0),
        (17, "2024-03", 1): [],
    }
    redelivered = [
        row | {"delivery_id": key[0]}
        for key, rows in deliveries.items()
        for row in rows
    ]
    return write_dataset(
        data_dir,
        trip_records=trips,
        trip_redeliveries=[*redelivered, trip() | {"delivery_id": 99}],
        deliveries=[
            (file_id, month, "file", datetime(2024, 5, day))
            for file_id, month, day in deliveries
        ],
        task_attempts=_make_messy_attempts(rng),
        quality_rules=[
            (1, "mean", "fare_amount", 10.0, None, None, None),
            (2, "quantile", "trip_distance", None, 2.0, 0.0, None),
            (3, "quantile", "vendorid", 1.0, 2.0, 1.0, None),
            (4, "quantile", "tip_amount", None, None, 0.37, None),
            (5, "between", "fare_amount", 0.0, 16.0, None, 0.8),
            (6, "between", "extra", None, None, None, None),
            (7, "not_null", "total_amount", None, None, None, 0.0),
            (8, "quantile", "fare_amount", None, None, 1.5, None),
            (9, "not_null", "store_and_fwd_flag", None, None, None, None),
            (10, "mean", "Fare_Amount", None, None, None, None),
            (11, "Mean", "fare_amount", None, None, None, None),
        ],
    )


def _make_messy_month(rng: random.Random, month: str) -> list[dict]:
    start = datetime.fromisoformat(f"{month}-01")
    end = (start + timedelta(days=31)).replace(day=1)
    # Month boundaries and the DST transition dates in March and November 2023.
    base_times = [
        start,
        end - timedelta(hours=1),
        *[start.replace(day=d) for d in (5, 12)],
    ]
    choices = {
        "vendorid": [1, 1, 1, 2, 3, 9, None],
        "passenger_count": [0.0, 1.0, 2.0, None],
        "trip_distance": [
            0.01,
            1.0,
            1.0,
            2.5,
            2.5,
            2.75,
            7.0,
            99.99,
            0.0,
            -0.0,
            100.0,
            None,
        ],
        "ratecodeid": [1.0, 2.0, 99.0, None],
        "store_and_fwd_flag": ["N", "N", "Y", "n", "N ", "", None],
        "pulocationid": [1, 1, 1, 2, 3, 4, 5, 6, 77, None],
        "dolocationid": [1, 1, 1, 2, 2, 3, 5, 88, None],
        "payment_type": [0, 1, 1, 1, 2, 4, 9, None],
        "fare_amount": [
            0.01,
            9.5,
            9.5,
            9.5,
            10.0,
            10.0,
            10.125,
            12.0,
            600.0,
            0.0,
            None,
        ],
        "tip_amount": [0.0, 2.5, 3.0, -1.0, None],
        "tolls_amount": [0.0, 6.55, None],
        "total_amount": [9.5, 12.0, 0.125, -0.375, None],
        "airport_fee": [0.0, 1.25, None],
    }
    rows = []
    for _ in range(500):
        offset = timedelta(
            minutes=5 * rng.randint(-1, 40), microseconds=rng.choice([0, 0, 0, 1])
        )
        seconds = rng.choice(
            [0, 0.25, 59.5, 300, 300, 300, 900, 3600, 7200, 86_400, 9_000_000]
        )
        overrides = {column: rng.choice(values) for column, values in choices.items()}
        rows.append(
            trip(
                rng.choice(base_times) + offset, seconds, year_month=month, **overrides
            )
        )
    charged = [row for row in rows if row["fare_amount"]]
    return [
        *rows,
        *rng.choices(charged[:40], k=40),
        *[row | {"extra": 1.0} for row in charged[30:50]],
        *[
            row | {"fare_amount": -row["fare_amount"]}
            for row in rng.choices(charged[:60], k=70)
        ],
        rows[0] | {"tpep_pickup_datetime": None},
        rows[1] | {"tpep_dropoff_datetime": None},
        rows[2] | {"tpep_pickup_datetime": datetime(1969, 12, 31, 23, 59)},
        trip("2040-01-01", year_month=month, fare_amount=-5.0),
    ]


def _make_messy_attempts(rng: random.Random) -> list[tuple]:
    months = (
        "2022-10",
        "2022-12",
        *[f"2023-0{number}" for number in (1, 2, 3, 6, 7, 8)],
    )
    states = ["success"] * 5 + ["failed", "running", "queued", "Success", None]
    attempts = [
        (month, task, rng.randint(1, 2), rng.choice(states))
        for month in months
        for task in (*TASKS, "notify")
        for _ in range(rng.randint(0, 3))
    ]
    attempts += [("2023-11", task, 1, "success") for task in TASKS]
    attempts.append(("2023-09", "notify", 1, "failed"))
    rng.shuffle(attempts)
    return [(attempt_id, *attempt) for attempt_id, attempt in enumerate(attempts)]
