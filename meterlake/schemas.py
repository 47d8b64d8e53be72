"""Schemas for the input data and all stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def columns_of(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, as accepted by `schema_of`."""
    return {field.name: field.dataType for field in schema}


AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
CHARGE_COLUMNS = tuple(name for name in AMOUNT_COLUMNS if name != "total_amount")

# Payment codes range from 0 to 6. Tips are recorded only for card payments.
PAYMENT_CODES = tuple(range(7))
UNRECORDED, CARD, CASH = 0, 1, 2

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
# The source has no trip ID. This is the closest natural key, but it is not guaranteed unique.
TRIP_KEY_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS)
# Foreign keys from the fact table to the small dimension tables.
CODE_COLUMNS = ("vendor_id", *ROUTE_COLUMNS, "payment_type")

# Inputs

RAW_TRIPS = schema_of(
    vendorid=LONG,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=STRING,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
)
BRONZE_TRIPS = schema_of(year_month=STRING, **columns_of(RAW_TRIPS))
ZONE_LOOKUP = schema_of(
    locationid=LONG, borough=STRING, zone=STRING, service_zone=STRING
)
VENDOR_LOOKUP = schema_of(vendor_id=LONG, vendor_name=STRING)
PAYMENT_LOOKUP = schema_of(payment_type=LONG, payment_type_name=STRING)
DELIVERIES = schema_of(
    delivery_id=LONG, year_month=STRING, file_name=STRING, delivered_at=TIMESTAMP_NTZ
)
TASK_ATTEMPTS = schema_of(
    attempt_id=LONG,
    year_month=STRING,
    task_name=STRING,
    try_number=LONG,
    task_state=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    log_text=STRING,
)
QUALITY_RULES = schema_of(
    rule_id=LONG,
    rule_type=STRING,
    target_column=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    quantile_level=DOUBLE,
    mostly=DOUBLE,
)
LOOKUPS = {
    "zone_lookup": ZONE_LOOKUP,
    "vendor_lookup": VENDOR_LOOKUP,
    "payment_lookup": PAYMENT_LOOKUP,
}

# Silver and gold

STANDARD_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
SILVER_TRIPS = schema_of(
    **{
        STANDARD_NAMES.get(name, name): dtype
        for name, dtype in columns_of(BRONZE_TRIPS).items()
    },
    trip_duration_minutes=LONG,
    pickup_hour=LONG,
)
QUARANTINE = schema_of(**columns_of(BRONZE_TRIPS), reasons=STRING)
FACT_TRIPS = schema_of(
    trip_key=STRING,
    year_month=STRING,
    vendor_id=LONG,
    pickup_datetime_key=STRING,
    dropoff_datetime_key=STRING,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    payment_type=LONG,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    trip_duration_minutes=LONG,
    pickup_hour=LONG,
    **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
)
DIM_DATETIME = schema_of(
    datetime_key=STRING,
    full_datetime=TIMESTAMP_NTZ,
    trip_date=DATE,
    year=LONG,
    month=LONG,
    day=LONG,
    hour=LONG,
    day_of_week=LONG,
    is_weekend=BOOLEAN,
)
DIM_LOCATION = schema_of(
    location_id=LONG, borough=STRING, zone=STRING, service_zone=STRING
)
DAILY_ZONE_SUMMARY = schema_of(
    year_month=STRING,
    trip_date=DATE,
    pickup_location_id=LONG,
    trips=LONG,
    revenue_cents=LONG,
)

# Job metadata and audit tables

DATETIME_CROSSINGS = schema_of(year_month=STRING, full_datetime=TIMESTAMP_NTZ)
CODE_USAGE = schema_of(
    year_month=STRING, column_name=STRING, value=LONG, row_count=LONG
)
# `job` is null for attempts imported from a scheduler log.
TASK_LOG = schema_of(**columns_of(TASK_ATTEMPTS), job=STRING)
PROCESSED_DELIVERIES = schema_of(
    year_month=STRING, delivery_id=LONG, delivered_at=TIMESTAMP_NTZ, passed=BOOLEAN
)
LOAD_AUDIT = schema_of(
    job=STRING,
    delivery_id=LONG,
    year_month=STRING,
    replaced_rows=LONG,
    loaded_rows=LONG,
    total_rows=LONG,
    dropped_columns=STRING,
    loaded_at=TIMESTAMP_NTZ,
)
GATE_RESULTS = schema_of(
    year_month=STRING,
    check_name=STRING,
    column_name=STRING,
    observed_value=DOUBLE,
    success=BOOLEAN,
    month_success=BOOLEAN,
)
QUALITY_HISTORY = schema_of(
    year_month=STRING,
    fare_mean=DOUBLE,
    fare_median=DOUBLE,
    distance_median=DOUBLE,
    fare_mean_ratio=DOUBLE,
    fare_median_ratio=DOUBLE,
    distance_median_ratio=DOUBLE,
    passed=BOOLEAN,
)
REJECTED_VERSIONS = schema_of(
    year_month=STRING,
    delivery_id=LONG,
    check_name=STRING,
    column_name=STRING,
    observed_value=DOUBLE,
)
TEST_FAILURE = schema_of(
    model_name=STRING,
    column_name=STRING,
    test_name=STRING,
    year_month=STRING,
    failures=LONG,
)
TESTED_MONTHS = schema_of(
    part=STRING,
    year_month=STRING,
    witnesses=ArrayType(STRING),
    faults=ArrayType(TEST_FAILURE),
)
TEST_RESULTS = schema_of(
    model_name=STRING,
    column_name=STRING,
    test_name=STRING,
    failures=LONG,
    status=STRING,
    first_month=STRING,
)
