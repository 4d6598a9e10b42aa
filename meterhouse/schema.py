"""Schema definitions and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ORIGIN = "pulocationid"
DESTINATION = "dolocationid"
ROUTE = (ORIGIN, DESTINATION)

# Trips have no primary key. These five columns are the best approximation of a natural key.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, ORIGIN, DESTINATION)

# Columns required in every monthly trip file, with their types in the raw table.
TRIP_SCHEMA = struct_of(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    ratecodeid=DoubleType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

RAW_SCHEMA = struct_of(TRIP_SCHEMA, source_file=StringType())
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

ZONE_SCHEMA = struct_of(locationid=LongType(), borough=StringType())

MART_SCHEMA = struct_of(
    trip_date=DateType(),
    year=LongType(),
    month=LongType(),
    pickup_hour=LongType(),
    pickup_borough=StringType(),
    dropoff_borough=StringType(),
    payment_type=LongType(),
    total_trips=LongType(),
    avg_total_amount=DoubleType(),
    avg_trip_distance=DoubleType(),
    avg_tip_amount=DoubleType(),
    total_revenue=DoubleType(),
)

RUN_HISTORY_SCHEMA = struct_of(
    run_no=LongType(),
    started_at=TimestampType(),
    run_status=StringType(),
    kind=StringType(),
    item=StringType(),
    outcome=StringType(),
    amount=LongType(),
    message=StringType(),
)

# Payment type codes in the trip records, and their dashboard labels.
CARD, CASH, VOIDED = 1, 2, 6
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
}

# Monthly files are published as yellow_tripdata_YYYY-MM.parquet.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"


def pickup_first(keys: tuple[str, ...]) -> list[str]:
    """Put pickup time first in grouping keys: a high-cardinality first key speeds spill sorts."""
    return [PICKUP, *(key for key in keys if key != PICKUP)]
