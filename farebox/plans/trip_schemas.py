"""Declared schemas of the raw trip files, in file column order."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)

# Type names of flat schemas written as "name type, name type, ...".
_FLAT_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(), "timestamp": TimestampType(), "date": DateType(),
    "binary": BinaryType(), "boolean": BooleanType(),
}


def parse_flat_ddl(ddl: str) -> StructType:
    """Schema of a flat ``name type, ...`` list, parsed without a Spark session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip("` "), _FLAT_TYPES[type_name.strip()], True))
    return StructType(fields)

# Yellow monthly file: 18 columns in file order.
YELLOW_DDL = (
    "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID string, store_and_fwd_flag string, "
    "PULocationID string, DOLocationID string, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

# Green monthly file: 20 columns in file order.
GREEN_DDL = (
    "VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type bigint, trip_type string, congestion_surcharge double"
)

# For-hire monthly file: 7 columns in file order.
FHV_DDL = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
    "PUlocationID double, DOlocationID double, SR_Flag bigint, Affiliated_base_number string"
)

# Zone lookup file.
ZONES_DDL = "LocationID bigint, Borough string, Zone string, service_zone string"

# Yellow trips exported under an older warehouse's column names.
LEGACY_YELLOW_RENAMES = {
    "vendor_id": "VendorID",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "rate_code": "RatecodeID",
    "imp_surcharge": "improvement_surcharge",
    "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID",
}

SERVICE_DDL = {"yellow": YELLOW_DDL, "green": GREEN_DDL, "fhv": FHV_DDL}

# Pickup and dropoff time columns per service.
SERVICE_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
}


def schema_of(service: str) -> StructType:
    """Declared schema of a service's monthly file."""
    return parse_flat_ddl(SERVICE_DDL[service])


def columns_of(service: str) -> list[str]:
    """Column names of a service's monthly file in file order."""
    return [f.name for f in schema_of(service).fields]
