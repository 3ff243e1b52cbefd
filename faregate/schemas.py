"""Dataset descriptions for the two trip services and the zone lookup.

Yellow and green files differ only in column order, time-column names and two extra green
columns, so one `TripService` value per service carries everything the loaders vary on.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def flat_schema(ddl: str) -> StructType:
    """StructType of a flat 'name type, name type' column list (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

YELLOW_DDL = (
    "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID string, store_and_fwd_flag string, "
    "PULocationID string, DOLocationID string, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

GREEN_DDL = (
    "VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)

# Types of the full-refresh load, which binds CSV fields by header name: IDs and codes are
# integers there, unlike the incremental load's text IDs.
YELLOW_FULL_REFRESH_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

LINEAGE_DDL = "unique_row_id string, filename string"

# Loaded trip tables are partitioned by the first day of the trip's month: of its pickup time, or
# of its drop-off time if it has no other. Rows with equal fingerprints have the same first time,
# so a load only needs the target partitions of the months its file touches.
PARTITION_COLUMN = "trip_month"

ZONES_DDL = "LocationID bigint, Borough string, Zone string, service_zone string"


@dataclass(frozen=True)
class TripService:
    name: str
    ddl: str
    pickup_col: str
    dropoff_col: str
    fire_hour: int  # hour of day 1 at which the monthly load fires

    @property
    def schema(self) -> StructType:
        return flat_schema(self.ddl)

    @property
    def columns(self) -> list:
        return [f.name for f in self.schema.fields]

    @property
    def fingerprint_columns(self) -> list:
        """Columns hashed into unique_row_id, in hashing order."""
        return [
            "VendorID",
            self.pickup_col,
            self.dropoff_col,
            "PULocationID",
            "DOLocationID",
            "fare_amount",
            "trip_distance",
        ]

    @property
    def table_ddl(self) -> str:
        """Loaded-table layout: lineage columns first, then the file's columns."""
        return f"{LINEAGE_DDL}, {self.ddl}"

    @property
    def loaded_table_ddl(self) -> str:
        """Loaded-table layout with the month partition column last."""
        return f"{self.table_ddl}, {PARTITION_COLUMN} date"

    def file_name(self, year: int, month: int) -> str:
        return f"{self.name}_tripdata_{year:04d}-{month:02d}.csv.gz"


YELLOW = TripService("yellow", YELLOW_DDL, "tpep_pickup_datetime", "tpep_dropoff_datetime", 10)
GREEN = TripService("green", GREEN_DDL, "lpep_pickup_datetime", "lpep_dropoff_datetime", 9)
SERVICES = {"yellow": YELLOW, "green": GREEN}


def service(name: str) -> TripService:
    try:
        return SERVICES[name]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; expected one of {sorted(SERVICES)}") from None
