"""Fleets are data: a label, the raw column names and what standardisation drops.

A third fleet needs a new ``Fleet`` value, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Fleet:
    name: str  # lower-case fleet name used in keys, e.g. "green"
    label: str  # taxi_type value in reports, e.g. "Green"
    raw_table: str  # raw trip table name inside a source folder
    pickup: str  # raw pickup time column
    dropoff: str  # raw drop-off time column
    contract: str  # registered contract name of its trusted table
    raw_columns: tuple[tuple[str, str], ...]  # raw (name, Spark type) in file order
    drops: tuple[str, ...] = field(default_factory=tuple)

    @property
    def renames(self) -> dict[str, str]:
        """Raw column name to trusted column name."""
        return {
            "VendorID": "vendor_id",
            self.pickup: "pickup_datetime",
            self.dropoff: "dropoff_datetime",
            "RatecodeID": "rate_code_id",
            "PULocationID": "pickup_location_id",
            "DOLocationID": "dropoff_location_id",
        }

    def raw_path(self, source_dir: str) -> str:
        return f"{source_dir.rstrip('/')}/{self.raw_table}.parquet"

    @property
    def raw_prefix(self) -> str:
        """Key prefix of this fleet's landed monthly files."""
        return f"raw/{self.name}_taxi/"


GREEN = Fleet(
    name="green",
    label="Green",
    raw_table="green_trip_records",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    contract="green_taxi",
    raw_columns=(
        ("VendorID", "bigint"),
        ("lpep_pickup_datetime", "timestamp_ntz"),
        ("lpep_dropoff_datetime", "timestamp_ntz"),
        ("store_and_fwd_flag", "string"),
        ("RatecodeID", "double"),
        ("PULocationID", "bigint"),
        ("DOLocationID", "bigint"),
        ("passenger_count", "double"),
        ("trip_distance", "double"),
        ("fare_amount", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip_amount", "double"),
        ("tolls_amount", "double"),
        ("ehail_fee", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("payment_type", "double"),
        ("trip_type", "double"),
        ("congestion_surcharge", "double"),
        ("source_file", "string"),
    ),
)

YELLOW = Fleet(
    name="yellow",
    label="Yellow",
    raw_table="yellow_trip_records",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    contract="yellow_taxi",
    raw_columns=(
        ("VendorID", "bigint"),
        ("tpep_pickup_datetime", "timestamp_ntz"),
        ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "double"),
        ("trip_distance", "double"),
        ("RatecodeID", "double"),
        ("store_and_fwd_flag", "string"),
        ("PULocationID", "bigint"),
        ("DOLocationID", "bigint"),
        ("payment_type", "bigint"),
        ("fare_amount", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip_amount", "double"),
        ("tolls_amount", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("congestion_surcharge", "double"),
        ("airport_fee", "double"),
        ("source_file", "string"),
    ),
    drops=("airport_fee",),
)

FLEETS: tuple[Fleet, ...] = (GREEN, YELLOW)


def fleet_by_name(name: str) -> Fleet:
    for fleet in FLEETS:
        if fleet.name == name or fleet.label == name:
            return fleet
    raise KeyError(f"unknown fleet {name!r}")
