"""Column names and schemas for each input type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tripclock.functions.sqltext import quoted

TRIP_ID = "trip_id"
DURATION = "trip_duration"
PREDICTION = "prediction"
METER_PICKUP = "tpep_pickup_datetime"
METER_DROPOFF = "tpep_dropoff_datetime"
CONTEST_PICKUP = "pickup_datetime"
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Midtown Manhattan. Sums are initially centered on this point; data from elsewhere requires a second pass.
TYPICAL_VALUES = dict(zip(COORDINATES, (-73.98, 40.75, -73.98, 40.75)))

LINES_SCHEMA = "line_id bigint, file_name string, line string"
SCORES_SCHEMA = "trip_id bigint, trip_duration bigint, prediction double"


@dataclass(frozen=True)
class Layout:
    """The ordered fields and header prefix of a CSV file format.

    Files read by header name may omit the ``optional`` fields. ``spellings`` maps field names to
    header names where the two differ.
    """

    fields: Mapping[str, str]
    header_start: str
    optional: tuple[str, ...] = ()
    spellings: Mapping[str, str] = field(default_factory=dict)

    @property
    def header_names(self) -> list[str]:
        return [self.spellings.get(name, name) for name in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.fields.items()
        )

    @property
    def table_schema(self) -> str:
        """The DDL schema of the typed table: ``trip_id`` followed by the layout's fields."""
        return f"{TRIP_ID} bigint, {self.schema}"


METER = Layout(
    fields={
        "vendor_id": "int",
        METER_PICKUP: "timestamp_ntz",
        METER_DROPOFF: "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        "pickup_longitude": "double",
        "pickup_latitude": "double",
        "store_and_fwd_flag": "string",
        "dropoff_longitude": "double",
        "dropoff_latitude": "double",
        "total_amount": "double",
    },
    header_start="VendorID,tpep_pickup_datetime,",
    optional=("vendor_id", "trip_distance", "store_and_fwd_flag", "total_amount"),
    spellings={"vendor_id": "VendorID"},
)

CONTEST_TEST = Layout(
    fields={
        CONTEST_PICKUP: "timestamp_ntz",
        "passenger_count": "int",
        **dict.fromkeys(COORDINATES, "double"),
    },
    header_start="pickup_datetime,passenger_count,",
)

CONTEST_TRAIN = Layout(
    fields={**CONTEST_TEST.fields, DURATION: "int"},
    header_start=CONTEST_TEST.header_start,
)
