"""Input datasets for tests. All trips and malformed lines in this module are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import count, islice
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tripclock.sources.layouts import CONTEST_TEST, CONTEST_TRAIN, COORDINATES, METER

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line": "string"}
_SCORE_COLUMNS = {
    "trip_id": "bigint",
    "trip_duration": "bigint",
    "prediction": "double",
}
TABLE_SCHEMAS = {
    "meter_trips": {"trip_id": "bigint", **METER.fields},
    "contest_train": {"trip_id": "bigint", **CONTEST_TRAIN.fields},
    "contest_test": {"trip_id": "bigint", **CONTEST_TEST.fields},
    "meter_lines": _LINE_COLUMNS,
    "contest_train_lines": _LINE_COLUMNS,
    "contest_test_lines": _LINE_COLUMNS,
    "meter_model_scores": _SCORE_COLUMNS,
    "contest_model_scores": _SCORE_COLUMNS,
}

METER_HEADER = ",".join(["VendorID", *list(METER.fields)[1:]])
METER_LINE = (
    "2,2016-04-15 08:07:06,2016-04-15 08:17:06,1,1.5,-73.99,40.75,N,-73.95,40.78,9.3"
)

Rows = Sequence[Mapping[str, object]]


class Dataset:
    """An input folder whose Parquet tables are also registered as DuckDB views."""

    def __init__(self, folder: str | Path) -> None:
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        # Parquet statistics ignore NaN, so statistics-based pruning would drop rows containing NaN.
        self._duckdb.execute(
            "SET disabled_optimizers = 'filter_pushdown,statistics_propagation'"
        )
        for path in Path(folder).glob("*.parquet"):
            self._duckdb.read_parquet(str(path)).create_view(path.stem)

    def query(self, sql: str) -> pa.Table:
        return self._duckdb.sql(sql).to_arrow_table()

    def frame(self, table: str) -> pd.DataFrame:
        """Return a table or subquery as a pandas DataFrame, with numeric nulls converted to NaN."""
        return self.query(f"SELECT * FROM {table}").to_pandas()


def arrow_table(table_name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        ),
    )


def write(folder: Path, tables: Mapping[str, Rows]) -> Dataset:
    """Write all input tables as Parquet, using an empty table for any missing from ``tables``."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=400,
        )
    return Dataset(folder)


def bucket_of(key: int | str) -> int:
    return int(hashlib.md5(f"5043:{key}".encode()).hexdigest()[:8], 16) % 10000


def holdout_ids(start_id: int, num_ids: int) -> list[int]:
    return list(
        islice(
            (trip_id for trip_id in count(start_id) if bucket_of(trip_id) < 5), num_ids
        )
    )


def meter_trip(
    trip_id: int,
    pickup: datetime = datetime(2016, 4, 15, 8, 7, 6),
    seconds: float = 600,
    **overrides,
) -> dict:
    """Build a meter record from valid defaults and any field ``overrides``."""
    return {
        "trip_id": trip_id,
        "vendor_id": 2,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 1.5,
        "pickup_longitude": -73.99,
        "pickup_latitude": 40.75,
        "store_and_fwd_flag": "N",
        "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.78,
        "total_amount": 9.3,
        **overrides,
    }


def random_trip(rng: random.Random, trip_id: int, days: int = 182) -> dict:
    """Generate a random trip whose duration depends on pickup hour, passenger count and two coordinates."""
    pickup = datetime(2016, 1, 1) + timedelta(seconds=rng.randrange(days * 86400))
    coords = {
        name: round(rng.gauss(40.75 if "lat" in name else -73.98, 0.03), 5)
        for name in COORDINATES
    }
    passengers = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 0, 9])
    seconds = 700 + 8 * pickup.hour + 15 * passengers + round(rng.gauss(0, 120))
    seconds += round(
        2000 * (coords["pickup_longitude"] + 73.98)
        + 3000 * (coords["dropoff_latitude"] - 40.75)
    )
    return meter_trip(
        trip_id,
        pickup,
        seconds,
        passenger_count=passengers,
        vendor_id=rng.choice([1, 2, 4]),
        **coords,
    )


def to_contest_trip(trip: Mapping[str, object], trip_id: int) -> dict:
    pickup = trip["tpep_pickup_datetime"]
    dropoff = trip["tpep_dropoff_datetime"]
    seconds = int((dropoff - pickup).total_seconds()) if pickup and dropoff else None
    return {
        **trip,
        "trip_id": trip_id,
        "pickup_datetime": pickup,
        "trip_duration": seconds,
    }


def to_csv_line(trip: Mapping[str, object], fields: Mapping[str, str]) -> str:
    return ",".join("" if trip[name] is None else str(trip[name]) for name in fields)


def _edge_case_overrides() -> list[dict]:
    """Return one set of ``meter_trip`` overrides per edge case."""
    overrides = [{name: None} for name in METER.fields]
    overrides += [dict.fromkeys(METER.fields)]
    overrides += [
        {name: value}
        for name in COORDINATES
        for value in (0.0, -0.0, math.nan, math.inf, -math.inf)
    ]
    overrides += [
        {"pickup_longitude": -181.0},
        {"pickup_latitude": 90.5},
        {"passenger_count": -3},
        {"passenger_count": 96},
    ]
    overrides += [{"store_and_fwd_flag": flag} for flag in ("", "n", "N ", '"Y', "\\")]
    overrides += [
        {"seconds": seconds}
        for seconds in (
            0,
            0.4,
            -90,
            59,
            3599,
            3600,
            3601,
            7200,
            86_000,
            900_000,
            -20_000,
        )
    ]
    overrides += [
        {"pickup": datetime(2016, 3, 13, 1, 55), "seconds": 4200},
        {"pickup": datetime(2016, 3, 13, 2, 30), "seconds": 2400},
        {"pickup": datetime(2016, 3, 13, 2, 10), "seconds": 600},
        {"pickup": datetime(2016, 11, 6, 1, 30), "seconds": 2400},
        {"pickup": datetime(2016, 2, 29, 23, 59, 59, 900_000), "seconds": 0.2},
        {"pickup": datetime(1969, 12, 31, 23, 59, 58, 700_000), "seconds": 2},
        {"pickup": datetime(1582, 10, 10, 12, 0, 0)},
        {"pickup": datetime(2015, 12, 31, 23, 50)},
        {"pickup": datetime(2016, 7, 1, 0, 10)},
        {"pickup": datetime(9999, 6, 1, 5, 0)},
    ]
    return overrides


def _replace_field(index: int, text: str) -> str:
    fields = METER_LINE.split(",")
    return ",".join([*fields[:index], text, *fields[index + 1 :]])


_EDGE_CASE_METER_LINES = [
    *(
        "",
        "   ",
        "\t",
        ",,,,,,,,,,",
        METER_HEADER,
        METER_HEADER.lower(),
        "VendorID,tpep_pickup_datetime,",
    ),
    *(
        METER_LINE[:40],
        METER_LINE + ",",
        METER_LINE + METER_LINE,
        METER_LINE + "\n",
        " " + METER_LINE,
    ),
    *("传输失败;retry=3", "0" * 30_000, '2,"a,b",c'),
    *(
        _replace_field(0, text)
        for text in ("007", "-0", "+1", "2147483647", "2147483648", "-2147483648", "٢")
    ),
    *(
        _replace_field(1, f"{day} 10:00:00")
        for day in ("2016-02-30", "2015-02-29", "2016-02-29", "0000-01-01", "2016-4-15")
    ),
    *(
        _replace_field(2, text)
        for text in (
            "2016-04-15 24:00:00",
            "2016-04-15T08:17:06",
            "2016-04-15 08:17:06.5",
        )
    ),
    *(_replace_field(3, text) for text in ("n/a", "1.5", "1 ")),
    *(
        _replace_field(5, text)
        for text in ("-73.", "-.5", "7e1", "NaN", "Infinity", "-0.000", "-73")
    ),
    _replace_field(10, "$9.30"),
]


def _make_line_rows(
    rng: random.Random,
    raw_lines: list[str],
    holdout_lines: Sequence[str],
    file_names: Sequence[str],
) -> list[dict]:
    """Build shuffled line rows with negative, consecutive and sparse IDs, skewed toward the first file."""
    ids = [
        -(2**62),
        2**62,
        *range(-50, 200),
        *rng.sample(range(10**6, 10**15), len(raw_lines)),
    ]
    numbered_lines = [
        *zip(ids, raw_lines),
        *zip(holdout_ids(1000, len(holdout_lines)), holdout_lines),
    ]
    rng.shuffle(numbered_lines)
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice([file_names[0], rng.choice(file_names)]),
            "line": text,
        }
        for line_id, text in numbered_lines
    ]


def _scores(
    rng: random.Random, edge_case_predictions: Sequence[float | None]
) -> list[dict]:
    rows = []
    for trip_id in rng.sample(range(-20, 700), 650):
        seconds = random.Random(trip_id).randrange(-100, 3600) + (rng.random() < 0.02)
        label = None if trip_id % 50 == 0 or rng.random() < 0.01 else seconds
        prediction = (
            rng.choice(edge_case_predictions)
            if rng.random() < 0.1
            else rng.gauss(700 + seconds / 10, 150)
        )
        rows.append(
            {"trip_id": trip_id, "trip_duration": label, "prediction": prediction}
        )
    rows += [
        {"trip_id": 1000, "trip_duration": 640, "prediction": rng.gauss(800, 50)}
    ] * 300 + rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def edge_case_tables() -> dict[str, Rows]:
    """Build tables with nulls, NaN, boundary values, unusual timestamps and skew (a third of rows duplicate one record)."""
    rng = random.Random(7)
    holdout_trip_ids = holdout_ids(100_000, 40)
    base_trips = [
        random_trip(rng, trip_id)
        for trip_id in [*range(-100, 1100), *holdout_trip_ids[:36]]
    ]
    edge_cases = [
        meter_trip(2000 + index, **overrides)
        for index, overrides in enumerate(_edge_case_overrides())
    ]
    edge_cases += [
        meter_trip(holdout_trip_ids[36], passenger_count=None),
        meter_trip(holdout_trip_ids[37], dropoff_latitude=math.nan),
        meter_trip(holdout_trip_ids[38], datetime(2016, 12, 24, 9, 0)),
        meter_trip(holdout_trip_ids[39], datetime(2016, 6, 24, 23, 0), 5000),
    ]
    duplicates = [{**base_trips[0], "trip_id": 3000 + index} for index in range(600)]
    resent_trips = [
        {**trip, "trip_id": 4000 + index}
        for index, trip in enumerate(base_trips[-3:] * 2)
    ]
    meter_trips = base_trips + edge_cases + duplicates + resent_trips

    # Valid contest trips end in May and exclude hour 23, so some meter trips fall outside the training range.
    contest_only_trips = [random_trip(rng, 0, days=150) for _ in range(400)]
    contest_trips = [
        to_contest_trip(trip, index)
        for index, trip in enumerate(
            contest_only_trips
            + base_trips[:140]
            + base_trips[-10:]
            + edge_cases
            + duplicates[:300]
        )
    ]
    for trip in contest_trips:
        pickup = trip["pickup_datetime"]
        if pickup and (pickup.month > 5 or pickup.hour == 23):
            trip["trip_duration"] = 4000
        elif trip["trip_duration"] and rng.random() < 0.05:
            trip["trip_duration"] = rng.choice([None, trip["trip_duration"] + 7])

    def to_csv_lines(trips: Rows, fields: Mapping[str, str]) -> list[str]:
        return [to_csv_line(trip, fields) for trip in trips]

    def make_contest_line_rows(fields: Mapping[str, str]) -> list[dict]:
        raw_lines = [
            ",".join(fields),
            "",
            METER_LINE,
            "," * (len(fields) - 1),
            *to_csv_lines(contest_trips, fields),
        ]
        return _make_line_rows(rng, raw_lines, [], ["a.csv", "b.csv"])

    edge_case_predictions = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        20.0,
        2000.0,
        3600.0,
        -0.5,
        9e5,
        -4000.0,
    ]
    return {
        "meter_trips": meter_trips,
        "contest_train": contest_trips,
        "contest_test": [
            to_contest_trip(trip, index)
            for index, trip in enumerate(base_trips[:200] + edge_cases)
        ],
        "meter_lines": _make_line_rows(
            rng,
            [
                METER_HEADER,
                *_EDGE_CASE_METER_LINES,
                *to_csv_lines(meter_trips, METER.fields),
            ],
            to_csv_lines(base_trips[:25] + edge_cases[-4:], METER.fields),
            ["big.csv", "Big.csv", "", "it's a=b/ü.csv"],
        ),
        "contest_train_lines": make_contest_line_rows(CONTEST_TRAIN.fields),
        "contest_test_lines": make_contest_line_rows(CONTEST_TEST.fields),
        "meter_model_scores": _scores(rng, edge_case_predictions),
        "contest_model_scores": _scores(rng, edge_case_predictions),
    }
