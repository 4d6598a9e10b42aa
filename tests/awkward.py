"""A small, fully synthetic dataset covering input edge cases.

Trips are concentrated in a few zones and minutes, so ties, exact boundaries and long chains are
common. They span midnights, month ends and daylight-saving transitions, have nulls in every column,
and a third of them are duplicates of a single row.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.schema import TRIP_COLUMNS
from tests.support import NAN, create_trips_arrow_table, parse_timestamp, trip

FILES = [
    f"yellow_tripdata_{month}.parquet" for month in ("2024-10", "2024-12", "2025-02")
]
EDGE_CASE_FILES = [
    "yellow_tripdata_2024-13.parquet",
    "it's 100% a+b=c.parquet",
    "",
    None,
]

_PEAK_PERIOD_STARTS = [
    "2009-01-01 00:00",
    "2023-11-30 23:00",
    "2024-10-31 23:00",
    "2024-11-03 00:30",
    "2024-12-24 23:00",
    "2024-12-31 23:00",
    "2025-02-28 23:00",
    "2025-03-09 01:30",
    "2025-12-31 23:00",
]

ZONES = [
    (1, "North"),
    (2, "North"),
    (3, "north "),
    (4, None),
    (5, "Île Sud"),
    (5, "East"),
    (6, "East"),
    (6, None),
    (None, "West"),
]
ZONE_REVISIONS = [
    (4, 1, "East", "2024-11-01 00:00"),
    (2, 1, "West", "2024-11-01 00:00"),
    (1, 1, None, "2025-03-09 02:30"),
    (3, 2, "North", "2020-01-01 00:00"),
    (5, 99, "New", "2025-01-01 00:00"),
    (6, None, "Lost", "2020-01-01 00:00"),
    (7, 4, None, "2021-01-01 00:00"),
]
ZONE_CSV_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North","Hill, Upper","Core"',
    ' 002 ," East ","The ""Old"" Town",',
    "",
    "   ",
    "locationid,Borough",
    '3,"",a,b',
    '3,"Say ""North""",a,b',
    '4,North,a,"never closed, so one field',
    '5,"never closed,a,b',
    "6,North,a,b,",
    "7,North",
    "1.5,North,a,b",
    "-8,North,a,b",
    ",,,",
    "٣,North,a,b",
    "999999999999999999,North,a,b",
    "1000000000000000000,North,a,b",
    '9,"back\\slash\\",a,b',
]
OBJECT_KEYS = [
    "dataset/trips/",
    f"dataset/trips/{FILES[0]}",
    f"dataset/trips/retry/{FILES[0]}",
    f"dataset/trips/retry/{FILES[1]}",
    f"dataset/trips_old/{FILES[2]}",
    "dataset/trips/yellow_tripdata_2025-04.parquet",
    "dataset/trips/yellow_tripdata_2025-05.PARQUET",
]


def generate_edge_case_trips(
    count: int, files: list[str | None], seed: int
) -> list[dict]:
    """Generate about ``2 * count`` shuffled trips with duplicates, refunds and heavy skew to one row."""
    rng = random.Random(seed)
    trips = [_generate_random_trip(rng, files) for _ in range(count)]
    for original in rng.choices(trips, k=count // 5):
        total = original["total_amount"]
        trips.append(original | {"total_amount": total and -total, "payment_type": 4})
    trips += [
        row | {"source_file": rng.choice(files)}
        for row in rng.choices(trips, k=count // 5)
    ]
    trips += [trip("2024-12-31 23:55", file=files[0])] * (len(trips) // 2)
    rng.shuffle(trips)
    return trips


def write_edge_case_dataset(
    output_dir: Path, with_rows: bool = True, seed: int = 1
) -> str:
    """Write every input table to ``output_dir`` as Parquet and return the directory path."""
    new_files = [
        FILES[2],
        "yellow_tripdata_2025-04.parquet",
        "yellow_tripdata_2025-05.parquet.tmp",
    ]
    trips = generate_edge_case_trips(900, FILES + EDGE_CASE_FILES, seed)
    redelivered_trips = [row for row in trips if row["source_file"] == FILES[2]][5:]
    landed_new = _to_landing_table(
        redelivered_trips + generate_edge_case_trips(100, new_files, seed + 1)
    )
    landed_old = _to_landing_table(
        generate_edge_case_trips(
            50, [FILES[0], "yellow_tripdata_2023-11.parquet"], seed + 2
        )
    )
    landed_short = _to_landing_table(
        generate_edge_case_trips(10, ["yellow_tripdata_2022-02.parquet"], seed + 3)
    )
    tables = {
        "trips": create_trips_arrow_table(trips),
        "landed_new": landed_new.append_column(
            "district_fee", landed_new["tip_amount"]
        ),
        "landed_old": landed_old.drop_columns("airport_fee").append_column(
            "airport_fee", pa.nulls(len(landed_old), pa.int32())
        ),
        "landed_short": landed_short.drop_columns("airport_fee"),
        "taxi_zone": _table(ZONES, "locationid", "borough"),
        "zone_revisions": _table(
            [(*row[:3], parse_timestamp(row[3])) for row in ZONE_REVISIONS],
            *("revision_id", "locationid", "borough", "effective_at"),
        ),
        "zone_csv": _table(enumerate(ZONE_CSV_LINES, start=1), "line_no", "line_text"),
        "landing_objects": _table(
            [
                (path, parse_timestamp("2025-06-01") + timedelta(hours=i))
                for i, path in enumerate(OBJECT_KEYS)
            ],
            *("object_path", "landed_at"),
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_random_trip(rng: random.Random, files: list[str | None]) -> dict:
    jitter = rng.choice([0] * 9 + [1, 500_000])
    offset = timedelta(minutes=5 * rng.randrange(30), microseconds=jitter)
    zones = [1, 1, 1, 1, 1, 2, 2, 2, 3, 4, 5, 6, 99]
    fare = rng.choice([0.0, 5.1, 5.2, 5.2, 5.3, 5.3, 5.6, 5.61, 70.0])
    tip = rng.choice([0.0, 0.0, 1.01, 2.0, NAN])
    row = trip(
        parse_timestamp(rng.choice(_PEAK_PERIOD_STARTS)) + offset,
        minutes=rng.choice([-5, 0, 0.01, 5, 5, 5, 5, 10, 10, 15, 20.51, 3000]),
        vendorid=rng.choice([1, 1, 1, 2]),
        origin=rng.choice(zones),
        destination=rng.choice([*zones, 7]),
        passengers=rng.choice([1.0] * 20 + [0.0, 0.4, 2.5, NAN]),
        miles=rng.choice([0.0, NAN, 150_000.25] + [rng.randrange(1, 900) / 100] * 30),
        payment=rng.choice([1] * 12 + [2] * 5 + [0, 3, 5, 6, 9]),
        fare=fare,
        tip=tip,
        extra=rng.choice([0.0, -0.0, 0.5]),
        mta_tax=0.3,
        airport_fee=rng.choice([None, None, 1.75, NAN]),
        total=rng.choice(
            [0.0, NAN] + [round(fare + rng.choice([0.3, 1.31, 2.8]), 2)] * 30
        ),
        store_and_fwd_flag=rng.choice(["N", "N", "n", "N ", ""]),
        file=rng.choice(files),
    )
    return row | {name: None for name in TRIP_COLUMNS if rng.random() < 0.015}


def _to_landing_table(trips: list[dict]) -> pa.Table:
    table = create_trips_arrow_table(trips)
    return table.drop_columns("source_file").add_column(
        0, "file_name", table["source_file"]
    )


def _table(rows, *columns: str) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
