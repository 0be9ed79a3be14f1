"""Small source tables covering edge cases. All trips, bases and malformed lines are synthetic.

Values are sampled from short lists so that duplicates, ties and chains of corrections are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import INF, NAN
from tripmart.schemas import TAXI_LAYOUTS
from tripmart.sources.tables import SOURCE_SCHEMAS

ZONE_LOOKUP_ROWS = [
    (1, "North", "Quay", "Core"),
    (2, "North", "Quay", "Core"),
    (3, "north ", ' The "Docks", Lower ', None),
    (4, None, "null", "n/a"),
    (5, "Île", None, ""),
    (6, "Île", "back\\slash", "Outer"),
    (7, "Unvisited", "", "Outer"),
]
PAYMENT_LOOKUP_ROWS = [
    (0, "app"),
    (1, " Card"),
    (2, "cash"),
    (3, "cash"),
    (6, "unknown"),
]

EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    1e30,
    1e-10,
    5e-10,
    1.0000000005,
    12.3456789015,
    394944.01,
]
FLAGS = ["N", "N", "Y", "y", " N ", "", None, 'a"b', "É", "\U0001f695", "～"]
# Timestamps near month and year boundaries and the North American daylight saving time gap.
TRIP_TIMES = [
    datetime(2018, 12, 31, 23, 59, 55),
    datetime(2019, 3, 10, 1, 59, 58),
    datetime(2019, 12, 31),
    datetime(2019, 12, 31, 23, 59, 50),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 12, 31, 23, 59, 50),
]
INGESTED_TIMES = [
    datetime(2022, 1, 31, 23, 59, 50),
    datetime(2022, 2, 15, 11, 59, 50),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 5, 15, 11, 59, 50),
    datetime(2025, 11, 29, 23, 59, 50),
]
OFFSETS = [0, 0, 0.5, 10, 10.000001, 20]
DURATIONS = [600, 600, 600, 59.999, 60, 0, 10, -30.5, 10_800, 86_400, 86_401]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2022-02-30 10:00:00",
    "2022-03-01",
    "2022-03-01 24:00:00",
    "2022-03-01 10:00:00Z",
]
EDGE_CASE_NUMBERS = [
    "",
    " 2 ",
    "2.0",
    "2.5",
    "+1",
    "1e0",
    ".5",
    "3.",
    "n/a",
    "NaN",
    "1d",
    "0x1",
    "1e999",
    "9" * 19,
    " ",
]

HEADER_SPELLINGS = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
}


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``output_dir`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SOURCE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def lookup_tables() -> dict[str, list[dict]]:
    return {
        name: [dict(zip(SOURCE_SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in (
            ("taxi_zone_lookup", ZONE_LOOKUP_ROWS),
            ("payment_lookup", PAYMENT_LOOKUP_ROWS),
        )
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    files, lines = generator.landed()
    return {
        **lookup_tables(),
        "yellow_tripdata": generator.with_repeats(
            [generator.taxi_trip("yellow") for _ in range(500)]
        ),
        "green_tripdata": generator.with_repeats(
            [generator.taxi_trip("green") for _ in range(250)]
        ),
        "fhv_tripdata": generator.with_repeats(
            [generator.fhv_trip() for _ in range(300)]
        ),
        "ingested_trips": generator.with_repeats(
            [generator.ingested_trip() for _ in range(900)]
        ),
        "landed_files": files,
        "landed_lines": lines,
    }


class _RandomDataGenerator(random.Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Add duplicate rows and shuffle, skewing the data so that one row makes up a quarter of the table."""
        all_rows = (
            rows + self.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) * 2 // 5)
        )
        return self.sample(all_rows, len(all_rows))

    def times(self, base_times: list[datetime]) -> tuple[datetime, datetime]:
        pickup = self.choice(base_times) + timedelta(seconds=self.choice(OFFSETS))
        return pickup, pickup + timedelta(seconds=self.choice(DURATIONS))

    def time_text(self, time: datetime) -> str | None:
        return self.mostly(
            [str(time), str(time), time.isoformat(), f" {time} "], MALFORMED_TIMESTAMPS
        )

    def charges(self) -> dict:
        typical_values = {
            "trip_distance": [1.5, 2.25, 0.0, -1.0],
            "fare_amount": [8.0, 10.0, 10.0, 12.0, 18.0, 18.01, -10.0],
            "extra": [0.5],
            "mta_tax": [0.5],
            "tip_amount": [1.0, 1.0, 0.99, 2.0],
            "tolls_amount": [0.0],
            "ehail_fee": [None],
            "improvement_surcharge": [0.3],
            "total_amount": [12.3, 12.3, -12.3],
            "congestion_surcharge": [0.0],
        }
        amounts = {
            name: self.mostly(values, EDGE_CASE_AMOUNTS, 0.06)
            for name, values in typical_values.items()
        }
        return {**amounts, "store_and_fwd_flag": self.choice(FLAGS)}

    def taxi_trip(self, taxi_type: str) -> dict:
        layout, (pickup, dropoff) = TAXI_LAYOUTS[taxi_type], self.times(TRIP_TIMES)
        return {
            **self.charges(),
            "vendorid": self.mostly([1, 1, 2], [None, 3, 2**53 + 1, 2**53]),
            layout.pickup: self.mostly(
                [pickup], [None, datetime(1969, 12, 31, 23, 59, 59, 500_000)], 0.05
            ),
            layout.dropoff: self.mostly([dropoff], [None], 0.05),
            "passenger_count": self.choice([None, 0, 1, 6]),
            "ratecodeid": self.choice([None, 1, 2]),
            "pulocationid": self.mostly([1, 1, 2, 3, 4, 5], [None, 6, 999]),
            "dolocationid": self.mostly([1, 2], [None, 0, 3, 4]),
            "payment_type": self.choice([None, 0, 1, 1, 2, 6]),
            "trip_type": self.choice([None, 1, 2]),
        }

    def fhv_trip(self) -> dict:
        bases = [
            None,
            "",
            "  ",
            " b1",
            "b1 ",
            "straße",
            "STRASSE",
            "é1",
            "É1",
            "\U0001f695",
            "～",
        ]
        pickup = self.choice(TRIP_TIMES) + timedelta(
            seconds=self.choice([0, 1, 1800, 3600, 3600.000001, 5401])
        )
        base_number = self.randrange(40)
        numeric_strings = [None, "1", "999", *EDGE_CASE_NUMBERS]
        return {
            "dispatching_base_num": self.mostly([f"B{base_number}"], bases, 0.5),
            "affiliated_base_number": self.mostly(
                [f"B{base_number + 1}"], [None, "", "lone"], 0.7
            ),
            "pickup_datetime": self.time_text(pickup),
            "dropoff_datetime": self.time_text(
                pickup + timedelta(seconds=self.choice(DURATIONS))
            ),
            **{
                name: self.choice(numeric_strings)
                for name in ("pulocationid", "dolocationid", "sr_flag")
            },
        }

    def ingested_trip(self) -> dict:
        taxi_type = self.choice(list(TAXI_LAYOUTS))
        layout, (pickup, dropoff) = TAXI_LAYOUTS[taxi_type], self.times(INGESTED_TIMES)
        edge_cases = [
            None,
            NAN,
            INF,
            0.5,
            1.5,
            2.5,
            -0.4,
            2**31 - 0.5,
            -(2.0**31) - 0.5,
        ]
        return {
            **self.charges(),
            **{
                name: self.mostly([1.0], edge_cases, 0.1)
                for name in ("vendor_id", "pu_location_id", "do_location_id")
            },
            "passenger_count": self.mostly([1.0, 2.0], edge_cases),
            "ratecode_id": self.mostly([1.0], edge_cases),
            "payment_type": self.mostly(
                [1.0, 2.0, 3.0], [*edge_cases, *map(float, range(12))], 0.4
            ),
            "tpep_pickup_datetime": self.choice(MALFORMED_TIMESTAMPS),
            layout.pickup: self.time_text(pickup),
            layout.dropoff: self.time_text(dropoff),
            "extracted_at": self.choice(
                [
                    datetime(2022, 3, 3, 4, 0, 0, 1),
                    *(datetime(2022, n, 1) for n in (4, 5, 7)),
                ]
            ),
            "_source_url": self.mostly(
                ["a.csv", "A.csv"], [f"{number}.csv" for number in range(60)]
            ),
            "taxi_type": taxi_type,
        }

    def landed(self) -> tuple[list[dict], list[dict]]:
        files, lines = [], []
        months = [
            date(2018, 12, 1),
            date(2019, 1, 1),
            date(2019, 3, 1),
            date(2019, 12, 1),
            date(2021, 1, 1),
        ]
        file_specs = list(product(TAXI_LAYOUTS, months, ("csv.gz", "csv", "parquet")))
        for file_id, (taxi_type, month, file_format) in enumerate(
            self.sample(file_specs, 24)
        ):
            columns = self.sample(TAXI_LAYOUTS[taxi_type].schema.names, 17)
            columns += self.choice([[], ["Airport_fee"], ["Note.x"]])
            header = ",".join(HEADER_SPELLINGS.get(name, name) for name in columns)
            files.append(
                {
                    "file_id": file_id,
                    "taxi_type": taxi_type,
                    "file_month": month,
                    "file_format": file_format,
                    "source_url": f"https://files.invalid/{taxi_type}_tripdata_{month:%Y-%m}.{file_format}",
                    "header_line": header,
                    "landed_at": datetime(2021, 6, 1),
                }
            )
            raw_lines = [
                self.line(taxi_type, columns)
                for _ in range(self.choice([0, 3, 25, 25, 25]))
            ]
            blank_lines = [None, "", "   "]
            malformed_lines = ["1,2", "<html>busy</html>", f"{header},", "\t"]
            raw_lines += self.choice(
                [[], blank_lines, [header, *raw_lines[:2]], malformed_lines]
            )
            lines += [{"file_id": file_id, "line_text": text} for text in raw_lines]
        lines.append({"file_id": 999, "line_text": "of,no,listed,file"})
        return files, [
            {**line, "line_id": line_id} for line_id, line in enumerate(lines)
        ]

    def line(self, taxi_type: str, columns: list[str]) -> str:
        trip = self.taxi_trip(taxi_type)
        fields = [
            "" if trip.get(name, 1.25) is None else str(trip.get(name, 1.25))
            for name in columns
        ]
        return ",".join(
            self.mostly([field], EDGE_CASE_NUMBERS, 0.02) for field in fields
        )
