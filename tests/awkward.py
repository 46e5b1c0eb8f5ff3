"""Small synthetic test tables with edge cases and deliberately malformed values.

Each table is skewed: one id, point, street, file or pull accounts for about a third of the rows.
"""

import csv
import datetime
import io
import itertools
import json
import random

import pyarrow.parquet as pq

from kerbline.schema import (
    COUNT_COLUMNS,
    EXPORT_FIELDS,
    EXPORT_HEADER,
    EXPORT_VEHICLE_COLUMNS,
    FACTOR_COLUMNS,
    STREET_COLUMNS,
    VEHICLE_COLUMNS,
)
from kerbline.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table, parse_date, parse_datetime

INTEGERS = (
    "|1.7|-1|02| 1 |+2|two|1e1|\t1|1\n|٣|?|-0|2147483647|2147483648|-2147483648".split(
        "|"
    )
)
IDS = "|TBD|007| 7|+7|7.0|-3|9223372036854775807|9223372036854775808".split("|")
DECIMALS = "|n/a|NaN|Infinity|1e999|1d|0x1p3|.5|5.| 1E1 |+33.25|-0|.".split("|")
TIMES = (
    "|24:00|7:65|noon|9.15|1430|09:05|2:30|0:00|23:59| 9:05|9:05\n|9:5|9:05:00".split(
        "|"
    )
)
US_DATES = "|02/30/2021|02/29/2020|3/4/2021|2021-03-04|03/14/2021|03/04/2021 |01/01/0000".split(
    "|"
)
ISO_DATES = (
    "|pending|2023-02-30|2023-5-1|2024-03-10|2023-05-01 x|2019-01-31|0000-01-01".split(
        "|"
    )
)
BOROUGHS = "NORTH|NORTH |North|SOUTH|0|Unknown||Étang".split("|")
ZIP_CODES = ["00447", "00447", "00447", "21352", "     ", "21352-00017"]
STREET_NAMES = [
    *"ELM ROAD|elm  road | OAK LANE|OAK LANE|ÉVE STREET|éve street|𝔄 WAY|Ａ WAY|| ".split(
        "|"
    ),
    'gate "B", lot C\\D',
    "two\nlines",
    "é" * 128,
]
FACTORS = "Unspecified|Unsafe Speed|Unsafe Speed |unsafe speed||Low Sun|Glare|Rut, Deep".split(
    "|"
)
VEHICLES = (
    "Saloon|SALOON|Salon|Saloons|Sal0on|UNKNOWN|Unknown|Van|Can||  |Vé🚲lo|Velo ".split(
        "|"
    )
)
POINTS = [
    (None, None),
    (33.25, None),
    (0.0, 0.0),
    (0.0, -41.5),
    (-0.0, -41.5),
    (-41.5, 33.25),
    (95.0, 10.0),
    (float("nan"), 1.0),
    (float("inf"), 1.0),
    (10.0, 179.9998),
    (10.0, -179.9999),
    (90.0, 0.0),
    (89.9996, 120.0),
]
BAD_BODIES = [
    None,
    "",
    "{}",
    "[1]",
    "[null]",
    "[] x",
    "[{}",
    "[{'a': 1}]",
    "[[]]",
    "<html>",
]
BAD_BODIES += ['[{"collision_id":"1"}],null]', "[],[]]"]


class EdgeCaseDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def sometimes(self, probability, choices, default):
        return (
            self.random.choice([None, *choices])
            if self.random.random() < probability
            else default
        )

    def often(self, hot_value, default):
        return hot_value if self.random.random() < 1 / 3 else default

    def date(self, start, days):
        offset = self.often(days // 2, self.random.randrange(days))
        return parse_date(start) + datetime.timedelta(offset)

    def point(self):
        nearby = tuple(
            base + self.random.randrange(25) * 4e-4 for base in (33.25, -41.5)
        )
        return self.sometimes(0.2, POINTS, self.often((33.25, -41.5), nearby)) or (
            None,
            None,
        )

    def fields(self, vehicle_cols):
        time = (
            f"{self.random.randrange(24)}:{self.random.choice([0, 15, 30, 31, 45]):02d}"
        )
        column_choices = {
            FACTOR_COLUMNS: FACTORS,
            vehicle_cols: VEHICLES,
            STREET_COLUMNS: STREET_NAMES,
        }
        row = {
            name: self.sometimes(1 / position, choices, None)
            for names, choices in column_choices.items()
            for position, name in enumerate(names, 1)
        }
        return {
            **row,
            **{
                n: self.sometimes(0.04, INTEGERS, self.random.choice("000000012"))
                for n in COUNT_COLUMNS
            },
            "on_street_name": self.often("ELM ROAD", row["on_street_name"]),
            "crash_time": self.sometimes(0.15, TIMES, time),
            "borough": self.sometimes(0.7, BOROUGHS, "NORTH"),
            "zip_code": self.sometimes(1, ZIP_CODES, None),
        }

    def export_row(self):
        date = self.date("2019-11-20", 900).strftime("%m/%d/%Y")
        latitude, longitude = self.point()
        return {
            **self.fields(EXPORT_VEHICLE_COLUMNS),
            "collision_id": self.sometimes(
                0.1, [2**40], self.often(7, self.random.randrange(300))
            ),
            "crash_date": self.sometimes(0.15, US_DATES, date),
            "latitude": latitude,
            "longitude": longitude,
            "location": f"({latitude}, {longitude})",
        }

    def feed_record(self):
        date = f"{self.date('2022-04-01', 900)}T00:00:00.000"
        point = [
            self.sometimes(0.2, DECIMALS, str(degrees)) for degrees in self.point()
        ]
        coordinates = dict(zip(("latitude", "longitude"), point))
        collision_id = self.often(7, self.random.randrange(200, 400))
        return {
            **self.fields(VEHICLE_COLUMNS),
            **coordinates,
            "collision_id": self.sometimes(0.1, IDS, str(collision_id)),
            "crash_date": self.sometimes(0.15, ISO_DATES, date),
            "location": self.sometimes(
                0.3, [{}, {"address": 'é "x"\\\n🚲'}], coordinates
            ),
        }

    def crash_export(self):
        rows = [self.export_row() for _ in range(500)]
        return rows + self.random.choices(rows[:10], k=40)

    def crash_feed(self):
        records = [self.feed_record() for _ in range(400)]
        records += self.random.choices(records, k=100)
        for delivery_id, record in zip(self.random.sample(range(10**6), 500), records):
            try:
                event_time = parse_datetime(record["crash_date"][:10])
            except (TypeError, ValueError):
                event_time = parse_datetime("2024-10-01")
            delay = datetime.timedelta(
                hours=self.random.choice([0, 26.5, 48, 48, 729, 5000, 15000])
            )
            yield {
                "delivery_id": delivery_id,
                "delivered_at": event_time + delay,
                **record,
            }

    def export_lines(self):
        for file_id, row_count in enumerate([0, 1, 40, 60, 150]):
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator="\n")
            writer.writerow(EXPORT_HEADER)
            for _ in range(row_count):
                row = self.export_row()
                row["collision_id"] = self.sometimes(0.1, IDS, row["collision_id"])
                field_count = self.sometimes(0.15, [0, 5, 28, 31], 29)
                writer.writerow(
                    [*map(row.get, EXPORT_FIELDS), "", "extra"][:field_count]
                )
            for line_no, line in enumerate(buffer.getvalue().split("\n"), 1):
                yield {"file_id": file_id, "line_no": line_no, "line_text": line}

    def page(self, size):
        records = [self.feed_record() for _ in range(size)]
        sparse = [
            {k: v for k, v in row.items() if v is not None or k < "c"}
            for row in records
        ]
        overrides = [
            {"Borough": "X"},
            {"number_of_persons_killed": 1},
            {"new": {"a": [1]}},
        ]
        return json.dumps(
            [row | (self.sometimes(0.3, overrides, None) or {}) for row in sparse]
        )

    def feed_pages(self):
        response_ids = itertools.count()
        for pull_id, page_count in enumerate(
            [30, *self.random.choices(range(4), k=25)]
        ):
            for page in range(page_count + 2):
                responses = [(200, self.page(2 if page != page_count else 0))]
                if pull_id and self.random.random() < 0.2:
                    responses = self.random.choice(
                        [[], [(500, "[]")], [*responses, (200, "[{}]")]]
                    )
                if self.random.random() < 0.3:
                    responses.append(
                        (self.often(None, 200), self.random.choice(BAD_BODIES))
                    )
                for status_code, body in responses:
                    yield {
                        "response_id": next(response_ids),
                        "pull_id": pull_id,
                        "page_offset": 2 * page,
                        "page_limit": 2,
                        "fetched_at": parse_datetime(
                            f"2023-0{self.random.randint(1, 2)}-01"
                        ),
                        "status_code": status_code,
                        "body": body,
                    }

    def load_state(self):
        suffixes = [
            '"2024-01-01"}',
            '"2023-05-01"}',
            '"2023-02-30"}',
            '"2024-01-01T00"}',
            '"2024-',
        ]
        bodies = [
            *('{"last_collision_date": ' + suffix for suffix in suffixes),
            None,
            "{}",
        ]
        bodies += [f"[{bodies[0]}]", f"{bodies[0]} x"]
        for version_id, body in enumerate(bodies, 10):
            yield {
                "version_id": version_id,
                "saved_at": parse_datetime("2023-06-01"),
                "body": body,
            }

    def scene_notes(self):
        return [{"note_id": n, **row} for n, row in enumerate(self.crash_export())]


def write_edge_case_tables(data_dir, seed=0):
    generator = EdgeCaseDataGenerator(seed)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(getattr(generator, name)(), schema),
            data_dir / f"{name}.parquet",
        )


def write_empty_tables(data_dir):
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), data_dir / f"{name}.parquet")
