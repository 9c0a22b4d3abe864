"""Generate a small test dataset of edge cases and malformed records.

All data is synthetic, including the corrupt lines and messages. Flights are concentrated on a
few days, airports and quarter-hour slots so that ties and boundary conditions occur often.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightlake.schemas import (
    AIRLINES,
    AIRPORTS,
    DELAY_CAUSES,
    FLIGHTS,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    ROUTE,
    Dataset,
)

DAYS = [
    start_date + timedelta(days=n)
    for start_date in (date(2015, 2, 26), date(2015, 9, 28), date(2015, 12, 29))
    for n in range(5)
]
AIRPORT_CODES = ["HUB"] * 4 + ["AAA"] * 2 + ["BBB", "CCC", "DDD", "EEE"]

BLANKS = [None, "", "  "]
EDGE_CASE_NUMBERS = [
    " 7 ",
    "+3",
    "-0",
    "01",
    "2",
    "7.0",
    "12.5",
    "NA",
    "NaN",
    "1,204",
    "5\t",
    "-",
    "٣",
]
EXTREME_NUMBERS = [
    "2147483647",
    "-2147483648",
    "2147483648",
    "1e999",
    "2400",
    "2360",
    "31",
    "13",
]
EDGE_CASE_CODES = [
    " hub ",
    "aaa",
    "HUB\t",
    "ÅAA",
    "HUBS",
    "10397",
    " 10397",
    "12345",
    "ZZZ",
]
EDGE_CASE_STRINGS = ["aa", " AA ", "b", "É1", "😀", 'say "why", twice', "long " * 600]
MALFORMED_LINES = ["", "2015,1,1", "," * 40, '"open,1', 'mid"dle,1', '"closed"late,1']
MALFORMED_MESSAGES = [
    None,
    b"",
    b"hello",
    b"12",
    b"null",
    b"{}",
    b'{"other": 1}',
    b'{"YEAR": null}',
    b'[{"YEAR": "2015"}]',
    b'{"YEAR": "2015", "MONTH": "',
    b'{"YEAR": "2015"} and more',
    b'{"YEAR": "2015"},{"YEAR": "2016"}]',
    b"{'YEAR': '2015'}",
    b'{"YEAR": "\xff"}',
]

AIRLINE_ROWS = [
    (" aa ", "Alpha"),
    ("AA", " Alpha "),
    ("B6", "Beta"),
    ("B6", "beta, too"),
    ("B6", None),
    ("É1", ""),
    ("XYZ", "Too long"),
    ("", "No code"),
    (None, None),
]
AIRPORT_ROWS = [
    ("HUB", ' The "Hub" ', "Midtown", "mi", "xyz", "40.5", "-100"),
    ("HUB", "Another Hub", None, "MI", "XYZ", "4.05e1", " -100. "),
    ("AAA", "Ålpha, Field", "Midtown", "MI", "XYZ", "-40.5", "80"),
    ("AAA", "Ålpha, Field", "Midtown", "MI", "XYZ", "-40.5", "80"),
    (" bbb", "Beta Field", "", "", None, "north", "NaN"),
    ("CCC", None, "midtown", None, "XYZ", "91", "0"),
    ("DDD", "No place", "Nowhere", "NO", "XYZ", " ", "1"),
    (None, None, None, None, None, None, None),
]


def build_tables(seed: int = 1, n_flights: int = 1500) -> dict[str, pa.Table]:
    """Build all nine tables, keyed by name.

    The raw, CSV and message flight tables hold overlapping but not identical records.
    """
    rng = Random(seed)
    flights = [_corrupt_flight(_generate_flight(rng), rng) for _ in range(n_flights)]
    flights += (
        rng.sample(flights, n_flights // 10) + [dict.fromkeys(FLIGHTS.columns)] * 2
    )
    records = {
        FLIGHTS: flights,
        AIRLINES: [
            dict(zip(AIRLINES.columns, row, strict=True)) for row in AIRLINE_ROWS
        ],
        AIRPORTS: [
            dict(zip(AIRPORTS.columns, row, strict=True)) for row in AIRPORT_ROWS
        ],
    }
    tables = {}
    for dataset, rows in records.items():
        sample_size = len(rows) * 2 // 3 if dataset is FLIGHTS else len(rows)
        prefix = dataset.name.removesuffix("s")
        tables[dataset.name] = pa.Table.from_pylist(
            rows, to_arrow_schema(dataset.raw_schema)
        )
        tables[f"{prefix}_csv_lines"] = _lines(dataset, rng.sample(rows, sample_size))
        tables[f"{prefix}_messages"] = _messages(
            dataset, rng.sample(rows, sample_size), rng
        )
    return tables


def write_folder(folder: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_flight(rng: Random) -> dict[str, str]:
    day, choice = rng.choice(DAYS), rng.choice
    delays = [-10, 0, 1, 14, 15, 16, 30, 59, 60, 200]
    values = {
        **{name: choice([10, 20, 45, 60]) for name in FLIGHTS.columns},
        **{name: choice(["", 0, 0, 15, 30]) for name in DELAY_CAUSES},
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "day_of_week": day.isoweekday(),
        "airline": choice(["AA", "AA", "B6", "C7"]),
        "flight_number": choice([1, 1, 1, 2, rng.randrange(500)]),
        "tail_number": choice(["N1", "N1", "N2", "n2", f"N{rng.randrange(40)}"]),
        "origin_airport": choice(AIRPORT_CODES),
        "destination_airport": choice(AIRPORT_CODES),
        "scheduled_departure": f"{rng.randrange(24):02}{choice([0, 15, 30, 45, 46]):02}",
        "departure_delay": choice(delays),
        "arrival_delay": choice(delays),
        "diverted": int(rng.random() < 0.05),
        "cancelled": int(rng.random() < 0.1),
        "cancellation_reason": choice(["", "", "", "A", "B", "c", "D", "E"]),
    }
    return {name: str(value) for name, value in values.items()}


def _corrupt_flight(flight: dict, rng: Random) -> dict:
    def sample_edge_case(name: str) -> str | None:
        if name in ROUTE:
            return rng.choice(BLANKS + EDGE_CASE_CODES)
        if name in ("airline", "tail_number", "cancellation_reason"):
            return rng.choice(BLANKS + EDGE_CASE_STRINGS)
        return rng.choice(BLANKS + EDGE_CASE_NUMBERS + EXTREME_NUMBERS)

    return {
        name: sample_edge_case(name) if rng.random() < 0.04 else text
        for name, text in flight.items()
    }


def _lines(dataset: Dataset, rows: list[dict]) -> pa.Table:
    def format_line(values, quote_all: bool = False) -> str:
        def format_field(text: str | None) -> str:
            if text is not None and (quote_all or '"' in text or "," in text):
                return '"' + text.replace('"', '""') + '"'
            return text or ""

        return ",".join(map(format_field, values))

    def build_file_lines(
        records: list[dict], columns: list[str], quote_all: bool = False
    ) -> list[str]:
        header = format_line(map(str.upper, columns), quote_all)
        body = [format_line(map(row.get, columns), quote_all) for row in records]
        return [header, *body, *MALFORMED_LINES, header]

    columns = list(dataset.columns)
    files = {
        "plain.csv": build_file_lines(rows[0::2], columns),
        "quoted.csv": build_file_lines(rows[1::2], columns, quote_all=True),
        "reversed.csv": build_file_lines(rows[:20], columns[::-1]),
        "changed.csv": build_file_lines(
            rows[:20], ["remark", *columns[:-1], columns[0]]
        ),
        "headless.csv": ['"', *build_file_lines(rows[:5], columns)],
    }
    numbered_lines = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    return pa.table(
        list(zip(*numbered_lines, strict=True)), to_arrow_schema(LINE_SCHEMA).names
    )


def _messages(dataset: Dataset, rows: list[dict], rng: Random) -> pa.Table:
    def encode_payload(row: dict) -> bytes:
        fields = {name.upper(): text for name, text in row.items()}
        variants = [
            {name: text or "" for name, text in fields.items()},
            dict(reversed(fields.items())) | {"NOTE": {"nested": [1, "}"]}},
            fields | {"TAXI_IN": 7, "AIR_TIME": 7.5, "DIVERTED": False},
            row,
        ]
        [record] = rng.choices(variants, weights=[20, 2, 2, 1])
        return json.dumps(record, ensure_ascii=rng.random() < 0.5).encode()

    keyed_payloads = [
        (row.get(dataset.message_key), encode_payload(row)) for row in rows + rows[::7]
    ]
    keyed_payloads += [(None, payload) for payload in MALFORMED_MESSAGES]
    messages = []
    offsets = [99_900] * dataset.topic_partitions
    for key, payload in keyed_payloads:
        partition = rng.randrange(dataset.topic_partitions)
        offsets[partition] += rng.choices([1, 2, 250_000], weights=[100, 2, 1])[0]
        midnight = datetime.combine(rng.choice(DAYS), datetime.min.time())
        timestamp = midnight + timedelta(minutes=rng.choice([0, 0, 59, 60, 1439]))
        fields = offsets[partition], partition, timestamp, key and key.encode(), payload
        messages.append(dict(zip(MESSAGE_SCHEMA.names, fields, strict=True)))
    return pa.Table.from_pylist(messages, to_arrow_schema(MESSAGE_SCHEMA))
