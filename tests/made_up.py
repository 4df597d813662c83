"""Synthetic test data. All names, card numbers and malformed values are fictitious."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farestage import fields

_RAW_STRING_FIELDS = [(name, pa.string()) for name in fields.ALL]
_BOUNDS = ("start_row", "end_row", "start_col", "end_col")

SCHEMAS = {
    "tickets": _RAW_STRING_FIELDS,
    "ticket_uploads": [
        ("upload_id", pa.int64()),
        ("received_at", pa.timestamp("us")),
        *_RAW_STRING_FIELDS,
    ],
    "ticket_file_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "stored_pairs": [
        ("id", pa.int64()),
        ("from_stage", pa.string()),
        ("to_stage", pa.string()),
        ("passenger_count", pa.int32()),
    ],
    "report_requests": [
        ("request_id", pa.int64()),
        ("route_name", pa.string()),
        *((name, pa.int32()) for name in _BOUNDS),
    ],
    "pair_searches": [
        ("search_id", pa.int64()),
        ("from_text", pa.string()),
        ("to_text", pa.string()),
        ("sort_column", pa.string()),
        ("sort_desc", pa.bool_()),
        ("page_no", pa.int32()),
        ("page_length", pa.int32()),
    ],
    "route_stages": [
        ("route_ucode", pa.string()),
        ("stage_seq", pa.int32()),
        ("stage_ucode", pa.string()),
        ("km_from_start", pa.float64()),
    ],
    "bus_fares": [
        ("bus_type_name", pa.string()),
        ("valid_from", pa.date32()),
        ("fare_per_km", pa.float64()),
        ("min_fare", pa.float64()),
        ("seats", pa.int32()),
    ],
}

INT_MAX = 2**31 - 1
NAN, INFINITY = float("nan"), float("inf")


def ticket(**overrides) -> dict:
    """Build a valid raw ticket. Override fields using the lowercase constant names from ``fields``."""
    defaults = {
        "ticket_no": 1,
        "amount": 15,
        "kms": 10,
        "origin": "A",
        "destination": "B",
    }
    return {
        getattr(fields, name.upper()): None if value is None else str(value)
        for name, value in (defaults | overrides).items()
    }


def upload(upload_id: int, received_at: str, **overrides) -> dict:
    """Build a raw ticket with upload metadata. ``received_at`` is an ISO timestamp."""
    metadata = {
        "upload_id": upload_id,
        "received_at": datetime.datetime.fromisoformat(received_at),
    }
    return metadata | ticket(**overrides)


def csv_fields(row: dict) -> list[str]:
    """Format a raw ticket's fields as they appear in a ticket machine's CSV export."""

    def format_field(text: str | None) -> str:
        needs_quotes = text == "" or any(char in (text or "") for char in ',"')
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text or ""

    return [format_field(row.get(name)) for name in fields.ALL]


def arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples using the named input table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    """Build a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def make_pair_counts_df(spark: SparkSession, counts: dict) -> DataFrame:
    """Build a DataFrame of stage-pair counts from ``{(origin, destination): ticket_count}``."""
    columns = [*zip(*counts), list(counts.values())]
    return spark.createDataFrame(
        pa.table(columns, ["from_stage", "to_stage", "ticket_count"])
    )


def add_file(data_dir, table_name: str, rows: list) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, **rows_by_table: list) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate a small network with low-cardinality keys, many ties and invalid or extreme values."""
    rng = random.Random(seed)
    tickets = [_make_edge_case_ticket(rng) for _ in range(1500)]
    tickets += [tickets[0]] * 600 + rng.sample(tickets, 100)
    rows_to_reformat = rng.sample(tickets, 60)
    tickets += [
        row | {fields.ORIGIN: f" {row[fields.ORIGIN]}".lower()}
        for row in rows_to_reformat
    ]
    tickets += [
        {name: text or None for name, text in row.items()} for row in tickets[:200]
    ]
    rng.shuffle(tickets)

    arrival_times = [
        datetime.datetime(2023, 12, day, hour)
        for day in range(19, 24)
        for hour in (0, 12)
    ]
    uploaded_tickets = rng.sample(tickets, 40) + [
        _make_edge_case_ticket(rng) for _ in range(80)
    ]
    uploads = [
        row | {"upload_id": upload_id, "received_at": rng.choice(arrival_times)}
        for upload_id, row in enumerate(uploaded_tickets + uploaded_tickets[30:60])
    ]
    bounds = [None, 0, 1, 3, 7, 20, -1, -4, INT_MAX, -INT_MAX - 1]
    search_texts = [
        None,
        "",
        " ",
        "a",
        "mill",
        "old mill",
        '"ll old"',
        '"old m',
        'ol"d',
        "%",
        "ö",
        '""',
    ]
    return {
        "tickets": tickets,
        "ticket_uploads": uploads,
        "ticket_file_lines": _make_edge_case_lines(rng),
        "stored_pairs": [
            (
                pair_id,
                rng.choice(_STAGES),
                rng.choice(_STAGES),
                rng.choice([0, 3, INT_MAX]),
            )
            for pair_id in range(1, 90)
        ],
        "report_requests": [
            (
                request_id,
                rng.choice([*_ROUTES, None, "", "HUB"]),
                *rng.choices(bounds, k=4),
            )
            for request_id in range(80)
        ],
        "pair_searches": [
            (
                search_id,
                *rng.choices([*search_texts, "nowhere", None, None], k=2),
                rng.choice([None, "from_stage", "to_stage", "passenger_count", "id"]),
                rng.choice([None, True, False]),
                rng.choice([None, 0, 0, 1, 2, -1, INT_MAX]),
                rng.choice([None, 1, 3, 25, 0, -2, INT_MAX]),
            )
            for search_id in range(200)
        ],
        "route_stages": [
            (route, seq, code, rng.choice([seq / 2, seq / 2, seq / 2, 1.0, None, NAN]))
            for route, codes in {
                "R1": "123456",
                "R2": "35137",
                "R3": "2",
                "R5": "6421",
            }.items()
            for seq, code in zip([1, 2, 5, 6, 9, 10], codes)
        ],
        "bus_fares": [
            ("CITY", datetime.date(2020, 1, 1), 1.25, 8.0, 48),
            ("CITY", datetime.date(2023, 11, 1), 1.5, 9.0, 50),
            ("CITY", datetime.date(2023, 11, 10), NAN, 9.0, 50),
            ("FAST", datetime.date(2023, 11, 5), 2.0, None, 36),
            ("FAST", datetime.date(2023, 11, 12), 0.0, 12.0, 36),
            ("FAST", datetime.date(2023, 11, 20), 2.5, INFINITY, None),
        ],
    }


_STAGES = [
    "HUB",
    " hub ",
    "OLD MILL",
    "MILL, OLD",
    'THE "NEW" PIER',
    "\tHUB",
    "  ",
    "Ölberg",
]
_STAGES += [
    "FROM_STAGE",
    "100%",
    "Ａ HALT",
    "\U0001f68f HALT",
    "LONG" * 90,
    "A\\\\B, \\C",
]
_ROUTES = ["1 HUB - MILL", "1 hub - mill", "1 HUB - MILL ", "2 PIER, via Mill", "HUB"]


def _make_edge_case_ticket(rng: random.Random) -> dict:
    def pick_value(common_values, edge_cases=()):
        return rng.choice(
            [*edge_cases, None, ""] if rng.random() < 0.08 else list(common_values)
        )

    int_edge_cases = [
        "1.9",
        " 2 ",
        "+1",
        "-1",
        "007",
        "x",
        "1e3",
        INT_MAX,
        -INT_MAX - 1,
        INT_MAX + 1,
    ]
    float_edge_cases = [
        "NaN",
        "-5",
        "-0",
        "2e1",
        " 7.5 ",
        ".5",
        "1,250",
        "3d",
        "nan",
        "0x10",
        "0",
    ]
    days = [datetime.date(2023, 10, 10) + datetime.timedelta(day) for day in range(50)]
    busy_days = days[25:27] * 20
    times = [
        f"{hour:02}:{minute:02}"
        for hour in (0, 1, 2, 8, 23)
        for minute in (0, 1, 30, 31, 59)
    ]
    return ticket(
        depot=pick_value(["NORTH", "SOUTH", "north"]),
        waybill_no=pick_value([1, 1, 1, 2, 3, 4], int_edge_cases),
        machine_no=pick_value([1, 1, 2], int_edge_cases),
        conductor=pick_value(["C1", "C2"]),
        bus_no=pick_value(["B1", "B2"]),
        trip_no=pick_value(range(1, 9), int_edge_cases),
        ticket_no=pick_value(
            [*range(1, 90), 65535, 65536, 65538, 200000], int_edge_cases
        ),
        adults=pick_value([0, 1, 1, 1, 2, 30], int_edge_cases),
        children=pick_value([0, 0, 0, 1], int_edge_cases),
        luggage=pick_value([0, 0, 0, 1], int_edge_cases),
        time=pick_value(times, ["24:00", "8:30", "08:60", "08:30 "]),
        date=pick_value(
            days + busy_days, ["2023-02-30", "2023-11-5", "2024-01-01", "2022-12-31"]
        ),
        amount=pick_value([8, 9, 10, 12.5, 30], float_edge_cases),
        upload_date=pick_value(days[24:30], ["later"]),
        card_counter=pick_value(range(1, 300), int_edge_cases),
        card_no=pick_value([0, 11, 11, 11, 12, 13], int_edge_cases),
        card_balance=pick_value([100, 92, 90, 80], [*float_edge_cases, "Infinity"]),
        gender=pick_value(range(4), int_edge_cases),
        age=pick_value([0, 1, 9, 10, 37, 119, 120], int_edge_cases),
        payment=pick_value([0, 1, 2], int_edge_cases),
        bus_type=pick_value(["CITY", "FAST", "NIGHT"]),
        route=pick_value(_ROUTES + _ROUTES[:1] * 3, ["RARE"]),
        route_code=pick_value(["R1", "R1", "R2", "R3", "R4"]),
        origin=pick_value(_STAGES + ["HUB"] * 5, ["ONLY FROM"]),
        destination=pick_value(_STAGES + ["HUB"] * 5, ["ONLY TO"]),
        origin_code=pick_value(range(8), int_edge_cases),
        destination_code=pick_value(range(8), int_edge_cases),
        kms=pick_value([1, 2.5, 4, 8, 20.25], float_edge_cases),
        direction=pick_value(["UP", "DOWN"]),
        ticket_kind=pick_value(["PASSENGER", "PASSENGER", "PASS", "unknown"]),
        route_kms=pick_value([0, 7, 20], int_edge_cases),
    )


def _make_edge_case_lines(rng: random.Random) -> list[tuple]:
    rows = [csv_fields(_make_edge_case_ticket(rng)) for _ in range(90)]
    lines = [",".join(row) for row in rows + rows[:9]]
    lines += [
        ",".join(rows[0][:35]),
        ",".join(rows[1][:5]),
        lines[2] + ",",
        lines[3] + ",x,y",
    ]
    lines += ["", "   ", fields.HEADER]
    rng.shuffle(lines)
    numbered_lines = [
        (f"{'abc'[index % 3]}.csv", index + 2, line) for index, line in enumerate(lines)
    ]
    headers = [
        ("a.csv", 1, fields.HEADER),
        ("b.csv", 1, "x,y"),
        ("d.csv", 1, fields.HEADER),
    ]
    return numbered_lines + headers
