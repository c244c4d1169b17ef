"""Small operational tables for tests. All names, contacts and texts are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waybill.sources.operational import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with null."""
    fields = dict(column.split() for column in schema.split(", "))
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in fields.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(output_dir: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def log_rows(
    service_id, events: str, logged_at: str = "2024-03-04 23:00:00"
) -> list[tuple]:
    """Parse ``code@time`` events into status log rows. The date defaults to 2024-03-04."""
    rows = []
    for event in events.split(", "):
        code, timestamp = event.split("@")
        day, _, time = timestamp.rpartition(" ")
        day = date.fromisoformat(day or "2024-03-04")
        rows.append(
            (service_id, int(code), day, time, datetime.fromisoformat(logged_at))
        )
    return rows


# One customer, courier and site that all resolve, whichever join key is used.
MINIMAL_TABLES = {
    "customers": [{"customer_id": 1, "customer_name": "Uno"}],
    "couriers": [(1,)],
    "sites": [(1, "Principal", "Calle 1", 1)],
    "cities": [(1, "Capital", 1)],
    "departments": [(1, "Centro")],
}

# Synthetic, deliberately malformed times, texts and CSV upload lines.
_INVALID_TIMES = [
    None,
    "",
    "24:00:00",
    "--:--:--",
    "8:00:00",
    "08:00",
    " 08:00:00",
    "08:00:00 ",
    "08:00:00\n",
    "08:60:00",
    "08:00:60",
    "０８:00:00",
    "08:00:00,5",
    ".08:00:00",
    "+8:00:00",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Vía cerrada",
    "VÍA  CERRADA ",
    "Vi\u0301a\tcerrada",
    "via cerrada",
    "Ñandú",
    'dijo "no",\nsalió 🛵',
    "🛵" * 60,
    "x" * 300,
    "y" * 100 + " ",
]
_EDGE_CASE_CSV_LINES = [
    None,
    "",
    ",,,",
    "service_id,status_id,date,time",
    "1;2;2024-03-04;08:00:00",
    "1,2,2024-03-04,08:00:00",
    "1,2,2024-03-04,08:00:00",
    " 2 , 04 , 2020-02-29 , 23:59:59.9.x ",
    "1,2,2024-03-04,08:00:00,",
    "1,2,2024-03-04",
    "-1,2,2024-03-04,08:00:00",
    "1,+2,2024-03-04,08:00:00",
    "١,2,2024-03-04,08:00:00",
    "1\t,2,2024-03-04,08:00:00",
    "999999999999999999,1,0001-01-01,00:00:00",
    "9999999999999999999,1,2024-03-04,08:00:00",
    "1,2,0000-01-01,08:00:00",
    "1,2,2023-02-29,08:00:00",
    "1,2,2024-3-4,08:00:00",
    "1,2,1582-10-10,08:00:00",
    "1,2,2024-03-04T,08:00:00",
    "1,2,2024-03-04,24:00:00",
    "1,2,2024-03-04,08:00:00\n",
    "1,2,2024-03-04,",
    "3,1,9999-12-31,08:00:00.",
]

# Covers both calendar boundaries, both DST transitions, a leap day and a clock reset to the epoch.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2022, 12, 31, 23),
    datetime(2023, 6, 5, 5, 30),
    datetime(2023, 11, 5, 0, 30),
    datetime(2024, 2, 29, 11),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 6, 30, 23),
    datetime(2024, 11, 30, 17),
    datetime(2024, 12, 31, 23, 30),
    datetime(1969, 12, 31, 23),
]
_GAP_SECONDS = [0, 0, 1, 59, 600, 1800, 1801, 7200, 7201, -900, 86_400, 443_045]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate tables with nulls, ties, duplicates, orphaned and extreme ids, and bad values."""
    rng = random.Random(seed)
    choice = rng.choice
    ids = [-(2**63), -3, 0, 1, 2, 3, 5, 8, 2**31 + 7, 2**53 + 1, 2**63 - 1]
    service_ids = sorted({*ids, *range(10, 130)})

    def random_fk():
        return choice([*ids, *ids, None, 4])

    def random_timestamp(start=None):
        return (start or choice(_EDGE_CASE_TIMESTAMPS)) + timedelta(
            seconds=choice(_GAP_SECONDS)
        )

    def random_microseconds():
        return timedelta(microseconds=choice([0, 0, 1, 999_999]))

    def random_date():
        return choice([None, random_timestamp().date()])

    def make_customer(customer_id):
        text_subset = _EDGE_CASE_TEXTS[:4]
        return (
            customer_id,
            choice([1, None]),
            choice([2, 4]),
            choice(text_subset),
            *rng.choices(_EDGE_CASE_TEXTS, k=6),
        )

    status_log, incidents = [], []
    for service_id in [*service_ids[:-4], 2**63 - 1, *[1] * 40, None, 4]:
        event_ts = choice(_EDGE_CASE_TIMESTAMPS)
        for code in rng.sample(
            [1, 1, 2, 3, 3, 4, 5, 6, 0, 7, None], choice([1, 8, 10, 11])
        ):
            event_ts = random_timestamp(event_ts)
            time = event_ts.strftime("%H:%M:%S") + choice(["", "", ".9", ".", ".5.x"])
            time = choice(_INVALID_TIMES) if rng.random() < 0.08 else time
            logged_at = (
                random_timestamp(choice([event_ts, event_ts, None]))
                + random_microseconds()
            )
            row = (
                service_id,
                code,
                None if rng.random() < 0.02 else event_ts.date(),
                time,
                logged_at,
            )
            status_log += [row] * choice([1, 1, 1, 2])
            if rng.random() < 0.1:
                occurred_at = choice(
                    [
                        None,
                        event_ts,
                        event_ts + random_microseconds(),
                        random_timestamp(event_ts),
                    ]
                )
                incidents.append(
                    (
                        occurred_at,
                        random_fk(),
                        random_fk(),
                        choice(_EDGE_CASE_TEXTS),
                        service_id,
                    )
                )
    rng.shuffle(status_log)
    rng.shuffle(incidents)
    edited_ids = [*ids, 1, 4, -9]
    edits = [
        (
            edit_id,
            random_timestamp(choice(_EDGE_CASE_TIMESTAMPS[:2])),
            *make_customer(choice(edited_ids)),
        )
        for edit_id in range(90)
    ]

    return {
        "status_log": status_log,
        "services": [
            (service_id, random_fk(), random_fk(), random_fk())
            for service_id in service_ids
        ],
        "incidents": [
            (incident_id, *row)
            for incident_id, row in zip([*ids, *range(20, 999)], incidents)
        ],
        "customers": [make_customer(customer_id) for customer_id in ids],
        "customer_edits": edits + edits[::5],
        "couriers": [
            (
                courier_id,
                random_date(),
                random_date(),
                random_fk(),
                choice([True, False, None]),
            )
            for courier_id in ids
        ],
        "sites": [
            (site_id, choice(_EDGE_CASE_TEXTS), choice(_EDGE_CASE_TEXTS), random_fk())
            for site_id in ids
        ],
        "cities": [(city_id, choice(_EDGE_CASE_TEXTS), random_fk()) for city_id in ids],
        "departments": [
            (department_id, choice(_EDGE_CASE_TEXTS)) for department_id in ids
        ],
        "customer_types": [(type_id, choice(_EDGE_CASE_TEXTS)) for type_id in ids],
        "statuses": [
            (code, choice(_EDGE_CASE_TEXTS), choice(_EDGE_CASE_TEXTS))
            for code in (6, 2, 1, 9)
        ],
        "status_uploads": list(enumerate(_EDGE_CASE_CSV_LINES)),
    }
