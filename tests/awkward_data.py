"""Small test tables with frequent edge cases. All rows, including the corrupt ones, are synthetic.

They contain nulls and empty strings throughout, duplicates, ties, boundary timestamps, skewed keys (one user
and one session with a third of the events), and uploads with every kind of header and malformed record.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import upload
from tillbook import schemas

_REGIONS = (
    ["North"] * 8
    + ["Sør"] * 4
    + ["north", " North", 'A, "B"', "Café", "Café", "#1", ""]
)
_PRODUCTS = ["bolt"] * 6 + [
    "Bolt",
    'nut 3/4"',
    "a\\b",
    "🔩",
    "～",
    "x" * 3000,
    "",
    *"cdefghij",
]
_PRICES = [2.5, 2.5, 2.5, 10.25, 4.0, 0.125, 0.0625, 0.0, -0.0, -3.0]
_KINDS = (
    ["view"] * 4
    + ["search", "basket_add", "buy"] * 2
    + ["tap", "scroll", "BUY", " view", ""]
)
_PAGES = ["/"] * 4 + [
    "/p/bolt",
    "/p/Bolt",
    "/p/🔩",
    "/p/～",
    "/p/",
    "/P/c",
    "/find?q=a,b",
    "/pay",
    "",
]
_DEVICES = ["phone"] * 5 + [
    "pad",
    "tv",
    "PHONE",
    "phone ",
    'a"b,c',
    "back\\slash",
    " ",
    "",
]
_MALFORMED_VALUES = [
    "n/a",
    "4,50",
    "2023-11-31",
    "2023-12-01T25:00:00",
    "2147483648",
    "-",
    " ",
]
_FILE_NAMES = [
    "a.csv",
    "A.csv",
    "a b+c%41.csv",
    "007",
    "sub/x=1.csv",
    "_late.csv",
    ".hidden",
    "",
    "ü.csv",
]


def write_tables(
    data_dir: Path, sales=(), events=(), sales_uploads=(), event_uploads=()
) -> str:
    """Write the tables to ``data_dir`` as Parquet files with small row groups."""
    for name, rows, schema in (
        ("sales_data", sales, schemas.SALES),
        ("user_events", events, schemas.EVENTS),
        ("sales_csv", sales_uploads, schemas.UPLOADS),
        ("events_csv", event_uploads, schemas.UPLOADS),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Generate the edge-case tables and write them to ``data_dir``."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        sales_rows(rng, 2500),
        event_rows(rng, 2500),
        make_upload_rows(rng, schemas.SALES, sales_rows(rng, 500)),
        make_upload_rows(rng, schemas.EVENTS, event_rows(rng, 500)),
    )


def sales_rows(rng: random.Random, count: int) -> list[tuple]:
    days = [
        date(2023, 11, 30) - timedelta(days=n) for n in (*range(100), *range(360, 372))
    ]
    days += [date(1969, 12, 31), date(2033, 1, 1)]
    rows = [
        (
            rng.choice(days),
            rng.choice(_REGIONS),
            rng.choice(_PRODUCTS),
            rng.choice([1, 1, 2, 3, 7, 0, -1, 90] * 20 + [2**31 - 1]),
            rng.choice(_PRICES),
            rng.choice(["ann", "Ann", "", *map(str, range(12))]),
        )
        for _ in range(count)
    ]
    return _add_nulls_and_duplicates(rng, rows)


def event_rows(rng: random.Random, count: int) -> list[tuple]:
    # Two of the dates are the daylight saving time transitions in the test session's time zone.
    day_offsets = (0, 1, 6, 7, 8, 9, 10, 14, 29, 30, 44, 47, 50)
    days = [datetime(2023, 10, 22) + timedelta(days=offset) for offset in day_offsets]
    days = days * 8 + [
        datetime(1969, 12, 31, 22),
        datetime(2023, 3, 12),
        datetime(2033, 5, 5),
    ]
    jitter_seconds = [0, 0, 0, 0, 1, -1, 60, 61, 0.5, -0.25]
    rows = []
    for _ in range(count):
        session = rng.randrange(150)
        user = rng.choice([f"u{session // 2}"] * 40 + [f"u{session // 2 + 1}"])
        edge_case_ids = [("guest", "endless")] * 7 + [("011", ""), ("0011", "")]
        user_id, session_id = rng.choice([(user, f"s{session}")] * 12 + edge_case_ids)
        event_time = rng.choice(days) + timedelta(
            seconds=900 * rng.randrange(12) + rng.choice(jitter_seconds)
        )
        user_id = rng.choice([user_id] * 50 + [""])
        event_type, page, device = map(rng.choice, (_KINDS, _PAGES, _DEVICES))
        rows.append((user_id, event_type, event_time, page, session_id, device))
    return _add_nulls_and_duplicates(rng, rows)


def make_upload_rows(
    rng: random.Random, schema: StructType, records: Sequence[tuple]
) -> list[tuple]:
    header = ",".join(schema.names)
    base_time = datetime(2023, 12, 3)
    later_time = datetime(2023, 12, 9)
    rows = [
        *upload("emptied.csv", base_time, _make_csv_lines(rng, schema, records)),
        *upload("emptied.csv", later_time, []),
        *upload("blank.csv", datetime(2023, 12, 20), ["  ", "\r", None]),
        *upload("header-only.csv", base_time, [header]),
        *upload(
            "header-twice.csv",
            later_time,
            [header, header, "\t", ",", "a\rb", "\r\r", header],
        ),
        *upload(
            "marked.csv",
            base_time,
            ["\ufeff" + header, header, "\ufeff2023-12-01,North"],
        ),
        *upload("only-a-mark.csv", later_time, ["\ufeff", header]),
        *upload("unknown-columns.csv", base_time, ["Date,,PAGE ", "1,2,3"]),
    ]
    for name in _FILE_NAMES:
        for hours in rng.sample(range(300), rng.choice([1, 2, 3])):
            rows += upload(
                name,
                base_time + timedelta(hours=hours),
                _make_csv_lines(rng, schema, records),
            )
    rng.shuffle(rows)
    return rows


def _make_csv_lines(
    rng: random.Random, schema: StructType, records: Sequence[tuple]
) -> list[str | None]:
    columns = list(schema.names)
    if rng.random() < 0.5:
        columns = rng.sample([*columns, "export_seq"], rng.choice([6, 7]))
    line_ending = rng.choice(["", "\r"])

    def to_csv(fields: list[str]) -> str:
        should_quote = [
            any(char in field for char in ',"') or rng.random() < 0.05
            for field in fields
        ]
        return (
            ",".join(
                '"' + f.replace('"', '""') + '"' if q else f
                for f, q in zip(fields, should_quote)
            )
            + line_ending
        )

    lines = [*rng.choice([[], [], ["", None, " \r"]]), to_csv(columns)]
    for record in rng.choices(records, k=rng.choice([10, 40])):
        values = {**dict(zip(schema.names, record)), "export_seq": 7_000_000_000}
        fields = [
            (
                rng.choice(_MALFORMED_VALUES)
                if rng.random() < 0.02
                else _format_value(values[c])
            )
            for c in columns
        ]
        lines += rng.choice(
            [[to_csv(fields)]] * 40
            + [
                [to_csv(fields)] * 2,
                [to_csv(fields[:3])],
                [to_csv([*fields, "x"])],
                [""],
            ]
        )
    return lines


def _format_value(value: object) -> str:
    if isinstance(value, datetime):
        return value.isoformat(timespec="seconds")
    return "" if value is None else str(value)


def _add_nulls_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Inject nulls into every column and duplicate some rows."""
    rows = [
        tuple(None if rng.random() < 0.02 else value for value in row) for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 10) + [(None,) * 6] * 2
    rng.shuffle(rows)
    return rows
