"""Source table builders for tests. All accounts, addresses, reviews and malformed files are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from viewmere.schemas import DIMENSIONS
from viewmere.streaming.runner import STREAM_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = STREAM_SCHEMAS | {
    name: "line_no bigint, "
    + ", ".join(f"{column} {dtype}" for column, dtype in source.columns.items())
    for name, source in DIMENSIONS.items()
}
SCHEMAS["subscription_events"] = (
    "entry_no bigint, user_id string, event_type string, event_at timestamp_ntz, plan string, load_date date"
)
SCHEMAS["search_trails"] = (
    "entry_no bigint, sitting_no int, user_id string, search_query string, search_date timestamp_ntz"
)
SHOP_SCHEMAS = {
    "customer": "c_name string, c_custkey int, c_acctbal double",
    "orders": "o_orderkey string, o_custkey int, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz",
    "events": "event_id string, ts timestamp_ntz, value double, props string",
}
SCHEMAS |= SHOP_SCHEMAS


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples, dicts (missing keys become null) or scalars for a single column."""
    fields = [
        (name.strip("`"), _ARROW_TYPES[dtype])
        for name, dtype in re.findall(r"(`[^`]+`|\w+) (\w+)", schema)
    ]
    names = [name for name, _ in fields]
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(names, row if isinstance(row, tuple) else [row]))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every source table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


LANDING_FILES = [
    (
        "users",
        "csv",
        "user_id,age,country\nu1,30,usa\nnew1, +4e1 ,méxico \nnew1,12,NA\n,abc,\nnew2\n",
    ),
    (
        "users",
        "csv",
        '\N{ZERO WIDTH NO-BREAK SPACE}"user_id",join_date,subscription_start_date\r\n\r\nnew3,02/29/2024,x\r\n',
    ),
    (
        "users",
        "csv",
        "subscription_plan,user_id,subscription_type,note\nGold,u2,ignored,hello\n,new2,,\n",
    ),
    (
        "users",
        "csv",
        "user_id,join_date\nnew4,2023-02-29\nnew5,2024-03-10T02:30:00\nnew6,2024-03-10 02:30\n",
    ),
    ("users", "csv", "user_id,age\n"),
    ("users", "csv", "email\nnobody@mail.test\n"),
    ("users", "csv", 'user_id,city\nnew7,"cut off'),
    ("users", "csv", "user_id\nnew8,stray\n"),
    ("Users", "csv", "user_id\nnew9\n"),
    (None, "csv", "movie_id,title\nm1,Alpha\n"),
    ("billing", "csv", "invoice,amount\n1,2\n"),
    ("movies", "csv", ""),
    ("movies", "csv", "\n\r\n"),
    (
        "movies",
        "csv",
        'movie_id,title,release_year,rating\nm77,"The ""One"",\r\nPart 2",1999.0,PG\nm78,5\\" Tall,19x9,\n',
    ),
    (
        "watch_history",
        "csv",
        "user_id,movie_id,watch_date\nu1,m1,2025-01-01\nu1,nowhere,01/32/2025\n,,\n",
    ),
    (
        "watch_history",
        "csv",
        "user_id,movie_id,watch_date,watch_duration_minutes\nu1,m1,2025-01-01,1e3\nu1,m1,,12d\nu1,m2,,",
    ),
    (
        "watch_history",
        "csv",
        "completed,user_id,movie_id,watch_date\n1.0,u1,m1,\n0,u1,m1,\n2,u1,m1,\nTrue,u1,m1,\n,u1,m1,",
    ),
    (
        "reviews",
        "csv",
        'user_id,movie_id,rating,review_date\nu1,m1,"4,5",2025-01-01 24:00:00\nu1,m1,"NULL",2025-01-01\n',
    ),
    (
        "search_logs",
        "csv",
        "user_id,search_query,search_date\nu1,lone\rreturn,2025-01-01\n",
    ),
    (
        "recommendation_logs",
        "csv",
        "user_id,movie_id,recommendation_date,was_clicked\nu1,m1,2025-01-01,True\n",
    ),
    (
        "users",
        "json",
        '[{"user_id": "a", "age": 3, "age": "12", "gender": null, "tags": [1]}, {}, {"user_id": ""}]',
    ),
    (
        "users",
        "json",
        '{"user_id": {"0": "NA", "7": null}, "subscription_plan": {"2": true}, "country": {}}',
    ),
    (
        "movies",
        "json",
        '{"title": {"0": "lost"}, "title": {"1": "caf\\u00e9 \\ud83c\\udfac"}, "duration": {"1": 1.5e2}}',
    ),
    ("reviews", "json", "[]"),
    ("reviews", "json", '[{"rating": 4}'),
    ("search_logs", "json", '[{"user_id": "u1"}, 5]'),
    ("search_logs", "json", '{"user_id": {"first": "u1"}}'),
    (None, "json", '[{"x": false}]'),
]

_USER_IDS = [f"u{i}" for i in range(24)] + [
    "",
    "U1",
    "u1 ",
    "é",
    "\N{CLAPPER BOARD}",
    None,
]
_MOVIE_IDS = [f"m{i}" for i in range(16)] + ["", "M1", None]
_DAYS = [
    date(2023, 12, 20),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 4),
    date(2024, 3, 10),
    date(2024, 3, 11),
    date(2024, 11, 3),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 10, 3),
    date(2025, 11, 28),
    date(2025, 12, 1),
    date(2025, 12, 2),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 2, 2),
]
# 02:30 on 2024-03-10 falls in New York's DST gap. The other offsets are on or near 30-minute boundaries.
_SECONDS = [
    0,
    0,
    1800,
    1801,
    3600,
    5400,
    9000,
    9000.25,
    10800,
    10800.5,
    12660,
    64800,
    86399,
]
_TIMESTAMPS = [
    datetime(*day.timetuple()[:3]) + timedelta(seconds=offset)
    for day in _DAYS
    for offset in _SECONDS
] + [None] * 20
_DEVICES = ["TV", "TV", "tv", "Phone", "", None]
_GENRES = ["Drama", "Drama", "drama", "Comedy", "unknown", "", None]
_VALUES_BY_COLUMN = {
    "email": [f"box{i}@mail.test" for i in range(25)]
    + [" BOX1@mail.test ", "", " ", None],
    "age": [12.99, 13.0, 19.5, 30.0, 41.0, 47.0, 100.0, 130.0, -1.0, nan, None],
    "gender": ["Female", "female", "Male", "", "it's `odd`.", None],
    "country": ["USA", "usa", "USA ", "México", "Korea, South", None],
    "subscription_plan": [
        "Basic",
        "Basic",
        "BASIC",
        "Premium",
        "Premium+",
        "unknown",
        "basic ",
        None,
    ],
    "subscription_start_date": [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2025, 1, 1),
        *_DAYS,
        None,
    ],
    "monthly_spend": [
        0.0,
        9.99,
        9.99,
        14.5,
        15.25,
        18.0,
        21.75,
        -5.0,
        200.0,
        nan,
        None,
    ],
    "primary_device": _DEVICES,
    "device_type": _DEVICES,
    "genre_primary": _GENRES,
    "genre_secondary": [*_GENRES, None, None],
    "duration_minutes": [100.0, 100.0, 50.0, 33.0, 0.0, nan, None],
    "imdb_rating": [7.5, 7.5, 3.0, 9.1, nan, None],
    "watch_duration_minutes": [90.0, 89.9, 45.0, 30.0, 29.7, 0.5, 0.0, -1.0, nan, None]
    * 8
    + [2000.0],
    "user_rating": [1.0, 3.0, 5.0, 6.0, nan, None, None],
    "sentiment": ["positive", "negative", "neutral", "Positive", None],
    "review_text": [
        'Great, "really"\r\ngreat \\',
        "GREAT fun",
        "great FUN",
        "dull\nplot",
        "\\",
        "最高 \N{THUMBS UP SIGN}",
        "  ",
        "\t",
        "",
        None,
    ],
    "search_query": [
        "drama",
        " Drama\t",
        "drama  movies",
        "drama movies tonight",
        "dr",
        "\N{CLAPPER BOARD}é",
        "?",
        " \n",
        "",
        None,
    ],
    "intent": ["title", "genre", "help", None],
    "event_type": [
        "start",
        "start",
        "change",
        "cancel",
        "cancel",
        "payment_failed",
        "Cancel",
        None,
    ],
    "plan": ["Basic", "Basic", "Premium", "basic", "unknown", None],
    "c_acctbal": [0.0, -0.01, 5.0, 90.0, nan, None],
    "o_custkey": [1, 2, 3, None],
    "o_orderstatus": ["O", "F", "f", "NA", None],
    "o_orderdate": [datetime(1995, 12, 31, 23, 59, 59), datetime(1996, 1, 1), None],
}
_VALUES_BY_TYPE = {
    "string": ["a", "a", "b", "", None],
    "int": [1, 2, 2, 7, 2001, None],
    "double": [0.25, 1.0, 2.0, 4.0, 5.0, nan, None],
    "boolean": [True, False, False, None],
    "date": [*_DAYS, None],
    "timestamp_ntz": _TIMESTAMPS,
}
_ROW_COUNTS = {
    "users": 60,
    "movies": 36,
    "watch_history": 700,
    "reviews": 120,
    "search_logs": 200,
    "recommendation_logs": 300,
    "subscription_events": 400,
    "search_trails": 400,
} | dict.fromkeys(SHOP_SCHEMAS, 50)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Generate skewed rows from edge-case values. One user and one title each cover about a third of a table."""
    rng = random.Random(seed)
    rows_by_table: dict[str, list] = {}
    for name, row_count in _ROW_COUNTS.items():
        columns = dict(re.findall(r"(\w+) (\w+)", SCHEMAS[name]))
        orphan_keys = [] if name in DIMENSIONS else ["stranger"]
        pools = {
            column: _VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE.get(dtype, [None])
            for column, dtype in columns.items()
        }
        pools[next(iter(columns))] = [f"e{i}" for i in range(row_count)]
        pools |= {
            "user_id": _USER_IDS + orphan_keys + ["u1"] * 14,
            "movie_id": _MOVIE_IDS + orphan_keys + ["m1"] * 9,
        }
        rows = [
            {column: rng.choice(pools[column]) for column in columns}
            for _ in range(row_count)
        ]
        rows += [dict(row) for row in rng.choices(rows, k=row_count // 8)]
        for row, line_no in zip(rows, rng.sample(range(10 * row_count), len(rows))):
            row.update(
                {"line_no": line_no}
                if name in DIMENSIONS
                else {"load_date": rng.choice(_DAYS)}
            )
            row.update({"entry_no": line_no} if "entry_no" in columns else {})
        rows_by_table[name] = rows
    received_at = datetime(2025, 12, 1)
    files = [
        (3 * i - 5, *file[:2], received_at, file[2])
        for i, file in enumerate(LANDING_FILES + LANDING_FILES[:1])
    ]
    return rows_by_table | {"landing_files": rng.sample(files, len(files))}
