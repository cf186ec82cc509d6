"""Reference implementations of the landing file jobs, which parse files sequentially to compute expected results."""

import json
import math
import re
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from pathlib import Path

from tests.support.compare import connect, fetch_sql_rows
from viewmere.config import DEFAULT_AS_OF
from viewmere.functions.parsing import NULL_TOKENS
from viewmere.schemas import SOURCES


def read_csv_text(body: str) -> tuple[list[str], list[list[str | None]]] | None:
    """Parse CSV text into a header and records padded to its width, or return None if unreadable."""
    text = body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    rows, pos = [], 0

    def newline_length() -> int:
        return 2 if text.startswith("\r\n", pos) else int(text.startswith("\n", pos))

    while pos < len(text):
        if newline_length():
            pos += newline_length()
            continue
        row, field_start, in_quotes = [""], pos, False
        while pos < len(text) and (in_quotes or not newline_length()):
            if in_quotes and text.startswith('""', pos):
                row[-1] += '"'
                pos += 1
            elif text[pos] == '"' and (in_quotes or pos == field_start):
                in_quotes = not in_quotes
            elif text[pos] == "," and not in_quotes:
                row.append("")
                field_start = pos + 1
            else:
                row[-1] += text[pos]
            pos += 1
        if in_quotes:
            return None
        rows.append(row)
    if not rows or any(len(row) > len(rows[0]) for row in rows):
        return None
    padded_rows = (row + [""] * (len(rows[0]) - len(row)) for row in rows[1:])
    return rows[0], [
        [None if cell in NULL_TOKENS else cell for cell in row] for row in padded_rows
    ]


def read_json_text(body: str) -> tuple[list[str], dict[int, dict[str, object]]] | None:
    """Parse JSON text into column names and scalar values keyed by record number, or return None if unreadable."""
    try:
        document = json.loads(body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    except ValueError:
        return None
    if isinstance(document, list) and all(isinstance(item, dict) for item in document):
        header = list(dict.fromkeys(name for item in document for name in item))
        records = dict(enumerate(document))
    elif isinstance(document, dict) and all(
        isinstance(column, dict) and all(re.fullmatch("[0-9]+", key) for key in column)
        for column in document.values()
    ):
        header, records = list(document), {}
        for name, column in document.items():
            for key, value in column.items():
                records.setdefault(int(key), {})[name] = value
    else:
        return None

    def is_valid_scalar(value: object) -> bool:
        return isinstance(value, str | int) or (
            isinstance(value, float) and not math.isnan(value)
        )

    return header, {
        i: {k: v for k, v in item.items() if is_valid_scalar(v)}
        for i, item in records.items()
    }


def number(cell: str | None) -> float | None:
    """Parse a cell as a float, or return None if it is null or invalid."""
    if cell is None or set(cell.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(cell)
    except ValueError:
        return None


def time(cell: str | None) -> datetime | None:
    """Parse a cell as a timestamp, or return None if it is null or invalid."""
    formats = {
        "0000-00-00": "%Y-%m-%d",
        "00/00/0000": "%m/%d/%Y",
        "0000-00-00 00:00:00": "%Y-%m-%d %H:%M:%S",
        "0000-00-00T00:00:00": "%Y-%m-%dT%H:%M:%S",
    }
    text = (cell or "").strip(" ")
    try:
        return datetime.strptime(text, formats[re.sub("[0-9]", "0", text)])
    except (KeyError, ValueError):
        return None


def _parse_csv_cell(cell: str | None) -> object:
    if number(cell) is None:
        return {"true": True, "false": False}.get((cell or "").lower(), cell)
    return (
        int(cell)
        if set(cell).isdisjoint(".eE") and -(2**63) <= int(cell) < 2**63
        else float(cell)
    )


def _parse_json_value(value: object) -> object:
    if value is None or isinstance(value, bool) or number(str(value)) is None:
        return value
    parsed = _parse_csv_cell(str(value))
    return int(parsed) if parsed % 1 == 0 and abs(parsed) < 2**63 else parsed


def _resolve_column_aliases(source_name: str, header: list[str]) -> list[str]:
    return [SOURCES[source_name].aliases.get(name, name) for name in header]


def _cells_to_dict(names: list[str], cells: list) -> dict:
    return {name: cells[names.index(name)] for name in names}


@dataclass
class LandedFiles:
    """Test oracle for ``landing_files`` in ``data_dir``. Each public method returns the named job's expected rows."""

    data_dir: str | Path

    def _files(self, file_format: str) -> list[tuple]:
        parse = {"csv": read_csv_text, "json": read_json_text}[file_format]
        query = "SELECT file_id, source_name, body FROM landing_files WHERE file_format = ? ORDER BY file_id"
        files = connect(self.data_dir).execute(query, [file_format]).fetchall()
        return [
            (file_id, source_name, parse(body)) for file_id, source_name, body in files
        ]

    @cached_property
    def _routed(self) -> list[tuple]:
        routed_files = []
        for file_id, source_name, content in self._files("csv"):
            names, records, status = [], [], "unreadable"
            if source_name not in SOURCES:
                status = "unknown_source"
            elif content:
                names = _resolve_column_aliases(source_name, content[0])
                status = (
                    "loaded"
                    if set(SOURCES[source_name].required) <= set(names)
                    else "missing_columns"
                )
                records = [
                    _cells_to_dict(names, cells)
                    for cells in content[1]
                    if status == "loaded"
                ]
            routed_files.append((file_id, source_name, status, names, records))
        return routed_files

    def _records(self, source_name: str) -> list[tuple[int, dict]]:
        return [
            (file[0], record)
            for file in self._routed
            if file[1] == source_name
            for record in file[4]
        ]

    def csv_read_cells(self) -> list[tuple]:
        return [
            (file_id, record_no, column_no, content[0][column_no], cell)
            for file_id, _, content in self._files("csv")
            if content
            for record_no, cells in enumerate(content[1])
            for column_no, cell in enumerate(cells)
        ]

    def json_read_cells(self) -> list[tuple]:
        def to_typed_columns(value: object) -> tuple:
            if isinstance(value, str):
                return value, None, None
            return (
                (None, None, value)
                if isinstance(value, bool)
                else (None, float(value), None)
            )

        return [
            (file_id, record_no, name, *to_typed_columns(value))
            for file_id, _, content in self._files("json")
            if content
            for record_no, record in content[1].items()
            for name, value in record.items()
        ]

    def files_read_inferred_types(self) -> list[tuple]:
        columns = [
            (
                file_id,
                name,
                [
                    _parse_csv_cell(cells[content[0].index(name)])
                    for cells in content[1]
                ],
            )
            for file_id, _, content in self._files("csv")
            for name in set(content[0] if content else ())
        ]
        columns += [
            (
                file_id,
                name,
                [_parse_json_value(record.get(name)) for record in content[1].values()],
            )
            for file_id, _, content in self._files("json")
            for name in (content[0] if content else ())
        ]
        rows = []
        for file_id, name, cells in columns:
            values = [cell for cell in cells if cell is not None]
            types = set(map(type, values))
            null_count = len(cells) - len(values)
            dtype = (
                "boolean"
                if types == {bool}
                else "string" if types & {str, bool} else "double"
            )
            total = math.fsum(values) if values and dtype != "string" else None
            rows.append(
                (
                    file_id,
                    name,
                    "bigint" if types == {int} and not null_count else dtype,
                    len(cells),
                    null_count,
                    total,
                )
            )
        return rows

    def identify_file_source(self) -> list[tuple]:
        rows = []
        for file_id, source_name, content in self._files("csv"):
            if content:
                headers = {
                    name: set(_resolve_column_aliases(name, content[0]))
                    for name in SOURCES
                }
                full_matches = [
                    name
                    for name, source in SOURCES.items()
                    if set(source.checked) <= headers[name]
                ]
                scores = {
                    name: len(headers[name] & set(s.signature)) / len(s.signature)
                    for name, s in SOURCES.items()
                }
                best = max(scores, key=scores.get)
                result = (
                    (full_matches[0], "full")
                    if full_matches
                    else (best, "partial") if scores[best] else (None, "none")
                )
                rows.append((file_id, source_name, *result))
        return rows

    def delivery_header_drift(self) -> list[tuple]:
        file_ids_by_drift: dict[tuple, list[int]] = {}
        for file_id, source_name, content in self._files("csv") + self._files("json"):
            if content and source_name in SOURCES:
                names, source = (
                    _resolve_column_aliases(source_name, content[0]),
                    SOURCES[source_name],
                )
                drifts = {
                    (name, "absent") for name in source.layer_names if name not in names
                }
                drifts |= {
                    (name, "undeclared")
                    for name in names
                    if name not in source.layer_types
                }
                drifts |= {
                    (name, "repeated") for name in names if names.count(name) > 1
                }
                for drift in drifts:
                    file_ids_by_drift.setdefault((source_name, *drift), []).append(
                        file_id
                    )
        return [
            (*drift, len(ids), min(ids), max(ids))
            for drift, ids in file_ids_by_drift.items()
        ]

    def raw_validation_snapshot(self) -> list[tuple]:
        tables = [
            (source_name, *content)
            for _, source_name, content in self._files("csv")
            if content
        ]
        for _, source_name, content in self._files("json"):
            if content:
                header, records = content
                tables.append(
                    (
                        source_name,
                        header,
                        [
                            [item.get(name) for name in header]
                            for item in records.values()
                        ],
                    )
                )
        rows = []
        for name, source in SOURCES.items():
            files = [
                (_resolve_column_aliases(name, header), records)
                for file_source, header, records in tables
                if file_source == name
            ]
            for field in source.checked if files else ():
                files_missing_field = sum(field not in names for names, _ in files)
                null_count = sum(
                    cells[names.index(field)] is None
                    for names, records in files
                    if field in names
                    for cells in records
                )
                row_count = sum(len(records) for _, records in files)
                rows.append(
                    (
                        name,
                        field,
                        len(files),
                        row_count,
                        files_missing_field,
                        null_count,
                        files_missing_field == null_count == 0,
                    )
                )
        return rows

    def bronze_layer_load(self) -> list[tuple]:
        rows = []
        for file_id, source_name, status, names, records in self._routed:
            missing_columns = added_columns = None
            invalid_count = 0
            if status == "missing_columns":
                missing_columns = ",".join(
                    sorted(set(SOURCES[source_name].required) - set(names))
                )
            elif status == "loaded":
                source = SOURCES[source_name]
                added_columns = ",".join(sorted(set(source.defaults) - set(names)))
                parsers = dict.fromkeys(source.numbers, number) | dict.fromkeys(
                    source.times, time
                )
                cells = [
                    (parse, record.get(name))
                    for record in records
                    for name, parse in parsers.items()
                ]
                invalid_count = sum(
                    cell is not None and parse(cell) is None for parse, cell in cells
                )
            rows.append(
                (
                    file_id,
                    source_name,
                    status,
                    missing_columns,
                    added_columns,
                    len(records),
                    invalid_count,
                )
            )
        return rows

    def stream_bronze_ingest(self) -> list[tuple]:
        return [(*file[:3], len(file[4])) for file in self._routed]

    def bronze_users(self) -> list[tuple]:
        query = "SELECT user_id, min(watch_date) FROM watch_history WHERE user_id IS NOT NULL GROUP BY user_id"
        first_watch = dict(connect(self.data_dir).sql(query).fetchall())
        rows = []
        for file_id, record in self._records("users"):
            age = number(record.get("age"))
            rows.append(
                (
                    len(rows),
                    file_id,
                    record["user_id"],
                    record.get("subscription_type", "basic"),
                    (
                        time(record["join_date"])
                        if "join_date" in record
                        else first_watch.get(record["user_id"])
                    ),
                    (
                        (record["country"] and record["country"].upper())
                        if "country" in record
                        else "unknown"
                    ),
                    age if age is not None and 13 <= age <= 100 else None,
                    record.get("gender", "unspecified"),
                    "users",
                    DEFAULT_AS_OF,
                )
            )
        return rows

    def bronze_watch_history(self) -> list[tuple]:
        runtimes = dict(
            fetch_sql_rows(
                "silver_movies", self.data_dir, "SELECT movie_id, duration FROM result"
            )
        )
        rows = []
        for file_id, record in self._records("watch_history"):
            runtime = runtimes.get(record["movie_id"])
            minutes = (
                number(record["watch_duration"])
                if "watch_duration" in record
                else runtime
            )
            completed = int(
                minutes is not None and runtime is not None and minutes >= runtime * 0.9
            )
            if "completed" in record:
                completed = {0.0: 0, 1.0: 1}.get(number(record["completed"]))
            ids = (record.get("session_id"), record["user_id"], record["movie_id"])
            rows.append(
                (
                    len(rows),
                    file_id,
                    *ids,
                    time(record["watch_date"]),
                    minutes,
                    completed,
                )
            )
        return rows

    def silver_users_merge(self) -> list[tuple]:
        query = "SELECT user_id, subscription_type, join_date, country, age, gender, NULL FROM result"
        users = {
            row[0]: row for row in fetch_sql_rows("silver_users", self.data_dir, query)
        }
        for _, file_id, *values, _, _ in self.bronze_users():
            if values[0] is not None:
                users.setdefault(values[0], (*values, file_id))
        return list(users.values())
