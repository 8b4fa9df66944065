"""Helpers for building small input tables without Spark. All locations and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Self
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from hazelake.feeds import AIR, WEATHER, Feed
from hazelake.sources.schemas import BRONZE, INPUT_TABLES, RESPONSES
from hazelake.sources.tables import TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def place(
    state: str, capital: str, latitude: float = 10.0, longitude: float = 20.0
) -> dict:
    return {
        "state": state,
        "capital": capital,
        "latitude": latitude,
        "longitude": longitude,
    }


HOME = place("Northland", "Aster")
AWAY = place("Southland", "Briar", -5.0, 7.0)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def hours_from(start: str, count: int) -> list[str]:
    return [
        f"{at(start) + timedelta(hours=offset):%Y-%m-%dT%H:%M}"
        for offset in range(count)
    ]


def _bronze_row(feed: Feed, time: str | None, where: dict, values: dict) -> dict:
    metadata = {"run_id": 1, "ingested_at": at("2024-01-01")}
    return {
        **where,
        feed.time_column: time,
        **dict.fromkeys(feed.measures, 10.0),
        **metadata,
        **values,
    }


def reading(time: str | None, where: dict = HOME, **values) -> dict:
    return _bronze_row(AIR, time, where, values)


def weather(day: str | None, where: dict = HOME, **values) -> dict:
    return _bronze_row(WEATHER, day, where, values)


def body(feed: Feed, times: list, without: str | None = None, **overrides) -> str:
    """Build a JSON response body. Each variable counts up from 1 unless overridden."""
    default_values = list(range(1, len(times) + 1))
    section = {
        "time": times,
        **dict.fromkeys(feed.variables, default_values),
        **overrides,
    }
    section.pop(without, None)
    return json.dumps({"units": {"time": "iso"}, feed.section: section})


def response(fetch_id: int, text: str | None, where: dict = HOME, **values) -> dict:
    day = date(2024, 3, 1)
    metadata = {
        "run_id": 90,
        "start_date": day,
        "end_date": day,
        "fetched_at": at("2024-03-02"),
    }
    return {"fetch_id": fetch_id, **where, **metadata, "body": text, **values}


class InputTables:
    """A directory containing all input tables, initially empty. Each append writes a new file."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        for spec in INPUT_TABLES:
            self.add(spec, [])

    def add(self, spec: TableSpec, rows: Iterable[dict]) -> Self:
        fields = (field.split() for field in spec.schema.split(","))
        schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)
        folder = Path(self.folder, f"{spec.name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{uuid4().hex}.parquet"
        )
        return self

    def readings(self, *rows: dict) -> Self:
        return self.add(BRONZE[AIR], rows)

    def weather(self, *rows: dict) -> Self:
        return self.add(BRONZE[WEATHER], rows)

    def responses(self, feed: Feed, *rows: dict) -> Self:
        return self.add(RESPONSES[feed], rows)

    def files_of(self, spec: TableSpec) -> set[str]:
        """Return the paths of a table's data files, relative to the table directory."""
        folder = Path(self.folder, f"{spec.name}.parquet")
        return {str(file.relative_to(folder)) for file in folder.rglob("[!.]*.parquet")}

    def lose_last_commit(self, spec: TableSpec) -> None:
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        commits_dir = Path(self.folder, "progress", spec.name, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
