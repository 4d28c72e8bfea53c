"""Helpers for building small test snapshots and buckets from individual rows."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dinemart import schemas
from dinemart.schemas import TableSpec

FIRST_DELIVERY = datetime(2020, 6, 1)


def write_snapshot(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write every table to ``folder``. Tables not passed in ``tables`` are written empty."""
    for spec in (
        value for value in vars(schemas).values() if isinstance(value, TableSpec)
    ):
        write_rows(folder / f"{spec.name}.parquet", spec, tables.pop(spec.name, []))
    assert not tables
    return str(folder)


def write_rows(path: Path, spec: TableSpec, rows: list[dict | tuple]) -> None:
    """Write one Parquet file. Each row is a tuple of all columns or a dict of the non-null columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def make_visit(
    user_id: str | None,
    place_id: int | None,
    timestamp: str | datetime = "2020-05-10 12:00",
    **columns,
) -> dict:
    """Build a visit row in its date partition, inserted one hour after the visit. ``columns`` overrides the defaults."""
    visit_time = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return {
        "user_id": user_id,
        "place_id": place_id,
        "visit_date": visit_time.date(),
        "visit_time": visit_time,
        "inserted_at": visit_time + timedelta(hours=1),
        "visit_year": visit_time.year,
        "visit_month": visit_time.month,
        "visit_day": visit_time.day,
        **columns,
    }


def make_document(doc_id: int, delivery: int = 0, **columns) -> dict:
    """Build a landed document for the given delivery index. Deliveries are two hours apart."""
    return {
        "doc_id": doc_id,
        "delivered_at": FIRST_DELIVERY + timedelta(hours=2 * delivery),
        **columns,
    }


def sent_visit(
    place_id: str | None, visit_date: str | None, sales_amount: str | None = None
) -> dict:
    """Build a raw visit for the visit array of a user document."""
    return {
        "place_id": place_id,
        "visit_date": visit_date,
        "sales_amount": sales_amount,
    }


def write_lines(path: Path, *lines: dict | str) -> None:
    """Write a JSON Lines feed file, serialising dicts as JSON and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
    )


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))
