"""Test data builders. All orders, customers and payloads are synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import LINE_SCHEMA, MESSAGE_SCHEMA, ORDER_FIELDS, RECORD_SCHEMA
from orderlake.sources.location import Location

NAN = float("nan")
INFINITY = float("inf")
BASE_DATE = date(2024, 1, 7)
HEADERS = tuple(field.header for field in ORDER_FIELDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on ``BASE_DATE``."""
    return datetime(2024, 1, 7, tzinfo=UTC) + timedelta(hours=hours)


def date_at(offset: int) -> date:
    return BASE_DATE + timedelta(offset)


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    fields = dict(column.split() for column in schema.split(", "))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields.items()]),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = LINE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def line(event_id: str | None, **overrides) -> dict:
    """Build a valid order line and apply ``overrides``. Unspecified columns are null."""
    return {
        "event_id": event_id,
        "event_time": timestamp_at(),
        "ingestion_time": timestamp_at(),
        "customer_id": 7,
        "order_date": BASE_DATE,
        "sales": 20.0,
        "product_price": 10.0,
        "order_item_quantity": 2,
        "order_item_discount": 0.0,
        "order_item_discount_rate": 0.0,
        **overrides,
    }


def append_parquet_file(
    target: Location, rows: Iterable[dict | tuple], schema: str = LINE_SCHEMA
) -> None:
    """Append the rows to ``target`` as a single Parquet file."""
    make_df(target.spark, rows, schema).coalesce(1).write.mode("append").parquet(
        target.uri
    )


def make_payload(event_id: str | None, **overrides) -> bytes:
    """Build the JSON payload of a valid event with ``overrides`` applied."""
    event = {
        "Event_id": event_id,
        "Event_time": "2024-01-07T00:00:00",
        "Customer_Id": 7,
        "Order_Date": "1/7/2024 9:30",
        "Sales": 20.0,
        "Product_Price": 10.0,
        "Order_Item_Quantity": 2,
    }
    return json.dumps({**event, **overrides}).encode()


def make_message_rows(
    values: Iterable[bytes | None], first_offset: int = 0
) -> list[tuple]:
    return [
        (0, offset, timestamp_at(offset), None, value)
        for offset, value in enumerate(values, first_offset)
    ]


def build_messages_df(spark: SparkSession, values: Iterable[bytes | None]) -> DataFrame:
    return make_df(spark, make_message_rows(values), MESSAGE_SCHEMA)


def encode_csv_record(values: Iterable[str], quoting: int = csv.QUOTE_MINIMAL) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n").encode("latin-1")


def build_export_records(
    *row_overrides: dict,
    headers: Sequence[str] = HEADERS,
    quoting: int = csv.QUOTE_MINIMAL,
) -> list[bytes]:
    """Build a CSV header and one record per dict, each overriding a valid order line by column name."""
    header_to_column = {field.header: field.column for field in ORDER_FIELDS}
    defaults = {
        "customer_id": "7",
        "order_date": "1/7/2024",
        "sales": "20",
        "product_price": "10",
        "order_item_quantity": "2",
    }
    rows = (
        [
            {**defaults, **overrides}.get(header_to_column.get(header), "")
            for header in headers
        ]
        for overrides in row_overrides
    )
    return [encode_csv_record(values, quoting) for values in (headers, *rows)]


def build_record_rows(files: dict[str, list[bytes]]) -> list[tuple]:
    return [
        (name, index, record)
        for name, content in files.items()
        for index, record in enumerate(content)
    ]


def records(spark: SparkSession, files: dict[str, list[bytes]]) -> DataFrame:
    return make_df(spark, build_record_rows(files), RECORD_SCHEMA)


def write_csv(
    path: Path, content: Iterable[bytes], line_terminator: bytes = b"\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"".join(record + line_terminator for record in content))


def remove_last_commit(checkpoint: Location) -> None:
    """Delete the checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(checkpoint.uri) / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
