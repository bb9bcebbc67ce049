"""Serialization and deserialization of order events as JSON messages keyed by customer."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date, with_date_partitions
from orderlake.functions.ids import record_id
from orderlake.functions.json_members import parse_object, parse_members
from orderlake.operators.columns import cast_fields, with_column_evaluated_once
from orderlake.schema import EVENT_FIELDS, Field, group_fields_by_type

_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def add_event_metadata(lines: DataFrame, publish_run_id: uuid.UUID) -> DataFrame:
    """Add an ``event_id`` unique to this publish run and the current ``event_time`` to exported order lines."""
    return lines.withColumns(
        {"event_id": record_id(publish_run_id), "event_time": F.current_timestamp()}
    )


def encode_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize events to a UTF-8 ``message_key`` and ``message_value``, retaining ``keep`` and ``event_id``.

    JSON cannot represent NaN or infinity, so those fields are omitted, as are nulls.
    """
    fields_sql = ", ".join(
        f"{_serialized_field_sql(field)} AS {field.json_name}" for field in EVENT_FIELDS
    )
    return events.select(
        *keep,
        "event_id",
        F.expr("binary(string(customer_id)) AS message_key"),
        F.to_json(F.expr(f"struct({fields_sql})"), _JSON_OPTIONS)
        .cast("binary")
        .alias("message_value"),
    )


def _serialized_field_sql(field: Field) -> str:
    return (
        f"if(abs({field.column}) < float('inf'), {field.column}, NULL)"
        if field.type == "float"
        else field.column
    )


def raw_fields_of_type(field_type: str) -> Column:
    """Return the raw fields of one type as an array, from the ``members`` column added by ``with_raw_fields``."""
    fields = group_fields_by_type(EVENT_FIELDS)[field_type]
    return F.expr(
        "array({})".format(", ".join(f"members.{field.json_name}" for field in fields))
    )


def with_raw_fields(
    messages: DataFrame, fields: Sequence[Field] = EVENT_FIELDS
) -> DataFrame:
    """Add a ``members`` struct with the raw text of ``fields``, or null if the payload is not a JSON object."""
    raw_schema = "struct<{}>".format(
        ", ".join(f"{field.json_name}: string" for field in fields)
    )
    return with_column_evaluated_once(
        messages, "members", parse_object(F.col("message_value"), raw_schema)
    )


def decode_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deserialize each message into the 55 typed event fields, retaining the ``keep`` columns.

    A blank or unparseable field becomes null without affecting the others. If the payload is not a
    JSON object, all 55 fields are null.
    """
    return cast_fields(
        with_raw_fields(messages), keep, EVENT_FIELDS, _parse_fields_of_type
    )


def _parse_fields_of_type(field_type: str) -> Column:
    return parse_members(raw_fields_of_type(field_type), field_type)


def bronze_rows(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Build bronze rows: topic partition and offset, event fields, ingestion time and event date partitions."""
    events = decode_events(messages, keep=("topic_partition", "topic_offset"))
    ingested_events = events.withColumn(
        "ingestion_time", F.current_timestamp() if clock is None else clock
    )
    return with_date_partitions(ingested_events, utc_date("event_time"))
