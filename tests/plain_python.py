"""Plain Python reference parsers for the wire formats, used to verify Spark's output value by value."""

import json
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np

from orderlake.schema import EVENT_FIELDS

BLANK = object()


class JsonNumber(str):
    """Raw text of an unquoted JSON number. Only unquoted numbers may use exponent notation."""


def _parse_integer(text: str, bits: int) -> int | None:
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text):
        return None
    number = Decimal(text)
    return (
        int(number)
        if number == int(number) and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        else None
    )


def _parse_float(text: str) -> float | None:
    if not isinstance(text, JsonNumber) and not set(text) <= set("0123456789+-."):
        return None
    with np.errstate(over="ignore"):
        number = np.float32(float(text))
    return float(number) if np.isfinite(number) else None


def _parse_date(text: str) -> date | None:
    date_part, separator, time_part = text.partition(" ")
    if separator and not re.match(r"[0-9]{1,2}:[0-9]{2}", time_part):
        return None
    if match := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", date_part):
        return date(int(match[3]), int(match[1]), int(match[2]))
    return (
        date.fromisoformat(date_part)
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_part)
        else None
    )


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(r"[0-9-]{10}T[0-9:]{8}(\.[0-9]{1,6})?(Z|[+-][0-9:]+)?", text):
        return None
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


_PARSERS = {
    "string": str,
    "int": lambda text: _parse_integer(text, 32),
    "bigint": lambda text: _parse_integer(text, 64),
    "float": _parse_float,
    "date": _parse_date,
    "timestamp": _parse_timestamp,
}


def parse_value(text, field_type: str):
    try:
        return _PARSERS[field_type](text) if isinstance(text, str) else None
    except ValueError:
        return None


def _parse_json_constant(name: str):
    if name != "NaN":
        raise ValueError(name)
    return BLANK


def parse_json_object(value: bytes | None) -> dict | None:
    """Parse a JSON object, keeping numbers as raw text. Return None if the input is not a valid JSON object."""
    try:
        parsed = json.loads(
            (value or b"").decode(),
            parse_int=str,
            parse_float=JsonNumber,
            parse_constant=_parse_json_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_event(value: bytes | None) -> tuple:
    payload = parse_json_object(value) or {}
    return tuple(
        parse_value(payload.get(field.json_name), field.type) for field in EVENT_FIELDS
    )
