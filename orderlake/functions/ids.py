"""Deterministic event ids that are stable across Spark task retries."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schema import ORDER_FIELDS

CONTENT_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_OID, "orderlake.order-line")


def deterministic_uuid(namespace: uuid.UUID, name: Column) -> Column:
    """Build a version 8 UUID from 120 bits of the SHA-256 of a namespace and a name.

    With ``uuid()``, a task that is retried after a partial send could republish a row with a
    different id, and downstream layers could not detect the duplicate.
    """
    digest = F.sha2(F.concat(F.lit(f"{namespace}:"), name), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def record_id(publish_run_id: uuid.UUID) -> Column:
    """Return an export record's id, which is stable within a publish run and differs between runs."""
    return deterministic_uuid(
        publish_run_id, F.expr("concat(record_no, ':', file_name)")
    )


def content_id() -> Column:
    """Return an id derived only from the 53 order fields, so identical order lines get the same id."""
    # Adding zero normalises -0.0 to 0.0, so these equal values serialise identically.
    field_exprs = (
        f"{f.column} + 0.0F AS {f.column}" if f.type == "float" else f.column
        for f in ORDER_FIELDS
    )
    content = F.to_json(
        F.expr(f"struct({', '.join(field_exprs)})"), {"ignoreNullFields": "true"}
    )
    return deterministic_uuid(CONTENT_NAMESPACE, content)
