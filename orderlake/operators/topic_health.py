"""Topic health reports: malformed messages, schema drift, key mismatches and partition skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.json_members import is_null_or_nan, parse_object, parse_member
from orderlake.functions.values import cast_text
from orderlake.operators.columns import with_column_evaluated_once
from orderlake.operators.events import raw_fields_of_type, with_raw_fields
from orderlake.schema import EVENT_FIELDS, EVENT_METADATA_FIELDS, group_fields_by_type

_PARSE_STATUSES = ("absent", "blank", "unreadable", "typed")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that are empty, unparseable or missing an event id, with all columns and a ``reason``."""
    size = F.length("message_value")
    event_id = F.col("members.Event_id")
    reason = (
        F.when(size.isNull() | (size == 0), "empty")
        .when(F.isnull("members"), "unreadable")
        .when(event_id.isNull() | is_null_or_nan(event_id), "no_event_id")
    )
    return (
        with_raw_fields(messages, EVENT_METADATA_FIELDS)
        .select(*messages.columns, reason.alias("reason"), size.alias("value_bytes"))
        .filter("reason IS NOT NULL")
    )


def field_errors(messages: DataFrame) -> DataFrame:
    """Count parseable messages by each event field's parse status: absent, blank, unreadable or typed.

    Statuses are partially aggregated before the shuffle, so each task emits 55 rows.
    """
    groups = group_fields_by_type(EVENT_FIELDS)
    names = [field.json_name for fields in groups.values() for field in fields]
    statuses = F.concat(*(_parse_statuses(field_type) for field_type in groups))
    status_rows = (
        with_raw_fields(messages)
        .filter("members IS NOT NULL")
        .select(F.posexplode(statuses).alias("at", "verdict"))
    )
    all_fields = messages.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)"
    )
    return (
        status_rows.union(all_fields)
        .groupBy("at")
        .agg(
            *(
                F.expr(f"count_if(verdict = '{status}') AS {status}_count")
                for status in _PARSE_STATUSES
            )
        )
        .select(
            F.get(F.split(F.lit(",".join(names)), ","), "at").alias("field_name"), "*"
        )
        .drop("at")
    )


def _parse_statuses(field_type: str) -> Column:
    def get_parse_status(raw_value: Column) -> Column:
        return (
            F.when(raw_value.isNull(), "absent")
            .when(is_null_or_nan(raw_value), "blank")
            .when(parse_member(raw_value, field_type).isNull(), "unreadable")
            .otherwise("typed")
        )

    return F.transform(raw_fields_of_type(field_type), get_parse_status)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report top-level JSON fields not in the event schema, with any case-insensitive match in ``resembles``."""
    known_names_sql = ", ".join(
        f"'{field.column}', '{field.json_name}'" for field in EVENT_FIELDS
    )
    lowercase_name_sql = "translate(member_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    names = F.map_keys(parse_object(F.col("message_value"), "map<string, string>"))
    return (
        with_column_evaluated_once(messages, "names", names)
        .select("message_time", F.explode("names").alias("member_name"))
        .filter(
            "member_name NOT IN ({})".format(
                ", ".join(f"'{field.json_name}'" for field in EVENT_FIELDS)
            )
        )
        .groupBy("member_name")
        .agg(
            F.count("*").alias("messages"),
            F.min("message_time").alias("first_seen"),
            F.max("message_time").alias("last_seen"),
        )
        .withColumn(
            "resembles",
            F.expr(f"try_element_at(map({known_names_sql}), {lowercase_name_sql})"),
        )
    )


def key_audit(messages: DataFrame) -> DataFrame:
    """Count parseable messages by how their key compares with the customer id in the payload.

    Only a ``matching`` key guarantees that an event is routed to its customer's partition, preserving order.
    """
    fields = [field for field in EVENT_FIELDS if field.column == "customer_id"]
    key = F.try_validate_utf8(F.col("message_key").cast("string"))
    parsed_keys = (
        with_raw_fields(messages, fields)
        .filter("members IS NOT NULL")
        .select(
            key.alias("key"),
            cast_text(key, "bigint").alias("keyed_customer"),
            parse_member(F.col("members.Customer_Id"), "bigint").alias("customer_id"),
        )
    )
    key_status_sql = """CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN keyed_customer IS NULL THEN 'no_key'
        WHEN keyed_customer <> customer_id THEN 'other_customer'
        WHEN key <> string(customer_id) THEN 'respelled'
        ELSE 'matching' END AS verdict"""
    return parsed_keys.groupBy(F.expr(key_status_sql)).agg(
        F.count("*").alias("messages"),
        F.count_distinct("customer_id").alias("customers"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Report each topic partition's share of messages, offset gaps and most frequent key."""
    per_key = messages.groupBy("topic_partition", "message_key").agg(
        F.count("*").alias("messages"),
        F.sum(F.length("message_value")).alias("value_bytes"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )
    per_partition = per_key.groupBy("topic_partition").agg(
        F.expr("sum(messages) AS messages"),
        F.expr("coalesce(sum(value_bytes), 0) AS value_bytes"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
        F.expr("sum(if(message_key IS NULL, messages, 0)) AS null_keys"),
        F.expr(
            "min(struct(-messages AS rank, message_key)) FILTER (WHERE message_key IS NOT NULL) AS top"
        ),
    )
    return per_partition.select(
        "topic_partition",
        "messages",
        (F.col("messages") / messages.selectExpr("count(*)").scalar()).alias(
            "message_share"
        ),
        "value_bytes",
        "first_offset",
        "last_offset",
        F.expr("last_offset - first_offset + 1 - messages AS missing_offsets"),
        "null_keys",
        F.expr("make_valid_utf8(string(top.message_key)) AS top_key"),
        F.expr("coalesce(-top.rank, 0) AS top_key_messages"),
    )
