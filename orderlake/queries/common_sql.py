"""DuckDB CTEs and SQL fragments shared by the ``*_SQL`` queries."""

from orderlake.schema import EVENT_FIELDS, ORDER_COLUMNS, ORDER_FIELDS

ORDER_LIST = ", ".join(f'"{column}"' for column in ORDER_COLUMNS)
HEADER_LIST = "[{}]".format(", ".join(f"'{field.header}'" for field in ORDER_FIELDS))

IS_VALID = """coalesce(customer_id IS NOT NULL AND sales > 0 AND NOT isnan(sales)
    AND product_price > 0 AND NOT isnan(product_price) AND order_item_quantity > 0, false)"""

IS_USABLE = """coalesce(order_date IS NOT NULL AND isfinite(sales) AND isfinite(product_price)
    AND order_item_quantity IS NOT NULL AND isfinite(order_item_discount)
    AND isfinite(order_item_discount_rate), false)"""


def cast_text(text: str, field_type: str, is_json_number: str = "false") -> str:
    """Return a SQL expression that casts raw text to ``field_type``."""
    date_text = f"split_part({text}, ' ', 1)"
    timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
    integer_cast = rf"""CASE WHEN regexp_full_match({text}, '[+-]?\d+(\.0*)?')
        THEN TRY_CAST(split_part({text}, '.', 1) AS {field_type}) END"""
    return {
        "string": text,
        "int": integer_cast,
        "bigint": integer_cast,
        "float": rf"""CASE WHEN ({is_json_number} OR regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)'))
            AND isfinite(TRY_CAST({text} AS FLOAT)) THEN TRY_CAST({text} AS FLOAT) END""",
        "date": rf"""CASE WHEN regexp_full_match({text}, '(\d\d?/\d\d?/\d{{4}}|\d{{4}}-\d\d-\d\d)( \d\d?:\d\d.*)?')
            THEN try_strptime({date_text}, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END""",
        "timestamp": rf"""CASE WHEN regexp_full_match({text}, '{timestamp_pattern}') THEN TRY_CAST({text} AS TIMESTAMP)
            WHEN regexp_full_match({text}, '{timestamp_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) END""",
    }[field_type]


def to_utc(timestamp: str) -> str:
    """Return a SQL expression that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


EXPORT_RECORDS = r"""
    export_text AS (
        SELECT file_name, record_no,
               json_extract_string('"' || regexp_replace(hex(record_bytes), '(..)', '\\u00\1', 'g') || '"', '$') AS line
        FROM order_export WHERE octet_length(record_bytes) > 0),
    export_records AS MATERIALIZED (
        SELECT file_name, record_no,
               [if(regexp_full_match(cell, '(?s)".*"'), replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
        FROM export_text)"""

_CELLS = ", ".join(
    f"""nullif(r.cells[list_position(h.cells, '{f.header}')], '') "{f.column}" """
    for f in ORDER_FIELDS
)
_TYPED_CELLS = ", ".join(
    cast_text(f'raw."{f.column}"', f.type) + f' AS "{f.column}"' for f in ORDER_FIELDS
)
EXPORT_LINES = f"""{EXPORT_RECORDS},
    export_cells AS MATERIALIZED (
        SELECT r.file_name, r.record_no, len(r.cells) - len(h.cells) AS surplus, {_CELLS}
        FROM export_records r JOIN export_records h ON h.file_name = r.file_name AND h.record_no = 0
        WHERE r.record_no <> 0 AND list_has_all(h.cells, {HEADER_LIST})),
    export_lines AS MATERIALIZED (SELECT file_name, record_no, {_TYPED_CELLS} FROM export_cells raw)"""

MESSAGE_OBJECTS = """
    message_objects AS MATERIALIZED (
        SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
        FROM (SELECT *, try(decode(message_value)) AS payload FROM order_messages))"""


def json_field_text(name: str) -> str:
    """Return a SQL expression that extracts a string or numeric JSON field from ``body`` as text."""
    return f"""CASE WHEN json_type(body, '$.{name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_extract(body, '$.{name}')::VARCHAR <> 'NaN' THEN json_extract_string(body, '$.{name}') END"""


_RAW_JSON_FIELDS = ", ".join(
    f'{json_field_text(f.json_name)} AS "{f.column}"' for f in EVENT_FIELDS
)
_TYPED_JSON_FIELDS = ", ".join(
    cast_text(
        f'raw."{f.column}"', f.type, f"json_type(body, '$.{f.json_name}') = 'DOUBLE'"
    )
    + f' AS "{f.column}"'
    for f in EVENT_FIELDS
)
MESSAGE_EVENTS = f"""{MESSAGE_OBJECTS},
    message_members AS MATERIALIZED (SELECT topic_partition, topic_offset, body, {_RAW_JSON_FIELDS} FROM message_objects),
    message_events AS MATERIALIZED (
        SELECT topic_partition, topic_offset, body, {_TYPED_JSON_FIELDS} FROM message_members raw)"""

DEDUPED_MESSAGES = f"""{MESSAGE_EVENTS},
    kept AS (
        SELECT * FROM message_events WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY topic_offset, topic_partition) = 1)"""

DEDUPED_BRONZE = f"""
    kept AS (
        SELECT * FROM bronze_orders WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)"""

NEW_BRONZE = f"""{DEDUPED_BRONZE},
    fresh AS (SELECT * FROM kept ANTI JOIN silver_orders USING (event_id))"""


def daily_sales(relation: str) -> str:
    return f"""SELECT order_date, sum(sales::DOUBLE) AS total_sales, avg(product_price::DOUBLE) AS avg_product_price
        FROM {relation} GROUP BY order_date"""


def customer_sales(relation: str) -> str:
    return f"""SELECT customer_id, sum(sales::DOUBLE) AS total_customer_sales, avg(sales::DOUBLE) AS avg_customer_sales
        FROM {relation} GROUP BY customer_id"""


def shipping_performance(relation: str) -> str:
    return f"""SELECT shipping_mode, avg(days_for_shipping_real) AS avg_shipping_days,
               avg(days_for_shipment_scheduled) AS avg_scheduled_days
        FROM {relation} GROUP BY shipping_mode"""


def union_summaries(relation: str) -> str:
    return f"""
        SELECT 'sales_summary' AS summary, order_date::VARCHAR AS group_key, * EXCLUDE (order_date)
        FROM ({daily_sales(relation)})
        UNION ALL BY NAME
        SELECT 'customer_sales' AS summary, customer_id::VARCHAR AS group_key, * EXCLUDE (customer_id)
        FROM ({customer_sales(relation)})
        UNION ALL BY NAME
        SELECT 'shipping_performance' AS summary, shipping_mode AS group_key, * EXCLUDE (shipping_mode)
        FROM ({shipping_performance(relation)})"""


def unpivot_categories(relation: str) -> str:
    return f"""SELECT unnest(['customer_segment', 'market', 'shipping_mode']) AS column_name,
               unnest([customer_segment, market, shipping_mode]) AS category_value
        FROM {relation}"""
