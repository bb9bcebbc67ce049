import json
import random
import uuid
from datetime import UTC, date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.operators.events import (
    bronze_rows,
    decode_events,
    encode_events,
    add_event_metadata,
)
from orderlake.operators.topic_health import (
    dead_letters,
    field_errors,
    partition_load,
    schema_drift,
)
from orderlake.schema import EVENT_COLUMNS, EVENT_FIELDS, MESSAGE_SCHEMA
from tests import plain_python
from tests.builders import (
    INFINITY,
    NAN,
    timestamp_at,
    make_df,
    line,
    build_messages_df,
    make_payload,
)
from tests.comparison import assert_rows_equal, collect_rows

# Synthetic payloads, each deliberately invalid in a different way.
INVALID_PAYLOADS = [
    b"ping",
    b"null",
    b'"text"',
    b'[{"Sales": 1}]',
    b'{"Sales": 1, "Type": "cut o',
    b'{"Sales": 1,}',
    b'{"Sales": 1} and more',
    b'{"Sales": 1}}',
    b'{"Sales": 1}]}',
    b'{"Sales": 1},{"Sales": 2}',
    b"{'Sales': 1}",
    b'{"Sales": 01}',
    b'{"Sales": Infinity}',
    b'{"Sales": 1, 5: 2}',
    b'{"Sales": 1, "Note": "\\q"}',
    b'{"Sales": 1, "Type": "raw\nline"}',
    b'{"Sales": 1, "Type": "S\xe3o"}',
]


def decode_message(spark, payload: bytes, *columns):
    return collect_rows(
        decode_events(build_messages_df(spark, [payload])).select(*columns)
    )[0]


def test_invalid_or_empty_payload_decodes_to_all_nulls(spark):
    payloads = [*INVALID_PAYLOADS, b"", None]
    assert collect_rows(decode_events(build_messages_df(spark, payloads))) == [
        (None,) * 55
    ] * len(payloads)


def test_number_in_string_field_preserves_original_format(spark):
    payload = b'{"Order_Zipcode": 725.50, "Customer_Zipcode": 12345678.0, "Product_Status": -0}'
    columns = ("order_zipcode", "customer_zipcode", "product_status")
    assert decode_message(spark, payload, *columns) == ("725.50", "12345678.0", "-0")


def test_decoding_distinguishes_strings_from_nan_and_objects(spark):
    payload = make_payload(
        "e",
        Type=NAN,
        Market="NaN",
        Order_City={"a": 1},
        Order_State='{"a": NaN}',
        Order_Status="|5|",
    )
    columns = ("type", "market", "order_city", "order_state", "order_status")
    assert decode_message(spark, payload, *columns) == (
        None,
        "NaN",
        None,
        '{"a": NaN}',
        "|5|",
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    payload = make_payload(
        "e",
        Sales="12,50",
        Order_Item_Quantity="3",
        market="x",
        Gift={"Market": "y", "Sizes": [NAN, True]},
    )
    assert decode_message(
        spark, payload, "sales", "order_item_quantity", "market", "customer_id"
    ) == (None, 3, None, 7)


def test_decoding_fuzzed_payloads_matches_stdlib_reference(spark):
    """Fuzz a valid payload with up to three random byte deletions, replacements or insertions."""
    rng = random.Random(5)
    valid_payload = make_payload(
        'a"b\\',
        Market="Süd 東",
        Order_Zipcode=725.0,
        Type=NAN,
        Gift={"Tags": ["x", None, 1e-7, False]},
    )
    payloads = []
    for _ in range(3000):
        mutated = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(mutated))
            replacement = rng.choices(b'{}[]",:\\ |N05.-e\xff', k=rng.randint(0, 1))
            mutated[position : position + rng.randint(0, 1)] = replacement
        payloads.append(bytes(mutated))
    expected = [
        (offset, *plain_python.parse_event(payload))
        for offset, payload in enumerate(payloads)
    ]
    assert (
        500
        < sum(plain_python.parse_json_object(payload) is None for payload in payloads)
        < 2500
    )
    assert_rows_equal(
        decode_events(build_messages_df(spark, payloads), keep=["topic_offset"]),
        expected,
    )


VALUE_STRATEGIES = {
    "string": st.text(max_size=12),
    "int": st.integers(-(2**31), 2**31 - 1),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "float": st.floats(width=32, allow_nan=False, allow_infinity=False),
    "date": st.dates(date(1600, 1, 1)),
    "timestamp": st.datetimes(
        datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
    ),
}


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.fixed_dictionaries(
            {f.column: st.none() | VALUE_STRATEGIES[f.type] for f in EVENT_FIELDS}
        ),
        min_size=4,
    )
)
def test_encode_decode_round_trip(spark, events):
    events_df = make_df(spark, events).select(*EVENT_COLUMNS)
    assert collect_rows(decode_events(encode_events(events_df))) == collect_rows(
        events_df
    )


def test_round_trip_preserves_long_string(spark):
    description = 'a "quoted" back\\slash,\nand 東京 ' * 20_000
    events_df = make_df(spark, [line("e", product_description=description)])
    assert (
        decode_events(encode_events(events_df)).first().product_description
        == description
    )


def test_wire_format_is_strict_json_keyed_by_customer(spark):
    events = [
        line(
            "e1",
            customer_id=200000000001,
            event_time=timestamp_at(1 / 3600e6),
            latitude=NAN,
            longitude=-INFINITY,
        ),
        line("e2", customer_id=None),
    ]
    first, second = encode_events(make_df(spark, events)).collect()
    assert (first.message_key, second.message_key) == (b"200000000001", None)
    assert json.loads(first.message_value) == {
        "Event_id": "e1",
        "Event_time": "2024-01-07T00:00:00.000001Z",
        "Customer_Id": 200000000001,
        "Order_Date": "2024-01-07",
        "Sales": 20,
        "Product_Price": 10,
        "Order_Item_Quantity": 2,
        "Order_Item_Discount": 0,
        "Order_Item_Discount_Rate": 0,
    }


def test_event_ids_are_unique_across_publish_runs_and_stable_within_a_run(spark):
    lines_df = make_df(
        spark,
        [("1.csv", 11), ("11.csv", 1), ("1.csv", 1)],
        "file_name string, record_no bigint",
    )

    def get_event_ids(df, run_id):
        return {row.event_id for row in add_event_metadata(df, run_id).collect()}

    run_id = uuid.uuid4()
    event_ids = get_event_ids(lines_df, run_id)
    assert len(event_ids) == 3
    assert all(
        str(uuid.UUID(event_id)) == event_id
        and uuid.UUID(event_id).variant == uuid.RFC_4122
        for event_id in event_ids
    )
    assert get_event_ids(lines_df.repartition(3), run_id) == event_ids
    assert get_event_ids(lines_df, uuid.uuid4()).isdisjoint(event_ids)


def test_bronze_rows_are_partitioned_by_utc_event_date(spark):
    payloads = [
        make_payload("e", Event_time=time)
        for time in ("2024-12-31T23:30:00", "2025-01-01T01:00:00+02:00")
    ]
    bronze_df = bronze_rows(
        build_messages_df(spark, [*payloads, None]), clock=F.lit(timestamp_at(5))
    )
    ingestion_time = datetime(2024, 1, 7, 5)
    assert_rows_equal(
        bronze_df.select("topic_offset", "ingestion_time", "year", "month", "day"),
        [
            (0, ingestion_time, 2024, 12, 31),
            (1, ingestion_time, 2024, 12, 31),
            (2, ingestion_time, None, None, None),
        ],
    )


def test_dead_letters_report_first_matching_reason(spark):
    without_event_id = [
        b"{}",
        make_payload(None),
        make_payload(NAN),
        b'{"event_id": "e", "Gift": {"Event_id": "e"}}',
    ]
    with_event_id = [
        make_payload(""),
        make_payload("NaN"),
        make_payload(5),
        make_payload({"a": 1}),
        b'{"Event_id": "e", "Sales": "x"}',
    ]
    dead_letters_df = dead_letters(
        build_messages_df(
            spark, [None, b"", *INVALID_PAYLOADS, *without_event_id, *with_event_id]
        )
    )
    assert_rows_equal(
        dead_letters_df.select("message_value", "reason", "value_bytes"),
        [
            (None, "empty", None),
            (b"", "empty", 0),
            *((payload, "unreadable", len(payload)) for payload in INVALID_PAYLOADS),
            *((payload, "no_event_id", len(payload)) for payload in without_event_id),
        ],
    )


def test_field_errors_counts_each_parseable_message_once_per_field(spark):
    quantities = [None, NAN, 2.5, 3000000000, "", "NaN", True, [2], "3", 2.0]
    payloads = [
        b"{}",
        b"{bad",
        *(make_payload("e", Order_Item_Quantity=quantity) for quantity in quantities),
    ]
    counts_by_field = {
        name: tuple(counts)
        for name, *counts in collect_rows(
            field_errors(build_messages_df(spark, payloads))
        )
    }
    assert counts_by_field["Order_Item_Quantity"] == (1, 2, 6, 2)
    assert {sum(counts) for counts in counts_by_field.values()} == {11}


def test_field_errors_lists_all_fields_without_parseable_messages(spark):
    assert_rows_equal(
        field_errors(build_messages_df(spark, [None])),
        [(field.json_name, 0, 0, 0, 0) for field in EVENT_FIELDS],
    )


def test_schema_drift_compares_unescaped_top_level_field_names(spark):
    kelvin_sign_market = "Mar\N{KELVIN SIGN}et"
    payloads = [
        b'{"\\u0053ales": 1, "SALES": null, "Gift": {"Wrap": 1}}',
        make_payload("e", SALES=2, **{kelvin_sign_market: 1}),
    ]
    first_ts = datetime(2024, 1, 7, 0)
    second_ts = datetime(2024, 1, 7, 1)
    assert_rows_equal(
        schema_drift(build_messages_df(spark, [*payloads, b'{"Cut": 1'])),
        [
            ("SALES", 2, first_ts, second_ts, "Sales"),
            ("Gift", 1, first_ts, first_ts, None),
            (kelvin_sign_market, 1, second_ts, second_ts, None),
        ],
    )


def test_partition_load_counts_offset_gaps_and_breaks_ties_by_key_bytes(spark):
    rows = [
        (0, 5, timestamp_at(), b"\xc3\xa9", b"abc"),
        (0, 6, timestamp_at(), b"1001.0", None),
        (0, 9, timestamp_at(), b"1001", b"a"),
        (1, 1, timestamp_at(), None, None),
    ]
    assert_rows_equal(
        partition_load(make_df(spark, rows, MESSAGE_SCHEMA)),
        [(0, 3, 0.75, 4, 5, 9, 2, 0, "1001", 1), (1, 1, 0.25, 0, 1, 1, 0, 1, None, 0)],
    )


def test_scientific_notation_is_only_accepted_for_unquoted_numbers(spark):
    payloads = [
        b'{"Sales": 12E2}',
        b'{"Sales": "12E2"}',
        b'{"Sales": "1200"}',
        b'{"Sales": 1e39}',
    ]
    decoded_df = decode_events(
        build_messages_df(spark, payloads), keep=["topic_offset"]
    )
    assert_rows_equal(
        decoded_df.select("topic_offset", "sales"),
        [(0, 1200.0), (1, None), (2, 1200.0), (3, None)],
    )
