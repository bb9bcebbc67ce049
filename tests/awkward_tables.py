"""Small synthetic tables with frequent edge cases: nulls, NaN, ties and hot keys."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from orderlake.schema import LINE_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from tests.builders import (
    HEADERS,
    INFINITY,
    NAN,
    make_arrow_table,
    timestamp_at,
    date_at,
    build_export_records,
    make_payload,
    build_record_rows,
)

# The last two values sort differently by code point than by UTF-16 code unit.
LABELS = [
    None,
    "",
    "North",
    "North",
    "north",
    "North ",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    "\N{GRINNING FACE}",
]


def _generate_order_lines(rng: random.Random, count: int) -> list[dict]:
    choices = {
        "event_time": [
            None,
            timestamp_at(-1),
            timestamp_at(0),
            timestamp_at(0),
            timestamp_at(23.99),
            timestamp_at(24),
            timestamp_at(500),
        ],
        "customer_id": [0, 1, 1001, 1001, 1001, 2**40],
        "order_customer_id": [None, 0, 1001],
        "order_id": [None, *range(12)],
        "order_item_id": [None, None, 5, 5, 5, 5, *range(40)],
        "order_date": [
            None,
            date_at(-400),
            date_at(-8),
            date_at(-7),
            date_at(-6),
            date_at(0),
            date_at(1),
            date_at(53),
            date_at(60),
        ],
        "shipping_date": [None, date_at(1), date_at(4)],
        "sales": [0.25, 20.0, 20.0, 40.0, 19.99, 1234.5],
        "product_price": [10.0, 20.0, 19.99],
        "order_item_quantity": [1, 2, 2**31 - 1],
        "order_item_discount": [None, NAN, 0.0, 0.0, 1.5, 1.5, -2.0],
        "order_item_discount_rate": [None, NAN, 0.0, 0.0, 0.1, 0.25],
        "order_item_total": [None, NAN, INFINITY, 20.0, 18.5],
        "latitude": [None, NAN, 1.0],
        "days_for_shipping_real": [None, -1, 0, 1, 4, 2**31 - 1],
        "days_for_shipment_scheduled": [None, -5, 0, 4],
        "late_delivery_risk": [None, 0, 1, 2],
        "product_card_id": [None, *range(14)],
        **dict.fromkeys(
            [
                "customer_segment",
                "market",
                "shipping_mode",
                "order_status",
                "product_name",
            ],
            LABELS,
        ),
    }
    return [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(count)
    ]


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    return [
        {**row, "event_id": f"e{n}", "ingestion_time": timestamp_at(n % 9)}
        for n, row in enumerate(_generate_order_lines(rng, 400))
    ]


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    invalid_overrides = [
        {"customer_id": None},
        {"sales": NAN},
        {"sales": None},
        {"product_price": -1.0},
        {"order_item_quantity": 0},
    ]
    rows_by_key = {}
    for row in _generate_order_lines(rng, 500):
        event_id = rng.choice(
            [
                None,
                "hot",
                "",
                f"e{rng.randrange(350, 500)}",
                f"e{rng.randrange(350, 500)}",
            ]
        )
        metadata = {
            "event_id": event_id,
            "ingestion_time": timestamp_at(rng.randrange(-30, 30)),
        }
        rows_by_key[tuple(metadata.values())] = {
            **row,
            **metadata,
            **rng.choice([*invalid_overrides, *[{}] * 10]),
        }
    return rng.choices(list(rows_by_key.values()), k=700)


def _generate_messages(rng: random.Random) -> list[tuple]:
    field_choices = {
        "Customer_Id": [0, 1001, 1001.0, "1001", "guest", NAN],
        "Sales": [20, 19.99, "5.5", "12,50", None, -1, [1]],
        "Order_Item_Discount": [0, 1.5, NAN],
        "Order_Item_Discount_Rate": [0, 0.1, 1e-05],
        "Order_Date": ["1/7/2024", "2024-01-08 23:59:00", "2/30/2024", 20240107],
        "Event_time": [
            "2024-01-07T23:30:00",
            "2024-01-08T00:30:00.000001+02:00",
            "unset",
        ],
        "Market": [*LABELS, NAN, "NaN", 725.0, {"Market": "x"}, True],
        "market": [1],
        " Sales": [None],
    }
    rows = []
    for position in rng.sample(range(900), 300):
        overrides = {
            name: rng.choice(values)
            for name, values in field_choices.items()
            if rng.random() < 0.7
        }
        value = make_payload(
            rng.choice([None, "hot", f"e{rng.randrange(60)}"]), **overrides
        )
        value = rng.choice(
            [value] * 20
            + [value[:40], b"", None, b"[]", b"{}", b"\xff" + value, value + b"}"]
        )
        rows.append(
            (
                position % 3,
                position // 3,
                timestamp_at(rng.randrange(50)),
                rng.choice([None, b"1001", b"nan"]),
                value,
            )
        )
    return rows


def _generate_export_records(rng: random.Random) -> list[tuple]:
    choices = {
        "customer_id": ["", "0", "1001", "1001.0", "guest"],
        "sales": ["20", "20.00", "-3", "", "12,50", "NaN"],
        "order_date": ["", "1/7/2024 0:00", "2024-01-07", "2/30/2024"],
        "market": ["", "Süd ", 'a "b",\nc\\'],
    }

    def generate_lines(count: int) -> list[dict]:
        return [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]

    base_records = build_export_records(*generate_lines(120))
    files = {
        "usual.csv": [
            *base_records,
            b"",
            base_records[1] + b",more",
            base_records[2][:30],
            b",",
        ],
        "again.csv": base_records,
        "wide.csv": build_export_records(
            *generate_lines(30), headers=(*HEADERS[::-1], "Till")
        ),
        "narrow.csv": build_export_records(*generate_lines(5), headers=HEADERS[2:]),
        "header_only.csv": build_export_records(),
        "blank.csv": [b""],
    }
    return build_record_rows(files)


def write_tables(output_dir: Path, empty: bool = False) -> str:
    rng = random.Random(11)
    tables = {
        "silver_orders": (_generate_silver_rows(rng), LINE_SCHEMA),
        "bronze_orders": (_generate_bronze_rows(rng), LINE_SCHEMA),
        "order_messages": (_generate_messages(rng), MESSAGE_SCHEMA),
        "order_export": (_generate_export_records(rng), RECORD_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            make_arrow_table([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
