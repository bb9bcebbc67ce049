"""Tests for upserting validated, deduplicated bronze events into the current order lines table."""

from orderlake.operators.refine import get_new_events
from orderlake.plans.order_lines import overwrite_order_lines, upsert_order_lines
from tests.builders import timestamp_at, make_df, line
from tests.comparison import assert_rows_equal


def read_outcomes(lake):
    return lake.order_lines.read().select("order_item_id", "event_id", "outcome")


def test_upsert_evaluates_each_event_once(spark, lake):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    overwrite_order_lines(
        make_df(spark, [line("e0", order_item_id=1)]), lake.order_lines
    )
    events_df = make_df(
        spark,
        [
            line(f"e{i}", order_item_id=item_id)
            for i, item_id in enumerate((1, 2, 2, 3), 1)
        ],
    )
    upsert_order_lines(
        events_df.mapInArrow(count_rows, events_df.schema), lake.order_lines
    )
    assert_rows_equal(
        read_outcomes(lake),
        [(1, "e1", "updated"), (2, "e3", "inserted"), (3, "e4", "inserted")],
    )
    assert row_counter.value == 4


def test_upsert_handles_null_ids_duplicates_and_empty_batches(spark, lake):
    history_df = make_df(
        spark,
        [
            line("h1", order_item_id=1),
            line("h2", order_item_id=2),
            line("h3", order_item_id=3),
        ],
    )
    bronze_rows = [
        line("h1", order_item_id=9, event_time=timestamp_at(5)),
        line("newer", order_item_id=2, event_time=timestamp_at(1)),
        line("newer", order_item_id=2, event_time=timestamp_at(1)),
        line("timeless", order_item_id=3, event_time=None),
        line(None, order_item_id=4),
        line(None, order_item_id=5, ingestion_time=timestamp_at(1)),
        line("lineless"),
        line("lineless", order_item_id=6, ingestion_time=timestamp_at(1)),
        line("invalid", order_item_id=7, sales=0.0),
    ]
    overwrite_order_lines(history_df, lake.order_lines)
    for batch in (bronze_rows, []):
        upsert_order_lines(
            get_new_events(make_df(spark, batch), history_df), lake.order_lines
        )
        assert_rows_equal(
            read_outcomes(lake),
            [
                (1, "h1", "unchanged"),
                (2, "newer", "updated"),
                (3, "h3", "unchanged"),
                (4, None, "inserted"),
            ],
        )
