"""Tests for the first micro-batch of a silver stream started after a backfill or without its checkpoint."""

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.plans.backfill import merge_into_silver
from orderlake.streaming.runner import await_all
from orderlake.streaming.silver import start_silver
from orderlake.streaming.sinks import AppendSink
from tests.builders import timestamp_at, make_df, append_parquet_file, line
from tests.comparison import assert_rows_equal
from tests.test_layers import read_silver_sales
from tests.test_plans import get_query_plan

BACKLOG = [
    *(
        line(event_id, sales=9.0, ingestion_time=timestamp_at(1))
        for event_id in ("stored", "repeated", None, "")
    ),
    *(
        line(event_id, sales=2.0)
        for event_id in ("stored", "repeated", "repeated", "single", None, "")
    ),
    line("invalid", customer_id=None),
]
EXPECTED_ROWS_WITH_ID = [
    ("stored", 1.0),
    ("only stored", 1.0),
    ("repeated", 2.0),
    ("single", 2.0),
    ("", 2.0),
]


def backfill(lake, *extra_ids):
    lines = [
        line(event_id, sales=1.0) for event_id in ("stored", "only stored", *extra_ids)
    ]
    merge_into_silver(make_df(lake.spark, lines), lake)


def test_backlog_updates_state_once_without_joining_silver(lake, monkeypatch):
    plans, original_add_new = [], AppendSink.add_new

    def spy_add_new(sink, new_df, batch_id):
        plans.append(get_query_plan(new_df))
        original_add_new(sink, new_df, batch_id)

    monkeypatch.setattr(AppendSink, "add_new", spy_add_new)
    backfill(lake)
    append_parquet_file(lake.bronze, BACKLOG)
    stream = start_silver(lake)
    await_all([stream])

    assert_rows_equal(read_silver_sales(lake), [*EXPECTED_ROWS_WITH_ID, (None, 2.0)])
    assert (
        sum(
            state.numRowsUpdated
            for batch in stream.recentProgress
            for state in batch.stateOperators
        )
        == 6
    )
    (plan,) = plans
    assert "Scan parquet" not in plan


def test_batch_planned_before_backfill_skips_backfilled_events(lake, monkeypatch):
    def fail_before_write(*_):
        raise OSError("stopped before writing")

    append_parquet_file(lake.bronze, BACKLOG)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before writing"
    ):
        patch.setattr(AppendSink, "add_new", fail_before_write)
        await_all([start_silver(lake)])
    backfill(lake, None)
    await_all([start_silver(lake)])
    assert_rows_equal(read_silver_sales(lake), [*EXPECTED_ROWS_WITH_ID, (None, 1.0)])


def test_existing_ids_are_deduplicated_after_empty_first_batch(lake):
    backfill(lake, None)
    for batch in ([], BACKLOG):
        append_parquet_file(lake.bronze, batch)
        await_all([start_silver(lake)])
    assert_rows_equal(read_silver_sales(lake), [*EXPECTED_ROWS_WITH_ID, (None, 1.0)])
