"""Tests for the key-hash prefilter that selects rows to shuffle. A one-word bitmap forces hash collisions."""

import pytest

from orderlake.operators import keyed
from orderlake.operators.refine import EVENT_KEY
from orderlake.streaming.first_copies import deduplicate_new_events, with_running_counts
from tests.builders import timestamp_at, make_df
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("words", [1, keyed.BITMAP_WORDS])
def test_backlog_keeps_only_earliest_record_of_each_new_event(
    spark, monkeypatch, words
):
    monkeypatch.setattr(keyed, "BITMAP_WORDS", words)
    ids = [None, *(f"e{n}" for n in range(39))]
    events = [
        *((key, timestamp_at(2)) for key in ids[::3]),
        *((key, timestamp_at(1)) for key in ids),
    ]
    events_df = make_df(spark, events, "event_id string, ingestion_time timestamp")
    seen_df, stored_df = (
        make_df(spark, [(key,) for key in keys], "event_id string")
        for keys in (ids[20:32], ids[28:])
    )
    batch_df = with_running_counts(
        events_df, events_df.select("event_id").union(seen_df), EVENT_KEY
    )
    assert_rows_equal(
        deduplicate_new_events(batch_df, stored_df),
        [(key, timestamp_at(1).replace(tzinfo=None)) for key in ids[:20]],
    )
