from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.functions.dates import utc_date, utc_hour, with_calendar_features
from orderlake.functions.values import all_finite, cast_text
from tests import plain_python
from tests.builders import INFINITY, NAN, BASE_DATE, timestamp_at, date_at, make_df
from tests.comparison import assert_rows_equal, collect_rows

EXPECTED_PARSED_VALUES = {
    "int": {
        "3": 3,
        "2.0": 2,
        "-7.000": -7,
        "007": 7,
        "2147483647": 2147483647,
        "-0.0": 0,
    },
    "bigint": {"3000000000": 3000000000, "9007199254740993.0": 9007199254740993},
    "float": {
        "-12.5": -12.5,
        "3": 3.0,
        "327.99": 327.989990234375,
        "0.004": 0.004000000189989805,
    },
    "date": {
        "1/31/2018 22:56": date(2018, 1, 31),
        "02/29/2024": date(2024, 2, 29),
        "2018-01-31": date(2018, 1, 31),
        "2018-01-31 23:59:59": date(2018, 1, 31),
        "1/1/1970 0:00": date(1970, 1, 1),
    },
    "timestamp": {
        "2025-04-15T23:30:00": datetime(2025, 4, 15, 23, 30),
        "2025-04-15T23:30:00.000123Z": datetime(2025, 4, 15, 23, 30, 0, 123),
        "2025-04-16T01:30:00.5+02:00": datetime(2025, 4, 15, 23, 30, 0, 500000),
    },
}
INVALID_INPUTS = {
    "int": ["2.5", "3000000000", "two", " 3", "3\n", "1e3", "0x10", "٣", "", "NaN"],
    "bigint": ["9223372036854775808", "1,001"],
    "float": [
        *"12,50 NaN Infinity inf 1e39 12E2 1.0E7 1f 1d 0x1p3 - .".split(),
        " 1",
        "9" * 40,
    ],
    "date": [
        "2/30/2025 1:00",
        "31/1/2018",
        "2025",
        "2025-1-5",
        "1/1/25",
        "2018-01-31T00:00:00",
        "pending",
        "",
    ],
    "timestamp": [
        "2025-04-15",
        "2025-04-15 10:00:00",
        "2025-04-15T25:00:00",
        "2025-04-15T10:00:00 UTC",
        "unset",
    ],
}


def parse_values(spark, texts, field_type):
    df = make_df(spark, [(text,) for text in texts], "raw string")
    return dict(collect_rows(df.select("raw", cast_text(df.raw, field_type))))


@pytest.mark.parametrize("field_type", EXPECTED_PARSED_VALUES)
def test_cast_text_parses_valid_input_and_returns_null_otherwise(spark, field_type):
    expected = {
        **EXPECTED_PARSED_VALUES[field_type],
        **dict.fromkeys([*INVALID_INPUTS[field_type], None]),
    }
    assert parse_values(spark, expected, field_type) == expected


NEAR_VALID_INPUTS = st.one_of(
    st.text("0123456789.+-e ", max_size=8),
    st.from_regex(
        r"[01]?[0-9]/[0-3]?[0-9]/[12][0-9]{3}( [0-9]{1,2}(:[0-9]{2})?)?", fullmatch=True
    ),
    st.from_regex(
        r"[12][0-9]{3}-[01][0-9]-[0-3][0-9](T[01][0-9]:[0-6][0-9]:[0-5]0(Z|-03:30)?)?",
        fullmatch=True,
    ),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(NEAR_VALID_INPUTS, min_size=60, max_size=80))
def test_cast_text_matches_standard_library(spark, texts):
    for field_type in EXPECTED_PARSED_VALUES:
        assert parse_values(spark, texts, field_type) == {
            text: plain_python.parse_value(text, field_type) for text in texts
        }


def test_cast_text_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="decimal"):
        parse_values(spark, ["1"], "decimal")


def test_all_finite_is_never_null(spark):
    df = make_df(
        spark, [(1.0,), (NAN,), (INFINITY,), (-INFINITY,), (None,)], "amount float"
    )
    assert collect_rows(df.select(all_finite("amount"))) == [
        (True,),
        (False,),
        (False,),
        (False,),
        (False,),
    ]


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        (timestamp_at(23.99),),
        (datetime.fromisoformat("1969-12-31T23:59:59.999999Z"),),
        (None,),
    ]
    assert_rows_equal(
        make_df(spark, timestamps, "moment timestamp").select(
            utc_date("moment"), utc_hour("moment")
        ),
        [
            (BASE_DATE, datetime(2024, 1, 7, 23)),
            (date(1969, 12, 31), datetime(1969, 12, 31, 23)),
            (None, None),
        ],
    )


def test_week_starts_on_sunday(spark):
    dates_df = make_df(spark, [(BASE_DATE,), (date_at(27),)], "order_date date")
    assert_rows_equal(
        with_calendar_features(dates_df), [(BASE_DATE, 1, 1), (date_at(27), 2, 7)]
    )
