import pytest
from pyspark.sql import functions as F

from orderlake.operators.keyed import (
    null_safe_anti_join,
    first_per_key,
    join_lookup,
    last_per_key,
    split_by_key_uniqueness,
)
from orderlake.session import overriding
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.test_plans import get_query_plan

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_first_and_last_per_key_select_entire_rows_and_group_null_keys(spark):
    df = make_df(
        spark,
        [
            ("late", "a", 2),
            (None, "a", 1),
            ("unranked", None, None),
            ("ranked", None, 0),
        ],
        "note string, name string, rank int",
    )
    assert_rows_equal(
        first_per_key(df, ["name"], F.struct("rank")),
        [(None, "a", 1), ("unranked", None, None)],
    )
    assert_rows_equal(
        last_per_key(df, ["name"], F.struct("rank")),
        [("late", "a", 2), ("ranked", None, 0)],
    )


def test_null_safe_anti_join_treats_null_keys_as_equal(spark):
    df, existing_df = (
        make_df(spark, names, "name string")
        for names in ([("a",), ("",), (None,)], [("a",), (None,)])
    )
    assert_rows_equal(null_safe_anti_join(df, existing_df, ["name"]), [("",)])


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_join_lookup_result_does_not_depend_on_broadcast_threshold(
    spark, broadcast_bytes
):
    df = make_df(
        spark, [("hot",)] * 5 + [(None,)] * 3 + [("cold",), ("unknown",)], "name string"
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), (None, 2), ("cold", 3), ("unused", 4)],
        "name string, number int",
    )
    joined_df = join_lookup(df, lookup_df, ["name"], broadcast_bytes, hot_keys=1)
    assert_rows_equal(joined_df, [("hot", 1)] * 5 + [(None, 2)] * 3 + [("cold", 3)])


def test_join_lookup_avoids_hot_key_skew_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(24_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS name"
    )
    lookup_df = spark.range(24_000).selectExpr("id AS name", "id AS number")
    with overriding(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = join_lookup(skewed_df, lookup_df, ["name"], broadcast_bytes=1000)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 3_000


def test_rows_with_unique_keys_are_separated_without_shuffle(spark):
    df = make_df(spark, [(1,), (2,), (2,), (3,), (None,), (None,), (5,)], "number int")
    unique_df, duplicates_df = split_by_key_uniqueness(
        df, ["number"], df, make_df(spark, [(3,), (4,)], "number bigint")
    )
    assert_rows_equal(unique_df, [(1,), (5,)])
    assert_rows_equal(duplicates_df, [(2,), (2,), (3,), (None,), (None,)])
    assert "hashpartitioning" not in get_query_plan(unique_df)
