import random
from collections import Counter

from pyspark.sql import functions as F

from orderlake.llm.frames import (
    MAX_BROADCAST_ROWS,
    prepare_skew_join_lookup,
    with_prefix_sums,
)
from orderlake.llm.samples import SampleLimit, sample_labelled
from orderlake.session import overriding
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text


def test_prefix_sums_handle_group_spanning_multiple_partitions(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randint(0, 9))
        for position in range(2000)
    ]
    totals, expected = {}, []
    for group, position, amount in rows:
        expected.append((group, position, amount, totals.get(group, 0)))
        totals[group] = totals.get(group, 0) + amount
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "group string, place long, amount long"
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_prefix_sums(
            df, ["place"], {"before": F.col("amount")}, within=["group"]
        )
        assert len(result.inputFiles()) == 8
        assert_rows_equal(result, expected)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    skewed_df = spark.range(3 * MAX_BROADCAST_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with overriding(spark, settings):
        joined_df = skewed_df.join(
            prepare_skew_join_lookup(skewed_df.groupBy("key").count()), "key"
        )
        sizes = Counter(row["count"] for row in joined_df.collect())
    assert sizes == {1: 2 * MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS: MAX_BROADCAST_ROWS}
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_sample_respects_count_and_size_limits_without_truncating_text(spark):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(100)]
    labels_df = spark.createDataFrame(
        [(i, None if i % 2 else 1) for i in range(200)], "doc_id long, label int"
    )
    by_count = sample_labelled(
        documents(spark, rows), labels_df, SampleLimit(documents=20)
    ).collect()
    by_size = sample_labelled(
        documents(spark, rows), labels_df, SampleLimit(text_bytes=2000)
    ).collect()
    assert len(by_count) == 20 and all(
        row.doc_id % 2 == 0 and row.text == rows[row.doc_id][1] for row in by_count
    )
    assert 1500 < sum(len(row.text) for row in by_size) <= 2000 and set(by_size) < set(
        by_count
    )
