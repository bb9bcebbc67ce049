"""DataFrame utilities shared by several operators. They use only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import scratch_path

MAX_BROADCAST_ROWS = 20_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    """Count the words in the ``text`` column, delimited by ASCII whitespace."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared scratch directory, so that it survives executor loss."""
    path = scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if it has few rows. Larger ones rely on a shuffle and Spark's skew handling."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def prepare_skew_join_lookup(lookup: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table with one row per key for a join against data with hot keys.

    Joining directly to an aggregate reuses its partitions, which Spark cannot split for skew. A checkpoint avoids this.
    """
    checkpointed = checkpoint_to_parquet(lookup)
    return broadcast_if_small(checkpointed, checkpointed.count())


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    value_cols: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``value_cols``, grouped by ``within``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly regardless of group
    boundaries. Each partition is summed independently, and only one subtotal per partition and group is propagated.
    """
    partitioned = checkpoint_to_parquet(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # Struct fields are compared null-safely, so a null key forms a group like any other.
    partitioned = partitioned.withColumn("_stretch", F.struct(*within, "_range")).drop(
        "_range"
    )

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    subtotal_window = Window.partitionBy(
        *(f"_stretch.{name}" for name in within)
    ).orderBy("_stretch._range")
    subtotals = partitioned.groupBy("_stretch").agg(
        *(F.sum(value).alias(name) for name, value in value_cols.items())
    )
    offsets = F.struct(
        *(
            sum_preceding(F.col(name), subtotal_window).alias(name)
            for name in value_cols
        )
    )
    local_window = Window.partitionBy("_stretch").orderBy(*order_by)
    return (
        partitioned.join(
            subtotals.select("_stretch", offsets.alias("_carried")), "_stretch"
        )
        .withColumns(
            {
                name: F.col("_carried")[name] + sum_preceding(value, local_window)
                for name, value in value_cols.items()
            }
        )
        .drop("_stretch", "_carried")
    )
