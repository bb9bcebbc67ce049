"""Replay a stored table into a stream in its original arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.location import Location


def split_into_batches(
    df: DataFrame, order_by: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into about ``num_batches`` similarly sized, consecutive ranges of ``order_by``.

    Rows with the same ``order_by`` value stay in the same batch; nulls go in the last batch.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    quantile_values = (
        df.agg(F.percentile_approx(order_by, quantiles)).first()[0]
        if quantiles
        else None
    )
    boundaries = sorted(set(quantile_values or ()))
    batches, above_lower_bound = [], F.lit(True)
    for boundary in boundaries:
        batches.append(df.filter(above_lower_bound & (order_by <= boundary)))
        above_lower_bound = order_by > boundary
    return [*batches, df.filter(above_lower_bound | order_by.isNull())]


def replay_batches(
    df: DataFrame, target: Location, order_by: Column, num_batches: int
) -> Iterator[int]:
    """Append each batch to ``target`` and yield its index, so the caller can run streams between batches."""
    for batch_index, batch_df in enumerate(
        split_into_batches(df, order_by, num_batches)
    ):
        batch_df.write.mode("append").parquet(target.uri)
        yield batch_index
