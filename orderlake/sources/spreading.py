"""Increase parallelism for input that is small on disk but expensive to parse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlake.sources.location import Location

SPLIT_BYTES = 128 * 1024 * 1024


def repartition_if_small(
    df: DataFrame, key: Sequence[str], source: Location, input_files: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` across all cores if scanning ``source`` would use fewer than half of them.

    Shuffling a row is much cheaper than parsing it. Larger input keeps its existing partitioning.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < len(input_files) < parallelism / 2
        and source.size() < SPLIT_BYTES * parallelism / 2
    )
    return df.repartition(parallelism, *key) if is_small else df
