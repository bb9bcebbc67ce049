"""A large table keyed by an increasing id, where upsert cost scales with batch size rather than table size."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.generations import (
    GENERATION,
    Generations,
    generation_of,
    partition_of,
)
from orderlake.sources.location import Location

IDS_PER_RANGE = 1 << 22
COMPACT_AFTER_GENERATIONS = 16

# Range numbers wrap around to cap the partition count when ids are sparse.
_MAX_RANGES = 4096
_RANGE_COLUMN = "id_range"


class RangedTable:
    """A merge-on-read table partitioned by ranges of ``key``, a non-null integer column.

    An upsert adds a generation to each affected range, and a read returns the latest row per key. A range
    that reaches ``fold_after`` generations is compacted into one, without reading any other range.
    """

    def __init__(
        self,
        root: Location,
        schema: str,
        key: str,
        ids_per_range: int = IDS_PER_RANGE,
        fold_after: int = COMPACT_AFTER_GENERATIONS,
    ):
        self.schema = schema
        self.key = key
        self.ids_per_range = ids_per_range
        self.fold_after = fold_after
        self.generations = Generations(root / "_ranges", [_RANGE_COLUMN])

    def exists(self) -> bool:
        return self.generations.latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write and unaffected by later writes."""
        return self._read(self._folders())

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the range partitions that cover the keys in ``df``."""
        partitions = {
            f"{_RANGE_COLUMN}={row[0]}"
            for row in df.select(self._range()).distinct().collect()
        }
        return self._read(
            [folder for folder in self._folders() if partition_of(folder) in partitions]
        )

    def replace(self, df: DataFrame) -> None:
        self._commit(df, replaced=self._folders())

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys."""
        self._commit(df)
        folders = self._folders()
        generation_counts = Counter(map(partition_of, folders))
        if to_compact := [
            folder
            for folder in folders
            if generation_counts[partition_of(folder)] >= self.fold_after
        ]:
            self._commit(self._read(to_compact), replaced=to_compact)

    def _range(self) -> Column:
        return F.expr(f"int(pmod({self.key} div {self.ids_per_range}, {_MAX_RANGES}))")

    def _folders(self) -> list[str]:
        return self.generations.folders(self.generations.latest())

    def _commit(self, df: DataFrame, replaced: Collection[str] = ()) -> None:
        generation = self.generations.unused_number()
        self.generations.write(
            df.withColumn(_RANGE_COLUMN, self._range()).hint(
                "rebalance", _RANGE_COLUMN
            ),
            generation,
        )
        self.generations.commit(generation, replaced)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        """Read the latest row per key, aggregating only the keys of delta generations to allow column pruning."""
        base_folders = {
            partition_of(folder): folder
            for folder in sorted(folders, key=generation_of, reverse=True)
        }
        schema = f"{self.schema}, {_RANGE_COLUMN} int"
        delta_folders = sorted({*folders} - {*base_folders.values()})
        df = self.generations.scan(folders, schema)
        if delta_folders:
            changes_df = self.generations.scan(delta_folders, schema)
            latest_df = changes_df.groupBy(F.col(self.key).alias("_changed")).agg(
                F.max(GENERATION).alias("_latest")
            )
            is_superseded = (F.col(self.key) == F.col("_changed")) & (
                F.col(GENERATION) < F.col("_latest")
            )
            df = df.join(latest_df, is_superseded, "left_anti")
        return df.drop(_RANGE_COLUMN, GENERATION)
