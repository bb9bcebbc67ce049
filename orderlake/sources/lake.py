"""Storage layout of the tables, checkpoints and models under the lake root."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.refine import EVENT_KEY, LINE_KEY
from orderlake.operators.summaries import GOLD_SUMMARIES, Summary
from orderlake.schema import BRONZE_SCHEMA, LINE_SCHEMA, SILVER_SCHEMA
from orderlake.sources.dated import DatePartitionedTable
from orderlake.sources.file_streams import AVAILABLE_NOW, read_parquet_stream
from orderlake.sources.location import Location
from orderlake.sources.ranged import RangedTable
from orderlake.sources.versions import VersionedTable, superseded_paths

ORDER_TABLE = "orders"
SERVED_TABLES = (*(summary.name for summary in GOLD_SUMMARIES), ORDER_TABLE)


class Lake:
    """Provides access to the tables under a root, which may be any Hadoop file system URI.

    ``bronze`` and ``silver`` point a layer at an existing external Parquet table, so downstream
    layers can be built without copying it. ``checkpoints`` names the streaming checkpoint directory
    under the root; changing it restarts all streams from scratch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bronze: str | None = None,
        silver: str | None = None,
        checkpoints: str = "checkpoints",
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.bronze = Location(spark, bronze) if bronze else self.root / "bronze/orders"
        silver_root = Location(spark, silver) if silver else self.root / "silver/orders"
        self.silver = DatePartitionedTable(silver_root, SILVER_SCHEMA, EVENT_KEY)
        self.order_lines = RangedTable(
            self.root / "gold/order_lines", f"{LINE_SCHEMA}, outcome string", *LINE_KEY
        )
        self.model = self.root / "models/sales"
        self._checkpoints = self.root / checkpoints

    def read_bronze(self) -> DataFrame:
        """Read all committed bronze rows."""
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(self.bronze.uri)

    def stream_bronze(self) -> DataFrame:
        """Stream committed bronze rows. Each micro-batch reads whole commits, so duplicate events arrive in order."""
        return read_parquet_stream(self.bronze, BRONZE_SCHEMA, AVAILABLE_NOW)

    def gold(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        """Return a gold table, served as plain Parquet at ``gold/<name>`` (on demand unless in ``SERVED_TABLES``)."""
        versions_root = self.root / "gold/_versions" / name
        served_path = self.root / "gold" / name
        return VersionedTable(
            versions_root,
            key,
            served_at=served_path,
            always_served=name in SERVED_TABLES,
        )

    def summary(self, summary: Summary) -> VersionedTable:
        return self.gold(summary.name, summary.key)

    def read_summary(self, summary: Summary) -> DataFrame:
        """Read a summary's latest snapshot, including ``processed_time``. The result is empty until data arrives."""
        table = self.summary(summary)
        return (
            table.read()
            if table.exists()
            else summary.compute(self.spark.read.schema(SILVER_SCHEMA).parquet())
        )

    def report(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        """Return an operational report table, such as the log of skipped files."""
        return VersionedTable(self.root / "reports" / name, key)

    def quarantine(self, name: str) -> Location:
        return self.root / "quarantine" / name

    def superseded(self) -> Iterator[str]:
        """Yield the paths that new reads no longer use, which an administrator may delete."""
        for prefix in ("gold/_versions", "models", "quarantine", "reports"):
            yield from superseded_paths(self.root / prefix)
        yield from self.order_lines.generations.superseded()
        yield from self.silver.superseded()

    def checkpoint(self, name: str) -> Location:
        return self._checkpoints / name
