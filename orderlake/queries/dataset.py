"""Readers for the order tables in a data directory, each stored as ``<name>.parquet``.

==================  =====================================================
``order_export``    archived CSV exports, one row per record
``order_messages``  an archived topic, one row per message
``bronze_orders``   typed events, including invalid and duplicate rows
``silver_orders``   validated history, one row per event
==================  =====================================================
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import LINE_SCHEMA
from orderlake.session import scratch_path
from orderlake.sources.exports import Exports
from orderlake.sources.lake import Lake
from orderlake.sources.location import Location
from orderlake.sources.topics import FolderTopic


def _table(spark: SparkSession, data_dir: str, name: str) -> Location:
    location = Location(spark, str(data_dir)) / f"{name}.parquet"
    if not location.exists():
        raise FileNotFoundError(f"There is no table at {location.uri}")
    return location


def order_export(spark: SparkSession, data_dir: str) -> Exports:
    return Exports(_table(spark, data_dir, "order_export"))


def order_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(_table(spark, data_dir, "order_messages"))


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(
        _table(spark, data_dir, "bronze_orders").uri
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(
        _table(spark, data_dir, "silver_orders").uri
    )


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, scratch_path(spark, "lake"))


def create_lake_with_layer(
    spark: SparkSession, data_dir: str, layer: Literal["bronze", "silver"]
) -> Lake:
    """Create a lake whose ``layer`` is read in place from the matching table in ``data_dir``."""
    return Lake(
        spark,
        scratch_path(spark, "lake"),
        **{layer: _table(spark, data_dir, f"{layer}_orders").uri},
    )
