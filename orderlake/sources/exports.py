"""Read order exports as one row per record: ``file_name``, ``record_no`` and ``record_bytes``.

An export location is a CSV file, a directory of CSV files or, if its name ends in ``.parquet``,
an archive of previously extracted records.
"""

from pyspark.sql import DataFrame

from orderlake.schema import RECORD_SCHEMA
from orderlake.session import listing_settings, overriding
from orderlake.sources.csv_records import (
    CsvContent,
    pin_split_size,
    with_line_locations,
    parse_csv_content,
)
from orderlake.sources.file_streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
)
from orderlake.sources.location import Location
from orderlake.sources.spreading import repartition_if_small

_RECORD_KEY = ("file_name", "record_no")


class Exports:
    """Batch and streaming reader for the exports at one location."""

    def __init__(self, location: Location):
        self.location = location
        self._is_archive = location.uri.endswith(".parquet")

    def content(self) -> CsvContent:
        """Read the content of all files currently at the location."""
        raw_df = self._scan()
        if self._is_archive:
            return CsvContent(
                repartition_if_small(
                    raw_df, _RECORD_KEY, self.location, raw_df.inputFiles()
                ),
                headers=raw_df,
            )
        pin_split_size(self.location.spark)
        return parse_csv_content(with_line_locations(raw_df))

    def records(self) -> DataFrame:
        """Return the complete records from all files currently at the location."""
        return self.content().records

    def stream(self, trigger: TriggerConfig) -> DataFrame:
        """Stream the content of incoming files. Pass each micro-batch to ``content_of``.

        An export must arrive atomically, as one CSV file or as archive files that appear together.
        Archives therefore ignore ``files_per_batch``.
        """
        reader = self.location.spark.readStream
        if not self._is_archive:
            return with_line_locations(
                read_file_stream(
                    reader.format("text").option("lineSep", "\n"),
                    self.location,
                    trigger,
                )
            )
        records_df = read_file_stream(
            reader.format("parquet").schema(RECORD_SCHEMA), self.location, AVAILABLE_NOW
        )
        return (
            records_df
            if trigger.interval
            else repartition_if_small(
                records_df, _RECORD_KEY, self.location, self._scan().inputFiles()
            )
        )

    def content_of(self, batch_df: DataFrame) -> CsvContent:
        """Return the parsed content of one micro-batch from ``stream``."""
        return (
            CsvContent(batch_df, headers=batch_df)
            if self._is_archive
            else parse_csv_content(batch_df)
        )

    def _scan(self) -> DataFrame:
        reader = self.location.spark.read
        if self._is_archive:
            return reader.schema(RECORD_SCHEMA).parquet(self.location.uri)
        with overriding(self.location.spark, listing_settings(self.location.spark)):
            return reader.text(self.location.uri, lineSep="\n")
