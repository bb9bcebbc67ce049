"""Publish order events to the topic."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.operators.events import encode_events, add_event_metadata
from orderlake.operators.exports import (
    find_malformed_records,
    inspect_files,
    order_lines,
)
from orderlake.session import materialize
from orderlake.sources.appended import AppendTable
from orderlake.sources.csv_records import BROKEN_LINE_SCHEMA, CsvContent
from orderlake.sources.exports import Exports
from orderlake.sources.lake import Lake
from orderlake.sources.topics import Topic
from orderlake.sources.versions import VersionedTable

log = logging.getLogger(__name__)

SKIPPED_FILES = "skipped_files"


def publish_exports(exports: Exports, topic: Topic, lake: Lake) -> None:
    """Publish every complete data record in the exports as a new event, keyed by customer.

    Records are not validated, and publishing the same exports again creates new events. Input that cannot be
    published is reported in the lake; see ``read_export_lines``.
    """
    topic.publish(
        encode_events(
            add_event_metadata(read_export_lines(exports, lake), uuid.uuid4())
        )
    )


def read_export_lines(exports: Exports, lake: Lake) -> DataFrame:
    """Return typed order lines from the accepted export files.

    Files with missing headers are first listed in the ``skipped_files`` report, and lines corrupted by
    malformed quoting are quarantined.
    """
    content = exports.content()
    files = inspect_files(content.headers)
    _report_skipped(files, lake.report(SKIPPED_FILES))
    quarantine_broken_lines(content, files, lake)
    return order_lines(content.records, files)


def _report_skipped(files: DataFrame, table: VersionedTable) -> None:
    """Record the rejected files and their missing headers, logging a warning if there are any."""
    rejected_files = files.filter("NOT accepted").select("file_name", "missing_headers")
    observation = Observation()
    table.replace(rejected_files.observe(observation, F.count("*").alias("files")))
    if count := observation.get["files"]:
        log.warning(
            "Skipped %d export files that lack headers; they are listed in %s",
            count,
            table.root.uri,
        )


def broken_lines_table(lake: Lake) -> AppendTable:
    """Return the quarantine table of raw lines from accepted exports that are not part of a complete record."""
    return AppendTable(
        lake.quarantine("broken_lines"),
        BROKEN_LINE_SCHEMA,
        ["file_name", "line_no", "line_bytes"],
    )


def quarantine_broken_lines(content: CsvContent, files: DataFrame, lake: Lake) -> None:
    """Quarantine the incomplete trailing lines of truncated files and lines corrupted by a stray quote."""
    if content.broken is None:
        return
    broken_lines = content.broken.join(
        files.filter("accepted"), "file_name", "left_semi"
    )
    table = broken_lines_table(lake)
    # Materialize for reuse by the count and the write. Rebalance to avoid writing one small file per split.
    broken_lines = materialize(broken_lines.hint("rebalance", "file_name"))
    if count := broken_lines.count():
        table.append_missing(broken_lines)
        log.warning(
            "%d export lines follow an unclosed or stray quote; they are kept in %s",
            count,
            table.root.uri,
        )


def quarantine_faulty_records(
    records: DataFrame, files: DataFrame, lake: Lake
) -> VersionedTable:
    """Quarantine records that would lose data when cast to the schema, preserving their original bytes."""
    table = VersionedTable(lake.quarantine("export_records"))
    table.replace(find_malformed_records(records, files))
    return table


def republish(events: DataFrame, topic: Topic) -> None:
    """Republish stored events with their original ids and timestamps."""
    topic.publish(encode_events(events))
