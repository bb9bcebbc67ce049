"""Parse CSV text lines into numbered records, for files of any size.

Spark's CSV source applies one header to all files, and newlines in quoted fields force it to read
each file in a single task. This module instead reads files as text in regular splits, using two scans:

1. A split's initial quote state is unknown, so the task that reads it summarises it for both states and extracts
   headers and fragments (the lines of multiline records). The summaries, one row per split, then determine each
   split's actual state and record offset. Only the extracted lines are shuffled for reassembly.
2. Single-line records, the vast majority, pass directly from the scan to the consumer.

A quoted field that extends far into the next split requires an extra scan to extract that split's fragments.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.csv_cells import (
    EXPORT_ENCODING,
    ends_inside_quotes,
    has_valid_quoting,
)
from orderlake.operators.keyed import null_safe_join
from orderlake.session import default_partitions, materialize
from orderlake.sources import csv_splits

# Larger records are assumed to result from a stray quote and are reported instead of assembled in one task.
MAX_RECORD_BYTES = 64 * 1024 * 1024
BROKEN_LINE_SCHEMA = "file_name string, record_no bigint, line_no bigint, line_bytes binary, fault string"

# Maximum number of split start states to broadcast. They take 41 bytes each and together cover over 100 TB of text.
_BROADCAST_SPLITS = 1_000_000
_RECORD_KEY = ["file_name", "record_no"]
_IS_UNRESOLVED = "quoted_lines IS NULL"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


class CsvContent(NamedTuple):
    """The records, headers and malformed lines of a set of CSV files.

    ``records`` has ``file_name``, ``record_no`` and ``record_bytes``. ``headers`` gives cheap access to record 0.

    ``broken`` holds the lines of malformed records, with their ``line_no`` in the file, ``line_bytes`` and ``fault``:
    ``unclosed_quote`` if a quote is still open at the end of the file, or ``stray_quote`` if one merged unrelated lines.
    """

    records: DataFrame
    headers: DataFrame
    broken: DataFrame | None = None


def pin_split_size(spark: SparkSession) -> None:
    """Pin the minimum partition count so that every scan uses the same split boundaries.

    By default, Spark sizes small splits by the number of cores currently available.
    """
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, default_partitions(spark))


def with_line_locations(text: DataFrame) -> DataFrame:
    """Return each line of a text source as bytes, with its file path and split start offset."""
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").cast("binary").alias("line"),
    )


def parse_csv_content(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> CsvContent:
    """Assemble records from the output of ``with_line_locations``.

    Lines must be in read order, with the same split boundaries on every scan.
    """
    quote_state_df = _with_quote_state(lines)
    summaries = materialize(
        quote_state_df.mapInArrow(csv_splits.summarise, csv_splits.SUMMARY_SCHEMA)
    )
    starts = materialize(
        _compute_split_start_states(summaries.filter("lines IS NOT NULL"))
    )
    split_count, unresolved_count = starts.selectExpr(
        "count(*)", f"count_if({_IS_UNRESOLVED})"
    ).first()
    if split_count <= _BROADCAST_SPLITS:
        starts = F.broadcast(starts)
        lines_with_starts_df = quote_state_df.join(starts, "split", "left")
    else:
        indexed_df = quote_state_df.withColumn(
            "order", F.monotonically_increasing_id()
        ).repartition("split")
        lines_with_starts_df = (
            indexed_df.join(starts, "split", "left")
            .sortWithinPartitions("split", "order")
            .drop("order")
        )

    fragments_df = _resolve_fragments(summaries, starts)
    if unresolved_count:
        rescanned_df = lines_with_starts_df.filter(_IS_UNRESOLVED).mapInArrow(
            csv_splits.headers_and_pieces, csv_splits.FRAGMENT_SCHEMA
        )
        fragments_df = fragments_df.unionByName(materialize(rescanned_df))
    assembled_df = materialize(_assemble_records(fragments_df, max_record_bytes))
    valid_df = assembled_df.filter("fault IS NULL")
    single_line_df = lines_with_starts_df.drop(
        "quoted_lines", "record_shift"
    ).mapInArrow(csv_splits.whole_lines, csv_splits.COMPLETE_RECORD_SCHEMA)
    malformed_df = fragments_df.join(
        assembled_df.filter("fault IS NOT NULL").drop("line"), _RECORD_KEY
    )
    return CsvContent(
        records=_as_records(single_line_df).union(_as_records(valid_df)),
        headers=_as_records(assembled_df.filter("record_no = 0")),
        broken=malformed_df.select(
            *_RECORD_KEY, "line_no", F.col("line").alias("line_bytes"), "fault"
        ),
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add a split ID and flag whether each line ends inside quotes, for both possible initial states."""
    has_quote = F.contains("line", F.lit(b'"'))
    text = F.decode("line", EXPORT_ENCODING)
    return lines.withColumns(
        {
            "split": F.xxhash64("file_name", "split_start"),
            "from_plain": has_quote & ends_inside_quotes(text),
            "from_quoted": ~has_quote | ends_inside_quotes(F.concat(F.lit('"'), text)),
        }
    )


def _compute_split_start_states(summaries: DataFrame) -> DataFrame:
    """Compute each split's initial quote state and the number of lines and records that start before it.

    A split preserves, toggles or resets the quote state, so the state follows from the last reset and later toggles.

    Fragments flagged ``if_quoted`` apply to a split's first ``quoted_lines`` lines. The others apply after that, with
    record numbers offset by ``record_shift``. A null ``quoted_lines`` means the split must be rescanned for fragments.
    """
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    from_plain = F.col("from_plain")
    from_quoted = F.col("from_quoted")
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(from_plain == from_quoted, from_plain != flipped), ignorenulls=True
    ).over(file_window)

    def sum_preceding(column: Column) -> Column:
        return F.sum(column).over(file_window) - column

    return (
        summaries.withColumn(
            "flipped", F.count_if(from_plain & ~from_quoted).over(file_window) % 2 == 1
        )
        .withColumn("ends_quoted", F.coalesce(base_state, F.lit(False)) != flipped)
        .withColumn("begins_quoted", F.lag("ends_quoted", 1, False).over(file_window))
        .select(
            "split",
            "begins_quoted",
            sum_preceding(F.col("lines")).alias("lines_before"),
            sum_preceding(
                F.expr("if(begins_quoted, records_if_quoted, records_if_plain)")
            ).alias("records_before"),
            F.expr("if(begins_quoted, opening_lines, 0) AS quoted_lines"),
            F.expr(
                "if(begins_quoted, records_if_quoted - records_if_plain, 0) AS record_shift"
            ),
        )
    )


def _resolve_fragments(summaries: DataFrame, starts: DataFrame) -> DataFrame:
    """Select the fragments matching each split's actual initial state and renumber them relative to the file."""
    return (
        summaries.join(starts, "split")
        .filter("if_quoted = (line_no < quoted_lines)")
        .selectExpr(
            "file_name",
            "records_before + record_no + if(if_quoted, 0, record_shift) AS record_no",
            "line",
            "lines_before + line_no AS line_no",
            "ends_quoted",
        )
    )


def _assemble_records(fragments_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Combine fragments into one row per record, with either the full record in ``line`` or a ``fault``."""
    is_too_long = F.sum(F.length("line")) > max_record_bytes
    fault = F.when(F.every("ends_quoted"), "unclosed_quote").when(
        is_too_long, "stray_quote"
    )
    record_status_df = fragments_df.groupBy(*_RECORD_KEY).agg(fault.alias("fault"))
    sorted_lines = F.sort_array(
        F.collect_list(
            F.struct("line_no", F.decode("line", EXPORT_ENCODING).alias("text"))
        )
    )
    is_valid = (F.col("lines") == 1) | has_valid_quoting(F.col("text"))
    # A regular join would add null filters to one of the two uses of record_status_df, making Spark compute it twice.
    return (
        null_safe_join(
            fragments_df,
            record_status_df.filter("fault IS NOT NULL"),
            _RECORD_KEY,
            "left_anti",
        )
        .groupBy(F.struct(*_RECORD_KEY).alias("record"))
        .agg(
            F.array_join(sorted_lines["text"], "\n").alias("text"),
            F.count("*").alias("lines"),
        )
        .select("record.*", F.when(~is_valid, "stray_quote").alias("fault"), "text")
        .select(
            *_RECORD_KEY,
            "fault",
            F.when(F.isnull("fault"), F.encode("text", EXPORT_ENCODING)).alias("line"),
        )
        .unionByName(
            record_status_df.filter("fault IS NOT NULL"), allowMissingColumns=True
        )
    )


def _as_records(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *_RECORD_KEY,
        "if(endswith(line, X'0D'), substr(line, 1, length(line) - 1), line) record_bytes",
    )
