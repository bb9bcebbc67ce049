"""File-backed storage for a corpus as a single sequence of token ids, with random access to individual tokens.

::

    segments/   Parquet. Each row holds whole documents, about ``SEGMENT_TOKENS`` ids, as directly addressable codes.
                Columns: ``part``, ``offset`` within that part, ``n_tokens``, ``doc_ids``, ``lengths`` and ``levels``.
    parts/      Parquet. The global start offset of each ``part`` (one Spark partition). Written last.

Spark writes both datasets, so a store works on any file system and retried tasks leave no partial output.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm import addressable_codes
from orderlake.llm.addressable_codes import Level
from orderlake.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    slice_by_size,
)
from orderlake.llm.frames import broadcast_if_small
from orderlake.llm.texts import text_slices, sanitised_text
from orderlake.llm.tokens import SLICE_BYTES, TextEncoder

SEGMENT_TOKENS = 65_536

_LEVEL_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "chunks": pa.binary(),
        "continues": pa.binary(),
        "ranks": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "levels": pa.list_(_LEVEL_TYPE),
    }
)
# The encoded ids are already compressed, and small row groups keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.enable.dictionary": "false",
}


def _encode_segments(
    encoder: TextEncoder, segment_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for docs in (
        batch[span]
        for batch in batches
        for span in text_slices(batch["text"], SLICE_BYTES)
    ):
        ids, segments = encoder.encode(docs["text"]), []
        lengths = pc.list_value_length(ids).to_numpy()
        for span in slice_by_size(lengths, segment_tokens):
            values = flatten_lists(ids[span])
            levels = [level._asdict() for level in addressable_codes.encode(values)]
            fields = (
                docs["part"][0],
                offset,
                len(values),
                docs["doc_id"][span].to_pylist(),
                lengths[span],
                levels,
            )
            segments.append(dict(zip(_SEGMENT_SCHEMA.names, fields)))
            offset += len(values)
        yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)


def _deserialise_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Level]]]:
    for batch in batches:
        for row in range(len(batch)):
            (segment,) = batch.slice(row, 1).to_pylist()
            yield segment, [Level(**level) for level in segment["levels"]]


class TokenStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored_segments(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
            f"{self.path}/segments"
        )

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> "TokenStore":
        """Encode and write ``(doc_id, text)`` rows in ascending id order. The path must not already contain a store.

        Null text is treated as empty and yields only the end token. Rows with duplicate ids are all kept and
        ordered by text, and null ids sort last. Empty input produces an empty store.
        """
        id_order = F.asc_nulls_last("doc_id")
        (
            docs.select(F.col("doc_id").cast("long"), sanitised_text().alias("text"))
            .repartitionByRange(id_order)
            .sortWithinPartitions(id_order, "text")
            .withColumn("part", F.spark_partition_id())
            .mapInArrow(
                partial(_encode_segments, encoder, segment_tokens),
                from_arrow_schema(_SEGMENT_SCHEMA),
            )
            .write.options(**_PARQUET_OPTIONS)
            .parquet(f"{self.path}/segments")
        )
        sizes = (
            self._stored_segments().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        # There is only one row per written partition, so a single-partition window is safe.
        ends = F.sum("size").over(
            Window.partitionBy(F.col("part").isNull()).orderBy("part")
        )
        sizes.select("part", (ends - F.col("size")).alias("part_start")).write.parquet(
            f"{self.path}/parts"
        )
        return self

    def segments(self) -> DataFrame:
        """Return the segments with their global ``start`` offsets."""
        parts = self.spark.read.parquet(f"{self.path}/parts")
        joined = self._stored_segments().join(
            broadcast_if_small(parts, parts.count()), "part"
        )
        return joined.withColumn("start", F.col("part_start") + F.col("offset")).drop(
            "part", "part_start", "offset"
        )

    def documents(
        self,
        column_ddl: str = "token_ids array<int>",
        transform: Callable[[pa.ListArray], pa.Array] = lambda ids: ids,
    ) -> DataFrame:
        """Read the documents as ``doc_id, start, n_tokens, token_ids``.

        To return a derived column instead of the token ids, pass a ``transform`` and its output ``column_ddl``.
        """

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, levels in _deserialise_segments(batches):
                offsets = sizes_to_offsets(segment["lengths"])
                ids = to_list_array(
                    addressable_codes.decode(levels, segment["n_tokens"]).astype(
                        np.int32
                    ),
                    offsets,
                )
                doc_ids = pa.array(segment["doc_ids"], pa.int64())
                starts = segment["start"] + offsets[:-1]
                names = ["doc_id", "start", "n_tokens", column_ddl.split()[0]]
                yield pa.record_batch(
                    [doc_ids, starts, np.diff(offsets), transform(ids)], names
                )

        return self.segments().mapInArrow(
            decode_documents, f"doc_id long, start long, n_tokens long, {column_ddl}"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct, in-range ``position`` by random access."""

        def decode_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, levels in _deserialise_segments(batches):
                requested = np.array(segment["positions"], np.int64)
                ids = addressable_codes.decode_at(levels, requested - segment["start"])
                yield pa.record_batch(
                    {"position": requested, "token_id": ids.astype(np.int32)}
                )

        # Bucket positions and segments into fixed-size pages to turn the range join into an equi-join.
        segments = self.segments()
        last_pos = F.col("start") + F.col("n_tokens") - 1
        pages = F.explode(
            F.sequence(
                F.floor(F.col("start") / SEGMENT_TOKENS),
                F.floor(last_pos / SEGMENT_TOKENS),
            )
        )
        lookups = (
            positions.select(
                F.col("position").cast("long"),
                F.floor(F.col("position") / SEGMENT_TOKENS).alias("page"),
            )
            .distinct()
            .join(segments.select("start", "n_tokens", pages.alias("page")), "page")
            .filter(F.col("position").between(F.col("start"), last_pos))
            .groupBy("start")
            .agg(F.collect_list("position").alias("positions"))
        )
        return (
            segments.select("start", "levels")
            .join(lookups, "start")
            .mapInArrow(decode_tokens, "position long, token_id int")
        )
