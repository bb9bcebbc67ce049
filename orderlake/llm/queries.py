"""Corpus operators exposed as ``(spark, data_dir)`` functions over a directory of ``<name>.parquet`` tables.

=================  ============================================================
``documents``      ``doc_id, text, lang, source, n_chars``
``labels``         ``doc_id, quality, toxic``, each 0 or 1, for some documents
``embeddings``     ``vec_id, embedding``
``conversations``  ``conv_id, turn, role, text``
=================  ============================================================
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.attention import fit_quality_model
from orderlake.llm.chat import format_conversations
from orderlake.llm.frames import checkpoint_to_parquet, word_count
from orderlake.llm.mixing import allocate_copies
from orderlake.llm.neighbours import build_index
from orderlake.llm.outliers import apply_quality_rules
from orderlake.llm.packing import plan_batches
from orderlake.llm.repeats import find_repeats
from orderlake.llm.samples import held_out
from orderlake.llm.simhash import find_near_duplicates
from orderlake.llm.token_store import TokenStore
from orderlake.llm.tokens import TextEncoder
from orderlake.llm.toxicity import fit_toxicity_model
from orderlake.session import scratch_path
from orderlake.sources.location import Location
from orderlake.sources.spreading import repartition_if_small

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
QUERY_ID_MODULUS = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return repartition_if_small(
        docs,
        ["doc_id"],
        Location(spark, f"{data_dir}/documents.parquet"),
        docs.inputFiles(),
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one column of ``labels`` as ``(doc_id, label)``, excluding the held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _threshold_scores(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations that are not a prefix of a longer one, rendered as ChatML with assistant spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result and outlier check result for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = apply_quality_rules(_read_repartitioned_documents(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by Euclidean distance for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of each remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of the labels for evaluation."""
    model = fit_toxicity_model(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )
    return _threshold_scores(
        model.score(_read_repartitioned_documents(spark, data_dir)), TOXICITY_THRESHOLD
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a 150% mix, with source weights 3, 1, 2 and at most two epochs."""
    doc_sizes = checkpoint_to_parquet(
        _read_repartitioned_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    allocations = allocate_copies(doc_sizes, size=F.col("size"))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels for evaluation."""
    model = fit_quality_model(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )
    return _threshold_scores(
        model.score(_read_repartitioned_documents(spark, data_dir)), QUALITY_THRESHOLD
    )


def _checksums(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [zlib.crc32(document.values.to_numpy().astype("<u4")) for document in ids],
        pa.int64(),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read the files back and return each document's location, length and CRC-32."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    return store.write(
        read_table(spark, data_dir, "documents"), TextEncoder()
    ).documents("ids_crc32 long", _checksums)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicates(
        _read_repartitioned_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of at most 4,096 tokens and return each sequence's bucket, batch and slot."""
    docs = _read_repartitioned_documents(spark, data_dir)
    return plan_batches(
        docs.select("doc_id", TextEncoder().token_count().alias("n_tokens"))
    )
