"""Pipeline from raw documents to training batches: quality filtering, two deduplication passes, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``orderlake.llm.queries``. All stages but the last preserve their input columns, and all accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.attention import fit_quality_model
from orderlake.llm.frames import checkpoint_to_parquet
from orderlake.llm.mixing import mix_sources
from orderlake.llm.packing import plan_batches
from orderlake.llm.queries import QUALITY_THRESHOLD, read_table, read_training_labels
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.tokens import TextEncoder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text (null is treated as empty), so duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "quality"),
    )
    scored_df = model.score(docs.select("text", F.struct("*").alias("row")))
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id.

    Texts without words form a single group. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and recompute ``n_chars``.

    Documents whose text is entirely removed are dropped. Those that were already null or empty are kept.
    """
    deduped_df = remove_repeats(docs, min_length=50)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample rows to match the target source weights.

    Each row appears at most twice and keeps its id. Null counts as a separate source.
    """
    return mix_sources(docs)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into batches. Null or empty text yields only the end token."""
    return plan_batches(
        docs.select("doc_id", TextEncoder().token_count().alias("n_tokens"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
