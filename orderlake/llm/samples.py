"""Deterministic, size-limited samples for model training, and the holdout split for evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import checkpoint_to_parquet


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size of a sample. Texts are never truncated."""

    documents: int = 20_000
    text_bytes: int = 64 * 1024 * 1024
    seed: int = 42


def held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def _draw(limit: SampleLimit) -> Column:
    return F.xxhash64(F.lit(limit.seed), "doc_id")


def _sample_and_fetch_texts(
    docs: DataFrame, ids: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Sample distinct ids in hash order and fetch their texts. A broadcast join avoids shuffling the corpus."""
    sampled_ids = F.broadcast(
        ids.orderBy(_draw(limit), "doc_id").limit(limit.documents)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sampled_docs = checkpoint_to_parquet(
        texts.filter(F.octet_length("text") <= limit.text_bytes)
        .join(sampled_ids, "doc_id")
        .distinct()
    )
    sizes = sampled_docs.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    # This window has a single partition, which is safe because the number of sampled ids is bounded.
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy(F.col("doc_id").isNull()).orderBy(_draw(limit), "doc_id")
    )
    ids_within_limit = checkpoint_to_parquet(
        sizes.withColumn("filled", cumulative_bytes)
        .filter(F.col("filled") <= limit.text_bytes)
        .select("doc_id")
    )
    return sampled_docs.join(F.broadcast(ids_within_limit), "doc_id", "left_semi")


def sample_texts(docs: DataFrame, limit: SampleLimit) -> DataFrame:
    """Return ``(doc_id, text)`` for a uniform sample of documents with a non-null id. Duplicate rows count once."""
    return _sample_and_fetch_texts(
        docs, docs.select("doc_id").dropna().distinct(), limit
    )


def sample_labelled(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for a uniform sample of documents labelled 0 or 1 in ``(doc_id, label)``.

    Null labels are ignored, and multiple labels for the same document are averaged.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .dropna()
    )
    return _sample_and_fetch_texts(
        docs, mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), limit
    )


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep roughly one row per group of near-duplicates, which would otherwise inflate the counts of rare words.

    The deduplication key is the MinHash of a text's longer clauses, which most edits leave unchanged.
    """
    clauses = F.filter(
        F.split("text", "[.,\\n]"), lambda clause: F.octet_length(clause) >= 24
    )
    dedup_key = F.coalesce(
        F.array_min(F.transform(clauses, lambda clause: F.xxhash64(clause))),
        F.xxhash64("text"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(dedup_key).orderBy("doc_id", "text")
    )
    return checkpoint_to_parquet(
        sample.withColumn("number", row_number)
        .filter(F.col("number") == 1)
        .drop("number")
    )
