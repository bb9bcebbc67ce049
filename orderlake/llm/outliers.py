"""Quality rules: two fixed thresholds, plus robust multivariate outlier detection per language and source.

Text statistics vary by language and source, and low-quality documents would bias an ordinary mean and covariance.
Each document is therefore scored against a minimum covariance determinant (MCD) estimate for its own group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.covariance import chi_square_quantile, estimate_robust_covariance
from orderlake.llm.frames import broadcast_if_small, checkpoint_to_parquet
from orderlake.llm.text_statistics import COUNT_FIELDS, text_statistics


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and outlier detection settings.

    ``confidence`` is the expected pass rate for normally distributed data. Each estimate is fitted on the fraction
    ``support`` of a group with at least ``min_group`` documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    confidence: float = 0.999
    support: float = 0.75
    min_group: int = 100


def _normalised_features() -> list[Column]:
    """Transform the statistics to be roughly normal, scaling each by its smallest meaningful difference."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    return [
        F.log("n_words"),
        F.log(F.try_divide("word_chars", "n_words")) / 0.12,
        arcsine_ratio("n_symbols", "word_chars") / 0.04,
        arcsine_ratio("n_marks", "word_chars") / 0.05,
        arcsine_ratio("n_shouted", "n_words") / 0.12,
        arcsine_ratio("n_dup_lines", "n_lines") / 0.2,
        arcsine_ratio("n_repeat_words", "n_words") / 0.2,
    ]


def _group_key(*names: str) -> Column:
    return F.xxhash64(
        F.lit(len(names)),
        *(part for name in names for part in (F.col(name).isNull(), F.col(name)))
    )


def _select_reference_groups(eligible_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Map each ``own`` group to the most specific enclosing ``group`` with enough documents for an estimate."""
    group_counts = checkpoint_to_parquet(
        eligible_df.groupBy("own", "language").agg(F.count("*").alias("in_own"))
    )
    language_counts = group_counts.groupBy("language").agg(
        F.sum("in_own").alias("in_language")
    )
    corpus_count = group_counts.agg(F.sum("in_own")).first()[0] or 0
    group = (
        F.when(F.col("in_own") >= rules.min_group, F.col("own"))
        .when(F.col("in_language") >= rules.min_group, F.col("language"))
        .when(F.lit(corpus_count >= rules.min_group), _group_key())
    )
    return checkpoint_to_parquet(
        group_counts.join(language_counts, "language")
        .select("own", group.alias("group"))
        .dropna()
    )


def _squared_mahalanobis_distance(features: list[Column]) -> Column:
    n_features = len(features)
    centred = [value - F.col("centre")[i] for i, value in enumerate(features)]
    precision = F.col("precision")
    return sum(
        centred[i]
        * sum(centred[j] * precision[i * n_features + j] for j in range(n_features))
        for i in range(n_features)
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each ``(doc_id, text, lang, source)`` row.

    Returns ``doc_id``, the counts from ``text_statistics``, ``base_failed`` (too few words, or too many in repeated
    windows), ``kept`` and the Mahalanobis ``distance``. Estimates use all documents that pass the base rules. A
    language and source group that is too small falls back to its language, then to the corpus. If the corpus is also
    too small, only the base rules apply and the distance is null. It is also null for rows that fail the base rules.

    A null text has no words and fails. A null language or source is treated as a distinct value. Duplicate rows are
    each counted and get the same result. Empty input returns no rows.
    """
    stats_df = docs.select(
        "doc_id",
        _group_key("lang", "source").alias("own"),
        _group_key("lang").alias("language"),
        text_statistics().alias("counts"),
    ).select("doc_id", "own", "language", "counts.*")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | is_repetitive
    stats_df = checkpoint_to_parquet(
        stats_df.withColumns(
            {"base_failed": base_failed, "salt": F.monotonically_increasing_id()}
        )
    )

    eligible_df = stats_df.filter(~F.col("base_failed"))
    features = _normalised_features()
    reference_groups = _select_reference_groups(eligible_df, rules)
    n_groups = reference_groups.count()
    points = eligible_df.select(
        F.explode(F.array("own", "language", _group_key())).alias("group"),
        F.array(*features).alias("point"),
        "salt",
    ).join(broadcast_if_small(reference_groups, n_groups), "group", "left_semi")
    estimates = reference_groups.join(
        estimate_robust_covariance(points, len(features), rules.support), "group"
    )

    max_distance = chi_square_quantile(rules.confidence, len(features)) ** 0.5
    passes_rules = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return (
        stats_df.join(broadcast_if_small(estimates, n_groups), "own", "left")
        .withColumn(
            "distance",
            F.when(
                ~F.col("base_failed"), F.sqrt(_squared_mahalanobis_distance(features))
            ),
        )
        .select(
            "doc_id",
            *COUNT_FIELDS,
            "base_failed",
            passes_rules.alias("kept"),
            "distance"
        )
    )
