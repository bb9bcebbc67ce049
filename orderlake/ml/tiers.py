"""Customer value tiers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.values import all_finite
from orderlake.ml.features import SEED
from orderlake.session import materialize, run_concurrently

MEASURES = ("total_customer_sales", "avg_customer_sales")


def value_tiers(
    customers: DataFrame, num_tiers: int = 5, starts: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a ``tier`` column to the gold customer table, numbered from 0 in ascending order of total sales.

    Tiers are k-means clusters of the standardised logarithms of total and mean sales. The lowest-cost
    of ``starts`` runs is used, since a single run can waste a cluster on a few outliers. Customers with
    non-finite sales are excluded from clustering and get a null tier.
    """
    customers = materialize(customers)
    tiered = _with_tier(
        customers.filter(all_finite(*MEASURES)), num_tiers, range(seed, seed + starts)
    )
    return tiered.unionByName(
        customers.filter(~all_finite(*MEASURES)), allowMissingColumns=True
    )


def _with_tier(customers: DataFrame, num_tiers: int, seeds: range) -> DataFrame:
    log_stats = customers.agg(
        *(F.struct(F.avg(F.ln(name)), F.stddev_pop(F.ln(name))) for name in MEASURES)
    ).first()
    if not any(stddev for _, stddev in log_stats):
        return customers.withColumn("tier", F.lit(0))
    z_scores = [
        (F.ln(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, log_stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*z_scores)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_tiers, seed=seed, initSteps=num_tiers, maxIter=100, tol=1e-3
        ).fit(features_df)

    best_model = min(
        run_concurrently(customers.sparkSession, fit_kmeans, seeds),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.transform(features_df)
    cluster_means = clustered.groupBy("prediction").agg(
        *(F.avg(F.ln(name)).alias(name) for name in MEASURES)
    )
    sorted_cluster_ids = [
        row.prediction for row in cluster_means.orderBy(*MEASURES).take(num_tiers)
    ]
    tier = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")) - 1
    return clustered.select(*customers.columns, tier.cast("int").alias("tier"))
