"""Distributed minimum covariance determinant (MCD) estimation per group, without subsampling.

The estimate is the mean and covariance of the fixed-size subset of a group's rows with the smallest covariance
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999): keep the rows nearest to the
current estimate, then refit. Each step is one pass. Tasks sum moments per group and shell (a narrow Mahalanobis
distance bin), and the innermost shells covering the support give the next estimate, so no task needs a whole group.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import flatten_lists, to_list_array, run_offsets
from orderlake.llm.frames import broadcast_if_small, checkpoint_to_parquet

# Coordinates are rounded to this grid so that sums are exact and estimates do not depend on partitioning.
GRID_STEP = 1 / 64

_SHELLS_PER_OCTAVE = 8
_CHUNK_ROWS = 4096
_ESTIMATE_SCHEMA = "group long, start int, centre array<double>, precision array<double>, log_det double"


def chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    return sum(
        exp((dof / 2 + n) * log(half) - half - lgamma(dof / 2 + n + 1))
        for n in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 300.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].size)


@dataclass(frozen=True)
class _ConcentrationStep:
    """Map and reduce phases of a step. Moments are the upper triangle of summed outer products of ``(1, *point)``."""

    dimensions: int
    support: float
    consistency: float

    def sum_shells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_dims = self.dimensions
        triu_rows, triu_cols = np.triu_indices(n_dims + 1)
        for batch in batches:
            for group, points, estimates in zip(
                batch["group"].to_pylist(), batch["points"], batch["estimates"]
            ):
                points = points.values.to_numpy().reshape(-1, n_dims)
                augmented = np.column_stack([np.ones(len(points)), points])
                products = augmented[:, triu_rows] * augmented[:, triu_cols]
                for estimate in estimates.as_py():
                    centred = points - estimate["centre"]
                    sq_distances = (
                        centred
                        @ np.reshape(estimate["precision"], (n_dims, n_dims))
                        * centred
                    ).sum(axis=1)
                    shells = np.floor(
                        np.log2(np.clip(sq_distances, 2**-6, 2**10))
                        * _SHELLS_PER_OCTAVE
                    ).astype(np.int16)
                    order = np.argsort(shells, kind="stable")
                    shell_offsets = run_offsets(shells[order])[:-1]
                    yield pa.record_batch(
                        {
                            "group": np.full(len(shell_offsets), group),
                            "start": np.full(
                                len(shell_offsets), estimate["start"], np.int32
                            ),
                            "shell": shells[order[shell_offsets]],
                            "moments": _matrix_to_list_array(
                                np.add.reduceat(products[order], shell_offsets)
                            ),
                        }
                    )

    def estimate(self, shells: pa.Table) -> pa.Table:
        """Compute one group's estimate from its innermost shells. The boundary shell gets a fractional weight."""
        n_dims = self.dimensions
        shells = shells.sort_by("shell")
        moments = flatten_lists(shells["moments"]).reshape(len(shells), -1)
        counts = moments[:, 0]
        weights = np.clip(
            (self.support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
        )
        upper = np.zeros((n_dims + 1, n_dims + 1))
        upper[np.triu_indices(n_dims + 1)] = weights @ moments / (weights @ counts)
        centre = upper[0, 1:]
        second_moments = (upper + np.triu(upper, 1).T)[1:, 1:]
        covariance = self.consistency * (
            second_moments - np.outer(centre, centre)
        ) + np.eye(n_dims)
        return pa.table(
            {
                "group": shells["group"][:1],
                "start": shells["start"][:1],
                "centre": _matrix_to_list_array(centre[None]),
                "precision": _matrix_to_list_array(np.linalg.inv(covariance)[None]),
                "log_det": [np.linalg.slogdet(covariance)[1]],
            }
        )


def _initial_estimates(summary: DataFrame, n_dims: int) -> DataFrame:
    """Build two diagonal initial estimates per group: one from medians and IQRs, one from means and variances."""

    def build_estimate(start_id: int, centres: Sequence, variances: Sequence):
        precision = (
            1 / (variances[i] + 1) if i == j else F.lit(0.0)
            for i in range(n_dims)
            for j in range(n_dims)
        )
        return F.struct(
            F.lit(start_id).alias("start"),
            F.array(*centres).alias("centre"),
            F.array(*precision).alias("precision"),
        )

    stat_names = ("quartiles", "mean", "square")
    quartiles, means, mean_squares = (
        [F.col(f"{stat}_{i}") for i in range(n_dims)] for stat in stat_names
    )
    robust = build_estimate(
        0, [q[1] for q in quartiles], [((q[2] - q[0]) / 1.349) ** 2 for q in quartiles]
    )
    classical = build_estimate(
        1,
        means,
        [mean_square - mean**2 for mean, mean_square in zip(means, mean_squares)],
    )
    return summary.select("group", F.inline(F.array(robust, classical)))


def estimate_robust_covariance(
    points: DataFrame,
    n_dims: int,
    support_fraction: float = 0.75,
    max_steps: int = 12,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate each group's ``centre`` and flat ``precision`` from ``(group long, point array<double>, salt long)``.

    The salt is any uniformly distributed number and is used to split large groups into chunks.
    ``support_fraction`` is the fraction of rows an estimate uses; the rest may be arbitrary outliers. The covariance is
    scaled for consistency on normal data and regularised by adding the identity. Coordinates should therefore be in
    units of the smallest meaningful difference, and may be constant within a group. Iteration stops when no log
    determinant decreases by more than ``tolerance``. The initialisation that reaches the smaller determinant is kept.
    """
    coordinates = [
        F.rint(F.col("point")[i] / GRID_STEP) * GRID_STEP for i in range(n_dims)
    ]
    summary = checkpoint_to_parquet(
        points.groupBy("group").agg(
            F.ceil(F.count("*") / _CHUNK_ROWS).alias("n_chunks"),
            *(
                F.percentile(value, [0.25, 0.5, 0.75]).alias(f"quartiles_{i}")
                for i, value in enumerate(coordinates)
            ),
            *(F.avg(value).alias(f"mean_{i}") for i, value in enumerate(coordinates)),
            *(
                F.avg(value * value).alias(f"square_{i}")
                for i, value in enumerate(coordinates)
            ),
        )
    )
    n_groups = summary.count()
    chunks = checkpoint_to_parquet(
        points.join(
            broadcast_if_small(summary.select("group", "n_chunks"), n_groups), "group"
        )
        .groupBy("group", F.pmod("salt", "n_chunks").alias("chunk"))
        .agg(F.flatten(F.collect_list(F.array(*coordinates))).alias("points"))
    )

    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )
    step = _ConcentrationStep(n_dims, support_fraction, consistency_factor)
    moment_sums = F.array(
        *(F.sum(F.col("moments")[i]) for i in range((n_dims + 1) * (n_dims + 2) // 2))
    )
    estimates = _initial_estimates(summary, n_dims).withColumn(
        "log_det", F.lit(float("inf"))
    )
    for _ in range(max_steps):
        group_estimates = estimates.groupBy("group").agg(
            F.expr("collect_list(struct(start, centre, precision)) AS estimates")
        )
        prev_log_dets = estimates.select(
            "group", "start", F.col("log_det").alias("before")
        )
        estimates = checkpoint_to_parquet(
            chunks.join(broadcast_if_small(group_estimates, n_groups), "group")
            .mapInArrow(
                step.sum_shells,
                "group long, start int, shell short, moments array<double>",
            )
            .groupBy("group", "start", "shell")
            .agg(moment_sums.alias("moments"))
            .groupBy("group", "start")
            .applyInArrow(lambda shells: step.estimate(shells), _ESTIMATE_SCHEMA)
        )
        comparison = estimates.join(
            broadcast_if_small(prev_log_dets, n_groups), ["group", "start"]
        )
        if comparison.filter(F.col("before") - F.col("log_det") > tolerance).isEmpty():
            break
    best = F.min(F.struct("log_det", "start", "centre", "precision")).alias("best")
    return (
        estimates.groupBy("group")
        .agg(best)
        .select("group", "best.centre", "best.precision", "best.log_det")
    )
