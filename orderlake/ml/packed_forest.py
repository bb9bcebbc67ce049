"""Memory-efficient random forest for large training sets.

Uses MLlib's algorithm: binned features, a Poisson bootstrap of all rows per tree, a third of the features per
node, and one pass over the data per level. MLlib stores about 1 KB of objects per row and processes rows
individually. Here a row takes 17 bytes, and tasks aggregate whole blocks at once. The result is a standard MLlib model.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.ml import flat_forest
from orderlake.ml.histograms import (
    BLOCK_SCHEMA,
    HISTOGRAM_SCHEMA,
    LEVEL_SCHEMA,
    Batches,
    ForestTrainer,
    level_slice,
)
from orderlake.session import cached, materialize, scratch_path, run_concurrently
from orderlake.sources.location import Location

# Approximate rows per shard. Each task holds one shard and shuffles one histogram per tree.
SHARD_ROWS = 1_000_000

# As in MLlib, bin edges are estimated from a sample. All rows are then binned and used for training.
_BINNING_SAMPLE_ROWS = 10_000
_MAX_BINS = 256
_MAX_LEVEL_CELLS = 2**18
_SIZE_PARAMS = {"numTrees", "maxDepth"}
_SUPPORTED_PARAMS = {
    *_SIZE_PARAMS,
    "featuresCol",
    "labelCol",
    "maxBins",
    "seed",
    "bootstrap",
    "cacheNodeIds",
}


class PackedForestRegressor(RandomForestRegressor):
    """Trains a forest from packed blocks of rows, falling back to MLlib for unsupported parameters.

    Also falls back for bin indices that exceed one byte and for very deep trees, where MLlib uses several passes per level.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        return (
            self._fit_sizes(dataset, [self])[0]
            if self._can_pack()
            else super()._fit(dataset)
        )

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple]:
        """Fit one model per param map. If only tree count and depth vary, train one forest and truncate it for each."""
        estimators = [self.copy(params) for params in paramMaps]
        tuned_params = {param.name for params in paramMaps for param in params}
        if tuned_params <= _SIZE_PARAMS and all(
            estimator._can_pack() and estimator.getNumTrees() > 1
            for estimator in estimators
        ):
            return enumerate(self._fit_sizes(dataset, estimators))
        return super().fitMultiple(dataset, paramMaps)

    def _settings(self) -> dict:
        return {
            param.name: self.getOrDefault(param)
            for param in self.params
            if self.isSet(param)
        }

    def _can_pack(self) -> bool:
        within_limits = (
            self.getMaxBins() <= _MAX_BINS
            and 1 < 2 ** self.getMaxDepth() <= _MAX_LEVEL_CELLS / self.getMaxBins()
        )
        return within_limits and self._settings().keys() <= _SUPPORTED_PARAMS

    def _fit_sizes(
        self, dataset: DataFrame, sizes: list["PackedForestRegressor"]
    ) -> list[RandomForestRegressionModel]:
        num_trees = max(estimator.getNumTrees() for estimator in sizes)
        max_depth = max(estimator.getMaxDepth() for estimator in sizes)
        attributes = (
            dataset.schema[self.getFeaturesCol()]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
        )
        cardinalities = {
            attr["idx"]: attr.get("num_vals") or len(attr["vals"])
            for attr in attributes.get("nominal", ())
        }
        feature_array = vector_to_array(self.getFeaturesCol())
        label = F.col(self.getLabelCol()).cast("double")
        train_df = dataset.select(feature_array.alias("features"), label.alias("label"))
        row_count = dataset.count()
        if not row_count:
            raise ValueError("A forest needs rows to learn from.")

        seed, bins = self.getSeed(), self.getMaxBins()
        sample = train_df.sample(
            min(1.0, max(_BINNING_SAMPLE_ROWS, bins**2) / row_count), seed
        ).toArrow()
        columns = np.array(sample["features"].to_pylist()).T
        thresholds = [
            None if i in cardinalities else _compute_bin_thresholds(values, bins)
            for i, values in enumerate(columns)
        ]
        features_per_node = (
            math.ceil(len(columns) / 3) if num_trees > 1 else len(columns)
        )
        trainer = ForestTrainer(
            thresholds,
            bins,
            max_depth,
            features_per_node,
            self.getBootstrap(),
            seed % 2**64,
        )
        forest = _grow(train_df, row_count, trainer, num_trees)

        def build_model(
            estimator: PackedForestRegressor,
        ) -> RandomForestRegressionModel:
            nodes = _build_node_table(
                forest[
                    : estimator.getNumTrees(),
                    : level_slice(estimator.getMaxDepth()).stop,
                ],
                trainer,
                cardinalities,
            )
            return _to_mllib_model(dataset.sparkSession, estimator, nodes, len(columns))

        return run_concurrently(dataset.sparkSession, build_model, sizes)


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, using equal-frequency binning if the values outnumber the bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    thresholds = []
    for midpoint, cumulative_count, next_count in zip(
        midpoints, counts.cumsum(), counts[1:]
    ):
        if (
            cumulative_count + next_count / 2
            > (len(thresholds) + 1) * len(values) / bins
        ):
            thresholds.append(midpoint)
    return np.array(thresholds)


def _grow(
    rows: DataFrame, count: int, trainer: ForestTrainer, trees: int
) -> np.ndarray:
    """Grow all trees level by level. With fewer shards than cores, each shard is replicated across groups of trees.

    Sums are accumulated in block and shard order, so the result does not depend on the number of cores.
    """
    sc = rows.sparkSession.sparkContext
    num_shards = math.ceil(count / SHARD_ROWS)
    num_cores = sc.defaultParallelism
    num_groups = min(
        trees,
        num_cores // math.gcd(num_shards, num_cores),
        math.ceil(4 * num_cores / num_shards),
    )
    blocks = materialize(rows.mapInArrow(trainer.pack, BLOCK_SCHEMA))
    sharded_blocks = (
        blocks.selectExpr(
            "*",
            f"(part + block) % {num_shards} AS shard",
            f"explode(sequence(0, {num_groups - 1})) AS group",
        )
        .repartitionById(
            num_shards * num_groups, F.expr(f"int(shard * {num_groups} + group)")
        )
        .sortWithinPartitions("shard", "group", "part", "block")
    )
    forest = np.zeros((trees, level_slice(trainer.max_depth).stop), trainer.node_type)

    def compute_level(depth: int) -> list[Row]:
        broadcast_forest = sc.broadcast(forest[:, : level_slice(depth).start])
        level_results = (
            sharded_blocks.mapInArrow(
                _bind_broadcast_forest(
                    trainer.sum_up, broadcast_forest, depth, num_groups
                ),
                HISTOGRAM_SCHEMA,
            )
            .repartitionById(min(trees, num_cores), F.col("tree").cast("int"))
            .sortWithinPartitions("tree", "shard")
            .mapInArrow(
                _bind_broadcast_forest(trainer.split, broadcast_forest, depth),
                LEVEL_SCHEMA,
            )
            .collect()
        )
        broadcast_forest.destroy()
        return level_results

    with cached(sharded_blocks):
        for depth in range(trainer.max_depth):
            for tree, nodes in compute_level(depth):
                forest[tree, level_slice(depth).start : level_slice(depth + 1).stop] = (
                    np.frombuffer(nodes, trainer.node_type)
                )
        squares_and_counts = forest["sums"][..., 2:]
        for tree, leaf_stats in compute_level(trainer.max_depth):
            squares_and_counts[tree, level_slice(trainer.max_depth)] = np.frombuffer(
                leaf_stats
            ).reshape(-1, 2)
    for depth in reversed(range(trainer.max_depth)):
        squares_and_counts[:, level_slice(depth)] = (
            squares_and_counts[:, level_slice(depth + 1)]
            .reshape(trees, -1, 2, 2)
            .sum(axis=2)
        )
    return forest


def _bind_broadcast_forest(
    func: Callable[..., Batches], forest: Broadcast, *settings: int
) -> Callable[[Batches], Batches]:
    return lambda batches: func(forest.value, *settings, batches)


def _build_node_table(
    forest: np.ndarray, trainer: ForestTrainer, cardinalities: Mapping[int, int]
) -> pa.Table:
    """Build a node table in MLlib's persistence format. Nodes in the deepest level of ``forest`` become leaves."""
    exists = forest["sums"][..., 0] > 0
    (tree_ids, node_indices), node_ids, nodes = (
        exists.nonzero(),
        exists.cumsum(axis=1, dtype=np.int32) - 1,
        forest[exists],
    )
    is_split = (nodes["gain"] > 0) & (2 * node_indices + 1 < forest.shape[1])
    left_child_ids = node_ids[tree_ids, (2 * node_indices + 1) * is_split]
    weight, label_sum, squared_label_sum, row_count = nodes["sums"].T

    def to_list_array(items: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()).astype(np.int32), items
        )

    def to_struct_array(**fields: Sequence) -> pa.StructArray:
        return pa.record_batch(fields).to_struct_array()

    num_categories = np.array(
        [cardinalities.get(feature, -1) for feature in range(len(trainer.thresholds))],
        np.int32,
    )
    # Categorical splits store all values that go left; continuous splits store the upper edge of the last left bin.
    split_values = np.tile(np.arange(float(trainer.bins)), (len(num_categories), 1))
    for feature_values, edges in zip(split_values, trainer.thresholds):
        if edges is not None:
            feature_values[: len(edges)] = edges
    is_last_left = np.roll(nodes["goes_right"], -1, axis=1)
    split_bin_mask = (
        is_split[:, None]
        & ~nodes["goes_right"]
        & (is_last_left | (num_categories[nodes["feature"], None] > 0))
    )
    split_nodes, split_bins = split_bin_mask.nonzero()
    node_data = to_struct_array(
        id=node_ids[exists],
        prediction=label_sum / weight,
        impurity=np.maximum(squared_label_sum / weight - (label_sum / weight) ** 2, 0),
        impurityStats=to_list_array(
            nodes["sums"][:, :3].ravel(), np.full(len(nodes), 3)
        ),
        rawCount=row_count.astype(np.int64),
        gain=np.where(is_split, nodes["gain"], -1),
        leftChild=np.where(is_split, left_child_ids, -1),
        rightChild=np.where(is_split, left_child_ids + 1, -1),
        split=to_struct_array(
            featureIndex=np.where(is_split, nodes["feature"], -1),
            leftCategoriesOrThreshold=to_list_array(
                split_values[nodes["feature"][split_nodes], split_bins],
                split_bin_mask.sum(axis=1),
            ),
            numCategories=np.where(is_split, num_categories[nodes["feature"]], -1),
        ),
    )
    return pa.table({"treeID": tree_ids.astype(np.int32), "nodeData": node_data})


def _to_mllib_model(
    spark: SparkSession, forest: PackedForestRegressor, nodes: pa.Table, features: int
) -> RandomForestRegressionModel:
    """Build an MLlib model via a scratch directory, since MLlib can only load trained trees from files."""

    def build_metadata_json(
        class_name: str, settings: dict, **extra_fields: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        params = {
            "paramMap": {**settings, "impurity": forest.getImpurity()},
            "defaultParamMap": {},
        }
        return json.dumps({**header, "uid": forest.uid, **params, **extra_fields})

    scratch_dir = Location(spark, scratch_path(spark, "forest"))
    num_trees = forest.getNumTrees()
    forest_metadata = build_metadata_json(
        "RandomForestRegressionModel",
        forest._settings(),
        numFeatures=features,
        numTrees=num_trees,
    )
    tree_metadata = F.lit(build_metadata_json("DecisionTreeRegressionModel", {})).alias(
        "metadata"
    )
    trees_df = spark.range(num_trees, numPartitions=1).select(
        F.expr("int(id) AS treeID"), tree_metadata, F.lit(1.0).alias("weights")
    )
    single_row_df = spark.range(1, numPartitions=1)
    single_row_df.select(F.lit(forest_metadata)).write.text(
        (scratch_dir / "metadata").uri
    )
    trees_df.write.parquet((scratch_dir / "treesMetadata").uri)
    # Broadcast the nodes: a local relation would be converted row by row and embedded in the query plan.
    broadcast_nodes = spark.sparkContext.broadcast(nodes)
    nodes_df = single_row_df.mapInArrow(
        lambda batches: (
            batch for _ in batches for batch in broadcast_nodes.value.to_batches()
        ),
        from_arrow_schema(nodes.schema),
    )
    nodes_df.write.parquet((scratch_dir / "data").uri)
    broadcast_nodes.destroy()
    model = RandomForestRegressionModel.load(scratch_dir.uri)
    scratch_dir.remove()
    flat_forest.attach_batch_predictor(model, nodes)
    return model
