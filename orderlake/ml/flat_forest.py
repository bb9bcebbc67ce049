"""Vectorised batch inference for MLlib random forests.

MLlib traverses node objects for every row and tree, and each task must first deserialise all those objects.
This module stores nodes in flat arrays and advances a whole batch one level at a time. Predictions are bit-identical.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every task holds a lookup table with one cell per node and bin. Forests above this limit fall back to MLlib.
MAX_CELLS = 2**26


@dataclass(frozen=True)
class FlatTree:
    """A decision tree stored as per-node arrays: split feature, next node for each bin, and prediction.

    Leaf nodes point to themselves.
    """

    features: np.ndarray
    onward: np.ndarray
    predictions: np.ndarray
    depth: int

    def predict(self, bins: np.ndarray, starts: np.ndarray) -> np.ndarray:
        nodes = np.zeros_like(starts)
        width = self.onward.shape[1]
        for _ in range(self.depth):
            indices = self.features.take(nodes, mode="wrap")
            indices += starts
            indices[:] = bins.take(indices, mode="wrap")
            nodes <<= width.bit_length() - 1
            indices += nodes
            nodes[:] = self.onward.take(indices, mode="wrap")
        return self.predictions.take(nodes, mode="wrap")


@dataclass(frozen=True)
class FlatForest:
    """Flattened trees with per-feature bin edges in ``thresholds``. Categorical features use None: a bin per value."""

    thresholds: list[np.ndarray | None]
    trees: list[FlatTree]

    def predict(self, vectors: pa.Array) -> pa.Array:
        """Average the tree predictions, summing in the same order as MLlib. Null vectors yield null."""
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        columns = zip(
            self.thresholds,
            vectors.flatten().to_numpy().reshape(-1, len(self.thresholds)).T,
        )
        bins = np.column_stack(
            [
                values if edges is None else edges.searchsorted(values)
                for edges, values in columns
            ]
        )
        bins = bins.astype(np.min_scalar_type(int(bins.max(initial=0))))
        starts = np.arange(0, bins.size, len(self.thresholds))
        predictions = np.zeros(len(vectors))
        predictions[is_valid] = sum(
            tree.predict(bins, starts) for tree in self.trees
        ) / len(self.trees)
        return pa.array(predictions, mask=~is_valid)


def _tree_depth(left: np.ndarray, right: np.ndarray) -> int:
    level, depth = np.array([0]), 0
    while len(level := level[left[level] >= 0]):
        level = np.append(left[level], right[level])
        depth = depth + 1
    return depth


def _flatten_forest(nodes: pa.Table, feature_count: int) -> FlatForest | None:
    table = (
        nodes.flatten()
        .flatten()
        .sort_by([("treeID", "ascending"), ("nodeData.id", "ascending")])
    )
    names = (
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        "split.numCategories",
    )
    ids, predictions, left, right, features, n_categories = (
        table[f"nodeData.{name}"].to_numpy() for name in names
    )
    splits = table["nodeData.split.leftCategoriesOrThreshold"].combine_chunks()
    node_rows = splits.value_parent_indices().to_numpy()
    split_values = splits.flatten().to_numpy()
    masks = [features[node_rows] == feature for feature in range(feature_count)]
    thresholds = [
        (
            None
            if (n_categories[node_rows[mask]] > 0).any()
            else np.unique(split_values[mask])
        )
        for mask in masks
    ]
    last_bin = max(
        int(n_categories.max()) - 1,
        *(0 if edges is None else len(edges) for edges in thresholds),
    )
    width = 2 ** last_bin.bit_length()
    if len(ids) * width > MAX_CELLS:
        return None

    goes_left = np.zeros((len(ids), width), bool)
    for mask, edges in zip(masks, thresholds):
        if edges is None:
            goes_left[node_rows[mask], split_values[mask].astype(np.intp)] = True
        else:
            goes_left[node_rows[mask]] = (
                np.arange(width) <= edges.searchsorted(split_values[mask])[:, None]
            )
    children = (
        np.where(left < 0, ids, child).astype(np.min_scalar_type(ids.max()))[:, None]
        for child in (left, right)
    )
    next_nodes = np.where(goes_left, *children)
    split_features = features.clip(0).astype(np.intp)
    roots = np.flatnonzero(ids == 0)
    spans = map(slice, roots, [*roots[1:], None])
    trees = [
        FlatTree(
            split_features[s],
            next_nodes[s],
            predictions[s],
            _tree_depth(left[s], right[s]),
        )
        for s in spans
    ]
    return FlatForest(thresholds, trees)


def attach_batch_predictor(model: RandomForestRegressionModel, nodes: pa.Table) -> None:
    """Attach a batch prediction UDF built from ``nodes``, in MLlib's saved format. The model remains an MLlib model."""
    if forest := _flatten_forest(nodes, model.numFeatures):

        def predict_batch(vectors: pa.Array) -> pa.Array:
            return forest.predict(vectors)

        # Mark the UDF nondeterministic so that filter pushdown does not duplicate the call and score rows twice.
        model.batch_predictor = F.arrow_udf(
            predict_batch, "double"
        ).asNondeterministic()


def has_batch_predictor(model: Transformer) -> bool:
    return hasattr(model, "batch_predictor")


def prediction(model: RandomForestRegressionModel, vector: Column) -> Column:
    """Return the model's prediction for a feature array, or null if the array is null."""
    return model.batch_predictor(vector)
