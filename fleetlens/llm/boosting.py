"""Boosted trees fitted by Spark and applied inside Python tasks."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession


class Trees:
    """The fitted trees as plain arrays, small enough to travel with a task.

    All trees share the arrays; a leaf is its own child on both sides."""

    def __init__(self, model):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.roots = np.array([self._add(tree._java_obj.rootNode()) for tree in model.trees])
        self.weights = np.array(list(model.treeWeights))
        self.depth = max(tree.depth for tree in model.trees)
        self.feature, self.limit, self.left, self.right, self.value = map(np.array, zip(*self.nodes))

    def _add(self, node) -> int:
        at = len(self.nodes)
        self.nodes.append((0, 0.0, at, at, float(node.prediction())))
        if node.getClass().getSimpleName() != "LeafNode":
            split = node.split()
            left, right = self._add(node.leftChild()), self._add(node.rightChild())
            self.nodes[at] = (int(split.featureIndex()), float(split.threshold()), left, right, 0.0)
        return at

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Of the positive class, per row of ``features``."""
        rows = np.arange(len(features))[:, None]
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            low = features[rows, self.feature[node]] <= self.limit[node]
            node = np.where(low, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node] @ self.weights))


def fit_trees(spark: SparkSession, features: np.ndarray, labels: np.ndarray, rounds: int = 15, depth: int = 4) -> Trees:
    rows = [(x.tolist(), float(y)) for x, y in zip(features, labels)]
    table = spark.createDataFrame(rows, "x array<double>, label double").coalesce(1)
    table = table.select(array_to_vector("x").alias("features"), "label").cache()
    try:
        return Trees(GBTClassifier(maxIter=rounds, maxDepth=depth, seed=1).fit(table))
    finally:
        table.unpersist()
