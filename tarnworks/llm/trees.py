"""Tree ensembles fitted by Spark ML on a bounded sample and applied to every row with built-in SQL functions.

As a column expression, a model can also score array elements in place, without exploding and regrouping rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    exp,
    lit,
    when,
)

from tarnworks.llm.columns import constant, let
from tarnworks.llm.training import count_labels
from tarnworks.workspace import scratch_table

NODES_SCHEMA = (
    "array<struct<feature int, threshold double, low int, high int, value double>>"
)
SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
LEAF_PATTERN = re.compile(r"Predict: (\S+)")


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble numeric and boolean features into an array of doubles, in mapping order. Nulls become 0."""
    return array(
        *(coalesce(value.cast("double"), lit(0.0)) for value in features.values())
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored in a flat ``nodes`` list. Leaf values sum to a probability or, if ``boosted``, half its log-odds."""

    nodes: Sequence[dict]
    roots: Sequence[int]
    depth: int
    boosted: bool

    def chance(self, features: Column) -> Column:
        """Return the probability of label 1 for a :func:`feature_vector`."""

        def sum_leaf_values(nodes: Column, vector: Column) -> Column:
            def next_node(node: Column, _: Column) -> Column:
                child = when(
                    vector[node["feature"]] <= node["threshold"], node["low"]
                ).otherwise(node["high"])
                return when(node["feature"].isNull(), node).otherwise(nodes[child])

            def add_tree(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + aggregate(
                        array_repeat(lit(0), self.depth), nodes[root], next_node
                    )["value"]
                )

            return aggregate(constant(self.roots, "array<int>"), lit(0.0), add_tree)

        margin = let(
            constant(self.nodes, NODES_SCHEMA),
            lambda nodes: let(features, lambda vector: sum_leaf_values(nodes, vector)),
        )
        return 1 / (1 + exp(-2 * margin)) if self.boosted else F.round(margin, 12)

    def with_odds_times(self, factor: float) -> TreeEnsemble:
        """Return a copy of a boosted ensemble with an extra leaf that multiplies the odds of label 1 by ``factor``."""
        leaf = {"value": math.log(factor) / 2}
        return replace(
            self, nodes=[*self.nodes, leaf], roots=[*self.roots, len(self.nodes)]
        )


def fit_trees(
    samples: DataFrame, estimator: GBTClassifier | RandomForestClassifier
) -> TreeEnsemble:
    """Fit ``estimator`` on a bounded table of ``features`` and a ``label`` of 0 or 1.

    The result is independent of row order and partitioning. With only one label the ensemble always predicts that
    label, and with no rows it predicts 0.
    """
    columns = ["label", "features"]
    sorted_samples = scratch_table(
        samples.select(columns).repartition(1).sortWithinPartitions(columns)
    )
    label_counts = count_labels(sorted_samples)
    if len(label_counts) < 2:
        return TreeEnsemble(
            [{"value": float(max(label_counts, default=0))}], [0], 0, boosted=False
        )

    model = estimator.fit(
        sorted_samples.coalesce(1).select(
            "label", array_to_vector("features").alias("features")
        )
    )
    boosted = isinstance(estimator, GBTClassifier)
    weights = (
        model.treeWeights if boosted else [1 / len(model.trees)] * len(model.trees)
    )
    nodes: list[dict] = []
    roots = [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), weight, nodes)
        for tree, weight in zip(model.trees, weights)
    ]
    return TreeEnsemble(nodes, roots, estimator.getMaxDepth(), boosted)


def _parse_tree(lines: Iterator[str], weight: float, nodes: list[dict]) -> int:
    """Parse the next subtree of a tree's debug string into ``nodes`` and return the index of its root.

    A split is printed as an ``If`` line, the left (``low``) subtree, an ``Else`` line and the right (``high``) subtree.
    """
    line = next(lines)
    if leaf := LEAF_PATTERN.search(line):
        nodes.append({"value": weight * float(leaf[1])})
    else:
        feature, threshold = SPLIT_PATTERN.search(line).groups()
        left = _parse_tree(lines, weight, nodes)
        next(lines)
        right = _parse_tree(lines, weight, nodes)
        nodes.append(
            {
                "feature": int(feature),
                "threshold": float(threshold),
                "low": left,
                "high": right,
            }
        )
    return len(nodes) - 1
