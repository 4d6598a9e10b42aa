"""Explain the fare model with per-trip SHAP values and gain-based feature importance.

The SHAP values are the path-dependent ones of Lundberg, Erion and Lee (2018), "Consistent
Individualized Feature Attribution for Tree Ensembles". A leaf's contribution depends only on
which of its few path conditions a trip satisfies, so executors evaluate each distinct combination
once per Arrow batch, regardless of tree depth.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    try_divide,
    when,
)

from meterhouse.ml.fare_model import IMPUTED_FEATURES, HELPER_COLUMNS
from meterhouse.ml.features import FEATURES
from meterhouse.ml.store import StoredModel


@dataclass(frozen=True)
class _Condition:
    """A path condition ``low < value <= high`` on a feature, met by a fraction ``cover`` of rows."""

    low: float = -np.inf
    high: float = np.inf
    cover: float = 1.0


@dataclass(frozen=True)
class _Leaf:
    value: float
    conditions: dict[int, _Condition]

    @property
    def cover(self) -> float:
        return float(
            np.prod([condition.cover for condition in self.conditions.values()])
        )


def explain_predictions(model: StoredModel, trips: DataFrame) -> DataFrame:
    """Add the prediction, a ``base_value`` and per-feature ``contributions``, in dollars.

    The base value is the mean prediction over the training rows. The base value and contributions
    sum to the trip's prediction.
    """
    # Rebalance: SHAP costs far more than a shuffle, and recent trips span only a few input splits.
    return _with_contributions(model, trips.hint("rebalance"))


def _with_contributions(model: StoredModel, trips: DataFrame) -> DataFrame:
    trees = _extract_leaves_per_tree(model)
    base_value = sum(leaf.value * leaf.cover for leaves in trees for leaf in leaves)
    return (
        model.pipeline.transform(trips)
        .withColumn("base_value", lit(base_value))
        .withColumn("contributions", _compute_contributions(trips.sparkSession, trees))
        .drop(*HELPER_COLUMNS)
    )


def global_attributions(model: StoredModel, trips: DataFrame) -> DataFrame:
    """Rank the features by mean absolute SHAP value over ``trips``."""
    means = (
        (
            F.sum(F.abs(col("contributions")[index]) * col("count")) / F.sum("count")
        ).alias(name)
        for index, name in enumerate(FEATURES)
    )
    # Deduplicate feature vectors. The result is small but CPU-heavy, so repartition across all cores.
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    return (
        _with_contributions(
            model, trips.groupBy(*FEATURES).count().repartition(parallelism)
        )
        .agg(*means)
        .unpivot([], list(FEATURES), "feature", "attribution")
        .orderBy(desc("attribution"), "feature")
    )


def gain_shares(model: StoredModel) -> DataFrame:
    """Return each feature's share of the total split gain (reduction in squared training error)."""
    # The first tree fits the label. Each later tree fits twice the residual and is applied with
    # weight w, so it reduces the error by w * (1 - w) times its recorded gain.
    scale = lit([1.0, *(weight * (1 - weight) for weight in model.tree_weights[1:])])
    split_gain = col("gain") * col("row_count") * scale[col("tree")]
    node_features = model.nodes().select(
        "*", posexplode(lit(list(FEATURES))).alias("index", "name")
    )
    gains = node_features.groupBy("name").agg(
        F.sum(when(col("feature") == col("index"), split_gain).otherwise(0.0)).alias(
            "gain"
        )
    )
    gain_share = try_divide("gain", F.sum("gain").over(Window.partitionBy()))
    return gains.select(
        col("name").alias("feature"), coalesce(gain_share, lit(0.0)).alias("gain_share")
    )


def _extract_leaves_per_tree(model: StoredModel) -> list[list[_Leaf]]:
    nodes = {(node.tree, node.node): node for node in model.nodes().collect()}

    def iter_leaves(
        node: Row, weight: float, conditions: dict[int, _Condition]
    ) -> Iterator[_Leaf]:
        if node.is_leaf:
            yield _Leaf(weight * node.value, conditions)
            return
        inherited = conditions.get(node.feature, _Condition())
        branches = {
            node.left_child: replace(
                inherited, high=min(inherited.high, node.threshold)
            ),
            node.right_child: replace(
                inherited, low=max(inherited.low, node.threshold)
            ),
        }
        for child_id, condition in branches.items():
            child = nodes[node.tree, child_id]
            narrowed = replace(
                condition, cover=inherited.cover * child.row_count / node.row_count
            )
            yield from iter_leaves(
                child, weight, {**conditions, node.feature: narrowed}
            )

    trees = enumerate(model.tree_weights)
    return [
        list(iter_leaves(nodes[tree_id, 0], weight, {})) for tree_id, weight in trees
    ]


def _tree_to_arrays(leaves: list[_Leaf]) -> tuple[dict, list]:
    """Return a tree's thresholds per feature, and each leaf's value, features and conditions."""
    thresholds, paths = defaultdict(set), []
    for leaf in leaves:
        for feature, condition in leaf.conditions.items():
            thresholds[feature].add(condition.high)
        conditions = np.array(
            [(c.low, c.high, c.cover) for c in leaf.conditions.values()]
        )
        paths.append((leaf.value, list(leaf.conditions), *conditions.T[:, :, None]))
    return {
        feature: np.array(sorted(splits)) for feature, splits in thresholds.items()
    }, paths


def _compute_contributions(spark: SparkSession, trees: list[list[_Leaf]]) -> Column:
    broadcast_trees = spark.sparkContext.broadcast(
        [_tree_to_arrays(tree) for tree in trees if len(tree) > 1]
    )
    quadrature = [
        np.polynomial.legendre.leggauss(n // 2 + 1) for n in range(len(FEATURES) + 1)
    ]

    # These closures are self-contained, so executors need NumPy and Arrow but not this package.
    def compute_leaf_shap(satisfied: np.ndarray, covers: np.ndarray) -> np.ndarray:
        """Compute SHAP values (features x trips) for a leaf of value 1, given the conditions met.

        A Shapley value is the integral, over t from 0 to 1, of a feature's marginal effect when
        every other feature is known with probability t. The integrand is a polynomial, so
        Gauss-Legendre quadrature is exact.
        """
        bits = np.arange(len(satisfied))
        masks = (1 << bits) @ satisfied
        is_observed = np.bincount(masks) > 0
        effects = (np.flatnonzero(is_observed) >> bits[:, None] & 1) - covers
        points, weights = quadrature[len(satisfied)]
        factors = covers + effects * ((points + 1) / 2)[:, None, None]
        leave_one_out = factors.prod(axis=1, keepdims=True) / factors
        shap_by_mask = effects * (leave_one_out * (weights / 2)[:, None, None]).sum(
            axis=0
        )
        return shap_by_mask.take(np.cumsum(is_observed)[masks] - 1, axis=1)

    @arrow_udf("array<double>")
    def explain(*columns: pa.Array) -> pa.Array:
        inputs = np.stack([column.to_numpy() for column in columns])
        contributions = np.zeros(inputs.shape[::-1])
        for thresholds, leaves in broadcast_trees.value:
            # Bin trips by the tree's thresholds and compute SHAP values once per bin.
            bin_ids = np.zeros(inputs.shape[1], np.int64)
            bin_count = 1
            for feature, splits in thresholds.items():
                if bin_count > 2**31:
                    bin_ids, bin_count = np.unique(bin_ids, return_inverse=True)[
                        1
                    ], len(bin_ids)
                bin_ids = bin_ids * (len(splits) + 1) + np.searchsorted(
                    splits, inputs[feature]
                )
                bin_count *= len(splits) + 1
            _, unique_idx, inverse_idx = np.unique(
                bin_ids, return_index=True, return_inverse=True
            )
            bin_inputs = inputs.take(unique_idx, axis=1)
            bin_contributions = np.zeros_like(bin_inputs)
            for leaf_value, features, lows, highs, covers in leaves:
                feature_values = bin_inputs[features]
                satisfied = (feature_values > lows) & (feature_values <= highs)
                bin_contributions[features] += leaf_value * compute_leaf_shap(
                    satisfied, covers
                )
            contributions += bin_contributions.T[inverse_idx]
        offsets = np.arange(0, contributions.size + 1, len(inputs), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, contributions.ravel())

    return explain(*IMPUTED_FEATURES)
