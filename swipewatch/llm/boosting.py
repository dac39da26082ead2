"""Gradient-boosted symmetric (oblivious) trees, evaluated as a Spark expression.

All nodes at the same depth of a symmetric tree share one split condition, so each tree is stored as
a short list of splits and a lookup table of leaf values.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT_SCHEMA = "struct<feature: int, above: int>"
_TREES_SCHEMA = f"array<struct<splits: array<{_SPLIT_SCHEMA}>, leaves: array<double>>>"


def _find_best_split(
    features: np.ndarray,
    leaf_ids: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and threshold with the highest second-order gain across all leaves."""
    candidates = []
    for feature, values in enumerate(features.T):
        shape = leaf_ids.max() + 1, values.max() + 1
        bin_ids = leaf_ids * shape[1] + values
        cum_res, cum_hess = (
            np.bincount(bin_ids, stat, shape[0] * shape[1])
            .reshape(shape)
            .cumsum(axis=1)
            for stat in (residuals, hessians)
        )
        gains = cum_res**2 / (cum_hess + 1) + (cum_res[:, -1:] - cum_res) ** 2 / (
            cum_hess[:, -1:] - cum_hess + 1
        )
        candidates.append(
            (gains.sum(axis=0).max(), feature, int(gains.sum(axis=0).argmax()))
        )
    return max(candidates)[1:]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[dict]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on log loss. Features must be small non-negative integers."""
        trees, logits = [], np.zeros(len(labels))
        for _ in range(n_trees if len(labels) else 0):
            probs = 1 / (1 + np.exp(-logits))
            residuals, hessians = labels - probs, probs * (1 - probs)
            splits, leaf_ids = [], np.zeros(len(labels), int)
            for _ in range(depth):
                feature, threshold = _find_best_split(
                    features, leaf_ids, residuals, hessians
                )
                splits.append({"feature": feature, "above": threshold})
                leaf_ids = 2 * leaf_ids + (features[:, feature] > threshold)
            res_sum, hess_sum = (
                np.bincount(leaf_ids, stat, 1 << depth)
                for stat in (residuals, hessians)
            )
            leaf_values = learning_rate * res_sum / (hess_sum + 1)
            logits += leaf_values[leaf_ids]
            trees.append({"splits": splits, "leaves": leaf_values.round(4).tolist()})
        return cls(trees)

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of label 1 for a feature array column."""

        def apply_split(leaf_id: Column, split: Column) -> Column:
            return 2 * leaf_id + (features[split["feature"]] > split["above"]).cast(
                "int"
            )

        def add_tree(logit: Column, tree: Column) -> Column:
            return (
                logit
                + tree["leaves"][F.aggregate(tree["splits"], F.lit(0), apply_split)]
            )

        trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_SCHEMA)
        return 1 / (1 + F.exp(-F.aggregate(trees, F.lit(0.0), add_tree)))
