"""Brute-force reference implementations of computations that can't be expressed in SQL."""

import math
from itertools import combinations

import numpy as np


def compute_metrics(labels: np.ndarray, scores: np.ndarray) -> dict[str, float]:
    pos_scores = scores[labels == 1]
    neg_scores = scores[labels == 0]
    return {
        "auc": np.mean(
            (pos_scores[:, None] > neg_scores)
            + 0.5 * (pos_scores[:, None] == neg_scores)
        ),
        "ks": max(
            abs(np.mean(pos_scores <= score) - np.mean(neg_scores <= score))
            for score in scores
        ),
        "average_precision": np.mean(
            [labels[scores >= score].mean() for score in pos_scores]
        ),
        "brier": np.mean((labels - scores) ** 2),
    }


def log_loss(labels: np.ndarray, probabilities: np.ndarray) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights that minimize summed log loss plus half the squared coefficients, with the intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty_mask = np.append(np.ones(features.shape[1]), 0)
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = logistic_probabilities(weights, features)
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(penalty_mask)
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (p - labels) + penalty_mask * weights
        )
    return weights


def logistic_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1])))


def encode(pdf, train_mask, numeric_cols, categorical_cols=()) -> np.ndarray:
    """Build a feature matrix from a pandas DataFrame, fitting imputation, scaling and encoding on the training rows."""
    columns = []
    for name in numeric_cols:
        imputed = pdf[name].astype(float).fillna(pdf[name][train_mask].median())
        std = (
            imputed[train_mask].std(ddof=0) if imputed[train_mask].nunique() > 1 else 1
        )
        columns.append(((imputed - imputed[train_mask].mean()) / std).fillna(0))
    for name in categorical_cols:
        train_values = pdf[name][train_mask].dropna()
        columns += [
            pdf[name].fillna(train_values.mode().min()) == category
            for category in sorted(set(train_values))
        ]
    return np.column_stack(columns).astype(float)


def expected_tree_output(
    tree: dict, features: list[float], known: set[int], node_id: int = 0
) -> float:
    """Return a tree's expected output given the ``known`` features, averaging other splits by training weight."""
    node = tree[node_id]
    if node.feature_no is None:
        return node.leaf_value
    if node.feature_no in known:
        goes_left = features[node.feature_no] <= node.threshold
        return expected_tree_output(
            tree, features, known, node.left_child if goes_left else node.right_child
        )
    children = node.left_child, node.right_child
    weighted = [
        tree[child].training_weight * expected_tree_output(tree, features, known, child)
        for child in children
    ]
    return sum(weighted) / node.training_weight


def shapley_values(trees: list[dict], features: list[float]) -> list[float]:
    """Compute each feature's mean marginal contribution over all subsets of the other features in each tree."""
    values = [0.0] * len(features)
    for tree in trees:
        used = {node.feature_no for node in tree.values()} - {None}
        subsets = [
            frozenset(subset)
            for size in range(len(used) + 1)
            for subset in combinations(used, size)
        ]
        outputs = {
            subset: expected_tree_output(tree, features, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in used - subset:
                n_perms = math.factorial(len(subset)) * math.factorial(
                    len(used) - len(subset) - 1
                )
                values[feature] += (
                    n_perms
                    / math.factorial(len(used))
                    * (outputs[subset | {feature}] - outputs[subset])
                )
    return values
