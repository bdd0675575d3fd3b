"""Brute-force reference implementations used to verify the distributed code."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, l2: float
) -> np.ndarray:
    """Fit by damped Newton steps and return the coefficients, with the unpenalised intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([l2] * features.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T @ (design * (weights * probs * (1 - probs))[:, None]) + ridge
        coefs -= (
            np.linalg.solve(
                hessian, design.T @ (weights * (probs - labels)) + ridge @ coefs
            )
            / 2
        )
    return coefs


def isotonic_fit(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, list[float]]:
    """Return the distinct scores and their isotonic regression values, using the max-min formula."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_frauds, cum_counts = (
        np.append(0, np.cumsum(np.bincount(inverse, weights)))
        for weights in (labels, None)
    )
    return unique_scores, [
        max(
            (
                (cum_frauds[i + 1 :] - cum_frauds[start])
                / (cum_counts[i + 1 :] - cum_counts[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(unique_scores))
    ]


def _trees(bundle: dict) -> list[dict]:
    tree_ids = {node["tree_id"] for node in bundle["nodes"]}
    return [
        {
            node["node_id"]: node
            for node in bundle["nodes"]
            if node["tree_id"] == tree_id
        }
        for tree_id in tree_ids
    ]


def _expected_leaf(tree: dict, known_features: dict, node_id: int = 0) -> float:
    node = tree[node_id]
    if node.get("feature") is None:
        return node["leaf_value"]
    if node["feature"] in known_features:
        return _expected_leaf(
            tree,
            known_features,
            node[
                (
                    "left_id"
                    if known_features[node["feature"]] < node["threshold"]
                    else "right_id"
                )
            ],
        )
    children = (node["left_id"], node["right_id"])
    return (
        sum(
            tree[child]["cover"] * _expected_leaf(tree, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def expected_margin(bundle: dict, known_features: dict) -> float:
    return bundle["intercept"] + sum(
        _expected_leaf(tree, known_features) for tree in _trees(bundle)
    )


def shapley_values(bundle: dict, features: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every subset of the features used in each tree."""
    contributions = {feature["name"]: 0.0 for feature in bundle["features"]}
    for tree in _trees(bundle):
        used = {node["feature"] for node in tree.values() if node.get("feature")}
        subsets = [
            frozenset(subset)
            for size in range(len(used) + 1)
            for subset in combinations(used, size)
        ]
        expectations = {
            subset: _expected_leaf(tree, {name: features[name] for name in subset})
            for subset in subsets
        }
        for subset in subsets:
            for name in used - subset:
                contributions[name] += (
                    (expectations[subset | {name}] - expectations[subset])
                    / len(used)
                    / math.comb(len(used) - 1, len(subset))
                )
    return contributions


def count_terms(text: str, block: str) -> Counter:
    if block == "word":
        words = re.findall(r"\w{2,}", text.lower())
        return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])
    padded = [f" {word} " for word in text.lower().split()]
    return Counter(
        word[start : start + size]
        for word in padded
        for size in range(2, 6)
        for start in range(len(word) - size + 1)
    )
