"""Test helpers that validate a table of boosted trees by replaying training with an exhaustive split search."""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest


def soft_threshold(residual_sum, settings):
    return np.sign(residual_sum) * np.maximum(np.abs(residual_sum) - settings.l1, 0)


def compute_split_gains(left_masks, residuals, settings):
    """Return the gain of each split, given as a boolean mask of its left child, or 0 if either child is too small."""
    counts = [left_masks.sum(axis=-1), (~left_masks).sum(axis=-1), len(residuals)]
    totals = [left_masks @ residuals, ~left_masks @ residuals, residuals.sum()]
    left, right, parent = (
        soft_threshold(total, settings) ** 2 / (count + settings.l2)
        for total, count in zip(totals, counts)
    )
    return np.where(
        np.minimum(*counts[:2]) >= settings.min_child_rows, left + right - parent, 0
    )


def find_best_gain(features, residuals, settings):
    best_gain = 0
    for column in features.T:
        left_masks = column <= np.unique(column)[:, None]
        best_gain = max(
            best_gain,
            compute_split_gains(
                np.vstack([left_masks, left_masks | np.isnan(column)]),
                residuals,
                settings,
            ).max(),
        )
    return best_gain


def validate_and_predict(
    nodes,
    features,
    targets,
    is_train,
    settings,
    should_check_best_gain=lambda node: True,
):
    """Validate one model's nodes and return its predictions. Rows with a NaN target are used only for prediction."""
    predictions = np.full(len(targets), targets[is_train].mean())
    sorted_nodes = sorted(nodes, key=itemgetter("tree", "node"))
    for expected_tree_id, (tree_id, tree_nodes) in enumerate(
        groupby(sorted_nodes, itemgetter("tree")), 1
    ):
        residuals = targets - predictions
        rows_by_node = {1: np.arange(len(targets))}
        for node in tree_nodes:
            rows = rows_by_node.pop(node["node"])
            train_rows = rows[is_train[rows]]
            expected_value = (
                settings.learning_rate
                * soft_threshold(residuals[train_rows].sum(), settings)
                / (len(train_rows) + settings.l2)
            )
            assert (node["rows"], node["value"]) == pytest.approx(
                (len(train_rows), expected_value), abs=1e-9
            )
            if should_check_best_gain(node):
                best_gain = find_best_gain(
                    features[train_rows], residuals[train_rows], settings
                ) * (node["node"] < 2**settings.max_depth)
                assert (node["gain"] or 0) == pytest.approx(
                    best_gain if best_gain > settings.min_gain else 0, abs=1e-8
                )
            if node["feature"] is None:
                predictions[rows] += node["value"]
                continue
            feature_values = features[rows, node["feature"]]
            is_left = np.where(
                np.isnan(feature_values),
                node["null_left"],
                feature_values < node["threshold"],
            )
            assert node["gain"] == pytest.approx(
                compute_split_gains(
                    is_left[is_train[rows]], residuals[train_rows], settings
                ),
                abs=1e-7,
            )
            rows_by_node |= {
                2 * node["node"]: rows[is_left],
                2 * node["node"] + 1: rows[~is_left],
            }
        expected_rmse = np.sqrt(np.nanmean((targets - predictions)[~is_train] ** 2))
        assert (
            tree_id == expected_tree_id
            and not rows_by_node
            and node["validation_rmse"] == pytest.approx(expected_rmse, abs=1e-9)
        )
    assert sorted_nodes[-1]["validation_rmse"] == min(
        node["validation_rmse"] for node in sorted_nodes
    )
    return predictions


def reference_contributions(nodes, row):
    """Return per-feature contributions for one row by traversing its decision path in each tree, node by node."""
    nodes_by_id = {(node["tree"], node["node"]): node for node in nodes}
    contributions = np.zeros(len(row))
    for node in [node for node in nodes if node["node"] == 1]:
        while (feature := node["feature"]) is not None:
            is_left = (
                node["null_left"]
                if np.isnan(row[feature])
                else row[feature] < node["threshold"]
            )
            child = nodes_by_id[node["tree"], 2 * node["node"] + (not is_left)]
            contributions[feature] += child["value"] - node["value"]
            node = child
    return contributions
