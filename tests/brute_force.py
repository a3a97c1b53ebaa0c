"""Brute-force reference implementations for verifying the library's results."""

import numpy as np

from txnrisk.schema import FEATURES


def roc_area(labels, scores):
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def paths(model, nodes, row):
    """Yield the record's root-to-leaf decision path for each tree, ordered by tree id."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    scaled_features = [
        row[name] / divisor for name, divisor in zip(FEATURES, model["feature_scale"])
    ]
    for root in sorted(
        (node for node in nodes if node["depth"] == 0), key=lambda node: node["tree_id"]
    ):
        path = [root]
        while (node := path[-1])["feature_index"] >= 0:
            child_key = (
                "left_id"
                if scaled_features[node["feature_index"]] <= node["threshold"]
                else "right_id"
            )
            path.append(nodes_by_id[node[child_key]])
        yield path


def class_proportions(node):
    return np.array(node["class_weights"]) / sum(node["class_weights"])


def predict_probabilities(model, nodes, row):
    return np.mean(
        [class_proportions(path[-1]) for path in paths(model, nodes, row)], axis=0
    )


def fit_isotonic(scores, labels):
    """Return the isotonic regression fit for each distinct score, using the max-min formula."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    points = sorted(set(scores))
    interval_means = {
        (a, b): labels[(scores >= a) & (scores <= b)].mean()
        for a in points
        for b in points
        if a <= b
    }
    return {
        p: max(
            min(interval_means[a, b] for b in points if b >= p)
            for a in points
            if a <= p
        )
        for p in points
    }
