"""Score records with a saved random forest, one Arrow batch at a time.

Each leaf is an axis-aligned box in feature space, and a record falls in exactly one box per tree. The boxes are
stored as bitmasks per feature and value range, as in QuickScorer (Lucchese et al., SIGIR 2015), so one AND
per feature finds a record's leaf in all trees at once. Scoring requires no joins or shuffles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import ModelError
from txnrisk.functions.columns import array_argmax
from txnrisk.schema import FEATURES

# Each tree's leaves are split into groups whose bitmask fits in one machine word. A record that matches no
# leaf in a group maps to a trailing sentinel slot, whose value is zero.
GROUP_SIZE = 32

# Sized so that a chunk's bitmasks fit in one CPU core's cache.
CHUNK_ROWS = 1024


@dataclass(frozen=True)
class LeafIndex:
    """Split thresholds per feature, with bitmasks of the reachable leaves for each bin between thresholds."""

    thresholds: list[np.ndarray]
    masks: list[np.ndarray]

    @classmethod
    def of(
        cls, lower: np.ndarray, upper: np.ndarray, group: np.ndarray, slot: np.ndarray
    ) -> Self:
        """Build the index from each leaf's per-feature bounds, (`lower`, `upper`]."""
        bounds = list(zip(lower.T, upper.T))
        thresholds = [
            np.setdiff1d(np.concatenate(pair), [-np.inf, np.inf]) for pair in bounds
        ]
        num_groups = int(group.max()) + 1
        leaf_bits = np.uint32(1) << slot.astype(np.uint32)
        masks = []
        for splits, (low, high) in zip(thresholds, bounds):
            start_bin = np.searchsorted(splits, low, side="right")
            end_bin = np.maximum(np.searchsorted(splits, high) + 1, start_bin)
            toggles = np.zeros((len(splits) + 2, num_groups), np.uint32)
            np.bitwise_xor.at(toggles, (start_bin, group), leaf_bits)
            np.bitwise_xor.at(toggles, (end_bin, group), leaf_bits)
            masks.append(np.bitwise_xor.accumulate(toggles))
        return cls(thresholds, masks)

    def total(self, features: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
        """Sum `values[group, slot]` over the leaves that each record reaches, in tree order."""
        bins = [
            np.searchsorted(splits, feature)
            for splits, feature in zip(self.thresholds, features)
        ]
        num_rows = len(bins[0])
        slots = np.empty((len(values), num_rows), np.uint8)
        for start in range(0, num_rows, CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            leaf_masks = self.masks[0].take(bins[0][chunk], axis=0)
            for masks, feature_bins in zip(self.masks[1:], bins[1:]):
                leaf_masks &= masks.take(feature_bins[chunk], axis=0)
            slots[:, chunk] = np.bitwise_count(leaf_masks - 1).T
        total = np.zeros((num_rows, *values.shape[2:]))
        for group_values, group_slots in zip(values, slots):
            total += group_values.take(group_slots, axis=0)
        return total


class Forest:
    """A fitted random forest that scores valid records in batch or streaming DataFrames.

    `nodes` has one row per node: `node_id`, `tree_id`, `depth`, `feature_index` (-1 for a leaf),
    `threshold`, `left_id`, `right_id` and `class_weights`. Features are divided by `divisors` before scoring.
    """

    def __init__(
        self, nodes: pa.Table, class_labels: Sequence[str], divisors: Sequence[float]
    ):
        self.class_labels = list(class_labels)
        self._divisors = list(divisors)

        nodes = nodes.sort_by("node_id")
        class_probs = _normalise_class_weights(nodes, len(self.class_labels))
        risk = class_probs[:, 1] if len(self.class_labels) > 1 else np.zeros(len(nodes))

        # Exclude trees whose bootstrap sample was empty.
        roots = np.flatnonzero(
            (nodes["depth"].to_numpy() == 0) & class_probs.any(axis=1)
        )
        if not len(roots):
            raise ModelError("the forest has no trees")
        self.tree_count = len(roots)
        self.baseline = float(risk[roots].mean())

        leaves, lower, upper, contributions = _trace_paths(nodes, roots, risk)
        leaves, group, slot = _index_leaves(leaves, nodes["tree_id"].to_numpy())

        def build_lookup(values: np.ndarray) -> np.ndarray:
            table = np.zeros((group[-1] + 1, GROUP_SIZE + 1, *values.shape[1:]))
            table[group, slot] = values[leaves]
            return table

        self._index = LeafIndex.of(lower[leaves], upper[leaves], group, slot)
        self._shares = build_lookup(class_probs)
        self._risk = build_lookup(risk)
        self._credits = build_lookup(contributions)

    def transform(self, records: DataFrame) -> DataFrame:
        """Add `raw_prediction` (class probabilities summed over the trees), `probability` and `prediction`."""
        return (
            records.withColumn("raw_prediction", self._summed(self._shares))
            .withColumn(
                "probability", self._per_tree("raw_prediction", len(self.class_labels))
            )
            .withColumn("prediction", array_argmax(F.col("probability")).cast("double"))
        )

    def with_risk(
        self, records: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add only the class 1 probability, as a double column."""
        return records.withColumn(
            output_col, self._summed(self._risk) / self.tree_count
        )

    def votes(self, features: Sequence[Column | str]) -> Column:
        """Return the class probabilities summed over the trees, for the given feature columns."""
        return self._summed(self._shares, features)

    def with_contributions(self, records: DataFrame) -> DataFrame:
        """Add `contributions`: each feature's contribution to the class 1 probability, relative to `baseline`.

        At each split on the decision path, the change in class 1 probability is attributed to the split feature.
        """
        summed_df = records.withColumn("contributions", self._summed(self._credits))
        return summed_df.withColumn(
            "contributions", self._per_tree("contributions", len(FEATURES))
        )

    def _per_tree(self, sums_col: str, length: int) -> Column:
        return F.array(*(F.col(sums_col)[i] / self.tree_count for i in range(length)))

    def _summed(
        self, values: np.ndarray, features: Sequence[Column | str] = FEATURES
    ) -> Column:
        index, divisors = self._index, self._divisors

        @F.arrow_udf("double" if values.ndim == 2 else "array<double>")
        def sum_over_trees(*columns: pa.Array) -> pa.Array:
            raw_features = (column.to_numpy(zero_copy_only=False) for column in columns)
            total = index.total(
                [
                    feature / divisor
                    for feature, divisor in zip(raw_features, divisors, strict=True)
                ],
                values,
            )
            if total.ndim == 1:
                return pa.array(total)
            offsets = np.arange(0, total.size + 1, total.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, total.ravel())

        # The UDF is pure. It is marked nondeterministic only to stop Catalyst evaluating it twice when a filter follows.
        return sum_over_trees.asNondeterministic()(*features)


def _normalise_class_weights(nodes: pa.Table, num_classes: int) -> np.ndarray:
    """Normalise each node's class weights to sum to 1. Nodes with zero total weight get all zeros."""
    weights = (
        nodes["class_weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), num_classes)
    )
    total = weights.sum(axis=1, keepdims=True)
    return np.divide(weights, total, out=np.zeros_like(weights), where=total > 0)


def _index_leaves(
    leaves: np.ndarray, node_tree_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the leaves sorted by tree, with each leaf's group and slot. A group never spans two trees."""
    leaves = leaves[np.argsort(node_tree_ids[leaves], kind="stable")]
    leaf_tree_ids = node_tree_ids[leaves]
    slot = (
        np.arange(len(leaves)) - np.searchsorted(leaf_tree_ids, leaf_tree_ids)
    ) % GROUP_SIZE
    return leaves, np.cumsum(slot == 0) - 1, slot


def _trace_paths(
    nodes: pa.Table, roots: np.ndarray, risk: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Traverse all trees breadth-first, returning the leaves and each node's feature bounds and path contributions."""
    node_ids, feature, threshold = (
        nodes[name].to_numpy() for name in ("node_id", "feature_index", "threshold")
    )
    left, right = (
        np.searchsorted(node_ids, nodes[name].to_numpy())
        for name in ("left_id", "right_id")
    )
    shape = (len(nodes), len(FEATURES))
    lower = np.full(shape, -np.inf)
    upper = np.full(shape, np.inf)
    contributions = np.zeros(shape)

    leaves, level, num_visited = [], roots, 0
    while len(level):
        num_visited += len(level)
        if num_visited > len(nodes):
            raise ModelError("the forest's nodes do not form trees")
        leaves.append(level[feature[level] < 0])
        parents = level[feature[level] >= 0]
        split_features = feature[parents]
        for children in (left[parents], right[parents]):
            for path_state in (lower, upper, contributions):
                path_state[children] = path_state[parents]
            contributions[children, split_features] += risk[children] - risk[parents]
        upper[left[parents], split_features] = np.minimum(
            upper[parents, split_features], threshold[parents]
        )
        lower[right[parents], split_features] = np.maximum(
            lower[parents, split_features], threshold[parents]
        )
        level = np.concatenate([left[parents], right[parents]])
    return np.concatenate(leaves), lower, upper, contributions
