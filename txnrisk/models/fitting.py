"""Fit random forests with MLlib."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from txnrisk.errors import EmptyClassError, InvalidRecordsError
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.operators.classes import ClassCounts
from txnrisk.operators.sampling import in_balanced_sample
from txnrisk.schema import FEATURES
from txnrisk.session import cached

# Default forest sizes. Other hyperparameters use MLlib's defaults: Gini impurity, 32 bins, bootstrap sampling.
BINARY_TREES = 100
FAMILY_TREES = 20
MAX_DEPTH = 5

# Every node stores a weight per class, so noisy, high-cardinality label columns are rejected by default.
MAX_CLASSES = 10_000

# Between these bounds, the rows per task grow with the square root of the training row count.
MIN_ROWS_PER_TASK = 500
MAX_ROWS_PER_TASK = 1_000_000

# Up to this row count, training is safe even if all rows are in a single scan partition.
MAX_ROWS_FROM_SCAN = 500_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest size and bootstrap sampling seed."""

    num_trees: int = BINARY_TREES
    max_depth: int = MAX_DEPTH
    seed: int = DEFAULT_SEED

    def classifier(self, label_col: str) -> RandomForestClassifier:
        """Return an unfitted classifier that predicts `label_col` from `features`."""
        return RandomForestClassifier(
            labelCol=label_col,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            seed=self.seed,
        )


def repartition_for_training(
    df: DataFrame, columns: Sequence[str], num_rows: int
) -> DataFrame:
    """Select `columns` and repartition evenly, deriving the partition count from the approximate `num_rows`.

    MLlib's sampling depends on partitioning and row order. Both are determined only by `txn_id` and `num_rows`,
    so a seed gives the same model on any cluster, and a lost partition is recomputed identically.
    """
    num_partitions = (
        max(math.isqrt(num_rows // MIN_ROWS_PER_TASK), num_rows // MAX_ROWS_PER_TASK)
        + 1
    )
    return (
        df.select("txn_id", *columns)
        .repartition(num_partitions, "txn_id")
        .sortWithinPartitions("txn_id")
        .drop("txn_id")
    )


def cache_training_set(
    df: DataFrame, columns: Sequence[str], num_rows: int
) -> AbstractContextManager[DataFrame]:
    """Repartition a training sample and cache it, since the pipeline stages make several passes over it."""
    return cached(repartition_for_training(df, columns, num_rows))


def prepare_unsampled_training_set(
    df: DataFrame, columns: Sequence[str], num_rows: int
) -> DataFrame:
    """Select `columns` for forest training, repartitioning only if `num_rows` exceeds `MAX_ROWS_FROM_SCAN`.

    MLlib caches its own copy of the data, with a sample count per row and tree. That is many times the stored
    size, so scan partitions, which are sized by bytes on disk, are too large for it.
    """
    return (
        df.select(*columns)
        if num_rows <= MAX_ROWS_FROM_SCAN
        else repartition_for_training(df, columns, num_rows)
    )


def cache_balanced_training_set(
    usable: DataFrame, counts: ClassCounts, seed: int
) -> AbstractContextManager[DataFrame]:
    """Cache a training set of all ransomware records, with safe records downsampled to about the same count."""
    num_rows = counts.flagged + min(counts.safe, counts.flagged)
    return cache_training_set(
        usable.filter(in_balanced_sample(counts, seed)),
        [*FEATURES, "label", "binary_label"],
        num_rows,
    )


def fit_binary_forest(
    training: DataFrame, settings: ForestSettings, weight: str | None = None
) -> PipelineModel:
    """Fit a pipeline that scales the features to unit variance and predicts `binary_label` with a random forest."""
    forest = settings.classifier("binary_label")
    if weight is not None:
        forest.setWeightCol(weight)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(
            inputCol="raw_features", outputCol="features", withMean=False, withStd=True
        ),
        forest,
    ]
    # Declaring the class count in the metadata saves MLlib a pass over the data to infer it.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return Pipeline(stages=stages).fit(
        training.withMetadata("binary_label", label_metadata)
    )


def fit_balanced_forest(
    usable: DataFrame, counts: ClassCounts, settings: ForestSettings
) -> PipelineModel:
    """Balance the classes using the given class counts, then fit a binary forest pipeline."""
    with cache_balanced_training_set(usable, counts, settings.seed) as training:
        return fit_binary_forest(training, settings)


def fit_family_forest(
    labelled: DataFrame, settings: ForestSettings, max_classes: int = MAX_CLASSES
) -> PipelineModel:
    """Fit a pipeline that indexes the labels and trains a multiclass forest on unscaled features."""
    training = labelled.select(*FEATURES, "label")
    indexer = StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc"
    ).fit(training)
    num_classes = len(indexer.labels)
    if not num_classes:
        raise EmptyClassError("there are no labelled records to train on")
    if num_classes > max_classes:
        raise InvalidRecordsError(
            f"there are {num_classes} different labels, and max_classes is {max_classes}"
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(
        stages=[assembler, indexer, settings.classifier("label_index")]
    ).fit(training)
