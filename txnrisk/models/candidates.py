"""Score records with several newly fitted binary forests in a single pass."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.forest import Forest
from txnrisk.models.pipelines import BINARY_CLASS_LABELS, PipelineScorer
from txnrisk.models.store import DEFAULT_MAX_NODES
from txnrisk.schema import FEATURES
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import scratch_path


def add_risk_scores(
    records: DataFrame, pipelines: Sequence[PipelineModel]
) -> DataFrame:
    """Add `risks`: the class 1 probability from each `fit_binary_forest` pipeline, matching MLlib exactly.

    MLlib traverses every tree for every row, whereas `Forest` looks up the leaves for a whole batch at once. The
    cost of that lookup scales with leaf count rather than depth, so very large forests fall back to MLlib.
    """
    spark = records.sparkSession
    temp_cols = [f"_candidate_{i}" for i in range(len(pipelines))]
    if any(
        pipeline.stages[-1].totalNumNodes > DEFAULT_MAX_NODES for pipeline in pipelines
    ):
        for pipeline, name in zip(pipelines, temp_cols):
            records = PipelineScorer(pipeline).with_risk(records, name)
        return records.withColumn("risks", F.array(*temp_cols)).drop(*temp_cols)
    vote_cols = run_concurrently(
        spark, [partial(_build_votes_column, spark, pipeline) for pipeline in pipelines]
    )
    risks = (votes[1] / (votes[0] + votes[1]) for votes in map(F.col, temp_cols))
    return (
        records.withColumns(dict(zip(temp_cols, vote_cols)))
        .withColumn("risks", F.array(*risks))
        .drop(*temp_cols)
    )


def _build_votes_column(spark: SparkSession, pipeline: PipelineModel) -> Column:
    _, scaler, classifier = pipeline.stages
    path = scratch_path(spark, "trees")
    classifier.save(path)
    # MLlib gives each tree's root the ID 0, and `Forest` only uses the depth to identify roots.
    nodes_df = (
        spark.read.parquet(f"{path}/data")
        .selectExpr("bigint(treeID) AS tree_id", "nodeData.*")
        .selectExpr(
            "tree_id",
            "shiftleft(tree_id, 32) + id AS node_id",
            "least(id, 1) AS depth",
            "split.featureIndex AS feature_index",
            "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS threshold",
            "shiftleft(tree_id, 32) + leftChild AS left_id",
            "shiftleft(tree_id, 32) + rightChild AS right_id",
            "impurityStats AS class_weights",
        )
    )
    # Multiply by the reciprocal, as the scaler does. Dividing could round a value across a split threshold.
    scale_factors = (1 / std if std else 0.0 for std in scaler.std.toArray().tolist())
    scaled_features = [
        F.col(name).cast("double") * factor
        for name, factor in zip(FEATURES, scale_factors)
    ]
    return Forest(nodes_df.toArrow(), BINARY_CLASS_LABELS, [1.0] * len(FEATURES)).votes(
        scaled_features
    )
