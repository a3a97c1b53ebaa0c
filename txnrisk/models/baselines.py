"""Baseline models for exploratory analysis: logistic regression and k-means clustering."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.features import has_finite_features, signed_log
from txnrisk.models.fitting import repartition_for_training
from txnrisk.operators.classes import OnInvalid, filter_flagged, validate_features
from txnrisk.operators.features import standardise
from txnrisk.schema import FEATURES
from txnrisk.sources.scratch import checkpoint
from txnrisk.sources.tables import create_small_dataframe

# Features that describe transaction behaviour rather than timing.
BEHAVIOUR_FEATURES = ("length", "weight", "count", "looped", "neighbors", "income")


def fit_logistic_coefficients(
    records: DataFrame, penalty: float = 0.01, on_invalid: OnInvalid = "skip"
) -> DataFrame:
    """Fit a class-balanced logistic regression on standardised features and return each `term` and `coefficient`.

    The objective is the mean of the two per-class log losses plus `penalty` / 2 times the sum of squared
    coefficients. This baseline shows how much of the forest's performance a linear model can achieve.
    """
    valid_df, class_counts, _ = validate_features(records, on_invalid)
    weight = class_counts.balancing_weight()
    weighted_df = standardise(valid_df, FEATURES).withColumn("row_weight", weight)
    regression = LogisticRegression(
        labelCol="binary_label",
        weightCol="row_weight",
        regParam=penalty,
        standardization=False,
    )
    # MLlib packs and caches its own copy of the rows for iterative training.
    model = regression.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            weighted_df
        )
    )
    terms = [
        *zip(FEATURES, model.coefficients.toArray().tolist()),
        ("intercept", model.intercept),
    ]
    return create_small_dataframe(
        records.sparkSession, terms, "term string, coefficient double"
    )


def cluster_by_behaviour(
    records: DataFrame, num_clusters: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster ransomware records with k-means, ignoring their labels, to find families with similar behaviour.

    Returns each record's `cluster` and its `distance` to that cluster's centroid.
    """
    flagged_df = filter_flagged(records).filter(has_finite_features(BEHAVIOUR_FEATURES))
    log_df = flagged_df.select(
        "txn_id",
        "label",
        *(signed_log(name).alias(name) for name in BEHAVIOUR_FEATURES),
    )
    # Checkpoint because these records are a small subset of the table and are read several times.
    scaled_df = standardise(
        checkpoint(log_df.repartition("txn_id")), BEHAVIOUR_FEATURES
    )
    num_rows, max_value = scaled_df.agg(
        F.count("*"), F.max(F.greatest(*BEHAVIOUR_FEATURES))
    ).first()
    if not max_value:
        # No value exceeds its mean, so there are fewer than two distinct points and MLlib's k-means would fail.
        return scaled_df.selectExpr("txn_id", "label", "0 AS cluster", "0D AS distance")

    features_df = VectorAssembler(
        inputCols=list(BEHAVIOUR_FEATURES), outputCol="features"
    ).transform(scaled_df)
    k_means = KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
    clustered_df = k_means.fit(
        repartition_for_training(features_df, ["features"], num_rows)
    ).transform(features_df)

    # Recompute the centroids, as the fitted ones lag the final assignments by one iteration.
    # The broadcast has only one row per cluster.
    centroids_df = clustered_df.groupBy("cluster").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in BEHAVIOUR_FEATURES)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in BEHAVIOUR_FEATURES)
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        "txn_id", "label", "cluster", distance.alias("distance")
    )
