"""Tests for verdicts, classification metrics, score calibration and confidence intervals."""

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_df, make_score, write_parquet_file
from txnrisk.jobs.scoring import calibrate
from txnrisk.operators.bootstrap import bootstrap_rate_interval
from txnrisk.operators.isotonic import apply_calibration, fit_calibration
from txnrisk.operators.metrics import (
    compute_binary_metrics,
    count_class_outcomes,
    compute_multiclass_metrics,
)
from txnrisk.reports.scores import compute_rate_intervals, select_valid_scores, verdicts
from txnrisk.schema import SCORE_SCHEMA


def test_threshold_applies_to_float32_certainty(spark):
    probabilities = [0.29999999, 0.299999998, 0.3, 0.31]
    scores_df = make_df(
        spark, [make_score(*entry) for entry in enumerate(probabilities)], SCORE_SCHEMA
    )
    rows = sorted(verdicts(scores_df).collect())
    assert [row["status"] for row in rows] == ["✅ SAFE"] + ["⚠️ RANSOMWARE"] * 3
    assert [row["certainty"] for row in rows] == np.float32(probabilities).tolist()


def test_class_imbalance_inflates_weighted_f1_for_all_negative_predictions(spark):
    labels_df = spark.range(100).selectExpr("int(id = 0) AS binary_label")
    metrics = compute_binary_metrics(labels_df, F.lit(False)).first()
    assert (metrics["accuracy"], metrics["weighted_f1"]) == pytest.approx(
        (0.99, 0.985025), abs=1e-6
    )


def test_multiclass_metrics_match_mllib(spark):
    df = spark.range(500).selectExpr(
        "double(id * id % 7) AS label", "double(id % 11 % 4) AS prediction"
    )
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in ("accuracy", "f1")
    ]
    assert list(
        compute_multiclass_metrics(
            count_class_outcomes(df, "label", "prediction")
        ).first()
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def score_log():
    """Return scores for three models: a good one with many ties, an inverted one, and one with a single score."""
    rng = random.Random(5)
    scores = [make_score(0, 0.4, "Ash", "single")]
    for score_id in range(1, 900):
        model = rng.choice(["good", "good", "backwards"])
        p = rng.randrange(41) / 40
        is_positive = rng.random() < (p * p if model == "good" else 1 - p)
        scores.append(
            make_score(
                score_id,
                p,
                rng.choice(["Ash", None]) if is_positive else "white",
                model,
            )
        )
    return scores


def assert_isotonic(calibrated_df):
    for _, model_pdf in calibrated_df.toPandas().groupby("model_name"):
        expected = brute_force.fit_isotonic(
            model_pdf["probability"], model_pdf["binary_label"]
        )
        assert model_pdf["calibrated"].tolist() == pytest.approx(
            model_pdf["probability"].map(expected).tolist()
        )


def test_calibration_is_exact_with_multiple_merge_passes(
    spark, no_broadcasts, score_log
):
    scores_df = select_valid_scores(make_df(spark, score_log, SCORE_SCHEMA))
    calibrated_df = apply_calibration(scores_df, fit_calibration(scores_df, fan_in=2))
    assert calibrated_df.count() == len(score_log)
    assert_isotonic(calibrated_df)


def test_saved_calibration_applies_to_new_scores(spark, tmp_path, score_log):
    dirty_scores = [*score_log[:50], make_score(-1, None), make_score(-2, float("nan"))]
    log_path = write_parquet_file(
        tmp_path / "log.parquet", score_log + dirty_scores, SCORE_SCHEMA
    )
    calibrated_df = calibrate(spark, log_path, f"{tmp_path}/steps").withColumnRenamed(
        "raw_probability", "probability"
    )
    assert sorted(row["score_id"] for row in calibrated_df.collect()) == list(
        range(len(score_log))
    )
    assert_isotonic(calibrated_df)

    calibrated_at_half = calibrated_df.where(
        "model_name = 'good' AND probability = 0.5"
    ).first()["calibrated"]
    expected = {
        ("good", 0.51): calibrated_at_half,
        ("single", 0.0): 1.0,
        ("single", 1.0): 1.0,
        ("unknown", 0.5): None,
    }
    new_scores_df = spark.createDataFrame(
        list(expected), "model_name string, probability double"
    )
    actual = apply_calibration(
        new_scores_df, spark.read.parquet(f"{tmp_path}/steps")
    ).collect()
    assert {(model, p): value for model, p, value in actual} == expected


@pytest.mark.parametrize("kinds_per_task", [3, 2000])
def test_confidence_interval_matches_naive_cluster_bootstrap(
    spark, many_tasks, kinds_per_task
):
    rng = np.random.default_rng(2)
    cluster_sizes = np.array([150, *rng.integers(1, 8, 79)])
    hits = np.array([120, *rng.binomial(cluster_sizes[1:], 0.3)])
    scores = [
        ("m", address or None, n < int(hits[address]))
        for address in range(80)
        for n in range(cluster_sizes[address])
    ]
    scores_df = spark.createDataFrame(scores, "model string, address int, hit boolean")
    (interval,) = bootstrap_rate_interval(
        scores_df, ["model"], "address", "hit", kinds_per_task=kinds_per_task
    ).collect()

    sample_indices = rng.integers(0, 80, (50_000, 80))
    low, high = np.quantile(
        hits[sample_indices].sum(axis=1) / cluster_sizes[sample_indices].sum(axis=1),
        [0.025, 0.975],
    )
    assert interval["estimate"] == pytest.approx(hits.sum() / cluster_sizes.sum())
    assert (interval["low"], interval["high"]) == pytest.approx(
        (low, high), abs=0.03 * (high - low)
    )


def test_confidence_interval_has_zero_width_for_single_address(spark):
    scores = [
        make_score(1, 0.9, "Ash"),
        make_score(1, 0.9, "Ash"),
        make_score(2, 0.1, None),
        make_score(3, 0.3, address=None),
    ]
    assert set(
        compute_rate_intervals(make_df(spark, scores, SCORE_SCHEMA)).collect()
    ) == {
        ("m", "recall", 0.5, 0.5, 0.5),
        ("m", "false_alert_rate", 1.0, 1.0, 1.0),
    }
