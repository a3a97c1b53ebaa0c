"""Queries that fit new models on the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs import training, validation
from txnrisk.models.baselines import cluster_by_behaviour, fit_logistic_coefficients
from txnrisk.sources.data_folder import RECORDS, read_records_with_ids
from txnrisk.sources.scratch import scratch_path


def train_binary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a class-balanced safe-versus-ransomware random forest, then score the table."""
    return training.train_binary(
        spark, RECORDS.path(data_dir), scratch_path(spark, "model")
    )


def train_family_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest family classifier, evaluating it on a 20% holdout set."""
    return training.train_families(
        spark, RECORDS.path(data_dir), scratch_path(spark, "model")
    )


def train_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the binary random forest using class weights instead of undersampling."""
    return training.train_weighted(
        spark, RECORDS.path(data_dir), scratch_path(spark, "model")
    )


def retrain_on_false_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the binary random forest with two rounds of hard negative mining on the top-scoring safe records."""
    return training.retrain_on_false_alerts(
        spark, RECORDS.path(data_dir), scratch_path(spark, "model")
    )


def holdout_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the binary random forest on addresses held out from training."""
    return validation.holdout_by_address(spark, RECORDS.path(data_dir))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each of the last three years with a random forest trained on the preceding years."""
    return validation.backtest_by_year(spark, RECORDS.path(data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cross-validated grid search over tree count (20, 100) and depth (5, 8), and save the best model."""
    return validation.tune_forest(
        spark, RECORDS.path(data_dir), scratch_path(spark, "model")
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-balanced logistic regression, as a baseline for the random forest."""
    return fit_logistic_coefficients(read_records_with_ids(spark, data_dir))


def cluster_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ransomware records into eight clusters by their behavioural features."""
    return cluster_by_behaviour(read_records_with_ids(spark, data_dir))
