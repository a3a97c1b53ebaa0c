"""Queries that audit the labels and prepare the transaction table for training."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs import datasets
from txnrisk.operators.features import attach_label_index, scale_to_unit_deviation
from txnrisk.operators.sampling import assign_split, draw_per_class, shuffle_rows
from txnrisk.plans import sql_parts as sql
from txnrisk.reports.labels import compute_class_balance, audit_label_spellings
from txnrisk.schema import FEATURES
from txnrisk.sources.data_folder import RECORDS, read_records_with_ids
from txnrisk.sources.scratch import scratch_path


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each label's spelling variants and how training and alerting treat them."""
    return audit_label_spellings(RECORDS.read(spark, data_dir))


LABEL_AUDIT_SQL = f"""
SELECT label, count(*) AS records, {sql.BINARY_LABEL} AS binary_label,
       coalesce(label <> 'white', false) AS raises_alert,
       first_value(label) OVER (
           PARTITION BY translate(trim(label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ORDER BY count(*) DESC, label
       ) AS usual_label
FROM txn_records GROUP BY label
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and the undersampling rate needed to balance the classes."""
    return compute_class_balance(RECORDS.read(spark, data_dir))


CLASS_COUNTS_SQL = f"""
SELECT count(*) FILTER (class = 0) AS safe_rows, count(*) FILTER (class = 1) AS flagged_rows,
       flagged_rows / nullif(safe_rows, 0) AS ratio,
       count(*) FILTER (class = 0 AND usable) AS usable_safe_rows,
       count(*) FILTER (class = 1 AND usable) AS usable_flagged_rows,
       CASE WHEN usable_safe_rows > 0 THEN least(1, usable_flagged_rows / usable_safe_rows) END AS keep_rate
FROM (SELECT {sql.BINARY_LABEL} AS class, {sql.IS_VALID} AS usable FROM txn_records)
"""


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert table from historical records, using the same rule as the alert stream."""
    return datasets.backfill_alerts(
        spark, RECORDS.path(data_dir), scratch_path(spark, "alerts")
    )


BACKFILL_ALERTS_SQL = "SELECT * FROM txn_records WHERE label <> 'white'"


def split_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the safe and ransomware records separately, then read both back."""
    return datasets.split_by_class(
        spark, RECORDS.path(data_dir), scratch_path(spark, "classes")
    )


SPLIT_BY_CLASS_SQL = f"SELECT *, {sql.BINARY_LABEL} AS binary_label FROM txn_records"


def undersample_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all ransomware records and randomly undersample safe records to about the same count."""
    return datasets.undersample(spark, RECORDS.path(data_dir))


def sample_per_class(
    spark: SparkSession, data_dir: str, *, cap: int = 1000
) -> DataFrame:
    """Randomly sample exactly `cap` records per class, keeping all records of smaller classes."""
    return draw_per_class(read_records_with_ids(spark, data_dir), cap)


def shuffle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in a reproducible random order with a zero-based index."""
    return shuffle_rows(read_records_with_ids(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to the training or test set using a reproducible 80/20 split."""
    return assign_split(read_records_with_ids(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's feature vector, both raw and scaled to unit standard deviation."""
    return scale_to_unit_deviation(read_records_with_ids(spark, data_dir)).select(
        "txn_id", "raw_features", "features"
    )


SCALE_FEATURES_SQL = f"""
SELECT txn_id, {sql.FEATURE_LIST} AS raw_features,
       [{", ".join(f"coalesce({x} / nullif(stddev_samp({x}) OVER (), 0), 0)" for x in FEATURES)}] AS features
FROM txn_records WHERE {sql.IS_VALID}
"""


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled record a class index based on descending label frequency."""
    return attach_label_index(read_records_with_ids(spark, data_dir)).select(
        "txn_id", "label", "label_index"
    )


INDEX_LABELS_SQL = """
SELECT txn_id, label, label_index
FROM txn_records JOIN (
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS label_index
    FROM txn_records WHERE label NOTNULL GROUP BY label
) USING (label)
"""
