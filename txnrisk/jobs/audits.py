"""Data quality checks to run on a live topic before and while streaming jobs consume it."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.messages import decode_records
from txnrisk.reports.features import compute_feature_drift
from txnrisk.reports.topics import LATE_MINUTES, compute_partition_health
from txnrisk.schema import RECORD_SCHEMA
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import Topic, open_topic


def audit_topic(
    spark: SparkSession, topic: Topic | str, *, late_minutes: int = LATE_MINUTES
) -> DataFrame:
    """Report each partition's offset gaps, invalid messages and late arrivals."""
    return compute_partition_health(open_topic(topic).read(spark), late_minutes)


def measure_drift(spark: SparkSession, table: str, topic: Topic | str) -> DataFrame:
    """Report per-feature drift between the training table and the topic."""
    return compute_feature_drift(
        read_table(spark, table, RECORD_SCHEMA),
        decode_records(open_topic(topic).read(spark)),
    )
