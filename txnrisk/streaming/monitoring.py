"""Windowed metrics, updated as messages arrive.

No watermark is set, so late messages are always counted in their event-time window. The state holds one
small row per window (and family), so it grows with the time range rather than with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import total_income
from txnrisk.functions.labels import binary_label
from txnrisk.functions.verdicts import ALERT_THRESHOLD, exceeds_alert_threshold
from txnrisk.models.store import load_binary_model
from txnrisk.session import session_settings
from txnrisk.sources.topics import Topic
from txnrisk.sources.updates import UpsertTable
from txnrisk.streaming.records import (
    stream_flagged,
    stream_records,
    filter_valid_messages,
)
from txnrisk.streaming.runner import StreamJob, to_upsert_table

# Partial aggregation leaves each task with one row per window before the shuffle. The cluster's default
# shuffle partition count would write thousands of nearly empty state files in every batch.
STATE_PARTITIONS = 4


def hourly_table(path: str) -> UpsertTable:
    """Return the output table of `count_hourly_alerts` at `path`."""
    schema = "hour_start timestamp, label string, alerts bigint, total_income double"
    return UpsertTable(path, schema, ["hour_start", "label"])


def quality_table(path: str) -> UpsertTable:
    """Return the output table of `watch_live_quality` at `path`."""
    schema = (
        "window_start timestamp, scored bigint, alerts bigint, flagged_rows bigint, caught bigint, "
        "precision double, recall double"
    )
    return UpsertTable(path, schema, ["window_start"])


def count_hourly_alerts(
    spark: SparkSession,
    topic: Topic | str,
    table: str,
    progress: str,
    *,
    drain: bool = False,
) -> StreamJob:
    """Upsert the count and total income of labelled alerts per UTC hour and ransomware family."""
    hourly_totals = (
        stream_flagged(spark, topic, progress)
        .groupBy(F.window("sent_at", "1 hour"), "label")
        .agg(F.count("*").alias("alerts"), total_income())
        .select(
            F.col("window.start").alias("hour_start"), "label", "alerts", "total_income"
        )
    )
    return _build_upsert_job(hourly_totals, hourly_table(table), progress, drain)


def watch_live_quality(
    spark: SparkSession,
    topic: Topic | str,
    model: str,
    table: str,
    progress: str,
    *,
    model_name: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    window_hours: int = 6,
    drain: bool = False,
) -> StreamJob:
    """Track the model's alert count, precision and recall over a sliding window with a one-hour slide.

    Message labels are used as the ground truth.
    """
    scorer = load_binary_model(spark, model, model_name)
    is_alert = exceeds_alert_threshold(threshold=threshold)
    is_flagged = binary_label() == 1
    window_metrics = (
        scorer.with_risk(filter_valid_messages(stream_records(spark, topic, progress)))
        .groupBy(F.window("sent_at", f"{window_hours} hours", "1 hour"))
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_flagged).alias("flagged_rows"),
            F.count_if(is_alert & is_flagged).alias("caught"),
        )
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "try_divide(caught, alerts) AS precision",
            "try_divide(caught, flagged_rows) AS recall",
        )
    )
    return _build_upsert_job(window_metrics, quality_table(table), progress, drain)


def _build_upsert_job(
    aggregates: DataFrame, table: UpsertTable, progress: str, drain: bool
) -> StreamJob:
    with session_settings(
        aggregates.sparkSession, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return StreamJob({"table": to_upsert_table(aggregates, table)}, progress, drain)
