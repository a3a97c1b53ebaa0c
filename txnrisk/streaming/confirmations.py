"""Confirm model alerts by matching them to labelled messages for the same address.

A stream-stream join would either drop messages that arrive behind the watermark or need unbounded state.
Instead, both sides are stored as tables, and each batch reprocesses only the alerts it can affect.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.dates import MICROS_PER_MINUTE, utc_date
from txnrisk.functions.verdicts import ALERT_THRESHOLD, certainty
from txnrisk.models.store import load_binary_model
from txnrisk.operators.classes import filter_flagged
from txnrisk.operators.lookup import LookupTable
from txnrisk.reports.models import select_model_alerts
from txnrisk.schema import MESSAGE_KEY, MESSAGE_KEY_SCHEMA
from txnrisk.session import cached
from txnrisk.sources.daily_table import DailyTable
from txnrisk.sources.topics import Topic
from txnrisk.sources.updates import UpsertTable
from txnrisk.streaming.records import stream_records
from txnrisk.streaming.runner import StreamJob

REPORT_SCHEMA = "sent_at timestamp, address string, label string"


def confirmation_table(path: str) -> UpsertTable:
    """Return the output table of `confirm_alerts` at `path`."""
    alert_schema = (
        f"{MESSAGE_KEY_SCHEMA}, sent_at timestamp, address string, certainty float"
    )
    return UpsertTable(
        f"{path}/alerts",
        f"{alert_schema}, confirmed_at timestamp, confirmed_label string",
        MESSAGE_KEY,
    )


def confirm_alerts(
    spark: SparkSession,
    topic: Topic | str,
    model: str,
    table: str,
    progress: str,
    *,
    model_name: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    within_hours: int = 24,
    drain: bool = False,
) -> StreamJob:
    """Upsert each model alert with its earliest confirming report, regardless of how late either arrives.

    A report is a message labelled with a ransomware family. It confirms an earlier alert for the same
    address sent at most `within_hours` before it. Ties on report time are broken by the lowest label.
    """
    scorer = load_binary_model(spark, model, model_name)
    max_delay_micros = within_hours * 60 * MICROS_PER_MINUTE
    alert_table = confirmation_table(table)
    report_table = DailyTable(f"{table}/reports")

    def upsert_confirmations(batch: DataFrame, batch_id: int) -> None:
        new_alerts = select_model_alerts(batch, scorer, threshold).withColumn(
            "certainty", certainty()
        )
        with cached(batch), cached(
            new_alerts.select(*MESSAGE_KEY, "sent_at", "address", "certainty")
        ) as new_alerts:
            alerts = new_alerts.selectExpr(
                "*",
                "timestamp(NULL) AS confirmed_at",
                "string(NULL) AS confirmed_label",
            )
            reports = (
                filter_flagged(batch).select("sent_at", "address", "label").dropna()
            )
            report_table.append(reports, batch_id)
            if batch_id:
                candidate_alerts = alert_table.read(
                    spark,
                    batch_id,
                    lambda df: _filter_candidate_alerts(reports, df, max_delay_micros),
                )
                days = alerts.withColumn(
                    "end",
                    F.timestamp_micros(F.unix_micros("sent_at") + max_delay_micros),
                )
                days = days.select(
                    F.explode(F.sequence(utc_date("sent_at"), utc_date("end")))
                )
                stored_reports = _build_address_lookup(alerts).join(
                    report_table.read_days(days, REPORT_SCHEMA, batch_id), "left_semi"
                )
                alerts, reports = alerts.unionByName(
                    candidate_alerts
                ), reports.unionByName(stored_reports)
            alert_table.upsert(
                _attach_first_report(alerts, reports, max_delay_micros), batch_id
            )

    records = stream_records(spark, topic, progress).drop("value")
    return StreamJob(
        {"table": records.writeStream.foreachBatch(upsert_confirmations)},
        progress,
        drain,
    )


def _build_address_lookup(df: DataFrame) -> LookupTable:
    return LookupTable.of(df.select("address").distinct(), ["address"])


def _filter_candidate_alerts(
    reports: DataFrame, alerts: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Return alerts that match a reported address and fall in the time range the reports could confirm."""
    min_micros, max_micros = reports.agg(
        F.min(F.unix_micros("sent_at")), F.max(F.unix_micros("sent_at"))
    ).first()
    in_time_range = F.col("sent_at").between(
        F.timestamp_micros(F.lit(min_micros) - max_delay_micros),
        F.timestamp_micros(F.lit(max_micros)),
    )
    return _build_address_lookup(reports).join(
        alerts.filter(in_time_range), "left_semi"
    )


def _attach_first_report(
    alerts: DataFrame, reports: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Match each alert to its address's next report within `max_delay_micros`, keeping any earlier confirmation.

    Avoids a pairwise join. One window finds the next report within the same minute, and another, over one
    row per minute, finds the first report in a later minute. This spreads a hot address across many tasks.
    """
    events = alerts.unionByName(
        reports.select(
            "address", "sent_at", F.struct("sent_at", "label").alias("report")
        ),
        allowMissingColumns=True,
    ).withColumn("minute", F.floor(F.unix_micros("sent_at") / MICROS_PER_MINUTE))
    frame_bounds = (Window.unboundedPreceding, -1)
    same_minute_window = (
        Window.partitionBy("address", "minute")
        .orderBy(-F.unix_micros("sent_at"))
        .rangeBetween(*frame_bounds)
    )
    later_minutes_window = (
        Window.partitionBy("address")
        .orderBy(F.desc("minute"))
        .rowsBetween(*frame_bounds)
    )
    next_report_by_minute = events.groupBy("address", "minute").agg(
        F.min(F.min("report")).over(later_minutes_window).alias("afterwards")
    )
    alert_events = events.withColumn(
        "nearby", F.min("report").over(same_minute_window)
    ).filter(F.isnull("report"))

    existing_report = F.struct(
        F.col("confirmed_at").alias("sent_at"), F.col("confirmed_label").alias("label")
    )
    first_report = F.least(
        "nearby", "afterwards", F.when(F.isnotnull("confirmed_at"), existing_report)
    )
    confirming_report = F.when(
        F.unix_micros(first_report["sent_at"]) - F.unix_micros("sent_at")
        <= max_delay_micros,
        first_report,
    )
    confirmation_columns = {
        "confirmed_at": confirming_report["sent_at"],
        "confirmed_label": confirming_report["label"],
    }
    return (
        alert_events.join(next_report_by_minute, ["address", "minute"], "left")
        .withColumns(confirmation_columns)
        .select(alerts.columns)
    )
