"""Per-address tables for analysts: a watchlist and incidents built by sessionizing alerts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.dates import MICROS_PER_MINUTE
from txnrisk.functions.features import total_income
from txnrisk.operators.lookup import LookupTable
from txnrisk.schema import MESSAGE_KEY
from txnrisk.session import cached, session_settings
from txnrisk.sources.topics import Topic
from txnrisk.sources.updates import UpsertTable
from txnrisk.streaming.records import stream_flagged
from txnrisk.streaming.runner import StreamJob, to_upsert_table

SPAN_SCHEMA = "address string, first_at timestamp, last_at timestamp, alerts bigint, total_income double"

# Store the watchlist state in RocksDB, since one row per ransomware address would outgrow the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watchlist_table(path: str) -> UpsertTable:
    """Return the output table of `maintain_watchlist` at `path`."""
    return UpsertTable(path, f"{SPAN_SCHEMA}, latest_label string", ["address"])


def incident_table(path: str) -> UpsertTable:
    """Return the output table of `track_incidents` at `path`. An upsert replaces all incidents for an address."""
    return UpsertTable(path, SPAN_SCHEMA, ["address"])


def maintain_watchlist(
    spark: SparkSession,
    topic: Topic | str,
    table: str,
    progress: str,
    *,
    drain: bool = False,
) -> StreamJob:
    """Upsert the first and last alert time, alert count, total income and latest label per ransomware address."""
    latest_label = F.max_by("label", F.struct("sent_at", *MESSAGE_KEY)).alias(
        "latest_label"
    )
    watchlist = (
        _stream_alerts_with_address(spark, topic, progress)
        .groupBy("address")
        .agg(*_span_aggregates(), latest_label)
    )
    with session_settings(spark, ROCKSDB_STATE_SETTINGS):
        return StreamJob(
            {"table": to_upsert_table(watchlist, watchlist_table(table))},
            progress,
            drain,
        )


def track_incidents(
    spark: SparkSession,
    topic: Topic | str,
    table: str,
    progress: str,
    *,
    gap_minutes: int = 30,
    drain: bool = False,
) -> StreamJob:
    """Sessionize each address's alerts into incidents separated by more than `gap_minutes` of inactivity.

    Spark's session windows would either drop late alerts or emit every incident in every batch. Instead,
    each batch is merged with the stored incidents for its addresses, so a late alert can still extend
    an incident or merge two.
    """
    target_table = incident_table(table)
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def upsert_incidents(batch: DataFrame, batch_id: int) -> None:
        # Alerts less than a gap apart share an incident, so pre-aggregate hot addresses to one row per time bucket.
        time_bucket = F.floor(F.unix_micros("sent_at") / max(gap_micros, 1)).alias(
            "slot"
        )
        with cached(
            batch.groupBy("address", time_bucket).agg(*_span_aggregates()).drop("slot")
        ) as new_spans:
            spans = new_spans
            if batch_id:
                address_lookup = LookupTable.of(
                    new_spans.select("address").distinct(), ["address"]
                )
                spans = new_spans.unionByName(
                    target_table.read(
                        spark, batch_id, partial(address_lookup.join, how="left_semi")
                    )
                )
            target_table.upsert(_merge_spans(spans, gap_micros), batch_id)

    alerts = _stream_alerts_with_address(spark, topic, progress).select(
        "address", "sent_at", "income"
    )
    return StreamJob(
        {"table": alerts.writeStream.foreachBatch(upsert_incidents)}, progress, drain
    )


def _stream_alerts_with_address(
    spark: SparkSession, topic: Topic | str, progress: str
) -> DataFrame:
    return stream_flagged(spark, topic, progress).filter(F.isnotnull("address"))


def _span_aggregates() -> list[Column]:
    return [
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        F.count("*").alias("alerts"),
        total_income(),
    ]


def _merge_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    address_window = Window.partitionBy("address").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            F.unix_micros("first_at") - F.unix_micros(max_previous_end) > gap_micros,
        )
        .withColumn("incident", F.count_if("opens").over(address_window))
        .groupBy("address", "incident")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("alerts").alias("alerts"),
            F.sum("total_income").alias("total_income"),
        )
        .drop("incident")
    )
