"""Archive messages flagged by their label, content or address. No model is involved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.dates import utc_date
from txnrisk.operators.lookup import LookupTable
from txnrisk.operators.messages import select_dead_letters
from txnrisk.reports.addresses import summarise_ransomware_history
from txnrisk.schema import (
    FIELDS,
    MESSAGE_KEY,
    MESSAGE_KEY_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
)
from txnrisk.session import cached
from txnrisk.sources import files
from txnrisk.sources.daily_table import DailyTable
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import EARLIEST, Topic
from txnrisk.streaming.records import stream_flagged, stream_records
from txnrisk.streaming.runner import (
    CONSOLE_ROWS,
    StreamJob,
    to_batch_partitions,
    to_console,
    to_table,
)

REPLAYED_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, sent_at timestamp, {RECORD_SCHEMA}"
DEAD_LETTER_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, fields string"
MATCH_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, address string, label string, past_records bigint, past_family string"
ALERT_EVENT_SCHEMA = f"sent_at timestamp, {RECORD_SCHEMA}"
ALERT_DEDUP_KEY = ["sent_at", "digest"]


def archive_alerts(
    spark: SparkSession,
    topic: Topic | str,
    alerts: str,
    progress: str,
    *,
    console_rows: int = CONSOLE_ROWS,
    drain: bool = False,
) -> StreamJob:
    """Append every record in the topic that is labelled as ransomware to a table.

    Up to `console_rows` rows of each batch are also printed to the console.
    """
    flagged = stream_flagged(spark, topic, progress).select(*FIELDS)
    sinks = {
        "table": to_table(flagged, alerts),
        "console": to_console(flagged, console_rows),
    }
    return StreamJob(sinks, progress, drain)


def archive_daily_alerts(
    spark: SparkSession,
    topic: Topic | str,
    alerts: str,
    progress: str,
    *,
    drain: bool = False,
) -> StreamJob:
    """Archive labelled alerts with their topic partition and offset, partitioned by date for `compact_alerts`."""
    flagged = stream_flagged(spark, topic, progress).select(
        *MESSAGE_KEY, "sent_at", *FIELDS
    )
    files.make_folder(spark, alerts)
    return StreamJob(
        {"table": flagged.writeStream.foreachBatch(DailyTable(alerts).append)},
        progress,
        drain,
    )


def compact_alerts(
    spark: SparkSession, alerts: str, *, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact the small files in a daily alert table into a few per date partition.

    Safe to run while the stream is active. An interrupted compaction is completed by the next one. Replaced
    files remain in the table's hidden `_retired` directory. Returns the file and row counts before and after.
    """
    return DailyTable(alerts).compact(spark, rows_per_file)


def replay_alerts(
    spark: SparkSession,
    topic: Topic | str,
    alerts: str,
    progress: str,
    *,
    start: str = EARLIEST,
    drain: bool = False,
) -> StreamJob:
    """Archive labelled alerts with their topic partition and offset, from 'earliest', 'latest' or a timestamp.

    Given a timestamp, each partition starts at its first message sent at or after that time, and all later
    offsets are included. `start` applies only to the first run.
    """
    flagged = stream_flagged(spark, topic, progress, start)
    return StreamJob(
        {"table": to_table(flagged.select(*MESSAGE_KEY, "sent_at", *FIELDS), alerts)},
        progress,
        drain,
    )


def archive_dead_letters(
    spark: SparkSession,
    topic: Topic | str,
    table: str,
    progress: str,
    *,
    drain: bool = False,
) -> StreamJob:
    """Write messages that live scoring must skip to a dead-letter table, unchanged and with a rejection reason."""
    rejected = select_dead_letters(stream_records(spark, topic, progress))
    return StreamJob({"table": to_table(rejected, table)}, progress, drain)


def archive_unique_alerts(
    spark: SparkSession,
    topic: Topic | str,
    alerts: str,
    progress: str,
    *,
    drain: bool = False,
) -> StreamJob:
    """Deduplicate and archive labelled alerts, regardless of how often or how late duplicates arrive.

    Duplicates share a timestamp and payload. Their lateness is unbounded, so no watermark applies and streaming
    state would grow indefinitely. Each batch is instead deduplicated against the table, which is partitioned
    by send date so that only the dates present in the batch are read.
    """
    table = DailyTable(alerts)

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(ALERT_DEDUP_KEY)) as deduped_df:
            table.append(
                (
                    _drop_already_archived(deduped_df, table, batch_id)
                    if batch_id
                    else deduped_df
                ),
                batch_id,
            )

    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    flagged = stream_flagged(spark, topic, progress).select("sent_at", *FIELDS, digest)
    files.make_folder(spark, alerts)
    return StreamJob(
        {"table": flagged.writeStream.foreachBatch(append_new_alerts)}, progress, drain
    )


def flag_known_addresses(
    spark: SparkSession,
    topic: Topic | str,
    table: str,
    matches: str,
    progress: str,
    *,
    drain: bool = False,
) -> StreamJob:
    """Append messages whose address has a ransomware history in `table`, regardless of their own label.

    The history is computed once at startup rather than for every batch. It is broadcast if small, and
    otherwise bucketed by address, so that each batch shuffles only its own addresses.
    """
    history = LookupTable.of(
        summarise_ransomware_history(read_table(spark, table, RECORD_SCHEMA)),
        ["address"],
    ).for_many_batches()
    messages = stream_records(spark, topic, progress).select(
        *MESSAGE_KEY, "address", "label"
    )
    sink = to_batch_partitions(
        messages, matches, lambda batch_df: history.narrowed_to(batch_df).join(batch_df)
    )
    return StreamJob({"table": sink}, progress, drain)


def _drop_already_archived(
    batch_df: DataFrame, table: DailyTable, batch_id: int
) -> DataFrame:
    """Drop alerts that an earlier batch already archived."""
    archived = table.read_days(
        batch_df.select(utc_date("sent_at")),
        "sent_at timestamp, digest binary",
        batch_id,
    )
    duplicates = LookupTable.of(batch_df.select(ALERT_DEDUP_KEY), ALERT_DEDUP_KEY).join(
        archived, "left_semi"
    )
    return batch_df.join(duplicates, ALERT_DEDUP_KEY, "left_anti").select(
        batch_df.columns
    )
