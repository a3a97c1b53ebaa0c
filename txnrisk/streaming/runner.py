"""Run one or more streaming queries as a single job."""

import logging
from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnrisk.session import cached
from txnrisk.sources.files import make_folder
from txnrisk.sources.updates import UpsertTable, write_batch

log = logging.getLogger(__name__)

# Name of the observed metrics that report the `skipped` message count in each batch's progress.
VALIDATION_METRICS = "validation"

# Config key for the trigger interval. By default, each batch starts as soon as the previous one finishes.
BATCH_INTERVAL_SETTING = "spark.txnrisk.batchInterval"

POLL_SECONDS = 1
CONSOLE_ROWS = 20
CONSOLE_WIDTH = 40


class StreamJob:
    """Runs named stream writers as independent queries, each with its own checkpoint directory."""

    def __init__(
        self,
        writers: Mapping[str, DataStreamWriter],
        progress: str,
        drain: bool = False,
    ):
        self.queries: dict[str, StreamingQuery] = {}
        self.skipped = 0
        self._drain = drain
        self._reported = dict.fromkeys(writers, -1)
        interval = SparkSession.active().conf.get(BATCH_INTERVAL_SETTING, "0 seconds")
        try:
            for name, writer in writers.items():
                triggered_writer = (
                    writer.trigger(availableNow=True)
                    if drain
                    else writer.trigger(processingTime=interval)
                )
                self.queries[name] = triggered_writer.option(
                    "checkpointLocation", f"{progress}/{name}"
                ).start()
        except BaseException:
            self.stop()
            raise

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def wait(self) -> None:
        """Block until any query terminates (or all of them, when draining), then stop the rest.

        Raises the exception of any failed query.
        """
        try:
            while True:
                active_queries = [
                    query for query in self.queries.values() if query.isActive
                ]
                for query in self.queries.values():
                    if query not in active_queries:
                        query.awaitTermination()
                if not active_queries or (
                    len(active_queries) < len(self.queries) and not self._drain
                ):
                    return
                self._report_skipped()
                active_queries[0].awaitTermination(POLL_SECONDS)
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Block until every query has processed all available data, leaving the job running."""
        for query in self.queries.values():
            query.processAllAvailable()
        self._report_skipped()

    def stop(self) -> None:
        """Stop all queries. Any in-flight batch is reprocessed on restart."""
        for query in self.queries.values():
            query.stop()
        self._report_skipped()

    def _report_skipped(self) -> None:
        for name, query in self.queries.items():
            last_progress = query.lastProgress
            if last_progress is None or last_progress.batchId <= self._reported[name]:
                continue
            for batch_progress in query.recentProgress:
                if (
                    batch_progress.batchId <= self._reported[name]
                    or "addBatch" not in batch_progress.durationMs
                ):
                    continue
                self._reported[name] = batch_progress.batchId
                if VALIDATION_METRICS in batch_progress.observedMetrics:
                    skipped_count = batch_progress.observedMetrics[VALIDATION_METRICS][
                        "skipped"
                    ]
                    self.skipped += skipped_count
                    log.info(
                        "%s, batch %d: skipped %d unusable messages",
                        name,
                        batch_progress.batchId,
                        skipped_count,
                    )


def to_table(df: DataFrame, table: str) -> DataStreamWriter:
    """Append to a Parquet table with exactly-once semantics."""
    return df.writeStream.format("parquet").option("path", table)


def to_batch_partitions(
    df: DataFrame, table: str, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Apply `transform` to each batch and write the result to its own partition, overwriting it on retry.

    The batch is cached so that it is decoded only once.
    """

    def write_partition(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_batch(transform(batch), table, batch_id)

    make_folder(df.sparkSession, table)
    return df.writeStream.foreachBatch(write_partition)


def to_upsert_table(aggregates: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that changed in each batch."""
    return aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)


def to_console(
    df: DataFrame, max_rows: int, order_by: Column | None = None
) -> DataStreamWriter:
    """Print up to `max_rows` rows per batch without collecting the whole batch, unlike Spark's console sink.

    Without `order_by`, only enough of the batch is computed to produce those rows.
    """

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        (batch if order_by is None else batch.orderBy(order_by)).show(
            max_rows, truncate=CONSOLE_WIDTH
        )

    return df.writeStream.foreachBatch(show_batch)
