"""Ingest CSV deliveries into the transaction table and publish them to a topic."""

import json
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import CheckpointMismatchError
from txnrisk.operators.lines import validate_lines, infer_file_schemas
from txnrisk.operators.messages import encode_cells, encode_records
from txnrisk.schema import FIELDS, RECORD_SCHEMA
from txnrisk.session import cached
from txnrisk.sources import files
from txnrisk.sources.csv_files import (
    read_numbered_lines,
    read_csv_by_header,
    read_csv_typed,
    stream_csv_typed,
)
from txnrisk.sources.tables import read_table, write_table
from txnrisk.sources.topics import Topic, open_topic
from txnrisk.sources.transaction_table import TransactionTable
from txnrisk.streaming.runner import StreamJob


def bulk_load(
    spark: SparkSession,
    csv: str,
    table: str,
    *,
    partition_by_year: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Load CSV files with header rows into the typed transaction table, overwriting its contents.

    Malformed values become null, or fail the load with `mode="FAILFAST"`. Partitioning by year lets later
    merges rewrite only the affected partitions.
    """
    records = read_csv_typed(spark, csv, mode)
    target = TransactionTable(spark, table)
    files.require_no_path_overlap(spark, csv, table)
    target.replace(records, partition_by_year)
    return target.read().select(*FIELDS)


def import_table(
    spark: SparkSession, source: str, table: str, *, partition_by_year: bool = False
) -> None:
    """Overwrite the transaction table with the ten fields of any Parquet table, as a base for incremental loads."""
    records = read_table(spark, source, RECORD_SCHEMA).select(
        F.lit(None).cast("string").alias("file_name"), "*"
    )
    files.require_no_path_overlap(spark, source, table)
    TransactionTable(spark, table).replace(records, partition_by_year)


def load_new_files(
    spark: SparkSession, csv: str, table: str, progress: str
) -> DataFrame:
    """Append the CSV files that have arrived since the last run to the transaction table, and return it.

    Each run that finds files gets the next `load_run`. Spark's file stream checkpoints a run's file list
    before loading it, so an interrupted run is replayed with the same files and run number.
    """
    csv_stream = stream_csv_typed(spark, csv)
    target = TransactionTable(spark, table)
    target.require_own_layout()
    source_hash = sha256(files.qualify_path(spark, csv).encode()).hexdigest()[:16]

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader_id = f"{source_hash}-{json.loads(files.read_text(spark, f'{progress}/load/metadata'))['id']}"
        if any(
            owner.startswith(source_hash) and not owner.startswith(loader_id)
            for owner in target.claims()
        ):
            raise CheckpointMismatchError(table)
        target.append(batch_df, target.claim_run(f"{loader_id}-{batch_id}"))

    files.make_folder(spark, table)
    StreamJob(
        {"load": csv_stream.writeStream.foreachBatch(append_batch)},
        progress,
        drain=True,
    ).wait()
    return target.read()


def merge_delivery(spark: SparkSession, csv: str, table: str) -> DataFrame:
    """Upsert CSV files into the transaction table, replacing rows with the same address and day.

    Returns the table with each row's `origin`, 'table' or 'delivery'. Rerun an interrupted merge to
    complete it. Replaced files are retained in the table's hidden `_retired` directory.
    """
    delivery = read_csv_typed(spark, csv)
    target = TransactionTable(spark, table)
    files.require_input(spark, table)
    target.require_own_layout()
    load_run = target.claim_run(f"merge-{uuid4().hex}")
    target.merge(delivery, load_run)
    origin = F.when(F.col("load_run") == load_run, "delivery").otherwise("table")
    return target.read().select(*FIELDS, origin.alias("origin"))


def quarantine_delivery(
    spark: SparkSession, csv: str, table: str, quarantine: str
) -> DataFrame:
    """Load valid CSV lines and quarantine invalid ones with their file name, line number and reason.

    Overwrites both tables. Returns the quarantine table.
    """
    for output_path in (table, quarantine):
        files.require_no_path_overlap(spark, csv, output_path)
    return quarantine_lines(read_numbered_lines(spark, csv), table, quarantine)


def quarantine_lines(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Like `quarantine_delivery`, but for a delivery already read into a DataFrame of numbered lines."""
    is_valid = F.isnull("reason")
    # Cache to parse once for both tables. Raw text is cached only for the few invalid lines.
    with cached(
        validate_lines(lines).withColumn("line", F.when(~is_valid, F.col("line")))
    ) as parsed_df:
        valid_df = parsed_df.filter(is_valid).select("file_name", *FIELDS)
        TransactionTable(lines.sparkSession, table).replace(
            valid_df, partition_by_year=False
        )
        invalid_df = parsed_df.filter(~is_valid).select(
            "file_name", "line_no", "line", "reason", "field"
        )
        return write_table(invalid_df, quarantine)


def describe_delivery(spark: SparkSession, csv: str) -> DataFrame:
    """Infer the column names and types of each CSV file to detect schema drift."""
    return infer_file_schemas(read_numbered_lines(spark, csv))


def publish_csv(
    spark: SparkSession, csv: str, topic: Topic | str, *, by_header: bool = False
) -> None:
    """Publish each CSV record to the topic as an unkeyed JSON message.

    Values map to the ten fields by position. With `by_header`, each message uses its source file's header
    names as JSON keys instead, which preserves reordered and extra columns.
    """
    if by_header:
        messages = encode_cells(read_csv_by_header(spark, csv)[0])
    else:
        messages = encode_records(read_csv_typed(spark, csv))
    open_topic(topic).publish(messages)


def publish_table(spark: SparkSession, table: str, topic: Topic | str) -> None:
    """Replay a transaction table to the topic, to test the streaming jobs on known records."""
    open_topic(topic).publish(encode_records(read_table(spark, table, RECORD_SCHEMA)))
