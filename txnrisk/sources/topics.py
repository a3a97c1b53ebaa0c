"""The transaction topic, backed by either Kafka or a directory of Parquet message files.

Both yield `partition_id`, `msg_offset`, `sent_at` and `value`, so jobs are independent of the backend.
"""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.functions.columns import row_index_in_partition
from txnrisk.operators.lookup import LookupTable
from txnrisk.schema import MESSAGE_SCHEMA
from txnrisk.sources import files
from txnrisk.sources.tables import read_table, write_table

EARLIEST = "earliest"
LATEST = "latest"
KAFKA_SCHEME = "kafka://"
KAFKA_FORMAT = "kafka"
KAFKA_COLUMNS = (
    "bigint(partition) AS partition_id",
    "offset AS msg_offset",
    "timestamp AS sent_at",
    "value",
)
BATCH_BYTES_PER_CORE = 512 << 20


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which `options` are passed through."""

    servers: str
    name: str
    max_messages_per_batch: int = 500_000_000
    options: dict[str, str] = field(default_factory=dict)

    def stream_options(self, start: str, min_partitions: int) -> dict[str, str]:
        """Build the connector options for a stream read by approximately `min_partitions` tasks."""
        if start in (EARLIEST, LATEST):
            position = {"startingOffsets": start}
        else:
            position = {
                "startingTimestamp": str(
                    round(parse_timestamp(start).timestamp() * 1000)
                ),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        return (
            position
            | {"maxOffsetsPerTrigger": str(self.max_messages_per_batch)}
            | self._reader_options(min_partitions)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently retained by the broker."""
        options = self._reader_options(spark.sparkContext.defaultParallelism)
        return (
            spark.read.format(KAFKA_FORMAT).load(**options).selectExpr(*KAFKA_COLUMNS)
        )

    def stream(self, spark: SparkSession, start: str, progress: str) -> DataFrame:
        """Stream messages from `start`. The connector checkpoints its own initial offsets."""
        options = self.stream_options(start, spark.sparkContext.defaultParallelism)
        return (
            spark.readStream.format(KAFKA_FORMAT)
            .load(**options)
            .selectExpr(*KAFKA_COLUMNS)
        )

    def publish(self, df: DataFrame) -> None:
        """Publish each `value` as an unkeyed message. Delivery is at-least-once: task retries resend messages."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        df.select("value").write.format(KAFKA_FORMAT).mode("append").save(**options)

    def _reader_options(self, min_partitions: int) -> dict[str, str]:
        # `minPartitions` lets multiple tasks read a single skewed Kafka partition.
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "minPartitions": str(min_partitions),
        }
        return options | self.options


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by message files, given as a directory, glob pattern or single file.

    A backlog is read in batches of `max_bytes_per_batch`, which defaults to a few tasks' worth of input per core.
    """

    path: str
    max_bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently in the topic."""
        return read_table(spark, self.path, MESSAGE_SCHEMA)

    def stream(self, spark: SparkSession, start: str, progress: str) -> DataFrame:
        """Stream messages from `start`, which applies only to the first run with a given `progress` directory."""
        files.require_input(spark, self.path)
        pattern = self.path
        if files.is_file(spark, self.path):
            # The file stream source accepts a directory or glob pattern, but not a single file path.
            parent_dir, separator, file_name = self.path.rpartition("/")
            pattern = f"{parent_dir}{separator}{{{file_name}}}"
        batch_bytes = (
            self.max_bytes_per_batch
            or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**files.HOWEVER_OLD)
        messages = reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

        offsets = self._first_offsets(spark, start, progress)
        if offsets is None:
            return messages
        joined_df = LookupTable.of(offsets, ["partition_id"]).join(messages, "left")
        in_offset_range = F.isnull("first_offset") | (
            F.col("msg_offset") >= F.col("first_offset")
        )
        return joined_df.filter(in_offset_range).drop("first_offset")

    def publish(self, df: DataFrame) -> None:
        """Append each `value` as a message. Each task writes one partition, continuing from its end offset."""
        spark = df.sparkSession
        messages = df.select(
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            row_index_in_partition().alias("msg_offset"),
            F.current_timestamp().alias("sent_at"),
            "value",
        )
        if files.exists(spark, self.path):
            end_offsets = (
                self.read(spark)
                .groupBy("partition_id")
                .agg((F.max("msg_offset") + 1).alias("end"))
            )
            joined_df = LookupTable.of(end_offsets, ["partition_id"]).join(
                messages, "left"
            )
            messages = joined_df.withColumn(
                "msg_offset", F.col("msg_offset") + F.zeroifnull("end")
            ).drop("end")
        messages.write.mode("append").parquet(self.path)

    def _first_offsets(
        self, spark: SparkSession, start: str, progress: str
    ) -> DataFrame | None:
        """Return the per-partition starting offsets persisted on the first run, or None for 'earliest'."""
        start_path = f"{progress}/start/choice"
        offsets_path = f"{progress}/start/offsets"
        if not files.read_text(spark, start_path):
            if start != EARLIEST:
                write_table(
                    self.read(spark)
                    .groupBy("partition_id")
                    .agg(_starting_offset(start)),
                    offsets_path,
                )
            files.write_text(spark, start_path, start)
        if files.read_text(spark, start_path) == EARLIEST:
            return None
        return read_table(
            spark, offsets_path, "partition_id bigint, first_offset bigint"
        )


Topic = KafkaTopic | FolderTopic


def open_topic(topic: Topic | str) -> Topic:
    """Resolve `kafka://host:port[,host:port]/name` to a `KafkaTopic` and any other path to a `FolderTopic`."""
    if not isinstance(topic, str):
        return topic
    if not topic.startswith(KAFKA_SCHEME):
        return FolderTopic(topic)
    servers, _, name = topic.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise SettingError(f"expected {KAFKA_SCHEME}host:port/name, not {topic}")
    return KafkaTopic(servers, name)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise SettingError(
            f"start must be {EARLIEST!r}, {LATEST!r} or an ISO 8601 moment, not {text!r}"
        ) from None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _starting_offset(start: str) -> Column:
    """Aggregate a partition to its first offset at or after `start`, falling back to its end offset as in Kafka."""
    in_range = (
        F.lit(False) if start == LATEST else F.col("sent_at") >= parse_timestamp(start)
    )
    return F.coalesce(
        F.min(F.when(in_range, F.col("msg_offset"))), F.max("msg_offset") + 1
    ).alias("first_offset")
