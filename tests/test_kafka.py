"""Tests for the Kafka integration. A fake file-backed connector with Kafka's schema replaces the broker."""

import json
import sys
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import csv_line, fields, make_record, write_csv_file
from txnrisk.jobs.audits import audit_topic
from txnrisk.jobs.ingest import publish_csv
from txnrisk.sources import topics
from txnrisk.sources.topics import FolderTopic, KafkaTopic, open_topic
from txnrisk.streaming.alerts import replay_alerts

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        self.folder.mkdir(exist_ok=True)
        for (value,) in rows:
            (self.folder / uuid4().hex).write_bytes(value)
        return WriterCommitMessage()


class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, folder):
        self.values = sorted(file.read_bytes() for file in folder.iterdir())

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        end = {"next": len(self.values)}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        now = datetime.now(UTC)
        return iter(
            [
                (None, self.values[offset], "", 3, offset, now)
                for offset in range(start["next"], end["next"])
            ]
        )


class FakeKafkaBatchReader(DataSourceReader):
    def __init__(self, stream):
        self.stream = stream

    def read(self, partition):
        return self.stream.read(self.stream.initialOffset())[0]


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(Path(self.options["folder"], self.options["topic"]))

    def reader(self, schema):
        return FakeKafkaBatchReader(self.simpleStreamReader(schema))

    def simpleStreamReader(self, schema):
        return FakeKafkaStreamReader(
            Path(self.options["folder"], self.options["subscribe"])
        )


def test_published_records_are_replayed_as_alerts(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeKafkaDataSource.name())
    topic = KafkaTopic("one:9092", "payments", options={"folder": str(tmp_path)})
    records = [make_record(label="Ash"), make_record()]

    publish_csv(
        spark, write_csv_file(tmp_path / "in" / "a.csv", map(csv_line, records)), topic
    )
    assert [
        json.loads(value)
        for value in FakeKafkaStreamReader(tmp_path / "payments").values
    ] == records
    with replay_alerts(
        spark, topic, f"{tmp_path}/alerts", f"{tmp_path}/progress"
    ) as job:
        job.catch_up()
    assert spark.read.parquet(f"{tmp_path}/alerts").drop("sent_at").collect() == [
        (3, 0, *fields(records[0]))
    ]
    assert audit_topic(spark, topic).select("partition_id", "messages").collect() == [
        (3, 2)
    ]


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    assert open_topic("kafka://one:9092,two:9092/payments") == KafkaTopic(
        "one:9092,two:9092", "payments"
    )
    assert open_topic("hdfs:///topics/payments") == FolderTopic(
        "hdfs:///topics/payments"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_start_position_maps_to_connector_options():
    topic = KafkaTopic("one:9092", "payments", 1000, {"kafka.security.protocol": "SSL"})
    common_options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "payments",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert topic.stream_options("latest", 64) == common_options | {
        "startingOffsets": "latest"
    }
    assert topic.stream_options("1970-01-02", 64) == common_options | {
        "startingTimestamp": "86400000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
