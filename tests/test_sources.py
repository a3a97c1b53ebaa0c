"""Tests for table reads, upserts and scratch storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pytest

from tests.builders import make_record, make_transactions_df
from txnrisk.errors import JobError
from txnrisk.session import session_settings
from txnrisk.sources import files
from txnrisk.sources.scratch import scratch_path, write_scratch_table, get_shared_folder
from txnrisk.sources.tables import read_transactions, create_small_dataframe
from txnrisk.sources.updates import UpsertTable


def test_generated_ids_are_independent_of_file_splits(spark, tmp_path):
    make_transactions_df(spark, [make_record()] * 40).repartition(4).drop(
        "txn_id"
    ).write.parquet(f"{tmp_path}/table")

    def read_ids(max_partition_bytes):
        settings = {
            "spark.sql.files.maxPartitionBytes": max_partition_bytes,
            "spark.sql.files.minPartitionNum": "1",
        }
        with session_settings(spark, settings):
            return {
                row["txn_id"]
                for row in read_transactions(spark, f"{tmp_path}/table").collect()
            }

    assert len(read_ids("1k")) == 40 and read_ids("1k") == read_ids("1g")


def test_upsert_table_keeps_latest_rows_per_key_across_snapshots_and_retries(
    spark, tmp_path
):
    table = UpsertTable(
        str(tmp_path), "key string, value int", ["key"], snapshot_every=3
    )
    assert table.read(spark).collect() == []
    batches = [
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"c": [5, 5]},
        {"b": [6]},
        {"a": [7, 8]},
    ]
    expected_state = {}

    def to_rows(values_by_key):
        return sorted(
            (key, value) for key in values_by_key for value in values_by_key[key]
        )

    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            table.upsert(
                create_small_dataframe(spark, to_rows(changes), table.schema), batch_id
            )
        assert sorted(table.read(spark, before=batch_id).collect()) == to_rows(
            expected_state
        )
        expected_state |= changes
        assert sorted(table.read(spark).collect()) == to_rows(expected_state)

    assert {Path(file).parent.name for file in table.read(spark).inputFiles()} == {
        "0000000003",
        "0000000004",
    }
    assert [Path(folder).name for folder in table.superseded(spark)] == [
        "era-0000000000"
    ]
    with pytest.raises(JobError, match="another progress folder"):
        table.upsert(create_small_dataframe(spark, [("a", 0)], table.schema), 0)


def test_upsert_table_lists_only_latest_snapshot_generation(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(str(tmp_path), "key int", ["key"], snapshot_every=2)
    listings = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listings.append(original_matching(*args)) or listings[-1],
    )
    for batch_id in range(7):
        table.upsert(
            create_small_dataframe(spark, [(batch_id,)], table.schema), batch_id
        )
    assert table.read(spark).count() == 7 and max(map(len, listings)) == 2
    # Simulate a writer crashing while replacing the pointer file.
    files.write_text(spark, f"{tmp_path}/_latest_era", "")
    assert table.read(spark).count() == 7


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")
    scratch_df = write_scratch_table(spark.range(3))
    assert scratch_df.count() == 3
    assert all(
        unquote(urlparse(get_shared_folder(spark)).path) in unquote(file)
        for file in scratch_df.inputFiles()
    )


def make_fake_session(master, settings):
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set."""
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert get_shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(JobError, match="spark.checkpoint.dir"):
            get_shared_folder(make_fake_session(master, {}))
