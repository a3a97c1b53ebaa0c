"""Tests for streaming jobs under incremental input, restarts and batch replays, using synthetic messages."""

import random
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    NAN,
    make_learnable_records,
    make_message,
    make_record,
    write_data_folder,
    write_records,
    write_parquet_file,
)
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_operators
from txnrisk.jobs.redrive import redrive_dead_letters
from txnrisk.plans import learning, live
from txnrisk.schema import MESSAGE_SCHEMA, RECORD_SCHEMA
from txnrisk.sources.data_folder import MESSAGES, RECORDS
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import FolderTopic
from txnrisk.sources.updates import UpsertTable
from txnrisk.streaming import (
    alerts,
    cases,
    confirmations,
    monitoring,
    retraining,
    scoring,
)
from txnrisk.streaming.records import stream_records
from txnrisk.streaming.retraining import score_and_retrain
from txnrisk.streaming.runner import StreamJob, to_table

CURRENT_MODEL_ARGS = {"model_name": "binary_current"}


@dataclass
class StreamWorkspace:
    """The input topic, output table and checkpoint directories for a streaming job."""

    folder: Path

    def __post_init__(self):
        self.topic, self.table, self.progress = (
            f"{self.folder}/{name}" for name in ("topic", "table", "progress")
        )
        Path(self.topic).mkdir()

    def send(self, messages):
        write_parquet_file(
            f"{self.topic}/{len(list(Path(self.topic).iterdir()))}.parquet",
            messages,
            MESSAGE_SCHEMA,
        )

    def forget_last_commits(self):
        """Delete each query's latest checkpoint commit to simulate a crash between writing and committing a batch."""
        for commits_dir in Path(self.progress).glob("*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def site(tmp_path):
    return StreamWorkspace(tmp_path)


def make_job_runner(start_job):
    return lambda spark, topic, tables, site: start_job(
        spark, topic, site.table, site.progress, drain=True
    )


def make_append_table_reader(schema):
    return lambda spark, table_path: read_table(spark, table_path, schema)


def make_keyed_table_reader(table_factory):
    return lambda spark, table_path: table_factory(table_path).read(spark)


def start_known_addresses(spark, topic, tables, site):
    return alerts.flag_known_addresses(
        spark, topic, RECORDS.path(tables), site.table, site.progress, drain=True
    )


def start_quality(spark, topic, tables, site):
    return monitoring.watch_live_quality(
        spark,
        topic,
        tables,
        site.table,
        site.progress,
        **CURRENT_MODEL_ARGS,
        drain=True,
    )


def start_confirming(spark, topic, tables, site, **options):
    return confirmations.confirm_alerts(
        spark,
        topic,
        tables,
        site.table,
        site.progress,
        **CURRENT_MODEL_ARGS,
        **options,
        drain=True,
    )


def start_scoring(spark, topic, tables, site, **options):
    options = CURRENT_MODEL_ARGS | {"start": "earliest", "drain": True} | options
    return scoring.score_stream(
        spark, topic, tables, verdicts=site.table, progress=site.progress, **options
    )


RESUMABLE_JOBS = {
    "archive": (
        make_job_runner(alerts.archive_alerts),
        make_append_table_reader(RECORD_SCHEMA),
        live.ARCHIVE_ALERTS_SQL,
    ),
    "unique": (
        make_job_runner(alerts.archive_unique_alerts),
        make_append_table_reader(alerts.ALERT_EVENT_SCHEMA),
        live.STREAM_UNIQUE_ALERTS_SQL,
    ),
    "dead": (
        make_job_runner(alerts.archive_dead_letters),
        make_append_table_reader(alerts.DEAD_LETTER_SCHEMA),
        live.STREAM_DEAD_LETTERS_SQL,
    ),
    "known": (
        start_known_addresses,
        make_append_table_reader(alerts.MATCH_SCHEMA),
        live.STREAM_KNOWN_ADDRESSES_SQL,
    ),
    "scoring": (
        start_scoring,
        make_append_table_reader(
            "address string, label string, status string, certainty float"
        ),
        live.SCORE_LIVE_STREAM_SQL,
    ),
    "hourly": (
        make_job_runner(monitoring.count_hourly_alerts),
        make_keyed_table_reader(monitoring.hourly_table),
        live.STREAM_HOURLY_ALERTS_SQL,
    ),
    "quality": (
        start_quality,
        make_keyed_table_reader(monitoring.quality_table),
        live.STREAM_SLIDING_QUALITY_SQL,
    ),
    "confirmed": (
        start_confirming,
        make_keyed_table_reader(confirmations.confirmation_table),
        live.STREAM_CONFIRMED_ALERTS_SQL,
    ),
    "incidents": (
        make_job_runner(cases.track_incidents),
        make_keyed_table_reader(cases.incident_table),
        live.STREAM_ALERT_INCIDENTS_SQL,
    ),
    "watchlist": (
        make_job_runner(cases.maintain_watchlist),
        make_keyed_table_reader(cases.watchlist_table),
        live.STREAM_WATCHLIST_UPSERT_SQL,
    ),
}


@pytest.fixture(scope="module")
def awkward_messages(awkward_tables):
    return pq.read_table(MESSAGES.path(awkward_tables)).to_pylist()


@pytest.mark.parametrize("job", RESUMABLE_JOBS)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    spark, site, awkward_tables, awkward_messages, job
):
    start_job, read_output, expected_sql = RESUMABLE_JOBS[job]
    rate_limited_topic = FolderTopic(site.topic, max_bytes_per_batch=1)
    site.send(awkward_messages[:150])
    site.send([])
    site.send(awkward_messages[150:300])
    start_job(spark, rate_limited_topic, awkward_tables, site).wait()
    site.forget_last_commits()
    site.send(awkward_messages[300:])
    for _ in range(2):
        start_job(spark, rate_limited_topic, awkward_tables, site).wait()
        assert_matches_sql(read_output(spark, site.table), awkward_tables, expected_sql)


def test_disabled_sink_catches_up_when_reenabled(
    spark, site, awkward_tables, awkward_messages
):
    for run_index, sinks in enumerate(
        [scoring.FAN_OUT_SINKS, ["history"], scoring.FAN_OUT_SINKS]
    ):
        site.send(awkward_messages[200 * run_index : 200 * (run_index + 1)])
        scoring.fan_out(
            spark,
            site.topic,
            awkward_tables,
            site.table,
            site.progress,
            **CURRENT_MODEL_ARGS,
            sinks=sinks,
            drain=True,
        ).wait()
    for sink in scoring.FAN_OUT_SINKS:
        expected_sql = f"SELECT * EXCLUDE (sink) FROM ({live.STREAM_FAN_OUT_SQL}) WHERE sink = '{sink}'"
        assert_matches_sql(
            read_table(spark, f"{site.table}/{sink}"), awkward_tables, expected_sql
        )


def read_written_offsets(spark, site):
    return sorted(
        read_table(
            spark, site.table, "partition_id bigint, msg_offset bigint"
        ).collect()
    )


def test_stream_scoring_starts_at_latest_offset_and_counts_skipped_messages(
    spark, site, awkward_tables
):
    site.send([make_message(0, make_record())])
    with scoring.score_stream(
        spark, site.topic, awkward_tables, **CURRENT_MODEL_ARGS, verdicts=site.table
    ) as job:
        site.send(
            [
                make_message(1, make_record()),
                make_message(2, make_record(weight=NAN)),
                make_message(3, b"{"),
            ]
        )
        job.catch_up()
        site.send([make_message(0, make_record(), partition=1), make_message(4, None)])
        job.catch_up()
    assert job.skipped == 3

    site.send([make_message(5, make_record())])
    scoring.score_stream(
        spark,
        site.topic,
        awkward_tables,
        **CURRENT_MODEL_ARGS,
        verdicts=site.table,
        drain=True,
    ).wait()
    assert read_written_offsets(spark, site) == [(0, 1), (0, 5), (1, 0)]


def test_stream_scoring_fails_on_invalid_message_in_error_mode(
    spark, site, awkward_tables
):
    site.send([make_message(0, make_record())])
    start_scoring(spark, site.topic, awkward_tables, site, on_invalid="error").wait()
    site.send([make_message(1, make_record(day=None))])
    with pytest.raises(StreamingQueryException, match="message 0/1 has no finite day"):
        start_scoring(
            spark, site.topic, awkward_tables, site, on_invalid="error"
        ).wait()
    assert read_written_offsets(spark, site) == [(0, 0)]


def test_restart_with_different_model_preserves_existing_verdicts(
    spark, site, awkward_tables
):
    for offset, (model_name, threshold) in enumerate(
        [("binary_previous", 0.0), ("binary_current", 1.0)]
    ):
        site.send([make_message(offset, make_record())])
        start_scoring(
            spark,
            site.topic,
            awkward_tables,
            site,
            model_name=model_name,
            threshold=threshold,
        ).wait()
    assert_same_rows(
        read_table(spark, site.table)
        .select("msg_offset", "model_name", "status")
        .collect(),
        [(0, "binary_previous", "⚠️ RANSOMWARE"), (1, "binary_current", "✅ SAFE")],
    )


def test_alerts_and_verdicts_are_printed_to_console(
    spark, site, awkward_tables, capsys
):
    site.send(
        [
            make_message(0, make_record(address="alerting", label="Ash")),
            make_message(1, make_record(address="harmless")),
        ]
    )
    alerts.archive_alerts(
        spark, site.topic, site.table, site.progress, drain=True
    ).wait()
    stdout = capsys.readouterr().out
    assert "alerting" in stdout and "harmless" not in stdout
    scoring.score_stream(
        spark,
        site.topic,
        awkward_tables,
        **CURRENT_MODEL_ARGS,
        start="earliest",
        drain=True,
    ).wait()
    stdout = capsys.readouterr().out
    assert "harmless" in stdout and "certainty" in stdout


def test_console_sink_respects_row_limit(spark, site, awkward_tables, capsys):
    site.send(
        [make_message(offset, make_record(address="shown")) for offset in range(40)]
    )
    scoring.score_stream(
        spark,
        site.topic,
        awkward_tables,
        **CURRENT_MODEL_ARGS,
        console_rows=33,
        start="earliest",
        drain=True,
    ).wait()
    assert capsys.readouterr().out.count("shown") == 33


def test_console_scoring_validates_messages_beyond_row_limit(
    spark, site, awkward_tables
):
    site.send([make_message(offset, make_record()) for offset in range(30_000)])
    site.send([make_message(30_000, b"")])
    job = scoring.score_stream(
        spark,
        site.topic,
        awkward_tables,
        **CURRENT_MODEL_ARGS,
        start="earliest",
        drain=True,
    )
    job.wait()
    assert job.skipped == 1


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ("2024-02-08", [(0, 1), (0, 2)]),
        ("2024-02-08T01:00:00+01:00", [(0, 1), (0, 2)]),
        ("earliest", [(0, 0), (0, 1), (0, 2), (1, 0)]),
        ("latest", []),
    ],
)
def test_replay_keeps_initial_start_position_across_restarts(
    spark, site, start, expected
):
    alert = make_record(label="Ash")
    site.send(
        [
            make_message(0, alert, -1),
            make_message(1, alert, 0),
            make_message(2, alert, -90),
            make_message(0, alert, -1, 1),
        ]
    )
    alerts.replay_alerts(
        spark, site.topic, site.table, site.progress, start=start, drain=True
    ).wait()
    assert read_written_offsets(spark, site) == expected

    site.send([make_message(1, alert, 5, 1)])
    alerts.replay_alerts(
        spark, site.topic, site.table, site.progress, start="2030-01-01", drain=True
    ).wait()
    assert read_written_offsets(spark, site) == [*expected, (1, 1)]


def test_late_alert_merges_two_incidents(spark, site):
    def send_and_get_incident_sizes(*minutes):
        site.send(
            [
                make_message(int(minute), make_record(label="Ash", income=1.0), minute)
                for minute in minutes
            ]
        )
        cases.track_incidents(
            spark, site.topic, site.table, site.progress, drain=True
        ).wait()
        return [
            row["alerts"]
            for row in cases.incident_table(site.table)
            .read(spark)
            .orderBy("first_at")
            .collect()
        ]

    assert send_and_get_incident_sizes(0, 30, 90, 120.001) == [2, 1, 1]
    assert send_and_get_incident_sizes(60) == [4, 1]


def test_stored_incidents_are_filtered_to_batch_keys_before_shuffle(
    spark, site, monkeypatch
):
    plans, original_read = [], UpsertTable.read
    monkeypatch.setattr(
        UpsertTable,
        "read",
        lambda *args: plans.append(get_physical_operators(original_read(*args)))
        or original_read(*args),
    )
    for offset in range(4):
        site.send(
            [
                make_message(
                    offset,
                    make_record(label="Ash", address=f"addr{offset % 2}"),
                    offset,
                )
            ]
        )
    cases.track_incidents(
        spark, FolderTopic(site.topic, 1), site.table, site.progress, drain=True
    ).wait()
    assert len(plans) == 3 and all(
        plan.index("BroadcastHashJoin") < plan.index("Exchange") for plan in plans[1:]
    )


def test_known_addresses_are_flagged_when_history_exceeds_broadcast_limit(
    spark, site, no_broadcasts, awkward_tables, awkward_messages
):
    for start in range(0, len(awkward_messages), 200):
        site.send(awkward_messages[start : start + 200])
    start_known_addresses(
        spark, FolderTopic(site.topic, 1), awkward_tables, site
    ).wait()
    assert_matches_sql(
        read_table(spark, site.table, alerts.MATCH_SCHEMA),
        awkward_tables,
        live.STREAM_KNOWN_ADDRESSES_SQL,
    )


def test_report_confirms_only_alerts_from_prior_24_hours_in_any_arrival_order(
    spark, site, awkward_tables
):
    def make_report(offset, label, minutes):
        return make_message(offset, {"address": "addr", "label": label}, minutes)

    def send_and_get_confirmed_labels(*messages):
        site.send(messages)
        start_confirming(spark, site.topic, awkward_tables, site, threshold=-1.0).wait()
        return dict(
            confirmations.confirmation_table(site.table)
            .read(spark)
            .select("msg_offset", "confirmed_label")
            .collect()
        )

    initial_messages = [
        make_message(0, make_record()),
        make_message(1, make_record(), -0.001),
        make_report(2, "Same moment", -0.001),
        make_report(3, "Cedar", 1440),
    ]
    assert send_and_get_confirmed_labels(*initial_messages) == {0: "Cedar", 1: None}
    late_messages = [
        make_report(4, "Birch", 0.5),
        make_report(5, "Ash", 0.5),
        make_message(6, make_record(), 0.5),
        make_message(7, make_record(address=None)),
    ]
    assert send_and_get_confirmed_labels(*late_messages) == {
        0: "Ash",
        1: "Ash",
        6: "Cedar",
        7: None,
    }


def test_compaction_recovers_from_crash_and_stream_resumes(
    spark, site, dying_swap, reports
):
    def send_and_archive(*offsets):
        for offset in offsets:
            site.send(
                [
                    make_message(offset, make_record(label="Ash"), -1),
                    make_message(offset, make_record(label="Ash"), 0, partition=1),
                ]
            )
        alerts.archive_daily_alerts(
            spark, FolderTopic(site.topic, 1), site.table, site.progress, drain=True
        ).wait()

    def list_data_file_dirs():
        return sorted(
            str(file.parent.relative_to(site.table))
            for file in Path(site.table).glob("sent_on=*/*/*.parquet")
        )

    send_and_archive(0, 1, 2)
    with dying_swap():
        alerts.compact_alerts(spark, site.table)
    assert tuple(alerts.compact_alerts(spark, site.table).first()) == (0, 0, 0, 0)
    assert list_data_file_dirs() == [
        "sent_on=2024-02-07/batch=-1",
        "sent_on=2024-02-08/batch=-1",
    ]
    assert len(list(Path(site.table, "_retired").rglob("*.parquet"))) == 6

    site.forget_last_commits()
    send_and_archive(3)
    assert len(list_data_file_dirs()) == 4
    alerts.compact_alerts(spark, site.table)
    assert "Compacted 4 files of 8 rows into 2 files of 8 rows" in reports.text
    assert read_written_offsets(spark, site) == [
        (partition, offset) for partition in (0, 1) for offset in range(4)
    ]


def test_redrive_scores_dead_letters_once_and_preserves_unrecoverable_payloads(
    spark, site, tmp_path, awkward_tables
):
    history_path = write_records(
        tmp_path / "history.parquet",
        [make_record(day=day) for day in (1, 2, 30, 40, None)],
    )
    invalid_payloads = [
        make_record(year=2017.0, income="1e3"),
        make_record(day=" 5"),
        make_record(day=5.5, count="3000000000"),
        {"label": "Ash"},
        b"{",
    ]
    site.send(
        [
            make_message(offset, payload)
            for offset, payload in enumerate([*invalid_payloads, make_record()])
        ]
    )
    alerts.archive_dead_letters(
        spark, site.topic, site.table, site.progress, drain=True
    ).wait()
    for threshold in (-1.0, 1.0):
        outcomes_df = redrive_dead_letters(
            spark,
            site.table,
            history_path,
            awkward_tables,
            f"{tmp_path}/out",
            **CURRENT_MODEL_ARGS,
            threshold=threshold,
        )
        assert sorted(
            outcomes_df.select(
                "msg_offset", "year", "day", "count", "income", "outcome", "status"
            ).collect()
        ) == [
            (0, 2017, 100, 1, 1000.0, "repaired", "⚠️ RANSOMWARE"),
            (1, 2020, 2, 1, 1e8, "filled", "⚠️ RANSOMWARE"),
            (2, 2020, 2, 1, 1e8, "filled", "⚠️ RANSOMWARE"),
            (3, None, None, None, None, "dead", None),
            (4, None, None, None, None, "dead", None),
        ]
    assert sorted(
        spark.read.parquet(f"{tmp_path}/out/dead").select("value").collect()
    ) == [(b"{",), (b'{"label": "Ash"}',)]


def test_job_terminates_when_any_query_stops(spark, site):
    job = alerts.archive_alerts(spark, site.topic, site.table, site.progress)
    job.catch_up()
    job.queries["console"].stop()
    job.wait()
    assert not spark.streams.active


@pytest.mark.parametrize("drain", [False, True])
def test_job_propagates_failure_from_any_sink(spark, site, drain):
    site.send([make_message(0, make_record())])
    records_df = stream_records(spark, site.topic, site.progress)
    failing_df = records_df.where(
        F.assert_true(F.col("year") < 0, "sink broke").isNull()
    )
    sinks = {
        "sound": to_table(records_df, site.table),
        "broken": to_table(failing_df, f"{site.folder}/other"),
    }
    with pytest.raises(StreamingQueryException, match="sink broke"):
        StreamJob(sinks, site.progress, drain).wait()
    assert not spark.streams.active


def test_stream_scores_match_batch_scores_for_newly_trained_model(spark, tmp_path):
    records = make_learnable_records(800)
    messages = [
        make_message(offset, row | {"address": None, "label": None})
        for offset, row in enumerate(records)
    ]
    tables = write_data_folder(tmp_path, records, messages=messages)
    assert_same_rows(
        live.train_then_score_stream(spark, tables)
        .select("msg_offset", "certainty")
        .collect(),
        learning.train_binary_model(spark, tables)
        .selectExpr("txn_id", "float(probability)")
        .collect(),
    )


def test_better_model_is_promoted_without_restart(
    spark, site, awkward_tables, learnable_table
):
    batches = [
        [
            make_message(1000 * batch_index + i, row)
            for i, row in enumerate(make_learnable_records(800, seed=10 + batch_index))
        ]
        for batch_index in range(3)
    ]

    def start_job(**options):
        paths = (site.topic, learnable_table, awkward_tables, site.table, site.progress)
        return score_and_retrain(
            spark,
            *paths,
            **CURRENT_MODEL_ARGS,
            num_trees=10,
            min_gain=0.1,
            min_held_out=10,
            **options,
        )

    with start_job() as job:
        for batch in batches[:2]:
            site.send(batch)
            job.catch_up()
    site.forget_last_commits()
    site.send(random.Random(1).sample(batches[2][:800], 30))
    start_job(drain=True).wait()

    trials = spark.read.json(f"{site.table}/trials").orderBy("challenger").collect()
    promoted_model = "retrained-0000000000"
    assert [(row["champion"], row["promoted"]) for row in trials] == [
        ("binary_current", True),
        (promoted_model, False),
    ]
    verdicts_pdf = read_table(spark, f"{site.table}/verdicts").toPandas()
    assert verdicts_pdf["msg_offset"].is_unique
    assert verdicts_pdf["model_name"].value_counts().to_dict() == {
        "binary_current": 800,
        promoted_model: 830,
    }
    promoted_pdf = verdicts_pdf[verdicts_pdf["model_name"] == promoted_model]
    assert (
        brute_force.roc_area(
            promoted_pdf["label"] != "white", promoted_pdf["certainty"]
        )
        > 0.85
    )


def test_no_model_is_promoted_when_holdout_is_too_small(
    spark, site, awkward_tables, learnable_table
):
    site.send(
        [
            make_message(offset, row)
            for offset, row in enumerate(make_learnable_records(300, seed=10))
        ]
    )
    paths = (site.topic, learnable_table, awkward_tables, site.table, site.progress)
    score_and_retrain(
        spark, *paths, **CURRENT_MODEL_ARGS, num_trees=5, min_new_flagged=1, drain=True
    ).wait()
    assert not Path(site.table, "models").exists()


def test_retraining_includes_single_class_sources_and_avoids_data_leakage(
    spark, site, tmp_path, awkward_tables, monkeypatch
):
    training_labels = set()
    original_fit = retraining.fit_balanced_forest

    def capture_labels_and_fit(train_df, *args):
        training_labels.update(row["label"] for row in train_df.collect())
        return original_fit(train_df, *args)

    monkeypatch.setattr(retraining, "fit_balanced_forest", capture_labels_and_fit)
    history_path = write_records(
        tmp_path / "flagged.parquet",
        [make_record(address=f"old{n}", label="Old") for n in range(20)],
    )
    paths = (site.topic, history_path, awkward_tables, site.table, site.progress)
    records = make_learnable_records(800, seed=10)
    for batch in (enumerate(records), enumerate(records[:5], 1000)):
        site.send([make_message(offset, row) for offset, row in batch])
        score_and_retrain(
            spark,
            *paths,
            **CURRENT_MODEL_ARGS,
            num_trees=5,
            min_held_out=10,
            drain=True,
        ).wait()
        # Force the first batch to be rescored, simulating scoring that lags behind training.
        site.forget_last_commits()
    assert {"Old", "Ash", "white"} <= training_labels
    counts_by_model_df = (
        read_table(spark, f"{site.table}/verdicts").groupBy("model_name").count()
    )
    assert dict(counts_by_model_df.collect()) == {
        "binary_current": 800,
        "retrained-0000000000": 5,
    }
