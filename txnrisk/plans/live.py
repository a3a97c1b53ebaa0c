"""Queries that run a streaming job until all available messages are processed and return its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.jobs import redrive
from txnrisk.jobs.training import fit_and_save_binary
from txnrisk.models.fitting import ForestSettings
from txnrisk.operators.classes import validate_features
from txnrisk.plans import sql_parts as sql
from txnrisk.schema import FEATURES, FIELD_TYPES, RECORD_SCHEMA
from txnrisk.sources.data_folder import (
    CURRENT_MODEL,
    MESSAGES,
    RECORDS,
    read_records_with_ids,
)
from txnrisk.sources.scratch import scratch_path
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import EARLIEST
from txnrisk.streaming import alerts, cases, confirmations, monitoring, scoring

REPLAY_FROM = "2024-02-08T00:00:00+00:00"

_ALERT_MESSAGES = f"(FROM {sql.DECODED_MESSAGES} WHERE label <> 'white')"
_SCORED_MESSAGES = sql.scored_rows_sql(sql.DECODED_MESSAGES)
_HOUR = "date_trunc('hour', make_timestamp(epoch_us(sent_at)))"
_SENT_AT = "make_timestamp(epoch_us(sent_at))"


def _make_table_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    base_dir = scratch_path(spark, "stream")
    return f"{base_dir}/table", f"{base_dir}/progress"


def archive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records labelled as ransomware from the topic to the alert table."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    alerts.archive_alerts(
        spark, MESSAGES.path(data_dir), table_path, checkpoint_path, drain=True
    ).wait()
    return read_table(spark, table_path, RECORD_SCHEMA)


ARCHIVE_ALERTS_SQL = f"SELECT {sql.RECORD_COLUMNS} FROM {_ALERT_MESSAGES}"


def stream_replay_from_time(
    spark: SparkSession, data_dir: str, *, start: str = REPLAY_FROM
) -> DataFrame:
    """Replay alerts from the `start` timestamp, for example to recover from an outage."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    alerts.replay_alerts(
        spark,
        MESSAGES.path(data_dir),
        table_path,
        checkpoint_path,
        start=start,
        drain=True,
    ).wait()
    return read_table(spark, table_path, alerts.REPLAYED_SCHEMA)


STREAM_REPLAY_FROM_TIME_SQL = f"""
SELECT partition_id, msg_offset, {_SENT_AT} AS sent_at, {sql.RECORD_COLUMNS} FROM {_ALERT_MESSAGES} alert
WHERE msg_offset >= (
    SELECT min(msg_offset) FROM topic_messages
    WHERE partition_id = alert.partition_id AND sent_at >= TIMESTAMPTZ '{REPLAY_FROM}'
)
"""


def stream_unique_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert table, deduplicating messages resent by producer retries."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    alerts.archive_unique_alerts(
        spark, MESSAGES.path(data_dir), table_path, checkpoint_path, drain=True
    ).wait()
    return read_table(spark, table_path, alerts.ALERT_EVENT_SCHEMA)


STREAM_UNIQUE_ALERTS_SQL = f"""
SELECT {_SENT_AT} AS sent_at, {sql.RECORD_COLUMNS} FROM (SELECT DISTINCT ON (sent_at, value) * FROM {_ALERT_MESSAGES})
"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages that cannot be scored to the dead-letter table, each with a failure reason."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    alerts.archive_dead_letters(
        spark, MESSAGES.path(data_dir), table_path, checkpoint_path, drain=True
    ).wait()
    return read_table(spark, table_path, alerts.DEAD_LETTER_SCHEMA)


STREAM_DEAD_LETTERS_SQL = f"""
SELECT partition_id, msg_offset, {_SENT_AT} AS sent_at, value,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN json_type(body) = 'OBJECT' THEN 'bad_features' ELSE 'malformed' END AS reason,
       CASE WHEN reason = 'bad_features' THEN array_to_string(
           list_filter({sql.FEATURE_NAMES}, lambda name, i: isfinite({sql.FEATURE_LIST}[i]) IS NOT TRUE), ','
       ) END AS fields
FROM {sql.DECODED_MESSAGES} WHERE NOT {sql.IS_VALID}
"""


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess dead letters with lenient numeric parsing and median imputation, and return each outcome."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    alerts.archive_dead_letters(
        spark, MESSAGES.path(data_dir), table_path, checkpoint_path, drain=True
    ).wait()
    records_path = RECORDS.path(data_dir)
    output_dir = scratch_path(spark, "redriven")
    return redrive.redrive_dead_letters(
        spark, table_path, records_path, data_dir, output_dir, model_name=CURRENT_MODEL
    )


def _format_per_feature(template: str) -> str:
    return ", ".join(
        template.format(x=name, kind=FIELD_TYPES[name]) for name in FEATURES
    )


_WRITTEN_NUMBER = r"try_cast(regexp_extract(body ->> '$.{x}', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE)"
_REPAIRED = f"coalesce({{x}}, [try_cast(n AS {{kind}}) FOR n IN [{_WRITTEN_NUMBER}] IF try_cast(n AS {{kind}}) = n][1])"
_MEDIAN = "(SELECT list({x} ORDER BY {x})[(count(*) + 1) // 2] FROM txn_records WHERE isfinite({x}::DOUBLE))"

REDRIVE_DEAD_LETTERS_SQL = f"""
WITH repaired AS (
    SELECT * REPLACE ({_format_per_feature(_REPAIRED + " AS {x}")}) FROM {sql.DECODED_MESSAGES} WHERE NOT {sql.IS_VALID}
),
filled AS MATERIALIZED (
    SELECT * REPLACE ({_format_per_feature("if(isfinite({x}::DOUBLE) OR NOT has_some, {x}, " + _MEDIAN + ") AS {x}")})
    FROM (
        SELECT *, {sql.IS_VALID} AS was_usable, len([n FOR n IN {sql.FEATURE_LIST} IF isfinite(n)]) > 0 AS has_some
        FROM repaired
    )
)
SELECT partition_id, msg_offset, {sql.RECORD_COLUMNS}, if(was_usable, 'repaired', 'filled') AS outcome, {sql.VERDICT}
FROM {sql.scored_rows_sql("filled")}
UNION ALL
SELECT partition_id, msg_offset, {sql.RECORD_COLUMNS}, 'dead', NULL, NULL FROM filled WHERE NOT {sql.IS_VALID}
"""


def stream_known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages whose address has a ransomware history, even if they are labelled safe."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    topic = MESSAGES.path(data_dir)
    history_path = RECORDS.path(data_dir)
    alerts.flag_known_addresses(
        spark, topic, history_path, table_path, checkpoint_path, drain=True
    ).wait()
    return read_table(spark, table_path, alerts.MATCH_SCHEMA)


STREAM_KNOWN_ADDRESSES_SQL = f"""
SELECT partition_id, msg_offset, address, label, past_records, past_family
FROM {sql.DECODED_MESSAGES} JOIN (
    SELECT address, sum(n)::BIGINT AS past_records, first(label ORDER BY n DESC, label) AS past_family
    FROM (SELECT address, label, count(*) AS n FROM txn_records WHERE label <> 'white' GROUP BY ALL)
    GROUP BY address
) USING (address)
"""


def _run_scoring_stream(
    spark: SparkSession, data_dir: str, model: str, model_name: str | None = None
) -> DataFrame:
    table_path = scratch_path(spark, "verdicts")
    scoring.score_stream(
        spark,
        MESSAGES.path(data_dir),
        model,
        model_name=model_name,
        verdicts=table_path,
        start=EARLIEST,
        drain=True,
    ).wait()
    return read_table(spark, table_path, scoring.VERDICT_SCHEMA).drop("model_name")


def score_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid message with the current model and return the verdicts."""
    return _run_scoring_stream(spark, data_dir, data_dir, CURRENT_MODEL).drop(
        "partition_id", "msg_offset"
    )


SCORE_LIVE_STREAM_SQL = f"SELECT address, label, {sql.VERDICT} FROM {_SCORED_MESSAGES}"


def train_then_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the transaction table, save it, and use it to score the stream."""
    model_path = scratch_path(spark, "model")
    valid_df, class_counts, _ = validate_features(
        read_records_with_ids(spark, data_dir)
    )
    fit_and_save_binary(valid_df, class_counts, ForestSettings(), model_path)
    return _run_scoring_stream(spark, data_dir, model_path)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the topic to the history, label alert and model alert sinks, and return their union."""
    output_dir, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    topic = MESSAGES.path(data_dir)
    scoring.fan_out(
        spark,
        topic,
        data_dir,
        output_dir,
        checkpoint_path,
        model_name=CURRENT_MODEL,
        drain=True,
    ).wait()
    sink_dfs = [
        read_table(spark, f"{output_dir}/{sink}", scoring.FAN_OUT_SCHEMA).select(
            F.lit(sink).alias("sink"), "*"
        )
        for sink in scoring.FAN_OUT_SINKS
    ]
    return reduce(DataFrame.unionByName, sink_dfs)


STREAM_FAN_OUT_SQL = f"""
SELECT 'history' AS sink, partition_id, msg_offset, {sql.RECORD_COLUMNS} FROM {sql.DECODED_MESSAGES}
WHERE address NOTNULL OR label NOTNULL OR list_count({sql.FEATURE_LIST}) > 0
UNION ALL
SELECT 'label_alerts', partition_id, msg_offset, {sql.RECORD_COLUMNS} FROM {_ALERT_MESSAGES}
UNION ALL
SELECT 'model_alerts', partition_id, msg_offset, {sql.RECORD_COLUMNS} FROM {_SCORED_MESSAGES} WHERE {sql.IS_ALERT}
"""


def stream_confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the current model's alerts to their address's next ransomware-labelled message within 24 hours."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    confirmations.confirm_alerts(
        spark,
        MESSAGES.path(data_dir),
        data_dir,
        table_path,
        checkpoint_path,
        model_name=CURRENT_MODEL,
        drain=True,
    ).wait()
    return confirmations.confirmation_table(table_path).read(spark)


STREAM_CONFIRMED_ALERTS_SQL = f"""
SELECT DISTINCT ON (partition_id, msg_offset) alert.*, confirmed_at, confirmed_label
FROM (
    SELECT partition_id, msg_offset, {_SENT_AT} AS sent_at, address, p::FLOAT AS certainty
    FROM {_SCORED_MESSAGES} WHERE {sql.IS_ALERT}
) alert
LEFT JOIN (SELECT address, {_SENT_AT} AS confirmed_at, label AS confirmed_label FROM {_ALERT_MESSAGES}) report
ON alert.address = report.address AND confirmed_at > sent_at AND confirmed_at <= sent_at + INTERVAL 24 HOURS
ORDER BY confirmed_at, confirmed_label
"""


def stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total income of labelled alerts per hour and family."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    monitoring.count_hourly_alerts(
        spark, MESSAGES.path(data_dir), table_path, checkpoint_path, drain=True
    ).wait()
    return monitoring.hourly_table(table_path).read(spark)


STREAM_HOURLY_ALERTS_SQL = f"""
SELECT {_HOUR} AS hour_start, label, count(*) AS alerts, {sql.TOTAL_INCOME} AS total_income
FROM {_ALERT_MESSAGES} GROUP BY ALL
"""


def stream_sliding_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's alert volume, precision and recall over a six-hour sliding window."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    monitoring.watch_live_quality(
        spark,
        MESSAGES.path(data_dir),
        data_dir,
        table_path,
        checkpoint_path,
        model_name=CURRENT_MODEL,
        drain=True,
    ).wait()
    return monitoring.quality_table(table_path).read(spark)


STREAM_SLIDING_QUALITY_SQL = f"""
SELECT {_HOUR} - to_hours(back) AS window_start, count(*) AS scored, count(*) FILTER {sql.IS_ALERT} AS alerts,
       count(*) FILTER (binary_label = 1) AS flagged_rows,
       count(*) FILTER (binary_label = 1 AND {sql.IS_ALERT}) AS caught,
       caught / nullif(alerts, 0) AS precision, caught / nullif(flagged_rows, 0) AS recall
FROM (SELECT *, unnest(range(6)) AS back FROM {_SCORED_MESSAGES}) GROUP BY window_start
"""


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each address's alerts into incidents, splitting on gaps of more than 30 minutes."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    cases.track_incidents(
        spark, MESSAGES.path(data_dir), table_path, checkpoint_path, drain=True
    ).wait()
    return cases.incident_table(table_path).read(spark)


STREAM_ALERT_INCIDENTS_SQL = f"""
WITH starts AS (
    SELECT address, sent_at AS opened FROM {_ALERT_MESSAGES} GROUP BY address, sent_at
    QUALIFY (epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY address ORDER BY sent_at)
             <= 1800000000) IS NOT TRUE
)
SELECT alert.address, min({_SENT_AT}) AS first_at, max({_SENT_AT}) AS last_at, count(*) AS alerts,
       {sql.TOTAL_INCOME} AS total_income
FROM {_ALERT_MESSAGES} alert ASOF JOIN starts ON alert.address = starts.address AND sent_at >= opened
GROUP BY alert.address, opened
"""


def stream_watchlist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert alerts into the watchlist, keeping one row per address."""
    table_path, checkpoint_path = _make_table_and_checkpoint_paths(spark)
    cases.maintain_watchlist(
        spark, MESSAGES.path(data_dir), table_path, checkpoint_path, drain=True
    ).wait()
    return cases.watchlist_table(table_path).read(spark)


STREAM_WATCHLIST_UPSERT_SQL = f"""
SELECT address, min({_SENT_AT}) AS first_at, max({_SENT_AT}) AS last_at, count(*) AS alerts,
       {sql.TOTAL_INCOME} AS total_income,
       last(label ORDER BY sent_at, partition_id, msg_offset) AS latest_label
FROM {_ALERT_MESSAGES} WHERE address NOTNULL GROUP BY address
"""
