"""Score streaming messages with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.functions.verdicts import (
    ALERT_THRESHOLD,
    exceeds_alert_threshold,
    verdict_columns,
)
from txnrisk.models.store import Model, load_binary_model
from txnrisk.operators.classes import OnInvalid
from txnrisk.schema import FIELDS, MESSAGE_KEY, MESSAGE_KEY_SCHEMA, RECORD_SCHEMA
from txnrisk.sources.scratch import scratch_path
from txnrisk.sources.topics import LATEST, Topic
from txnrisk.streaming.records import (
    stream_flagged,
    stream_records,
    filter_valid_messages,
)
from txnrisk.streaming.runner import CONSOLE_ROWS, StreamJob, to_console, to_table

VERDICT_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, model_name string, address string, label string, status string, certainty float"
FAN_OUT_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, {RECORD_SCHEMA}"
FAN_OUT_SINKS = ("history", "label_alerts", "model_alerts")


def score_messages(
    valid_messages: DataFrame, model: Model, model_name: str, threshold: float
) -> DataFrame:
    """Return one verdict per valid message, along with its partition, offset and the model name."""
    return model.with_risk(valid_messages).select(
        *MESSAGE_KEY, F.lit(model_name).alias("model_name"), *verdict_columns(threshold)
    )


def score_stream(
    spark: SparkSession,
    topic: Topic | str,
    model: str,
    *,
    model_name: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    verdicts: str | None = None,
    progress: str | None = None,
    console_rows: int = CONSOLE_ROWS,
    start: str = LATEST,
    on_invalid: OnInvalid = "skip",
    drain: bool = False,
) -> StreamJob:
    """Score incoming messages and append the results to the `verdicts` table, or print them if it is not set.

    The model is loaded once. To replace it, restart the job with the new model and the same `progress`
    checkpoint directory: the new model scores the backlog, and no message is scored twice. Without
    `progress`, table output is checkpointed inside the table directory, and console output uses a fresh
    checkpoint. The console prints each batch's top `console_rows` verdicts by certainty and persists none.
    """
    scorer = load_binary_model(spark, model, model_name)
    progress = progress or (
        f"{verdicts}/_progress" if verdicts else scratch_path(spark, "progress")
    )
    valid_messages = filter_valid_messages(
        stream_records(spark, topic, progress, start), on_invalid
    )
    scored_messages = score_messages(
        valid_messages,
        scorer,
        model_name or model.rstrip("/").rpartition("/")[2],
        threshold,
    )
    if verdicts is None:
        console_writer = to_console(
            scored_messages.drop(*MESSAGE_KEY, "model_name"),
            console_rows,
            F.desc("certainty"),
        )
        return StreamJob({"console": console_writer}, progress, drain)
    return StreamJob({"table": to_table(scored_messages, verdicts)}, progress, drain)


def fan_out(
    spark: SparkSession,
    topic: Topic | str,
    model: str,
    output: str,
    progress: str,
    *,
    model_name: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    sinks: Sequence[str] = FAN_OUT_SINKS,
    drain: bool = False,
) -> StreamJob:
    """Write the topic to three tables under `output`: all decoded records, label alerts and model alerts.

    Each has its own checkpoint, so any of the `sinks` can be omitted from one run and catch up in a later one.
    """
    if unknown_sinks := set(sinks) - set(FAN_OUT_SINKS):
        raise SettingError(
            f"sinks must be among {FAN_OUT_SINKS}, not {sorted(unknown_sinks)}"
        )
    records = stream_records(spark, topic, progress)
    scored_messages = load_binary_model(spark, model, model_name).with_risk(
        filter_valid_messages(records)
    )
    streams_by_sink = {
        "history": records.filter(F.greatest(*map(F.isnotnull, FIELDS))),
        "label_alerts": stream_flagged(spark, topic, progress),
        "model_alerts": scored_messages.filter(
            exceeds_alert_threshold(threshold=threshold)
        ),
    }
    writers = {
        sink: to_table(
            streams_by_sink[sink].select(*MESSAGE_KEY, *FIELDS), f"{output}/{sink}"
        )
        for sink in sinks
    }
    return StreamJob(writers, progress, drain)
