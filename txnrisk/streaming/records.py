"""Read a topic as a stream of typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import has_finite_features, non_finite_feature_names
from txnrisk.operators.classes import OnInvalid, is_strict
from txnrisk.operators.messages import decode_flagged, decode_records
from txnrisk.schema import MESSAGE_KEY
from txnrisk.sources.topics import EARLIEST, Topic, open_topic
from txnrisk.streaming.runner import VALIDATION_METRICS


def stream_records(
    spark: SparkSession, topic: Topic | str, progress: str, start: str = EARLIEST
) -> DataFrame:
    """Stream messages with their ten decoded fields, starting at 'earliest', 'latest' or an ISO 8601 timestamp."""
    return decode_records(open_topic(topic).stream(spark, start, progress))


def stream_flagged(
    spark: SparkSession, topic: Topic | str, progress: str, start: str = EARLIEST
) -> DataFrame:
    """Stream messages like `stream_records`, keeping only those labelled with a ransomware family."""
    return decode_flagged(open_topic(topic).stream(spark, start, progress))


def filter_valid_messages(
    records: DataFrame, on_invalid: OnInvalid = "skip"
) -> DataFrame:
    """Keep messages with finite features. Invalid ones are counted per batch, or fail the query in strict mode."""
    is_valid = has_finite_features()
    if is_strict(on_invalid):
        error_message = F.format_string(
            "message %d/%d has no finite %s", *MESSAGE_KEY, non_finite_feature_names()
        )
        return records.filter(F.assert_true(is_valid, error_message).isNull())
    return records.observe(
        VALIDATION_METRICS, F.count_if(~is_valid).alias("skipped")
    ).filter(is_valid)
