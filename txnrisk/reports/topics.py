"""Health metrics for topic partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.dates import MICROS_PER_MINUTE
from txnrisk.functions.features import has_finite_features
from txnrisk.operators.messages import decode_records

LATE_MINUTES = 10

# Offsets are unique within a partition, so a block of 2^14 offsets holds at most 2^14 messages.
BLOCK_BITS = 14


def compute_partition_health(
    messages: DataFrame, late_minutes: int = LATE_MINUTES
) -> DataFrame:
    """Report offset gaps, invalid messages and event-time lateness for each topic partition.

    Lateness is how far a message lags the maximum `sent_at` up to its offset. A partition is too large
    for one task, so that running maximum is computed within offset blocks and propagated across them.
    """
    block_keys = ["partition_id", "block"]
    with_blocks = messages.withColumns(
        {
            "block": F.shiftright("msg_offset", BLOCK_BITS),
            "sent": F.unix_micros("sent_at"),
        }
    )
    prior_blocks_window = (
        Window.partitionBy("partition_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_block_maxima = (
        with_blocks.groupBy(block_keys)
        .agg(F.max("sent").alias("sent"))
        .select(
            *block_keys,
            F.max("sent").over(prior_blocks_window).alias("latest_before_block")
        )
    )
    validated = (
        decode_records(with_blocks)
        .select(
            *block_keys, "msg_offset", "sent", has_finite_features().alias("usable")
        )
        .withColumn(
            "latest_in_block",
            F.max("sent").over(Window.partitionBy(block_keys).orderBy("msg_offset")),
        )
    )
    lateness = F.greatest("latest_before_block", "latest_in_block") - F.col("sent")
    return (
        validated.join(prior_block_maxima, block_keys)
        .withColumn("lateness", lateness)
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            (F.max("msg_offset") - F.min("msg_offset") - F.count("*") + 1).alias(
                "missing_offsets"
            ),
            F.count_if(~F.col("usable")).alias("unusable_messages"),
            F.count_if(F.col("lateness") > late_minutes * MICROS_PER_MINUTE).alias(
                "late_messages"
            ),
            F.expr("max(lateness) DIV 1000").alias("max_lateness_ms"),
        )
    )
