"""Address-level reports. The data is skewed: one service address may account for a third of all transactions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import total_income
from txnrisk.functions.labels import SAFE_LABEL, is_ransomware_label
from txnrisk.operators.classes import filter_flagged
from txnrisk.operators.sketches import find_hot_key_hashes, is_hot_key

# HyperLogLog with 2^16 registers has a standard error of 0.4%.
REGISTER_BITS = 16
REGISTERS = 1 << REGISTER_BITS
MAX_REGISTER_RANK = 40


def profile_addresses(records: DataFrame) -> DataFrame:
    """Summarise each address's activity, income and ransomware history, and flag conflicting labels.

    Grouping sets pre-aggregate each address by label and by day in a single pass. Counting those rows
    gives the distinct counts without collecting a hot address's labels or days in a single task.
    """
    by_label = ["address", "label"]
    by_day = ["address", "year", "day"]
    subtotals = (
        records.filter(F.isnotnull("address"))
        .groupingSets([by_label, by_day], "address", "label", "year", "day")
        .agg(
            (F.grouping("label") == 0).alias("is_label"),
            F.count("*").alias("records"),
            total_income(),
        )
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    return subtotals.groupBy("address").agg(
        count_records_if(F.col("is_label")).alias("records"),
        count_records_if(F.col("label") == SAFE_LABEL).alias("safe_records"),
        count_records_if(is_ransomware_label()).alias("flagged_records"),
        F.count_if(is_ransomware_label()).alias("families"),
        (F.count("label") > 1).alias("conflicting"),
        F.count_if(F.isnotnull("year") & F.isnotnull("day")).alias("active_days"),
        F.sum(F.when(F.col("is_label"), F.col("total_income"))).alias("total_income"),
    )


def summarise_ransomware_history(records: DataFrame) -> DataFrame:
    """Return each flagged address's flagged record count (`past_records`) and most frequent family (`past_family`)."""
    label_counts = (
        filter_flagged(records)
        .filter(F.isnotnull("address"))
        .groupBy("address", "label")
        .count()
    )
    return label_counts.groupBy("address").agg(
        F.sum("count").alias("past_records"),
        F.min_by("label", F.struct(-F.col("count"), "label")).alias("past_family"),
    )


def estimate_distinct_addresses_by_year(records: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct address counts for each label.

    Estimates use only the HyperLogLog register maxima, summed with integer arithmetic. Unlike Spark's
    built-in sketches, they are therefore unaffected by duplicate records or by partitioning.
    """
    address_hash = F.xxhash64("address")
    rank_bits = F.shiftrightunsigned(address_hash, REGISTER_BITS).bitwiseOR(
        1 << MAX_REGISTER_RANK - 1
    )
    registers = (
        records.dropna(subset=["address", "year", "label"])
        .groupBy(
            "label", "year", address_hash.bitwiseAND(REGISTERS - 1).alias("register")
        )
        .agg(
            F.count("*").alias("records"),
            F.max(F.bit_count(rank_bits.bitwiseXOR(rank_bits - 1))).alias("rank"),
        )
    )
    prior_years_window = (
        Window.partitionBy("label", "register")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    registers = registers.withColumn(
        "earlier", F.zeroifnull(F.max("rank").over(prior_years_window))
    )

    def aggregate_register_deltas(initial_rank: Column) -> Column:
        """Aggregate a year's newly filled registers and its decrease in sum(2^-rank), relative to `initial_rank`."""
        before, after = (
            F.pow(2, MAX_REGISTER_RANK - rank).cast("bigint")
            for rank in (initial_rank, F.greatest(initial_rank, "rank"))
        )
        return F.struct(
            F.count_if(initial_rank == 0).alias("filled"),
            F.sum(before - after).alias("lowered"),
        )

    yearly_deltas = registers.groupBy("label", "year").agg(
        F.sum("records").alias("records"),
        aggregate_register_deltas(F.lit(0)).alias("own"),
        aggregate_register_deltas(F.col("earlier")).alias("new"),
    )
    cumulative_window = Window.partitionBy("label").orderBy("year")
    return yearly_deltas.select(
        "label",
        "year",
        "records",
        _estimate_cardinality(F.col("own.filled"), F.col("own.lowered")).alias(
            "addresses"
        ),
        _estimate_cardinality(
            F.sum("new.filled").over(cumulative_window),
            F.sum("new.lowered").over(cumulative_window),
        ).alias("addresses_so_far"),
    )


def _estimate_cardinality(filled_registers: Column, sum_decrease: Column) -> Column:
    """Estimate cardinality by linear counting if over 2% of registers are empty, otherwise by the harmonic mean."""
    linear = -REGISTERS * F.log1p(-filled_registers / REGISTERS)
    harmonic = (
        REGISTERS**2
        / (2 * math.log(2))
        / (((REGISTERS << MAX_REGISTER_RANK) - sum_decrease) / (1 << MAX_REGISTER_RANK))
    )
    return F.round(
        F.when(filled_registers < 0.98 * REGISTERS, linear).otherwise(harmonic)
    ).cast("bigint")


def find_frequent_addresses(
    records: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return addresses that account for at least `min_support` of the records with a non-null address.

    A frequent-items sketch yields at most 2 / `min_support` candidates with no false negatives. A
    second pass counts each candidate and puts all other addresses in one group, so neither pass
    shuffles the long tail.
    """
    addresses = records.select("address").dropna()
    is_candidate = is_hot_key(
        ["address"], find_hot_key_hashes(addresses, ["address"], min_support / 2)
    )
    counts = addresses.groupBy(
        F.when(is_candidate, F.col("address")).alias("address")
    ).count()
    # The unpartitioned window is safe: it covers only the candidates plus one row for all other addresses.
    return (
        counts.withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy())
        )
        .filter(F.isnotnull("address") & (F.col("share") >= min_support))
        .select("address", F.col("count").alias("estimated_records"))
    )
