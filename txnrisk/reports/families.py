"""Historical activity reports for ransomware families.

The data is skewed: one family may account for most flagged records. Each report therefore aggregates
before shuffling, and applies per-family windows only to rows bounded by the date range or a top-k limit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.dates import record_date
from txnrisk.functions.features import is_finite, total_income
from txnrisk.operators.classes import filter_flagged
from txnrisk.operators.lookup import LookupTable
from txnrisk.operators.ordering import top_n_per_group


def summarise_families(records: DataFrame) -> DataFrame:
    """Return each family's record count, distinct address count, total income, and first and last year."""
    return (
        filter_flagged(records)
        .groupBy("label")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("address").alias("addresses"),
            total_income(),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def compute_monthly_trend(records: DataFrame) -> DataFrame:
    """Return the record count, new address count, and monthly and cumulative income per family and month."""
    address_months = (
        _get_dated_family_records(records)
        .groupBy("label", "address", F.trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("records"), total_income())
    )
    first_month = F.min("month_start").over(Window.partitionBy("label", "address"))
    monthly_totals = (
        address_months.withColumn(
            "is_new", F.isnotnull("address") & (F.col("month_start") == first_month)
        )
        .groupBy("label", "month_start")
        .agg(
            F.sum("records").alias("records"),
            F.count_if("is_new").alias("new_addresses"),
            F.sum("total_income").alias("total_income"),
        )
    )
    cumulative_window = Window.partitionBy("label").orderBy("month_start")
    return monthly_totals.withColumn(
        "running_income", F.sum("total_income").over(cumulative_window)
    )


def rank_addresses_by_income(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` addresses by total income for each family."""
    address_totals = (
        filter_flagged(records)
        .filter(F.isnotnull("address") & is_finite("income"))
        .groupBy("label", "address")
        .agg(F.count("*").alias("records"), total_income())
    )
    ranked = top_n_per_group(
        address_totals, "label", [F.desc("total_income"), "address"], top_n
    )
    return ranked.select("label", "rank", "address", "records", "total_income")


def detect_campaigns(records: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionise each family's records into campaigns, splitting on gaps longer than `max_gap_days`."""
    dated_records = _get_dated_family_records(records)
    date_window = Window.partitionBy("label").orderBy("date")
    gap_days = F.datediff("date", F.lag("date").over(date_window))
    campaign_dates = (
        dated_records.select("label", "date")
        .distinct()
        .withColumn(
            "opening",
            F.when(gap_days.isNull() | (gap_days > max_gap_days), F.col("date")),
        )
        .select(
            "label",
            "date",
            F.max("opening").over(date_window).alias("start_date"),
            F.row_number().over(date_window).cast("bigint").alias("active_day"),
        )
    )
    return (
        LookupTable.of(campaign_dates, ["label", "date"])
        .join(dated_records)
        .groupBy("label", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            (F.max("active_day") - F.min("active_day") + 1).alias("active_days"),
            F.count("*").alias("records"),
            F.count_distinct("address").alias("addresses"),
            total_income(),
        )
    )


def _get_dated_family_records(records: DataFrame) -> DataFrame:
    dated_records = filter_flagged(records).select(
        "label", "address", "income", record_date().alias("date")
    )
    return dated_records.filter(F.isnotnull("date"))
