"""Exploratory queries on the ransomware families, addresses and features in the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.audits import measure_drift
from txnrisk.jobs.datasets import build_address_profiles
from txnrisk.plans import sql_parts as sql
from txnrisk.reports import addresses, families, features
from txnrisk.sources.data_folder import MESSAGES, RECORDS
from txnrisk.sources.scratch import scratch_path


def family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the record count, distinct addresses and total income of each ransomware family."""
    return families.summarise_families(RECORDS.read(spark, data_dir))


FAMILY_SUMMARY_SQL = f"""
SELECT label, count(*) AS records, count(DISTINCT address) AS addresses, {sql.TOTAL_INCOME} AS total_income,
       min(year) AS first_year, max(year) AS last_year
FROM txn_records WHERE label <> 'white' GROUP BY label
"""


def family_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record counts, new addresses, income and cumulative income per family and month."""
    return families.compute_monthly_trend(RECORDS.read(spark, data_dir))


FAMILY_MONTHLY_TREND_SQL = f"""
SELECT label, date_trunc('month', date)::DATE AS month_start, count(*) AS records,
       count(DISTINCT address) FILTER (date = first_date) AS new_addresses, {sql.TOTAL_INCOME} AS total_income,
       sum({sql.TOTAL_INCOME}) OVER (PARTITION BY label ORDER BY month_start) AS running_income
FROM (SELECT *, min(date) OVER (PARTITION BY label, address) AS first_date FROM {sql.DATED_FAMILY_RECORDS})
GROUP BY label, month_start
"""


def family_top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten addresses by total income for each family."""
    return families.rank_addresses_by_income(RECORDS.read(spark, data_dir))


FAMILY_TOP_ADDRESSES_SQL = """
SELECT label, row_number() OVER (PARTITION BY label ORDER BY sum(income) DESC, address)::INT AS rank,
       address, count(*) AS records, sum(income) AS total_income
FROM txn_records WHERE label <> 'white' AND address NOTNULL AND isfinite(income)
GROUP BY label, address QUALIFY rank <= 10
"""


def family_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each family's records into campaigns, splitting on gaps of more than 14 days."""
    return families.detect_campaigns(RECORDS.read(spark, data_dir))


FAMILY_CAMPAIGNS_SQL = f"""
WITH dated AS {sql.DATED_FAMILY_RECORDS},
starts AS (
    SELECT label, date AS start_date FROM dated GROUP BY label, date
    QUALIFY (date - lag(date) OVER (PARTITION BY label ORDER BY date) <= 14) IS NOT TRUE
)
SELECT dated.label, start_date, max(date) AS end_date, count(DISTINCT date) AS active_days, count(*) AS records,
       count(DISTINCT address) AS addresses, {sql.TOTAL_INCOME} AS total_income
FROM dated ASOF JOIN starts ON dated.label = starts.label AND date >= start_date
GROUP BY dated.label, start_date
"""


def address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address lookup table, flagging addresses with conflicting labels."""
    return build_address_profiles(
        spark, RECORDS.path(data_dir), scratch_path(spark, "profiles")
    )


ADDRESS_PROFILE_SQL = f"""
SELECT address, count(*) AS records, count(*) FILTER (label = 'white') AS safe_records,
       count(*) FILTER (label <> 'white') AS flagged_records,
       count(DISTINCT label) FILTER (label <> 'white') AS families, count(DISTINCT label) > 1 AS conflicting,
       count(DISTINCT (year, day)) FILTER (year NOTNULL AND day NOTNULL) AS active_days,
       {sql.TOTAL_INCOME} AS total_income
FROM txn_records WHERE address NOTNULL GROUP BY address
"""


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct address counts for each label."""
    return addresses.estimate_distinct_addresses_by_year(RECORDS.read(spark, data_dir))


def approx_busy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service addresses that account for at least 0.2% of records and so dominate training samples."""
    return addresses.find_frequent_addresses(RECORDS.read(spark, data_dir))


APPROX_BUSY_ADDRESSES_SQL = """
SELECT address, count(*) AS estimated_records FROM txn_records WHERE address NOTNULL
GROUP BY address HAVING 500 * count(*) >= (SELECT count(address) FROM txn_records)
"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and missing value counts per feature and class (safe or ransomware)."""
    return features.profile_features(RECORDS.read(spark, data_dir))


FEATURE_PROFILE_SQL = f"""
SELECT binary_label, feature, count(*) FILTER (x ISNULL) AS null_values,
       count(*) FILTER (NOT isfinite(x)) AS non_finite_values, count(finite) AS finite_values,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_samp(finite) AS std_value
FROM (
    SELECT *, if(isfinite(x), x, NULL) AS finite FROM (
        SELECT {sql.BINARY_LABEL} AS binary_label, unnest({sql.FEATURE_NAMES}) AS feature,
               unnest({sql.FEATURE_LIST}) AS x
        FROM txn_records
    )
)
GROUP BY binary_label, feature
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per feature and class (safe or ransomware)."""
    return features.compute_feature_percentiles(RECORDS.read(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations among the features and the binary label."""
    return features.compute_spearman_correlations(RECORDS.read(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""
WITH names AS (SELECT unnest({sql.FEATURE_NAMES} || ['binary_label']) AS name, unnest(range(9)) AS place),
ranks AS (
    SELECT txn_id, place,
           rank() OVER (PARTITION BY place ORDER BY x) + (count(*) OVER (PARTITION BY place, x) - 1) / 2 AS r
    FROM (
        SELECT txn_id, unnest(range(9)) AS place, unnest({sql.FEATURE_LIST} || [{sql.BINARY_LABEL}]) AS x
        FROM txn_records WHERE {sql.IS_VALID}
    )
)
SELECT earlier.name AS first_name, later.name AS second_name, (
    SELECT nullif(corr(a.r, b.r), 'NaN'::DOUBLE) FROM ranks a JOIN ranks b USING (txn_id)
    WHERE a.place = earlier.place AND b.place = later.place
) AS correlation
FROM names earlier JOIN names later ON earlier.place < later.place
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between the training table and the topic."""
    return measure_drift(spark, RECORDS.path(data_dir), MESSAGES.path(data_dir))
