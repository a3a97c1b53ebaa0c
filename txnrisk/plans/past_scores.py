"""Queries on the historical score log: verdicts, thresholds, metrics and calibration."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.scoring import calibrate
from txnrisk.plans import sql_parts as sql
from txnrisk.reports import scores as reports
from txnrisk.sources.data_folder import SCORES
from txnrisk.sources.scratch import scratch_path

_VALID_SCORES = f"""(
    SELECT DISTINCT *, probability[2] AS p, {sql.BINARY_LABEL} AS class
    FROM past_scores WHERE isfinite(p) AND p BETWEEN 0 AND 1
)"""


def threshold_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each score to a verdict using the live alert threshold."""
    return reports.verdicts(SCORES.read(spark, data_dir))


THRESHOLD_VERDICTS_SQL = (
    f"SELECT score_id, address, label, {sql.VERDICT} FROM {_VALID_SCORES}"
)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report for each model: accuracy, weighted F1 and per-class metrics."""
    return reports.build_classification_report(SCORES.read(spark, data_dir))


CLASS_REPORT_SQL = f"""
WITH classes AS (
    SELECT model_name, binary_label, count(*) FILTER (class = binary_label) AS support,
           count(*) FILTER (guess = binary_label) AS predicted,
           count(*) FILTER (class = binary_label AND guess = class) AS hits, avg((guess = class)::INT) AS accuracy
    FROM (SELECT *, (p > 0.5)::INT AS guess, unnest([0, 1]) AS binary_label FROM {_VALID_SCORES})
    GROUP BY model_name, binary_label
)
SELECT model_name, binary_label, support, predicted, hits / greatest(predicted, 1) AS precision,
       hits / greatest(support, 1) AS recall, 2 * hits / greatest(support + predicted, 1) AS f1, accuracy,
       sum(support * f1) OVER model / sum(support) OVER model AS weighted_f1
FROM classes WINDOW model AS (PARTITION BY model_name)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall at thresholds from 0 to 1."""
    return reports.sweep_thresholds(SCORES.read(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT model_name, threshold_pct,
       count(*) FILTER (alert AND class = 1) AS tp, count(*) FILTER (alert AND class = 0) AS fp,
       count(*) FILTER (NOT alert AND class = 1) AS fn, count(*) FILTER (NOT alert AND class = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM (
    SELECT *, p::FLOAT::DOUBLE > threshold_pct / 100 AS alert
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {_VALID_SCORES})
)
GROUP BY model_name, threshold_pct
"""


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold that meets each recall target per model, and the resulting alert volume."""
    return reports.find_thresholds_for_recall(SCORES.read(spark, data_dir))


THRESHOLD_FOR_RECALL_SQL = f"""
WITH curve AS (
    SELECT model_name, p, count(*) OVER down AS at_or_above, sum(class) OVER down AS found,
           sum(class) OVER (PARTITION BY model_name) AS flagged
    FROM {_VALID_SCORES} WINDOW down AS (PARTITION BY model_name ORDER BY p DESC)
)
SELECT model_name, target_pct, max(p) AS cutoff, min(at_or_above) AS alerts, min(found)::BIGINT AS caught,
       caught / alerts AS precision, caught / min(flagged) AS recall
FROM (SELECT *, unnest([50, 80, 90, 95, 99]) AS target_pct FROM curve)
WHERE flagged > 0 AND 100 * found >= target_pct * flagged GROUP BY model_name, target_pct
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision."""
    return reports.compute_model_ranking_metrics(SCORES.read(spark, data_dir))


RANKING_QUALITY_SQL = f"""
SELECT model_name, sum(class)::BIGINT AS flagged_rows, sum(1 - class)::BIGINT AS safe_rows,
       (sum(class * midrank) - flagged_rows * (flagged_rows + 1) / 2)
           / nullif(flagged_rows * safe_rows, 0) AS roc_area,
       avg(share_from_top) FILTER (class = 1) AS average_precision
FROM (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS midrank,
           avg(class) OVER (PARTITION BY model_name ORDER BY p DESC) AS share_from_top
    FROM {_VALID_SCORES} WINDOW up AS (PARTITION BY model_name ORDER BY p)
)
GROUP BY model_name
"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean predicted probability with the observed ransomware rate per bin."""
    return reports.compute_calibration_bins(SCORES.read(spark, data_dir))


CALIBRATION_TABLE_SQL = f"""
SELECT model_name, least(floor(10 * p), 9)::INT AS band, count(*) AS scores, sum(class)::BIGINT AS flagged_rows,
       avg(p) AS mean_probability, avg(class) AS observed_rate, avg((p - class) ** 2) AS brier
FROM {_VALID_SCORES} GROUP BY model_name, band
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a calibrated ransomware probability to each score using isotonic regression."""
    return calibrate(spark, SCORES.path(data_dir), scratch_path(spark, "calibration"))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring addresses with alerts for each day."""
    return reports.build_review_queue(SCORES.read(spark, data_dir))


DAILY_REVIEW_QUEUE_SQL = f"""
SELECT make_timestamp(epoch_us(scored_at))::DATE AS review_date,
       row_number() OVER (PARTITION BY review_date ORDER BY max(p) DESC, count(*) DESC, address)::INT AS rank,
       address, count(*) AS alerts, max(p) AS top_probability
FROM {_VALID_SCORES} WHERE address NOTNULL AND {sql.IS_ALERT}
GROUP BY review_date, address QUALIFY rank <= 20
"""


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall and false positive rate with 95% confidence intervals."""
    return reports.compute_rate_intervals(SCORES.read(spark, data_dir))
