"""Queries that apply the saved random forest models to the transaction table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.scoring import evaluate_model, score_table
from txnrisk.models.store import Model, load_binary_model, load_model
from txnrisk.operators.messages import decode_flagged
from txnrisk.plans import sql_parts as sql
from txnrisk.reports import models as reports
from txnrisk.sources.data_folder import (
    CURRENT_MODEL,
    FAMILY_MODEL,
    MESSAGES,
    PREVIOUS_MODEL,
    RECORDS,
    read_records_with_ids,
)

COSTS_PER_ALERT = (1_000_000, 2_000_000, 5_000_000, 10_000_000, 20_000_000)

_SCORED = sql.scored_rows_sql("txn_records")


def _load_current_model(spark: SparkSession, data_dir: str) -> Model:
    return load_binary_model(spark, data_dir, CURRENT_MODEL)


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's raw prediction, probabilities and predicted class for each valid record."""
    return score_table(
        spark, RECORDS.path(data_dir), data_dir, model_name=CURRENT_MODEL
    )


SCORE_RECORDS_SQL = (
    f"SELECT txn_id, raw_prediction, probability, prediction FROM {_SCORED}"
)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's accuracy and weighted F1 on the full table."""
    metrics_df = evaluate_model(
        spark, RECORDS.path(data_dir), data_dir, model_name=CURRENT_MODEL
    )
    return metrics_df.select("scored_rows", "skipped_rows", "accuracy", "weighted_f1")


EVALUATE_SAVED_MODEL_SQL = f"""
WITH scored AS (
    SELECT (prediction = binary_label)::INT AS hit, count(*) OVER (PARTITION BY binary_label) AS support,
           count(*) OVER (PARTITION BY prediction) AS predicted
    FROM {_SCORED}
)
SELECT count(*) AS scored_rows, (SELECT count(*) FROM txn_records) - count(*) AS skipped_rows,
       avg(hit) AS accuracy, avg(hit * 2 * support / (support + predicted)) AS weighted_f1
FROM scored
"""


def evaluate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model per year under both the offline decision rule and the live alert threshold."""
    return reports.compute_outcomes_by_year(
        RECORDS.read(spark, data_dir), _load_current_model(spark, data_dir)
    )


EVALUATE_BY_YEAR_SQL = f"""
SELECT year, rule, count(*) FILTER (alert AND flagged) AS tp, count(*) FILTER (alert AND NOT flagged) AS fp,
       count(*) FILTER (NOT alert AND flagged) AS fn, count(*) FILTER (NOT alert AND NOT flagged) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM (
    SELECT year, binary_label = 1 AS flagged, unnest(['offline', 'live']) AS rule,
           unnest([prediction = 1, {sql.IS_ALERT}]) AS alert
    FROM {_SCORED}
)
GROUP BY year, rule
"""


def recall_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's recall and missed income per family at the live alert threshold."""
    return reports.compute_family_recall(
        RECORDS.read(spark, data_dir), _load_current_model(spark, data_dir)
    )


RECALL_BY_FAMILY_SQL = f"""
SELECT label, count(*) AS records, count(*) FILTER {sql.IS_ALERT} AS caught, caught / records AS recall,
       coalesce(sum(income) FILTER (NOT {sql.IS_ALERT}), 0) AS missed_income
FROM {_SCORED} WHERE label <> 'white' GROUP BY label
"""


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's time to detection for each family's addresses, and their income until then."""
    return reports.compute_time_to_detection(
        RECORDS.read(spark, data_dir), _load_current_model(spark, data_dir)
    )


DETECTION_DELAY_SQL = f"""
WITH scored AS {sql.scored_rows_sql(sql.DATED_FAMILY_RECORDS)},
addresses AS (
    SELECT label, address, min(date) FILTER {sql.IS_ALERT} AS first_alert, first_alert - min(date) AS delay
    FROM scored WHERE address NOTNULL GROUP BY label, address
),
unnoticed AS (
    SELECT label, sum(if(date >= first_alert, 0, income)) AS income
    FROM scored JOIN addresses USING (label, address) GROUP BY label
)
SELECT label, count(*) AS addresses, count(delay) AS detected_addresses, avg(delay) AS mean_delay_days,
       max(delay)::INT AS max_delay_days, income AS income_before_detection
FROM addresses JOIN unnoticed USING (label) GROUP BY label, income
"""


def live_family_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall and transaction table coverage for each family on the topic, to identify new families."""
    flagged_df = decode_flagged(MESSAGES.read(spark, data_dir))
    return reports.compute_live_family_coverage(
        RECORDS.read(spark, data_dir), flagged_df, _load_current_model(spark, data_dir)
    )


LIVE_FAMILY_COVERAGE_SQL = f"""
SELECT label, count(*) AS messages, count(*) FILTER {sql.IS_ALERT} AS caught, caught / messages AS recall,
       coalesce(sum(income) FILTER (NOT {sql.IS_ALERT}), 0) AS missed_income,
       (SELECT count(*) FROM txn_records WHERE label = live.label AND {sql.IS_VALID}) AS table_records
FROM {sql.scored_rows_sql(sql.DECODED_MESSAGES)} live WHERE label <> 'white' GROUP BY label
"""


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts gained and lost, by true class, when the current model replaces the previous one."""
    previous, current = (
        load_binary_model(spark, data_dir, name)
        for name in (PREVIOUS_MODEL, CURRENT_MODEL)
    )
    return reports.compare_models(RECORDS.read(spark, data_dir), previous, current)


COMPARE_SAVED_MODELS_SQL = f"""
SELECT binary_label, previous_alert, {sql.IS_ALERT} AS current_alert, count(*) AS records,
       avg(previous_p) AS previous_mean, avg(p) AS current_mean
FROM {_SCORED} JOIN (
    SELECT txn_id, p AS previous_p, {sql.IS_ALERT} AS previous_alert
    FROM {sql.scored_rows_sql("txn_records", PREVIOUS_MODEL)}
) USING (txn_id)
GROUP BY ALL
"""


def threshold_by_cost(
    spark: SparkSession, data_dir: str, *, costs: Sequence[int] = COSTS_PER_ALERT
) -> DataFrame:
    """For each cost per alert, find the threshold that minimises total review cost plus missed income."""
    return reports.find_min_cost_thresholds(
        RECORDS.read(spark, data_dir), _load_current_model(spark, data_dir), costs
    )


THRESHOLD_BY_COST_SQL = f"""
WITH scored AS MATERIALIZED (SELECT p::FLOAT::DOUBLE AS certainty, binary_label, income FROM {_SCORED}),
cuts AS (SELECT certainty AS cut, false AS live FROM scored UNION VALUES (0::DOUBLE, false), (0.3::DOUBLE, true)),
priced AS (
    SELECT cut, live, unnest({list(COSTS_PER_ALERT)})::BIGINT AS cost_per_alert,
           count(*) FILTER (certainty > cut) AS alerts,
           count(*) FILTER (certainty > cut AND binary_label = 1) AS caught,
           coalesce(fsum(income) FILTER (certainty <= cut AND binary_label = 1), 0) AS missed_income
    FROM cuts LEFT JOIN scored ON true GROUP BY cut, live
)
SELECT cost_per_alert, cut::FLOAT AS threshold, alerts, caught, missed_income,
       missed_income + cost_per_alert * alerts AS total_cost,
       max(total_cost) FILTER (live) OVER (PARTITION BY cost_per_alert) AS live_cost
FROM priced QUALIFY row_number() OVER (PARTITION BY cost_per_alert ORDER BY live, total_cost, cut DESC) = 1
"""


def family_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the saved multiclass family model."""
    return reports.compute_confusion_matrix(
        RECORDS.read(spark, data_dir), load_model(spark, data_dir, FAMILY_MODEL)
    )


FAMILY_CONFUSION_SQL = f"""
SELECT label, class_labels[prediction::INT + 1] AS predicted_label,
       list_contains(class_labels, label) AS known_label, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM {sql.scored_rows_sql("txn_records", FAMILY_MODEL)} JOIN saved_models ON model_name = '{FAMILY_MODEL}'
WHERE label NOTNULL GROUP BY label, predicted_label, known_label
"""


def attribute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely family for each of the current model's alerts using the multiclass model."""
    binary_model = _load_current_model(spark, data_dir)
    family_model = load_model(spark, data_dir, FAMILY_MODEL)
    return reports.predict_alert_families(
        read_records_with_ids(spark, data_dir), binary_model, family_model
    )


ATTRIBUTE_ALERTS_SQL = f"""
SELECT txn_id, address, certainty,
       class_labels[1 + list_position(probability[2:], list_max(probability[2:]))] AS likely_family,
       list_max(probability[2:]) AS family_probability
FROM {sql.scored_rows_sql("txn_records", FAMILY_MODEL)} JOIN saved_models ON model_name = '{FAMILY_MODEL}'
JOIN (SELECT txn_id, p::FLOAT AS certainty FROM {_SCORED} WHERE {sql.IS_ALERT}) USING (txn_id)
"""


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to each alert's predicted probability."""
    return reports.alert_explanations(
        read_records_with_ids(spark, data_dir), _load_current_model(spark, data_dir)
    )


EXPLAIN_ALERTS_SQL = f"""
WITH risks AS (
    SELECT *, class_weights[2] / list_sum(class_weights) AS risk,
           count(*) FILTER (depth = 0) OVER () AS trees
    FROM forest_nodes WHERE model_name = '{CURRENT_MODEL}'
),
moves AS (
    SELECT x, parent.feature_index AS tested, (child.risk - parent.risk) / parent.trees AS credit
    FROM {sql.tree_paths_sql("txn_records", CURRENT_MODEL)}
    JOIN risks child USING (node_id) JOIN risks parent ON parent.node_id = parent_id
),
credits AS (
    SELECT x, [{", ".join(f"sum(if(tested = {index}, credit, 0))" for index in range(8))}] AS contributions
    FROM moves GROUP BY x
)
SELECT txn_id, p AS probability, (SELECT avg(risk) FROM risks WHERE depth = 0) AS baseline, contributions,
       {sql.FEATURE_NAMES}[list_position(contributions, list_max(contributions))] AS top_feature
FROM {_SCORED} JOIN credits USING (x) WHERE {sql.IS_ALERT}
"""


def suspect_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 addresses never labelled as ransomware, ranked by the current model's mean score."""
    return reports.rank_unlabelled_suspects(
        RECORDS.read(spark, data_dir), _load_current_model(spark, data_dir)
    )


SUSPECT_ADDRESSES_SQL = f"""
SELECT address, row_number() OVER (ORDER BY round(avg(p), 9) DESC, address)::INT AS rank,
       count(*) AS scored_records, avg(p) AS mean_probability
FROM {_SCORED} ANTI JOIN (FROM txn_records WHERE label <> 'white') USING (address)
WHERE address NOTNULL GROUP BY address HAVING count(*) >= 2 QUALIFY rank <= 100
"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's permutation feature importance, measured as the drop in ROC AUC."""
    return reports.compute_permutation_importance(
        read_records_with_ids(spark, data_dir), _load_current_model(spark, data_dir)
    )
