"""Evaluate saved models on a transaction table. Records without eight finite features are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.errors import ModelError
from txnrisk.functions.columns import array_argmax
from txnrisk.functions.confusion import confusion_counts, precision_and_recall
from txnrisk.functions.dates import record_date
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.features import total_income
from txnrisk.functions.labels import is_ransomware_label
from txnrisk.functions.verdicts import (
    ALERT_THRESHOLD,
    certainty,
    exceeds_alert_threshold,
)
from txnrisk.models.forest import Forest
from txnrisk.models.store import Model
from txnrisk.operators.classes import filter_flagged, filter_valid_records
from txnrisk.operators.metrics import compute_ranking_metrics
from txnrisk.operators.ordering import add_running_totals
from txnrisk.operators.sampling import permute_columns
from txnrisk.schema import FEATURES
from txnrisk.session import scoped_shuffle_partitions
from txnrisk.sources.scratch import checkpoint

# Records per permutation importance task. A task holds nine scores for each record.
SCRAMBLED_RECORDS_PER_TASK = 100_000


def compute_outcomes_by_year(
    records: DataFrame, model: Model, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return yearly confusion counts, precision and recall for the `offline` (argmax) and `live` (threshold) rules."""
    scored = model.transform(filter_valid_records(records)).withColumn(
        "risk", F.col("probability")[1]
    )
    rules = {
        "offline": F.col("prediction") == 1,
        "live": exceeds_alert_threshold("risk", threshold),
    }
    outcomes = [
        F.struct(F.lit(rule).alias("rule"), *confusion_counts(is_alert))
        for rule, is_alert in rules.items()
    ]
    return (
        scored.groupBy("year")
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("year", F.inline("outcomes"))
        .select("*", *precision_and_recall())
    )


def compute_family_recall(
    records: DataFrame, model: Model, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the recall and the total income of false negatives for each family."""
    is_alert = exceeds_alert_threshold(threshold=threshold)
    return (
        model.with_risk(filter_valid_records(filter_flagged(records)))
        .groupBy("label")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_alert).alias("caught"),
            (F.count_if(is_alert) / F.count("*")).alias("recall"),
            F.sum(F.when(is_alert, 0.0).otherwise(F.col("income"))).alias(
                "missed_income"
            ),
        )
    )


def compute_time_to_detection(
    records: DataFrame, model: Model, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each family's detected address count, detection delay in days, and income before detection.

    One alert is enough to put an address on a watchlist, so record-level recall understates performance.
    The window runs over daily aggregates rather than raw records to limit skew from hot addresses.
    """
    dated_records = (
        filter_flagged(records)
        .withColumn("date", record_date())
        .dropna(subset=["address", "date"])
    )
    daily_stats = (
        model.with_risk(filter_valid_records(dated_records))
        .groupBy("label", "address", "date")
        .agg(
            F.some(exceeds_alert_threshold(threshold=threshold)).alias("alerts"),
            total_income(),
        )
    )
    first_alert = F.min(F.when(F.col("alerts"), F.col("date"))).over(
        Window.partitionBy("label", "address")
    )
    undetected_income = F.when(F.col("date") >= F.col("first_alert"), 0.0).otherwise(
        F.col("total_income")
    )
    address_stats = (
        daily_stats.withColumn("first_alert", first_alert)
        .groupBy("label", "address")
        .agg(
            F.max(F.datediff("first_alert", "date")).alias("delay"),
            F.sum(undetected_income).alias("unnoticed"),
        )
    )
    return address_stats.groupBy("label").agg(
        F.count("*").alias("addresses"),
        F.count("delay").alias("detected_addresses"),
        F.avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.sum("unnoticed").alias("income_before_detection"),
    )


def compute_live_family_coverage(
    records: DataFrame,
    flagged_messages: DataFrame,
    model: Model,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return the recall and the number of available training records for each family on the topic.

    A family with many messages, few `table_records` and low recall indicates that the model needs retraining.
    """
    live_recall = compute_family_recall(
        flagged_messages, model, threshold
    ).withColumnRenamed("records", "messages")
    table_counts = (
        filter_valid_records(filter_flagged(records))
        .groupBy("label")
        .agg(F.count("*").alias("table_records"))
    )
    return live_recall.join(table_counts, "label", "left").fillna({"table_records": 0})


def compare_models(
    records: DataFrame,
    previous: Model,
    current: Model,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Count the alerts retained, added and removed per true class when `current` replaces `previous`."""
    scored = current.with_risk(
        previous.with_risk(filter_valid_records(records), "previous"), "current"
    )
    return scored.groupBy(
        "binary_label",
        exceeds_alert_threshold("previous", threshold).alias("previous_alert"),
        exceeds_alert_threshold("current", threshold).alias("current_alert"),
    ).agg(
        F.count("*").alias("records"),
        F.avg("previous").alias("previous_mean"),
        F.avg("current").alias("current_mean"),
    )


def find_min_cost_thresholds(
    records: DataFrame,
    model: Model,
    costs_per_alert: Sequence[int],
    live_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Find the threshold that minimises review cost plus missed income for each cost per alert.

    The candidates are 0 and every distinct score; ties go to the highest threshold. `live_cost` is
    the total cost at `live_threshold`.
    """
    is_flagged = F.col("binary_label") == 1
    scored = model.with_risk(filter_valid_records(records)).select(
        certainty().alias("threshold"), "binary_label", "income"
    )
    zero_threshold = records.sparkSession.sql("SELECT float(0) AS threshold")
    threshold_totals = (
        scored.unionByName(zero_threshold, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.count("binary_label").alias("records"),
            F.count_if(is_flagged).alias("flagged"),
            F.sum(F.when(is_flagged, F.col("income")).otherwise(0.0)).alias("income"),
        )
    )
    outcomes = add_running_totals(
        threshold_totals, [], ["threshold"], ["records", "flagged", "income"]
    ).selectExpr(
        "threshold",
        "records_total - records_before - records AS alerts",
        "flagged_total - flagged_before - flagged AS caught",
        "income_before + income AS missed_income",
    )
    costs = outcomes.withColumn(
        "cost_per_alert", F.explode(F.lit(list(costs_per_alert)).cast("array<bigint>"))
    )
    costs = costs.withColumn(
        "total_cost", F.expr("missed_income + double(cost_per_alert) * alerts")
    )
    min_cost_outcome = F.min_by(
        F.struct(*outcomes.columns, "total_cost"),
        F.struct("total_cost", -F.col("threshold")),
    )
    threshold_up_to_live = F.when(
        ~exceeds_alert_threshold("threshold", live_threshold), F.col("threshold")
    )
    live_cost = F.max_by("total_cost", threshold_up_to_live).alias("live_cost")
    best_thresholds = costs.groupBy("cost_per_alert").agg(
        min_cost_outcome.alias("best"), live_cost
    )
    return best_thresholds.select("cost_per_alert", "best.*", "live_cost")


def compute_confusion_matrix(records: DataFrame, model: Model) -> DataFrame:
    """Return a multiclass confusion matrix with the count and share of each predicted class per true label."""
    labels = F.lit(model.class_labels)
    return (
        model.transform(filter_valid_records(records.filter(F.isnotnull("label"))))
        .groupBy("label", "prediction")
        .agg(F.count("*").alias("records"))
        .select(
            "label",
            labels[F.col("prediction").cast("int")].alias("predicted_label"),
            F.array_contains(labels, F.col("label")).alias("known_label"),
            "records",
            (
                F.col("records") / F.sum("records").over(Window.partitionBy("label"))
            ).alias("share"),
        )
    )


def select_model_alerts(
    records: DataFrame, model: Model, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the records that a binary model scores above `threshold`, with their `probability`."""
    return model.with_risk(filter_valid_records(records)).filter(
        exceeds_alert_threshold(threshold=threshold)
    )


def predict_alert_families(
    records: DataFrame,
    detector: Model,
    family_model: Model,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Predict the most likely family for each alert from `detector`. Only alerts are scored by `family_model`."""
    alerts = (
        select_model_alerts(records, detector, threshold)
        .withColumn("certainty", certainty())
        .drop("probability")
    )
    families = family_model.class_labels[1:]
    family_probabilities = F.slice("probability", 2, len(families))
    return family_model.transform(alerts).select(
        "txn_id",
        "address",
        "certainty",
        F.get(
            F.lit(families).cast("array<string>"), array_argmax(family_probabilities)
        ).alias("likely_family"),
        F.array_max(family_probabilities).alias("family_probability"),
    )


def alert_explanations(
    records: DataFrame, forest: Model, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Decompose each alert's probability into a baseline and per-feature contributions."""
    if not isinstance(forest, Forest):
        raise ModelError(
            "only a forest from the model tables can be explained, not an MLlib pipeline"
        )
    return forest.with_contributions(
        select_model_alerts(records, forest, threshold)
    ).select(
        "txn_id",
        "probability",
        F.lit(forest.baseline).alias("baseline"),
        "contributions",
        F.lit(list(FEATURES))[array_argmax(F.col("contributions"))].alias(
            "top_feature"
        ),
    )


def rank_unlabelled_suspects(
    records: DataFrame, model: Model, top_n: int = 100, min_records: int = 2
) -> DataFrame:
    """Return the `top_n` addresses by mean probability among those never labelled as ransomware."""
    with_address = records.filter(F.isnotnull("address"))
    scored = model.with_risk(
        filter_valid_records(with_address.filter(~is_ransomware_label()))
    ).select("address", "probability")
    # Union in flagged records with a null score so that the same aggregation can exclude their addresses.
    combined = scored.unionByName(
        filter_flagged(with_address).select("address"), allowMissingColumns=True
    )
    candidates = (
        combined.groupBy("address")
        .agg(
            F.count("*").alias("scored_records"),
            F.avg("probability").alias("mean_probability"),
            F.every(F.isnotnull("probability")).alias("never_flagged"),
        )
        .filter(F.col("never_flagged") & (F.col("scored_records") >= min_records))
    )
    # Round so that floating-point summation order does not break ties between equal means.
    sort_keys = [F.round("mean_probability", 9).desc(), F.col("address")]
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("rank")
    return (
        candidates.orderBy(*sort_keys)
        .limit(top_n)
        .select("address", rank, "scored_records", "mean_probability")
    )


def compute_permutation_importance(
    records: DataFrame, model: Model, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature is randomly permuted on its own.

    All eight features share one permutation, so the table is shuffled once and scored in one pass. The
    task count scales with the record count to keep per-task memory bounded.
    """
    valid_records = filter_valid_records(records).select(
        "txn_id", "binary_label", *FEATURES
    )
    with scoped_shuffle_partitions(
        records.sparkSession, valid_records.count(), SCRAMBLED_RECORDS_PER_TASK
    ):
        return checkpoint(_compute_auc_drops(valid_records, model, seed))


def _compute_auc_drops(valid_records: DataFrame, model: Model, seed: int) -> DataFrame:
    def build_variant(permuted_feature: str) -> Column:
        values = (
            F.col(f"dealt.{name}" if name == permuted_feature else name).alias(name)
            for name in FEATURES
        )
        return F.struct(F.lit(permuted_feature).alias("scrambled"), *values)

    variants = permute_columns(valid_records, FEATURES, seed).select(
        "binary_label", F.inline(F.array(*map(build_variant, ("nothing", *FEATURES))))
    )
    metrics = compute_ranking_metrics(model.with_risk(variants), ["scrambled"])
    auc_by_variant = F.col("area_by_variant")
    return (
        metrics.agg(
            F.map_from_entries(F.collect_list(F.struct("scrambled", "roc_area"))).alias(
                "area_by_variant"
            )
        )
        .withColumn("feature", F.explode(F.lit(list(FEATURES))))
        .select(
            "feature",
            auc_by_variant["nothing"].alias("base_area"),
            auc_by_variant[F.col("feature")].alias("shuffled_area"),
        )
        .withColumn("importance", F.col("base_area") - F.col("shuffled_area"))
    )
