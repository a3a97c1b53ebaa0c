"""Threshold analysis and evaluation metrics computed from the model score log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.confusion import (
    accuracy_and_weighted_f1,
    confusion_counts,
    precision_and_recall,
    divide_or_zero,
)
from txnrisk.functions.dates import utc_date
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.verdicts import (
    ALERT_THRESHOLD,
    certainty,
    exceeds_alert_threshold,
    verdict_columns,
)
from txnrisk.operators.bootstrap import bootstrap_rate_interval
from txnrisk.operators.classes import binarize_label
from txnrisk.operators.metrics import compute_ranking_metrics, compute_score_curve
from txnrisk.operators.ordering import top_n_per_group

RECALL_TARGETS = (50, 80, 90, 95, 99)


def select_valid_scores(
    score_log: DataFrame, columns: Sequence[str] = ("model_name", "binary_label")
) -> DataFrame:
    """Return deduplicated scores in [0, 1] with `score_id`, the given columns and the ransomware `probability`.

    Restarts write exact duplicate rows. Deduplication runs after the projection so that only the
    columns a report needs are shuffled.
    """
    scores = binarize_label(score_log).select(
        "score_id", *columns, F.get("probability", 1).alias("probability")
    )
    return scores.filter(F.col("probability").between(0, 1)).distinct()


def verdicts(score_log: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return the verdict for each valid score at the given threshold."""
    return select_valid_scores(score_log, ["address", "label"]).select(
        "score_id", *verdict_columns(threshold)
    )


def build_classification_report(score_log: DataFrame) -> DataFrame:
    """Return precision, recall and F1 per model and class, alongside overall metrics, which can mask a weak class."""

    def build_class_metrics(
        label: int, tp_col: str, fp_col: str, fn_col: str
    ) -> Column:
        support = F.col(tp_col) + F.col(fn_col)
        predicted = F.col(tp_col) + F.col(fp_col)
        return F.struct(
            F.lit(label).alias("binary_label"),
            support.alias("support"),
            predicted.alias("predicted"),
            divide_or_zero(F.col(tp_col), predicted).alias("precision"),
            divide_or_zero(F.col(tp_col), support).alias("recall"),
            divide_or_zero(2 * F.col(tp_col), support + predicted).alias("f1"),
        )

    outcomes = (
        select_valid_scores(score_log)
        .groupBy("model_name")
        .agg(*confusion_counts(F.col("probability") > 0.5))
    )
    class_metrics = F.array(
        build_class_metrics(0, "tn", "fn", "fp"),
        build_class_metrics(1, "tp", "fp", "fn"),
    )
    return outcomes.select(
        "model_name", F.inline(class_metrics), *accuracy_and_weighted_f1()
    )


def sweep_thresholds(score_log: DataFrame) -> DataFrame:
    """Return confusion counts, precision and recall per model at each threshold from 0 to 100 percent.

    Each score is binned by the highest threshold it exceeds. The 101 rows per model are cumulative
    sums over that histogram.
    """
    percent = F.floor(certainty().cast("double") * 100).cast("int")
    highest_exceeded = F.when(
        exceeds_alert_threshold(threshold=percent / 100), percent
    ).otherwise(percent - 1)
    is_flagged = F.col("binary_label") == 1
    histograms = (
        select_valid_scores(score_log)
        .groupBy("model_name", highest_exceeded.alias("step"))
        .agg(
            F.struct(
                F.count_if(is_flagged).alias("flagged"),
                F.count_if(~is_flagged).alias("safe"),
            ).alias("rows")
        )
        .groupBy("model_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "rows"))).alias("steps"),
            F.sum("rows.flagged").alias("flagged"),
            F.sum("rows.safe").alias("safe"),
        )
    )
    bin_counts = F.col("steps")[F.col("threshold_pct")]
    cumulative_window = Window.partitionBy("model_name").orderBy(
        F.desc("threshold_pct")
    )
    return (
        histograms.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .withColumn(
            "tp", F.sum(F.zeroifnull(bin_counts["flagged"])).over(cumulative_window)
        )
        .withColumn(
            "fp", F.sum(F.zeroifnull(bin_counts["safe"])).over(cumulative_window)
        )
        .withColumns(
            {"fn": F.col("flagged") - F.col("tp"), "tn": F.col("safe") - F.col("fp")}
        )
        .select(
            "model_name",
            "threshold_pct",
            "tp",
            "fp",
            "fn",
            "tn",
            *precision_and_recall()
        )
    )


def find_thresholds_for_recall(
    score_log: DataFrame, targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the highest cut-off that meets each target recall percentage for each model."""
    true_positives = F.col("flagged_before") + F.col("flagged")
    alert_count = true_positives + F.col("safe_before") + F.col("safe")
    scaled_target = F.col("target_pct") * F.col("flagged_total")
    return (
        compute_score_curve(select_valid_scores(score_log), ["model_name"])
        .filter(F.col("flagged") > 0)
        .withColumn("target_pct", F.explode(F.lit(list(targets))))
        .filter(
            (100 * F.col("flagged_before") < scaled_target)
            & (scaled_target <= 100 * true_positives)
        )
        .select(
            "model_name",
            "target_pct",
            F.col("probability").alias("cutoff"),
            alert_count.alias("alerts"),
            true_positives.alias("caught"),
            (true_positives / alert_count).alias("precision"),
            (true_positives / F.col("flagged_total")).alias("recall"),
        )
    )


def compute_model_ranking_metrics(score_log: DataFrame) -> DataFrame:
    """Compute exact ROC AUC and average precision per model. Both are threshold-independent."""
    return compute_ranking_metrics(select_valid_scores(score_log), ["model_name"])


def compute_calibration_bins(score_log: DataFrame) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate in ten equal-width bins per model."""
    probability = F.col("probability")
    bin_index = F.least(F.floor(10 * probability), F.lit(9)).cast("int")
    return (
        select_valid_scores(score_log)
        .groupBy("model_name", bin_index.alias("band"))
        .agg(
            F.count("*").alias("scores"),
            F.sum("binary_label").alias("flagged_rows"),
            F.avg(probability).alias("mean_probability"),
            F.avg("binary_label").alias("observed_rate"),
            F.avg((probability - F.col("binary_label")) ** 2).alias("brier"),
        )
    )


def build_review_queue(
    score_log: DataFrame, top_n: int = 20, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the `top_n` alerting addresses per UTC day, ranked by priority for analyst review."""
    daily_alerts = (
        select_valid_scores(score_log, ["scored_at", "address"])
        .filter(F.isnotnull("address") & exceeds_alert_threshold(threshold=threshold))
        .groupBy(utc_date("scored_at").alias("review_date"), "address")
        .agg(
            F.count("*").alias("alerts"), F.max("probability").alias("top_probability")
        )
    )
    sort_keys = [F.desc("top_probability"), F.desc("alerts"), "address"]
    queue = top_n_per_group(daily_alerts, "review_date", sort_keys, top_n)
    return queue.select("review_date", "rank", "address", "alerts", "top_probability")


def compute_rate_intervals(
    score_log: DataFrame, threshold: float = ALERT_THRESHOLD, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return recall and false alert rate per model, with 95% bootstrap confidence intervals clustered by address."""
    scores = select_valid_scores(
        score_log, ["model_name", "binary_label", "address"]
    ).select(
        "model_name",
        F.when(F.col("binary_label") == 1, "recall")
        .otherwise("false_alert_rate")
        .alias("metric"),
        "address",
        exceeds_alert_threshold(threshold=threshold).alias("alerts"),
    )
    return bootstrap_rate_interval(
        scores, ["model_name", "metric"], "address", "alerts", seed=seed
    )
