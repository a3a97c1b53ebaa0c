"""Exact evaluation metrics, computed from counts so that no task processes all rows of a model or class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.confusion import accuracy_and_weighted_f1, confusion_counts
from txnrisk.operators.ordering import add_running_totals


def compute_binary_metrics(scored_df: DataFrame, prediction: Column) -> DataFrame:
    """Return one row: `skipped_rows` (null predictions), `tp`, `fp`, `fn`, `tn`, `accuracy` and `weighted_f1`."""
    skipped_count = F.count_if(prediction.isNull()).alias("skipped_rows")
    return scored_df.agg(skipped_count, *confusion_counts(prediction)).select(
        "*", *accuracy_and_weighted_f1()
    )


def count_class_outcomes(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Count actual rows (`support`), predictions (`predicted`) and true positives (`hits`) for each `class`."""
    confusion_df = scored_df.groupBy(label_col, prediction_col).count()
    row_count = F.col("count")
    zero = F.lit(0).cast("bigint")
    true_positives = F.when(
        F.col(label_col) == F.col(prediction_col), row_count
    ).otherwise(zero)
    count_structs = [
        F.struct(
            F.col(name).alias("class"),
            support.alias("support"),
            predicted.alias("predicted"),
            tp.alias("hits"),
        )
        for name, support, predicted, tp in (
            (label_col, row_count, zero, true_positives),
            (prediction_col, zero, row_count, zero),
        )
    ]
    by_class = confusion_df.select(F.inline(F.array(*count_structs))).groupBy("class")
    return by_class.agg(
        *(F.sum(name).alias(name) for name in ("support", "predicted", "hits"))
    )


def compute_multiclass_metrics(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate `count_class_outcomes` output into one row of `accuracy` and `weighted_f1`, null for empty input."""
    support = F.col("support")
    f1 = 2 * F.col("hits") / (support + F.col("predicted"))
    return outcomes_df.agg(
        (F.sum("hits") / F.sum(support)).alias("accuracy"),
        (F.sum(support * f1) / F.sum(support)).alias("weighted_f1"),
    )


def count_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `flagged` and `safe` rows for each group and distinct `probability`."""
    is_flagged = F.col("binary_label") == 1
    return scores.groupBy(*group_cols, "probability").agg(
        F.count_if(is_flagged).alias("flagged"), F.count_if(~is_flagged).alias("safe")
    )


def compute_score_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Extend `count_by_score` with per-class counts of higher-scoring rows (`_before`) and all rows (`_total`)."""
    return add_running_totals(
        count_by_score(scores, group_cols),
        group_cols,
        [F.desc("probability")],
        ["flagged", "safe"],
    )


def compute_ranking_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `flagged_rows`, `safe_rows`, exact ROC AUC (`roc_area`, ties count half) and `average_precision` per group."""
    flagged = F.col("flagged").cast("double")
    safe = F.col("safe").cast("double")
    true_positives = F.col("flagged_before") + flagged
    predicted_positives = true_positives + F.col("safe_before") + safe
    concordant_pairs = F.sum(safe * (F.col("flagged_before") + flagged / 2))
    return (
        compute_score_curve(scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("flagged").alias("flagged_rows"),
            F.sum("safe").alias("safe_rows"),
            F.try_divide(concordant_pairs, F.sum(flagged) * F.sum(safe)).alias(
                "roc_area"
            ),
            F.try_divide(
                F.sum(flagged * true_positives / predicted_positives), F.sum(flagged)
            ).alias("average_precision"),
        )
    )
