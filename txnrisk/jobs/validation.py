"""Evaluate the binary random forest on held-out records."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.confusion import precision_and_recall
from txnrisk.functions.draws import DEFAULT_SEED, random_bucket
from txnrisk.models.candidates import add_risk_scores
from txnrisk.models.fitting import (
    BINARY_TREES,
    ForestSettings,
    cache_balanced_training_set,
    fit_balanced_forest,
    fit_binary_forest,
)
from txnrisk.models.pipelines import PipelineScorer
from txnrisk.models.store import save_model
from txnrisk.operators.classes import (
    ClassCounts,
    OnInvalid,
    class_count_columns,
    count_classes,
    validate_features,
)
from txnrisk.operators.metrics import compute_binary_metrics, compute_ranking_metrics
from txnrisk.operators.sampling import TRAIN_FRACTION, assign_split
from txnrisk.session import run_concurrently
from txnrisk.sources.files import require_no_path_overlap
from txnrisk.sources.scratch import write_scratch_table
from txnrisk.sources.tables import read_transactions, create_small_dataframe

log = logging.getLogger(__name__)

TUNING_SCHEMA = (
    "num_trees int, max_depth int, fold int, test_rows bigint, test_flagged bigint, "
    "roc_area double, mean_area double, chosen boolean"
)


def holdout_by_address(
    spark: SparkSession,
    table: str,
    *,
    train_share: float = TRAIN_FRACTION,
    num_trees: int = BINARY_TREES,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Train and evaluate on a split grouped by address, so that no address appears in both train and test.

    Returns each valid record's `split` and, for test records, its `probability`.
    """
    valid_df = validate_features(read_transactions(spark, table), on_invalid).records
    records = assign_split(valid_df, train_share, seed, key="address")
    train_df, test_df = (
        records.filter(F.col("split") == split) for split in ("train", "test")
    )
    pipeline = fit_balanced_forest(
        train_df, count_classes(train_df), ForestSettings(num_trees, seed=seed)
    )

    columns = ["txn_id", "address", "binary_label", "split"]
    scored = write_scratch_table(
        PipelineScorer(pipeline).with_risk(test_df).select(*columns, "probability")
    )
    metrics_df = compute_binary_metrics(scored, F.col("probability") > 0.5).select(
        "*", *precision_and_recall()
    )
    metrics = metrics_df.select(
        100 * F.col("accuracy"), "weighted_f1", "recall"
    ).first()
    log.info(
        "Unseen addresses: accuracy %.2f%%, weighted F1 %.4f, ransomware recall %.4f",
        *(float("nan") if metric is None else metric for metric in metrics),
    )
    return scored.unionByName(train_df.select(*columns), allowMissingColumns=True)


def backtest_by_year(
    spark: SparkSession,
    table: str,
    *,
    years: int = 3,
    num_trees: int = BINARY_TREES,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Score each of the latest years with a model trained only on earlier years.

    A year is skipped if its training history lacks either class. The per-year models are fitted concurrently.
    """
    valid_df, history_counts, _ = validate_features(
        read_transactions(spark, table), on_invalid
    )

    def score_year(year: int, training_counts: ClassCounts) -> DataFrame:
        settings = ForestSettings(num_trees, seed=seed)
        pipeline = fit_balanced_forest(
            valid_df.filter(F.col("year") < year), training_counts, settings
        )
        test_df = valid_df.filter(F.col("year") == year).withColumn(
            "history_rows", F.lit(training_counts.total)
        )
        return PipelineScorer(pipeline).with_risk(test_df)

    backtests = []
    for year, *counts in (
        valid_df.groupBy("year")
        .agg(*class_count_columns())
        .orderBy(F.desc("year"))
        .take(years)
    ):
        history_counts -= ClassCounts(*counts)
        if history_counts.has_both:
            backtests.append(partial(score_year, year, history_counts))

    empty_df = valid_df.filter(F.lit(False)).selectExpr(
        "*", "0L AS history_rows", "0D AS probability"
    )
    scored = reduce(DataFrame.unionByName, run_concurrently(spark, backtests), empty_df)
    return scored.select(
        "txn_id", "year", "binary_label", "history_rows", "probability"
    )


def tune_forest(
    spark: SparkSession,
    table: str,
    model: str,
    *,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (5, 8),
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Grid-search tree count and depth by cross-validated ROC AUC, refit the best forest on all records and save it.

    MLlib's `CrossValidator` cannot balance the training folds while leaving the test fold unsampled, so
    folds are assigned here. Returns one row per parameter combination and fold. Ties go to the smaller forest.
    """
    require_no_path_overlap(spark, table, model)
    valid_df, counts, _ = validate_features(read_transactions(spark, table), on_invalid)
    counts.require_both()
    records = valid_df.withColumn("fold", random_bucket("txn_id", "fold", seed, folds))
    counts_by_fold = dict.fromkeys(range(folds), ClassCounts(0, 0))
    for fold, *fold_counts in (
        records.groupBy("fold").agg(*class_count_columns()).collect()
    ):
        counts_by_fold[fold] = ClassCounts(*fold_counts)

    training_counts = {
        fold: counts - test_counts
        for fold, test_counts in counts_by_fold.items()
        if (counts - test_counts).has_both
    }
    aucs = _cross_validate(
        records, training_counts, sorted(set(tree_counts)), sorted(set(depths)), seed
    )
    mean_aucs = {
        params: fmean(fold_aucs.values())
        for params, fold_aucs in aucs.items()
        if fold_aucs
    }
    best_params = max(aucs, key=lambda params: mean_aucs.get(params, 0.0))
    log.info("Chose %d trees of depth %d", *best_params)
    save_model(
        fit_balanced_forest(valid_df, counts, ForestSettings(*best_params, seed)), model
    )

    report = [
        (
            *params,
            fold,
            test_counts.total,
            test_counts.flagged,
            fold_aucs.get(fold),
            mean_aucs.get(params),
            params == best_params,
        )
        for params, fold_aucs in aucs.items()
        for fold, test_counts in counts_by_fold.items()
    ]
    return create_small_dataframe(spark, report, TUNING_SCHEMA)


def _cross_validate(
    records: DataFrame,
    training_counts: dict[int, ClassCounts],
    tree_counts: list[int],
    depths: list[int],
    seed: int,
) -> dict[tuple[int, int], dict[int, float]]:
    """Return the per-fold ROC AUC, where defined, for each (tree count, depth) pair in ascending order."""
    spark = records.sparkSession
    param_grid = list(product(tree_counts, depths))

    def score_fold(fold: int) -> DataFrame:
        with cache_balanced_training_set(
            records.filter(F.col("fold") != fold), training_counts[fold], seed
        ) as training_set:
            fit_tasks = [
                partial(fit_binary_forest, training_set, ForestSettings(*params, seed))
                for params in param_grid
            ]
            pipelines = run_concurrently(spark, fit_tasks)
        scored = add_risk_scores(records.filter(F.col("fold") == fold), pipelines)
        return scored.select(
            "fold",
            "binary_label",
            F.posexplode("risks").alias("setting", "probability"),
        )

    aucs: dict[tuple[int, int], dict[int, float]] = {
        params: {} for params in param_grid
    }
    if scored_folds := run_concurrently(
        spark, [partial(score_fold, fold) for fold in training_counts]
    ):
        metrics_df = compute_ranking_metrics(
            reduce(DataFrame.union, scored_folds), ["setting", "fold"]
        )
        for grid_index, fold, auc in (
            metrics_df.select("setting", "fold", "roc_area").dropna().collect()
        ):
            aucs[param_grid[grid_index]][fold] = auc
    return aucs
