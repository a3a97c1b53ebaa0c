"""Train models on a transaction table and save them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import InvalidRecordsError
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.features import has_finite_features
from txnrisk.functions.labels import SAFE_LABEL
from txnrisk.jobs.ingest import bulk_load, load_new_files, merge_delivery
from txnrisk.jobs.scoring import evaluate_model
from txnrisk.models.fitting import (
    BINARY_TREES,
    FAMILY_TREES,
    MAX_CLASSES,
    MAX_DEPTH,
    ForestSettings,
    cache_balanced_training_set,
    fit_binary_forest,
    fit_family_forest,
    cache_training_set,
    prepare_unsampled_training_set,
)
from txnrisk.models.pipelines import PipelineScorer
from txnrisk.models.store import load_model, save_and_reload, save_model
from txnrisk.operators.classes import (
    ClassCounts,
    OnInvalid,
    count_classes,
    validate_features,
)
from txnrisk.operators.metrics import count_class_outcomes, compute_multiclass_metrics
from txnrisk.operators.ordering import is_in_top_n
from txnrisk.operators.sampling import TRAIN_FRACTION, assign_split, in_balanced_sample
from txnrisk.schema import FEATURES, FIELDS
from txnrisk.sources.files import require_no_path_overlap, require_input
from txnrisk.sources.scratch import write_scratch_table
from txnrisk.sources.tables import read_transactions
from txnrisk.sources.transaction_table import TransactionTable

log = logging.getLogger(__name__)


def train_binary(
    spark: SparkSession,
    table: str,
    model: str,
    *,
    num_trees: int = BINARY_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Balance the classes, scale the features, then fit and save the safe-versus-ransomware random forest.

    Returns each valid record's `binary_label`, `in_training` flag and `probability`.
    """
    require_no_path_overlap(spark, table, model)
    valid_df, counts, _ = validate_features(read_transactions(spark, table), on_invalid)
    fit_and_save_binary(
        valid_df, counts, ForestSettings(num_trees, max_depth, seed), model
    )
    scored = load_model(spark, model).with_risk(valid_df)
    in_training = in_balanced_sample(counts, seed).alias("in_training")
    return scored.select("txn_id", "binary_label", in_training, "probability")


def fit_and_save_binary(
    usable: DataFrame, counts: ClassCounts, settings: ForestSettings, model: str
) -> ClassCounts:
    """Balance the records using their class counts, then scale, fit and save. Returns the balanced class counts."""
    with cache_balanced_training_set(usable, counts, settings.seed) as training_set:
        balanced_counts = count_classes(training_set)
        log.info("Balanced training set: %s", balanced_counts)
        save_model(fit_binary_forest(training_set, settings), model)
    return balanced_counts


def train_families(
    spark: SparkSession,
    table: str,
    model: str,
    *,
    num_trees: int = FAMILY_TREES,
    max_depth: int = MAX_DEPTH,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
    fail_on_unseen: bool = False,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Fit and save a multiclass forest without class balancing, and evaluate it on held-out records.

    A label found only in the test split counts as a misclassification or, with `fail_on_unseen`, fails
    the job before training. More than `max_classes` labels also fail the job, since every tree node stores
    a weight per class. Returns each labelled record's split and prediction.
    """
    require_no_path_overlap(spark, table, model)
    valid_df, counts, _ = validate_features(read_transactions(spark, table), on_invalid)
    records = assign_split(valid_df.filter(F.isnotnull("label")), train_share, seed)
    train_df, test_df = (
        records.filter(F.col("split") == split) for split in ("train", "test")
    )
    if fail_on_unseen:
        unseen = (
            test_df.select("label")
            .distinct()
            .subtract(train_df.select("label").distinct())
            .first()
        )
        if unseen is not None:
            raise InvalidRecordsError(
                f"the label {unseen['label']!r} occurs in test records only"
            )

    training_set = prepare_unsampled_training_set(
        train_df, [*FEATURES, "label"], int(counts.total * train_share)
    )
    pipeline = fit_family_forest(
        training_set, ForestSettings(num_trees, max_depth, seed), max_classes
    )
    save_model(pipeline, model)
    scorer = PipelineScorer(pipeline)
    labels = F.lit(scorer.class_labels)

    def predict(df: DataFrame) -> DataFrame:
        return scorer.transform(df).withColumn(
            "predicted_label", labels[F.col("prediction").cast("int")]
        )

    accuracy, weighted_f1 = compute_multiclass_metrics(
        count_class_outcomes(predict(test_df), "label", "predicted_label")
    ).first()
    if accuracy is not None:
        log.info(
            "Held-out accuracy %.2f%%, weighted F1 %.4f", 100 * accuracy, weighted_f1
        )
    has_safe_class = SAFE_LABEL in scorer.class_labels
    safe_probability = (
        F.col("probability")[scorer.class_labels.index(SAFE_LABEL)]
        if has_safe_class
        else F.lit(0.0)
    )
    return predict(records).select(
        "txn_id",
        "label",
        "split",
        "predicted_label",
        safe_probability.alias("safe_probability"),
        F.lit(accuracy).cast("double").alias("test_accuracy"),
    )


def train_weighted(
    spark: SparkSession,
    table: str,
    model: str,
    *,
    num_trees: int = BINARY_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Fit the binary forest on all training records, using class weights instead of undersampling.

    Returns each valid record's `split`, `row_weight` (training records only) and `probability`.
    """
    require_no_path_overlap(spark, table, model)
    records = assign_split(
        validate_features(read_transactions(spark, table), on_invalid).records,
        seed=seed,
    )
    is_train = F.col("split") == "train"
    counts = count_classes(records.filter(is_train))
    weighted_df = records.withColumn(
        "row_weight", F.when(is_train, counts.balancing_weight())
    )

    training_set = prepare_unsampled_training_set(
        weighted_df.filter(is_train),
        [*FEATURES, "binary_label", "row_weight"],
        counts.total,
    )
    pipeline = fit_binary_forest(
        training_set, ForestSettings(num_trees, max_depth, seed), weight="row_weight"
    )
    scored = save_and_reload(spark, pipeline, model).with_risk(weighted_df)
    return scored.select("txn_id", "binary_label", "split", "row_weight", "probability")


def retrain_on_false_alerts(
    spark: SparkSession,
    table: str,
    model: str,
    *,
    refits: int = 2,
    added_share: float = 0.25,
    num_trees: int = BINARY_TREES,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Reduce false positives by hard negative mining: refit with the safe records the last model scored highest.

    The first fit uses the balanced training split. Each refit adds unused safe training records, up to
    `added_share` times the ransomware training count. Returns each valid record's `split`, the round that
    first trained on it (`added_round`), and its probability under the first and final models.
    """
    require_no_path_overlap(spark, table, model)
    settings = ForestSettings(num_trees, seed=seed)
    records = assign_split(
        validate_features(read_transactions(spark, table), on_invalid).records,
        seed=seed,
    )
    is_train = F.col("split") == "train"
    is_unused = F.isnull("added_round")
    counts = count_classes(records.filter(is_train))
    negatives_per_round = int(counts.flagged * added_share)
    records = records.withColumn(
        "added_round", F.when(is_train & in_balanced_sample(counts, seed), 0)
    )
    records = records.drop("address", "label")

    def fit_and_score(df: DataFrame, round_index: int) -> DataFrame:
        num_rows = 2 * counts.flagged + round_index * negatives_per_round
        with cache_training_set(
            df.filter(~is_unused), [*FEATURES, "binary_label"], num_rows
        ) as training_set:
            pipeline = fit_binary_forest(training_set, settings)
        scorer = (
            save_and_reload(spark, pipeline, model)
            if round_index == refits
            else PipelineScorer(pipeline)
        )
        return scorer.with_risk(df.drop("final_probability"), "final_probability")

    records = fit_and_score(records, 0).withColumn(
        "first_probability", F.col("final_probability")
    )
    for round_index in range(1, refits + 1):
        records = write_scratch_table(records)
        is_hard_negative = is_in_top_n(
            records.filter(is_train & is_unused),
            "final_probability",
            "txn_id",
            negatives_per_round,
        )
        added_round = F.when(
            is_train & is_unused & is_hard_negative, round_index
        ).otherwise(F.col("added_round"))
        records = fit_and_score(
            records.withColumn("added_round", added_round), round_index
        )
    return records.select(
        "txn_id",
        "binary_label",
        "split",
        "added_round",
        "first_probability",
        "final_probability",
    )


def load_train_evaluate(
    spark: SparkSession,
    csv: str,
    table: str,
    model: str,
    *,
    num_trees: int = BINARY_TREES,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Build a one-row evaluation report from raw CSV files: `bulk_load`, `train_binary`, `evaluate_model`.

    Each stage reads only persisted output from earlier stages, so any stage can be rerun independently.
    """
    for input_path in (csv, table):
        require_no_path_overlap(spark, input_path, model)
    bulk_load(spark, csv, table)
    valid_df, counts, _ = validate_features(read_transactions(spark, table), on_invalid)
    balanced_counts = fit_and_save_binary(
        valid_df, counts, ForestSettings(num_trees, seed=seed), model
    )
    return evaluate_model(spark, table, model, on_invalid=on_invalid).selectExpr(
        "scored_rows + skipped_rows AS loaded_rows",
        "tn + fp AS safe_rows",
        "tp + fn AS flagged_rows",
        f"{balanced_counts.safe}L AS train_safe_rows",
        "* EXCEPT (scored_rows, skipped_rows)",
    )


def refresh_table_and_model(
    spark: SparkSession,
    full: str,
    arrivals: str,
    restated: str,
    table: str,
    model: str,
    *,
    partition_by_year: bool = False,
    num_trees: int = BINARY_TREES,
    seed: int = DEFAULT_SEED,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Rebuild the transaction table from three CSV deliveries, and retrain the binary model on 80% of it.

    The `full` delivery overwrites the table, `arrivals` is appended, and `restated` is upserted.
    Returns every stored record with its `delivery` (1 to 3), `split` and `probability` (valid records
    only). Later calls to `load_new_files` can resume from the table's `_arrivals` checkpoint directory.
    """
    target = TransactionTable(spark, table)
    target.require_own_layout()
    require_no_path_overlap(spark, table, model)
    for csv in (full, arrivals, restated):
        require_input(spark, csv)
        require_no_path_overlap(spark, csv, table)
        require_no_path_overlap(spark, csv, model)
    bulk_load(spark, full, table, partition_by_year=partition_by_year)
    load_new_files(spark, arrivals, table, f"{table}/_arrivals")
    merge_delivery(spark, restated, table)

    load_run = F.col("load_run")
    delivery = (
        F.when(load_run == 0, 1)
        .when(load_run == max(target.claims().values()), 3)
        .otherwise(2)
    )
    # Split by content hash so that duplicate records cannot leak between train and test.
    records = read_transactions(spark, table, delivery.alias("delivery")).withColumn(
        "content", F.xxhash64(*FIELDS)
    )
    records = assign_split(records, seed=seed, key="content")
    train_df = validate_features(records, on_invalid).records.filter(
        F.col("split") == "train"
    )
    fit_and_save_binary(
        train_df, count_classes(train_df), ForestSettings(num_trees, seed=seed), model
    )

    scored = load_model(spark, model).with_risk(records.filter(has_finite_features()))
    all_records = scored.unionByName(
        records.filter(~has_finite_features()), allowMissingColumns=True
    )
    return all_records.select(*FIELDS, "delivery", "split", "probability")
