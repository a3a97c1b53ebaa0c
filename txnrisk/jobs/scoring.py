"""Apply saved models to a transaction table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import is_finite, has_finite_features
from txnrisk.functions.verdicts import exceeds_alert_threshold
from txnrisk.jobs.ingest import bulk_load
from txnrisk.models.store import load_binary_model, load_model
from txnrisk.operators.classes import (
    OnInvalid,
    binarize_label,
    is_strict,
    report_invalid_records,
    filter_valid_records,
    validate_features,
)
from txnrisk.operators.isotonic import apply_calibration, fit_calibration
from txnrisk.operators.metrics import compute_binary_metrics
from txnrisk.reports.scores import select_valid_scores
from txnrisk.schema import FEATURES, FIELDS, RECORD_SCHEMA, SCORE_SCHEMA
from txnrisk.sources.files import require_no_path_overlap
from txnrisk.sources.scratch import checkpoint, scratch_path
from txnrisk.sources.tables import (
    read_table,
    read_transactions,
    create_small_dataframe,
    write_table,
)

log = logging.getLogger(__name__)

EVALUATION_SCHEMA = (
    "scored_rows bigint, skipped_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, weighted_f1 double"
)


def score_table(
    spark: SparkSession,
    table: str,
    model: str,
    *,
    model_name: str | None = None,
    output: str | None = None,
    keep_fields: bool = False,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Score a table's valid records in one pass, returning `txn_id`, `raw_prediction`, `probability`, `prediction`.

    With `keep_fields`, the result also includes each record's ten fields. The scores overwrite the `output`
    table if given, and are otherwise written to scratch space.
    """
    scorer = load_model(spark, model, model_name)
    columns = [
        "txn_id",
        *(FIELDS if keep_fields else ()),
        "raw_prediction",
        "probability",
        "prediction",
    ]
    output = output or scratch_path(spark, "scores")
    for input_path in (table, model):
        require_no_path_overlap(spark, input_path, output)
    records = read_transactions(spark, table)
    return _write_scores(
        records,
        lambda valid_df: scorer.transform(valid_df).select(columns),
        output,
        on_invalid,
    )


def score_delivery(
    spark: SparkSession,
    csv: str,
    model: str,
    output: str,
    *,
    model_name: str | None = None,
    table: str | None = None,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Load CSV files and write each valid record with its `binary_label`, `probability` and `prediction`.

    The loaded records overwrite `table`, which defaults to scratch space. The scored records overwrite `output`.
    """
    scorer = load_binary_model(spark, model, model_name)
    table = table or scratch_path(spark, "table")
    for input_path in (csv, model, table):
        require_no_path_overlap(spark, input_path, output)

    def score_records(valid_df: DataFrame) -> DataFrame:
        return (
            scorer.transform(valid_df)
            .drop("raw_prediction")
            .withColumn("probability", F.col("probability")[1])
        )

    return _write_scores(
        bulk_load(spark, csv, table), score_records, output, on_invalid
    )


def evaluate_model(
    spark: SparkSession,
    table: str,
    model: str,
    *,
    model_name: str | None = None,
    threshold: float | None = None,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Report a saved binary model's accuracy and weighted F1 on a whole table, in one scoring pass.

    The prediction is the most probable class or, given a `threshold`, whether streaming scoring would alert.
    The metrics are optimistic if the model was trained on this table; use `holdout_by_address` in that case.
    """
    scorer = load_binary_model(spark, model, model_name)
    # Zero-fill invalid features and null those records' predictions, so the same aggregation counts them as skipped.
    imputed_columns = {
        name: F.when(is_finite(name), F.col(name)).otherwise(0) for name in FEATURES
    }
    records = binarize_label(read_table(spark, table, RECORD_SCHEMA)).withColumns(
        {"usable": has_finite_features(), **imputed_columns}
    )
    scored = scorer.transform(records).withColumn("risk", F.col("probability")[1])
    predicted_positive = (
        F.col("prediction") == 1
        if threshold is None
        else exceeds_alert_threshold("risk", threshold)
    )
    (metrics,) = compute_binary_metrics(
        scored, F.when(F.col("usable"), predicted_positive)
    ).collect()
    report_invalid_records(metrics["skipped_rows"], on_invalid)
    if scored_rows := sum(metrics[outcome] for outcome in ("tp", "fp", "fn", "tn")):
        log.info(
            "Accuracy %.2f%%, weighted F1 %.4f",
            100 * metrics["accuracy"],
            metrics["weighted_f1"],
        )
    return create_small_dataframe(spark, [(scored_rows, *metrics)], EVALUATION_SCHEMA)


def calibrate(spark: SparkSession, score_log: str, mappings: str) -> DataFrame:
    """Calibrate each model's ransomware probabilities, which training on balanced classes inflates.

    The mappings are saved for `apply_calibration`. Returns every score with its calibrated value.
    """
    require_no_path_overlap(spark, score_log, mappings)
    scores = checkpoint(select_valid_scores(read_table(spark, score_log, SCORE_SCHEMA)))
    calibration_df = write_table(fit_calibration(scores), mappings)
    return apply_calibration(scores, calibration_df).withColumnRenamed(
        "probability", "raw_probability"
    )


def _write_scores(
    records: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output: str,
    on_invalid: OnInvalid,
) -> DataFrame:
    if is_strict(on_invalid):
        # Validate in a separate pass so that the job fails before it overwrites the existing output.
        return write_table(
            score_fn(validate_features(records, on_invalid).records), output
        )
    scores = write_table(score_fn(filter_valid_records(records)), output)
    # Both counts come from the Parquet footers.
    report_invalid_records(records.count() - scores.count(), on_invalid)
    return scores
