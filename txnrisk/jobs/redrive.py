"""Reprocess messages from the dead-letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import is_finite, has_finite_features
from txnrisk.functions.verdicts import ALERT_THRESHOLD, verdict_columns
from txnrisk.models.store import load_binary_model
from txnrisk.operators.features import compute_feature_medians
from txnrisk.operators.messages import decode_records_lenient
from txnrisk.schema import (
    FEATURES,
    FIELD_TYPES,
    MESSAGE_KEY,
    MESSAGE_KEY_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
)
from txnrisk.sources import files
from txnrisk.sources.scratch import write_scratch_table
from txnrisk.sources.tables import read_table, write_table

OUTCOME_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, {RECORD_SCHEMA}, outcome string, status string, certainty float"


def redrive_dead_letters(
    spark: SparkSession,
    dead_letters: str,
    table: str,
    model: str,
    output: str,
    *,
    model_name: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Repair and score the dead letters that have no verdict yet, and return every dead letter's `outcome`.

    A message is 'repaired' if lenient numeric parsing makes it valid, and 'filled' if it has some features
    and the rest were imputed with medians from the transaction `table`. Verdicts for both are appended to
    `output`/verdicts. All other messages stay 'dead' and overwrite `output`/dead with their raw bytes unchanged.
    """
    scorer = load_binary_model(spark, model, model_name)
    messages = read_table(spark, dead_letters, MESSAGE_SCHEMA)
    verdicts_path = f"{output}/verdicts"
    dead_path = f"{output}/dead"
    for input_path in (dead_letters, table, model):
        files.require_no_path_overlap(spark, input_path, dead_path)
    medians = compute_feature_medians(read_table(spark, table, RECORD_SCHEMA))
    files.make_folder(spark, verdicts_path)
    pending_df = messages.join(
        read_table(spark, verdicts_path, MESSAGE_KEY_SCHEMA),
        list(MESSAGE_KEY),
        "left_anti",
    )
    imputed_df = write_scratch_table(
        _impute_with_medians(decode_records_lenient(pending_df), medians)
    )

    scored = scorer.with_risk(imputed_df.filter("outcome != 'dead'"))
    scored.select(
        *MESSAGE_KEY, *FEATURES, "outcome", *verdict_columns(threshold)
    ).write.parquet(verdicts_path, "append")
    write_table(imputed_df.filter("outcome = 'dead'"), dead_path)
    return read_table(spark, verdicts_path, OUTCOME_SCHEMA).union(
        read_table(spark, dead_path, OUTCOME_SCHEMA)
    )


def _impute_with_medians(records: DataFrame, medians: dict[str, float]) -> DataFrame:
    has_any_feature = F.greatest(*map(is_finite, FEATURES))
    imputed_columns = {
        name: F.when(
            has_any_feature & ~is_finite(name), F.lit(median).cast(FIELD_TYPES[name])
        ).otherwise(F.col(name))
        for name, median in medians.items()
    }
    outcome = (
        F.when(F.col("was_usable"), "repaired")
        .when(has_finite_features(), "filled")
        .otherwise("dead")
    )
    return (
        records.withColumns({"was_usable": has_finite_features(), **imputed_columns})
        .withColumn("outcome", outcome)
        .drop("was_usable")
    )
