"""Jobs that derive tables and files from the transaction records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import InvalidRecordsError
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.operators.classes import binarize_label, count_classes, filter_flagged
from txnrisk.operators.sampling import draw_per_class, in_balanced_sample, shuffle_rows
from txnrisk.reports.addresses import profile_addresses
from txnrisk.schema import FIELDS, RECORD_SCHEMA
from txnrisk.sources.csv_files import (
    read_keyed_records,
    read_csv_by_header,
    read_csv_in_order,
    read_csv_typed,
    write_csv,
    write_csv_cells,
)
from txnrisk.sources.files import require_no_path_overlap
from txnrisk.sources.scratch import checkpoint
from txnrisk.sources.tables import read_table, read_transactions, write_table

log = logging.getLogger(__name__)

# Default per-class row limit for a mixed test set.
MAX_ROWS_PER_CLASS = 50_000


def mix_dataset(
    spark: SparkSession,
    csv: str,
    output: str,
    *,
    cap: int = MAX_ROWS_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a shuffled CSV test set of at most `cap` safe and `cap` ransomware records from CSV files.

    Returns the written records with `position`, their row index across the output files sorted by name.
    """
    require_no_path_overlap(spark, csv, output)
    sample_df = _sample_and_shuffle(read_keyed_records(spark, csv), cap, seed).select(
        "position", *FIELDS
    )
    write_csv(sample_df.orderBy("position").drop("position"), output)
    return sample_df


def mix_by_header(
    spark: SparkSession,
    csv: str,
    output: str,
    *,
    cap: int = MAX_ROWS_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a test set like `mix_dataset` from CSV files of any schema, finding the label by header name.

    The output has the union of all input columns, with cell text unchanged. Returns each record's
    `position`, `label` and `cells` map, read back from the output.
    """
    require_no_path_overlap(spark, csv, output)
    records_df, headers_df = read_csv_by_header(spark, csv)
    positions_df = (
        headers_df.select(F.posexplode("names"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    column_names = [
        name for _, name in sorted(positions_df.select("pos", "col").collect())
    ]
    # Having no input files is not an error; there is just nothing to sample.
    if column_names and "label" not in column_names:
        raise InvalidRecordsError(f"no file in {csv} has a column named 'label'")

    label = F.try_element_at("cells", F.lit("label")).alias("label")
    sample_df = _sample_and_shuffle(records_df.select("*", label), cap, seed).orderBy(
        "position"
    )
    columns = {
        name: F.try_element_at("cells", F.lit(name))
        for name in column_names or ["label"]
    }
    write_csv_cells(sample_df, columns, output)
    return read_csv_in_order(spark, output).select("position", label, "cells")


def _sample_and_shuffle(records_df: DataFrame, cap: int, seed: int) -> DataFrame:
    return checkpoint(
        shuffle_rows(
            draw_per_class(records_df, cap, seed, key="line_key"), seed, key="line_key"
        )
    )


def export_csv(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Export a table's ten record fields to CSV files with headers, and return the output read back."""
    require_no_path_overlap(spark, table, output)
    write_csv(read_table(spark, table, RECORD_SCHEMA), output)
    return read_csv_typed(spark, output, line_breaks=True).select(*FIELDS)


def backfill_alerts(spark: SparkSession, table: str, alerts: str) -> DataFrame:
    """Backfill the alert table from historical records, using the same rule as the alert stream."""
    require_no_path_overlap(spark, table, alerts)
    return write_table(filter_flagged(read_transactions(spark, table)), alerts)


def split_by_class(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Store the safe and the ransomware records apart, in `binary_label=0` and `binary_label=1`."""
    require_no_path_overlap(spark, table, output)
    return write_table(
        binarize_label(read_transactions(spark, table)), output, ["binary_label"]
    )


def undersample(
    spark: SparkSession, table: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance a table's classes by keeping all ransomware records and randomly undersampling the safe ones."""
    records_df = binarize_label(read_transactions(spark, table))
    balanced_df = records_df.filter(in_balanced_sample(count_classes(records_df), seed))
    log.info("After balancing: %s", count_classes(balanced_df))
    return balanced_df


def build_address_profiles(spark: SparkSession, table: str, profiles: str) -> DataFrame:
    """Overwrite the lookup table of per-address activity, income and ransomware history."""
    require_no_path_overlap(spark, table, profiles)
    return write_table(
        profile_addresses(read_table(spark, table, RECORD_SCHEMA)), profiles
    )
