"""Read and write Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.errors import JobError
from txnrisk.functions.columns import named
from txnrisk.schema import FEATURES, FIELDS
from txnrisk.sources.files import is_file, read_text, require_input

# Manifest file in the table directory. It is empty or absent unless a partition swap is in progress.
PENDING_SWAP = "_pending_swap"


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table. With a `schema`, return exactly those columns in order, even if there are no data files."""
    require_input(spark, path)
    if not is_file(spark, path) and read_text(spark, f"{path}/{PENDING_SWAP}"):
        raise JobError(
            f"a merge or compaction of {path} has not finished; run it again first"
        )
    if schema is None:
        return spark.read.parquet(path)
    parsed_schema = StructType.fromDDL(schema)
    return spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)


def read_transactions(
    spark: SparkSession, path: str, *extra_columns: Column
) -> DataFrame:
    """Read a transaction table as `txn_id`, the ten fields and any `extra_columns`.

    Records have no natural key. If `txn_id` is missing, a 64-bit hash based on the row's position in its file
    serves as a surrogate key. It distinguishes duplicates and is stable across reads, regardless of file splits.
    """
    df = read_table(spark, path)
    if "txn_id" not in df.columns:
        # Only the file name prefix, e.g. 'part-00007', is stable when a table is reloaded.
        file_columns = (
            F.substring_index("_metadata.file_name", "-", 2),
            "_metadata.file_size",
        )
        run_columns = {"load_run"} & set(df.columns)
        df = df.withColumn(
            "txn_id",
            F.xxhash64(*run_columns, *file_columns, "_metadata.row_index", *FEATURES),
        )
    return df.select("txn_id", *FIELDS, *extra_columns)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that evaluating it needs no Python workers."""
    parsed_schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )
