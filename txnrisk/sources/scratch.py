"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive executors."""

import re
import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txnrisk.errors import JobError
from txnrisk.sources.files import qualify_path
from txnrisk.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise JobError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="txnrisk-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{get_shared_folder(spark)}/txnrisk-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Intended for results that are read back in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise as Parquet. Prefer this to `checkpoint` for large results read with column or partition pruning."""
    return write_table(df, scratch_path(df.sparkSession, "table"), partition_by)


def write_bucketed_table(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like `write_scratch_table`, but bucketed so that joins on `keys` do not shuffle it. Leaves no catalog entry."""
    spark = df.sparkSession
    table_name = f"txnrisk_{uuid4().hex}"
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name, "parquet", path=qualify_path(spark, scratch_path(spark, "buckets"))
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
