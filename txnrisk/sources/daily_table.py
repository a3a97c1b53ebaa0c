"""A table of topic messages partitioned as `sent_on=<UTC date>/batch=<batch ID>`."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import CheckpointMismatchError, JobError, LayoutError
from txnrisk.functions.dates import utc_date
from txnrisk.operators.lookup import LookupTable
from txnrisk.sources import files
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.updates import PartitionSwap

log = logging.getLogger(__name__)

# Batch ID reserved for each day's compacted files.
COMPACTED_BATCH_ID = -1

COMPACTION_SCHEMA = (
    "files_before bigint, rows_before bigint, files_after bigint, rows_after bigint"
)


@dataclass(frozen=True)
class DailyTable:
    """A date-partitioned table with exactly-once streaming appends, per-day reads and online compaction."""

    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it is already committed. `df` must have a `sent_at` column."""
        spark = df.sparkSession
        last_batch_id = self._last_batch(spark)
        if last_batch_id > batch_id:
            raise CheckpointMismatchError(self.path)
        if last_batch_id < batch_id:
            output_df = df.withColumns(
                {"sent_on": utc_date("sent_at"), "batch": F.lit(batch_id)}
            )
            writer = output_df.hint("rebalance", "sent_on").write.partitionBy(
                "sent_on", "batch"
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
            files.write_text(spark, f"{self.path}/_last_batch", str(batch_id))

    def read_days(
        self, dates: DataFrame, schema: str, before_batch_id: int
    ) -> DataFrame:
        """Read batches before `before_batch_id` for a column of dates, without listing other date partitions."""
        spark = dates.sparkSession
        paths = (
            f"{self.path}/sent_on={day}"
            for (day,) in dates.select(dates[0].cast("string")).distinct().collect()
        )
        reader = spark.read.schema(f"{schema}, sent_on date, batch bigint").option(
            "basePath", self.path
        )
        stored_df = reader.parquet(
            *(path for path in paths if files.exists(spark, path))
        )
        return stored_df.filter(F.col("batch") < before_batch_id).drop(
            "sent_on", "batch"
        )

    def compact(self, spark: SparkSession, rows_per_file: int) -> DataFrame:
        """Compact each date partition that has new batches. Return their file and row counts before and after."""
        files.require_input(spark, self.path)
        if not all(
            name.startswith("sent_on=")
            for name in files.glob_relative_paths(spark, self.path, "[^_.]*")
        ):
            raise LayoutError(f"{self.path} is not a table of daily folders")
        swap = PartitionSwap(spark, self.path)
        last_batch_id = self._last_batch(spark)
        batches = [
            name.split("/batch=")
            for name in files.glob_relative_paths(spark, self.path, "sent_on=*/batch=*")
        ]
        days = {
            day
            for day, batch in batches
            if COMPACTED_BATCH_ID < int(batch) <= last_batch_id
        }
        old_partitions = [
            f"{day}/batch={batch}"
            for day, batch in batches
            if day in days and int(batch) <= last_batch_id
        ]
        stats = (0, 0, 0, 0)
        if old_partitions:
            df = spark.read.option("basePath", self.path).parquet(
                *(f"{self.path}/{name}" for name in old_partitions)
            )
            _write_compacted_files(df, rows_per_file, swap.staging)
            compacted_df = spark.read.parquet(swap.staging)
            before, after = (
                (len(frame.inputFiles()), frame.count()) for frame in (df, compacted_df)
            )
            if before[1] != after[1]:
                raise JobError(
                    f"compaction made {after[1]} rows of {before[1]}; {self.path} is unchanged"
                )
            swap.commit(
                old_partitions,
                files.glob_relative_paths(spark, swap.staging, "sent_on=*/batch=*"),
            )
            stats = (*before, *after)
        log.info("Compacted %d files of %d rows into %d files of %d rows", *stats)
        return create_small_dataframe(spark, [stats], COMPACTION_SCHEMA)

    def _last_batch(self, spark: SparkSession) -> int:
        return int(files.read_text(spark, f"{self.path}/_last_batch") or -1)


def _write_compacted_files(df: DataFrame, rows_per_file: int, output_path: str) -> None:
    """Write compacted files, salting by row hash to spread large days over about one task per output file."""
    file_counts = df.groupBy("sent_on").agg(
        F.ceil(F.count("*") / rows_per_file).alias("_files")
    )
    salt = F.pmod(F.xxhash64(*df.columns), "_files")
    repartitioned_df = (
        LookupTable.of(file_counts, ["sent_on"])
        .join(df)
        .repartition("sent_on", salt)
        .drop("_files")
    )
    writer = repartitioned_df.withColumn(
        "batch", F.lit(COMPACTED_BATCH_ID)
    ).write.option("maxRecordsPerFile", 0)
    writer.partitionBy("sent_on", "batch").parquet(output_path)
