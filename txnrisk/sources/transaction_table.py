"""The transaction table, written by bulk loads, appends and merges, and read by all other jobs.

It is plain Parquet partitioned by `load_run=N`, optionally nested under `year=Y`. A bulk load is run 0,
and each subsequent append or merge gets the next run ID.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import LayoutError
from txnrisk.operators.lookup import LookupTable
from txnrisk.schema import RECORD_SCHEMA
from txnrisk.sources import files
from txnrisk.sources.tables import read_table, write_table
from txnrisk.sources.updates import PartitionSwap, finish_swap

STORED_SCHEMA = f"file_name string, load_run int, {RECORD_SCHEMA}"

# Incoming records replace all existing records for the same address and date.
UPSERT_KEY = ("address", "year", "day")


@dataclass(frozen=True)
class TransactionTable:
    """Reads and writes the transaction table. Input records need the ten fields and their source `file_name`."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all records, including `file_name` and `load_run`."""
        return read_table(self.spark, self.path, STORED_SCHEMA)

    def require_own_layout(self) -> None:
        """Reject a table with an unexpected layout, as Spark would ignore data files next to partition directories."""
        if not files.is_file(self.spark, self.path):
            finish_swap(self.spark, self.path)
            top_level_keys = {name.partition("=")[0] for name in self._folders()}
            nested_keys = {
                name.partition("/")[2].partition("=")[0]
                for name in self._names("year=*/[^_.]*")
            }
            if top_level_keys <= {"load_run"} or (
                top_level_keys == {"year"} and nested_keys <= {"load_run"}
            ):
                return
        raise LayoutError(
            f"{self.path} was not written by these loaders; copy it with import-table first"
        )

    def claims(self) -> dict[str, int]:
        """Return the run ID of each append and merge since the last bulk load, keyed by owner."""
        pairs = (
            name.removeprefix("_runs/").split("-", 1)
            for name in self._names("_runs/[0-9]*")
        )
        return {owner: int(run_id) for run_id, owner in pairs}

    def claim_run(self, owner: str) -> int:
        """Reserve the next run ID, or reuse the one this owner reserved before an interruption."""
        claims = self.claims()
        run_id = claims.get(owner) or max(claims.values(), default=0) + 1
        files.write_text(self.spark, f"{self.path}/_runs/{run_id}-{owner}", "")
        return run_id

    def replace(self, df: DataFrame, partition_by_year: bool) -> None:
        """Overwrite the entire table with the given records."""
        write_table(
            df.withColumn("load_run", F.lit(0)),
            self.path,
            _partition_columns(partition_by_year),
        )

    def append(self, df: DataFrame, run_id: int) -> None:
        """Append the records as one run. Appending the same run again overwrites it."""
        writer = df.withColumn("load_run", F.lit(run_id)).write.partitionBy(
            _partition_columns(self._is_by_year())
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def merge(self, df: DataFrame, run_id: int) -> None:
        """Upsert the records as one run, replacing all existing records that match on `UPSERT_KEY`.

        If the table is partitioned by year, only the years present in `df` are read and rewritten.
        """
        swap = PartitionSwap(self.spark, self.path)
        by_year = self._is_by_year()
        staged_df = write_table(
            df.withColumn("load_run", F.lit(run_id)),
            swap.staging,
            _partition_columns(by_year),
        )
        upsert_keys = LookupTable.of(
            staged_df.select(*UPSERT_KEY).distinct(), UPSERT_KEY
        )
        staged_dirs = files.glob_relative_paths(self.spark, swap.staging, "*=*")
        old_dirs = [
            name
            for name in self._folders()
            if (name in staged_dirs if by_year else staged_dirs)
        ]
        if old_dirs:
            reader = self.spark.read.schema(STORED_SCHEMA).option("basePath", self.path)
            retained_df = upsert_keys.join(
                reader.parquet(*(f"{self.path}/{name}" for name in old_dirs)),
                "left_anti",
            )
            retained_df.write.mode("append").partitionBy(
                _partition_columns(by_year)
            ).parquet(swap.staging)
        swap.commit(
            old_dirs, files.glob_relative_paths(self.spark, swap.staging, "*=*")
        )

    def _names(self, pattern: str) -> list[str]:
        return files.glob_relative_paths(self.spark, self.path, pattern)

    def _folders(self) -> list[str]:
        return self._names("[^_.]*")

    def _is_by_year(self) -> bool:
        return files.exists(self.spark, f"{self.path}/year=*")


def _partition_columns(by_year: bool) -> list[str]:
    return ["year", "load_run"] if by_year else ["load_run"]
