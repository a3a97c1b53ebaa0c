"""Idempotent updates to Parquet tables that are safe to retry after a crash."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.errors import CheckpointMismatchError
from txnrisk.sources import files
from txnrisk.sources.tables import PENDING_SWAP, write_table


def write_batch(
    df: DataFrame, table: str, batch_id: int, partition_column: str = "batch"
) -> DataFrame:
    """Write a micro-batch to its own partition, so that a retry overwrites it, and read it back."""
    if files.exists(df.sparkSession, f"{table}/{partition_column}={batch_id + 1}"):
        raise CheckpointMismatchError(table)
    return write_table(df, f"{table}/{partition_column}={batch_id}")


class PartitionSwap:
    """Replaces partition directories of a table with new ones, which are written only once, to `staging`.

    The renames are first recorded in a manifest in the table, so the next swap can complete an interrupted
    one before it starts. Nothing is deleted: replaced directories move to `_retired`, which readers ignore.
    """

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        self._table = table
        self._id = uuid4().hex
        self.staging = f"{table}/_staging/{self._id}"
        finish_swap(spark, table)

    def commit(
        self, old_partitions: Sequence[str], new_partitions: Sequence[str]
    ) -> None:
        """Replace `old_partitions` with the staged `new_partitions`. Paths are relative to the table root."""
        manifest = json.dumps(
            {"id": self._id, "old": old_partitions, "new": new_partitions}
        )
        files.write_text(self._spark, f"{self._table}/{PENDING_SWAP}", manifest)
        finish_swap(self._spark, self._table)


def finish_swap(spark: SparkSession, table: str) -> None:
    """Complete any outstanding renames of a pending `PartitionSwap`."""
    manifest = files.read_text(spark, f"{table}/{PENDING_SWAP}")
    # A truncated manifest means that no renames were started.
    if manifest.endswith("}"):
        swap = json.loads(manifest)
        for name in swap["old"]:
            if not files.exists(
                spark, retired_path := f"{table}/_retired/{swap['id']}/{name}"
            ):
                files.move(spark, f"{table}/{name}", retired_path)
        for name in swap["new"]:
            if files.exists(
                spark, staged_path := f"{table}/_staging/{swap['id']}/{name}"
            ):
                files.move(spark, staged_path, f"{table}/{name}")
    if manifest:
        files.write_text(spark, f"{table}/{PENDING_SWAP}", "")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for streaming upserts: each batch replaces the rows for the keys it contains.

    A batch writes only those rows, as a numbered version, so retries are idempotent. Every `snapshot_every`
    batches, a new snapshot directory (`era-*`) starts with a full copy of the table, sorted by key. Only the
    latest snapshot directory is listed and read, regardless of how much history the table has.
    """

    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 64

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, replacing all existing rows with matching keys."""
        spark = df.sparkSession
        if self._batches(spark) not in (batch_id, batch_id + 1):
            raise CheckpointMismatchError(self.path)
        changes = df.withColumn("version", F.lit(batch_id).cast("bigint"))
        if batch_id % self.snapshot_every == 0:
            if batch_id:
                changes = self._newest_per_key(
                    self._scan(spark, batch_id).unionByName(changes)
                )
            changes = changes.sortWithinPartitions(*self.keys)
            files.make_folder(spark, self._era(batch_id))
            files.write_text(spark, f"{self.path}/_latest_era", str(batch_id))
        write_table(changes, self._version(batch_id))

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table as it was at the start of batch `before`.

        `prefilter` is applied before versions are merged, so that only the required rows are shuffled. It must
        keep either all versions of a key or none.
        """
        num_batches = self._batches(spark) if before is None else before
        df = self._scan(spark, num_batches)
        df = prefilter(df) if prefilter else df
        return (
            self._newest_per_key(df) if (num_batches - 1) % self.snapshot_every else df
        ).drop("version")

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the snapshot directories no longer needed by readers or batch retries."""
        cutoff = self._era(max(self._batches(spark) - 2, 0))
        return [
            path
            for name in files.glob_relative_paths(spark, self.path, "era-*")
            if (path := f"{self.path}/{name}") < cutoff
        ]

    def _era(self, batch_id: int) -> str:
        return f"{self.path}/era-{batch_id - batch_id % self.snapshot_every:010d}"

    def _version(self, batch_id: int) -> str:
        return f"{self._era(batch_id)}/{batch_id:010d}"

    def _batches(self, spark: SparkSession) -> int:
        """Return the number of committed batches."""
        if not (snapshot_id := files.read_text(spark, f"{self.path}/_latest_era")):
            snapshot_id = max(
                files.glob_relative_paths(spark, self.path, "era-*"), default="0"
            ).removeprefix("era-")
        return int(snapshot_id) + len(
            files.matching(spark, f"{self._era(int(snapshot_id))}/*/_SUCCESS")
        )

    def _scan(self, spark: SparkSession, num_batches: int) -> DataFrame:
        start = max(num_batches - 1, 0) // self.snapshot_every * self.snapshot_every
        return spark.read.schema(f"{self.schema}, version bigint").parquet(
            *map(self._version, range(start, num_batches))
        )

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
        )
