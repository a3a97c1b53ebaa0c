"""Broadcast or salted joins against a derived lookup table whose size is not known in advance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from txnrisk.operators.sketches import find_hot_key_hashes, is_hot_key
from txnrisk.session import get_shuffle_partitions
from txnrisk.sources.scratch import write_bucketed_table, checkpoint

BROADCAST_LIMIT_SETTING = "spark.txnrisk.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Keys with at least this fraction of the rows are salted across all tasks of a shuffle join.
HOT_KEY_FRACTION = 0.001

# Per-row overhead in a broadcast hash table, excluding string data: a fixed cost plus a slot per column.
ROW_BYTES = 96
COLUMN_BYTES = 8


@dataclass(frozen=True)
class LookupTable:
    """A materialised lookup table with one or a few rows per key, and its estimated size.

    Small tables are broadcast. Large tables use a shuffle join that salts the other side's hot keys,
    to avoid skew from a service address or another frequent value.
    """

    entries: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(cls, entries: DataFrame, keys: Sequence[str]) -> Self:
        """Build a lookup table by checkpointing the entries and estimating their size."""
        checkpointed_df = checkpoint(entries)
        return cls(
            checkpointed_df,
            keys,
            checkpointed_df.agg(estimate_size_in_bytes(checkpointed_df)).first()[0]
            or 0,
        )

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast limit."""
        limit = self.entries.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    def renamed(self, column_mapping: Mapping[str, str]) -> Self:
        """Return the same materialised table with renamed columns, for a second join to the same DataFrame."""
        entries = self.entries.toDF(
            *(column_mapping.get(name, name) for name in self.entries.columns)
        )
        return replace(
            self,
            entries=entries,
            keys=[column_mapping.get(key, key) for key in self.keys],
        )

    def for_many_batches(self) -> Self:
        """Bucket a large table by its join keys so that `narrowed_to` never has to shuffle it."""
        if self.is_small:
            return self
        return replace(
            self,
            entries=write_bucketed_table(
                self.entries,
                self.keys,
                get_shuffle_partitions(self.entries.sparkSession),
            ),
        )

    def narrowed_to(self, batch: DataFrame) -> Self:
        """Filter a large table to the join keys in `batch`. Assumes the table has no null keys."""
        return self if self.is_small else self.of(self.entries_for(batch), self.keys)

    def entries_for(self, batch: DataFrame) -> DataFrame:
        """Semi-join the entries to the batch's distinct keys. Even a hot key is shuffled only once per task."""
        batch_keys_df = batch.select(*self.keys).distinct().hint("shuffle_hash")
        return self.entries.join(batch_keys_df, list(self.keys), "left_semi")

    def join(
        self, df: DataFrame, how: str = "inner", key_source: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the entries using null-safe equality on the join keys.

        A shuffle join first detects hot keys in `df`, or in `key_source` if given as a cheaper source of
        the same keys. Streaming input cannot be scanned in advance and is joined without salting.
        """
        entry_keys = {key: f"_entry_{key}" for key in self.keys}
        entries = self.entries.withColumnsRenamed(entry_keys)
        key_conditions = [
            F.col(key).eqNullSafe(F.col(entry_key))
            for key, entry_key in entry_keys.items()
        ]
        if self.is_small:
            return df.join(F.broadcast(entries), key_conditions, how).drop(
                *entry_keys.values()
            )

        key_source_df = df if key_source is None else key_source
        hot_key_hashes = (
            []
            if key_source_df.isStreaming
            else find_hot_key_hashes(key_source_df, self.keys, HOT_KEY_FRACTION)
        )
        num_salts = get_shuffle_partitions(df.sparkSession)
        # Salt by input partition ID, since no column value distinguishes exact duplicate rows.
        salt = F.when(
            is_hot_key(self.keys, hot_key_hashes), F.spark_partition_id() % num_salts
        ).otherwise(0)
        max_salt = F.when(
            is_hot_key(list(entry_keys.values()), hot_key_hashes), num_salts - 1
        ).otherwise(0)
        replicated_df = entries.withColumn(
            "_entry_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        salt_condition = F.col("_salt") == F.col("_entry_salt")
        joined_df = df.withColumn("_salt", salt).join(
            replicated_df.hint("merge"), [*key_conditions, salt_condition], how
        )
        return joined_df.drop("_salt", "_entry_salt", *entry_keys.values())


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` as a broadcast table."""
    return F.sum(
        sum(
            (
                _estimate_value_bytes(F.col(field.name), field.dataType)
                for field in df.schema
            ),
            F.lit(ROW_BYTES),
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(COLUMN_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    return slot_bytes
