"""Batched shuffle for grouping large numbers of small records, such as one per word of a corpus.

Shuffling them as individual Spark rows would cost several times their size. Instead, each task partitions
its records into buckets and emits one compressed row (a shuffle block) per bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.arrays import find_equal_runs, mix64, slice_text_batches
from txnrisk.session import get_shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "bucket bigint, records int, size int, content binary"

# A worker needs about 120 bytes of memory per record in the bucket it is processing.
RECORDS_PER_BUCKET = 1 << 19


@dataclass(frozen=True)
class BucketPartitioner:
    """Hash-partitions records into `count` buckets, each small enough to process in memory.

    A batch of records is split into at most `fan_out` shuffle blocks, since blocks would otherwise shrink to
    single records on a large corpus. With more buckets than that, blocks are repartitioned in extra shuffles.
    """

    count: int
    fan_out: int = 4096

    @classmethod
    def holding(cls, spark: SparkSession, num_records: int) -> Self:
        """Create a partitioner with enough buckets to hold `num_records` and give every task work."""
        return cls(
            max(
                math.ceil(num_records / RECORDS_PER_BUCKET),
                min(2 * get_shuffle_partitions(spark), 32),
            )
        )

    def pack(self, keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Encode integer columns as shuffle blocks. Records with the same key go to the same bucket."""
        return _encode_shuffle_blocks(
            np.stack([mix64(keys) % self.count, *columns]), self._strides()[0]
        )

    def send(
        self,
        texts: DataFrame,
        extract_records: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    ) -> DataFrame:
        """Build shuffle blocks from the keys and columns that `extract_records` returns for each batch of documents."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                yield from self.pack(*extract_records(batch)).to_batches()

        # Sort for determinism, so a retried task produces the same batches and shuffle blocks.
        return texts.sortWithinPartitions("doc_id").mapInArrow(
            pack_batches, SHUFFLE_BLOCK_SCHEMA
        )

    def receive(
        self, blocks: DataFrame, process_bucket: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the blocks and call `process_bucket` once per bucket with the columns of all its records."""
        for stride in self._strides()[1:]:
            blocks = _reshuffle_blocks(blocks, stride)
        return blocks.groupBy("bucket").applyInArrow(
            lambda bucket: process_bucket(*_decode_shuffle_blocks(bucket)[1:]), schema
        )

    def _strides(self) -> list[int]:
        """Return the number of adjacent buckets a record may land in after each shuffle. The last stride is 1."""
        num_shuffles = max(1, math.ceil(math.log(self.count, self.fan_out)))
        branching_factor = math.ceil(self.count ** (1 / num_shuffles))
        return [
            branching_factor**remaining for remaining in reversed(range(num_shuffles))
        ]


def _reshuffle_blocks(blocks: DataFrame, stride: int) -> DataFrame:
    return blocks.groupBy("bucket").applyInArrow(
        lambda bucket: _encode_shuffle_blocks(_decode_shuffle_blocks(bucket), stride),
        SHUFFLE_BLOCK_SCHEMA,
    )


def _encode_shuffle_blocks(records: np.ndarray, stride: int) -> pa.Table:
    """Encode one block per range of `stride` buckets. `records` has one row per column, final bucket first."""
    range_ids = records[0] // stride
    # Range ids are contiguous, so their low 16 bits distinguish them and can be sorted in linear time.
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    starts, counts = find_equal_runs(range_ids[order])
    payloads = [
        _compress(records.take(order[start : start + count], 1))
        for start, count in zip(starts, counts)
    ]
    return pa.table(
        {
            "bucket": range_ids[order[starts]] * stride + records[0].sum() % stride,
            "records": pa.array(counts, pa.int32()),
            "size": pa.array(counts * len(records) * 8, pa.int32()),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _compress(records: np.ndarray) -> bytes:
    """Compress with zstd after XOR delta encoding and byte-plane splitting, which produce long runs of zeros."""
    records[:, 1:] ^= records[:, :-1]
    planes = records.view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decode_shuffle_blocks(blocks: pa.Table) -> np.ndarray:
    decoded = []
    for block in blocks.to_pylist():
        planes = np.frombuffer(
            pa.decompress(block["content"], block["size"], "zstd"), np.uint8
        ).reshape(8, -1)
        deltas = (
            np.stack(list(planes), axis=1).view(np.int64).reshape(-1, block["records"])
        )
        decoded.append(np.bitwise_xor.accumulate(deltas, axis=1))
    return np.concatenate(decoded, axis=1)
