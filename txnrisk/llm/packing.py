"""Pack tokenized documents into training sequences without splitting documents that fit in one sequence.

Pieces are placed with the sum-of-squares algorithm (Csirik et al., "On the sum-of-squares algorithm for bin
packing", 2006). If N(g) is the number of open sequences with g tokens free, each placement minimizes the sum
of N(g) squared. This keeps gaps of every size available, so later pieces fit exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.errors import SettingError
from txnrisk.functions.columns import named
from txnrisk.llm.arrays import (
    to_binary_array,
    to_list_array,
    list_sums,
    list_parent_indices,
    concat_ranges,
    slice_text_batches,
)
from txnrisk.llm.corpus import (
    limit_arrow_batch_size,
    select_document_texts,
    well_formed_text,
)
from txnrisk.llm.tokenizer_files import cache_per_worker, read_tokenizer
from txnrisk.llm.word_cache import WordCache
from txnrisk.operators.lookup import LookupTable
from txnrisk.sources.scratch import write_scratch_table

WORDS_PER_CALL = 1000
PLACEMENT_SCHEMA = "row bigint, sequence_id bigint, offset bigint"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of `capacity` tokens (the last may be shorter).

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset, its `length`, and the `ids` as
    little-endian uint32 values. `tokenizer_path` points to a file in the `tokenizers` library's format.

    A null or empty text yields one piece containing only `end_id`, and long texts are never truncated. Rows with
    a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise SettingError(f"capacity must be at least 1, not {capacity}")
    get_encoder = cache_per_worker(
        docs.sparkSession, _TextEncoder, read_tokenizer(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, token_counts = get_encoder().encode(batch["text"])
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = list_parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids.astype("<u4"), lengths),
                }
            )

    texts = select_document_texts(docs).select("doc_id", well_formed_text())
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, shard_size: int = 50_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Pieces in a sequence are contiguous and fit within `capacity`.

    Pieces are hash-partitioned by `doc_id` and `piece` into shards of about `shard_size` rows. Shards are
    packed independently, at a cost of one or two extra sequences each. Ties go to the tightest fit. Only
    lengths are sent to the packing step; all other columns are joined back afterwards.

    Every row is placed, including duplicates, unless its `length` is null, below 1 or above `capacity`, in
    which case both output columns are null. Existing columns with those names are replaced, and empty input
    returns no rows.
    """
    if capacity < 1 or shard_size < 1:
        raise SettingError(
            f"capacity and shard_size must be at least 1, not {capacity} and {shard_size}"
        )
    columns = pieces.drop("sequence_id", "offset").columns
    row_id = F.monotonically_increasing_id().alias("row")
    with limit_arrow_batch_size(pieces):
        staged = write_scratch_table(
            pieces.select(row_id, F.struct(*map(named, columns)).alias("given"))
        )
    sizes = staged.select(
        "row", "given.length", F.xxhash64("given.doc_id", "given.piece").alias("draw")
    )
    sizes = sizes.filter(F.col("length").between(1, capacity))

    num_shards = max(1, math.ceil(sizes.count() / shard_size))
    shards = _assign_shards(sizes, num_shards, shard_size).groupBy("shard")
    placements = shards.applyInArrow(
        lambda shard: _pack_shard(shard, num_shards, capacity), PLACEMENT_SCHEMA
    )
    return staged.join(placements, "row", "left").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of the pieces in each `sequence_id`, keeping their `doc_ids` and `lengths` for masking.

    Pieces that `pack_pieces` could not place are dropped.
    """
    placed = packed.filter(F.col("sequence_id").isNotNull())
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the zero-based sequence index and the offset for each length, in input order."""
    # Change in the sum when a gap of each size is removed or added. New and full sequences do not count.
    removal_delta = np.full(capacity + 1, np.inf, np.float32)
    addition_delta = np.ones(capacity + 1, np.float32)
    removal_delta[capacity] = addition_delta[0] = 0
    sequences_by_gap = defaultdict(list)
    num_sequences = 0
    for length in lengths:
        remaining = int((removal_delta[length:] + addition_delta[:-length]).argmin())
        gap = remaining + length
        if gap == capacity:
            sequences_by_gap[gap].append(num_sequences)
            num_sequences += 1
        sequences_by_gap[remaining].append(sequences_by_gap[gap].pop())
        for changed_gap in {gap, remaining} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            removal_delta[changed_gap], addition_delta[changed_gap] = (
                1 - 2 * count if count else np.inf
            ), 1 + 2 * count
        yield sequences_by_gap[remaining][-1], capacity - gap


def _assign_shards(sizes: DataFrame, num_shards: int, shard_size: int) -> DataFrame:
    """Assign `shard` from the `draw` hash. Shards skewed by many rows with one hash are redistributed by row id."""
    sharded = sizes.withColumn("shard", F.pmod("draw", num_shards))
    skewed_shards = LookupTable.of(
        sharded.groupBy("shard").count().filter(F.col("count") > 2 * shard_size),
        ["shard"],
    )
    shard = F.when(F.isnull("count"), F.col("shard")).otherwise(
        F.pmod(F.xxhash64("row"), num_shards)
    )
    return skewed_shards.join(sharded, "left").withColumn("shard", shard).drop("count")


def _pack_shard(shard: pa.Table, num_shards: int, capacity: int) -> pa.Table:
    """Pack a shard in pseudorandom order, which suits the algorithm best, then repack the underfilled sequences.

    Pieces longer than half the capacity go first, as no two of them can share a sequence. The second pass
    goes in descending length order, so that short pieces fill the remaining gaps.
    """
    shard = shard.sort_by([("draw", "ascending"), ("row", "ascending")])
    lengths = shard["length"].to_numpy()
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)

    def place_rows(rows: np.ndarray, first_sequence: int) -> None:
        if len(rows):
            sequences[rows], offsets[rows] = zip(
                *place_by_sum_of_squares(lengths[rows].tolist(), capacity)
            )
            sequences[rows] += first_sequence

    place_rows(np.argsort(2 * lengths <= capacity, kind="stable"), 0)
    rows_to_repack = np.flatnonzero(
        np.bincount(sequences, lengths)[sequences] < capacity
    )
    place_rows(
        rows_to_repack[np.argsort(-lengths[rows_to_repack], kind="stable")],
        len(lengths),
    )
    sequence_ids = (
        np.unique(sequences, return_inverse=True)[1] * num_shards
        + shard["shard"][0].as_py()
    )
    return pa.table(
        {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


class _TextEncoder:
    """Encoder that uses a per-word cache if the tokenizer drops whitespace, and encodes whole texts otherwise."""

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = " one two\tthree\nfour\x0bfive\x0csix\r7  . "
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(parts))["ids"].flatten()
            for parts in ([probe], probe.split())
        )
        self.cache = (
            WordCache(self._encode_each) if full_text_ids.equals(per_word_ids) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        if self.cache is None:
            ids = self._encode_each(texts)["ids"]
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        words = pc.ascii_split_whitespace(texts)
        ids = self.cache.rows_for(words.flatten())["ids"]
        return ids.flatten().to_numpy(), list_sums(
            ids.value_lengths().to_numpy(), words.value_lengths().to_numpy()
        )

    def _encode_each(self, parts: pa.Array) -> pa.RecordBatch:
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(parts), WORDS_PER_CALL):
            batch = parts[start : start + WORDS_PER_CALL].to_pylist()
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return pa.record_batch(
            {"ids": to_list_array(np.concatenate(ids), np.concatenate(counts))}
        )
