"""Index a corpus's shingle sets for prefix filtering under several global orderings.

Two sets can reach Jaccard similarity t only if their prefixes intersect under any given global ordering,
where the prefix is the first n - ceil(t * n) + 1 of a set's n shingles. Every ordering here puts shingles
unique to one document first. Most documents have only unique shingles in their prefix and are pruned early.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    to_binary_array,
    to_list_array,
    find_equal_runs,
    list_sums,
    lookup_sorted,
    mix64,
    count_occurrences,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    slice_text_batches,
)
from txnrisk.llm.corpus import limit_arrow_batch_size
from txnrisk.llm.parcels import SHUFFLE_BLOCK_SCHEMA, BucketPartitioner
from txnrisk.llm.words import split_words, window_hashes, hash_words
from txnrisk.sources.scratch import write_scratch_table

# Tokens (shingle hashes) are only used to compare documents pairwise, so their width need not grow with the corpus.
TOKEN_BITS = 48

# Each ordering sorts by document frequency level, right-shifted by this many bits, then by its own hash.
ORDER_COARSENESS = (0, 3, 7)

# Shingles in at least this many documents of a batch slice are pre-aggregated there to avoid bucket skew.
HOT_SHINGLE_SLICE_THRESHOLD = 4
MAX_HOT_SHINGLES = 1 << 19
HOT_FREQUENCY_LEVEL = 128

INDEX_ENTRY_SCHEMA = "doc_id bigint, size bigint, own bigint, set_id binary, prefix array<bigint>, tokens binary, marks binary"


def index_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return two persisted tables: `doc_id` and `n_shingles` for all documents, and index entries for candidates.

    An entry has the set's `size`, the number of shingles unique to the document (`own`), and the shared
    shingles (`tokens`). Bit k of a token's byte in `marks` is set if it is in the prefix of ordering k;
    `prefix` lists the prefix tokens of the first ordering. `set_id` is a 128-bit hash of the tokens.
    """
    spark = texts.sparkSession
    with limit_arrow_batch_size(texts):
        stats = write_scratch_table(
            texts.mapInArrow(
                partial(_compute_shingle_stats, width),
                "doc_id bigint, token bigint, n bigint",
            )
        )
    sizes = stats.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("n").alias("n_shingles")
    )
    totals = (
        F.zeroifnull(F.sum(F.when(F.isnotnull(key_col), F.col("n"))))
        for key_col in ("doc_id", "token")
    )
    total_shingles, total_hot = stats.agg(*totals).first()
    # Fewer than MAX_HOT_SHINGLES shingles can exceed this share of the total, which bounds the broadcast size.
    hot_counts = (
        stats.filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    hot_counts = (
        hot_counts.filter(F.col("n") > total_hot / MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("token")
    )
    hot_shingles = spark.sparkContext.broadcast(
        (
            hot_counts["token"].to_numpy(),
            HOT_FREQUENCY_LEVEL + _quantize_doc_frequency(hot_counts["n"].to_numpy()),
        )
    )

    buckets = BucketPartitioner.holding(spark, total_shingles)
    by_shingle = buckets.send(
        texts, partial(_build_shingle_records, width, hot_shingles)
    )
    by_document = buckets.receive(
        by_shingle, partial(_filter_shared_shingles, buckets), SHUFFLE_BLOCK_SCHEMA
    )
    with limit_arrow_batch_size(texts):
        return sizes, write_scratch_table(
            buckets.receive(
                by_document,
                partial(_build_index_entries, threshold),
                INDEX_ENTRY_SCHEMA,
            )
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of each text's distinct shingles, concatenated, and the count per text."""
    words = split_words(texts)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    widths = np.repeat(np.minimum(words.counts, width), counts)
    hashes = window_hashes(
        hash_words(words, fold_case=True), concat_ranges(words.first, counts), widths
    )
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    for doc_hashes in np.split(hashes, starts):
        doc_hashes.sort()
    distinct_mask = np.zeros(len(hashes), bool)
    distinct_mask[starts] = distinct_mask[find_equal_runs(hashes)[0]] = True
    return hashes[distinct_mask] & ((1 << TOKEN_BITS) - 1), list_sums(
        distinct_mask, counts
    )


def _compute_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two kinds of rows: each document's set size, and each hot shingle's document frequency in a slice."""
    for batch in slice_text_batches(batches):
        tokens, sizes = _build_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token": pa.nulls(len(sizes), pa.int64()),
                "n": sizes,
            }
        )
        tokens, doc_freqs = np.unique(tokens, return_counts=True)
        tokens = tokens[doc_freqs >= HOT_SHINGLE_SLICE_THRESHOLD]
        doc_freqs = doc_freqs[doc_freqs >= HOT_SHINGLE_SLICE_THRESHOLD]
        yield pa.record_batch(
            {
                "doc_id": pa.nulls(len(tokens), pa.int64()),
                "token": tokens,
                "n": doc_freqs,
            }
        )


def _quantize_doc_frequency(doc_freqs: np.ndarray) -> np.ndarray:
    """Map document frequencies to log-scale levels below `HOT_FREQUENCY_LEVEL`. A frequency of 1 maps to 0."""
    return np.minimum(4 * np.log2(doc_freqs), HOT_FREQUENCY_LEVEL - 1).astype(np.int64)


def _build_shingle_records(
    width: int, crowded: Broadcast, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Build one record per shingle, keyed by token. Hot shingles are already counted, so they are keyed by document."""
    tokens, sizes = _build_shingle_sets(batch["text"], width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
    commonness = lookup_sorted(*crowded.value, tokens, absent=0)
    return (
        np.where(commonness > 0, doc_ids, tokens),
        doc_ids,
        np.repeat(sizes, sizes),
        tokens,
        commonness,
    )


def _filter_shared_shingles(
    buckets: BucketPartitioner,
    doc_ids: np.ndarray,
    sizes: np.ndarray,
    tokens: np.ndarray,
    commonness: np.ndarray,
) -> pa.Table:
    """Compute document frequencies, keep shingles found in multiple documents, and repartition them by document."""
    commonness = np.maximum(
        commonness, _quantize_doc_frequency(count_occurrences(tokens))
    )
    shared = np.flatnonzero(commonness)
    return buckets.pack(
        doc_ids[shared],
        doc_ids[shared],
        sizes[shared],
        tokens[shared],
        commonness[shared],
    )


def _build_index_entries(
    threshold: Fraction,
    doc_ids: np.ndarray,
    sizes: np.ndarray,
    tokens: np.ndarray,
    commonness: np.ndarray,
) -> pa.Table:
    order = np.argsort(doc_ids, kind="stable")
    starts, n_shared = find_equal_runs(doc_ids[order])
    doc_ids, sizes = doc_ids[order[starts]], sizes[order[starts]]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = n_shared >= min_overlap
    doc_ids, sizes, n_shared, min_overlap = (
        column[is_candidate] for column in (doc_ids, sizes, n_shared, min_overlap)
    )
    token_indices = order[concat_ranges(starts[is_candidate], n_shared)]
    tokens = tokens[token_indices]
    commonness = commonness[token_indices]
    doc_indices = list_parent_indices(n_shared)

    prefix_flags = np.zeros(len(tokens), np.uint8)
    prefix_ends = lengths_to_offsets(n_shared)[1:] - min_overlap
    for ordering, shift in enumerate(ORDER_COARSENESS):
        sort_keys = (
            doc_indices << 36
            | commonness >> shift << 28
            | mix64(tokens + (ordering << TOKEN_BITS)) & 0xFFFFFFF
        )
        prefix_flags[sort_keys <= np.sort(sort_keys)[prefix_ends][doc_indices]] |= (
            1 << ordering
        )
    in_first_prefix = (prefix_flags & 1).astype(bool)
    set_ids = np.stack(
        [list_sums(mix64(tokens), n_shared), list_sums(mix64(~tokens), n_shared)],
        axis=1,
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "own": sizes - n_shared,
            "set_id": to_binary_array(set_ids.ravel(), np.full(len(sizes), 2)),
            "prefix": to_list_array(
                tokens[in_first_prefix], list_sums(in_first_prefix, n_shared)
            ),
            "tokens": to_binary_array(tokens, n_shared),
            "marks": to_binary_array(prefix_flags, n_shared),
        }
    )
