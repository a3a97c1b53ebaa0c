"""Exact substring deduplication: remove every repeated passage in a corpus using difference-cover anchors.

A difference cover modulo a period v is a set of residues whose differences produce every residue. Any two
positions therefore land on cover positions after a common shift of less than v. Two identical windows of w
words, at any offsets, thus share an anchor of w - v + 1 words that starts at a cover position in both.

Only anchors are hashed and shuffled for the whole corpus. Each repeated anchor is then expanded to its
surrounding windows, which are compared in full. Both stages check only whether a hash is duplicated, not
where, so even a passage with a million copies generates no pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.llm.arrays import (
    to_binary_array,
    to_list_array,
    find_equal_runs,
    list_sums,
    count_occurrences,
    list_parent_indices,
    concat_ranges,
    slice_text_batches,
)
from txnrisk.llm.corpus import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    limit_arrow_batch_size,
    select_document_texts,
)
from txnrisk.llm.parcels import SHUFFLE_BLOCK_SCHEMA, BucketPartitioner
from txnrisk.llm.words import split_words, window_hashes, hash_words
from txnrisk.operators.lookup import LookupTable

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Used to size buckets. Prose averages about six bytes per word, and no text has fewer than two.
BYTES_PER_WORD = 5

SPANS_SCHEMA = "doc_id bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` words that also occurs elsewhere, including in the same text.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, so two identical
    documents both lose every word. Repeats are detected on the original input only. Returns the input
    columns with the shortened `text`, plus `n_words`, `n_removed` and `removed` (the removed word ranges,
    zero-based and end-exclusive). Whitespace after a removed range is dropped; all other whitespace is kept.

    Null texts stay null and have zero words. Texts shorter than the window are unchanged, and long texts
    are processed in full. Rows with a null id are dropped, rows are deduplicated by id, result columns
    overwrite input columns of the same name, and empty input returns no rows.
    """
    result_columns = ("n_words", "n_removed", "removed")
    return _remove_repeated_windows(
        select_document_texts(docs, pack_passthrough_columns(docs, *result_columns)),
        window,
    ).select("others.*", "text", *result_columns)


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Like `remove_repeated_passages`, but return only the input columns and drop documents that lose every word."""
    deduplicated = _remove_repeated_windows(
        select_document_texts(docs, pack_passthrough_columns(docs)), window
    )
    return restore_passthrough_columns(
        deduplicated.filter("n_removed = 0 or n_removed < n_words"), docs
    )


def _remove_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise SettingError(f"window must be at least 1, not {window}")
    texts = docs.drop("others")
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD
    # Anchors span at least a third of the window, so few of them repeat by chance.
    period = max(
        period for period in DIFFERENCE_COVERS if 3 * (period - 1) <= 2 * window - 2
    )
    estimated_anchors = estimated_words * len(DIFFERENCE_COVERS[period]) // period

    candidate_spans = _find_repeated_spans(
        texts,
        partial(_build_anchor_records, window, period),
        estimated_anchors,
        before=period - 1,
        after=1,
    )
    repeated_spans = _find_repeated_spans(
        candidate_spans.join(texts),
        partial(_build_candidate_window_records, window),
        estimated_words,
        before=0,
        after=window,
    )

    docs_with_spans = repeated_spans.join(docs, "left").select(
        "others", "text", "spans"
    )
    count_columns = {
        "n_words": F.lit(None).cast("bigint"),
        "n_removed": F.lit(None).cast("bigint"),
    }
    deduplicated = docs_with_spans.mapInArrow(
        _remove_spans, docs_with_spans.withColumns(count_columns).schema
    )
    return deduplicated.withColumn("removed", F.coalesce("spans", F.array()))


def _find_repeated_spans(
    texts: DataFrame,
    build_records: Callable,
    estimated_records: int,
    before: int,
    after: int,
) -> LookupTable:
    """Return each document's merged word ranges around positions whose hash is duplicated in the corpus."""
    buckets = BucketPartitioner.holding(texts.sparkSession, estimated_records)
    by_document = buckets.receive(
        buckets.send(texts, build_records),
        partial(_filter_repeated_hashes, buckets),
        SHUFFLE_BLOCK_SCHEMA,
    )
    with limit_arrow_batch_size(texts):
        return LookupTable.of(
            buckets.receive(
                by_document, partial(_merge_into_spans, before, after), SPANS_SCHEMA
            ),
            ["doc_id"],
        )


def _build_anchor_records(
    window: int, period: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    words = split_words(batch["text"])
    anchor_width = window - period + 1
    start_counts = np.where(words.counts >= window, words.counts - anchor_width + 1, 0)
    row_indices = list_parent_indices(start_counts)
    positions = concat_ranges(0, start_counts)
    on_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])[positions % period]
    row_indices = row_indices[on_cover]
    positions = positions[on_cover]
    hashes = window_hashes(
        hash_words(words), words.first[row_indices] + positions, anchor_width
    )
    return _mark_local_duplicates(
        hashes, hashes, batch["doc_id"].to_numpy()[row_indices], positions
    )


def _build_candidate_window_records(
    window: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Build a record for every full window that starts in a candidate span.

    A second hash selects the bucket, so the false match probability does not grow with the corpus.
    """
    words = split_words(batch["text"])
    row_indices, starts, ends = _flatten_spans(batch["spans"])
    counts = np.maximum(
        np.minimum(ends, words.counts[row_indices] - window + 1) - starts, 0
    )
    row_indices = np.repeat(row_indices, counts)
    positions = concat_ranges(starts, counts)
    hash_windows = partial(
        window_hashes, hash_words(words), words.first[row_indices] + positions, window
    )
    return _mark_local_duplicates(
        hash_windows(variant=1),
        hash_windows(),
        batch["doc_id"].to_numpy()[row_indices],
        positions,
    )


def _mark_local_duplicates(
    partition_keys: np.ndarray,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    places: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Flag duplicate hashes within a batch. Partition first occurrences by key and the rest by document id."""
    order = np.argsort(hashes, kind="stable")
    starts, counts = find_equal_runs(hashes[order])
    is_first, is_repeated = np.zeros((2, len(hashes)), bool)
    is_first[order[starts]] = True
    is_repeated[order] = np.repeat(counts > 1, counts)
    return (
        np.where(is_first, partition_keys, doc_ids),
        np.where(is_first, hashes, 0),
        doc_ids,
        places,
        is_repeated,
    )


def _filter_repeated_hashes(
    buckets: BucketPartitioner,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    places: np.ndarray,
    marked: np.ndarray,
) -> pa.Table:
    is_repeated = (marked == 1) | (count_occurrences(hashes) > 1)
    return buckets.pack(doc_ids[is_repeated], doc_ids[is_repeated], places[is_repeated])


def _merge_into_spans(
    before: int, after: int, doc_ids: np.ndarray, places: np.ndarray
) -> pa.Table:
    order = np.lexsort((places, doc_ids))
    doc_ids = doc_ids[order]
    starts = np.maximum(places[order] - before, 0)
    ends = places[order] + after
    is_boundary = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    is_span_start = np.append(True, is_boundary)
    is_span_end = np.append(is_boundary, True)
    doc_offsets, counts = find_equal_runs(doc_ids[is_span_start])
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], ends[is_span_end]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids[is_span_start][doc_offsets],
            "spans": to_list_array(spans, counts),
        }
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each span."""
    starts, ends = spans.flatten().flatten()
    return (
        list_parent_indices(spans.value_lengths().fill_null(0).to_numpy()),
        starts.to_numpy(),
        ends.to_numpy(),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        row_indices, starts, ends = _flatten_spans(batch["spans"])
        spans_per_text = np.bincount(row_indices, minlength=batch.num_rows)
        word_starts = np.append(words.starts, len(words.data))
        byte_starts = word_starts[words.first[row_indices] + starts]
        byte_ends = np.minimum(
            word_starts[words.first[row_indices] + ends],
            words.text_offsets[row_indices + 1],
        )

        segment_lengths = np.diff(
            np.stack([byte_starts, byte_ends], axis=1).ravel(),
            prepend=0,
            append=len(words.data),
        )
        retained_bytes = words.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        lengths = np.diff(words.text_offsets) - list_sums(
            byte_ends - byte_starts, spans_per_text
        )
        yield pa.record_batch(
            {
                "others": batch["others"],
                "text": pc.if_else(
                    batch["text"].is_valid(),
                    to_binary_array(retained_bytes, lengths).view(pa.string()),
                    None,
                ),
                "spans": batch["spans"],
                "n_words": words.counts,
                "n_removed": list_sums(ends - starts, spans_per_text),
            }
        )
