"""Language-agnostic text shape features that distinguish prose from menus, keyword lists and noise."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import (
    to_list_array,
    find_equal_runs,
    list_sums,
    list_parent_indices,
    concat_ranges,
    slice_text_batches,
)
from txnrisk.llm.words import split_words, window_hashes, hash_words

# Any ASCII character not listed here is classified as a symbol.
BYTE_CLASSES = {
    "symbol": b"",
    "lower": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line_end": b"\n\r",
    "stop": b".?",
    "exclamation": b"!",
    "punctuation": b",;:'\"()-",
}
BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(BYTE_CLASSES.values())
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def with_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `shape`, a fixed-length vector of finite features computed over the full text."""
    for batch in slice_text_batches(batches):
        features = _extract_text_features(batch["text"]).astype(np.float32)
        column = to_list_array(
            features.ravel(), np.full(len(features), features.shape[1])
        )
        yield batch.drop_columns("text").append_column("shape", column)


def _extract_text_features(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    text_sizes = np.diff(words.text_offsets)
    inverse_word_counts = 1 / np.maximum(words.counts, 1)
    bin_indices = (
        np.repeat(np.arange(len(text_sizes)) * len(BYTE_CLASSES), text_sizes)
        + BYTE_CLASS_LOOKUP[words.data]
    )
    byte_counts = np.bincount(
        bin_indices, minlength=len(text_sizes) * len(BYTE_CLASSES)
    ).reshape(len(text_sizes), -1)

    hashes = hash_words(words, fold_case=True)
    word_lengths = words.ends - words.starts
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigram_hashes = window_hashes(
        hashes, concat_ranges(words.first, trigram_counts), 3
    )
    is_capitalised = BYTE_CLASS_LOOKUP[words.data[words.starts]] == list(
        BYTE_CLASSES
    ).index("upper")
    return np.column_stack(
        [
            np.sqrt(byte_counts / np.maximum(text_sizes, 1)[:, None]),
            np.log1p(words.counts),
            np.log1p(text_sizes * inverse_word_counts),
            *(
                list_sums(mask, words.counts) * inverse_word_counts
                for mask in (word_lengths == 1, word_lengths <= 3, is_capitalised)
            ),
            *_compute_repetition_ratios(hashes, words.counts),
            *_compute_repetition_ratios(trigram_hashes, trigram_counts),
        ]
    )


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two fractions per text: items that repeat any earlier item, and items that repeat the most frequent one."""
    keys = np.sort(list_parent_indices(counts) << 40 | hashes & (1 << 40) - 1)
    run_starts, run_lengths = find_equal_runs(keys)
    row_indices = keys[run_starts] >> 40
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, row_indices, run_lengths - 1)
    repeats = counts - np.bincount(row_indices, minlength=len(counts))
    return repeats / np.maximum(counts, 1), max_repeats / np.maximum(counts, 1)
