"""Vectorised word splitting and hashing, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import mix64, lengths_to_offsets, concat_ranges

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)

# Odd multipliers for two independent polynomial hashes.
HASH_BASES = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)


class WordSpans(NamedTuple):
    """The words in a batch of texts, as byte ranges into their concatenated UTF-8 data."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    counts: np.ndarray


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace. `first` and `counts` hold each text's first word index and word count."""
    data, text_offsets = get_utf8_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_before = np.append(False, in_word)
    word_after = np.append(in_word, False)
    is_boundary = word_before != word_after
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    word_offsets = np.searchsorted(starts, text_offsets)
    return WordSpans(
        data, text_offsets, starts, ends, word_offsets[:-1], np.diff(word_offsets)
    )


def hash_words(words: WordSpans, fold_case: bool = False) -> np.ndarray:
    """Compute a 64-bit hash of each full word, eight bytes at a time. `fold_case` lowercases ASCII letters first."""
    data = np.append(words.data, np.zeros(8, np.uint8))
    if fold_case:
        data += ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
    lengths = words.ends - words.starts
    hashes = (
        mix64(int64_view[words.starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths
    )

    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        int64_view[words.starts[word_indices] + offsets]
        & BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(hashes, word_indices, mix64(mix64(chunks) + offsets))
    return mix64(hashes)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: np.ndarray | int, variant: int = 0
) -> np.ndarray:
    """Compute a 64-bit rolling hash of the `width` words at each start index. The cost is independent of `width`."""
    base = HASH_BASES[variant]
    prefix_sums = lengths_to_offsets(hashes * _compute_powers(base, len(hashes)))
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts])
        * _compute_powers(pow(base, -1, 1 << 64), len(hashes))[starts]
    )


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)
