"""Jaccard similarity join within one tile: apply the size filter and each ordering's prefix filter, then verify."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import list_sums, lengths_to_offsets, concat_ranges
from txnrisk.llm.shingle_index import ORDER_COARSENESS


class TokenLists:
    """One list of token ids per document in a tile. All ids are less than `vocab_size`."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, vocab_size: int):
        self.tokens = tokens
        self.lengths = lengths
        self.offsets = lengths_to_offsets(lengths)
        self.held = np.zeros(vocab_size, bool)

    def overlaps(self, doc_idx: int, others: np.ndarray) -> np.ndarray:
        """Count the tokens that the document at `doc_idx` shares with each document in `others`."""
        doc_tokens = self.tokens[self.offsets[doc_idx] : self.offsets[doc_idx + 1]]
        self.held[doc_tokens] = True
        hits = self.held[
            self.tokens[concat_ranges(self.offsets[others], self.lengths[others])]
        ]
        self.held[doc_tokens] = False
        return list_sums(hits, self.lengths[others])


class Tile:
    """The index entries of one or two blocks, sorted by document id.

    Entries with the same `known_class` are not compared. An entry without one forms a singleton class.
    """

    def __init__(self, entries: list[dict]):
        entries.sort(key=lambda entry: entry["doc_id"])
        metadata = [
            (
                entry["doc_id"],
                entry["block"],
                entry["copies"],
                entry["size"],
                len(entry["marks"]),
            )
            for entry in entries
        ]
        self.doc_ids, self.blocks, self.copies, self.sizes, lengths = np.array(
            metadata
        ).T
        self.known_classes = np.array(
            [entry.get("known_class", entry["doc_id"]) for entry in entries]
        )
        prefix_flags = np.frombuffer(
            b"".join(entry["marks"] for entry in entries), np.uint8
        )
        tokens = np.frombuffer(b"".join(entry["tokens"] for entry in entries), np.int64)
        vocab, tokens = np.unique(tokens, return_inverse=True)
        prefix_masks = (
            prefix_flags >> order & 1 == 1 for order in range(len(ORDER_COARSENESS))
        )
        self.prefixes = [
            TokenLists(tokens[mask], list_sums(mask, lengths), len(vocab))
            for mask in prefix_masks
        ]
        self.sets = TokenLists(tokens, lengths, len(vocab))

    def later_partners(
        self, doc_idx: int, eligible: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the eligible indices after `doc_idx`, outside its known class, that meet the Jaccard threshold."""

        def meets_threshold(
            numerator: np.ndarray, denominator: np.ndarray
        ) -> np.ndarray:
            return (
                numerator * threshold.denominator >= denominator * threshold.numerator
            )

        eligible = eligible & (self.known_classes != self.known_classes[doc_idx])
        size = self.sizes[doc_idx]
        candidates = doc_idx + 1 + np.flatnonzero(eligible[doc_idx + 1 :])
        candidates = candidates[
            meets_threshold(
                np.minimum(self.sizes[candidates], size),
                np.maximum(self.sizes[candidates], size),
            )
        ]
        for prefix in self.prefixes:
            if not len(candidates):
                return candidates
            candidates = candidates[prefix.overlaps(doc_idx, candidates) > 0]
        overlap = self.sets.overlaps(doc_idx, candidates)
        return candidates[
            meets_threshold(overlap, size + self.sizes[candidates] - overlap)
        ]


def spanning_links(threshold: Fraction, tile: Tile) -> list[tuple[int, int]]:
    """Link each document to the minimum id in its connected component. Already connected pairs are not compared."""
    components = np.arange(len(tile.doc_ids))
    for doc_idx in range(len(components) - 1):
        if len(
            matches := tile.later_partners(
                doc_idx, components != components[doc_idx], threshold
            )
        ):
            merged = np.append(components[matches], components[doc_idx])
            components[np.isin(components, merged)] = merged.min()
    return [
        (doc_id, min_id)
        for doc_id, min_id in zip(tile.doc_ids, tile.doc_ids[components])
        if doc_id != min_id
    ]


def link_counts(threshold: Fraction, tile: Tile) -> list[tuple[int, int]]:
    """Count links per document id, including copies: across the tile's two blocks, or within its single block."""
    counts = np.zeros(len(tile.doc_ids), np.int64)
    is_single_block = len(set(tile.blocks)) == 1
    for doc_idx, block in enumerate(tile.blocks):
        matches = tile.later_partners(
            doc_idx, is_single_block | (tile.blocks != block), threshold
        )
        counts[doc_idx] += tile.copies[matches].sum()
        counts[matches] += tile.copies[doc_idx]
    return [(doc_id, count) for doc_id, count in zip(tile.doc_ids, counts) if count]


def common_core(blocks: pa.Array) -> pa.Array:
    """For each list of token sets, return the tokens that appear in more than half of the sets."""

    def find_majority_tokens(token_sets: list[bytes]) -> bytes:
        tokens, counts = np.unique(
            np.frombuffer(b"".join(token_sets), np.int64), return_counts=True
        )
        return tokens[2 * counts > len(token_sets)].tobytes()

    return pa.array(
        [find_majority_tokens(token_sets.as_py()) for token_sets in blocks], pa.binary()
    )


def shared_tokens(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of token sets."""
    pairs = (
        [np.frombuffer(tokens.as_py(), np.int64) for tokens in pair]
        for pair in zip(ones, others)
    )
    return pa.array(
        [np.count_nonzero(np.isin(right, left)) for left, right in pairs], pa.int64()
    )
