"""Segmentation lattices and n-best decoding for SentencePiece models.

A forward Viterbi pass finds the best score up to each position. A backward A* search then finds the
n-best paths, using those scores as an exact heuristic (Soong and Huang, 1991).

A unigram model scores a path by its pieces' log probabilities. A BPE model has no probabilities and only one
canonical path, on which every adjacent pair of pieces is compatible, meaning that merging leaves it unchanged.
Incompatible pairs get a penalty that dominates the score, and a Zipf prior on merge ranks decides the rest.
"""

from bisect import insort
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd

from txnrisk.errors import ModelError
from txnrisk.llm.arrays import (
    find_equal_runs,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from txnrisk.llm.tokenizer_files import SPACE_MARK, PieceModel
from txnrisk.llm.transducer import PieceCompatibility

# Scores are fixed-point multiples of this unit, so sums and ties are exact.
SCORE_UNIT = 2.0**-20
DEVIATION_PENALTY = 1 << 52
NO_PATH = 1 << 62

# SentencePiece scores an out-of-vocabulary character this far below the rarest piece.
UNKNOWN_PENALTY = 10

CHARACTER_BITS = 21
WORD_END = (1 << CHARACTER_BITS) - 1


class PiecePairBitmap:
    """Compatibility bitmap with one bit per pair of BPE pieces. Rows are computed lazily."""

    def __init__(self, model: PieceModel):
        self.pairs = PieceCompatibility(model.merge_ranks())
        piece_to_index = {piece: index for index, piece in enumerate(self.pairs.pieces)}
        # Pieces that merging never produces share the last index, whose bits are always zero.
        self.place_of = np.full(model.processor.get_piece_size(), len(piece_to_index))
        self.place_of[list(model.ids.values())] = [
            piece_to_index.get(piece, len(piece_to_index)) for piece in model.ids
        ]
        self.bits = np.zeros(
            (len(piece_to_index) + 1, len(piece_to_index) // 8 + 1), np.uint8
        )
        self.row_of = np.append(np.full(len(piece_to_index), -1), 0)
        self.rows = 1

    def deviates(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the incompatible pairs. A negative id denotes a symbol that never merges."""
        left, right = (
            self.place_of.take(ids, mode="clip") for ids in (left_ids, right_ids)
        )
        for index in np.unique(left[self.row_of[left] < 0]):
            row_bytes = self.pairs.followers(index).to_bytes(
                self.bits.shape[1], "little"
            )
            self.bits[self.rows], self.row_of[index] = (
                np.frombuffer(row_bytes, np.uint8),
                self.rows,
            )
            self.rows += 1
        is_compatible = self.bits[self.row_of[left], right >> 3] >> (right & 7) & 1 == 1
        return (right_ids >= 0) & np.where(
            left_ids >= 0, ~is_compatible, right == len(self.pairs.pieces)
        )


class PieceTrie:
    """Character trie of a model's pieces, with their scores."""

    def __init__(self, model: PieceModel):
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.ids):
            raise ModelError(
                "the SentencePiece model has pieces that span several words"
            )
        scores = np.array(
            [model.processor.get_score(piece_id) for piece_id in model.ids.values()]
        )
        self.pairs = None if model.is_unigram else PiecePairBitmap(model)
        if self.pairs:
            weights = 1 / pd.Series(scores).rank(ascending=False).to_numpy()
            scores = np.log(weights / weights.sum())
        self.scores = np.zeros(model.processor.get_piece_size(), np.int64)
        self.scores[list(model.ids.values())] = np.round(scores / SCORE_UNIT)
        self.unknown_score = round((scores.min() - UNKNOWN_PENALTY) / SCORE_UNIT)
        self.byte_ids = np.array(model.byte_ids)

        children, terminal_nodes = {}, []
        for piece in model.ids:
            node = 0
            for character in piece.replace(SPACE_MARK, " "):
                node = children.setdefault(
                    node << CHARACTER_BITS | ord(character), len(children) + 1
                )
            terminal_nodes.append(node)
        self.steps = pd.Index(list(children))
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[terminal_nodes] = list(model.ids.values())

    def matches(
        self, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of all matching pieces. An unknown character c gets the id ~c."""
        starts = np.flatnonzero(characters != WORD_END)
        nodes = np.zeros(len(starts), np.int64)
        for length in count(1):
            nodes = (
                self.steps.get_indexer(
                    nodes << CHARACTER_BITS | characters[starts + length - 1]
                )
                + 1
            )
            ids = self.piece_at[nodes]
            if length == 1:
                yield starts, starts + 1, np.where(ids >= 0, ids, ~characters[starts])
            else:
                matched = np.flatnonzero(ids >= 0)
                yield starts[matched], starts[matched] + length, ids[matched]
            active = np.flatnonzero(nodes)
            if not len(active):
                return
            starts, nodes = starts[active], nodes[active]

    def spell_out(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, returning the expanded ids and the count per input id."""
        unknown = np.flatnonzero(ids < 0)
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], ~ids[unknown], "right"
        )
        expanded_ids = np.repeat(ids, sizes).astype(np.int32)
        expanded_ids[expanded_ids < 0] = self.byte_ids[
            list("".join(map(chr, ~ids[unknown])).encode())
        ]
        return expanded_ids, sizes


class Lattice:
    """Concatenated segmentation lattices for a batch of words.

    A node is a position plus the piece that ends there, so each edge (the next piece) has a known
    preceding piece. Each word has a single start node and a single end node.
    """

    def __init__(self, trie: PieceTrie, words: list[str]):
        self.trie = trie
        position_counts = np.array([len(word) + 1 for word in words], np.int64)
        word_starts = lengths_to_offsets(position_counts)
        characters = np.frombuffer(
            " ".join([*words, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        characters[word_starts[1:] - 1] = WORD_END
        start_sentinels = (word_starts[:-1], word_starts[:-1], np.full(len(words), -1))
        starts, ends, ids = map(
            np.concatenate, zip(start_sentinels, *trie.matches(characters))
        )
        end_order = np.argsort(ends, kind="stable")
        starts, ends, ids = starts[end_order], ends[end_order], ids[end_order]

        node_offsets = lengths_to_offsets(np.bincount(ends))
        self.first = node_offsets[word_starts[:-1]]
        self.last = node_offsets[word_starts[1:]] - 1
        self.nodes = self.last + 1 - self.first
        edge_counts = np.where(
            starts < ends, node_offsets[starts + 1] - node_offsets[starts], 0
        )
        targets = np.where(
            characters[ends] == WORD_END,
            node_offsets[ends + 1] - 1,
            np.arange(len(ends)),
        )
        scores = np.where(
            ids >= 0, trie.scores.take(ids, mode="clip"), trie.unknown_score
        )
        self.starts = concat_ranges(node_offsets[starts], edge_counts)
        self.ends, self.ids, scores = (
            np.repeat(values, edge_counts) for values in (targets, ids, scores)
        )
        if trie.pairs:
            scores -= DEVIATION_PENALTY * trie.pairs.deviates(
                ids[self.starts], self.ids
            )
        self.depths = concat_ranges(0, position_counts)[ends].astype(
            np.min_scalar_type(position_counts.max(initial=0))
        )
        self._run_forward(scores)

    def _run_forward(self, scores: np.ndarray) -> None:
        """Run the forward Viterbi pass one character position at a time, vectorized across words."""
        self.forward = np.where(self.depths == 0, 0, -NO_PATH)
        end_depths = self.depths[self.ends]
        depth_order = np.argsort(end_depths, kind="stable")
        for edges in np.split(depth_order, find_equal_runs(end_depths[depth_order])[0]):
            np.maximum.at(
                self.forward,
                self.ends[edges],
                self.forward[self.starts[edges]] + scores[edges],
            )
        self.losses = self.forward[self.ends] - self.forward[self.starts] - scores

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened best-path ids, and each word's id count, score and margin over the second-best path."""
        backpointers = np.zeros(len(self.forward), np.int64)
        optimal_edges = np.flatnonzero(self.losses == 0)
        np.maximum.at(backpointers, self.ends[optimal_edges], optimal_edges)
        on_path = np.zeros(len(self.forward), bool)
        nodes = self.last
        while len(nodes := nodes[self.depths[nodes] > 0]):
            on_path[nodes] = True
            nodes = self.starts[backpointers[nodes]]

        is_alternative = on_path[self.ends]
        is_alternative[backpointers[on_path]] = False
        min_loss = np.full(len(self.forward), NO_PATH)
        np.minimum.at(min_loss, self.ends[is_alternative], self.losses[is_alternative])
        ids, sizes = self.trie.spell_out(self.ids[backpointers[on_path]])
        counts = list_sums(sizes, list_sums(on_path, self.nodes))
        return (
            ids,
            counts,
            self.forward[self.last],
            np.minimum.reduceat(min_loss, self.first),
        )

    def n_best(self, word_index: int, n: int) -> list[tuple[int, np.ndarray]]:
        """Return up to n paths for one word, best first, as (score loss relative to the best path, ids) pairs."""
        offsets, edges = self._edges_by_end
        paths, tie_breaker = [], count()
        # A hypothesis is a partial path from a node to the end of the word. Its loss is that of its best completion.
        agenda = [(0, int(self.last[word_index]), next(tie_breaker), None)]
        while agenda and len(paths) < n:
            loss, node, _, tail = agenda.pop(0)
            if node == self.first[word_index]:
                paths.append((loss, self._unrolled(tail)))
            for edge_loss, start, piece_id in edges[
                offsets[node] : offsets[node + 1]
            ].tolist():
                insort(
                    agenda,
                    (loss + edge_loss, start, next(tie_breaker), (piece_id, tail)),
                )
            # The heuristic is exact, so hypotheses outside the top n can be pruned safely.
            del agenda[n:]
        return paths

    def _unrolled(self, tail: tuple | None) -> np.ndarray:
        ids = []
        while tail:
            piece_id, tail = tail
            ids.append(piece_id)
        return (
            np.array(ids, np.int32)
            if min(ids) >= 0
            else self.trie.spell_out(np.array(ids))[0]
        )

    @cached_property
    def _edges_by_end(self) -> tuple[np.ndarray, np.ndarray]:
        edges = np.column_stack([self.losses, self.starts, self.ids])[
            np.argsort(self.ends)
        ]
        return (
            lengths_to_offsets(np.bincount(self.ends, minlength=len(self.forward))),
            edges,
        )
