"""A byte-pair encoding (BPE) tokenizer compiled into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE tokenization of a text if and only if each adjacent pair is the tokenization
of its own concatenation (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024).
This gives a character-level automaton whose states are hypotheses: a piece prefix and its candidate
completions. A transducer state is a set of hypotheses, each with a pending token count relative to the
others, and a transition emits the count common to all of them.

The full state space is too large to precompute, so each state is compiled lazily when first reached.
"""

import math
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from txnrisk.llm.tokenizer_files import PieceModel

START_STATE = 0

# Symbol 0 ends a text. Symbols 1 to 4 represent an out-of-vocabulary character of that many bytes.
END_OF_TEXT = 0
FIRST_LETTER = 5

SYMBOL_BITS = 21
COUNT_BITS = 16
TABLE_BITS = 21
MOST_TRANSITIONS = 1_000_000


class MergeState(NamedTuple):
    """The state of a piece between two merges: its first and last parts, and the rank of its next merge.

    A merge depends on earlier ones, so merges in adjacent pieces are ordered by running maximum rank, with
    ties going to the left piece. This state lasts while that maximum goes from `since` to `until`.
    """

    first: str
    last: str
    upcoming: float
    since: float
    until: float


class PieceCompatibility:
    """Adjacency rules: one piece may follow another unless a cross-boundary merge would precede their own merges."""

    def __init__(self, ranks: dict[str, float]):
        self.moments = {
            piece: merge_states
            for piece in {*ranks, *"".join(ranks)}
            if (merge_states := _trace_merge_states(piece, ranks))
        }
        self.pieces = sorted(self.moments)
        self.joins = defaultdict(list)
        self.crossings = {}
        states_by_first_part = defaultdict(list)
        for piece_idx, piece in enumerate(self.pieces):
            for merge_state in self.moments[piece]:
                states_by_first_part[merge_state.first].append(
                    (
                        merge_state.upcoming,
                        merge_state.since,
                        merge_state.until,
                        piece_idx,
                    )
                )
            for split_idx in range(1, len(piece)):
                if piece[split_idx:] in self.moments:
                    self.joins[piece[:split_idx]].append(
                        (ranks[piece], piece[split_idx:])
                    )
        self.opened_by = {
            part: np.array(merge_states, np.float32)
            for part, merge_states in states_by_first_part.items()
        }

    def followers(self, left: int) -> int:
        """Return the pieces that may follow `left`, as a bitmask over the sorted pieces."""
        allowed = np.ones(len(self.pieces), bool)
        for merge_state in self.moments[self.pieces[left]]:
            boundary_merges = self._crossings(merge_state.last)
            _, since, until, right = boundary_merges[
                :, : boundary_merges[0].searchsorted(np.float32(merge_state.upcoming))
            ]
            allowed[
                right[
                    (since < merge_state.until) & (merge_state.since <= until)
                ].astype(np.intp)
            ] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")

    def _crossings(self, part: str) -> np.ndarray:
        """Return the merge states in which merging with `part` on the left takes priority, sorted by that merge's rank."""
        if part not in self.crossings:
            boundary_merges = [np.empty((0, 4), np.float32)]
            for rank, right in sorted(self.joins[part]):
                boundary_merges.append(
                    self.opened_by[right][rank <= self.opened_by[right][:, 0]]
                )
                boundary_merges[-1][:, 0] = rank
            self.crossings[part] = np.concatenate(boundary_merges).T.copy()
        return self.crossings[part]


class CountingTransducer:
    """A vectorised transducer that advances many inputs at once and compiles missing states on demand."""

    def __init__(self, content: bytes):
        self.model = PieceModel.parse(content)
        self.pairs = PieceCompatibility(self.model.merge_ranks())
        self.letters = [piece for piece in self.pairs.pieces if len(piece) == 1]
        self.symbol_of = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(0x110000), "right"
        ).astype(np.int32)
        self.symbol_of[list(map(ord, self.letters))] = FIRST_LETTER + np.arange(
            len(self.letters)
        )
        self.pieces_from = {}
        for piece_idx, piece in enumerate(self.pairs.pieces):
            for prefix in (piece[:length] for length in range(len(piece) + 1)):
                self.pieces_from[prefix] = range(
                    self.pieces_from.get(prefix, [piece_idx])[0], piece_idx + 1
                )
        self.followers = {}
        self._start_afresh()

    def symbols(self, text: str) -> np.ndarray:
        """Apply the model's normalisation to a text and encode it as input symbols."""
        return self.symbol_of[
            np.frombuffer(
                self.model.processor.normalize(text).encode("utf-32-le"), np.uint32
            )
        ]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, symbol) pair."""
        keys = states << SYMBOL_BITS | symbols
        slots = keys * 0x2545F4914F6CDD1D >> 64 - TABLE_BITS & (1 << TABLE_BITS) - 1
        entries = self.table.take(slots, axis=0)
        cache_misses = np.flatnonzero(entries[:, 0] != keys)
        if len(cache_misses):
            entries[cache_misses] = [
                (key, self._transition(key)) for key in keys[cache_misses].tolist()
            ]
            self.table[slots[cache_misses]] = entries[cache_misses]
        return entries[:, 1] >> COUNT_BITS, entries[:, 1] & (1 << COUNT_BITS) - 1

    def limit_memory(self) -> None:
        """Clear compiled states if the transition cache exceeds its limit. Only START_STATE remains valid."""
        if len(self.transitions) > MOST_TRANSITIONS:
            self._start_afresh()

    def _start_afresh(self) -> None:
        self.guesses = _IdAssigner(("", (1 << len(self.pairs.pieces)) - 1))
        self.states = _IdAssigner(((START_STATE, 0),))
        self.moves, self.transitions = {}, {}
        self.table = np.full((1 << TABLE_BITS, 2), -1)

    def _transition(self, key: int) -> int:
        if key not in self.transitions:
            state, symbol = divmod(key, 1 << SYMBOL_BITS)
            successors = [
                (next_hypothesis, n_pending + n_tokens)
                for hypothesis, n_pending in self.states.items[state]
                for next_hypothesis, n_tokens in self._moves(hypothesis, symbol)
            ]
            n_emitted = min(n_pending for _, n_pending in successors)
            state = self.states.number(
                tuple(
                    sorted(
                        (hypothesis, n_pending - n_emitted)
                        for hypothesis, n_pending in successors
                    )
                )
            )
            self.transitions[key] = state << COUNT_BITS | n_emitted
        return self.transitions[key]

    def _moves(self, hypothesis: int, symbol: int) -> list[tuple[int, int]]:
        """Advance a hypothesis by one symbol, returning up to two (next hypothesis, completed token count) pairs."""
        prefix, candidate_mask = self.guesses.items[hypothesis]
        if symbol < FIRST_LETTER:
            return [] if prefix else [(START_STATE, symbol)]
        if (hypothesis, symbol) not in self.moves:
            moves = self.moves[hypothesis, symbol] = []
            next_prefix = prefix + self.letters[symbol - FIRST_LETTER]
            if piece_range := self.pieces_from.get(next_prefix):
                candidate_mask = (
                    candidate_mask >> piece_range[0] - self.pieces_from[prefix][0]
                    & (1 << len(piece_range)) - 1
                )
                if (
                    candidate_mask & 1
                    and self.pairs.pieces[piece_range[0]] == next_prefix
                ):
                    candidate_mask -= 1
                    n_tokens = (
                        1
                        if next_prefix in self.model.ids
                        else len(next_prefix.encode())
                    )
                    moves.append((self._guess_after(piece_range[0]), n_tokens))
                if candidate_mask:
                    moves.append(
                        (self.guesses.number((next_prefix, candidate_mask)), 0)
                    )
        return self.moves[hypothesis, symbol]

    def _guess_after(self, piece_idx: int) -> int:
        if piece_idx not in self.followers:
            self.followers[piece_idx] = self.pairs.followers(piece_idx)
        return self.guesses.number(("", self.followers[piece_idx]))


class _IdAssigner:
    """Assigns sequential ids to values in first-seen order, starting at 0."""

    def __init__(self, initial_item: tuple):
        self.items = [initial_item]
        self.numbers = {initial_item: 0}

    def number(self, item: tuple) -> int:
        item_id = self.numbers.setdefault(item, len(self.items))
        if item_id == len(self.items):
            self.items.append(item)
        return item_id


def _trace_merge_states(piece: str, ranks: dict[str, float]) -> list[MergeState] | None:
    """Return the merge states that build a piece from its characters, or None if BPE never produces it."""
    parts = list(piece)
    merge_states = []
    max_rank = -math.inf
    while len(parts) > 1:
        rank, pair_idx = min(
            (ranks.get("".join(pair), math.inf), pair_idx)
            for pair_idx, pair in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        merge_states.append(
            MergeState(
                parts[0], parts[-1], rank, max_rank, max_rank := max(max_rank, rank)
            )
        )
        parts[pair_idx : pair_idx + 2] = [parts[pair_idx] + parts[pair_idx + 1]]
    return [*merge_states, MergeState(piece, piece, math.inf, max_rank, math.inf)]
