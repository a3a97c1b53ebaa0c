"""Tests for tokenization against the `tokenizers` library and sequence packing against a reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    add_dirty_data,
    table,
)
from txnrisk.llm.packing import (
    assemble_sequences,
    pack_pieces,
    place_by_sum_of_squares,
    tokenize_into_pieces,
)
from txnrisk.llm.queries import WORD_TOKENIZER
from txnrisk.llm.tokenizer_files import tokenizer_path


def assert_packed(rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity. Return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer_and_only_long_documents_are_split(
    spark, name
):
    rng, path = random.Random(1), tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (62, 63, 64)),
        make_random_text(rng, 20_000),
        *(make_random_text(rng, n) for n in range(40)),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, i // 64, i, len(ids[i : i + 64]), ids[i : i + 64].tobytes())
            for i in range(0, len(ids), 64)
        ]
    pieces = tokenize_into_pieces(
        add_dirty_data(make_documents_df(spark, texts), "ids", "length"),
        path,
        end_id=1,
        capacity=64,
    )
    assert sorted(pieces.collect()) == expected


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity, gaps = random.Random(2), 12, []
    lengths = [rng.randint(2, capacity) for _ in range(300)]

    def compute_cost(sequence_id, length):
        new_gaps = [
            gap - length * (i == sequence_id) for i, gap in enumerate([*gaps, capacity])
        ]
        return sum(
            count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < capacity
        )

    for length, (sequence_id, offset) in zip(
        lengths, place_by_sum_of_squares(lengths, capacity)
    ):
        candidates = [i for i, gap in enumerate([*gaps, capacity]) if gap >= length]
        assert sequence_id in candidates
        assert compute_cost(sequence_id, length) == min(
            compute_cost(i, length) for i in candidates
        )
        gaps += [capacity] * (sequence_id == len(gaps))
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length


@pytest.mark.parametrize("shard_size", [50_000, 2000])
def test_packing_is_contiguous_and_near_optimal(spark, shard_size):
    rng = random.Random(3)
    lengths = [min(512, math.ceil(rng.lognormvariate(4.3, 1))) for _ in range(6000)] + [
        100
    ] * 3000
    pieces = table(
        spark,
        doc_id=[n % 8000 or None for n in range(9000)],
        piece=[0] * 9000,
        length=lengths,
        offset=lengths,
    )
    rows = pack_pieces(pieces, 512, shard_size).collect()
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert assert_packed(rows, 512) <= 1.005 * sum(lengths) / 512


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    rng = random.Random(4)
    docs = make_documents_df(spark, [make_random_text(rng, size) for size in range(30)])
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path(WORD_TOKENIZER), 1, 40), 40
    )
    sequences = {
        row["sequence_id"]: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"].startswith(piece["ids"], 4 * piece["offset"])
        assert piece["doc_id"] in sequence["doc_ids"]
        assert len(sequence["ids"]) == 4 * sum(sequence["lengths"])


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    packed_df = pack_pieces(
        table(spark, doc_id=range(4), piece=[0] * 4, length=[8, 9, 0, None]), 8
    )
    assert [row[-2:] for row in packed_df.orderBy("doc_id").collect()] == [
        (0, 0),
        *[(None, None)] * 3,
    ]


def test_unassigned_pieces_are_excluded_from_sequences(spark):
    pieces = table(
        spark,
        doc_id=range(3),
        piece=[0] * 3,
        length=[2, 3, 4],
        ids=[bytes(8), bytes(12), bytes(16)],
    )
    assert assemble_sequences(pack_pieces(pieces, 2)).collect() == [
        (0, bytes(8), [0], [2])
    ]


@pytest.mark.parametrize("shared_id", [7, None])
def test_rows_with_skewed_id_are_distributed_across_shards(spark, shared_id):
    pieces = table(
        spark,
        doc_id=[*range(100, 2100), *[shared_id] * 1000],
        piece=[0] * 3000,
        length=[4] * 3000,
    )
    rows = pack_pieces(pieces, 8, shard_size=100).collect()
    assert len(rows) == 3000 and assert_packed(rows, 8) <= 1515
    assert max(Counter(row["sequence_id"] % 30 for row in rows).values()) <= 200


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER), 1
            )
        ).collect()
        == []
    )
