"""Test n-best segmentation against a reference dynamic program, and decoding against SentencePiece."""

import random
from collections import defaultdict
from functools import cache
from itertools import chain, pairwise

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    add_dirty_data,
    table,
)
from txnrisk.errors import ModelError
from txnrisk.llm.lattice import SCORE_UNIT, PieceTrie
from txnrisk.llm.queries import PIECE_MODEL
from txnrisk.llm.segmentation import decode_pieces, encode_n_best
from txnrisk.llm.token_counts import count_tokens
from txnrisk.llm.tokenizer_files import PieceModel, read_tokenizer, tokenizer_path

# Appending these bytes to a model file sets its type to unigram without changing its pieces or scores.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.parse(read_tokenizer(path))


def collect_by_document(result_df):
    rows_by_doc = defaultdict(list)
    for row in sorted(result_df.collect(), key=lambda row: row["rank"]):
        rows_by_doc[row["doc_id"]].append(row)
    return rows_by_doc


def apply_bpe_merges(model, text):
    parts = list(text)
    while merge_positions := [
        i for i, pair in enumerate(pairwise(parts)) if "".join(pair) in model.ids
    ]:
        i = max(
            merge_positions,
            key=lambda i: model.processor.get_score(model.ids[parts[i] + parts[i + 1]]),
        )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def reference_n_best_scores(model, trie, text, n):
    """Return (deviations, score) for the n best paths, keeping the top n per position and last piece."""
    text, best = model.processor.normalize(text or ""), [{"": [(0, 0)]}]
    deviates = cache(
        lambda left, right: apply_bpe_merges(model, left + right)
        != [part for part in (left, right) if part]
    )
    for end in range(1, len(text) + 1):
        best.append({})
        for piece in (text[start:end] for start in range(max(end - 16, 0), end)):
            if piece in model.ids or len(piece) == 1:
                score = (
                    trie.scores[model.ids[piece]]
                    if piece in model.ids
                    else trie.unknown_score
                )
                prefixes = (
                    (left, *path)
                    for left, paths in best[end - len(piece)].items()
                    for path in paths
                )
                best[end][piece] = sorted(
                    (k + deviates(left, piece), cost - score)
                    for left, k, cost in prefixes
                )[:n]
    return [
        (deviations, -cost * SCORE_UNIT)
        for deviations, cost in sorted(chain(*best[-1].values()))[:n]
    ]


@pytest.mark.parametrize("n", [1, 12])
def test_n_best_ranks_sentencepiece_encoding_first_and_round_trips(
    spark, path, model, n
):
    rng, trie = random.Random(n), PieceTrie(model)
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "then " * 40,
        " " * 40 + "indented",
        make_random_text(rng, 3000),
        *(make_random_text(rng, k) for k in range(25)),
    ]
    docs_df = add_dirty_data(make_documents_df(spark, texts), "rank", "ids")
    rows_by_doc = collect_by_document(
        decode_pieces(encode_n_best(docs_df.coalesce(1), path, n), path)
    )
    assert len(rows_by_doc) == len(texts)
    for doc_id, text in enumerate(texts):
        rows = rows_by_doc[doc_id]
        assert rows[0]["ids"] == model.processor.encode(text or "") and rows[-1][
            "rank"
        ] == len(rows)
        assert [
            (row["deviations"], row["score"]) for row in rows
        ] == reference_n_best_scores(model, trie, text, n)
        assert len({tuple(row["ids"]) for row in rows}) == len(rows)
        for row in rows:
            assert (
                row["text"] == model.processor.decode(row["ids"]) == (text or "")
                and row["dotted.name"] == "extra"
            )
            assert (
                set(row["ids"]) & set(model.byte_ids)
                or trie.scores[row["ids"]].sum() * SCORE_UNIT == row["score"]
            )


def test_verify_flags_only_literal_space_marker_as_round_trip_failure(spark, path):
    encoded_df = encode_n_best(
        make_documents_df(spark, ["a▁b", *EDGE_CASE_TEXTS]), path, 2, verify=True
    )
    assert {row["doc_id"] for row in encoded_df.collect() if not row["round_trip"]} == {
        0
    }


def test_unigram_n_best_matches_sentencepiece(spark, path, tmp_path):
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(read_tokenizer(path) + UNIGRAM_MODEL_OVERRIDE)
    processor = PieceModel.parse(unigram_path.read_bytes()).processor
    texts = ["Segmentation is rather ambiguous", "another thing on the table"]
    rows_by_doc = collect_by_document(
        encode_n_best(make_documents_df(spark, texts), str(unigram_path), 5)
    )
    for doc_id, text in enumerate(texts):
        assert [
            row["ids"] for row in rows_by_doc[doc_id]
        ] == processor.nbest_encode_as_ids(text, 5)
    with pytest.raises(ModelError, match="byte-pair"):
        count_tokens(make_documents_df(spark, texts), str(unigram_path))


def test_decode_matches_sentencepiece_and_handles_invalid_ids(spark, path, model):
    rng = random.Random(1)
    decode = model.processor.decode
    valid_ids = [
        [],
        [1, 2],
        [0],
        *model.processor.encode(EDGE_CASE_TEXTS[1:], add_bos=True, add_eos=True),
    ]
    valid_ids += [rng.sample(range(259, 32_000), 6) for _ in range(50)] + [
        [model.byte_ids[0xFF], 300]
    ]
    ids_df = table(
        spark,
        n=range(len(valid_ids) + 2),
        ids=pa.array([*valid_ids, [-5, None, 10**6], None], pa.list_(pa.int32())),
    )
    decoded_df = decode_pieces(
        ids_df.selectExpr("*", "'replaced' as text"), path
    ).orderBy("n")
    assert [row["text"] for row in decoded_df.collect()] == [
        *map(decode, valid_ids),
        decode([0, 0, 0]),
        None,
    ]


def test_empty_input_returns_no_segmentations(spark, path):
    assert (
        decode_pieces(encode_n_best(make_documents_df(spark, []), path), path).collect()
        == []
    )
