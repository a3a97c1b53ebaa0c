"""Test the transducer's token counts against SentencePiece."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    add_dirty_data,
)
from txnrisk.errors import MissingInputError
from txnrisk.llm import token_counts
from txnrisk.llm.queries import PIECE_MODEL
from txnrisk.llm.tokenizer_files import read_tokenizer, tokenizer_path
from txnrisk.llm.transducer import CountingTransducer


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer(read_tokenizer(tokenizer_path(PIECE_MODEL)))


def make_adversarial_texts(transducer, rng):
    """Build character runs whose BPE merges tie or depend on distant characters, plus random piece concatenations."""
    pieces = rng.sample(list(transducer.model.ids), 150)
    runs = [
        unit * size
        for unit in (" ", "a", "-", "=", ". ", "ha", "\n")
        for size in (*range(1, 36), 1001)
    ]
    random_strings = [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in ("ab ", " ▁\t*", "tion", "/*-_")
        for _ in range(20)
    ]
    return (
        runs
        + random_strings
        + [
            "".join(rng.choices(pieces, k=8)).replace("▁", rng.choice(["", " "]))
            for _ in range(150)
        ]
    )


@pytest.mark.parametrize("chunk_chars", [1, 7, 256])
def test_counts_are_exact_across_chunk_boundaries(transducer, chunk_chars):
    texts = make_adversarial_texts(transducer, random.Random(1))
    expected = list(map(len, transducer.model.processor.encode(texts)))
    assert (
        token_counts._count_batch_tokens(transducer, texts, chunk_chars).tolist()
        == expected
    )


def test_state_cache_eviction_does_not_change_counts(transducer, monkeypatch):
    texts = [make_random_text(random.Random(2), 100)]
    counts_before = token_counts._count_batch_tokens(transducer, texts, 16)
    monkeypatch.setattr("txnrisk.llm.transducer.MOST_TRANSITIONS", 10)
    assert (
        token_counts._count_batch_tokens(transducer, ["a"], 16) == [1]
        and len(transducer.transitions) < 10
    )
    assert token_counts._count_batch_tokens(transducer, texts, 16) == counts_before


def test_counts_match_sentencepiece_for_edge_case_long_and_dirty_rows(
    spark, transducer
):
    texts = [*EDGE_CASE_TEXTS, make_random_text(random.Random(3), 200) * 500]
    docs_df = add_dirty_data(
        make_documents_df(spark, texts), "n_tokens", "n_bytes"
    ).coalesce(1)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(transducer.model.processor.encode(text or "")),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            token_counts.count_tokens(docs_df, tokenizer_path(PIECE_MODEL)).collect()
        )
        == expected
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        token_counts.count_tokens(
            make_documents_df(spark, []), tokenizer_path(PIECE_MODEL)
        ).collect()
        == []
    )


def test_missing_model_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent"):
        token_counts.count_tokens(
            make_documents_df(spark, []), tokenizer_path("absent.model", str(tmp_path))
        )
