"""Test repeated-passage removal against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    add_dirty_data,
    words_of,
)
from txnrisk.llm.substrings import (
    DIFFERENCE_COVERS,
    drop_repeated_passages,
    remove_repeated_passages,
)


def expected_removed_positions(texts, window):
    ngrams_by_doc = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def make_corpus(window):
    """Build texts with repeated passages of `window - 1` and `window` words at every alignment, plus longer repeats."""
    rng = random.Random(window)
    texts = [*EDGE_CASE_TEXTS]
    shared_passage = make_random_text(rng, 2 * window)
    for offset in range(window + 2):
        for passage in (
            make_random_text(rng, window),
            make_random_text(rng, window - 1),
        ):
            texts += [
                f"{make_random_text(rng, offset)} {passage}",
                f"{make_random_text(rng, rng.randrange(9))}\n{passage}\t{make_random_text(rng, 3)}",
            ]
    texts += [
        f"{make_random_text(rng, rng.randrange(40))} {shared_passage} {make_random_text(rng, rng.randrange(40))}"
        for _ in range(60)
    ]
    repeated_passage = make_random_text(rng, window)
    return [
        *texts,
        f"{repeated_passage} between {repeated_passage}",
        "echo " * (window + 1),
        shared_passage.upper(),
        f"{make_random_text(rng, 40_000)} {shared_passage} ",
    ]


def assert_matches_brute_force(result_df, texts, window):
    rows = collect_by_id(result_df)
    assert len(rows) == len(texts)
    for doc_id, (text, removed_positions) in enumerate(
        zip(texts, expected_removed_positions(texts, window))
    ):
        row, words = rows[doc_id], words_of(text)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert [
            pos for start, end in row["removed"] for pos in range(start, end)
        ] == sorted(removed_positions)
        assert words_of(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row["text"] == text


@pytest.mark.parametrize("window", [1, 4, 35, 50])
def test_removes_exactly_the_words_in_repeated_ngrams(spark, window):
    texts = make_corpus(window)
    assert_matches_brute_force(
        remove_repeated_passages(make_documents_df(spark, texts), window), texts, window
    )


def test_result_is_unchanged_by_dirty_data_and_shuffle_joins(spark, no_broadcasts):
    texts = make_corpus(20)
    result_df = remove_repeated_passages(
        add_dirty_data(make_documents_df(spark, texts), "n_words", "REMOVED", "spans"),
        20,
    )
    assert_matches_brute_force(result_df, texts, 20)
    assert result_df.select("spans", "`dotted.name`").distinct().collect() == [
        ("extra", "extra")
    ]


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_preserves_other_whitespace_and_drops_fully_removed_documents(spark):
    docs_df = make_documents_df(spark, ["keep\n\na b c \t this", " a b c", "", None])
    assert sorted(drop_repeated_passages(docs_df, 3).collect()) == [
        (0, "keep\n\nthis"),
        (2, ""),
        (3, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
