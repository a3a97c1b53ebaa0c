"""Tests for shared operator utilities: id deduplication, word hashing, bucket partitioning and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, table, words_of
from txnrisk.llm.components import connected_components
from txnrisk.llm.corpus import select_document_texts
from txnrisk.llm.parcels import BucketPartitioner
from txnrisk.llm.word_cache import WordCache
from txnrisk.llm.words import split_words, window_hashes, hash_words


def test_deduplication_keeps_longest_text_per_id(spark):
    docs = make_documents_df(
        spark, ["b", None, "longer", "same", "same", "lost"], ids=[1, 1, 1, 2, 2, None]
    )
    assert sorted(select_document_texts(docs).collect()) == [(1, "longer"), (2, "same")]


@settings(deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=60), min_size=1))
def test_word_and_window_hashes_match_iff_inputs_are_equal(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = hash_words(words)
    bigrams = list(zip(expected, expected[1:]))
    for items, item_hashes in (
        (expected, hashes),
        (bigrams, window_hashes(hashes, np.arange(len(bigrams)), 2)),
    ):
        assert (
            len(set(items))
            == len(set(item_hashes))
            == len(set(zip(items, item_hashes)))
        )


@pytest.mark.parametrize(
    "buckets",
    [
        BucketPartitioner(1),
        BucketPartitioner(5),
        BucketPartitioner(20, fan_out=3),
        BucketPartitioner(10**7),
    ],
)
def test_partitioner_colocates_keys_and_preserves_values_across_shuffles(
    spark, buckets
):
    def to_records(batch):
        ids = batch["doc_id"].to_numpy()
        return ids % 50, ids % 50, -(ids << 50)

    def sum_by_key(keys, values):
        unique_keys = np.unique(keys)
        return pa.table(
            {
                "key": unique_keys,
                "total": [(-values[keys == key] >> 50).sum() for key in unique_keys],
            }
        )

    bucketed_df = buckets.send(make_documents_df(spark, [""] * 500), to_records)
    actual = buckets.receive(
        bucketed_df, sum_by_key, "key bigint, total bigint"
    ).collect()
    assert sorted(actual) == [(key, sum(range(key, 500, 50))) for key in range(50)]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 540)),
        (-1, 2),
        (2, 3),
        (3, -1),
        (3, 2),
        (7, 7),
    ]
    src, dst = zip(*edges)
    expected = (
        {node: 100 for node in range(101, 160)}
        | dict.fromkeys([*range(501, 540), 900], 500)
        | {2: -1, 3: -1}
    )
    assert sorted(
        connected_components(table(spark, one=src, other=dst)).collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("room", "encoded"), [(1000, ["a", "bb", "ccc"]), (0, ["a", "bb", "ccc", "bb"])]
)
def test_word_is_reencoded_only_when_cache_is_full(monkeypatch, room, encoded):
    monkeypatch.setattr("txnrisk.llm.word_cache.CACHE_BYTES", room)
    cache_misses = []

    def encode_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.record_batch(
            {"length": pa.array(map(len, words.to_pylist()), pa.int64())}
        )

    cache = WordCache(encode_lengths)
    for words in (["a", "bb", "a"], ["ccc", "bb"]):
        assert cache.rows_for(pa.array(words))["length"].to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == encoded
