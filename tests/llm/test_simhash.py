"""Test SimHash fingerprints against a Python reference, and block-table search against all-pairs comparison."""

import math
import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import get_physical_operators
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    make_random_text,
    add_dirty_data,
    table,
    words_of,
)
from txnrisk.llm import wide_search
from txnrisk.llm.simhash import (
    fingerprint_documents,
    hamming_similarity,
    find_fingerprint_neighbours,
    with_near_duplicate_counts,
    with_neighbour_counts,
)
from txnrisk.session import session_settings

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def distance(one, other):
    return ((one ^ other) % 2**64).bit_count()


def voted(text, width=5):
    words, votes = [word.encode() for word in words_of((text or "").lower())], [0] * 64
    for start in range(max(len(words) - width, 0) + 1):
        shingle, shingle_hash = words[start : start + width], SPARK_HASH_SEED
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
        weight = min(math.ceil(sum(map(len, shingle)) / width), 16)
        votes = [
            vote + (weight if shingle_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_weighted_simhash_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f",
        "echo " * 500,
        make_random_text(rng, 15_000),
        *(make_random_text(rng, size) for size in range(30)),
    ]
    fingerprints_df = fingerprint_documents(
        add_dirty_data(make_documents_df(spark, texts), "fingerprint", "words", "start")
    )
    assert sorted(fingerprints_df.collect()) == list(enumerate(map(voted, texts)))
    assert not any(
        re.search("Python|Pandas|Arrow", name)
        for name in get_physical_operators(fingerprints_df)
    )


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(2)
    text = make_random_text(rng, 1000)
    fingerprints_df = fingerprint_documents(
        make_documents_df(
            spark, [mutate_text(rng, text, num_edits) for num_edits in (0, 3, 80, 1000)]
        )
    )
    pairs_df = fingerprints_df.selectExpr("*", f"{voted(text)}L as first").orderBy(
        "doc_id"
    )
    same, close, far, unrelated = (
        row[0]
        for row in pairs_df.select(hamming_similarity("fingerprint", "first")).collect()
    )
    assert same == 1 >= close > 0.9 > far > unrelated == pytest.approx(0.5, abs=0.2)


@pytest.fixture(scope="module")
def prints():
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]

    def make_flip_mask():
        return sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))

    return [
        to_signed_int64(centre ^ make_flip_mask())
        for centre in centres * 8 + centres[2:3] * 150
    ]


@pytest.mark.parametrize(
    ("radius", "blocks", "list_size"),
    [(3, 6, 512), (3, 4, 16), (6, 7, 40), (0, 1, 512)],
)
def test_finds_each_pair_within_radius_exactly_once(
    spark, prints, radius, blocks, list_size
):
    df = table(spark, doc_id=range(len(prints)), fingerprint=prints)
    pairs_df = find_fingerprint_neighbours(df, radius, blocks, list_size).selectExpr(
        "fingerprint", "explode(neighbours.fingerprint)"
    )
    expected = [
        (left, right)
        for left in set(prints)
        for right in set(prints)
        if 0 < distance(left, right) <= radius
    ]
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_neighbour_counts_include_duplicates_and_skip_nulls(
    spark, prints, no_broadcasts
):
    df = table(
        spark, doc_id=[*range(len(prints)), -1, None], fingerprint=[*prints, None, 0]
    )
    df = df.selectExpr("*", "'extra' as n_near")
    neighbour_ids = [
        [
            doc_id
            for doc_id, candidate in enumerate(prints)
            if distance(query, candidate) <= 3
        ]
        for query in prints
    ]
    expected = [
        (doc_id, prints[doc_id], len(ids) - 1, ids[0])
        for doc_id, ids in enumerate(neighbour_ids)
    ]
    assert sorted(with_neighbour_counts(df).collect()) == expected


def test_near_duplicates_are_candidate_pairs_verified_by_second_fingerprint(spark):
    rng = random.Random(4)

    def make_fingerprint(bit_limit):
        return to_signed_int64(
            sum(1 << bit for bit in rng.sample(range(64), rng.randrange(bit_limit)))
        )

    def is_near_duplicate(one, other):
        return distance(one[0], other[0]) <= 16 and sum(map(distance, one, other)) <= 32

    signatures = [(make_fingerprint(14), make_fingerprint(30)) for _ in range(800)] + [
        (0, 0)
    ] * 2
    fingerprints_df, verification_df = (
        table(spark, doc_id=range(len(signatures)), fingerprint=column)
        for column in zip(*signatures)
    )
    neighbour_ids = [
        [
            doc_id
            for doc_id, candidate in enumerate(signatures)
            if is_near_duplicate(query, candidate)
        ]
        for query in signatures
    ]
    expected = [
        (doc_id, signatures[doc_id][0], len(ids) - 1, ids[0])
        for doc_id, ids in enumerate(neighbour_ids)
    ]
    assert (
        sorted(with_near_duplicate_counts(fingerprints_df, verification_df).collect())
        == expected
    )


@pytest.mark.parametrize(("radius", "list_size"), [(0, 64), (5, 3), (16, 5)])
def test_wide_search_counts_each_neighbour_once(
    spark, prints, no_broadcasts, radius, list_size
):
    distinct = sorted(set(prints))
    df = table(spark, first_id=range(len(distinct)), fingerprint=distinct)
    df = df.selectExpr("*", "~fingerprint AS witness", "first_id + 1 AS documents")
    neighbour_ids = [
        [
            i
            for i, candidate in enumerate(distinct)
            if distance(query, candidate) <= radius
        ]
        for query in distinct
    ]
    expected = [
        (query, ~query, sum(ids) + len(ids), ids[0])
        for query, ids in zip(distinct, neighbour_ids)
    ]
    assert (
        sorted(wide_search.aggregate_neighbours(df, radius, list_size).collect())
        == expected
    )


def test_wide_search_prunes_half_of_unrelated_pairs(spark):
    df = spark.range(4000).selectExpr(
        "xxhash64(id) AS fingerprint", "id witness", "1L documents", "id first_id"
    )
    tiles_df = wide_search._build_comparison_tiles(
        df, wide_search._plan_block_tables(16), wide_search.LIST_SIZE
    )
    assert (
        tiles_df.selectExpr(
            "sum(size(ones.fingerprint) * size(others.fingerprint))"
        ).first()[0]
        < 4000**2 / 2
    )


def test_wide_search_compares_under_ten_percent_of_pairs_on_large_input(spark):
    size = 20_000
    df = spark.range(size).selectExpr(
        "xxhash64(id) AS fingerprint", "id witness", "1L documents", "id first_id"
    )
    tiles_df = wide_search._build_comparison_tiles(
        df, wide_search._plan_block_tables(16, size), wide_search.LIST_SIZE
    )
    candidates_df = wide_search._explode_candidate_strips(tiles_df)
    assert size < candidates_df.selectExpr("sum(filled)").first()[0] < size**2 / 10


@pytest.mark.parametrize(
    ("size", "radius", "list_size"),
    [(2000, 21, 50), (5000, 16, 200), (20_000, 16, None)],
)
def test_long_blocking_keys_find_all_pairs_at_radius_boundary(
    spark, size, radius, list_size
):
    rng = random.Random(5)

    def make_flip_mask(num_bits):
        # Evenly spaced bit flips are the worst case: they miss the most block tables.
        offset = rng.randrange(64)
        spaced_bits = [
            (offset + step * 64 // num_bits) % 64 for step in range(num_bits)
        ]
        return sum(
            1 << bit
            for bit in rng.choice([spaced_bits, rng.sample(range(64), num_bits)])
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(size // 4 - 2))]
    fingerprints = {
        to_signed_int64(centre ^ make_flip_mask(num_bits))
        for centre in centres
        for num_bits in (0, 1, radius, radius + 1)
    }
    distinct = np.array(sorted(fingerprints))
    df = table(spark, first_id=range(len(distinct)), fingerprint=distinct)
    df = df.selectExpr("*", "~fingerprint AS witness", "first_id + 1 AS documents")
    neighbour_ids = (
        np.flatnonzero(np.bitwise_count((distinct ^ query).view(np.uint64)) <= radius)
        for query in distinct
    )
    expected = [
        (query, ~query, ids.sum() + len(ids), ids[0])
        for query, ids in zip(distinct, neighbour_ids)
    ]
    assert (
        sorted(wide_search.aggregate_neighbours(df, radius, list_size).collect())
        == expected
    )


def test_counts_near_duplicate_cluster_without_materializing_all_pairs(spark):
    def get_max_output_rows(plan_node):
        metric = plan_node.metrics().get("numOutputRows")
        children = plan_node.children()
        child_counts = (
            get_max_output_rows(children.apply(i)) for i in range(children.size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    cluster_df = spark.range(1024).selectExpr(
        "id AS fingerprint", "id AS witness", "1L AS documents", "id AS first_id"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals_df = wide_search.aggregate_neighbours(cluster_df, 16)
        assert [row[2:] for row in totals_df.collect()] == [(1024, 0)] * 1024
    assert (
        1024
        <= get_max_output_rows(totals_df._jdf.queryExecution().executedPlan())
        < 1024 * 1023 / 2
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        with_neighbour_counts(
            fingerprint_documents(make_documents_df(spark, []))
        ).collect()
        == []
    )
