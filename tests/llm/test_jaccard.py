"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    make_random_text,
    add_dirty_data,
    words_of,
)
from txnrisk.errors import SettingError
from txnrisk.llm import jaccard
from txnrisk.llm.jaccard import (
    count_near_duplicates,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from txnrisk.llm.shingle_index import index_shingles
from txnrisk.llm.shingle_tiles import Tile

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width):
    words = words_of((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(texts, width, threshold):
    shingle_sets = [get_shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            yield left, right


def brute_force_clusters(texts, width, threshold):
    cluster_ids = list(range(len(texts)))
    for left, right in find_similar_pairs(texts, width, threshold):
        min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    return [
        (doc_id, len(get_shingles(text, width)), cluster_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base_text = make_random_text(rng, 120)
    passage = make_random_text(rng, 60)
    long_text = make_random_text(rng, 30_000)
    edit_chain = [make_random_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 1))
    boundary_case_words = [f"w{i}" for i in range(24)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_random_text(rng, rng.randint(1, 200)) for _ in range(40)),
        *(
            mutate_text(rng, base_text, rng.choice([0, 1, 2, 3, 3, 4]))
            for _ in range(90)
        ),
        *(f"{make_random_text(rng, rng.randint(1, 12))} {passage}" for _ in range(40)),
        *(" ".join(rng.choices("ab", k=rng.randint(4, 30))) for _ in range(60)),
        *edit_chain,
        *(" ".join(boundary_case_words[:size]) for size in (17, 20, 23)),
        *(
            long_text,
            mutate_text(rng, long_text, 100),
            long_text[: len(long_text) // 2],
            "É a b c",
            "é A B C",
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"),
    [(4, 0.85, 1 << 16), (2, 0.5, 300), (5, 1.0, 1)],
)
def test_clusters_match_brute_force(spark, texts, width, threshold, block_shingles):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), width, threshold, block_shingles
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(
        texts, width, threshold
    )


def test_clusters_are_unaffected_by_dirty_data_small_blocks_and_shuffle_joins(
    spark, texts, no_broadcasts
):
    docs = add_dirty_data(
        make_documents_df(spark, texts), "component_id", "n_shingles", "token"
    )
    assert sorted(
        cluster_near_duplicates(docs, 4, 0.85, block_shingles=500).collect()
    ) == brute_force_clusters(texts, 4, 0.85)


def test_finds_near_duplicate_pairs_in_large_group_just_below_threshold(spark):
    rng = random.Random(3)
    original = make_random_text(rng, 400)
    variants = [mutate_text(rng, original, 2) for _ in range(200)]
    texts = [
        mutate_text(rng, variant, rng.choice([4, 4, 4, 4, 9]))
        for variant in variants * 2
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), 4, 0.85, block_shingles=8000
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, 4, 0.85)


def test_near_duplicate_counts_match_brute_force(spark, texts):
    degrees = Counter(
        doc_id for pair in find_similar_pairs(texts, 4, 0.8) for doc_id in pair
    )
    counts_df = count_near_duplicates(
        add_dirty_data(make_documents_df(spark, texts), "n_links"),
        4,
        0.8,
        block_shingles=2000,
    )
    assert sorted(counts_df.collect()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]


def test_large_cluster_uses_one_tile_per_block_not_per_block_pair(spark, monkeypatch):
    rng = random.Random(1)
    tile_counts = []
    compare_tiles = jaccard._compare_tiles

    def compare_tiles_spy(tiles, *args):
        tile_counts.append(tiles.distinct().count())
        return compare_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "_compare_tiles", compare_tiles_spy)
    original = make_random_text(rng, 204)
    docs = make_documents_df(
        spark, [mutate_text(rng, original, 1) for _ in range(1000)]
    )
    assert {
        row["component_id"]
        for row in cluster_near_duplicates(docs, block_shingles=2000).collect()
    } == {0}
    assert sum(tile_counts) == 100


def test_counting_near_duplicates_in_large_cluster_avoids_one_tile_per_block_pair(
    spark, monkeypatch
):
    rng = random.Random(1)
    tile_counts = []
    compare_tiles = jaccard._compare_tiles

    def compare_tiles_spy(tiles, *args):
        tile_counts.append(tiles.distinct().count())
        return compare_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "_compare_tiles", compare_tiles_spy)
    original = make_random_text(rng, 204)
    texts = [
        mutate_text(rng, original, num_edits)
        for num_edits in [1] * 400 + [0, 0, 0, 2, 3, 9]
    ]
    degrees = Counter(
        doc_id for pair in find_similar_pairs(texts, 4, 0.85) for doc_id in pair
    )
    counts_df = count_near_duplicates(
        make_documents_df(spark, texts), 4, 0.85, block_shingles=2000
    )
    assert sorted(counts_df.collect()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]
    assert sum(tile_counts) < 150


def test_small_groups_near_large_cluster_share_tiles(spark, monkeypatch):
    rng = random.Random(7)
    docs_compared = spark.sparkContext.accumulator(0)
    compare_tiles = jaccard._compare_tiles

    def compare_tiles_spy(tiles, members, entries, compare, result):
        def compare_spy(tile):
            docs_compared.add(len(tile.doc_ids))
            return compare(tile)

        return compare_tiles(tiles, members, entries, compare_spy, result)

    monkeypatch.setattr(jaccard, "_compare_tiles", compare_tiles_spy)
    original = make_random_text(rng, 150)
    variants = [
        mutate_text(rng, original, rng.choice([1, 2, 2, 3])) for _ in range(150)
    ]
    texts = [
        mutate_text(rng, text, rng.choice([0, 1, 1, 2, 3]))
        for text in variants * 2 + [original] * 150
    ]
    degrees = Counter(
        doc_id for pair in find_similar_pairs(texts, 4, 0.85) for doc_id in pair
    )
    result_df = jaccard.cluster_and_count_near_duplicates(
        make_documents_df(spark, texts), 4, 0.85
    )
    assert sorted(result_df.collect()) == [
        (*row, degrees[row[0]]) for row in brute_force_clusters(texts, 4, 0.85)
    ]
    assert 0 < docs_compared.value < 12 * len(texts)


def test_each_additional_prefix_ordering_prunes_candidates(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.sample(string.ascii_lowercase, 10)) for _ in range(80)]
    _, entries = index_shingles(make_documents_df(spark, texts), 1, Fraction(4, 5))
    tile = Tile([row.asDict() | {"block": 0, "copies": 1} for row in entries.collect()])
    doc_indices = np.arange(len(texts))
    has_overlap = np.array(
        [
            [prefix.overlaps(i, doc_indices) > 0 for i in doc_indices]
            for prefix in tile.prefixes
        ]
    )
    count_after_one, count_after_two, count_after_three = np.logical_and.accumulate(
        has_overlap
    ).sum(axis=(1, 2))
    assert count_after_one > count_after_two > count_after_three


def test_deduplication_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    docs = add_dirty_data(
        make_documents_df(spark, ["A b", None, "other", "a  B", None]), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (0, "A b"),
        (1, None),
        (2, "other"),
        (4, None),
    ]
    assert deduplicated_df.select("others", "component_id").distinct().collect() == [
        ("extra", "extra")
    ]


def test_empty_input_returns_no_clusters(spark):
    clusters_df = cluster_near_duplicates(make_documents_df(spark, []))
    assert (
        clusters_df.columns == ["doc_id", "n_shingles", "component_id"]
        and clusters_df.collect() == []
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(SettingError, match="threshold"):
        cluster_near_duplicates(make_documents_df(spark, []), threshold=0)
