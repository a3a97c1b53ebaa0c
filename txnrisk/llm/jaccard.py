"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

The join uses prefix filtering with multiple global orderings (Rong et al., "Efficient and scalable
processing of string similarity join", 2013). Prefixes under the first ordering generate candidates, and
a candidate is verified only if its prefixes also overlap under every other ordering.

Candidate pairs are never shuffled. Similar documents form a candidate group (`family`), which is split
into blocks of bounded size, and a task compares one pair of blocks (a tile) at a time. Small blocks with
the same candidates are combined into a pack, which is treated as one block. Pairs that are already
connected are skipped, both within and across tiles, so a group of n near-duplicates costs about n
comparisons and no cluster is ever split.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.llm.components import connected_components
from txnrisk.llm.corpus import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    select_document_texts,
)
from txnrisk.llm.shingle_index import index_shingles
from txnrisk.llm.shingle_tiles import (
    Tile,
    common_core,
    link_counts,
    shared_tokens,
    spanning_links,
)
from txnrisk.operators.lookup import LookupTable
from txnrisk.sources.scratch import checkpoint, write_scratch_table

BLOCK_SHINGLES = 1 << 15

# Number of blocks in a candidate group that share one parent block.
FAN_IN = 16

# Sentinel cluster id for documents that cannot match each other. No real cluster has this minimum id.
LONERS = 2**63 - 1


class ShingleIndex(NamedTuple):
    """Document `sizes`, distinct shingle sets (`entries`), exact duplicates (`copies`) and candidate groups (`families`)."""

    sizes: DataFrame
    entries: DataFrame
    copies: DataFrame
    families: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its cluster) for each document.

    Text is split on ASCII whitespace and A to Z are lowercased. A document's shingle set is its distinct
    n-grams of `shingle_words` words, or a single shingle of all its words if it has fewer. Two documents
    match when their Jaccard similarity is greater than or equal to `threshold`, and clusters are the
    connected components of those matches. `block_shingles` sets the block size and does not affect results.

    A null, empty or blank text has no shingles and forms a singleton cluster. Texts are never truncated.
    Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty
    input returns no rows.
    """
    ratio = _validate_and_convert_threshold(shingle_words, threshold)
    return _compute_clusters(
        _index(select_document_texts(docs), shingle_words, ratio), ratio, block_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each cluster from `cluster_near_duplicates`, with all its columns."""
    texts = select_document_texts(docs, pack_passthrough_columns(docs))
    ratio = _validate_and_convert_threshold(shingle_words, threshold)
    clusters = _compute_clusters(
        _index(texts.drop("others"), shingle_words, ratio), ratio, BLOCK_SHINGLES
    )
    duplicates = LookupTable.of(
        clusters.filter("doc_id != component_id").select("doc_id"), ["doc_id"]
    )
    return restore_passthrough_columns(duplicates.join(texts, "left_anti"), docs)


def count_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each `doc_id` with `n_links`, its number of direct matches as defined in `cluster_near_duplicates`.

    Exact duplicates are counted without being compared, as are near-duplicates in a large candidate group
    that are guaranteed to match each other. All other candidate pairs are compared in tiles.
    """
    ratio = _validate_and_convert_threshold(shingle_words, threshold)
    return _compute_link_counts(
        _index(select_document_texts(docs), shingle_words, ratio), ratio, block_shingles
    )


def cluster_and_count_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Combine the results of `cluster_near_duplicates` and `count_near_duplicates`, indexing shingles only once."""
    ratio = _validate_and_convert_threshold(shingle_words, threshold)
    index = _index(select_document_texts(docs), shingle_words, ratio)
    # A checkpoint would propagate Spark's size estimate, which the joins in each pass have hugely inflated.
    clusters = write_scratch_table(_compute_clusters(index, ratio, block_shingles))
    # Documents in singleton clusters have no matches to count.
    matched_ids = clusters.filter("doc_id != component_id").select(
        F.explode(F.array("doc_id", "component_id"))
    )
    families = checkpoint(
        index.families.join(matched_ids.toDF("doc_id").distinct(), "doc_id")
    )
    return clusters.join(
        _compute_link_counts(index._replace(families=families), ratio, block_shingles),
        "doc_id",
    )


def _index(texts: DataFrame, shingle_words: int, ratio: Fraction) -> ShingleIndex:
    sizes, entries = index_shingles(texts, shingle_words, ratio)
    entries, exact_duplicates = _split_exact_duplicates(entries)
    return ShingleIndex(
        sizes, entries, exact_duplicates, _assign_candidate_groups(entries)
    )


def _compute_link_counts(
    index: ShingleIndex, ratio: Fraction, block_shingles: int
) -> DataFrame:
    sizes, entries, exact_duplicates, families = index
    cliques = _find_cliques(_assign_blocks(families, block_shingles), entries, ratio)
    known_clusters = cliques.filter("doc_id != component_id").select(
        "doc_id", "component_id"
    )
    members = _assign_blocks(
        _regroup_by_cluster(families, known_clusters, ratio), block_shingles
    )
    tiles = _build_cross_cluster_tiles(members, entries, ratio, block_shingles)
    partial_counts = _compare_tiles(
        tiles, members, entries, partial(link_counts, ratio), "n_links"
    )
    partial_counts = partial_counts.union(cliques.select("doc_id", "n_links"))

    duplicate_counts = entries.select("doc_id", F.col("copies") - 1)
    totals = checkpoint(
        partial_counts.union(duplicate_counts)
        .groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    duplicate_totals = (
        LookupTable.of(totals.toDF("original", "n_links"), ["original"])
        .join(exact_duplicates)
        .drop("original")
    )
    return (
        sizes.select("doc_id")
        .join(totals.union(duplicate_totals), "doc_id", "left")
        .fillna({"n_links": 0})
    )


def _find_cliques(
    members: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find a clique in each multi-block candidate group, returning `doc_id`, `component_id` and in-clique `n_links`.

    Two sets containing a and b of the c tokens in a core set share at least a + b - c tokens. They match at
    threshold t if each contributes half the required overlap: 2 * ((1 + t) * a - t * size) >= (1 + t) * c.
    The bound is valid for any core. Most documents satisfy it when the core is the tokens that occur in the
    majority of the documents in the group's first block.
    """
    large_groups = members.filter("blocks > 1").join(
        entries.select("doc_id", "copies", "tokens"), "doc_id"
    )
    first_blocks = (
        large_groups.filter("block = parent_block")
        .groupBy("family")
        .agg(F.collect_list("tokens").alias("sets"))
    )
    cores = first_blocks.select(
        "family", F.arrow_udf(common_core, "binary")("sets").alias("core")
    )
    core_overlap = F.arrow_udf(shared_tokens, "bigint")("tokens", "core")
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator
    core_size = F.floor(F.length("core") / np.dtype(np.int64).itemsize)
    is_in_clique = (
        2 * (overlap_weight * core_overlap - size_weight * F.col("size"))
        >= overlap_weight * core_size
    )
    clique_members = (
        LookupTable.of(cores, ["family"])
        .join(large_groups, key_source=members)
        .filter(is_in_clique)
    )
    clique_members = checkpoint(clique_members.select("doc_id", "family", "copies"))
    totals = clique_members.groupBy("family").agg(
        F.min("doc_id").alias("component_id"), F.sum("copies").alias("documents")
    )
    n_links = (F.col("documents") - F.col("copies")).alias("n_links")
    return (
        LookupTable.of(totals, ["family"])
        .join(clique_members)
        .select("doc_id", "component_id", n_links)
    )


def _compute_clusters(
    index: ShingleIndex, ratio: Fraction, block_shingles: int
) -> DataFrame:
    sizes, entries, exact_duplicates, families = index

    def find_links(tiles: DataFrame, members: DataFrame) -> DataFrame:
        return _compare_tiles(
            tiles, members, entries, partial(spanning_links, ratio), "linked_id"
        )

    # Comparing each block with its parent is enough to connect the near-duplicates in a candidate group.
    members = _assign_blocks(families, block_shingles).withColumn(
        "known_class", F.lit(None)
    )
    known_clusters = connected_components(
        find_links(_build_tree_tiles(members), members)
    )

    # Then compare all remaining candidates across the clusters found so far.
    members = _assign_blocks(
        _regroup_by_cluster(families, known_clusters, ratio), block_shingles
    )
    cross_links = find_links(
        _build_cross_cluster_tiles(members, entries, ratio, block_shingles), members
    )
    clusters = sizes.join(
        connected_components(known_clusters.union(cross_links).union(exact_duplicates)),
        "doc_id",
        "left",
    )
    return clusters.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _validate_and_convert_threshold(shingle_words: int, threshold: float) -> Fraction:
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if shingle_words < 1 or not 0 < ratio <= 1:
        raise SettingError(
            "shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    return ratio


def _split_exact_duplicates(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id entry per shingle set with its `copies` count, and a mapping from its duplicates to it."""
    groups = entries.filter("own = 0").groupBy("set_id", "own")
    duplicate_sets = groups.agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = (
        LookupTable.of(duplicate_sets, ["set_id", "own"])
        .join(entries, "left")
        .fillna({"copies": 1})
    )
    is_duplicate = F.coalesce(F.col("doc_id") != F.col("original"), F.lit(False))
    return joined.filter(~is_duplicate), joined.filter(is_duplicate).select(
        "doc_id", "original"
    )


def _assign_candidate_groups(entries: DataFrame) -> DataFrame:
    """Return `doc_id`, `size`, `own` and candidate group (`family`) for documents that share a prefix token.

    Each token's representative is its document with the fewest unique shingles (`own`), the most likely
    original. A document is assigned to the representative of the largest number of its prefix tokens.
    """
    postings = entries.select(
        "doc_id", "size", "own", F.explode("prefix").alias("token")
    )
    representative = F.min(F.struct("own", "doc_id"))["doc_id"]
    representatives = (
        postings.groupBy("token")
        .agg(representative.alias("family"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    votes = (
        LookupTable.of(representatives, ["token"])
        .join(postings)
        .groupBy("doc_id", "size", "own", "family")
        .count()
    )
    top_group = F.max(F.struct("count", "family"))["family"]
    return checkpoint(
        votes.groupBy("doc_id", "size", "own").agg(top_group.alias("family"))
    )


def _regroup_by_cluster(
    families: DataFrame, clusters: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add `known_class`, a cluster that needs no internal comparisons, and regroup so no group spans clusters.

    It is null for an unmatched document, unless that document has too many unique shingles to match one of
    equal size. The smaller of two such documents always misses the threshold, so they share the `LONERS` id.
    """
    assignments = clusters.union(
        clusters.select("component_id", "component_id").distinct()
    )
    max_unique_ratio = (1 - threshold) / (1 + threshold)
    exceeds_unique_limit = (
        F.col("own") * max_unique_ratio.denominator
        > F.col("size") * max_unique_ratio.numerator
    )
    known_cluster = F.coalesce("component_id", F.when(exceeds_unique_limit, LONERS))
    group_id = F.when(
        F.isnotnull("component_id"), F.xxhash64("component_id")
    ).otherwise(F.xxhash64("family", exceeds_unique_limit))
    joined = families.join(assignments, "doc_id", "left")
    return write_scratch_table(
        joined.withColumns({"known_class": known_cluster, "family": group_id})
    )


def _assign_blocks(families: DataFrame, block_shingles: int) -> DataFrame:
    """Add `block` by hash-partitioning large groups, and `parent_block`, which arranges a group's blocks in a tree."""
    block_counts = (
        families.groupBy("family")
        .agg(F.ceil(F.sum("size") / block_shingles).alias("blocks"))
        .filter("blocks > 1")
    )
    block_index = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1)))
    block_columns = {
        "block": F.xxhash64("family", block_index),
        "parent_block": F.xxhash64("family", F.floor(block_index / FAN_IN)),
    }
    return checkpoint(
        LookupTable.of(block_counts, ["family"])
        .join(families, "left")
        .withColumns(block_columns)
    )


def _build_tree_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each block and its parent."""
    directions = (("block", "parent_block"), ("parent_block", "block"))
    pairs = [
        F.struct(F.col(src).alias("block"), F.col(dst).alias("other_pack"))
        for src, dst in directions
    ]
    return _build_tiles(
        members.select(F.inline(F.array(*pairs))).withColumn("pack", F.col("block"))
    )


def _build_cross_cluster_tiles(
    members: DataFrame, entries: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Pair each block with the packs that have one of its prefix tokens in another cluster and pass the size filter.

    A block without a known cluster is also paired with its own pack.
    """
    candidates = _find_cross_cluster_candidates(members, entries, threshold)
    packs = _pack_small_blocks(members, candidates, block_shingles)
    blocks = write_scratch_table(
        candidates.join(packs.select("block", "pack").hint("merge"), "block")
    )
    is_single_cluster = F.every(F.isnotnull("known_class")) & (
        F.min("known_class") == F.max("known_class")
    )
    pack_stats = blocks.groupBy("token", F.col("pack").alias("other_pack")).agg(
        F.when(is_single_cluster, F.min("known_class")).alias("other_class"),
        F.every("is_main").alias("other_is_main"),
        F.min("least").alias("other_least"),
        F.max("reach").alias("other_reach"),
    )

    # Join each token's largest cluster only to the other clusters, to avoid joining it with itself.
    join_flag = F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("is_main"))))
    pairs = blocks.withColumn("other_is_main", join_flag).join(
        pack_stats.hint("merge"), ["token", "other_is_main"]
    )
    pairs = pairs.filter(
        "coalesce(known_class != other_class, true) AND least <= other_reach AND other_least <= reach"
    )
    self_pairs = packs.filter(F.isnull("known_class")).select("block", "pack", "pack")
    return _build_tiles(pairs.select("block", "pack", "other_pack").union(self_pairs))


def _find_cross_cluster_candidates(
    members: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a row per `block` and prefix `token`, for tokens in multiple blocks not all in one known cluster.

    `holders` is the token's block count, and `is_main` marks blocks in its largest known cluster. Among the
    block's documents with that token, `least` is the minimum size and `reach` the maximum size of a match.
    A match at t requires (1 + t) * overlap >= t * (size + other size), and unique shingles never overlap.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = F.expr(
        f"({numerator + denominator} * (size - own)) div {numerator} - size"
    )
    postings = (
        entries.select("doc_id", "prefix")
        .join(members, "doc_id")
        .withColumn("token", F.explode("prefix"))
    )
    token_blocks = postings.groupBy("token", "block", "known_class")
    token_blocks = write_scratch_table(
        token_blocks.agg(
            F.min("size").alias("least"), F.max(max_match_size).alias("reach")
        )
    )

    block_counts = token_blocks.groupBy("token", "known_class").count()
    largest_cluster = F.max(
        F.struct(F.col("known_class").isNotNull(), "count", "known_class")
    )["known_class"]
    token_stats = block_counts.groupBy("token").agg(
        largest_cluster.alias("main_class"),
        F.sum("count").alias("holders"),
        ((F.count("*") > 1) | (F.count("known_class") == 0)).alias("disputed"),
    )
    candidates = LookupTable.of(
        token_stats.filter("disputed AND holders > 1").drop("disputed"), ["token"]
    ).join(token_blocks)
    return checkpoint(
        candidates.withColumn(
            "is_main", F.expr("coalesce(known_class = main_class, false)")
        )
    )


def _pack_small_blocks(
    members: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Return each `block` with its `known_class` and `pack`.

    Blocks that are at most half full are grouped by their most widely shared token. Their candidates are
    then shuffled once per pack, rather than once for each of the many small blocks that overlap a large group.
    """
    token_frequencies = candidates.select(
        "block", "known_class", F.struct("holders", "token").alias("held")
    )
    block_rows = members.select("block", "known_class", "size").unionByName(
        token_frequencies, allowMissingColumns=True
    )
    blocks = block_rows.groupBy("block", "known_class").agg(
        F.sum("size").alias("size"), F.max("held").alias("held")
    )
    is_packable = F.isnotnull("held") & (2 * F.col("size") <= block_shingles)
    packing_key = F.when(
        is_packable, F.xxhash64("held.token", F.col("known_class").eqNullSafe(LONERS))
    )
    blocks = checkpoint(blocks.withColumn("hub", F.coalesce(packing_key, "block")))
    pack_counts = blocks.groupBy("hub").agg(
        F.ceil(F.sum("size") / block_shingles).alias("packs")
    )
    pack_id = F.xxhash64("hub", F.pmod("block", "packs")).alias("pack")
    return write_scratch_table(
        blocks.join(pack_counts.hint("merge"), "hub").select(
            "block", "known_class", pack_id
        )
    )


def _build_tiles(pairs: DataFrame) -> DataFrame:
    """Group (`block`, `pack`, `other_pack`) rows into one `tile` per pair of packs, listing its `blocks`.

    A match adds both of its blocks to the tile, so tiles missing one of their packs have no matches and are dropped.
    """
    tile_key = F.array_distinct(F.sort_array(F.array("pack", "other_pack"))).alias(
        "tile"
    )
    tiles = pairs.groupBy(tile_key).agg(
        F.collect_set(F.struct("block", "pack")).alias("blocks")
    )
    return tiles.filter(F.size(F.array_distinct("blocks.pack")) == F.size("tile"))


def _compare_tiles(
    tiles: DataFrame,
    members: DataFrame,
    entries: DataFrame,
    compare: Callable[[Tile], list[tuple]],
    result: str,
) -> DataFrame:
    """Group shingle sets by tile and apply `compare`, which returns rows of `doc_id` and the `result` column."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for sets in batch["sets"]
                if len(sets) > 1
                for row in compare(Tile(sets.as_py()))
            ]
            yield pa.record_batch(
                list(np.array(rows, np.int64).reshape(-1, 2).T), ["doc_id", result]
            )

    documents = members.select(
        "block", "doc_id", F.coalesce("known_class", "doc_id").alias("known_class")
    )
    tile_entries = (
        tiles.select("tile", F.inline("blocks"))
        .join(documents, "block")
        .join(entries, "doc_id")
    )
    entry = F.struct(
        "doc_id",
        F.col("pack").alias("block"),
        "known_class",
        "copies",
        "size",
        "tokens",
        "marks",
    )
    sets = F.collect_list(entry).alias("sets")
    return (
        tile_entries.groupBy("tile")
        .agg(sets)
        .select("sets")
        .mapInArrow(compare_batches, f"doc_id bigint, {result} bigint")
    )
