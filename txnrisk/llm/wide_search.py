"""Count neighbours at Hamming radii too large for exact-key matching, using only DataFrame functions.

Tables are probed as in Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing", 2012. Two fingerprints within r bits differ by at most r / m bits in one of m blocks, so an entry is only
compared with entries whose key is within that distance. No pair is missed. Larger inputs use fewer, longer blocks,
which prune more pairs: at a radius of 16, nine blocks leave 47% of unrelated pairs to compare, and four leave 7%.

A long key has too many neighbouring keys to replicate its entries to each. Instead, the key's leading bits select
the posting list an entry is shuffled to, and the remaining bits select a cell within that list. Cells are looked
up after the lists are joined.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.operators.lookup import LookupTable
from txnrisk.session import get_shuffle_partitions
from txnrisk.sources.scratch import checkpoint

FINGERPRINT_BITS = 64
FIELDS = ("fingerprint", "witness", "documents", "first_id")
LEFT_LIST_KEY = ["table", "key", "list"]
RIGHT_LIST_KEY = ["table", "other_key", "other_list"]

# At a radius of 16, three blocks would need 15 times as many probes, into cells too sparse to fill a strip.
MIN_BLOCKS = 4
LIST_BITS = 4

# Lists exceed `LIST_SIZE` only as far as uniformly distributed entries require, so skewed buckets are still split.
LIST_SIZE = 1 << 15
MAX_LIST_SIZE = 1 << 18
PAIRS_PER_TASK = 1 << 28

# Entries compared with a candidate in one generated expression. Much larger values exceed the JVM's compilation limit.
STRIP_SIZE = 16


class BlockTable(NamedTuple):
    """A hash table keyed on consecutive `bits`, matching pairs that differ in at most `slack` of them."""

    bits: list[int]
    slack: int

    @property
    def list_bits(self) -> list[int]:
        """The bits that select an entry's posting list: the whole block if a key has few neighbours."""
        return self.bits if self.slack <= 1 else self.bits[:LIST_BITS]

    @property
    def cells(self) -> int:
        """The number of cells per posting list, determined by the remaining bits."""
        return 1 << (len(self.bits) - len(self.list_bits))

    @property
    def seat(self) -> Column:
        """A struct of a fingerprint's posting list `key` and its `cell` within that list."""
        cell = (
            f"int(shiftright(fingerprint, {self.list_bits[-1] + 1}) & {self.cells - 1})"
        )
        return F.expr(
            f"struct(fingerprint & {_bitmask_sql(self.list_bits)} AS key, {cell} AS cell)"
        )

    @property
    def flips(self) -> Column:
        """An array of the XOR masks that map a list key to each key it probes."""
        flipped_bits = (
            bits
            for count in range(self.slack + 1)
            for bits in combinations(self.list_bits, count)
        )
        return F.expr(f"array({', '.join(map(_bitmask_sql, flipped_bits))})")


def aggregate_neighbours(
    distinct_df: DataFrame, radius: int, list_size: int | None = None
) -> DataFrame:
    """Sum `documents` and take the minimum `first_id` over each (`fingerprint`, `witness`) and its neighbours.

    Two entries are neighbours if their fingerprint distance is at most `radius` and their fingerprint and witness
    distances sum to at most twice that. `list_size` does not affect the result; its default scales with the input.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise SettingError(
            f"the radius must lie between 0 and {FINGERPRINT_BITS - 1}, not {radius}"
        )
    num_entries = distinct_df.count()
    tables = _plan_block_tables(radius, num_entries)
    if list_size is None:
        list_size = min(LIST_SIZE + (num_entries >> LIST_BITS), MAX_LIST_SIZE)
    candidates_df = _explode_candidate_strips(
        _build_comparison_tiles(distinct_df, tables, list_size)
    )

    distance_sums = []
    document_counts = []
    first_ids = []
    for i in range(STRIP_SIZE):
        diff_bits = f"(fingerprint ^ fingerprint_{i})"
        distance = f"bit_count({diff_bits})"
        witness_distance = f"bit_count(witness ^ get(strip_witness, {i}))"
        distance_sums.append(f"{distance} + {witness_distance}")
        is_neighbour = f"{distance} <= {radius} AND {distance_sums[-1]} <= {2 * radius}"
        table_matches = (
            f"bit_count({diff_bits} & {_bitmask_sql(table.bits)}) <= {table.slack}"
            for table in tables
        )
        when_clauses = (
            f"WHEN {condition} THEN {table_index}"
            for table_index, condition in enumerate(table_matches)
        )
        # Count a pair only in the first table it matches, to avoid double counting.
        should_count = (
            f"{is_neighbour} AND CASE {' '.join(when_clauses)} ELSE -1 END = `table`"
        )
        document_counts.append(
            F.expr(f"if({should_count}, get(strip_documents, {i}), 0L)")
        )
        first_ids.append(F.expr(f"if({should_count}, get(strip_first_id, {i}), NULL)"))
    # This looser prefilter is small enough for the JVM to compile into the inner loop. Counts are exact without it.
    filtered_df = candidates_df.filter(
        f"({_any_within_radius_sql(radius)}) AND least({', '.join(distance_sums)}) <= {2 * radius}"
    )
    grouped = filtered_df.groupBy("fingerprint", "witness")
    total_documents = F.sum(reduce(operator.add, document_counts))
    min_first_id = F.min(F.least(*first_ids))
    return grouped.agg(
        total_documents.alias("documents"), min_first_id.alias("first_id")
    )


def _plan_block_tables(radius: int, num_entries: int = 0) -> list[BlockTable]:
    """Plan tables of about `num_entries` keys each, so that every pair within `radius` matches in at least one."""
    num_blocks = min(
        max(round(FINGERPRINT_BITS / math.log2(max(num_entries, 2))), MIN_BLOCKS),
        radius // 2 + 1,
    )
    block_bits = (
        [
            bit
            for bit in range(FINGERPRINT_BITS)
            if bit * num_blocks // FINGERPRINT_BITS == block
        ]
        for block in range(num_blocks)
    )
    return [
        BlockTable(bits, slack=(radius - block) // num_blocks)
        for block, bits in enumerate(block_bits)
    ]


def _build_comparison_tiles(
    distinct_df: DataFrame, tables: list[BlockTable], list_size: int
) -> DataFrame:
    """Return the candidate list pairs per `table` as `ones` and `others`, in both directions, with `cell_flips`."""
    locations = F.posexplode(F.array(*(table.seat for table in tables))).alias(
        "table", "seat"
    )
    keyed_df = distinct_df.select(*FIELDS, locations).select(
        "table", "seat.key", F.struct("seat.cell", *FIELDS).alias("entry")
    )
    buckets_df = checkpoint(
        keyed_df.groupBy("table", "key")
        .count()
        .withColumn("lists", F.ceil(F.col("count") / list_size))
    )
    members_df = LookupTable.of(buckets_df.filter("lists > 1"), ["table", "key"]).join(
        keyed_df, "left"
    )
    lists_df = checkpoint(
        _build_posting_lists(
            members_df.withColumn(
                "list", F.zeroifnull(F.pmod(F.xxhash64("entry"), "lists"))
            ),
            tables,
        )
    )

    list_pairs_df = checkpoint(_find_list_pairs(buckets_df, tables))
    num_pairs, num_lists = list_pairs_df.agg(
        F.zeroifnull(F.sum("pairs")), F.count_distinct(*RIGHT_LIST_KEY)
    ).first()
    num_partitions = max(
        min(math.ceil(num_pairs / PAIRS_PER_TASK), num_lists),
        get_shuffle_partitions(distinct_df.sparkSession),
    )
    left_df = (
        list_pairs_df.drop("pairs")
        .join(lists_df, LEFT_LIST_KEY)
        .repartition(num_partitions, *RIGHT_LIST_KEY)
    )
    right_df = lists_df.toDF(*RIGHT_LIST_KEY, "others").repartition(
        num_partitions, *RIGHT_LIST_KEY
    )
    is_same_list = (F.col("key") == F.col("other_key")) & (
        F.col("list") == F.col("other_list")
    )
    forward = F.struct("ones", "others")
    reverse = F.struct(F.col("others").alias("ones"), F.col("ones").alias("others"))
    directions = F.when(is_same_list, F.array(forward)).otherwise(
        F.array(forward, reverse)
    )
    return left_df.join(right_df.hint("merge"), RIGHT_LIST_KEY).select(
        "table", "cell_flips", F.inline(directions)
    )


def _build_posting_lists(members_df: DataFrame, tables: list[BlockTable]) -> DataFrame:
    """Collect each posting list into `ones`: one array per field, sorted by cell, with cell offsets in `bounds`."""
    lists_df = members_df.groupBy(*LEFT_LIST_KEY).agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    cells = F.col("entries.cell")
    cell_deltas = F.zip_with(
        F.array_append(cells, _cell_count_column(tables)),
        F.array_prepend(cells, -1),
        lambda curr, prev: curr - prev,
    )
    bounds = F.flatten(
        F.transform(cell_deltas, lambda count, i: F.array_repeat(i, count))
    )
    field_arrays = (F.col("entries")[name].alias(name) for name in FIELDS)
    return lists_df.select(
        *LEFT_LIST_KEY, F.struct(*field_arrays, bounds.alias("bounds")).alias("ones")
    )


def _find_list_pairs(buckets_df: DataFrame, tables: list[BlockTable]) -> DataFrame:
    """Return each candidate list pair's keys, cell XOR masks (`cell_flips`) and estimated comparisons (`pairs`)."""
    list_ids = F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("list")
    list_keys_df = buckets_df.select(
        "table", "key", list_ids, (F.col("count") / F.col("lists")).alias("size")
    )
    probes_df = list_keys_df.withColumn(
        "flip", F.explode(F.array(*(table.flips for table in tables))[F.col("table")])
    )
    probes_df = probes_df.withColumn(
        "other_key", F.col("key").bitwiseXOR(F.col("flip"))
    )
    matched_df = probes_df.join(
        list_keys_df.toDF(*RIGHT_LIST_KEY, "other_size"), ["table", "other_key"]
    )
    # Keep one direction per pair, chosen by a symmetric hash so that the join load is balanced across lists.
    tie_breaker = "xxhash64(key & other_key, flip, list + other_list) < 0"
    unique_pairs_df = matched_df.filter(
        f"flip = 0 AND list = other_list OR if(flip = 0, list < other_list, key < other_key) = ({tie_breaker})"
    )

    max_cell_distance = F.lit([table.slack for table in tables])[
        F.col("table")
    ] - F.bit_count("flip")
    cell_flips = F.filter(
        F.sequence(F.lit(0), _cell_count_column(tables) - 1),
        lambda mask: F.bit_count(mask) <= max_cell_distance,
    )
    estimated_pairs = (
        F.col("size")
        * F.col("other_size")
        * F.size("cell_flips")
        / _cell_count_column(tables)
    )
    unique_pairs_df = unique_pairs_df.withColumn("cell_flips", cell_flips)
    return unique_pairs_df.select(
        *LEFT_LIST_KEY,
        "other_key",
        "other_list",
        "cell_flips",
        estimated_pairs.alias("pairs"),
    )


def _explode_candidate_strips(tiles_df: DataFrame) -> DataFrame:
    """Split the cells of `ones` into strips and pair each with every entry in the cells of `others` that it probes.

    Each row holds one candidate's `fingerprint` and `witness` and one strip: an array of length `filled` per field.
    The strip's fingerprints are also unpacked into numbered columns, so the inner loop operates on scalars.
    """
    cells_df = tiles_df.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.size("ones.bounds") - 2))
    )
    cells_df = cells_df.selectExpr(
        "*", "ones.bounds[cell] AS low", "ones.bounds[cell + 1] AS high"
    ).filter("low < high")
    strips_df = cells_df.withColumn(
        "start", F.explode(F.sequence("low", F.col("high") - 1, F.lit(STRIP_SIZE)))
    )
    strips_df = strips_df.withColumn(
        "filled", F.least(F.col("high") - F.col("start"), F.lit(STRIP_SIZE))
    )
    strip_cols = (
        F.slice(f"ones.{name}", F.col("start") + 1, F.col("filled")).alias(
            f"strip_{name}"
        )
        for name in FIELDS
    )
    candidate_cols = (
        F.col("others.fingerprint").alias("fingerprints"),
        F.col("others.witness").alias("witnesses"),
    )
    fingerprint_cols = {
        f"fingerprint_{i}": F.zeroifnull(F.get("strip_fingerprint", i))
        for i in range(STRIP_SIZE)
    }
    strips_df = strips_df.select(
        "table",
        "cell",
        "cell_flips",
        "filled",
        "others.bounds",
        *candidate_cols,
        *strip_cols,
    )

    candidates_df = strips_df.withColumns(fingerprint_cols).withColumn(
        "flip", F.explode("cell_flips")
    )
    low, high = (
        F.zeroifnull(F.get("bounds", F.expr(index_sql)))
        for index_sql in ("cell ^ flip", "(cell ^ flip) + 1")
    )
    candidates_df = candidates_df.withColumns({"low": low, "high": high}).filter(
        "low < high"
    )
    candidates_df = candidates_df.selectExpr(
        "*",
        "posexplode(slice(fingerprints, low + 1, high - low)) AS (place, fingerprint)",
    )
    return candidates_df.selectExpr("*", "get(witnesses, low + place) AS witness")


def _any_within_radius_sql(radius: int, start: int = 0) -> str:
    """Build a SQL predicate for whether `fingerprint` may be within `radius` of a strip entry from `start` onwards.

    Empty quarters of the strip are skipped.
    """
    end = start + STRIP_SIZE // 4
    distances = ", ".join(
        f"bit_count(fingerprint ^ fingerprint_{i})" for i in range(start, end)
    )
    within_radius = f"least({distances}) <= {radius}"
    return (
        within_radius
        if end == STRIP_SIZE
        else f"{within_radius} OR filled > {end} AND ({_any_within_radius_sql(radius, end)})"
    )


def _cell_count_column(tables: list[BlockTable]) -> Column:
    return F.lit([table.cells for table in tables])[F.col("table")]


def _bitmask_sql(bits: Iterable[int]) -> str:
    return (
        f"({int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)}L)"
    )
