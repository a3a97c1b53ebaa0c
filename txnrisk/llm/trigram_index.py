"""Inverted trigram index for finding the candidate documents that may match a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012, and implemented with DataFrame
functions only. The index and queries are lowercased to support both case-sensitive and case-insensitive patterns.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern that expands to more strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 12


class Clause(NamedTuple):
    """An AND (if `needs_all`) or OR of terms. Each term is a trigram or a nested clause."""

    needs_all: bool
    terms: frozenset


type TrigramQuery = Clause | str
MATCH_ALL = Clause(True, frozenset())

# The exact strings a subpattern can match (None if unknown or too many), and the query any matching text satisfies.
type _Facts = tuple[set[str] | None, TrigramQuery]
_UNKNOWN = (None, MATCH_ALL)


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the postings for every byte trigram, with columns `trigram`, `block` and `documents` (a bitmap).

    Each row covers 64 ids starting at 64 * `block`, so frequent trigrams do not cause skew. Filters on
    `trigram` are pushed down below the shuffle, so a single search only pays for the postings it needs.
    """
    valid_docs = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= 3)
    )
    lowercased = valid_docs.select(
        F.col("doc_id").cast("bigint"), F.lower("text").cast("binary").alias("bytes")
    )
    positions = lowercased.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("bytes") - 2))
    )
    trigram = F.substring("bytes", F.col("place"), 3).cast("string")
    doc_bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    blocks = positions.groupBy(
        trigram.alias("trigram"), F.shiftright("doc_id", 6).alias("block")
    )
    return blocks.agg(F.bit_or(doc_bit).alias("documents"))


def find_candidates(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return `doc_id` and `passed` (the matching query names) for documents that match at least one query."""
    trigrams = sorted(
        {trigram for query in queries.values() for trigram in trigrams_in(query)}
    )
    bitmaps = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))
    blocks = (
        postings.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(bitmaps.alias("bitmaps"))
    )
    results = [
        F.struct(F.lit(name).alias("name"), _query_to_bitmap(query).alias("bits"))
        for name, query in queries.items()
    ]
    slots = blocks.select("block", F.array(*results).alias("answers"))
    slots = slots.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(63))))
    passed = F.filter("answers", lambda result: F.bit_get(result["bits"], "slot") == 1)[
        "name"
    ]
    candidates = slots.select(
        (F.shiftleft("block", 6) + F.col("slot")).alias("doc_id"),
        passed.alias("passed"),
    )
    return candidates.filter(F.size("passed") > 0)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that every text matching the pattern satisfies, or MATCH_ALL if no trigram is required."""
    return _analyze_concatenation(regex_syntax.parse(pattern))[1]


def trigrams_in(query: TrigramQuery) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _query_to_bitmap(query: TrigramQuery) -> Column:
    if isinstance(query, str):
        return F.zeroifnull(F.try_element_at("bitmaps", F.lit(query)))
    terms = map(_query_to_bitmap, query.terms)
    return reduce(
        lambda left, right: (
            left.bitwiseAND(right) if query.needs_all else left.bitwiseOR(right)
        ),
        terms,
    )


def _all_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else Clause(True, terms)


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else Clause(False, terms)


def _literals_to_query(literals: set[str]) -> TrigramQuery:
    minimal_literals = [
        literal
        for literal in literals
        if not any(other in literal for other in literals - {literal})
    ]
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in minimal_literals
    )


def _analyze_concatenation(nodes: Iterable[tuple]) -> _Facts:
    """Expand runs of consecutive nodes into exact strings, up to MAX_EXACT_STRINGS, and AND the runs' queries."""
    required, run_strings, is_exact = [], {""}, True
    for exact_strings, query in (
        facts for node in nodes for facts in _analyze_regex_node(*node)
    ):
        if (
            exact_strings is not None
            and len(run_strings) * len(exact_strings) <= MAX_EXACT_STRINGS
        ):
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in exact_strings
            }
        else:
            required += [_literals_to_query(run_strings), query]
            run_strings, is_exact = exact_strings or {""}, False
    return run_strings if is_exact else None, _all_of(
        [*required, _literals_to_query(run_strings)]
    )


def _analyze_regex_node(opcode: object, argument: object) -> list[_Facts]:
    match str(opcode), argument:
        case "LITERAL", code if code < 128:
            return [({chr(code).lower()}, MATCH_ALL)]
        case "RANGE", (low, high) if high < 128:
            return [({chr(code).lower() for code in range(low, high + 1)}, MATCH_ALL)]
        case "IN", members:
            return [
                _analyze_alternation(
                    [_analyze_concatenation([member]) for member in members]
                )
            ]
        case "BRANCH", (_, branches):
            return [
                _analyze_alternation(
                    [_analyze_concatenation(branch) for branch in branches]
                )
            ]
        case ("SUBPATTERN", (*_, inner)) | ("ATOMIC_GROUP", inner):
            return [_analyze_concatenation(inner)]
        case (
            ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"),
            (min_repeats, max_repeats, inner),
        ):
            if (min_repeats, max_repeats) == (0, 1):
                return [
                    _analyze_alternation(
                        [_analyze_concatenation(inner), _analyze_concatenation([])]
                    )
                ]
            required = [_analyze_concatenation(inner)] * min(min_repeats, 3)
            return (
                required
                if max_repeats == len(required)
                else [*required, _UNKNOWN, *required]
            )
        case (("AT" | "ASSERT" | "ASSERT_NOT"), _):
            return []
    return [_UNKNOWN]


def _analyze_alternation(branches: list[_Facts]) -> _Facts:
    exact_sets, queries = zip(*branches)
    is_exact = (
        None not in exact_sets and len(set().union(*exact_sets)) <= MAX_EXACT_STRINGS
    )
    return set().union(*exact_sets) if is_exact else None, _any_of(queries)
