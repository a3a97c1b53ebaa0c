"""SimHash fingerprinting and near-duplicate search, using only DataFrame functions.

Both follow Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.llm.corpus import WHITESPACE_CHARS, select_document_texts
from txnrisk.llm.wide_search import FINGERPRINT_BITS, aggregate_neighbours
from txnrisk.operators.lookup import LookupTable
from txnrisk.sources.scratch import checkpoint

MAX_TERM_WEIGHT = 16

# Texts with a Jaccard similarity of 0.8 differ by 9.7 bits on average, and by at most 16 bits in 99% of cases.
NEAR_DUPLICATE_RADIUS = 16

LIST_SIZE = 1 << 14

# Number of probe fingerprints in a list that share one copy of the candidate array.
PROBES_PER_STRIP = 256


def fingerprint_documents(
    docs: DataFrame, term_words: int = 5, salt: int | None = None
) -> DataFrame:
    """Return each document's `doc_id` and `fingerprint`, a 64-bit SimHash of its full lowercased text.

    Terms are shingles of `term_words` words; a shorter text forms a single term. Each occurrence votes for
    the set bits of its hash and against the unset bits, weighted by mean word length because longer words
    are more informative. A bit is set if its net vote is positive; a tie leaves it unset. Each `salt`
    produces an independent set of fingerprints.

    Null, empty or blank texts get fingerprint 0. Rows with a null id are dropped, rows are deduplicated
    by id, other columns are ignored, and empty input returns no rows.
    """
    if term_words < 1:
        raise SettingError(f"term_words must be at least 1, not {term_words}")
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(f"[^{WHITESPACE_CHARS}]+"), 0
    )
    tokenized = select_document_texts(docs).select("doc_id", words.alias("words"))
    last_start = F.greatest(F.size("words") - term_words, F.lit(0))
    starts = tokenized.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    term = [F.get("words", F.col("start") + offset) for offset in range(term_words)]
    term_bytes = sum(F.zeroifnull(F.octet_length(word)) for word in term)
    weight = F.least(F.ceil(term_bytes / term_words), F.lit(MAX_TERM_WEIGHT))
    term_hash = F.xxhash64(*term) if salt is None else F.xxhash64(*term, F.lit(salt))
    terms = starts.select("doc_id", term_hash.alias("hash"), weight.alias("weight"))

    # Each sum packs the positive votes for two bit positions into its low and high halves.
    half = FINGERPRINT_BITS // 2
    packed_sums = [
        f"sum((shiftrightunsigned(hash, {bit}) & {1 << half | 1}L) * weight) as for_{bit}"
        for bit in range(half)
    ]
    votes = terms.groupBy("doc_id").agg(
        F.sum("weight").alias("total"), *map(F.expr, packed_sums)
    )
    positive_votes = [f"(for_{bit} & {(1 << half) - 1}L)" for bit in range(half)]
    positive_votes += [f"shiftright(for_{bit}, {half})" for bit in range(half)]
    fingerprint_sql = " | ".join(
        f"shiftleft(bigint(2 * {vote} > total), {bit})"
        for bit, vote in enumerate(positive_votes)
    )
    return votes.select("doc_id", F.expr(fingerprint_sql).alias("fingerprint"))


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    left, right = (
        F.col(value) if isinstance(value, str) else value for value in (left, right)
    )
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_fingerprint_neighbours(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Return all pairs of distinct fingerprints within `radius` bits, as `fingerprint` and a `neighbours` array.

    Each neighbour holds its `fingerprint`, the number of `documents` that share it, and their minimum id,
    `first_id`. A fingerprint may span several rows, which together list each neighbour exactly once.

    The bits are split into `blocks` blocks, of which neighbours differ in at most `radius`. Each combination
    of `blocks - radius` blocks keys one hash table. Fingerprints are deduplicated first, and buckets larger
    than `list_size` are split into lists that are compared pairwise across tasks. Rows with nulls are ignored.
    """
    pairs = _find_pairs_within_radius(
        _group_identical_fingerprints(_drop_null_fingerprints(fingerprints)),
        radius,
        blocks,
        list_size,
    )
    return pairs.select("one.fingerprint", F.array("other").alias("neighbours"))


def with_neighbour_counts(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `n_near` (other documents within the radius) and `first_near_id` (minimum id).

    A 3-bit radius matches little beyond exact duplicates. `with_near_duplicate_counts` also finds edited copies.
    """
    valid_fingerprints = _drop_null_fingerprints(fingerprints)
    distinct = _group_identical_fingerprints(valid_fingerprints)
    pairs = _find_pairs_within_radius(distinct, radius, blocks, LIST_SIZE)
    neighbour_groups = distinct.union(
        pairs.select("one.fingerprint", "other.documents", "other.first_id")
    ).groupBy("fingerprint")
    return _join_neighbour_counts(
        valid_fingerprints,
        neighbour_groups.agg(
            F.sum("documents").alias("documents"), F.min("first_id").alias("first_id")
        ),
    )


def with_near_duplicate_counts(
    fingerprints: DataFrame,
    verification_fingerprints: DataFrame,
    radius: int = NEAR_DUPLICATE_RADIUS,
) -> DataFrame:
    """Like `with_neighbour_counts`, with a radius wide enough to match texts that share 80% of their terms.

    One in 26,000 unrelated pairs falls within 16 bits by chance. To filter these out, `verification_fingerprints` covers
    the same documents with a different salt, and the mean of a pair's two distances must also be within the radius.

    At 16 bits, blocking still leaves 7% of all pairs in a large table as candidates, so the number of comparisons
    is quadratic in the number of distinct texts. Comparisons are distributed across many tasks, each of which
    counts its neighbours locally.
    """
    paired_fingerprints = checkpoint(
        _drop_null_fingerprints(fingerprints).join(
            _drop_null_fingerprints(verification_fingerprints).toDF(
                "doc_id", "witness"
            ),
            "doc_id",
        )
    )
    return _join_neighbour_counts(
        paired_fingerprints,
        aggregate_neighbours(
            _group_identical_fingerprints(paired_fingerprints), radius
        ),
    ).drop("witness")


def _drop_null_fingerprints(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.select("doc_id", "fingerprint").dropna()


def _group_identical_fingerprints(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.groupBy(*fingerprints.drop("doc_id").columns)
    return checkpoint(
        groups.agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
    )


def _join_neighbour_counts(fingerprints: DataFrame, totals: DataFrame) -> DataFrame:
    join_keys = fingerprints.drop("doc_id").columns
    neighbour_counts = totals.select(
        *join_keys,
        (F.col("documents") - 1).alias("n_near"),
        F.col("first_id").alias("first_near_id"),
    )
    joined = LookupTable.of(neighbour_counts.filter("n_near > 0"), join_keys).join(
        fingerprints, "left"
    )
    return joined.withColumns(
        {
            "n_near": F.zeroifnull("n_near"),
            "first_near_id": F.coalesce("first_near_id", "doc_id"),
        }
    )


def _find_pairs_within_radius(
    distinct: DataFrame, radius: int, blocks: int, list_size: int
) -> DataFrame:
    """Return all row pairs within the Hamming radius as structs `one` and `other`, once in each direction."""
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise SettingError(
            f"blocks must lie between radius + 1 and {FINGERPRINT_BITS}, and the radius must not be negative"
        )
    masks = _build_table_masks(radius, blocks)
    starts = F.sequence(F.lit(0), F.size("ones") - 1, F.lit(PROBES_PER_STRIP))
    strips = _build_tiles(distinct, masks, list_size).withColumn(
        "start", F.explode(starts)
    )
    strips = strips.withColumn(
        "skipped", F.when(F.col("same_list"), F.col("start")).otherwise(0)
    )

    # Generators compile to nested loops over primitives, whereas an array filter would be interpreted.
    strip = F.struct(
        F.slice("ones.fingerprint", F.col("start") + 1, PROBES_PER_STRIP).alias(
            "probes"
        ),
        F.slice("others.fingerprint", F.col("skipped") + 1, F.size("others")).alias(
            "candidates"
        ),
    )
    candidate_pairs = strips.select("*", F.inline(F.array(strip))).select(
        "*", F.posexplode("probes").alias("place", "probe")
    )
    candidate_pairs = candidate_pairs.select(
        "*", F.posexplode("candidates").alias("other_place", "candidate")
    )
    diff_bits = F.col("probe").bitwiseXOR(F.col("candidate"))
    first_table = F.coalesce(
        *(
            F.when(diff_bits.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        )
    )
    is_first_occurrence = (first_table == F.col("table")) & (
        ~F.col("same_list") | (F.col("place") < F.col("other_place"))
    )
    matches = candidate_pairs.filter(
        (F.bit_count(diff_bits) <= radius) & is_first_occurrence
    )

    probe = F.get("ones", F.col("start") + F.col("place"))
    candidate = F.get("others", F.col("skipped") + F.col("other_place"))
    directed_pairs = [
        F.struct(left.alias("one"), right.alias("other"))
        for left, right in ((probe, candidate), (candidate, probe))
    ]
    return matches.select(F.inline(F.array(*directed_pairs)))


def _build_tiles(distinct: DataFrame, masks: list[Column], list_size: int) -> DataFrame:
    """Return each pair of lists in a bucket as `ones` and `others`, with their `table` and a `same_list` flag."""
    tables = distinct.select(
        F.struct("*").alias("entry"),
        F.posexplode(F.array(*masks)).alias("table", "mask"),
    )
    tables = tables.select(
        "entry",
        "table",
        F.col("entry.fingerprint").bitwiseAND(F.col("mask")).alias("key"),
    )
    candidate_buckets = (
        tables.groupBy("table", "key").count().filter(F.col("count") > 1)
    )
    members = (
        LookupTable.of(candidate_buckets, ["table", "key"])
        .join(tables)
        .withColumn("lists", F.ceil(F.col("count") / list_size))
    )
    members = members.withColumn("own", F.pmod(F.xxhash64("entry"), "lists"))
    replicated = members.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("lists") - 1))
    )
    replicated = replicated.withColumns(
        {"low": F.least("own", "facing"), "high": F.greatest("own", "facing")}
    )
    tiles = replicated.groupBy("table", "key", "low", "high").agg(
        F.collect_list(F.when(F.col("own") <= F.col("facing"), F.col("entry"))).alias(
            "ones"
        ),
        F.collect_list(F.when(F.col("own") > F.col("facing"), F.col("entry"))).alias(
            "others"
        ),
    )
    same_list = F.col("low") == F.col("high")
    candidates = F.when(same_list, F.col("ones")).otherwise(F.col("others"))
    return tiles.filter(F.size("ones") > 0).select(
        "table", "ones", candidates.alias("others"), same_list.alias("same_list")
    )


def _build_table_masks(radius: int, blocks: int) -> list[Column]:
    block_masks = [
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * blocks // FINGERPRINT_BITS == block
        )
        for block in range(blocks)
    ]
    masks = (
        sum(combination).to_bytes(8)
        for combination in combinations(block_masks, blocks - radius)
    )
    return [F.lit(int.from_bytes(mask, signed=True)).cast("bigint") for mask in masks]
