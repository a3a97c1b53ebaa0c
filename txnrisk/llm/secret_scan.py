"""Detect and redact credentials in text, using only DataFrame functions.

Each rule's pattern is compiled to a Boolean query on a trigram index, and the regex runs only on documents
that match the query. A rule with no required trigram runs on every document.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.functions.columns import with_pushdown_barrier
from txnrisk.llm.corpus import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    select_document_texts,
)
from txnrisk.llm.trigram_index import (
    MATCH_ALL,
    build_postings,
    find_candidates,
    build_trigram_query,
)
from txnrisk.operators.lookup import LookupTable


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret: the `secret` pattern immediately after the `lead` prefix pattern.

    Matches are leftmost and non-overlapping. A match whose secret is shorter than `least_length` is dropped
    but still consumes its text. Patterns must use regex syntax common to Python and Java, and `secret`
    cannot contain backreferences. A span covers only the secret, or also the prefix if `whole_match` is set.
    """

    kind: str
    secret: str
    least_length: int = 1
    lead: str = ""
    whole_match: bool = False

    @property
    def pattern(self) -> str:
        """The full regex, with `lead` as capture group 1."""
        return f"({self.lead})(?:{self.secret})"


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Other credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,})*+(?:\s++\S*\s*-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"[^\s:/@\[\]]+(?=@)", 4, r"://[^\s:/@]+:"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and `spans` per document, with the `kind`, `start` and `end` of every secret in its text.

    Each `SecretRule` defines what its spans cover. Offsets are zero-based code points, end exclusive. Spans
    are sorted by start, then by rule order; spans from different rules may overlap. Pass the persisted
    `build_postings` output for the same documents as `postings` to reuse the index across scans.

    Null or empty text has no spans. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input returns no rows.
    """
    texts = select_document_texts(docs)
    matches = _find_secrets(texts, rules, postings)
    ordered = F.sort_array(F.collect_list(F.struct("start", "rule", "kind", "end")))
    spans = F.transform(
        ordered,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    doc_spans = texts.select("doc_id").join(
        matches.groupBy("doc_id").agg(spans.alias("spans")), "doc_id", "left"
    )
    return doc_spans.withColumn("spans", F.coalesce("spans", F.array()))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans that `scan_secrets` finds in `text` with `mask`, preserving all columns.

    Overlapping or adjacent spans get a single mask. Texts without secrets, including nulls, are unchanged.
    """
    texts = select_document_texts(docs, pack_passthrough_columns(docs))
    ranges = LookupTable.of(
        _merge_redaction_ranges(_find_secrets(texts.drop("others"), rules, None)),
        ["doc_id"],
    )
    # Slice by byte offset, since locating a code point requires scanning from the start of the text.
    with_ranges = ranges.join(texts, "left").withColumn(
        "bytes", with_pushdown_barrier(F.col("text").cast("binary"))
    )
    starts = F.array_prepend(F.col("cuts.to_byte"), 0)
    ends = F.array_append(F.col("cuts.from_byte"), F.length("bytes"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    redacted_text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(
        F.array_join(segments, mask)
    )
    return restore_passthrough_columns(
        with_ranges.withColumn("text", redacted_text), docs
    )


def _find_secrets(
    texts: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return one row per secret, with `doc_id`, `rule`, `kind`, and its code point and byte offsets."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise SettingError("give one rule or more, each of its own kind")
    if any(re.fullmatch(rule.secret, "") for rule in rules):
        raise SettingError("a rule must not match the empty text")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    hit_dfs = []
    if queries:
        index = build_postings(texts) if postings is None else postings
        candidates = LookupTable.of(find_candidates(index, queries), ["doc_id"]).join(
            texts
        )
        hits = [
            _extract_matches(rules, rule, F.array_contains("passed", rule.kind))
            for rule in rules
            if rule.kind in queries
        ]
        hit_dfs.append(candidates.select("doc_id", F.inline(F.array(*hits))))
    if len(queries) < len(rules):
        hits = [
            _extract_matches(rules, rule, F.col("text").rlike(rule.pattern))
            for rule in rules
            if rule.kind not in queries
        ]
        hit_dfs.append(texts.select("doc_id", F.inline(F.array(*hits))))
    return _compute_match_offsets(
        hit_dfs[0] if len(hit_dfs) == 1 else hit_dfs[0].union(hit_dfs[1])
    )


def _extract_matches(
    rules: Sequence[SecretRule], rule: SecretRule, is_candidate: Column
) -> Column:
    """Extract one rule's matches, each with its `lead` prefix and the text since the previous match."""
    matches = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 1).alias("lead"),
    )
    return F.struct(
        F.lit(rules.index(rule)).alias("rule"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.least_length).alias("least_length"),
        F.lit(rule.whole_match).alias("whole_match"),
        F.when(is_candidate, matches).alias("pieces"),
    )


def _compute_match_offsets(hits: DataFrame) -> DataFrame:
    """Compute offsets as a running sum of gap and match lengths, since Spark does not report match positions."""
    matches = hits.select("*", F.posexplode("pieces").alias("number", "piece")).drop(
        "pieces"
    )
    lengths = {"secret_chars": F.length("piece.whole") - F.length("piece.lead")}
    for unit, len_fn in (("chars", F.length), ("bytes", F.octet_length)):
        lengths[f"step_{unit}"] = len_fn("piece.gap") + len_fn("piece.whole")
        lengths[f"span_{unit}"] = len_fn("piece.whole") - F.when(
            F.col("whole_match"), 0
        ).otherwise(len_fn("piece.lead"))
    with_lengths = (
        matches.filter(F.col("piece.whole").isNotNull())
        .withColumns(lengths)
        .drop("piece")
    )

    window = (
        Window.partitionBy("doc_id", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = {
        "end": F.sum("step_chars").over(window),
        "to_byte": F.sum("step_bytes").over(window).cast("int"),
    }
    starts = {
        "start": F.col("end") - F.col("span_chars"),
        "from_byte": F.col("to_byte") - F.col("span_bytes"),
    }
    with_offsets = (
        with_lengths.repartition("doc_id").withColumns(ends).withColumns(starts)
    )
    return with_offsets.filter("secret_chars >= least_length").select(
        "doc_id", "rule", "kind", *starts, *ends
    )


def _merge_redaction_ranges(matches: DataFrame) -> DataFrame:
    """Merge each document's secret spans into `cuts`, a sorted array of disjoint byte ranges."""
    window = Window.partitionBy("doc_id").orderBy("from_byte", "rule")
    max_prev_end = F.max("to_byte").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = matches.withColumn(
        "opens", F.coalesce(F.col("from_byte") > max_prev_end, F.lit(True))
    )
    with_range_ids = with_start_flags.withColumn(
        "cut", F.count_if("opens").over(window)
    )
    byte_range = F.struct(
        F.min("from_byte").alias("from_byte"), F.max("to_byte").alias("to_byte")
    ).alias("extent")
    ranges = with_range_ids.groupBy("doc_id", "cut").agg(byte_range)
    return ranges.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("extent")).alias("cuts")
    )
