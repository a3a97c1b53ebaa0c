"""JSON message encoding and decoding for batch and streaming DataFrames."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import with_pushdown_barrier
from txnrisk.functions.csv_cells import to_json_number, to_json_string
from txnrisk.functions.features import has_finite_features, non_finite_feature_names
from txnrisk.functions.labels import SAFE_LABEL, is_ransomware_label
from txnrisk.schema import FEATURES, FIELD_TYPES, FIELDS, MESSAGE_KEY, RECORD_SCHEMA

# Strict JSON, except that producers write NaN and infinities unquoted.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "_fault",
}
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

# Infinity literals that Spark's parser accepts but the message format does not.
NONSTANDARD_INFINITY = r"(?:[+-]?INF|\+Infinity)"
QUOTED_NONSTANDARD_INFINITY = rf'("(?:weight|income)"\s*:\s*)"{NONSTANDARD_INFINITY}"'


def encode_records(records: DataFrame) -> DataFrame:
    """Encode each record into `value` as a UTF-8 JSON object with all ten field names as keys."""
    payload = F.to_json(F.struct(*FIELDS), {"ignoreNullFields": "false"})
    return records.select(payload.cast("binary").alias("value"))


def encode_cells(records: DataFrame) -> DataFrame:
    """Encode each CSV `cells` map into `value` as JSON. Numeric cells become numbers, except in text fields."""
    text_fields = [name for name in FIELDS if name not in FEATURES]

    def encode_entry(entry: Column) -> Column:
        number = F.when(~entry["key"].isin(text_fields), to_json_number(entry["value"]))
        return F.concat_ws(
            ":",
            to_json_string(entry["key"]),
            F.coalesce(number, to_json_string(entry["value"])),
        )

    encoded_entries = F.array_join(
        F.transform(F.map_entries("cells"), encode_entry), ","
    )
    return records.select(
        F.concat(F.lit("{"), encoded_entries, F.lit("}")).cast("binary").alias("value")
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """Parse each message's `value` and add the ten record fields. Never fails on malformed messages.

    A missing or mistyped field becomes null without affecting the others. If the value is not a JSON
    object, all ten fields are null.
    """
    payload = F.col("value").cast("string")
    # Spark may return partial results after a syntax error, and accepts non-standard infinity literals.
    # Reparse only the few messages that could be affected.
    has_infinity = (F.abs("_parsed.weight") == math.inf) | (
        F.abs("_parsed.income") == math.inf
    )
    needs_reparse = F.isnotnull("_parsed._fault") | has_infinity
    reparsed = F.when(
        _is_json_object(payload),
        _parse_json(F.regexp_replace(payload, QUOTED_NONSTANDARD_INFINITY, "$1null")),
    )
    return (
        messages.withColumn("_parsed", _parse_json(payload))
        .withColumn(
            "_parsed", F.when(needs_reparse, reparsed).otherwise(F.col("_parsed"))
        )
        .withColumn("_record", with_pushdown_barrier(F.col("_parsed")))
        .select(*messages.columns, "_record.*")
        .drop("_fault")
    )


def decode_flagged(messages: DataFrame) -> DataFrame:
    """Decode with `decode_records`, keeping only messages labelled with a ransomware family.

    Parsing dominates the cost and most messages are safe. A message whose only closing brace follows the
    safe label is either safe or malformed, so it is filtered out before parsing.
    """
    payload = F.col("value").cast("string")
    ends_with_safe_label = payload.endswith(
        f', "label": "{SAFE_LABEL}"}}'
    ) | payload.endswith(f',"label":"{SAFE_LABEL}"}}')
    can_skip = ends_with_safe_label & (F.instr(payload, "}") == F.length(payload))
    return decode_records(messages.filter(~can_skip)).filter(is_ransomware_label())


def decode_records_lenient(messages: DataFrame) -> DataFrame:
    """Decode like `decode_records`, also accepting quoted numeric features and integers written like 2017.0."""
    payload = F.col("value").cast("string")
    feature_strings = F.from_json(
        payload, ", ".join(f"{name} string" for name in FEATURES), JSON_OPTIONS
    )
    decoded_df = decode_records(messages).withColumn(
        "_written",
        with_pushdown_barrier(F.when(_is_json_object(payload), feature_strings)),
    )

    def coerce_feature(name: str) -> Column:
        number = F.when(
            F.col("_written")[name].rlike(JSON_NUMBER),
            F.col("_written")[name].cast("double"),
        )
        cast_value = number.try_cast(FIELD_TYPES[name])
        return F.coalesce(name, F.when(cast_value == number, cast_value))

    return decoded_df.withColumns(
        {name: coerce_feature(name) for name in FEATURES}
    ).drop("_written")


def select_dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return messages that cannot be scored, with their original payload, failure `reason` and invalid `fields`."""
    value = F.col("value")
    reason = (
        F.when(value.isNull() | (F.length(value) == 0), "empty")
        .when(~_is_json_object(value.cast("string")), "malformed")
        .otherwise("bad_features")
    )
    invalid_fields = F.when(
        F.col("reason") == "bad_features", non_finite_feature_names()
    ).alias("fields")
    rejected_df = decoded_df.filter(~has_finite_features()).withColumn("reason", reason)
    return rejected_df.select(
        *MESSAGE_KEY, "sent_at", "value", "reason", invalid_fields
    )


def _parse_json(payload: Column) -> Column:
    return F.from_json(payload, f"{RECORD_SCHEMA}, _fault string", JSON_OPTIONS)


def _is_json_object(payload: Column) -> Column:
    is_parseable = F.from_json(payload, "map<string, string>", JSON_OPTIONS).isNotNull()
    return is_parseable & ~F.regexp_replace(payload, JSON_STRING, "").rlike(
        NONSTANDARD_INFINITY
    )
