"""Tests for encoding and decoding topic messages. The malformed messages are synthetic."""

import json

from hypothesis import given, settings

from tests import strategies
from tests.builders import (
    INF,
    NAN,
    EDGE_CASE_MESSAGES,
    fields,
    make_df,
    make_message,
    make_record,
    make_transactions_df,
    write_parquet_file,
)
from tests.compare import assert_same_rows, get_physical_plan
from txnrisk.functions.features import has_finite_features
from txnrisk.operators.classes import filter_flagged
from txnrisk.operators.messages import (
    select_dead_letters,
    decode_flagged,
    decode_records,
    encode_records,
)
from txnrisk.schema import FEATURES, FIELDS, MESSAGE_SCHEMA

DECODE_CASES = {
    rb'{"label": "\u00fc\n", "year": -0, "income": 5, "other": [1]}': {
        "label": "ü\n",
        "year": 0,
        "income": 5.0,
    },
    b'{"year": 2017.0, "day": "5", "count": 3000000000, "looped": 1e3, "length": 4}': {
        "length": 4
    },
    b'{"year": {"day": 1}, "weight": "0.5", "income": true, "address": ""}': {
        "address": ""
    },
    b'{"Label": "Ash", "relay": {"label": "Ash"}, "day": null, "neighbors": 2}': {
        "neighbors": 2
    },
    b'{"weight": NaN, "income": -Infinity}': {"weight": NAN, "income": -INF},
    b'{"weight": "Infinity", "income": "NaN", "address": "+INF"}': {
        "weight": INF,
        "income": NAN,
        "address": "+INF",
    },
    b'{"weight": "+INF", "income" : "+Infinity", "day": 1}': {"day": 1},
}
MALFORMED_PAYLOADS = [
    b"  ",
    b"null",
    b'"text"',
    b'[{"label": "Ash"}]',
    b"{'label': 'Ash'}",
    b'{"label": "Ash",}',
    b'{"label": "Ash", "year": 01}',
    b'{"label": "Ash", "weight": +INF}',
    b'{"label": "Ash", "year": 2017.0, "day": 1',
    b'{"label": "Ash", "address": "broken\n}',
]


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_invalid_field_decodes_to_null_and_malformed_message_to_all_nulls(spark):
    cases = DECODE_CASES | dict.fromkeys([None, b"", *MALFORMED_PAYLOADS], {})
    decoded_rows = (
        decode_records(make_messages_df(spark, cases))
        .select("msg_offset", *FIELDS)
        .collect()
    )
    expected = [
        (offset, *map(expected_fields.get, FIELDS))
        for offset, expected_fields in enumerate(cases.values())
    ]
    assert_same_rows(decoded_rows, expected)


@settings(strategies.FEW_LARGE_EXAMPLES)
@given(records=strategies.record_lists)
def test_encode_decode_round_trip(spark, records):
    payloads = [
        bytes(row["value"])
        for row in encode_records(make_transactions_df(spark, records)).collect()
    ]
    assert all(
        tuple(json.loads(payload)) == FIELDS and b"\n" not in payload
        for payload in payloads
    )
    decoded_rows = (
        decode_records(make_messages_df(spark, payloads)).select(*FIELDS).collect()
    )
    assert_same_rows(decoded_rows, map(fields, records), tolerance=0)


def test_filtering_safe_messages_before_parsing_drops_no_alerts(spark):
    misleading_payloads = [
        b'{"label": "Ash", "relay": {"hops": 1, "label": "white"}}',
        b'{"label": "Ash"}{"day": 1, "label": "white"}',
        rb'{"label": "Ash", "x\", \"label": "white"}',
        b'{"label": "Ash", "Label": "white"}',
    ]
    messages_df = make_messages_df(
        spark,
        [
            *misleading_payloads,
            make_record(),
            make_record(label="Ash"),
            *EDGE_CASE_MESSAGES,
            *MALFORMED_PAYLOADS,
        ],
    )
    flagged_rows = decode_flagged(messages_df).collect()
    assert_same_rows(
        flagged_rows, filter_flagged(decode_records(messages_df)).collect()
    )
    assert {0, 1, 2, 3, 5} <= {row["msg_offset"] for row in flagged_rows}


def test_dead_letters_include_reason_and_invalid_fields(spark):
    cases = [
        (None, "empty", None),
        (b"", "empty", None),
        *((payload, "malformed", None) for payload in MALFORMED_PAYLOADS),
        (b"{}", "bad_features", ",".join(FEATURES)),
        (
            json.dumps(make_record(income=INF, day="5")).encode(),
            "bad_features",
            "day,income",
        ),
    ]
    messages_df = make_messages_df(
        spark,
        [make_record(address=None, label=None), *(payload for payload, *_ in cases)],
    )
    assert_same_rows(
        select_dead_letters(decode_records(messages_df))
        .select("value", "reason", "fields")
        .collect(),
        cases,
    )


def test_filter_on_decoded_fields_does_not_reparse_json(spark, tmp_path):
    decoded_df = decode_records(
        spark.read.parquet(
            write_parquet_file(tmp_path / "m.parquet", [], MESSAGE_SCHEMA)
        )
    )
    assert get_physical_plan(decoded_df.filter(has_finite_features())).count(
        "from_json"
    ) == get_physical_plan(decoded_df).count("from_json")
