"""Test data builders. All addresses, ransomware families and malformed lines or messages are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txnrisk.models.store import MODEL_SCHEMA, NODE_SCHEMA
from txnrisk.schema import (
    FEATURES,
    FIELDS,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    SCORE_SCHEMA,
    TRANSACTION_SCHEMA,
)

NAN, INF = math.nan, math.inf
HEADER = ",".join(FIELDS)
BASE_TIMESTAMP = datetime(2024, 2, 8, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_LABELS = [
    None,
    "",
    "White",
    " white",
    "white\t",
    "whіte",
    "Ash ",
    "ash",
    "Ａ",
    "\U0001d400",
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    " padded ",
    "a,b",
    'say "x"',
    "back\\slash\\",
    "two\r\nlines",
    "nul,\0",
    "ü",
    "y" * 8000,
]
EDGE_CASE_VALUES = {
    "year": [None, 1970, 0, 1899, 10000, -(2**31)],
    "day": [None, 0, 366, 367, -1, 2**31 - 1],
    "length": [None, -3],
    "weight": [None, NAN, INF, 1e-30, 0.0],
    "neighbors": [None],
    "income": [None, NAN, INF, -INF, 0.0, -1.0],
}
EDGE_CASE_LINES = [
    "",
    "   ",
    HEADER,
    "transfer paused",
    ",,,,,,,,,",
    "short,2020,5",
    "long,2020,5,2,0.5,1,0,2,100,white,extra,7",
    "comma at end,2020,5,2,0.5,1,0,2,100,white,",
    '"a,b",2020,5,2,.5,1,0,2,4e+07,"Ash"',
    '"say ""x""",+2020,-5,"2",5.,007,0,2,1E3,""',
    " padded ,2017.0,5,2,0.5,3000000000,0,2,100, white",
    'texty,2020,5,many,?,"1,250",0,2,100,white',
    "gaps,2020,,2,NaN,1,0,2,100,Ash",
    "huge,2020,5,2,0.5,99999999999999999999,0,2,100,Ash",
    "#hash,2020,5,2,0.5,1,0,2,NaN,whіte",
    "unlabelled,2020,5,2,0.5,1,0,2,100,",
]
EDGE_CASE_MESSAGES = [
    None,
    b"",
    b"  ",
    b"{}",
    b"[]",
    b"null",
    b"17",
    b"\xff\xfe{",
    b'{"label": "Ash", "address": "cut o',
    b'{"Label": "Ash", "year": 2017.0, "day": "5", "count": 3000000000}',
    b'{"label": "Ash", "address": "busy", "relay": {"hops": 2, "label": "white"}}',
    b'{"label": "", "address": "", "weight": NaN, "income": "-Infinity"}',
]


def make_record(**overrides):
    defaults = dict(zip(FIELDS, ("addr", 2020, 100, 4, 0.5, 1, 0, 2, 1e8, "white")))
    return defaults | overrides


def fields(row):
    return tuple(row[name] for name in FIELDS)


def is_usable(row):
    return all(row[name] is not None and math.isfinite(row[name]) for name in FEATURES)


def with_txn_ids(records):
    return [{"txn_id": txn_id, **row} for txn_id, row in enumerate(records)]


def make_message(offset, value, minutes=0.0, partition=0):
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    sent_at = BASE_TIMESTAMP + timedelta(minutes=minutes)
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "sent_at": sent_at,
        "value": payload,
    }


def make_score(
    score_id, probability, label="white", model_name="m", address="addr", minutes=0
):
    return {
        "score_id": score_id,
        "scored_at": BASE_TIMESTAMP + timedelta(minutes=minutes),
        "model_name": model_name,
        "address": address,
        "label": label,
        "probability": (
            [1 - probability, probability]
            if isinstance(probability, float)
            else probability
        ),
    }


def csv_line(row):
    return ",".join("" if value is None else str(value) for value in fields(row))


def make_arrow_table(rows, schema):
    columns = (column.split() for column in schema.split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_transactions_df(spark, records):
    return make_df(spark, with_txn_ids(records), TRANSACTION_SCHEMA)


def write_parquet_file(path, rows, schema):
    """Write a single Parquet file atomically, so a running stream never reads a partial file."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    return str(temp_path.rename(path))


def write_records(path, records):
    return write_parquet_file(path, with_txn_ids(records), TRANSACTION_SCHEMA)


def write_csv_file(path, lines, header=HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    return str(path.parent)


def make_random_record(rng):
    return make_record(
        address="busy" if rng.random() < 1 / 3 else f"addr{rng.randrange(700)}",
        year=rng.randrange(2018, 2024),
        day=rng.randrange(1, 366),
        length=rng.randrange(0, 12, 2),
        weight=rng.choice([1.0, rng.random()]),
        count=rng.randrange(1, 6),
        neighbors=rng.randrange(1, 4),
        income=float(rng.randrange(1, 1000) * 1000),
    )


def make_learnable_records(num_records, seed=1):
    """Generate mostly benign records whose labels correlate with their features.

    Low `income` predicts Ash, high `length` with low `weight` predicts Birch, and `looped` is constant.
    """
    rng = random.Random(seed)
    records = [make_random_record(rng) for _ in range(num_records)]
    for row in records:
        if row["income"] < 80_000 and rng.random() < 0.8:
            row["label"] = "Ash"
        elif row["length"] == 10 and row["weight"] < 0.5 and rng.random() < 0.7:
            row["label"] = "Birch"
        elif rng.random() < 0.01:
            row["label"] = rng.choice([None, "White"])
    return [
        *records,
        make_record(weight=NAN),
        make_record(income=INF, label="Ash"),
        dict.fromkeys(FIELDS),
    ]


def make_edge_case_records(num_records, rng):
    records = [make_random_record(rng) for _ in range(num_records)]
    for row in records:
        row["label"] = rng.choice(
            ["white"] * 25 + ["Ash"] * 12 + ["Birch"] * 3 + EDGE_CASE_LABELS
        )
        if rng.random() < 0.15:
            row["address"] = rng.choice(EDGE_CASE_ADDRESSES)
        if rng.random() < 0.3:
            column = rng.choice(list(EDGE_CASE_VALUES))
            row[column] = rng.choice(EDGE_CASE_VALUES[column])
    return [*records, *records[:20], dict.fromkeys(FIELDS), dict.fromkeys(FIELDS)]


def make_random_forest(name, classes, num_trees, max_depth, rng, first_id=0):
    """Return a random model's metadata and nodes. Thresholds are sampled from feature values to exercise `<=`."""
    scale = [rng.uniform(0.5, 50) for _ in FEATURES]
    nodes = []

    def build_subtree(tree_id, depth):
        node_id = first_id + 3 * len(nodes)
        weights = [float(rng.randrange(40)) for _ in classes]
        weights[rng.randrange(len(classes))] += rng.uniform(1, 2)
        node = {
            "node_id": node_id,
            "model_name": name,
            "tree_id": tree_id,
            "depth": depth,
            "class_weights": weights,
        }
        node |= {
            "feature_index": -1,
            "threshold": 0.0,
            "left_id": node_id,
            "right_id": node_id,
        }
        nodes.append(node)
        if depth < max_depth and rng.random() < 0.9:
            feature_index = rng.randrange(len(FEATURES))
            threshold = (
                make_random_record(rng)[FEATURES[feature_index]] / scale[feature_index]
            )
            node |= {"feature_index": feature_index, "threshold": threshold}
            node |= {
                "right_id": build_subtree(tree_id, depth + 1),
                "left_id": build_subtree(tree_id, depth + 1),
            }
        return node_id

    for tree_index in range(num_trees):
        build_subtree(first_id + tree_index, 0)
    rng.shuffle(nodes)
    return {"model_name": name, "feature_scale": scale, "class_labels": classes}, nodes


def write_data_folder(
    data_dir, records=(), lines=(), messages=(), scores=(), forests=None
):
    rng = random.Random(7)
    forests = forests or [
        make_random_forest("binary_current", ["white", "ransomware"], 2, 5, rng),
        make_random_forest(
            "binary_previous", ["white", "ransomware"], 3, 4, rng, first_id=10_000
        ),
        make_random_forest(
            "family", ["white", "Ash", "Birch", "Cedar"], 3, 5, rng, first_id=20_000
        ),
    ]
    write_records(data_dir / "txn_records.parquet", records)
    write_parquet_file(data_dir / "csv_lines.parquet", lines, LINE_SCHEMA)
    write_parquet_file(data_dir / "topic_messages.parquet", messages, MESSAGE_SCHEMA)
    write_parquet_file(data_dir / "past_scores.parquet", scores, SCORE_SCHEMA)
    write_parquet_file(
        data_dir / "saved_models.parquet", [model for model, _ in forests], MODEL_SCHEMA
    )
    write_parquet_file(
        data_dir / "forest_nodes.parquet",
        [node for _, nodes in forests for node in nodes],
        NODE_SCHEMA,
    )
    return str(data_dir)


def make_edge_case_messages(num_records, rng):
    payloads = [*make_edge_case_records(num_records, rng), *EDGE_CASE_MESSAGES]
    events = [(payload, 15 * rng.randrange(-150, 150)) for payload in payloads]
    events += events[:40] * 2
    rng.shuffle(events)
    return [
        make_message(
            5_000_000_000 + 997 * index,
            payload,
            minutes,
            partition=rng.choice([0, 0, 1, 7]),
        )
        for index, (payload, minutes) in enumerate(events)
    ] + [make_message(3, make_record(label="Ash"), minutes=-1, partition=9)]


def write_edge_case_tables(data_dir, seed=3):
    """Write all standard tables with far more edge cases, ties and duplicates than real data contains."""
    rng = random.Random(seed)
    records = make_edge_case_records(600, rng)
    update_lines = [
        csv_line(row | {"income": 5.0})
        for row in records
        if row["address"] in ("busy", None)
    ]
    lines_by_file = {
        "first file.csv": [HEADER, *EDGE_CASE_LINES, *EDGE_CASE_LINES],
        "second+%.csv": [
            'Address,"Year, AD",,' + ",".join(FIELDS[3:]) + ",Note",
            *EDGE_CASE_LINES[5:],
        ],
        "restating.csv": [
            HEADER,
            *(
                line
                for line in update_lines[::2]
                if "nan" not in line and "inf" not in line
            ),
        ],
        "Bare.csv": ["only,a,header"],
    }
    lines = [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, file_lines in lines_by_file.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    rng.shuffle(lines)

    edge_cases = [
        0.0,
        1.0,
        0.3,
        0.299999998,
        0.29999999,
        0.5,
        0.25,
        0.7,
        0.07,
        NAN,
        1.5,
        -0.1,
        None,
        [],
        [0.4],
        [1.0, None],
    ]
    scores = [
        make_score(
            score_id,
            rng.choice([rng.choice(edge_cases), rng.random()]),
            rng.choice(["white"] * 6 + ["Ash", "White", None]),
            rng.choice(["a", "a", "b"]),
            rng.choice(
                ["busy", f"addr{rng.randrange(90)}", rng.choice(EDGE_CASE_ADDRESSES)]
            ),
            minutes=rng.randrange(-1500, 1500),
        )
        for score_id in range(700)
    ]
    scores += [
        *scores[:50],
        make_score(-1, 0.9, model_name="safe only"),
        make_score(-2, 0.1, "Ash", "flagged only"),
    ]
    return write_data_folder(
        data_dir, records, lines, make_edge_case_messages(400, rng), scores
    )
