"""Tests for loading, validating, merging and publishing CSV deliveries. The malformed lines are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import roc_area
from tests.builders import (
    HEADER,
    NAN,
    EDGE_CASE_LINES,
    csv_line,
    fields,
    make_record,
    write_csv_file,
    write_records,
)
from tests.compare import assert_same_rows
from txnrisk.errors import JobError, LayoutError, MissingInputError
from txnrisk.jobs import ingest, training
from txnrisk.plans import preparation
from txnrisk.schema import FIELDS
from txnrisk.session import session_settings
from txnrisk.sources.csv_files import read_numbered_lines, read_csv_inferred
from txnrisk.sources.data_folder import RECORDS
from txnrisk.sources.tables import read_transactions
from txnrisk.sources.topics import FolderTopic


def write_delivery(folder, records, name="delivery.csv"):
    return write_csv_file(folder / name, map(csv_line, records))


def test_fields_are_mapped_by_position_and_invalid_values_become_null(spark, tmp_path):
    expected_by_line = {
        '"a,b",+2020,5,"2",.5,1,0,2,4e+07,""': (
            "a,b",
            2020,
            5,
            2,
            0.5,
            1,
            0,
            2,
            4e7,
            None,
        ),
        " pad ,2017.0,5,x,NaN,3000000000,0,2,9, white": (
            " pad ",
            None,
            5,
            None,
            NAN,
            None,
            0,
            2,
            9.0,
            " white",
        ),
        "short,2020": ("short", 2020, *[None] * 8),
        "long,1,2,3,4,5,6,7,8,Ash,extra": ("long", 1, 2, 3, 4.0, 5, 6, 7, 8.0, "Ash"),
        "wide" + "," * 30_000: ("wide", *[None] * 9),
        HEADER: ("address", *[None] * 8, "label"),
    }
    csv_dir = write_csv_file(
        tmp_path / "in" / "a.csv",
        ["", *expected_by_line, "   ", *expected_by_line],
        header="other,names",
    )
    assert_same_rows(
        ingest.bulk_load(spark, csv_dir, f"{tmp_path}/table").collect(),
        [*expected_by_line.values()] * 2,
    )


def test_bulk_load_overwrites_all_partitions(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    ingest.bulk_load(
        spark,
        write_delivery(tmp_path / "old", [make_record(year=2016)]),
        table_path,
        partition_by_year=True,
    )
    new_records = [make_record(), make_record(year=None)]
    for _ in range(2):
        loaded_df = ingest.bulk_load(
            spark,
            write_delivery(tmp_path / "new", new_records),
            table_path,
            partition_by_year=True,
        )
        assert_same_rows(loaded_df.collect(), map(fields, new_records))


def test_failfast_load_raises_on_malformed_record(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ingest.bulk_load(
            spark,
            write_delivery(tmp_path / "in", [make_record(day="x")]),
            f"{tmp_path}/t",
            mode="FAILFAST",
        )


def test_missing_input_raises_before_any_write(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent"):
        ingest.bulk_load(spark, f"{tmp_path}/absent", f"{tmp_path}/table")
    with pytest.raises(MissingInputError):
        ingest.describe_delivery(spark, f"{tmp_path}/absent")
    assert not list(tmp_path.iterdir())


def test_bulk_load_refuses_to_overwrite_its_input(spark, tmp_path):
    csv_dir = write_delivery(tmp_path / "in", [make_record()])
    with pytest.raises(JobError, match="would destroy"):
        ingest.bulk_load(spark, csv_dir, str(tmp_path))
    assert Path(csv_dir, "delivery.csv").exists()


def test_infers_csv_schema(spark, tmp_path):
    csv_dir = write_csv_file(
        tmp_path / "a.csv", ["x,1,0.5", "y,2,3"], header="Who,Count,Share"
    )
    assert read_csv_inferred(spark, csv_dir).dtypes == [
        ("Who", "string"),
        ("Count", "int"),
        ("Share", "double"),
    ]


def test_describe_delivery_profiles_each_file_separately(spark, tmp_path):
    write_csv_file(
        tmp_path / "a.csv", ["1,2", "", "3000000000", "4,.5,surplus"], header='n,"x,y"'
    )
    csv_dir = write_csv_file(tmp_path / "b.csv", ["7,", '8,""'], header="n,")
    assert_same_rows(
        ingest.describe_delivery(spark, csv_dir).collect(),
        [
            ("a.csv", 1, "n", "bigint", 3, 0),
            ("a.csv", 2, "x,y", "double", 3, 1),
            ("b.csv", 1, "n", "int", 2, 0),
            ("b.csv", 2, None, "string", 2, 2),
        ],
    )


@pytest.mark.parametrize("plans", ["many_tasks", "no_broadcasts"])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, request, plans
):
    request.getfixturevalue(plans)
    files = {
        "large ü+%.csv": [f"line {n}" * (n % 9) for n in range(200)],
        "small.csv": ["x" * 2500, "y"],
    }
    files |= {f"tiny{num_lines}.csv": ["z"] * num_lines for num_lines in range(4)}
    for name, lines in files.items():
        write_csv_file(tmp_path / name, lines)
    expected = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate([HEADER, *lines], 1)
    ]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_same_rows(read_numbered_lines(spark, str(tmp_path)).collect(), expected)


def test_every_data_line_is_either_loaded_or_quarantined(spark, tmp_path):
    csv_dir = write_csv_file(
        tmp_path / "in" / "a.csv", [csv_line(make_record()), *EDGE_CASE_LINES]
    )
    quarantined_rows = ingest.quarantine_delivery(
        spark, csv_dir, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    ).collect()
    assert {
        row["address"] for row in spark.read.parquet(f"{tmp_path}/table").collect()
    } == {"addr", "a,b"}
    assert all(
        row["line"] == EDGE_CASE_LINES[row["line_no"] - 3] for row in quarantined_rows
    )
    assert Counter((row["reason"], row["field"]) for row in quarantined_rows) == {
        ("repeated_header", None): 1,
        ("cell_count", None): 4,
        ("bad_number", "year"): 1,
        ("bad_number", "length"): 1,
        ("bad_number", "count"): 1,
        ("missing_feature", "year"): 1,
        ("missing_feature", "day"): 1,
        ("missing_feature", "income"): 1,
        ("missing_label", "label"): 2,
    }


def test_incremental_load_ingests_each_file_exactly_once_after_crash(spark, tmp_path):
    def run_incremental_load():
        table_df = ingest.load_new_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/progress"
        )
        return table_df.select("file_name", "load_run").collect()

    write_delivery(tmp_path / "in", [make_record()] * 2, "first one.csv")
    assert_same_rows(run_incremental_load(), [("first one.csv", 1)] * 2)
    # Simulate a crash between writing the rows and committing the batch to the checkpoint.
    (tmp_path / "progress/load/commits/0").unlink()
    (tmp_path / "progress/load/commits/.0.crc").unlink()
    write_delivery(tmp_path / "in", [make_record()], "second.csv")
    for _ in range(2):
        assert_same_rows(
            run_incremental_load(), [("first one.csv", 1)] * 2 + [("second.csv", 2)]
        )
    with pytest.raises(StreamingQueryException, match="another progress folder"):
        ingest.load_new_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/other progress"
        )


UNCHANGED_RECORDS = [
    make_record(day=1),
    make_record(day=1),
    make_record(address="ADDR"),
    make_record(year=2016),
    make_record(year=None),
]
SUPERSEDED_RECORDS = [
    make_record(),
    make_record(label="Ash"),
    make_record(address=None, year=None),
]
INCOMING_RECORDS = [make_record(income=1.0)] * 3 + [
    make_record(address=None, year=None, income=2.0),
    make_record(year=2023),
]
EXPECTED_MERGED_ROWS = [(*fields(row), "table") for row in UNCHANGED_RECORDS] + [
    (*fields(row), "delivery") for row in INCOMING_RECORDS
]


@pytest.fixture(params=[False, True], ids=["whole", "by_year"])
def stored_table(spark, tmp_path, request):
    csv_dir = write_delivery(
        tmp_path / "history", UNCHANGED_RECORDS + SUPERSEDED_RECORDS
    )
    ingest.bulk_load(
        spark, csv_dir, f"{tmp_path}/table", partition_by_year=request.param
    )
    return f"{tmp_path}/table"


def test_merge_upserts_by_address_and_date_and_is_idempotent(
    spark, tmp_path, stored_table
):
    unaffected_files = set(Path(stored_table).glob("year=2016/*"))
    for _ in range(2):
        merged_df = ingest.merge_delivery(
            spark, write_delivery(tmp_path / "new", INCOMING_RECORDS), stored_table
        )
        assert_same_rows(merged_df.collect(), EXPECTED_MERGED_ROWS)
    assert set(Path(stored_table).glob("year=2016/*")) == unaffected_files


@pytest.fixture
def interrupted_delivery(spark, tmp_path, stored_table, dying_swap):
    """Return a delivery whose merge crashed after removing some old table files but before adding the new ones."""
    csv_dir = write_delivery(tmp_path / "new", INCOMING_RECORDS)
    with dying_swap():
        ingest.merge_delivery(spark, csv_dir, stored_table)
    with pytest.raises(JobError, match="has not finished"):
        read_transactions(spark, stored_table)
    return csv_dir


def test_merge_recovers_from_crash_during_file_swap(
    spark, stored_table, interrupted_delivery
):
    assert_same_rows(
        ingest.merge_delivery(spark, interrupted_delivery, stored_table).collect(),
        EXPECTED_MERGED_ROWS,
    )


def test_bulk_load_discards_interrupted_merge(
    spark, stored_table, interrupted_delivery
):
    ingest.bulk_load(spark, interrupted_delivery, stored_table)
    merged_df = ingest.merge_delivery(spark, interrupted_delivery, stored_table)
    assert_same_rows(merged_df.drop("origin").collect(), map(fields, INCOMING_RECORDS))


def test_merging_empty_delivery_leaves_records_unchanged(spark, tmp_path, stored_table):
    merged_df = ingest.merge_delivery(
        spark, write_delivery(tmp_path / "new", []), stored_table
    )
    assert_same_rows(
        merged_df.drop("origin").collect(),
        map(fields, UNCHANGED_RECORDS + SUPERSEDED_RECORDS),
    )


def test_externally_written_table_is_rejected_until_imported(spark, tmp_path):
    write_records(
        tmp_path / "foreign" / "part.parquet", UNCHANGED_RECORDS + SUPERSEDED_RECORDS
    )
    csv_dir = write_delivery(tmp_path / "new", INCOMING_RECORDS)
    external_path = f"{tmp_path}/foreign"
    with pytest.raises(LayoutError):
        ingest.merge_delivery(spark, csv_dir, external_path)
    with pytest.raises(LayoutError):
        ingest.load_new_files(spark, csv_dir, external_path, f"{tmp_path}/progress")
    with pytest.raises(LayoutError):
        training.refresh_table_and_model(
            spark, csv_dir, csv_dir, csv_dir, external_path, f"{tmp_path}/model"
        )
    assert [file.name for file in Path(external_path).iterdir()] == ["part.parquet"]
    ingest.import_table(spark, external_path, f"{tmp_path}/table")
    assert_same_rows(
        ingest.merge_delivery(spark, csv_dir, f"{tmp_path}/table").collect(),
        EXPECTED_MERGED_ROWS,
    )


@pytest.mark.parametrize("by_year", [False, True])
def test_table_shared_by_all_loaders_supports_splitting_and_training(
    spark, tmp_path, learnable_records, by_year
):
    def get_merge_key(row):
        return row["address"], row["year"], row["day"]

    batches = [
        learnable_records[:1500],
        [*learnable_records[1500:2500], make_record(day=None)],
        learnable_records[2400:3000],
    ]
    upserted_keys = set(map(get_merge_key, batches[2]))
    expected = [
        (*fields(row), n)
        for n, rows in enumerate(batches, 1)
        for row in rows
        if n == 3 or get_merge_key(row) not in upserted_keys
    ]
    deliveries = [
        write_delivery(tmp_path / f"in{n}", rows) for n, rows in enumerate(batches)
    ]
    table_path = RECORDS.path(tmp_path)
    stored_rows = training.refresh_table_and_model(
        spark,
        *deliveries,
        table_path,
        f"{tmp_path}/model",
        partition_by_year=by_year,
        num_trees=10,
    ).collect()
    assert_same_rows((row[:11] for row in stored_rows), expected)
    assert [row["day"] for row in stored_rows if row["probability"] is None] == [None]
    test_scores = [
        (row["label"] != "white", row["probability"])
        for row in stored_rows
        if row["split"] == "test" and row["day"]
    ]
    assert (
        len(test_scores) == pytest.approx(0.2 * len(expected), rel=0.2)
        and roc_area(*zip(*test_scores)) > 0.85
    )

    write_delivery(tmp_path / "in1", [make_record(address="latest")], "later.csv")
    updated_df = ingest.load_new_files(
        spark, deliveries[1], table_path, f"{table_path}/_arrivals"
    )
    assert (
        updated_df.count() == len(expected) + 1
        and updated_df.filter("load_run = 3").count() == 1
    )
    split_counts = dict(
        preparation.train_test_split(spark, str(tmp_path))
        .groupBy("split")
        .count()
        .collect()
    )
    assert split_counts == pytest.approx(
        {"train": 0.8 * len(expected), "test": 0.2 * len(expected)}, rel=0.2
    )


def test_readers_handle_blank_lines_headers_and_non_ascii_digits_consistently(
    spark, tmp_path
):
    lines = [
        " \t",
        HEADER,
        "\t",
        csv_line(make_record()),
        "\x01 ",
        csv_line(make_record(year="٢٠٢٠")),
        HEADER,
    ]
    csv_dir = write_csv_file(tmp_path / "in" / "a.csv", lines, header="")
    expected = [
        fields(make_record()),
        fields(make_record(year=None)),
        ("address", *[None] * 8, "label"),
    ]
    assert_same_rows(
        ingest.bulk_load(spark, csv_dir, f"{tmp_path}/bulk").collect(), expected
    )
    assert_same_rows(
        map(
            fields,
            ingest.load_new_files(
                spark, csv_dir, f"{tmp_path}/new", f"{tmp_path}/p"
            ).collect(),
        ),
        expected,
    )
    quarantined_df = ingest.quarantine_delivery(
        spark, csv_dir, f"{tmp_path}/sound", f"{tmp_path}/failed"
    )
    assert sorted(quarantined_df.select("line_no", "reason").collect()) == [
        (7, "bad_number"),
        (8, "repeated_header"),
    ]
    assert_same_rows(
        map(fields, spark.read.parquet(f"{tmp_path}/sound").collect()), expected[:1]
    )


def test_publishing_by_header_preserves_reordered_and_extra_columns(spark, tmp_path):
    lines = [
        "17,+007,-.5,5.,1E3,NaN,surplus",
        '"a,""b""",99999999999999999999,,x\\y',
        "\t",
    ]
    write_csv_file(
        tmp_path / "in" / "a.csv",
        lines,
        header='label,year,"we,ight",Address,income,count',
    )
    csv_dir = write_csv_file(
        tmp_path / "in" / "b.csv",
        ["2017.0,12,ignored,ignored"],
        header="year,address,,year",
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    ingest.publish_csv(spark, csv_dir, topic, by_header=True)
    expected = [
        {
            "label": "17",
            "year": 7,
            "we,ight": -0.5,
            "Address": 5.0,
            "income": 1000.0,
            "count": "NaN",
        },
        {
            "label": 'a,"b"',
            "year": 10**20 - 1,
            "we,ight": None,
            "Address": "x\\y",
            "income": None,
            "count": None,
        },
        {"year": 2017.0, "address": "12"},
    ]
    assert sorted(
        repr(json.loads(row["value"])) for row in topic.read(spark).collect()
    ) == sorted(map(repr, expected))


def test_published_messages_are_json_with_consecutive_offsets(spark, tmp_path):
    records = [
        make_record(address="ü\\", weight=0.1 + 0.2),
        make_record(),
        make_record(),
        dict.fromkeys(FIELDS),
    ]
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        ingest.publish_csv(spark, write_delivery(tmp_path / "in", records), topic)
    messages = topic.read(spark).orderBy("msg_offset").collect()
    assert [json.loads(row["value"]) for row in messages] == records * 2
    assert [row["msg_offset"] for row in messages] == list(range(8))
    assert b'"year":2020,' in messages[0]["value"]
