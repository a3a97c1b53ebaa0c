"""Test the jobs that derive files and tables from transaction records."""

import csv
import itertools
import math
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest
from hypothesis import given, settings

from tests import strategies
from tests.builders import (
    EDGE_CASE_ADDRESSES,
    csv_line,
    fields,
    make_record,
    write_csv_file,
    write_records,
)
from tests.compare import assert_same_rows
from txnrisk.errors import EmptyClassError, InvalidRecordsError, MissingInputError
from txnrisk.jobs import datasets
from txnrisk.schema import FIELDS
from txnrisk.session import session_settings


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    """Return a CSV directory with 1500 safe records (500 of them identical) and 30 with other or null labels."""
    folder = tmp_path_factory.mktemp("delivery")
    for name in ("a", "b"):
        safe = [make_record(address=f"{name}{n}") for n in range(500)] + [
            make_record(address="copy")
        ] * 250
        flagged = [
            make_record(address=f"{name}{n}", label=label)
            for n in range(5)
            for label in ("Ash", "White", None)
        ]
        write_csv_file(folder / f"{name}.csv", map(csv_line, safe + flagged))
    return str(folder)


def test_mix_caps_each_class_independently_and_shuffles_output(
    spark, many_tasks, delivery, tmp_path
):
    mixed_rows = sorted(
        datasets.mix_dataset(spark, delivery, str(tmp_path), cap=300).collect()
    )
    assert [row["position"] for row in mixed_rows] == list(range(330))
    assert Counter(row["label"] for row in mixed_rows) == {
        "white": 300,
        "Ash": 10,
        "White": 10,
        None: 10,
    }

    sample_counts = Counter((row["address"], row["label"]) for row in mixed_rows)
    assert abs(sample_counts.pop(("copy", "white")) - 100) < 5 * math.sqrt(300 * 2 / 9)
    assert set(sample_counts.values()) == {1}
    mean_flagged_position = fmean(
        row["position"] for row in mixed_rows if row["label"] != "white"
    )
    assert abs(mean_flagged_position - 164.5) < 5 * 330 / math.sqrt(12 * 30)

    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(tmp_path.glob("*.csv"))
    ]
    assert len(parts) > 1 and all(tuple(part[0]) == FIELDS for part in parts)
    assert [line[0] for part in parts for line in part[1:]] == [
        row["address"] for row in mixed_rows
    ]


def test_mix_depends_on_seed_but_not_partitioning(spark, delivery, tmp_path):
    def run_mix(seed):
        return sorted(
            datasets.mix_dataset(
                spark, delivery, str(tmp_path), cap=20, seed=seed
            ).collect()
        )

    baseline = run_mix(1)
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "5000",
        },
    ):
        assert run_mix(1) == baseline
    assert run_mix(2) != baseline
    assert spark.read.csv(str(tmp_path), header=True).count() == 40


def test_mix_by_header_resolves_label_by_name_and_preserves_all_columns(
    spark, many_tasks, tmp_path
):
    write_csv_file(
        tmp_path / "in" / "a.csv",
        [f"a{n},white" for n in range(40)],
        header="address,label",
    )
    write_csv_file(
        tmp_path / "in" / "b.csv",
        ['Ash," 1,0 ",b', ",,"],
        header="label,my.note,address",
    )
    folder = write_csv_file(tmp_path / "in" / "c.csv", ["white"], header="Label")
    mixed_rows = sorted(
        datasets.mix_by_header(spark, folder, f"{tmp_path}/mix", cap=30).collect()
    )
    assert [row["position"] for row in mixed_rows] == list(range(33))
    non_empty_cells = [
        {name: cell for name, cell in row["cells"].items() if cell}
        for row in mixed_rows
        if row["label"] != "white"
    ]
    assert sorted(non_empty_cells, key=len) == [
        {},
        {"Label": "white"},
        {"label": "Ash", "my.note": " 1,0 ", "address": "b"},
    ]
    parts = (
        csv.DictReader(part.read_text().splitlines())
        for part in sorted((tmp_path / "mix").glob("*.csv"))
    )
    written_rows = [
        {name: cell or None for name, cell in line.items()}
        for part in parts
        for line in part
    ]
    assert written_rows == [row["cells"] for row in mixed_rows]


def test_mix_by_header_requires_only_label_column(spark, tmp_path):
    with pytest.raises(InvalidRecordsError, match="label"):
        datasets.mix_by_header(
            spark,
            write_csv_file(tmp_path / "a" / "a.csv", ["x"], "Label"),
            f"{tmp_path}/mix",
        )
    assert not (tmp_path / "mix").exists()
    mixed_df = datasets.mix_by_header(
        spark,
        write_csv_file(tmp_path / "b" / "b.csv", ['""', '" "'], "label"),
        f"{tmp_path}/mix",
    )
    assert_same_rows(mixed_df.select("label").collect(), [(None,), (" ",)])


def test_mix_with_missing_input_preserves_existing_output(spark, tmp_path):
    output_dir = write_csv_file(tmp_path / "mix" / "old.csv", [])
    with pytest.raises(MissingInputError):
        datasets.mix_dataset(spark, f"{tmp_path}/absent", output_dir)
    assert Path(output_dir, "old.csv").exists()


@settings(strategies.FEW_LARGE_EXAMPLES)
@given(records=strategies.record_lists)
def test_csv_export_round_trips(spark, tmp_path_factory, records):
    folder = tmp_path_factory.mktemp("export")
    records = [
        *records,
        *(make_record(address=text, label=text) for text in EDGE_CASE_ADDRESSES),
        dict.fromkeys(FIELDS),
    ]
    exported_df = datasets.export_csv(
        spark, write_records(folder / "table.parquet", records), f"{folder}/csv"
    )
    expected = [
        [None if value == "" else value for value in fields(row)] for row in records
    ]
    assert_same_rows(exported_df.collect(), expected, tolerance=0)


def test_null_label_counts_as_ransomware_for_training_but_raises_no_alert(
    spark, tmp_path
):
    table_path = write_records(
        tmp_path / "t.parquet",
        [make_record(label=label) for label in ("white", "White", "", None)],
    )
    datasets.split_by_class(spark, table_path, f"{tmp_path}/classes")
    for binary_label, txn_ids in enumerate([{0}, {1, 2, 3}]):
        class_df = spark.read.parquet(f"{tmp_path}/classes/binary_label={binary_label}")
        assert {row["txn_id"] for row in class_df.collect()} == txn_ids
    for _ in range(2):
        alerts_df = datasets.backfill_alerts(spark, table_path, f"{tmp_path}/alerts")
        assert sorted(row["txn_id"] for row in alerts_df.collect()) == [1, 2]


def write_labelled_table(folder, **label_counts):
    labels = itertools.chain.from_iterable(
        [label] * count for label, count in label_counts.items()
    )
    return write_records(
        folder / "table.parquet", [make_record(label=label) for label in labels]
    )


def test_undersampling_balances_classes_and_logs_counts(spark, tmp_path, reports):
    sampled_rows = datasets.undersample(
        spark, write_labelled_table(tmp_path, white=4000, Ash=400)
    ).collect()
    class_counts = Counter(row["binary_label"] for row in sampled_rows)
    assert class_counts[1] == 400 and abs(class_counts[0] - 400) < 5 * math.sqrt(
        4000 * 0.1 * 0.9
    )
    assert len({row["txn_id"] for row in sampled_rows}) == len(sampled_rows)
    assert f"{class_counts[0]} safe and 400 ransomware" in reports.text


def test_undersampling_keeps_all_rows_when_safe_class_is_minority(spark, tmp_path):
    assert (
        datasets.undersample(
            spark, write_labelled_table(tmp_path, white=30, Ash=31)
        ).count()
        == 61
    )


@pytest.mark.parametrize("only", ["white", "Ash"])
def test_undersampling_requires_both_classes(spark, tmp_path, only):
    with pytest.raises(EmptyClassError):
        datasets.undersample(spark, write_labelled_table(tmp_path, **{only: 3}))
