"""Test the command-line interface."""

import pytest

from tests.builders import csv_line, make_record, write_csv_file
from txnrisk.cli import JOBS, build_parser, main


@pytest.mark.parametrize(
    "command",
    [[], ["query"], *([job.__name__.replace("_", "-")] for job in JOBS)],
    ids=str,
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: txnrisk" in capsys.readouterr().out


def test_option_types_match_job_parameter_types():
    parse = build_parser().parse_args
    tune_args = parse(
        "tune-forest t m --tree-counts 5 10 --seed 7 --on-invalid error".split()
    )
    assert (
        tune_args.tree_counts,
        tune_args.depths,
        tune_args.seed,
        tune_args.on_invalid,
    ) == ([5, 10], (5, 8), 7, "error")
    stream_args = parse("score-stream topic m --threshold 0.4 --drain".split())
    assert (
        stream_args.threshold,
        stream_args.drain,
        stream_args.start,
        stream_args.verdicts,
    ) == (0.4, True, "latest", None)
    assert parse("evaluate-model t m --threshold 0.3".split()).threshold == 0.3
    assert parse("--conf a=b=c --conf d=1 audit-topic t".split()).conf == [
        ("a", "b=c"),
        ("d", "1"),
    ]


def test_commands_load_csv_records_into_alerts_table(spark, tmp_path):
    csv_dir = write_csv_file(
        tmp_path / "in" / "a.csv",
        map(csv_line, [make_record(), make_record(label="Ash")]),
    )
    assert main(["publish-csv", csv_dir, f"{tmp_path}/topic"]) == 0
    assert (
        main(
            [
                "archive-alerts",
                *(f"{tmp_path}/{name}" for name in ("topic", "alerts", "progress")),
                "--drain",
            ]
        )
        == 0
    )
    assert [
        row["label"] for row in spark.read.parquet(f"{tmp_path}/alerts").collect()
    ] == ["Ash"]


def test_named_query_prints_or_saves_results(spark, awkward_tables, tmp_path, capsys):
    assert main(["query", "class_counts", awkward_tables]) == 0
    assert "keep_rate" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "sample_per_class",
                awkward_tables,
                "--cap",
                "3",
                "--save",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["mix-dataset", f"{tmp_path}/absent", f"{tmp_path}/mix"]) == 1
    assert "input not found" in capsys.readouterr().err
