"""Tests for CLI argument parsing and job dispatch."""

import pytest

from tallycast import cli
from tallycast.plans.loans.exploration import REPORTS
from tallycast.sources.schemas import FORECAST_INPUT, LEADS, LOANS, SERIES_TERMS
from tallycast.sources.storage import list_dir
from tallycast.sources.tables import table_path


@pytest.mark.parametrize("job", [[], *([name] for name in cli.JOBS)], ids=str)
def test_help_prints_usage_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*job, "--help"])
    assert "usage: tallycast" in capsys.readouterr().out


def test_option_types_are_inferred_from_defaults():
    args = cli.build_parser().parse_args(
        ["sales-train", "in", "out", "--learning-rates", "0.1", "0.3"]
    )
    assert (args.history_path, args.model_dir, args.learning_rates) == (
        "in",
        "out",
        [0.1, 0.3],
    )


def test_sales_forecast_writes_output_and_shows_first_rows(
    spark, tiny_dir, tmp_path, capsys
):
    paths = [
        table_path(tiny_dir, FORECAST_INPUT),
        table_path(tiny_dir, SERIES_TERMS),
        str(tmp_path),
    ]
    cli.main(["sales-forecast", *paths, "--show", "3"], spark)
    printed_rows = [
        line.replace(" ", "").split("|")[1:4]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    written_rows = sorted(spark.read.parquet(f"{tmp_path}/forecast").collect())
    assert printed_rows[1:] == [list(map(str, row[:3])) for row in written_rows[:3]]


def test_profiling_writes_every_report(spark, tiny_dir, tmp_path):
    cli.main(["loans-profile", table_path(tiny_dir, LOANS), str(tmp_path)], spark)
    assert list_dir(spark, str(tmp_path)) == sorted(
        report.__name__ for report in REPORTS
    )


def test_missing_model_path_exits_with_error_message(spark, tiny_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "leads-score",
                table_path(tiny_dir, LEADS),
                f"{tmp_path}/nowhere",
                str(tmp_path),
            ],
            spark,
        )
    assert capsys.readouterr().err.startswith("tallycast leads-score: no model at")
