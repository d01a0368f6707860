"""Test the CLI using the shared test Spark session."""

import re
from pathlib import Path

import pytest

from tidystay import cli
from tidystay.registry import get_all_jobs

pytestmark = pytest.mark.usefixtures("spark")


def test_passes_options_to_job_then_saves_and_shows_result(
    spark, small_data, out, capsys
):
    assert (
        cli.main(
            ["preview_calendar", "--data-dir", small_data, "--size", "3", "--save", out]
        )
        == 0
    )
    assert spark.read.parquet(out).count() == 3
    assert "row_no" in capsys.readouterr().out


def test_load_passes_upsert_verification(small_data, out):
    dir_args = ["--data-dir", small_data, "--output-dir", out]
    assert (
        cli.main(
            [
                "load_all_tables",
                *dir_args,
                "--job-name",
                "march",
                "--tables",
                "listings_edit",
                "calendar",
            ]
        )
        == 0
    )
    assert cli.main(["verify_upsert", *dir_args, "--fail-on-alert"]) == 0


@pytest.mark.parametrize(
    "job", ["quality_verdicts", "quality_report_listings", "declared_rules_report"]
)
def test_alert_sets_exit_code_only_with_fail_on_alert(awkward_data, job):
    args = [job, "--data-dir", awkward_data, "--show", "0"]
    assert cli.main(args) == 0
    assert cli.main([*args, "--fail-on-alert"]) == cli.EXIT_ALERT


@pytest.mark.parametrize(
    "arguments",
    [[], ["load_payouts"], ["load_reviews"], ["load_reviews", "--conf", "x"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (cli.build_parser().format_help(), readme):
        assert set(get_all_jobs()) <= set(re.findall(r"\w+", text))
