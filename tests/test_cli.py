"""Tests for the command-line interface."""

import pytest

from tapeloom import cli
from tests.helpers import Site, ago, tick, values


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda job, site, *args: cli.main(
        [job, "--input", str(site.input), "--output", str(site.output), *args]
    )


def test_job_uses_as_of_time_and_persists_output_table(
    spark, tmp_path, command, capsys
):
    site = Site(spark, tmp_path, stock_prices=[tick(1, "ABC", 0, 10)])
    command("gold_symbol_snapshot", site, "--as-of", "2025-03-14T21:30+01:00")
    assert "ABC" in capsys.readouterr().out
    assert values(site.open().snapshot.read(), "processed_at") == [ago(hours=1)]


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path, command, capsys):
    site = Site(spark, tmp_path)
    command(
        "calendar_coverage",
        site,
        "--start",
        "2025-01-01",
        "--end",
        "2025-03-01",
        "--period",
        "month",
    )
    command("pivot_sector_volume", site, "--sectors", "Oil & Gas", "Mining")
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("date_month", "2025-02-01", "oil__gas", "mining")
    )


def test_failed_quality_check_exits_with_reason_and_resume_timestamp(
    spark, tmp_path, command
):
    with pytest.raises(SystemExit, match="2025-03-14T21:30.*no usable daily bars"):
        command(
            "nightly_refresh",
            Site(spark, tmp_path, quote_bars=[]),
            "--as-of",
            "2025-03-14T21:30Z",
        )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in cli.discover_jobs())
