"""The command line runs a report and the monthly job on a month folder."""

from __future__ import annotations

import glob

from metered.__main__ import main


def test_report_command(spark, sf0001, capsys):
    assert main(["report", "trips_by_hour", "--input", sf0001, "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "hour_of_day" in out and "trip_count" in out


def test_monthly_command(spark, sf0001, scratch_dir, capsys):
    assert main(["monthly", "--input", sf0001, "--root", scratch_dir, "--database", "cli_wh"]) == 0
    out = capsys.readouterr().out
    assert "clean_rows" in out and "table:" in out
    assert glob.glob(f"{scratch_dir}/processed/2025/03/hour_of_day=*")
    assert len(glob.glob(f"{scratch_dir}/exports/trips_by_hour/*.csv")) == 1
    assert glob.glob(f"{scratch_dir}/models/2025/03/fare_model/*")
