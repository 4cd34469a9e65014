"""The command-line jobs, run end to end on saved tables."""

import os

import pytest

from changeflow import cli
from changeflow.plans import binlog
from changeflow.streaming import runner
from oracle import data_dir


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit) as stop:
        cli.main(["--help"])
    assert stop.value.code == 0
    out = capsys.readouterr().out
    for job in ("daily-uv", "change-audit", "word-count", "hour-keys-uv"):
        assert job in out


def test_change_audit_job_runs_until_idle(spark, scratch):
    base = data_dir("odd")
    entries = os.path.join(scratch, "entries")
    spark.read.parquet(f"{base}/binlog_entries.parquet").write.parquet(entries)
    out = os.path.join(scratch, "audit")
    cli.main(["change-audit", "--entries", entries, "--out", out, "--idle-seconds", "4"])
    got = runner.read_parts(spark, out).drop(runner.BATCH, "batch_no")
    want = binlog.change_audit_columns(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
