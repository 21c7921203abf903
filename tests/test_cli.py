"""The command line lists every job and runs one."""

from __future__ import annotations

from rillflow import cli


def test_run_writes_the_result(spark, sf0001, tmp_path, capsys):
    target = str(tmp_path / "counts")
    cli.main(["run", "insert_counter_batch", sf0001, "--show", "3", "--out", target])
    assert spark.read.parquet(target).count() > 0
    assert "n_inserts" in capsys.readouterr().out
