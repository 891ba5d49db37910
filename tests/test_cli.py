import os

from stakeflow import __main__ as cli
from stakeflow.sources import store


def test_cli_lists_jobs_and_stores_result(spark, data_dir, scratch, capsys):
    names = cli.job_names()
    assert "investments_by_participation" in names and "warehouse" not in names
    out = os.path.join(scratch, "trend")
    cli.main(["investment_trend", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert "rows written to" in capsys.readouterr().out
    stored = store.read_table(spark, out)
    assert stored.columns == ["year", "pemex_mmusd", "private_mmusd"]
