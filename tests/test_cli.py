"""The command-line runner writes a job's result."""

from retailflow.__main__ import jobs, main
from tests.fixture_rows import frames


def test_lists_and_runs_a_job(spark, scratch, capsys):
    assert main(["--list"]) == 0
    assert "top_skus_per_store" in capsys.readouterr().out
    assert "daily_target_attainment" in jobs()
    for name, df in frames(spark).items():
        df.write.parquet(f"{scratch}/src/{name}.parquet")
    assert main(["hourly_revenue", f"{scratch}/src", f"{scratch}/out"]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()) == [
        (0, 1, 25.0), (12, 2, 21.0)]
