import os

from casework.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    jobs = available_jobs()
    assert len(jobs) >= 55 and all(fn.__doc__ for fn in jobs.values())
    assert "weekly_refresh" in out


def test_job_writes_result(spark, data_root, scratch):
    out = os.path.join(scratch, "result")
    assert main(["unique_requests", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
