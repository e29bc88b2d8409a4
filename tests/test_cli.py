"""The command-line runner finds jobs by name and runs one."""

import pytest

from tessera.__main__ import find_job, jobs, main
from tessera.plans import retail


def test_jobs_are_listed_and_found():
    names = jobs()
    assert "sales_by_region" in names and "build_silver" in names and len(names) > 90
    assert find_job("sales_by_region") is retail.run_sales_by_region
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job_into_a_folder(spark, sf001, tmp_out):
    out = f"{tmp_out}/sales_by_region"
    main(["sales_by_region", sf001, "--out", out])
    got = spark.read.parquet(out)
    assert got.count() == retail.run_sales_by_region(spark, sf001).count() > 0
