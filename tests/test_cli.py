"""The command-line entry point writes a job's result as Parquet."""

import os

from revlens.__main__ import main
from revlens.plans.moderation import run_flag_verdicts


def test_cli_writes_the_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "verdicts")
    assert main(["flag_verdicts", sf0001, out]) == 0
    written = spark.read.parquet(out)
    expected = run_flag_verdicts(spark, sf0001)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert main(["flag_verdicts", sf0001, out, "--mode", "overwrite"]) == 0
