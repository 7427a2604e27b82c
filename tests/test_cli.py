"""The command line runs a job and writes its result."""

import os
import tempfile

from qalake.__main__ import main
from qalake.plans import gold
from tests.conftest import data_root


def test_job_command_writes_the_result(spark):
    raw = os.path.join(data_root(), "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="qalake-cli-"), "top_tags")
    main(["job", "plans.gold.top_tags_job", raw, "--out", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in gold.top_tags_job(spark, raw).collect())
