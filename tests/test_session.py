import subprocess
import sys
import time

import pytest
from pyspark import cloudpickle

from offercast.ml import logistic, models
from offercast.session import CONCURRENT_JOBS, run_concurrently, run_once
from offercast.sources import deliveries


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        [deliveries.decode_files, logistic.logistic_sums, models.leaf_sums]
    )
    script = "import pickle, sys; sys.modules['offercast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_run_once_shares_result_across_concurrent_jobs(spark):
    calls = []

    def compute_result() -> str:
        calls.append(time.sleep(0.1))
        return "result"

    assert run_concurrently(spark, [run_once(compute_result)] * 4) == ["result"] * 4
    assert len(calls) == 1


def test_failed_job_cancels_pending_jobs(spark, configure):
    configure({CONCURRENT_JOBS.key: "1"})
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, *[lambda: finished.append(time.sleep(0.5))] * 20]
        )
    assert len(finished) < 20
