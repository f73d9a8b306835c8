"""Test that task code runs on executors that have the dependencies installed, but not this package."""

import subprocess
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from martsmith.plans.catalog import crawl


@pytest.mark.parametrize(
    "task",
    [partial(crawl.markup.read_page, "http://shop.example/", "<p>")],
)
def test_task_code_runs_without_package_installed(task, tmp_path):
    script = "import pickle, sys; sys.modules['martsmith'] = None; assert list(pickle.load(sys.stdin.buffer)())"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
        check=True,
    )
