"""The jobs run on workers that cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tastegrid.llm.queries import JOBS
from tastegrid.session import in_parallel
from tests.support import local_session, sample_folder

spark = local_session(sys.argv[2])
assert all(in_parallel(spark, lambda job: job(spark, sample_folder("sf0.01")).collect(), JOBS))
"""


def test_jobs_ship_task_code_to_workers(tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(__file__).parents[2]),
        str(tmp_path),
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
