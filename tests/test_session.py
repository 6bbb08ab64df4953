"""The shared folder of a local session that names none."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from pyspark.sql import SparkSession
from citystar.session import new_work_dir, shared_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
root = shared_dir(spark)
path = new_work_dir(spark, "rows")
spark.range(3).write.parquet(path)
assert shared_dir(spark) == root and path.startswith(root) and spark.read.parquet(path).checkpoint().count() == 3
print("written")
"""


def test_a_local_session_needs_no_shared_folder(tmp_path):
    (tmp_path / "spark-defaults.conf").write_text("")  # no setting of this machine applies
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).parents[1])}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("written"), done.stderr[-2000:]
