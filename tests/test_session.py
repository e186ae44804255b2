"""The folder for written tables in a session that doesn't name one."""

import os
import subprocess
import sys

STORING_RUN = """
from salesframe.operators.ranking import global_row_number
from salesframe.session import get_session, scratch_path
spark = get_session("local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
path = scratch_path(spark, "numbers")
global_row_number(spark.range(10), ["id"]).write.parquet(path)
assert spark.read.parquet(path).count() == 10 and scratch_path(spark, "numbers") != path
"""


def test_tables_are_stored_without_a_configured_folder(tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    done = subprocess.run([sys.executable, "-c", STORING_RUN], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
