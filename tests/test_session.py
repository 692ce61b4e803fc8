"""The working folder of a plain local session."""

import os
import subprocess
import sys


def test_local_session_without_settings(tmp_path):
    code = ("from streamlens.session import build_session, work_dir\n"
            "spark = build_session('local[1]')\n"
            "path = work_dir(spark, 'run') + '/rows'\n"
            "spark.range(3).write.parquet(path)\n"
            "assert spark.range(3).checkpoint().count() == spark.read.parquet(path).count() == 3\n")
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path),
                        "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
