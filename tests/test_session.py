"""Jobs run in a plain session that names no checkpoint folder."""

import os
import subprocess
import sys

PLAIN = """
import sys
from pyspark.sql import SparkSession
from panelcast.jobs import features
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert features.median_activation_delay(spark, sys.argv[1]).count() == 1
assert features.label_dictionary(spark, sys.argv[1]).count() > 0
"""


def test_plain_session(sf_tiny):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", PLAIN, sf_tiny], cwd=root, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
