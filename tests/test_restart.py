"""Stored state outlives an application: two processes, one after the other, share a stream."""

import os
import subprocess
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from tablecraft.streaming.weblog import ingest_access_log_stream

shared, watched, first, last, *output = sys.argv[1:]
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
builder = builder.config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", shared)
if output:
    builder = builder.config("spark.tablecraft.output.dir", output[0])
spark = builder.getOrCreate()
line = 'h{} - - [01/Mar/2025:00:00:0{} -0400] "GET /a HTTP/1.0" 200 5'
rows = [(i, line.format(i, i)) for i in range(int(first), int(last))]
spark.createDataFrame(rows, "line_id long, line string").coalesce(1).write.mode("append").parquet(watched)
print("ids", sorted(r["line_id"] for r in ingest_access_log_stream(spark, watched).collect()))
"""


@pytest.mark.parametrize("own_output", [False, True])
def test_stream_goes_on_in_a_new_process(tmp_path, own_output):
    folders = [str(tmp_path / "shared"), str(tmp_path / "watched")]
    output = [str(tmp_path / "out")] if own_output else []
    said = []
    for first, last in ((0, 3), (3, 5)):
        run = subprocess.run(
            [sys.executable, "-c", APPLICATION, *folders, str(first), str(last), *output],
            capture_output=True, text=True, env=os.environ | {"PYTHONPATH": ROOT}, check=True,
        )
        said.append(run.stdout.strip().splitlines()[-1])
    assert said == ["ids [0, 1, 2]", "ids [0, 1, 2, 3, 4]"]
