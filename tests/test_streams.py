"""Streams stopped and restarted in another session keep one right row for each key."""

import os
import shutil
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F
from slaterank.streaming import jobs

STREAMS = ["stream_item_click_counts", "stream_session_summary", "stream_rank_targets"]
RUN = """
import sys
from slaterank.session import local_session
from slaterank.streaming import jobs
spark = local_session(cores=4, shuffle_partitions=2, checkpoint_dir=sys.argv[2])
for name in sys.argv[3:]:
    options = {"model_path": sys.argv[2] + "/ranker"} if name == "stream_rank_targets" else {}
    rows = getattr(jobs, name)(spark, sys.argv[1], **options)
    rows.write.mode("overwrite").parquet(f"{sys.argv[2]}/result-{name}")
spark.stop()
"""


def run_alone(data, state):
    """All streams in a Spark session and process of their own."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}"}
    subprocess.run([sys.executable, "-c", RUN, data, state, *STREAMS], check=True, env=env, timeout=600)


@pytest.fixture(scope="module")
def halves(spark, data_root):
    """Both logs in two files: later rows of a session may arrive first, and rows twice."""
    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="halves-")
    shutil.copy(os.path.join(source, "item_metadata.parquet"), folder)
    for name in ("train_log", "test_log"):
        log = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        late = F.crc32(F.concat_ws(":", "session_id", "step")) % 3
        os.mkdir(f"{folder}/{name}.parquet")
        for part, kept in (("first", late > 0), ("second", late < 2)):
            log.where(kept).toPandas().to_parquet(f"{folder}/{part}-{name}.parquet")
    return folder


def test_restart_in_a_new_session(spark, halves):
    state = tempfile.mkdtemp(prefix="state-")
    for part in ("first", "second"):
        for name in ("train_log", "test_log"):
            shutil.copy(f"{halves}/{part}-{name}.parquet", f"{halves}/{name}.parquet/{part}.parquet")
        run_alone(halves, state)
    keys = {STREAMS[0]: ["day", "reference"], STREAMS[1]: ["session_id"], STREAMS[2]: ["session_id", "step"]}
    for name, key in keys.items():
        # The first run fitted the ranker, so both sides rank by the same weights.
        options = {"model_path": f"{state}/ranker"} if name == "stream_rank_targets" else {}
        want = getattr(jobs, name)(spark, halves, **options)
        found = spark.read.parquet(f"{state}/result-{name}")
        assert found.count() == found.select(*key).distinct().count() > 0
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
    lists = found.join(spark.read.parquet(f"{halves}/test_log.parquet").distinct(), ["session_id", "step"])
    for row in lists.collect():
        assert sorted((row.item_recommendations or "").split()) == sorted((row.impressions or "").split("|"))
