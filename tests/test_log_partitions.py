"""The prepared log is cut into partitions by its size."""

import handlog

from slaterank.plans import context


def test_log_is_partitioned_by_its_size(spark, tmp_path, monkeypatch):
    folder = handlog.write(spark, str(tmp_path))
    monkeypatch.setattr(context, "PARTITION_BYTES", 500, raising=False)
    assert context.ClickLog(spark, folder).prepared.rdd.getNumPartitions() > 8


def test_log_that_compresses_well_is_partitioned_by_its_rows(spark, tmp_path, monkeypatch):
    folder = handlog.write(spark, str(tmp_path))
    monkeypatch.setattr(context, "PARTITION_ROWS", 1, raising=False)
    rows = len(handlog.TRAIN + handlog.TEST)
    assert context.ClickLog(spark, folder).prepared.rdd.getNumPartitions() == rows
