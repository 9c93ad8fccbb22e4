"""Structured Streaming jobs over the action log read as a stream of files.

They keep their progress in a checkpoint folder under the session's checkpoint root, so a
stopped job restarts where it left off, also in a later session, without losing or repeating
rows:

* ``stream_test_targets`` appends each test target once to a Parquet table. The file sink and
  the checkpoint together make the output exactly-once; repeated rows are dropped by a
  stateful ``dropDuplicates`` on the action key.
* ``stream_item_click_counts`` and ``stream_session_summary`` keep running aggregates and emit,
  per micro-batch, the keys whose value changed. Those are merged into a table that holds one
  row for each key.
* ``stream_rank_targets`` merges the actions of each micro-batch into a table, ranks the
  targets of the sessions that it touched anew and merges the lists likewise.

Late rows must always count, so state has no watermark and never expires. It is kept on disk
(RocksDB), where executor memory does not bound it.

Every job runs with ``availableNow`` by default: it drains what is there and stops, which
suits scheduled runs; pass another trigger to keep it running.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, ITEM_ACTIONS, SECONDS_PER_DAY, split_pipe
from slaterank.operators.live_ranker import LOG_INPUTS, LiveRanker, daily_item_counts
from slaterank.operators.log import parse_slates
from slaterank.plans.context import ClickLog
from slaterank.session import shared_root, stored
from slaterank.sources.tables import EVENT_LOG_SCHEMA, data_path, exists, is_file
from slaterank.streaming.merge import KeyedTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TARGET_LIST = "session_id string, step int, user_id string, timestamp bigint, item_recommendations string"


def _stream_dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(checkpoint, output) folders of one stream over one source path."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    root = os.path.join(shared_root(spark), "slaterank", "streams", f"{name}-{tag}")
    return os.path.join(root, "checkpoint"), os.path.join(root, "table")


def read_log_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The action log at ``path`` (a file or a folder of files) as a stream."""
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fmt = "csv" if path.endswith(".csv") else "parquet"
    if fmt == "csv":
        reader = reader.option("header", True)
    if is_file(spark, path):
        # A file stream source watches a folder; a single file is its folder
        # filtered to that name.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).format(fmt).load(folder)
    return reader.format(fmt).load(path)


def test_targets(stream: DataFrame) -> DataFrame:
    """Each test target (a clickout with a NULL reference) once, with slate size."""
    targets = stream.filter(
        (F.col("action_type") == CLICKOUT) & F.col("reference").isNull()
    ).dropDuplicates(["session_id", "step"])
    return targets.select(
        "session_id", "step", "user_id", "timestamp", "city", "platform", "device",
        F.size(split_pipe("impressions")).cast("int").alias("n_imps"),
    )


def item_click_counts(stream: DataFrame) -> DataFrame:
    """Running clickouts per (UTC day, reference), each action counted once."""
    clicks = stream.filter(
        (F.col("action_type") == CLICKOUT) & F.col("reference").isNotNull()
    ).dropDuplicates(["session_id", "step"])
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / SECONDS_PER_DAY).cast("int"))
    return clicks.groupBy(day.alias("day"), "reference").agg(
        F.count(F.lit(1)).alias("clicks")
    )


def session_summary(stream: DataFrame) -> DataFrame:
    """Running per-session summary, each action counted once."""
    actions = stream.dropDuplicates(["session_id", "step"])
    is_click = F.col("action_type") == CLICKOUT
    return actions.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(is_click.cast("bigint")).alias("n_clickouts"),
        F.max(F.when(is_click, F.col("step"))).alias("last_clickout_step"),
        F.size(F.collect_set("city")).cast("bigint").alias("n_cities"),
    )


def _run(query, trigger: dict | None):
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        q = query.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if not trigger:
        q.awaitTermination()
    return q


def stream_test_targets(
    spark: SparkSession, data_dir: str, trigger: dict | None = None
) -> DataFrame:
    source = data_path(spark, data_dir, "test_log")
    ckpt, table = _stream_dirs(spark, "test_targets", source)
    out = test_targets(read_log_stream(spark, source))
    _run(
        out.writeStream.format("parquet")
        .option("checkpointLocation", ckpt)
        .option("path", table)
        .outputMode("append"),
        trigger,
    )
    return spark.read.schema(
        "session_id string, step int, user_id string, timestamp bigint, city string, "
        "platform string, device string, n_imps int"
    ).parquet(table)


def stream_item_click_counts(
    spark: SparkSession, data_dir: str, trigger: dict | None = None
) -> DataFrame:
    source = data_path(spark, data_dir, "train_log")
    ckpt, path = _stream_dirs(spark, "item_click_counts", source)
    table = KeyedTable(path, "day date, reference string, clicks bigint", ["day", "reference"], ["day"])
    out = item_click_counts(read_log_stream(spark, source)).writeStream.outputMode("update")
    _run(out.option("checkpointLocation", ckpt).foreachBatch(table.write_batch), trigger)
    return table.read(spark).drop("bucket")


def stream_session_summary(
    spark: SparkSession, data_dir: str, trigger: dict | None = None
) -> DataFrame:
    source = data_path(spark, data_dir, "train_log")
    ckpt, path = _stream_dirs(spark, "session_summary", source)
    schema = (
        "session_id string, n_events bigint, first_ts bigint, last_ts bigint, "
        "n_clickouts bigint, last_clickout_step int, n_cities bigint"
    )
    table = KeyedTable(path, schema, ["session_id"], ["session_id"])
    out = session_summary(read_log_stream(spark, source)).writeStream.outputMode("update")
    _run(out.option("checkpointLocation", ckpt).foreachBatch(table.write_batch), trigger)
    return table.read(spark).drop("bucket")


def _saved_ranker(spark: SparkSession, data_dir: str, path: str) -> str:
    """The ranker of ``data_dir``'s train log at ``path``, fitted unless it is there."""
    if not exists(spark, f"{path}/weights/_SUCCESS"):
        log = ClickLog(spark, data_dir).log.where("is_train = 1")
        log = stored(log.select(*LOG_INPUTS), "prepared-log")
        items = stored(daily_item_counts(log), "item-days")
        LiveRanker.fit(log, items).save(path)
    return path


def rank_targets(model_path: str, actions: KeyedTable, lists: KeyedTable):
    """foreachBatch sink: ranks all targets of the sessions that a batch brings news of.

    A target's list depends on all stored actions of its session at lower steps, so a late
    action revises it, and the order in which rows arrive does not matter.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            actions.merge(batch, batch_id)
            sessions = batch.select("session_id").distinct()
            known = parse_slates(actions.rows_of(batch).join(sessions, "session_id", "left_semi"))
            is_target = (F.col("action_type") == CLICKOUT) & F.col("reference").isNull()
            ranker = LiveRanker.load(batch.sparkSession, model_path)
            ranked = ranker.rank(known.where(is_target), known)
            targets = known.where(is_target).select("session_id", "step", "user_id", "timestamp")
            lists.write_batch(targets.join(ranked, ["session_id", "step"]), batch_id)
        batch.unpersist()

    return write


def stream_rank_targets(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    model_path: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Each test target's slate, best first, kept up to date as the test log arrives.

    The ranker is fitted on the train log and saved at ``model_path`` before the stream
    starts; a restart loads it from there.
    """
    source = data_path(spark, data_dir, "test_log")
    ckpt, path = _stream_dirs(spark, "rank_targets", source)
    model_path = _saved_ranker(spark, data_dir, model_path or f"{os.path.dirname(ckpt)}/ranker")
    key = ["session_id", "step"]
    schema = (
        "session_id string, step int, user_id string, timestamp bigint, action_type string, "
        "reference string, impressions string, prices string"
    )
    actions = KeyedTable(f"{path}-actions", schema, key, ["session_id"])
    lists = KeyedTable(path, TARGET_LIST, key, ["session_id"])
    rows = read_log_stream(spark, source, max_files).where(F.col("action_type").isin(*ITEM_ACTIONS))
    rows = rows.select("session_id", "step", "user_id", "timestamp", "action_type", "reference", "impressions", "prices")
    out = rows.writeStream.option("checkpointLocation", ckpt)
    _run(out.foreachBatch(rank_targets(model_path, actions, lists)), trigger)
    return lists.read(spark).drop("bucket")
