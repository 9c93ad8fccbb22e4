"""The inputs of one run and the shared intermediate tables built from them.

``ClickLog`` reads the four tables of a data folder and exposes, lazily, the
prepared log, its session annotations, the targets, the candidates and the
per-item summaries. Each is defined once, so every job that needs, say, the
candidates uses the same plan, and a caller can persist or checkpoint any of
them in one place.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.operators import candidates as cand_ops
from slaterank.operators import catalogue as cat_ops
from slaterank.operators import items as item_ops
from slaterank.operators import log as log_ops
from slaterank.operators import sessions as sess_ops
from slaterank.session import shared_root, stored
from slaterank.sources.tables import (
    data_path,
    read_event_log,
    read_item_metadata,
    read_submission_template,
    stored_bytes,
)

# Default validation cutoff: 2018-11-05 09:00:00 UTC as epoch seconds.
VALIDATION_CUTOFF = 1541408400


# Stored bytes of the logs for each partition of sessions. Unpacked, with slates as lists,
# they take some thirty times as much memory.
PARTITION_BYTES = 8 << 20
# Actions for each partition at most: logs that compress well hold many in few bytes.
PARTITION_ROWS = 100_000


class ClickLog:
    """Tables of one data folder: raw inputs and shared derived tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cutoff: int = VALIDATION_CUTOFF,
        checkpoint: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.cutoff = cutoff
        self.checkpoint = checkpoint
        if checkpoint:
            shared_root(spark)

    # Raw inputs ---------------------------------------------------------
    @cached_property
    def train_raw(self) -> DataFrame:
        return read_event_log(self.spark, data_path(self.spark, self.data_dir, "train_log"))

    @cached_property
    def test_raw(self) -> DataFrame:
        return read_event_log(self.spark, data_path(self.spark, self.data_dir, "test_log"))

    @cached_property
    def items_raw(self) -> DataFrame:
        return read_item_metadata(self.spark, data_path(self.spark, self.data_dir, "item_metadata"))

    @cached_property
    def template(self) -> DataFrame:
        return read_submission_template(
            self.spark, data_path(self.spark, self.data_dir, "submission_template")
        )

    # Log ------------------------------------------------------------------
    @cached_property
    def partitions(self) -> int:
        """Partitions of the log by session: in step with its size, but no fewer than cores.

        The count of actions comes from the footers of Parquet files.
        """
        paths = [data_path(self.spark, self.data_dir, name) for name in ("train_log", "test_log")]
        size = sum(stored_bytes(self.spark, path) for path in paths)
        rows = self.train_raw.count() + self.test_raw.count()
        cores = self.spark.sparkContext.defaultParallelism
        return max(cores, -(-size // PARTITION_BYTES), -(-rows // PARTITION_ROWS))

    @cached_property
    def prepared(self) -> DataFrame:
        return log_ops.prepare_log(self.train_raw, self.test_raw, self.partitions)

    @property
    def log(self) -> DataFrame:
        """The prepared log; the stored one if there is one."""
        return self.annotated if self.checkpoint else self.prepared

    @cached_property
    def annotated(self) -> DataFrame:
        """The log with its session annotations.

        With ``checkpoint`` set it is stored once in the shared folder and everything
        else is built from that table, each reader loading its own columns only.
        """
        a = sess_ops.annotate_actions(self.prepared)
        return stored(a, "annotated-log") if self.checkpoint else a

    @cached_property
    def targets(self) -> DataFrame:
        """Targets with every target-level feature and their split."""
        t = sess_ops.target_features(self.annotated)
        return t.withColumn("split", split_column(self.cutoff))

    @cached_property
    def candidates(self) -> DataFrame:
        return cand_ops.explode_slates(self.targets)

    @cached_property
    def hist_clicks(self) -> DataFrame:
        return sess_ops.session_hist_clicks(self.log)

    # Summaries --------------------------------------------------------------
    @cached_property
    def session_items(self) -> DataFrame:
        return item_ops.session_items(self.annotated)

    @cached_property
    def item_stats(self) -> DataFrame:
        return item_ops.item_stats(self.session_items)

    @cached_property
    def coclick_edges(self) -> DataFrame:
        return item_ops.coclick_counts(self.session_items)

    @cached_property
    def transition_likelihood(self) -> DataFrame:
        return item_ops.transition_likelihood(self.annotated)

    @cached_property
    def t0(self) -> int:
        return sess_ops.first_clickout_time(self.log)

    # Catalogue --------------------------------------------------------------
    @cached_property
    def catalogue(self) -> DataFrame:
        return cat_ops.parse_catalogue(self.items_raw)

    @cached_property
    def item_classes(self) -> DataFrame:
        """(item as text, r6..r9, rating, star) for catalogued items."""
        rs = cat_ops.rating_and_star(self.catalogue)
        return rs.withColumn("item", cat_ops.item_key("item_id")).drop("item_id")


def split_column(cutoff: int = VALIDATION_CUTOFF):
    """'fit' / 'validation' for train targets before / from ``cutoff``; 'test'."""
    return (
        F.when(F.col("is_train") == 0, F.lit("test"))
        .when(F.col("timestamp") < F.lit(cutoff), F.lit("fit"))
        .otherwise(F.lit("validation"))
    )
