"""Faults in the raw logs and the answer template, counted and set aside.

Each row gets the list of checks it fails; rows that fail none are dropped at once. The
others go to a quarantine table, once for each failed check, and the counts are read from
there, so what is counted is what can be inspected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, ITEM_ACTIONS, split_pipe
from slaterank.operators.catalogue import item_key
from slaterank.session import stored

LOG_CHECKS = [
    "repeated_row",
    "time_goes_back",
    "step_gap",
    "bad_slate",
    "reference_not_in_slate",
    "unknown_item",
    "shared_session",
]
TEMPLATE_CHECKS = ["no_target"]


def _failed(checks: dict[str, Column]) -> Column:
    """Names of the checks that hold; NULL is no failure."""
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda c: c.isNotNull())


def log_faults(
    log: DataFrame, other: DataFrame, items: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Rows of one raw log with ``check_name``, one for each check that they fail.

    A row that occurs n times fails ``repeated_row`` n - 1 times and every other check once.
    ``other`` is the other log, ``items`` the catalogue. ``partitions`` should follow the size
    of the log; without it Spark chooses.
    """
    # Equal rows share a session, so one shuffle serves the copies, the steps and the sessions.
    parts = [partitions] if partitions else []
    rows = log.repartition(*parts, "session_id").groupBy(*log.columns).agg(F.count("*").alias("copies"))
    steps = Window.partitionBy("session_id").orderBy("step")
    is_item = F.col("action_type").isin(*ITEM_ACTIONS) & F.col("reference").isNotNull()
    known = items.select(item_key("item_id").alias("reference"))
    unknown = log.where(is_item).select("reference").distinct().join(known, "reference", "left_anti")
    # Stored, so that the planner knows how few they are and leaves the log where it is.
    unknown = stored(unknown.withColumn("unknown", F.lit(True)), "unknown-items")
    shared = other.select("session_id", F.lit(True).alias("shared")).distinct()
    is_click = F.col("action_type") == CLICKOUT
    slate, prices = split_pipe("impressions"), split_pipe("prices")
    no_number = F.exists(prices, lambda p: ~p.rlike("^-?[0-9]+$"))
    incomplete = F.col("impressions").isNull() | F.col("prices").isNull()
    checks = {
        "time_goes_back": F.col("timestamp") < F.col("time_before"),
        "step_gap": (F.col("step") != 1) & ~F.col("step_before").eqNullSafe(F.col("step") - 1),
        "bad_slate": is_click & (incomplete | (F.size(slate) != F.size(prices)) | no_number),
        "reference_not_in_slate": is_click & ~F.array_contains(slate, F.col("reference")),
        "unknown_item": is_item & F.col("unknown"),
        "shared_session": F.col("shared"),
    }
    repeats = F.array_repeat(F.lit("repeated_row"), (F.col("copies") - 1).cast("int"))
    marked = (
        rows.withColumns(
            {"time_before": F.lag("timestamp").over(steps), "step_before": F.lag("step").over(steps)}
        )
        .join(shared, "session_id", "left")
        .join(unknown, "reference", "left")
    )
    failed = F.explode(F.concat(_failed(checks), repeats)).alias("check_name")
    return marked.select(*log.columns, failed)


def template_faults(template: DataFrame, test_log: DataFrame) -> DataFrame:
    """Rows of the answer template that no target of the test log matches."""
    keys = ["user_id", "session_id", "step"]
    targets = test_log.where((F.col("action_type") == CLICKOUT) & F.col("reference").isNull())
    lost = template.join(targets.select(*keys), keys, "left_anti")
    return lost.select(*template.columns, F.lit("no_target").alias("check_name"))


def fault_counts(faults: DataFrame, tables: dict[str, list[str]]) -> DataFrame:
    """(table_name, check_name, violations) for all checks of ``tables``, also without faults."""
    rows = [(table, check) for table, checks in tables.items() for check in checks]
    every = faults.sparkSession.createDataFrame(rows, "table_name string, check_name string")
    found = faults.groupBy("table_name", "check_name").agg(F.count("*").alias("n"))
    return every.join(found, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", F.coalesce("n", F.lit(0)).cast("long").alias("violations")
    )
