"""Log preparation: deduplicate, stack the splits, mark targets, parse slates.

The prepared log is hash-partitioned by ``session_id`` once. Every later
session-scoped step (windows over a session, per-session aggregates, the
(session, city) sub-sessions) is keyed by a superset of ``session_id`` and so
reuses that partitioning without another shuffle. Sessions are short compared
with the log, so no partition is dominated by one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, split_pipe

LOG_COLUMNS = [
    "user_id",
    "session_id",
    "timestamp",
    "step",
    "action_type",
    "reference",
    "platform",
    "city",
    "device",
    "current_filters",
    "impressions",
    "prices",
]


def stack_splits(
    train: DataFrame, test: DataFrame, train_prefix: str = "t", partitions: int | None = None
) -> DataFrame:
    """Train and test actions in one frame, each action once, with ``is_train``.

    Train session ids get ``train_prefix`` so that a test session reusing a
    train session's code stays a separate session. Rows that
    repeat a session's step are copies (so columns nobody asks for need not be read) and
    dropped after the data is partitioned by session, so the deduplication
    and every later window share one shuffle. The rows grow many times when they are
    unpacked, so ``partitions`` should follow the size of the logs; without it Spark chooses.
    """
    tr = train.select(*LOG_COLUMNS).withColumns(
        {
            "session_id": F.concat(F.lit(train_prefix), F.col("session_id")),
            "is_train": F.lit(1),
        }
    )
    te = test.select(*LOG_COLUMNS).withColumn("is_train", F.lit(0))
    parts = [partitions] if partitions else []
    # In this order of keys the rows come out as the session windows need them.
    return tr.unionByName(te).repartition(*parts, "session_id").dropDuplicates(["session_id", "step", "is_train"])


def target_flag() -> Column:
    """1 on the clickouts to predict, else 0.

    Train: the clickout with the highest step of its session. Test: every
    clickout whose reference is NULL. Sessions without a clickout get none.
    """
    is_click = F.col("action_type") == CLICKOUT
    last_click = F.max(F.when(is_click, F.col("step"))).over(Window.partitionBy("session_id"))
    train_target = is_click & (F.col("step") == last_click)
    test_target = is_click & F.col("reference").isNull()
    return (
        F.when(F.col("is_train") == 1, train_target).otherwise(test_target).cast("int")
    )


def parse_slates(df: DataFrame) -> DataFrame:
    """Add ``impression_list``, ``price_list`` and ``valid_slate``.

    Prices become integers; a price that is not an integer becomes NULL in the
    list and marks the row ``valid_slate = 0``, as does a length mismatch
    between the two lists. Rows without a slate are valid.
    """
    imps = split_pipe("impressions")
    raw_prices = split_pipe("prices")
    prices = F.transform(raw_prices, lambda p: p.try_cast("bigint"))
    bad_price = F.exists(raw_prices, lambda p: p.try_cast("bigint").isNull())
    length_differs = F.coalesce(F.size(imps), F.lit(-1)) != F.coalesce(
        F.size(raw_prices), F.lit(-1)
    )
    valid = F.when(F.col("impressions").isNull() & F.col("prices").isNull(), 1).otherwise(
        F.when(length_differs | F.coalesce(bad_price, F.lit(False)), 0).otherwise(1)
    )
    return df.withColumns(
        {"impression_list": imps, "price_list": prices, "valid_slate": valid.cast("int")}
    )


def prepare_log(train: DataFrame, test: DataFrame, partitions: int | None = None) -> DataFrame:
    """The prepared log: one row per distinct action of both splits.

    Adds ``is_train``, ``is_y`` (target flag), ``event_time`` (UTC timestamp)
    and the parsed slate lists. Raw columns are kept unchanged.
    """
    return mark_and_parse(stack_splits(train, test, partitions=partitions))


def mark_and_parse(log: DataFrame) -> DataFrame:
    """The stacked log with target flags, event times and parsed slates."""
    log = log.withColumn("is_y", target_flag())
    log = log.withColumn("event_time", F.timestamp_seconds("timestamp"))
    return parse_slates(log)


def history(log: DataFrame) -> DataFrame:
    """Actions that are not targets: what features may learn from."""
    return log.filter(F.col("is_y") == 0)


def targets(log: DataFrame) -> DataFrame:
    """The clickouts to predict, one row per (session_id, step)."""
    return log.filter(F.col("is_y") == 1)


def sample_sessions(log: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Keep or drop whole sessions by a seeded hash of the session key.

    The decision depends on the seed and ``(is_train, session_id)`` only, so it
    does not change with partitioning or row order, and targets stay intact.
    """
    h = F.xxhash64(F.lit(seed), F.col("is_train"), F.col("session_id"))
    # Map the 64-bit hash to [0, 1) through its low 53 bits.
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return log.filter(u < F.lit(fraction))


def encode_city(log: DataFrame) -> DataFrame:
    """Dense 0-based city ids in order of first appearance.

    First appearance is the least (split, timestamp, session_id, step), train
    before test. The log is reduced to one row per city before any global
    ordering, and the number of cities is small, so the final numbering runs
    over a table the size of the city list.
    """
    first = log.groupBy("city").agg(
        F.min(
            F.struct(
                (1 - F.col("is_train")).alias("split"),
                F.col("timestamp"),
                F.col("session_id"),
                F.col("step"),
            )
        ).alias("first_seen")
    )
    order = Window.orderBy("first_seen")
    return first.select(
        "city", (F.row_number().over(order) - 1).cast("int").alias("city_id")
    )


def city_subsessions(log: DataFrame) -> DataFrame:
    """``sub_step``: 1-based count of the action within its (session, city)."""
    w = Window.partitionBy("session_id", "city").orderBy("step")
    return log.select(
        "session_id", "step", "city", F.row_number().over(w).cast("int").alias("sub_step")
    )


def country_name(city: str | Column = "city") -> Column:
    """Text after the last comma of ``City, Country``, trimmed."""
    c = F.col(city) if isinstance(city, str) else city
    return F.trim(F.substring_index(c, ",", -1))


def category_frequencies(log: DataFrame) -> DataFrame:
    """Share of log actions for each city, platform and country value.

    One aggregation over the log produces the counts of all three attributes
    (map-side partial aggregation keeps the hot city cheap); shares divide by
    the attribute's total, computed over the small per-value table.
    """
    long = log.select(
        F.explode(
            F.array(
                F.struct(F.lit("city").alias("attribute"), F.col("city").alias("value")),
                F.struct(
                    F.lit("platform").alias("attribute"), F.col("platform").alias("value")
                ),
                F.struct(
                    F.lit("country_name").alias("attribute"),
                    country_name("city").alias("value"),
                ),
            )
        ).alias("a")
    ).select("a.attribute", "a.value")
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("attribute").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, "attribute").select(
        "attribute", "value", "rows", (F.col("rows") / F.col("_total")).cast("double").alias("share")
    )
