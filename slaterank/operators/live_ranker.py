"""A small ranker for answers that cannot wait for the full feature table.

Its features need the target's own slate, the item actions before it in its session, and
how often each item was shown and clicked on earlier days. Item counts are kept by day, so a
target of the past gets the features that it would have had then, and no fit sees its own
answers in them. The score is a weighted sum, fitted by logistic regression on the clicks,
so a saved model is a table of weights and a table of item counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, ITEM_ACTIONS, SECONDS_PER_DAY
from slaterank.session import stored

FEATURES = [
    "first_place",
    "log_place",
    "price_gap",
    "is_last",
    "is_next",
    "touched",
    "clicked_before",
    "log_clicks",
    "click_rate",
]
KEY = ["session_id", "step"]
# Columns of the prepared log that the ranker reads.
LOG_INPUTS = [
    *KEY, "timestamp", "action_type", "reference", "impression_list", "price_list", "is_train", "is_y",
]


def utc_day(timestamp: str = "timestamp") -> Column:
    """Days since 1970 of epoch seconds."""
    return F.floor(F.col(timestamp) / SECONDS_PER_DAY).cast("int")


def daily_item_counts(log: DataFrame) -> DataFrame:
    """(item, days): displays and clicks of each item for each UTC day of the prepared log."""
    clickouts = log.where((F.col("action_type") == CLICKOUT) & F.col("reference").isNotNull())
    day = utc_day().alias("day")
    shown = clickouts.select(F.explode("impression_list").alias("item"), day, F.lit(0).alias("clicks"))
    shown = shown.withColumn("displays", F.lit(1))
    clicked = clickouts.select(
        F.col("reference").alias("item"), day, F.lit(1).alias("clicks"), F.lit(0).alias("displays")
    )
    counts = shown.unionByName(clicked).groupBy("item", "day").agg(
        F.sum("clicks").alias("clicks"), F.sum("displays").alias("displays")
    )
    return counts.groupBy("item").agg(F.collect_list(F.struct("day", "clicks", "displays")).alias("days"))


def _before(day: Column, what: str) -> Column:
    """Sum of ``what`` over an item's days before ``day``."""
    earlier = F.filter("days", lambda d: d.day < day)
    total = F.aggregate(earlier, F.lit(0).cast("long"), lambda sum_, d: sum_ + d[what])
    return F.coalesce(total, F.lit(0).cast("long"))


def live_features(targets: DataFrame, actions: DataFrame, items: DataFrame) -> DataFrame:
    """One row per candidate of ``targets`` with ``FEATURES`` and the item's earlier clicks.

    ``targets`` are rows of the prepared log and keep their columns. ``actions`` are rows of
    the same sessions; those at lower steps that are not dated after the target's day count.
    A target without a slate has one row, without a position.
    """
    touches = actions.where(F.col("action_type").isin(*ITEM_ACTIONS) & F.col("reference").isNotNull())
    touches = touches.select(
        "session_id", F.col("step").alias("at"), utc_day().alias("on"), F.col("reference").alias("item"),
        (F.col("action_type") == CLICKOUT).cast("int").alias("click"),
    )
    targets = targets.withColumn("day", utc_day())
    before = targets.select(*KEY, "day").join(touches, "session_id").where("at < step and on <= day")
    touched = before.groupBy(*KEY, "item").agg(
        F.count("*").alias("touches"), F.max("click").alias("clicked_before"), F.max("at").alias("at")
    )
    context = touched.groupBy(*KEY).agg(
        F.collect_list(F.struct("item", "touches", "clicked_before")).alias("context"),
        F.max_by("item", "at").alias("last_item"),
    )
    slates = targets.join(context, KEY, "left").withColumns(
        {
            "last_place": F.array_position("impression_list", F.col("last_item")) - 1,
            "mean_price": F.expr("aggregate(price_list, 0D, (a, p) -> a + coalesce(p, 0)) / size(price_list)"),
        }
    )
    shown = slates.select("*", F.posexplode_outer("impression_list").alias("position", "item"))
    # What needs the slate or the session is worked out here, so that neither travels to the
    # item counts with every displayed item.
    own = F.get(F.filter("context", lambda c: c["item"] == F.col("item")), 0)
    shown = shown.withColumns(
        {
            "touches": own["touches"],
            "clicked_before": own["clicked_before"],
            "price_gap": F.get("price_list", F.col("position")) / F.col("mean_price") - 1,
            "is_last": F.col("item") == F.col("last_item"),
            "is_next": (F.col("last_place") >= 0) & (F.col("position") == F.col("last_place") + 1),
        }
    )
    rows = shown.join(items, "item", "left").withColumns(
        {
            "earlier_clicks": _before(F.col("day"), "clicks"),
            "earlier_displays": _before(F.col("day"), "displays"),
        }
    )
    values = {
        "first_place": F.col("position") == 0,
        "log_place": F.log1p("position"),
        "price_gap": F.greatest(F.least("price_gap", F.lit(3.0)), F.lit(-1.0)),
        "is_last": F.col("is_last"),
        "is_next": F.col("is_next"),
        "touched": F.log1p("touches"),
        "clicked_before": F.col("clicked_before"),
        "log_clicks": F.log1p("earlier_clicks"),
        "click_rate": F.col("earlier_clicks") / (F.col("earlier_displays") + 20),
    }
    filled = {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()}
    return rows.withColumns(filled).drop("days", "context", "touches", "mean_price", "last_place")


def clicked() -> Column:
    """1 on candidates that show the clicked item, else 0."""
    return F.coalesce((F.col("item") == F.col("reference")).cast("int"), F.lit(0)).alias("clicked")


@dataclass
class LiveRanker:
    """Weights of ``FEATURES`` and the item counts that go with them."""

    weights: dict[str, float]
    items: DataFrame

    @staticmethod
    def fit_weights(candidates: DataFrame) -> dict[str, float]:
        """Weights that tell clicked candidates from others; ``candidates`` has ``clicked``."""
        rows = candidates.where("position is not null")
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        rows = rows.select("features", F.col("clicked").cast("double").alias("label"))
        model = LogisticRegression(maxIter=30, regParam=1e-4).fit(rows)
        return dict(zip(FEATURES, model.coefficientMatrix.toArray()[0].tolist()))

    @staticmethod
    def score(weights: dict[str, float]) -> Column:
        return sum((F.col(name) * F.lit(weight) for name, weight in weights.items()), F.lit(0.0))

    @classmethod
    def fit(cls, log: DataFrame, items: DataFrame) -> LiveRanker:
        """Fitted on all train targets of the prepared ``log``."""
        targets = log.where("is_y = 1 and is_train = 1")
        candidates = live_features(targets, log, items)
        return cls(cls.fit_weights(stored(candidates.select("position", clicked(), *FEATURES), "clicks")), items)

    def save(self, path: str) -> None:
        self.items.write.parquet(f"{path}/items")
        weights = self.items.sparkSession.createDataFrame(list(self.weights.items()), "name string, weight double")
        weights.coalesce(1).write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LiveRanker:
        weights = spark.read.parquet(f"{path}/weights").collect()
        return cls({row.name: row.weight for row in weights}, spark.read.parquet(f"{path}/items"))

    def rank(self, targets: DataFrame, actions: DataFrame) -> DataFrame:
        """(session_id, step, item_recommendations) of ``targets``, best first.

        Equal scores keep their order in the slate. Targets without a slate get NULL.
        """
        scored = live_features(targets.select(*KEY, "timestamp", "impression_list", "price_list"), actions, self.items)
        # Scores are rounded, so the order does not hang on the order of additions.
        best = F.struct((-F.round(self.score(self.weights), 9)).alias("minus"), "position", "item")
        scored = scored.where("position is not null")
        lists = scored.groupBy(*KEY).agg(F.sort_array(F.collect_list(best)).alias("order"))
        names = F.array_join(F.transform("order", lambda c: c.item), " ")
        return targets.select(*KEY).join(lists, KEY, "left").select(*KEY, names.alias("item_recommendations"))
