"""What travels between tasks when logs are audited and slates are ranked."""

import re

import handlog
import pytest

from slaterank.operators import audit, live_ranker
from slaterank.plans.context import ClickLog


def exchanges(df, capsys):
    """Columns by which ``df`` shuffles rows, once for each shuffle."""
    capsys.readouterr()
    df.explain()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    return [re.sub(r"#\d+L?", "", k) for k in keys]


def test_audit_shuffles_a_log_by_session_only(spark, tmp_path, capsys):
    c = ClickLog(spark, handlog.write(spark, str(tmp_path)))
    faults = audit.log_faults(c.train_raw, c.test_raw, c.items_raw)
    assert {key.removesuffix(", true") for key in exchanges(faults, capsys)} == {"session_id"}


def test_displayed_items_travel_only_to_their_counts(spark, tmp_path, capsys):
    log = ClickLog(spark, handlog.write(spark, str(tmp_path))).log.where("is_train = 1").localCheckpoint()
    items = live_ranker.daily_item_counts(log).localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = live_ranker.live_features(log.where("is_y = 1"), log, items)
        keys = exchanges(rows.select("position", *live_ranker.FEATURES), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "session_id, step, item" not in keys
    assert keys.count("item") == 2


@pytest.fixture(scope="module")
def slates(spark):
    rows = [(f"s{t}", 1, p, int(p == t % 4), float(p == t % 4), float(t * p % 5)) for t in range(60) for p in range(6)]
    return spark.createDataFrame(rows, "session_id string, step int, position int, clicked int, f1 double, f2 double")
