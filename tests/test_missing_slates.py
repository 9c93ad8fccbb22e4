"""Targets without a slate or price keep their place in every result."""

import handlog
import pytest

from slaterank.plans import jobs
from slaterank.sources.tables import EVENT_LOG_SCHEMA


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """The hand-worked log with a train and a test target that lack a slate, and a
    train target whose first price is missing."""
    folder = handlog.write(spark, str(tmp_path_factory.mktemp("missing")))
    row = handlog._row
    train = [
        *handlog.TRAIN,
        row("D", 1, 3000, "clickout item", "1", user="u4"),
        row("E", 1, 4000, "clickout item", "2", handlog.SLATE, "u5"),
        row("E", 2, 4010, "clickout item", "1", ("1|2", "|200"), "u5"),
    ]
    test = [*handlog.TEST, row("F", 1, 5000, "clickout item", None, user="u6")]
    for name, rows in (("train_log", train), ("test_log", test)):
        frame = spark.createDataFrame(rows, EVENT_LOG_SCHEMA)
        frame.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_target_counts(spark, data):
    groups = {r.session_id: r.n_candidates for r in jobs.query_groups(spark, data).collect()}
    assert groups == {"tA": 3, "tB": 3, "tD": 0, "tE": 2, "C": 2, "F": 0}
    assert jobs.mean_reciprocal_rank(spark, data).first().targets == 4
    assert {r.targets for r in jobs.ndcg_at_k(spark, data).collect()} == {4}
    lists = jobs.recommendation_lists(spark, data).collect()
    assert {r.session_id: r.item_recommendations for r in lists} == {"C": "2 3", "F": None}


def test_missing_price_has_no_ratio(spark, data):
    rows = jobs.clicked_price_ratio(spark, data).where("session_id = 'tE'").collect()
    found = {r.position: r.clickouted_price_diff for r in rows}
    assert found == {0: None, 1: 1.0}
