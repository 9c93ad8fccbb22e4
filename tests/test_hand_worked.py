"""Feature values on the hand-worked log match the values worked out by hand."""

import tempfile

import handlog
import pytest

from slaterank.operators import items
from slaterank.plans import jobs

A = "tA"


@pytest.fixture(scope="module")
def data(spark):
    return handlog.write(spark, tempfile.mkdtemp(prefix="handlog-"))


def by_position(df, session=A, step=5):
    rows = df.filter((df.session_id == session) & (df.step == step)).collect()
    return {r["position"]: r for r in rows}


def col(df, name, session=A, step=5):
    rows = by_position(df, session, step)
    return [rows[p][name] for p in sorted(rows)]


def approx(values):
    return pytest.approx(values, rel=1e-6, abs=1e-6)


def test_candidates_and_labels(spark, data):
    c = jobs.candidate_rows(spark, data)
    assert col(c, "clicked") == [0, 0, 1]
    assert col(c, "pos_rate") == approx([0, 1 / 3, 2 / 3])
    assert c.filter(c.session_id == "C").count() == 2


def test_last_touched(spark, data):
    df = jobs.last_touched_item(spark, data)
    assert col(df, "is_last") == [0, 0, 1]
    assert col(df, "elapsed_time_between_is_last") == [40, 40, 40]


def test_price_features(spark, data):
    p = jobs.slate_price_features(spark, data)
    assert col(p, "price_norm") == approx([-1.224745, 0.0, 1.224745])
    assert col(p, "price_norm_rank") == approx([3, 2, 1])
    assert col(p, "price_norm_rank", "tB", 4) == approx([1, 2.5, 2.5])
    assert col(p, "price_norm", "C", 1) == [None, None]
    d = jobs.discount_rate(spark, data)
    assert col(d, "discount_rate") == approx([2 / 3, 1, 1.125])


def test_session_click_features(spark, data):
    s = jobs.click_position_stats(spark, data)
    assert col(s, "co_pos_min_diff") == [-1, 0, 1]
    assert col(s, "clickouted_pos_max_diff") == [1, 0, -1]
    assert col(jobs.clicked_in_session(spark, data), "clickouted") == [0, 1, 0]
    assert col(jobs.second_last_match(spark, data), "is_last_last") == [0, 1, 0]
    r = jobs.clicked_price_ratio(spark, data)
    assert col(r, "clickouted_price_diff") == approx([0.5, 1, 1.5])
    assert col(r, "couted_price_mean", "C", 1) == [-1.0, -1.0]
    assert col(r, "clickouted_price_diff", "C", 1) == [0.0, 0.0]


def test_neighbours(spark, data):
    n = jobs.neighbour_flags(spark, data)
    assert col(n, "clickouted_up1") == [1, 0, 0]
    assert col(n, "is_last_up2") == [1, 0, 0]
    assert col(n, "clickouted_u1") == [0, 0, 1]


def test_item_features(spark, data):
    assert col(jobs.attach_item_scores(spark, data), "impression_score") == approx([0.9, 5 / 9, 17 / 36])
    assert col(jobs.click_share_by_city(spark, data), "ctrbycity") == approx([1 / 3, 2 / 3, 0])
    assert col(jobs.item_click_count_zscore(spark, data), "cocntall_norm") == approx([0, 1, -1])
    assert col(jobs.coclick_score(spark, data), "sv2v_score") == [1, None, None]
    assert col(jobs.viewed_item_share(spark, data), "precnt_ratio") == approx([0, 0.5, 0.5])
    rate = {r["item"]: r["ctrbyitem"] for r in jobs.item_click_rate(spark, data).collect()}
    assert rate == {"1": 0.5, "2": 1.0}
    drop = {r["item"]: r["dropout_rate"] for r in jobs.dropout_rates(spark, data).collect()}
    assert drop == {"1": 0.0, "2": 0.0, "3": 1.0}
    dwell = {r["item"]: (r["next_elapsed_time"], r["next_elapsed_time_byco"]) for r in jobs.item_dwell_after(spark, data).collect()}
    assert dwell["1"] == (20.0, 20.0)
    assert dwell["2"] == approx((55 / 3, 17.5))
    assert dwell["3"] == (32.5, None)
    gap = {r["item"]: r["ref_elapsed_mean"] for r in jobs.item_gap_before(spark, data).collect()}
    assert gap["1"] is None and gap["2"] == approx(50 / 3) and gap["3"] == approx(17.5)
    direct = {r["item"]: r["nosearch_cnt"] for r in jobs.direct_click_count(spark, data).collect()}
    assert direct == {"1": 1}


def test_target_features(spark, data):
    t = {(r.session_id, r.step): r for r in jobs.target_durations(spark, data).collect()}
    assert t[(A, 5)]["session_duration"] == 100
    timing = {(r.session_id, r.step): r for r in jobs.session_timing(spark, data).collect()}
    assert timing[(A, 5)]["elapsed_time"] == 40 and timing[(A, 5)]["step_elapsed_mean"] == 25.0
    counts = {(r.session_id, r.step): r for r in jobs.session_activity_counts(spark, data).collect()}
    assert counts[(A, 5)]["it_count"] == 5
    assert counts[(A, 5)]["uniqueref_ratio"] == approx(2 / 3)
    assert counts[("C", 1)]["is_zeroit"] == 1
    entry = {(r.session_id, r.step): r for r in jobs.entry_action_onehot(spark, data).collect()}
    assert entry[(A, 5)]["at_fa_sfd"] == 1
    prev = {(r.session_id, r.step): r for r in jobs.previous_action_onehot(spark, data).collect()}
    assert prev[(A, 5)]["lat_iif"] == 1


def test_pair_tables(spark, data):
    edges = {(r.item, r.neighbour): r.n for r in jobs.coclick_counts(spark, data).collect()}
    assert edges == {("1", "2"): 1, ("2", "1"): 1}
    trans = {(r.reference, r.last_reference): r.likelihood for r in jobs.transition_likelihood(spark, data).collect()}
    assert trans == {("2", "2"): 0.5, ("2", "1"): 0.5}


def test_catalogue(spark, data):
    rs = {r.item_id: r for r in jobs.item_rating_star(spark, data).collect()}
    assert rs[1]["star"] == 3 and rs[1]["rating"] == 7.0
    assert rs[2]["rating"] == approx(14 / 3)
    assert rs[3]["rating"] == -1.0 and rs[3]["star"] == -1


def test_submission_keeps_template_rows(spark, data):
    out = {(r.session_id, r.step): r.item_recommendations for r in jobs.fill_submission(spark, data).collect()}
    assert set(out) == {("C", 1), ("Z", 1)}
    assert out[("Z", 1)] is None
    assert sorted(out[("C", 1)].split(" ")) == ["2", "3"]


def test_price_percentiles(spark, data):
    p = jobs.slate_price_percentiles(spark, data)
    assert col(p, "slate_percentile") == approx([1 / 6, 3 / 6, 5 / 6])
    assert col(p, "slate_percentile", "tB", 4) == approx([5 / 6, 1 / 3, 1 / 3])
    # All 17 prices of the day: 4 of 100, 8 of 200, 5 of 300.
    assert col(p, "city_day_percentile") == approx([2 / 17, 8 / 17, 14.5 / 17])


def test_popularity_trend(spark, data):
    rows = {r["item"]: r[2:] for r in jobs.item_popularity_trend(spark, data).collect()}
    assert rows == {
        "1": approx((1, 5, 1 / 3, 5 / 3)),
        "2": approx((2, 6, 2 / 3, 2)),
        "3": approx((0, 6, 0, 2)),
    }


def test_dropout_among_sessions_that_looked(spark, data):
    found = jobs.dropout_rates(spark, data, viewed_only=True).collect()
    assert {r["item"]: (r["dropout_rate"], r["all_dropout_rate"]) for r in found} == {"2": (0, 0), "3": (1, 1)}
    counts = "item string, image_dropouts int, image_sessions int, image_or_click int, "
    counts += "view_dropouts int, view_sessions int, view_or_click int"
    stats = spark.createDataFrame([("1", 1, 2, 4, 3, 4, 6), ("2", 0, 0, 1, 0, 0, 1)], counts)
    assert [tuple(r) for r in items.dropout_rates(stats, viewed_only=True).collect()] == [("1", 0.5, 0.75)]
    assert [tuple(r) for r in items.dropout_rates(stats).collect()] == [("1", 0.25, 0.5), ("2", 0, 0)]


def test_csv_tables_at_an_address_with_a_scheme(spark, data, tmp_path):
    for name in ("train_log", "test_log"):
        spark.read.parquet(f"{data}/{name}.parquet").write.option("header", True).csv(f"{tmp_path}/{name}.csv")
    from_csv = jobs.select_targets(spark, f"file://{tmp_path}").collect()
    assert sorted(map(str, from_csv)) == sorted(map(str, jobs.select_targets(spark, data).collect()))
    assert len(from_csv) == 3
