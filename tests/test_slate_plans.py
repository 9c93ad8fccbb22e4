"""Features that compare the items of a slate share one sort."""

from slaterank.operators import affinity, candidates


def slates(spark):
    rows = [("s", 1, p, price, 8.0, star, p % 2) for p, (price, star) in enumerate([(9, 3), (5, 3), (5, 4), (1, 3)])]
    names = "session_id string, step int, position int, price long, rating double, star int, flag int"
    return spark.createDataFrame(rows, names)


def sorts(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count(" Sort [")


def test_ranks_share_one_sort(spark, capsys):
    ranked = affinity.rank_columns(slates(spark), ["price", "star"])
    assert sorts(ranked, capsys) == 1
    rows = ranked.orderBy("position").collect()
    assert [(r.price_rank, r.star_rank) for r in rows] == [(1.0, 3.0), (2.5, 3.0), (2.5, 1.0), (4.0, 3.0)]


def test_class_scores_and_neighbours_share_one_sort(spark, capsys):
    scored = candidates.neighbour_flags(candidates.price_zscore_by_class(slates(spark)), "flag")
    assert sorts(scored, capsys) == 1
    rows = scored.orderBy("position").collect()
    assert [r.s_price_norm for r in rows] == [1.0, 0.0, 0.0, -1.0]
    assert [r.flag_sum for r in rows] == [1, 1, 2, 1]
