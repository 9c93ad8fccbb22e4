"""The click model equals a plain loop, and every audit check finds a planted fault."""

import os
import tempfile
from collections import defaultdict

import handlog
import pytest
from pyspark.sql import functions as F

from slaterank.operators import click_model
from slaterank.plans import jobs
from slaterank.sources.tables import EVENT_LOG_SCHEMA, ITEM_METADATA_SCHEMA, SUBMISSION_SCHEMA


def plain_model(slates, rounds):
    shown = [(p, item, p == (items + [ref]).index(ref)) for items, ref in slates for p, item in enumerate(items)]
    look, appeal = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(rounds):
        by_place, by_item = defaultdict(list), defaultdict(list)
        for p, item, clicked in shown:
            e, a = look[p], appeal[item]
            by_place[p].append(1.0 if clicked else e * (1 - a) / (1 - e * a))
            by_item[item].append(1.0 if clicked else a * (1 - e) / (1 - e * a))
        look = {p: sum(x) / len(x) for p, x in by_place.items()}
        appeal = {i: sum(x) / len(x) for i, x in by_item.items()}
    found = {("position", str(p + 1)): look[p] for p in look}
    return found | {("item", i): a for i, a in appeal.items()}


@pytest.mark.parametrize("rounds", [1, 12])
def test_click_model_equals_a_plain_loop(spark, data_root, rounds):
    data = os.path.join(data_root, "sf0.001")
    log = jobs.ClickLog(spark, data).log.where("is_y = 0 and action_type = 'clickout item' and reference is not null")
    slates = [(r.impression_list, r.reference) for r in log.collect() if r.impression_list]
    # Made up: an item shown twice in a slate, and one that is always clicked.
    extra = [(["x", "y", "x"], "x"), (["z"], "z")]
    rows = log.select("impression_list", "reference").union(
        spark.createDataFrame(extra, "impression_list array<string>, reference string")
    )
    found = click_model.position_click_model(rows, rounds).collect()
    want = plain_model(slates + extra, rounds)
    assert {(r.kind, r.name): r.probability for r in found} == pytest.approx(want, abs=1e-9)
    assert sum(r.displays for r in found if r.kind == "item") == sum(len(s) for s, _ in slates + extra)
    job = jobs.position_click_model(spark, data, 1)
    assert job.where("kind = 'item'").agg(F.sum("displays")).first()[0] == sum(len(s) for s, _ in slates)


def test_each_check_finds_its_fault(spark):
    """Deliberately faulty rows, one kind of fault each, made up for the test."""
    row, slate = handlog._row, handlog.SLATE
    train = [
        row("A", 1, 100, "clickout item", "1", slate),
        row("A", 1, 100, "clickout item", "1", slate),
        row("A", 1, 100, "clickout item", "1", slate),
        row("A", 2, 90, "search for poi", "Park"),
        row("A", 4, 95, "interaction item image", "77"),
        row("B", 1, 5, "clickout item", "9", ("1|2", "10|dear")),
    ]
    test = [row("B", 1, 7, "clickout item", None, ("1", "10"))]
    template = [("u1", "B", 7, 1), ("u2", "B", 7, 1)]
    folder = tempfile.mkdtemp(prefix="faulty-")
    for name, rows, schema in (
        ("train_log", train, EVENT_LOG_SCHEMA),
        ("test_log", test, EVENT_LOG_SCHEMA),
        ("item_metadata", handlog.ITEMS, ITEM_METADATA_SCHEMA),
        ("submission_template", template, SUBMISSION_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    found = jobs.audit_event_log(spark, folder, f"{folder}/quarantine").collect()
    counts = {(r.table_name, r.check_name): r.violations for r in found}
    assert len(counts) == 15
    assert {k: n for k, n in counts.items() if n} == {
        ("train_log", "repeated_row"): 2,
        ("train_log", "time_goes_back"): 1,
        ("train_log", "step_gap"): 1,
        ("train_log", "bad_slate"): 1,
        ("train_log", "reference_not_in_slate"): 1,
        ("train_log", "unknown_item"): 2,
        ("train_log", "shared_session"): 1,
        ("test_log", "shared_session"): 1,
        ("submission_template", "no_target"): 1,
    }
    kept = spark.read.parquet(f"{folder}/quarantine")
    assert kept.count() == sum(counts.values())
    bad = kept.where("check_name = 'bad_slate'").first()
    assert (bad.session_id, bad.prices) == ("B", "10|dear")
