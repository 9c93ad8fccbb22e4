"""Sampling, SVD, lambda gradients, the ranker, streaming restarts and plan shape."""

import os
import re

import numpy as np
import pytest

from slaterank.operators import catalogue, log
from slaterank.plans import jobs
from slaterank.plans.context import ClickLog


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def keys(df):
    return {(r.is_train, r.session_id) for r in df.select("is_train", "session_id").distinct().collect()}


def test_sample_keeps_whole_sessions(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = jobs.sample_event_log(spark, d, 0.3, 7)
    b = jobs.sample_event_log(spark, d, 0.3, 7)
    assert keys(a) == keys(b)
    full = log.stack_splits(*[ClickLog(spark, d).train_raw, ClickLog(spark, d).test_raw])
    n_all = full.select("is_train", "session_id").distinct().count()
    kept = keys(a)
    share = len(kept) / n_all
    assert abs(share - 0.3) <= 3 * (0.3 * 0.7 / n_all) ** 0.5
    per_session = full.groupBy("is_train", "session_id").count()
    sampled = a.groupBy("is_train", "session_id").count()
    joined = sampled.join(per_session, ["is_train", "session_id"])
    assert joined.filter(sampled["count"] != per_session["count"]).count() == 0


def test_svd_matches_numpy(spark, data_root):
    c = ClickLog(spark, small(data_root))
    emb = {r["item_id"]: [r[f"prop_svd_{k}"] for k in range(1, 11)] for r in catalogue.item_property_svd(spark, c.catalogue).collect()}
    m = catalogue.property_matrix(c.catalogue).collect()
    items = sorted(emb)
    props = sorted({r["property"] for r in m})
    x = np.zeros((len(items), len(props)))
    for r in m:
        x[items.index(r["item_id"]), props.index(r["property"])] = r["cnt"]
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    for k in range(10):
        if k + 1 < len(s) and abs(s[k] - s[k + 1]) < 1e-6 * s[0]:
            continue
        v = vt[k] if vt[k][np.argmax(np.abs(vt[k]))] > 0 else -vt[k]
        expect = x @ v
        got = np.array([emb[i][k] for i in items])
        assert np.allclose(got, expect, atol=1e-6)


def test_plans_have_no_python_udf_or_cartesian(spark, data_root):
    d = small(data_root)
    for name in ("coclick_score", "click_share_by_city", "neighbour_flags", "candidate_property_flags"):
        plan = getattr(jobs, name)(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
