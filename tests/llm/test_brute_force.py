"""Text operators against plain loops, on small made-up rows that include odd ones."""

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slaterank.llm import chat, markov, url_filter


def test_conversations_come_back_whole(spark):
    rng = random.Random(1)
    # Made-up turns that hold the format's own control strings.
    parts = ["<|end|>", "<|", "\\", "<\\|", "|text|>", "é😀", "\n", '"', " a ", "", None]
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 6)):
            text = rng.choice([None, "".join(p or "" for p in rng.choices(parts, k=8))])
            rows.append((conv, turn, rng.choice(["user", "assistant", None]), text))
    rows.append((99, 0, "assistant", "long <| " * 50_000))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        mine = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in mine if role == "assistant")
        r = found.pop(conv)
        assert (r.n_turns, r.loss_chars) == (len(mine), len(loss))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in mine))
        assert r.loss_sha256 == sha(loss)
    assert not found
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_rules_match_trying_each(spark):
    rng = random.Random(2)
    labels, paths = ["a", "b", "org", "x"], ["", "/", "/a", "/a/", "/ab", "/a/b"]
    name = lambda: ".".join(rng.choices(labels, k=rng.randrange(1, 4)))
    rules = {(name(), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(40)}
    urls = [f"http://{name()}{rng.choice(paths)}{rng.choice(['', '?q=/a', '#/a', 'b'])}" for _ in range(500)]
    urls += [None, "", "a.org/a", "HTTP://A.ORG/A", "http://", "http://a.org/a" + "b" * 100_000]
    listed = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.apply_rules(pages, listed).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [
            (len(h) + len(p), len(h), h + p, verdict)
            for (h, p), verdict in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        want = max(fits)[2:] if fits else (None, "allow")
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *want), url
    assert url_filter.apply_rules(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in url_filter.apply_rules(pages, listed.limit(0)).collect()} == {"allow"}


def test_likelihood_is_the_sum_over_all_state_paths():
    model = markov.MarkovModel.random()
    classes, ends = np.array([5, 6, 9, markov.CLASSES, 7]), np.array([4, 5])
    for begin, end, found in zip([0, 4], ends, markov.log_likelihood(model, classes, ends)):
        total = 0.0
        for path in itertools.product(range(markov.STATES), repeat=end - begin):
            p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:]))
            total += p * math.prod(model.emit[c, s] for c, s in zip(classes[begin:end], path))
        assert found == pytest.approx(math.log(total))


def test_word_frequency_scores(spark):
    rng = random.Random(3)
    texts = [" ".join(f"W{rng.randrange(60)}" for _ in range(rng.randrange(30))) for _ in range(80)]
    texts += [None, "", "\xa0 É É", "never seen", "long " * 30_000]
    rows = [(i, t, i % 5 == 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(3)
    chunks = markov.encode(docs, "doc_id", "text", F.col("held"))
    found = {r.doc_id: r for r in markov.score(chunks, markov.MarkovModel.random()).collect()}
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    words = [[w for w in lower(t).replace("\n", " ").split(" ") if w] + [None] for t in texts]
    seen = Counter(w for (_, _, held), ws in zip(rows, words) if not held for w in ws)
    room = seen.total() + 0.5 * (len(seen) + 1)
    for i, ws in enumerate(words):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in seen for w in ws), seen.total())
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / room) for w in ws))
        assert math.isfinite(r.score) and r.score < 0
    assert markov.score(markov.encode(docs.limit(0), "doc_id", "text", F.col("held")), markov.MarkovModel.random()).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    item = text(40)
    clean = [text(rng.randrange(60, 200)) for _ in range(20)] + [text(20_000)]
    texts = [*clean, clean[0], clean[1] + " end", "too short", None, "", f"{text(60)} {item} {text(60)}"]
    names = ["verdict", "rows", "part", "leaks", "copies", "a.b"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(i, t, "s", *names) for i, t in enumerate(texts)], schema)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(len(clean)))
