import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from slaterank.llm import chat, decontaminate, language, markov, mixing, simhash, tokens, url_filter

DOCS = "doc_id long, text string, source string"


def made_up_words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, a NULL, an empty one and repeated and missing ids."""
    rng = random.Random(2)
    texts = [" ".join(made_up_words(rng, rng.randrange(1, 300))) for _ in range(60)]
    texts += [None, "", " \n", "İ <|endoftext|> ß", *texts[:9], texts[3] + " more"]
    rows = [(i, t, rng.choice(["a", "b", "c", None])) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "a")], DOCS)


def test_near_copies_match_all_pairs(docs):
    printed = docs.select("doc_id", simhash.fingerprints(F.col("text"), 1).alias("fingerprint"))
    prints = {r.fingerprint for r in printed.collect()}
    values = np.array(sorted(prints)).view("u8")
    near = np.bitwise_count(values[:, None] ^ values) <= 20
    group = np.arange(len(values))
    for _ in values:
        group = np.where(near, group, len(values)).min(1)
    ids = {}
    for r in printed.where("doc_id is not null").collect():
        g = group[np.searchsorted(np.sort(list(prints)), r.fingerprint)]
        ids[g] = min(ids.get(g, r.doc_id), r.doc_id)
    found = simhash.near_copy_groups(printed, radius=20).collect()
    for r in found:
        g = group[np.searchsorted(np.sort(list(prints)), r.fingerprint)]
        assert r.component_id == ids.get(g)


def test_frequent_fingerprints_are_dealt_and_kept_whole(spark):
    """Made-up rows, a third of them one text; ids are missing or repeated in some."""
    rows = [(i if i % 7 else None, "same words here" if i % 3 == 0 else f"text {i % 400}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    printed = docs.select("doc_id", simhash.fingerprints(F.col("text")).alias("fingerprint"))
    groups = simhash.near_copy_groups(printed)
    found = simhash.join_by_fingerprint(printed, groups)
    plain = printed.join(groups, "fingerprint")
    columns = ["doc_id", "fingerprint", "component_id"]
    assert found.count() == len(rows)
    assert found.select(columns).exceptAll(plain.select(columns)).count() == 0


def test_one_copy_stays(docs):
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len([t for t in texts if t]) == len({t for t in texts if t})


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(docs, str(tmp_path / "ids"), file)
    rows = tokens.read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    plain = Tokenizer.from_file(file)
    want = sorted(
        (-1 if r.doc_id is None else r.doc_id, *plain.encode(r.text or "", add_special_tokens=False).ids, 1)
        for r in docs.collect()
    )
    found = [(-1 if r.doc_id is None else r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert found == want
    starts = np.cumsum([0] + [len(r) - 1 for r in found[:-1]])
    assert [r.start for r in rows] == starts.tolist()


def test_targets_share_all_words(docs):
    rows = mixing.source_targets(docs).collect()
    total = sum(r.source_size for r in rows)
    assert sum(r.target for r in rows) == pytest.approx(total)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in rows)
    level = {r.target / w for r, w in zip(sorted(rows, key=lambda r: r.source or "~"), (1, 2, 3, 1)) if r.rate < 3}
    assert max(level) == pytest.approx(min(level))
    assert max(r.copies for r in mixing.mix(docs).collect()) <= 3


def test_taken_words_come_near_the_targets(spark):
    """Few documents of very different lengths, made up, where one draw alone misses by far."""
    rng = random.Random(8)
    names = ["rate", "copies", "target", "input", "a.b"]
    rows = [
        (i, " ".join(made_up_words(rng, int(rng.paretovariate(1)) * 20 % 3000)), f"s{i % 9}", *names)
        for i in range(270)
    ]
    rows += [(None, None, None, *names), rows[0], rows[0]]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    narrow = docs.select("doc_id", "text", "source")
    mixed = mixing.mix(narrow).withColumn("taken", F.size(F.split("text", " ")) * F.col("copies"))
    sums = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    for r in sums.where("target > 0").collect():
        assert abs(r.taken - r.target) <= 0.1 * r.target
    again = mixing.mix(narrow).select("doc_id", "copies").collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed.select("doc_id", "copies").collect()))
    emitted = mixing.emit(docs)
    assert emitted.columns == docs.columns
    assert emitted.count() == mixed.agg(F.sum("copies")).first()[0]
    assert {tuple(r)[3:] for r in emitted.collect()} == {tuple(names)}
    assert mixing.emit(docs.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    """Invented languages, told apart by their endings; some texts have no letters at all."""
    rng = random.Random(9)
    ends = {"aa": ["ung", "heit", "end"], "bb": ["tion", "eau", "aux"], "cc": ["ado", "illa", "ez"]}
    rows = []
    for i in range(600):
        name = rng.choice(list(ends))
        text = " ".join(rng.choice("bcdfgl") + rng.choice(ends[name]) for _ in range(rng.randrange(5, 80)))
        rows.append((i, text, name, "x"))
    rows += [(600 + i, t, None, "x") for i, t in enumerate([None, "", "12 ½ ²", "①② _ -", "!?"])]
    rows.append((700, rows[0][1] * 3000, None, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `a.b` string")
    found = language.predict_documents(docs).collect()
    assert len(found) == len(rows)
    right = [r.lang_pred == rows[r.doc_id][2] for r in found if r.held_out and r.doc_id < 600]
    assert len(right) > 150 and np.mean(right) > 0.97
    by_id = {r.doc_id: r for r in found}
    assert {by_id[600 + i].lang_pred for i in range(5)} == {"und"}
    assert by_id[700].lang_pred == rows[0][2]
    assert all(0 <= r.score <= 1 for r in found)


def test_edited_test_items_are_found(spark):
    rng = random.Random(3)
    item, other = made_up_words(rng, 40), made_up_words(rng, 500)
    edited = [w if i % 12 else "changed" for i, w in enumerate(item)]
    texts = [" ".join(x) for x in (other, other[:99] + item + other, other[:9] + edited, item[:15])]
    docs = spark.createDataFrame([*enumerate(texts), (9, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (8, "a b")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {0: [], 1: [7], 2: [7], 3: [], 9: []}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()} == {0, 3, 9}


def test_every_copy_that_scores_enough_is_found():
    """The texts are made up, with words changed, left out and added on purpose."""
    rng = random.Random(4)
    item = made_up_words(rng, 40)
    fifths = [w if i % 5 < 4 else "changed" for i, w in enumerate(item)]
    spread = " added ".join(item[:5]).split()
    cases = [(item, fifths), (item[:5], spread)]
    for _ in range(300):
        short = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(5, 25))]
        edited = [rng.choice([[w], [w], [w], [w, "added"], ["changed"], []]) for w in short]
        cases.append((short, sum(edited, [])))
    passed = []
    for item, copy in cases:
        text = made_up_words(rng, 50) + copy + made_up_words(rng, 50)
        block = decontaminate.TestItems([(7, " ".join(item))])
        numbers = block.numbers(text)
        best, _ = decontaminate.align(block.ids[0], numbers)
        for _ in range(3):  # whichever pairs are frequent in the documents
            found = [x["score"] for x in block.find(numbers)]
            assert found == [best] * (best >= decontaminate.MIN_SCORE)
            block.choose_seeds(np.array([rng.randrange(9) for _ in block.known]))
        passed.append(len(found))
    assert passed[:2] == [1, 1] and 50 < sum(passed) < 300


def test_blocks_of_test_items_add_up(spark, monkeypatch):
    """Made-up texts; the items are searched in one block, then in several."""
    rng = random.Random(7)
    items = [" ".join(made_up_words(rng, 30)) for _ in range(12)]
    common = " ".join(["of the"] * 2000)
    rows = [(i, f"{common} {t} {items[i - 3]}", "old", "x") for i, t in enumerate(items)]
    docs = spark.createDataFrame([*rows, (None, None, None, "x")], "doc_id long, text string, leaks string, `a.b` string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for size in (decontaminate.BLOCK_CHARS, 500):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", size)
        leaks = decontaminate.find_leaks(docs, bench)
        assert sorted(leaks.columns) == sorted(docs.columns)
        found = {r.doc_id: {x.item_id for x in r.leaks} for r in leaks.collect()}
        assert found == {None: set(), **{i: {i, (i - 3) % 12} for i in range(12)}}
    kept = decontaminate.drop_leaks(docs, bench)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(None, None, None, "x")]
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == 0
    assert decontaminate.drop_leaks(docs, bench.limit(0)).count() == 13


def test_items_without_an_id_are_found(spark):
    rng = random.Random(5)
    one, two = (" ".join(made_up_words(rng, 20)) for _ in range(2))
    docs = spark.createDataFrame([(0, one), (1, f"{two} {one}"), (2, "other")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, one), (None, one), (None, two), (3, one)], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {0: [3, None], 1: [3, None, None], 2: []}
    assert [r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()] == [2]


def test_longest_url_rule_wins(spark):
    rules = [("org", "/", "allow"), ("x.org", "/a", "block"), ("x.org", "/ab", "allow")]
    urls = ["http://X.org/a?q", "http://y.x.org/abc", "http://zx.org/a", "http://x.org", None, "x.org/a"]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.apply_rules(pages, listed).collect()}
    none = (None, "allow")
    rest = [("x.org/a", "block"), ("x.org/ab", "allow"), ("org/", "allow"), none, none, none]
    assert found == dict(zip(urls, rest))


def test_chat_layouts_and_control_strings(spark):
    # Made-up turns that hold the format's own control strings.
    odd = r"<|end|> <\| \<| <"
    records = [
        '{"prompt": "p", "completion": "c", "id": 3}',
        '{"conversations": [{"from": "human", "value": "p"}, {"from": "gpt", "value": "c"}]}',
        '{"instruction": "p", "output": "c"}',
        '{"other": 1}', "no json", None,
    ]
    rows = spark.createDataFrame([(r,) for r in records], "record string")
    made = rows.select(chat.format_records(F.col("record")).alias("c")).select("c.*").collect()
    assert {r.text for r in made[:3]} == {chat.format_turns([("user", "p"), ("assistant", "c")])[0]}
    assert [r.layout for r in made[3:]] == [None] * 3
    text, loss = chat.format_turns([(odd, odd), ("assistant", odd)])
    assert [tuple(map(chat.unescape, t)) for t in chat._turn.findall(text)] == [(odd, odd), ("assistant", odd)]
    assert chat.unescape(text[loss[0]["start"] : loss[0]["end"]]) == odd


def test_forward_recursion_sums_all_paths():
    model = markov.MarkovModel.random()
    classes, ends = np.array([5, 6, markov.CLASSES, 7]), np.array([3, 4])
    state = model.start * model.emit[5]
    for c in classes[1:3]:
        state = (state @ model.move) * model.emit[c]
    want = np.log([state.sum(), (model.start * model.emit[7]).sum()])
    assert markov.log_likelihood(model, classes, ends) == pytest.approx(want)
    assert markov.word_class(b"of") == zlib.crc32(b"of") % markov.CLASSES


def test_model_does_not_depend_on_the_order_of_texts(spark, monkeypatch):
    """The texts are made up, in two invented languages; the first is long and held out."""
    monkeypatch.setattr(markov, "CHUNK_WORDS", 2000)
    rng = random.Random(6)
    texts = [" ".join(f"{a}{rng.randrange(50)}" for _ in range(100)) for a in "ab" for _ in range(100)]
    held = (0, " ".join(made_up_words(rng, 3000)), True)
    rows = [held, *((i, t, False) for i, t in enumerate(texts, 1))]
    models = []
    for order in (rows, rows[::-1], rng.sample(rows, len(rows))):
        docs = spark.createDataFrame(order, "doc_id long, text string, held boolean").coalesce(1)
        models.append(markov.train(markov.encode(docs, "doc_id", "text", F.col("held"))))
    for other in models[1:]:
        assert np.allclose(models[0].move, other.move, atol=0.01)
        assert np.allclose(models[0].emit, other.emit, atol=0.001)
