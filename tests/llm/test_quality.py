from collections import Counter

from pyspark.sql import functions as F

from slaterank.llm import quality

WS = " \t\n\x0b\f\r"


def split(text):
    return text.translate(str.maketrans(WS, " " * len(WS))).split(" ")


def expected(text):
    text = text or ""
    words = [w for w in split(text) if w]
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {
        i + k
        for i in range(len(words) - 2)
        if grams[tuple(words[i : i + 3])] > 1
        for k in range(3)
    }
    lines = [x for x in text.split("\n") if x.strip(WS)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in quality.SYMBOLS for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


TEXTS = [
    None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x x x x x", "\xa0 a\x1cb \xa0",
    "one line\none line\n \n \nx", "a b c d a b c e b c d # $ |\n" * 3, "é 😀 é 😀 é 😀",
    "w " * 3000, " ".join(str(i % 97) for i in range(5000)), "a\x00b a\x00b\ra b\x0bc",
]


def test_figures_match_brute_force(spark, monkeypatch):
    for bits in (24, 2):  # with two bits the words themselves are sorted
        monkeypatch.setattr(quality, "PLACE_BITS", bits)
        rows = [(i, t, "h", 1) for i, t in enumerate(TEXTS)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
        for r in quality.measure(docs).collect():
            found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert found == expected(r.text), (bits, r.text and r.text[:40])
            assert r.base_failed == (found[0] < 50 or 2 * found[4] > found[0])


def test_bad_host_is_rejected_and_missing_host_is_not(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "bad", "junk") for i in range(200)]
    rows += [(i, good if i % 10 else None, f"h{i % 5}") for i in range(200, 400)]
    rows += [(None, good, None), (7, good, None), (7, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    found = Counter(r.source for r in kept.collect())
    assert found["junk"] == 0
    assert found[None] == 3
    assert sum(found.values()) == 183


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality.judge(quality.measure(docs)).where(F.col("kept")).count() == 0


def test_columns_of_any_name_survive(spark):
    good = " ".join(f"w{i}" for i in range(60))
    names = ["n_words", "verdict", "kept", "host_rate", "host", "input", "a.b"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(1, good, "h", *names), (2, "bad", "h", *names)], schema)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, good, "h", *names)]
