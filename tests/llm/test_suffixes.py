import hashlib
import random
from collections import Counter

from slaterank.llm import suffixes


def expected(texts):
    """Every string of 400 bytes is looked up in a dictionary."""
    raw = [(t or "").encode() for t in texts]
    size = suffixes.LENGTH
    seen = Counter(b[i : i + size] for b in raw for i in range(len(b) - size + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if seen[b[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = bytes(gone).replace(b"\1", b"x").split(b"\0")
        kept = bytes(c for c, g in zip(b, gone) if not g)
        out.append((len(b), sum(gone), sum(map(bool, spans)), hashlib.sha256(kept).hexdigest()))
    return out


def test_cuts_match_a_dictionary_of_all_strings(spark, tmp_path):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared, edge = noise(700), noise(398)
    texts = [None, "", "short", noise(900), shared, shared, noise(37) + shared[:450] + noise(50)]
    texts += [shared[k : k + 420] + noise(20 + k) for k in (1, 2, 3, 100)]
    texts += ["ab" * 400, "a" * 399, "a" * 400, "a" * 401, edge + "xy", "q" + edge + "xz", edge + "x"]
    rows = [(i // 2, t, "extra") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, cut string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    found = suffixes.without_repeats(spark, str(tmp_path)).collect()
    want = [(i // 2, *row) for i, row in enumerate(expected(texts))]
    assert sorted(map(tuple, found)) == sorted(want)


def test_passages_across_pieces_of_a_long_text_are_found(spark):
    rng = random.Random(8)
    long = "".join(rng.choices("abcdefgh ", k=suffixes.PIECE + 20_000))
    passage = long[suffixes.PIECE - 300 : suffixes.PIECE + 300]
    docs = spark.createDataFrame([(1, long), (2, f"[{passage}]")], "doc_id long, text string")
    rows = suffixes.cut_repeats(docs).select("doc_id", "cut.n_removed", "cut.n_spans").collect()
    assert sorted(map(tuple, rows)) == [(1, 600, 1), (2, 600, 1)]


def test_texts_pass_in_small_batches(spark, monkeypatch):
    name, seen, search = suffixes.BATCH[0], [], suffixes.repeated_runs
    before = spark.conf.get(name)

    def watched(texts):
        seen.append(int(spark.conf.get(name)))
        return search(texts)

    monkeypatch.setattr(suffixes, "repeated_runs", watched)
    docs = spark.createDataFrame([(1, "ab" * 300), (2, "ab" * 300)], "doc_id long, text string")
    assert [r.n for r in suffixes.cut_repeats(docs).select("cut.n_removed").toDF("n").collect()] == [600, 600]
    assert max(seen) <= 1000
    assert spark.conf.get(name) == before
