"""Near words and their forms equal a comparison of all pairs."""

import random
from collections import Counter

import pytest

from slaterank.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(short == long[:i] + long[i + 1 :] for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    """Made-up words over few letters, so that many are near each other."""
    rng = random.Random(5)
    return sorted({"".join(rng.choice("abcé") for _ in range(rng.randrange(6, 10))) for _ in range(900)})


@pytest.mark.parametrize("most_words", [20_000, 3])
def test_near_pairs_equal_all_pairs(spark, words, most_words):
    table = spark.createDataFrame([(w,) for w in words], "word string")
    rows = spelling.near_pairs(table, most_words).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    assert {tuple(r) for r in rows} == {(a, b) for a in words for b in words if near(a, b)}


def test_forms_and_roots(spark, words):
    rng = random.Random(6)
    texts = [" ".join([rng.choice(words)] * int(rng.paretovariate(0.4) % 3000)) for _ in range(600)]
    # Made up to lead over two forms: abcdef is usually abcdeg, and that abcdegh.
    texts += ["ABCDEF " * 5, "abcdeg," * 25, "abcdegh\n" * 150, "short " * 9, "rareword", None, "", "中文abcdeg中"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, form string")
    counts = Counter(w.decode("latin-1") for t in texts for w in spelling.words_of(t))
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    want, forms = {}, {}
    for w, n in kept.items():
        others = [v for v in kept if near(v, w)]
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        forms[w] = best if best and kept[best] >= 5 * n else None
        want[w] = [forms[w], None, n, len(others), forms[w] and kept[best]]
    for w, row in want.items():
        row[1] = w
        while forms[row[1]]:
            row[1] = forms[row[1]]
    found = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.spelling_variants(docs).collect()}
    assert found == want
    assert found["abcdef"][:2] == ["abcdeg", "abcdegh"]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
