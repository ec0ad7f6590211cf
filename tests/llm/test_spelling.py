import random
import re
from collections import Counter

import pytest

from cobasket.llm import spelling


def _near(a, b):
    """Whether one edit leads from a to b, by trying all places."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts, ratio=10):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("min_length, block_words", [(7, 20_000), (7, 9), (1, 40), (2, 20_000)])
def test_variants_equal_a_search_of_all_pairs(spark, min_length, block_words):
    rng = random.Random(min_length + block_words)
    counts = {}
    while len(counts) < 100:
        word = "".join(rng.choices("abé", k=rng.randint(min_length, min_length + 3)))
        counts[word] = int(10 ** (5 * rng.random()))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.group_variants(words, min_length, block_words=block_words).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == _expected(counts)


def test_acceptor_is_minimal_and_exact():
    words = sorted({"tap", "taps", "top", "tops", "", "t"})
    acceptor = spelling.Acceptor(words)

    def read(state, so_far=""):
        if acceptor.final[state]:
            yield so_far
        for letter, after in acceptor.arcs[state].items():
            yield from read(after, so_far + letter)

    assert sorted(read(acceptor.start)) == words
    assert len(acceptor.arcs) == 5  # start, t, ta or to, tap or top, end


def test_counts_of_odd_texts(spark):
    texts = ["Straße straße STRAßE Éa éa", None, "", "a-b×c÷d", "x" * 100_000, "日本 word", "a-b×c÷d"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    expected = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", "".join(
        c.lower() if c.isascii() else c for c in t)))
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == expected
    assert {r.word for r in spelling.word_counts(docs, 4).collect()} == {w for w in expected if len(w) >= 4}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long"), 7).count() == 0
