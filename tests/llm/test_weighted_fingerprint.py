import random

import numpy as np

from cobasket.llm.weighted_fingerprint import compare_with_edits, fingerprint, likeness, with_fingerprint


def test_agreement_is_the_generalised_jaccard_similarity():
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(150):
        terms = np.sort(rng.integers(0, 1 << 63, 300, np.uint64))
        a, b = rng.integers(0, 6, 300), rng.integers(0, 6, 300)
        b = np.where(rng.random(300) < rng.random(), a, b)
        truth = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        errors.append(likeness(fingerprint(terms[a > 0], a[a > 0]), fingerprint(terms[b > 0], b[b > 0])) - truth)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.08  # sqrt(0.25 / 64) at most for independent samples


def _expected(rows):
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        yield doc_id, len(text), text[:len(text) - cut] + after[:cut]


def test_edits_come_from_the_next_document(spark):
    rng = random.Random(7)
    rows = [(i * 7 % 1000, " ".join(rng.choices(["é", "word", "other", "x\n", "🙂"], k=rng.randint(0, 60)))) for i in range(150)]
    rows += [(5000, None), (5001, ""), (None, "no id"), (77777, "long " * 30_000), (9999, "same text"), (9999, "same text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string")
    found = compare_with_edits(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited) for r in found) == sorted((str(i), n, e) for i, n, e in _expected(rows))
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    prints = {r.text: r.fingerprint for r in with_fingerprint(docs).collect()}
    assert {r.fingerprint for r in found} == set(prints.values())
    one = compare_with_edits(docs.where("doc_id = 77777")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    assert compare_with_edits(docs.limit(0)).count() == 0
