import random

import numpy as np
from xxhash import xxh64_intdigest

from cobasket.llm.simhash import near_duplicates, near_fingerprints, simhash_of


def _plain_simhash(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    for text in ("", " \t", "One", "one TWO", "Éa b c d\x0bE e f", "a b c a b c a b c", "x " * 500):
        assert simhash_of(text.encode()) == _plain_simhash(text)


def _signed(x):
    return int(np.uint64(x).view(np.int64))


def test_trie_join_matches_all_pairs(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {0, (1 << 64) - 1, *centres}
    for c in centres[:20]:
        for _ in range(25):
            values.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    table = spark.createDataFrame([(_signed(v),) for v in values], "fingerprint long")
    for node_size in (200_000, 10):  # 10: Spark walks the large nodes itself
        rows = near_fingerprints(table, 2, node_size).collect()
        found = {tuple(sorted((r.src % (1 << 64), r.dst % (1 << 64)))) for r in rows}
        assert found == expected


def test_components_on_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (2, base), (9, base + " tail"), (1, None), (7, ""), (None, " "), (3, "other words here"),
            (3, "other words here"), (None, "lonely text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()]
    prints = [(i, _plain_simhash(t)) for i, t in rows]
    parent = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    parent[i] = min(parent[i], parent[j])
    least = {}
    for i, (doc_id, _) in enumerate(prints):
        if doc_id is not None:
            least[parent[i]] = min(doc_id, least.get(parent[i], doc_id))
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(found, key=key) == sorted([(*p, least.get(parent[i])) for i, p in enumerate(prints)], key=key)
    assert near_duplicates(docs.limit(0)).count() == 0
