import random
import re

import numpy as np

from cobasket.llm.license_scan import NOTICES, PHRASES, Template, find_licenses


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _phrase_places(words):
    return sorted((i, k) for k, p in enumerate(PHRASES) for i in range(len(words))
                  if words[i:i + len(_words(p.text))] == _words(p.text))


def test_matches_plain_search(spark):
    rng = random.Random(9)
    parts = ["under", "the", "MIT", "License", "apache", "version", "2", "cc", "by", "nc", "4.0", "É", ",", "\n", "cc-by-nc",
             "Under the MIT license", NOTICES[0].text, " ".join(NOTICES[2].text.split()[2:]), "licensed", "gnu", "general", "public"]
    texts = [None, "", "cc by nc", "the " * 40_000 + "cc by nc"]
    texts += [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + texts[:3])], "doc_id long, text string, n_words int")
    for row in find_licenses(docs).collect():
        words = _words(row.text)
        assert row.n_words == len(words)
        assert [(m.first_word, m.template) for m in row.licenses if m.template < len(PHRASES)] == _phrase_places(words)
        for k, notice in enumerate(NOTICES, len(PHRASES)):
            own = _words(notice.text)
            need = {w: own.count(w) for w in own}
            shares = [sum(min(n, words[i:i + len(own)].count(w)) for w, n in need.items()) / len(own)
                      for i in range(max(1, len(words) - len(own) + 1))]
            found = [m for m in row.licenses if m.template == k]
            assert bool(found) == (max(shares) >= 0.8)
            if found:
                assert np.isclose(max(m.containment for m in found), max(shares))
    assert find_licenses(docs.limit(0), [Template("x", "some words")]).count() == 0
