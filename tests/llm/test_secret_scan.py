"""All credentials in here are made up for the tests."""

import hashlib
import os
import random
import re

from cobasket.llm.secret_scan import BASE_RULES, MORE_RULES, Rule, document_secrets, find_secrets, trigram_query

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _plain(text):
    """Kind, start and end of the base matches by Python's own expressions."""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)]


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]{16,}") == [{"aki", "kia"}]
    assert trigram_query("[0-9a-f]{24,}") == []
    assert {"pas", "ass", "ssw", "swo", "wor", "ord"} in trigram_query(BASE_RULES[0].pattern)
    assert len(trigram_query(BASE_RULES[0].pattern)) == 6
    assert trigram_query("(abc|x)y*") == []


def test_random_texts(spark):
    rng = random.Random(4)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "abc", "0123456789ab",
             "AKIA", "ABCDEFGH12345678", "é", "🙂", "deadbeef", "-----BEGIN RSA PRIVATE KEY-----", "\n", "ghp_" + "a1" * 18]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25))), i) for i in range(1500)]
    rows += [(-1, None, 0), (-2, "", 0), (None, "token=abcdefgh", 0), (5, "token=abcdefgh", 0), (5, "token=abcdefgh", 0),
             (-3, "secret=token: abcdefgh", 0), (-4, "x " * 50_000 + "token=abcdefgh", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds int")
    found = find_secrets(docs).collect()
    assert len(found) == len(rows)
    base = {r.kind for r in BASE_RULES}
    for row in found:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.secrets if s.kind in base] == _plain(row.text or "")
        for s in row.secrets:
            rule = next(r for r in BASE_RULES + MORE_RULES if r.kind == s.kind)
            assert re.fullmatch(rule.pattern, row.text[s.start:s.end])
    assert find_secrets(docs.limit(0)).count() == 0
    assert find_secrets(docs, [Rule("digits", "[0-9]{3,}")]).count() == len(rows)


def test_very_many_secrets_in_one_text(spark):
    text = "token=abcdefgh é " * 100_000
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).selectExpr(
        "size(secrets) AS n", "secrets[99999] AS last").first()
    assert row.n == 100_000
    assert (row["last"].start, row["last"].end) == (17 * 99_999, 17 * 99_999 + 14)


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    expected = sorted((str(i), hashlib.sha256(",".join(_plain(t)).encode()).hexdigest()) for i, t in texts)
    assert sorted((str(r.doc_id), r.base_sha256) for r in document_secrets(spark, folder).collect()) == expected
