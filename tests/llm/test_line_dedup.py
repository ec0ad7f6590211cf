from collections import defaultdict

import pytest

from cobasket.llm import line_dedup
from cobasket.llm.line_dedup import drop_common_lines

BLANKS = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


@pytest.mark.parametrize("hot_share", [0.01, 0.3, 1.0])
def test_matches_a_plain_version_on_odd_rows(spark, monkeypatch, hot_share):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot_share)
    long_line = "A line that is shared by many documents"
    rows = [(i, f"{long_line}\nown {i}\n  {long_line.upper()}\t\nshort", "s") for i in range(6)]
    rows += [(7, None, None), (8, "", "s"), (None, f"{long_line}\nx", "s"), (3, f"{long_line}\nsecond row", "s"),
             (4, rows[4][1], "s"), (9, "é" * 19, "s"), (10, "é" * 19, "s"), (11, "é" * 19, "s"),
             (12, "É" * 20 + "\nz", "s"), (13, "É" * 20, "s"), (14, "É" * 20, "s"), (15, "é" * 20, "s")]
    holders = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(_key(line)) >= 20:
                holders[_key(line)].add(doc_id)
    expected = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[_key(x)]) < 3 or max(holders[_key(x)]) == doc_id]
        expected.append((doc_id, "\n".join(kept) if text else text, len(lines), len(lines) - len(kept)))
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, n_lines int")
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert drop_common_lines(docs.limit(0)).count() == 0
