import random

import numpy as np

from cobasket.llm import text as tx
from cobasket.llm.decontamination import (benchmark_blocks, benchmark_matches, tile, without_benchmark,
                                          word_hashes)

ITEM = " ".join(f"word{i}" for i in range(40))


def _hashes(words):
    data, _ = tx.joined([" ".join(words).encode()])
    return tx.words(data, tx.ALPHANUMERIC)[2]


def _plain_tiles(item, doc, least):
    """Greedy string tiling as first described: search, mark, and search again."""
    used_item, used_doc, tiles = set(), set(), []
    while True:
        best = None
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                       and i + n not in used_item and j + n not in used_doc):
                    n += 1
                if n >= least and (best is None or n > best[2]):
                    best = (i, j, n)
        if best is None:
            return tiles
        tiles.append(best)
        used_item |= set(range(best[0], best[0] + best[2]))
        used_doc |= set(range(best[1], best[1] + best[2]))


def test_tiles_match_plain_search():
    rng = random.Random(8)
    for _ in range(60):
        item = rng.choices("abc", k=rng.randint(0, 25))
        doc = rng.choices("abc", k=rng.randint(0, 40))
        assert tile(_hashes(item), _hashes(doc), 3) == _plain_tiles(item, doc, 3)


def test_finds_reordered_passages_and_keeps_clean_documents(spark):
    words = ITEM.split()
    shuffled = " ".join(words[25:] + ["and"] + words[:12] + ["so"] + words[12:25])
    rows = [(1, "Before. " + ITEM.upper() + ", after", "x"), (2, shuffled, "x"), (3, " ".join(words[:20]), "x"),
            (4, None, "x"), (5, "", "x"), (None, ITEM, "x"), (6, "clean text " * 3000, None), (1, "other row", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, coverage string")
    benchmark = spark.createDataFrame([("a", ITEM), ("a", ITEM), ("b", None), ("c", "yes"), ("d", "")],
                                      "item_id string, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, len(r.tiles)) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, "a"): (1.0, 1), (2, "a"): (1.0, 3), (None, "a"): (1.0, 1)}
    kept = [(r.doc_id, r.text) for r in without_benchmark(docs, benchmark).collect()]
    assert sorted(kept, key=str) == sorted([r[:2] for r in rows if r[1] not in (rows[0][1], shuffled, ITEM)], key=str)
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert without_benchmark(docs, benchmark.limit(0)).count() == len(rows)


def test_words_end_at_punctuation_and_unspaced_characters_stand_alone():
    def same(text, words):
        data, _ = tx.joined([text.encode()])
        starts, hashes = word_hashes(data)
        assert hashes.tolist() == _hashes(words).tolist()
        assert starts.tolist() == sorted(starts.tolist())

    same("Été—«naïve» x\u00a0y…", ["Été", "naïve", "x", "y"])
    same("中文abc、か𠀀 12。", ["中", "文", "abc", "か", "𠀀", "12"])
    same("ไทยé", ["ไ", "ท", "ย", "é"])
    same("हिन्दी plain", ["हिन्दी", "plain"])
    same("", [])


def test_finds_items_in_scripts_without_spaces(spark):
    items = [("zh", "水在标准大气压下的沸点是多少摄氏度"), ("ja", "日本で一番高い山は何ですか"), ("th", "เมืองหลวงของประเทศไทยคือเมืองใด")]
    rows = [(i, f"前文{text}。後") for i, (_, text) in enumerate(items)] + [(9, "水的沸点因气压而不同")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = [(r.doc_id, r.item_id, r.coverage) for r in benchmark_matches(docs, benchmark).collect()]
    assert sorted(found) == [(0, "zh", 1.0), (1, "ja", 1.0), (2, "th", 1.0)]
    assert [r.doc_id for r in without_benchmark(docs, benchmark).collect()] == [9]


def test_blocks_hold_every_item_once(spark):
    items = spark.createDataFrame([(i, f"{ITEM} {i}") for i in range(50)], "item_id long, text string")
    blocks = list(benchmark_blocks(items, 4000))
    assert len(blocks) > 2
    assert sorted(i for b in blocks for i in b.items) == list(range(50))
    assert all(isinstance(b.seeds, np.ndarray) for b in blocks)
