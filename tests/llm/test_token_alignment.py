import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cobasket.llm import byte_bpe, token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))


def _texts():
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "word", "é", "日本", "🙂", "'s", "1234", "<|endoftext|>", "</s>", "ing", "\t", "\x00", ",", "ﬁ"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(150)]
    return [None, "", " ", "a", "a▁b", "x" * 3000, *made, made[0]]


def _expected(a, b, text):
    """(a ids, b ids, groups, links) by comparing every token of a with every one of b."""
    if not text:
        return [], [], "", []
    whole = (" " + text).encode()
    byte_of = {c: bytes([i]) for i, c in _byte_characters().items()}
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    a_bytes = [b"".join(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
    b_ids = b.encode(text)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in b_ids]
    if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return [], [], "", []
    a_ends, b_ends = (np.cumsum([len(t) for t in tokens]) for tokens in (a_bytes, b_bytes))
    links = [(i, j) for i, x, m in zip(a_ids, a_ends, a_bytes) for j, y, n in zip(b_ids, b_ends, b_bytes)
             if max(x - len(m), y - len(n)) < min(x, y)]
    groups, p, q = [], 0, 0
    for end in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
        r, s = np.searchsorted(a_ends, end) + 1, np.searchsorted(b_ends, end) + 1
        groups.append(",".join(map(str, a_ids[p:r])) + "|" + ",".join(map(str, b_ids[q:s])))
        p, q = r, s
    return a_ids, b_ids, ";".join(groups), links


def _byte_characters():
    """The printable character that byte-level BPE writes for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


@pytest.mark.parametrize("frequent_pairs", [token_alignment.FREQUENT_PAIRS, 20])
def test_alignment_equals_a_comparison_of_all_tokens(spark, tokenizers, frequent_pairs):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, links int")
    aligned = token_alignment.align(docs, byte_bpe.read_ranks(), token_alignment.read_pieces())
    found = {r.doc_id: r for r in token_alignment.score_links(aligned, frequent_pairs).collect()}
    expected = [_expected(*tokenizers, t) for t in texts]
    counts = Counter(pair for *_, links in expected for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    assert len(found) == len(texts)
    for i, (a_ids, b_ids, groups, links) in enumerate(expected):
        row = found[i]
        assert row.groups == groups, texts[i][:50]
        assert (row.n_a, row.n_b, row.n_links) == (len(a_ids), len(b_ids), len(links))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.count_sum == sum(counts[pair] for pair in links)
        assert row.n_best == sum(counts[pair] == highest[pair[0]] for pair in links)


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_give_the_same_overlaps(piece):
    rng = np.random.default_rng(piece)
    for size in (1, 2, 9, 200):
        a, b = (np.append(np.flatnonzero(rng.random(size - 1) < 0.4) + 1, size) for _ in range(2))
        found = token_alignment.overlaps(a, b, piece)
        begins = [np.concatenate(([0], ends[:-1])) for ends in (a, b)]
        assert list(zip(*(v.tolist() for v in found[:2]))) == [
            (i, j) for i in range(len(a)) for j in range(len(b)) if max(begins[0][i], begins[1][j]) < min(a[i], b[j])]
        common = np.intersect1d(a, b)
        assert found[2].tolist() == (np.searchsorted(a, common) + 1).tolist()
        assert found[3].tolist() == (np.searchsorted(b, common) + 1).tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    aligned = token_alignment.align(docs, byte_bpe.read_ranks(), token_alignment.read_pieces())
    assert token_alignment.score_links(aligned).count() == 0
