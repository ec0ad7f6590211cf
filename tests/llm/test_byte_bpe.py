import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from cobasket.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _reader(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def encoding():
    return _reader(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


def _texts():
    rng = random.Random(11)
    parts = ["'s", "'t", "'re", "'ve", "'ll", "'d", "'m", "'", "''", " '", "'sa", "'rest", "'v", "!", "...", " ", "  ", "\n",
             "\t", "\r\n", " ", " ", "\x85", "\x1c", "a", "the", "word", "Été", "12", "½", "²", "日本語", "🙂", "é",
             "aaaa", "----", "=" * 9, "<|endoftext|>", "\x00", "S", "ing", "tion"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    return ["", " ", "\n", "a", "a" * 5000, "-" * 3001, "ab" * 2000, " " * 700 + "x", "'s", "'", "x'", *made, ""]


def test_ids_equal_the_public_tokenizer(vocabulary, encoding):
    texts = _texts()
    ids, counts = byte_bpe.encode_texts(vocabulary, [t.encode() for t in texts])
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == encoding.encode_ordinary(text), text[:80]


def test_different_words_of_equal_hash(vocabulary, encoding):
    """Thue-Morse words: swapping a and b leaves every polynomial hash of 64 bits as it was."""
    word = "a"
    while len(word) < 4096:
        word += word.translate({97: 98, 98: 97})
    texts = [word, word.translate({97: 98, 98: 97}), word]
    ids, counts = byte_bpe.encode_texts(vocabulary, [t.encode() for t in texts])
    assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == [encoding.encode_ordinary(t) for t in texts]


def test_merges_that_lead_to_earlier_merges(tmp_path):
    """Ranks made up so that a merge creates a pair which ranks before it."""
    tokens = [bytes([b]) for b in range(256)] + [b"bab", b"abab", b"aba", b"ab", b"ba", b"aa", b"aab", b"aaa"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(3000)]
    ids, counts = byte_bpe.encode_texts(byte_bpe.read_ranks(str(path)), [t.encode() for t in texts])
    encoding = _reader(path)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == encoding.encode_ordinary(text), text


def test_round_trip_with_odd_rows(spark, vocabulary):
    rows = [(1, None, "x"), (2, "", "y"), (None, "It's  fine\n", None), (2, "It's  fine\n", "z"), (3, "é" * 1000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    assert sorted(bytes(r.decoded).decode() for r in found) == sorted(t or "" for _, t, _ in rows)
    assert all((r.token_ids == []) == (not r.text) for r in found)
    assert byte_bpe.encode(docs.limit(0), vocabulary).count() == 0
