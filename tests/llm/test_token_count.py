import random

import pytest
from tokenizers import Tokenizer, models

from cobasket.llm.token_count import SPACE, UnigramVocabulary, count_tokens, read_vocabulary


def _reference(vocabulary):
    """The public unigram tokenizer over the same pieces and scores."""
    return Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.scores.items()], 0, False))


def test_small_vocabulary_with_many_ties():
    rng = random.Random(1)
    for _ in range(40):
        pieces = {"".join(rng.choices("ab" + SPACE, k=rng.randint(1, 4))).replace(SPACE, "") for _ in range(8)} - {""}
        scores = {p: -float(rng.randint(1, 4)) for p in sorted(pieces)} | {SPACE + "a": -2.0}
        vocabulary = UnigramVocabulary(scores, False)
        plain = _reference(vocabulary)
        for _ in range(40):
            text = "".join(rng.choices("ab", k=rng.randint(1, 12)))
            unknown = any(c not in scores for c in text)  # the library joins neighbouring unknown characters
            if not unknown:
                assert vocabulary.count(text)[0] == len(plain.encode(text).ids), (scores, text)


def test_best_score_matches_all_segmentations():
    scores = {"a": -1.0, "ab": -1.5, "b": -2.0, "abc": -5.0, "bc": -1.0}
    vocabulary = UnigramVocabulary(scores)

    def ways(text):
        if not text:
            return [(0.0, 0)]
        own = [(s + scores[text[:n]], k + 1) for n in range(1, 4) if text[:n] in scores and len(text) >= n
               for s, k in ways(text[n:])]
        if text[0] not in scores:
            own += [(s + vocabulary.unknown_score, k + len(text[0].encode())) for s, k in ways(text[1:])]
        return own

    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices("abcé", k=rng.randint(0, 9)))
        count, score = vocabulary.count(text)
        assert score == max(ways(text))[0] and (score, count) in ways(text)


def test_model_vocabulary_against_the_public_tokenizer():
    vocabulary = read_vocabulary()
    plain = _reference(vocabulary)
    rng = random.Random(3)
    words = ["the", "thation", "ouéaieux", "12345", "ciónmente", "!?", "Licensed", "zzzz", "\n", "a", "öffentlich"]
    for _ in range(500):
        text = "".join(SPACE * rng.randint(1, 3) + rng.choice(words) for _ in range(rng.randint(1, 12)))
        if all(c in vocabulary.scores for c in text):
            assert vocabulary.count(text)[0] == len(plain.encode(text).ids), text


def test_whole_texts_and_odd_rows(spark):
    vocabulary = read_vocabulary()
    texts = ["the cat  sat\n on", None, "", " ", "  two  ", "日本 語🙂", "x" * 100_000, "the cat  sat\n on"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: (r.n_tokens, r.log_score) for r in count_tokens(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        assert found[i] == (vocabulary.count(SPACE + text.replace(" ", SPACE)) if text else (0, 0.0))
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_pieces_across_words_are_refused():
    with pytest.raises(ValueError):
        UnigramVocabulary({f"a{SPACE}b": -1.0})
