"""Grouping the spelling variants of a vocabulary by composing finite-state machines.

Two words are near if one code point has to be inserted, deleted or replaced to
get from one to the other.  The words are an acceptor A, minimised so that
words with equal endings share states.  Composed with a transducer T that makes
exactly one edit, and with the acceptor again, it accepts the near pairs:
A o T o A.  Nothing else is ever built, as a path ends where no word goes on.

The composition is dealt out by its initial states.  Words that agree in their
first half meet in the partition of the state that this half leads to.  An edit
within the first half leaves the second half as it was, so the same is done with
all words reversed.  A state that very many words run through gets its words in
blocks, and its partitions compose one block with another.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.text import utf8_texts
from cobasket.operators.mining import reliable_checkpoint

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Words in one acceptor.
BLOCK_WORDS = 20_000


class Acceptor:
    """The minimal automaton of a sorted list of distinct words; state 0 accepts just the end."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        open_states: list[tuple[dict[str, int], bool]] = [({}, False)]
        before = ""
        for word in words:
            shared = 0
            while shared < len(before) and before[shared] == word[shared]:
                shared += 1
            self._close(open_states, before, shared)
            open_states.extend(({}, False) for _ in word[shared:])
            open_states[-1] = (open_states[-1][0], True)
            before = word
        self._close(open_states, before, 0)
        self.start = self._state(*open_states[0])

    def _close(self, open_states: list, word: str, length: int) -> None:
        """Fix the states after the first ``length`` letters of ``word``; equal ones become one."""
        while len(open_states) > length + 1:
            state = self._state(*open_states.pop())
            open_states[-1][0][word[len(open_states) - 1]] = state

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        key = (final, *arcs.items())
        state = self._known.setdefault(key, len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return state


def near_pairs(a: Acceptor, b: Acceptor) -> Iterator[tuple[str, str]]:
    """Every pair of a word of ``a`` and one of ``b`` that are one edit apart, once."""
    endings: dict[tuple[int, int], list[str]] = {}

    def common(p: int, q: int) -> list[str]:
        """The endings that lead from state p of ``a`` and from state q of ``b`` to a word's end."""
        found = endings.get((p, q))
        if found is None:
            found = [""] if a.final[p] and b.final[q] else []
            other = b.arcs[q]
            for letter, state in a.arcs[p].items():
                if letter in other:
                    found.extend([letter + rest for rest in common(state, other[letter])])
            endings[p, q] = found
        return found

    ahead = [("", a.start, b.start)]
    while ahead:  # the edit is made where the two words first differ
        read, p, q = ahead.pop()
        left, right = a.arcs[p], b.arcs[q]
        for x, state in left.items():
            for y, other in right.items():
                if x == y:
                    ahead.append((read + x, state, other))
                else:
                    for rest in common(state, other):
                        yield read + x + rest, read + y + rest
            for rest in common(state, q):
                if rest[:1] != x:
                    yield read + x + rest, read + rest
        for y, other in right.items():
            for rest in common(p, other):
                if rest[:1] != y:
                    yield read + rest, read + y + rest


def word_counts(docs: DataFrame, min_length: int = 1, text: str = "text") -> DataFrame:
    """(word, n) of the runs of ``LETTERS`` in whole texts, A-Z lower-cased; null has none."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in utf8_texts(batch.column(0)):
                counts.update(run.findall(value.lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summaries(table: pa.Table) -> pa.Table:
    """Near words of each word of one partition: how many, and the most frequent."""
    words, counts, blocks = (table[c].to_pylist() for c in ("spelt", "n", "block"))
    n = dict(zip(words, counts))
    backwards, half, low, high = (table[c][0].as_py() for c in ("backwards", "half", "low", "high"))
    first, second = (Acceptor(sorted(w for w, b in zip(words, blocks) if b == block)) for block in (low, high))
    near: dict[str, list] = {}
    for x, y in near_pairs(first, second):
        if backwards and x[len(x) - half:] == y[len(y) - half:]:
            continue  # found among the words that begin alike
        for word, other in ((x, y), (y, x)) if low != high else ((x, y),):
            best = (-n[other], other[::-1] if backwards else other)
            known = near.setdefault(word, [0, best])
            known[0] += 1
            known[1] = min(known[1], best)
    return pa.table({
        "word": pa.array([w[::-1] if backwards else w for w in near], pa.string()),
        "n_near": pa.array([c for c, _ in near.values()], pa.int64()),
        "near_n": pa.array([-b[0] for _, b in near.values()], pa.int64()),
        "near": pa.array([b[1] for _, b in near.values()], pa.string())})


def _dealt(backwards: bool, state: Column, spelt: Column) -> Column:
    return F.struct(F.lit(backwards).alias("backwards"), state.alias("state"), spelt.alias("spelt"))


def near_words(words: DataFrame, min_length: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n, n_near, near, near_n): how many words are near, and the most frequent of them.

    ``words`` has distinct words of at least ``min_length`` code points and
    their number n.  Of equally frequent near words the first in code-point
    order is given; a word without any has n_near 0 and nulls.
    """
    half = min_length // 2
    spelt = words.select("n", F.explode(F.array(
        _dealt(False, F.substring("word", 1, half), F.col("word")),
        _dealt(True, F.reverse(F.substring("word", half - min_length, min_length - half)), F.reverse("word")),
    )).alias("w")).select("n", "w.*")
    at = ["backwards", "state"]
    # at most one row for every block_words words
    crowded = spelt.groupBy(*at).agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (spelt.join(F.broadcast(crowded), at, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("spelt"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*at, F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                     "block", "spelt", "n", F.lit(half).alias("half")))
    found = dealt.groupBy(*at, "low", "high").applyInArrow(
        _summaries, "word string, n_near long, near_n long, near string")
    none = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast("long").alias("near_n"),
                        F.lit(None).cast("string").alias("near"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    return (none.unionByName(found.withColumn("n", F.lit(None).cast("long")))
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")))


def group_variants(words: DataFrame, min_length: int, ratio: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the more usual form of each word.

    ``form`` is the most frequent near word, if it is at least ``ratio`` (2 or
    more) times as frequent.  ``root`` is where following the forms ends, the
    word itself if it has none.  See :func:`near_words` for ``words`` and ties.
    """
    usual = F.col("near_n") >= ratio * F.col("n")
    forms = reliable_checkpoint(near_words(words, min_length, block_words).select(
        "word", "n", "n_near", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")))
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # each form is ratio times as frequent as the one before, which bounds the way to the root
    steps = math.log(forms.agg(F.max("n")).first()[0] or 1, ratio)
    for _ in range(math.ceil(math.log2(max(1.0, steps)))):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = reliable_checkpoint(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
