import hashlib
import random
from itertools import groupby

from cobasket.llm import chat_format

# Made up for the test: texts that imitate the template's marks, escaped ones too.
PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<\\s>", "[\\\\INST]", "\\", "<", "[", "/", "s>", "hi", "\n", "é", " ", "$1"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_read_back_equals_what_was_said(spark):
    rng = random.Random(5)

    def text():
        return rng.choice([None, "", "".join(rng.choices(PARTS, k=rng.randint(1, 12)))])

    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", None, "a<s>\nb"]), text())
            for c in range(300) for t in range(rng.randint(1, 9))]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, reply int")
    found = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.reply_examples(table)).collect()}
    assert len(found) == 300
    for conv, turns in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        turns = [(role or "", said or "") for _, _, role, said in turns]
        learnt = "".join(said for role, said in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == _digest("".join(f"{role}\n{said}\n" for role, said in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), _digest(learnt))


def test_one_example_per_reply_and_no_python_workers(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e"),
            (2, None, "user", "x"), (2, None, "user", "x"), (None, 1, "assistant", None)]
    examples = chat_format.reply_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert "Python" not in examples._jdf.queryExecution().toString()
    found = {(r.conv_id, r.position): (r.context, r.reply, r.whole) for r in examples.collect()}
    first = "<s>user[INST]a[/INST]"
    assert found == {
        (1, 2): (first, "b</s>", False),
        (1, 4): (first + "b</s><s>user[INST]c[/INST]", "d</s>", False),
        (1, 5): (first + "b</s><s>user[INST]c[/INST]d</s><s>user[INST]e[/INST]", None, True),
        (2, 2): ("<s>user[INST]x[/INST]" * 2, None, True),
        (None, 1): ("", "</s>", True)}
    assert chat_format.reply_examples(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_very_long_conversation(spark):
    table = spark.range(4000).selectExpr("1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                         "repeat(cast(id AS string), 5) AS text")
    row = chat_format.conversation_digests(chat_format.reply_examples(table)).first()
    learnt = "".join(str(i) * 5 for i in range(1, 4000, 2))
    assert (row.n_turns, row.loss_sha256) == (4000, _digest(learnt))
