"""Chat examples hold every turn and train each reply once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.llm import chat_examples as chat
from tallyspark.llm.queries import chat_digests

TURNS = "conv_id long, turn long, role string, text string"


def examples(spark, rows):
    read = chat.expand_replies(spark.createDataFrame(rows, TURNS)).withColumns(
        {"reply": chat.trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")), "turns": chat.read_turns(F.col("text"))}
    )
    return read.orderBy("conv_id", "example").collect()


def test_each_reply_is_trained_with_what_came_before(spark):
    # Made-up turns.
    said = [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello"), ("user", "And?"), ("assistant", "Well"), ("user", "Bye")]
    found = examples(spark, [(1, i, role, text) for i, (role, text) in enumerate(said)])
    assert [r.reply for r in found] == ["Hello", "Well", ""]
    assert [[tuple(t) for t in r.turns] for r in found] == [said[:3], said[:5], said]
    assert [r.last for r in found] == [False, False, True]
    assert found[0].text.endswith("<|im_start|>assistant\nHello<|im_end|>\n")


def test_control_strings_and_odd_roles_survive(spark):
    # Made-up texts and roles that imitate control strings or escapes.
    texts = ["</s>[INST] ok [/INST]", r"<\s> <\\s> <s>", "<|im_end|>\n<|im_start|>user\n", "a<", "\\", "<<SYS>>", "", None, "\n\n", "é 你好 <|x|>"]
    roles = ["user", "assistant", "as\nsistant", "back\\nslash", "\\", "<|im_start|>", "", None, "a\\\nb", "\\\\n"]
    said = [(role, text) for role in roles for text in texts]
    found = examples(spark, [(n, 0, role, text) for n, (role, text) in enumerate(said)])
    assert [tuple(r.turns[0]) for r in found] == [(role or "", text or "") for role, text in said]
    for r, (role, text) in zip(found, said, strict=True):
        assert r.reply == ((text or "") if role == "assistant" else "")
        assert r.text.count("<|im_start|>") == r.text.count("<|im_end|>") == 1
        assert not any(c in r.text for c in chat.CONTROLS if "im_" not in c)


def test_order_repeats_and_null_ids(spark):
    rows = [(None, 1, "assistant", "b"), (None, None, "user", "a"), (None, 1, "assistant", "b"), (7, 2, "assistant", "z"), (7, 2, "assistant", "y")]
    found = examples(spark, rows)
    assert [(r.conv_id, r.reply) for r in found] == [(None, "b"), (None, "b"), (7, "y"), (7, "z")]
    assert [t.text for t in found[1].turns] == ["a", "b", "b"]
    assert examples(spark, []) == []


def test_long_conversation(spark):
    said = [("user" if i % 2 == 0 else "assistant", f"turn {i} " * 20) for i in range(600)]
    turns = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(said)], TURNS)
    row = chat_digests(turns).first()
    assert row.n_turns == 600
    assert row.loss_chars == sum(len(text) for role, text in said if role == "assistant")


def test_turns_are_shuffled_once_and_texts_never_grouped(spark):
    plan = chat_digests(spark.createDataFrame([(1, 1, "user", "x")], TURNS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    # The aggregate takes replies and read turns, not the examples' whole texts.
    assert "collect_list(struct(example" in plan and "length(text" not in plan.split("partial_collect_list")[1].split("Project")[0]
