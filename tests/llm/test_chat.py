import hashlib
import os
from itertools import groupby

from ballotlake.llm.chat import conversation_digest, format_conversations

# Made-up turns for the test.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (1, 2, "assistant", "again </turn>"), (1, 3, "user", None),
    (2, 1, "assistant", "\\b \\l <+> \\\\<turn:user>"), (2, 0, "us>er", ">"), (3, None, None, ""), (3, 0, "assistant", "é 😀\n"),
    (None, 0, "user", "a"), (4, 0, "assistant", "same"), (4, 0, "assistant", "same"), (5, 0, "system", "x" * 100_000),
]


def by_hand(turns):
    key = lambda t: (t[0] is not None, t[0] or 0)
    order = lambda t: (*key(t), t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    out = {}
    for _, group in groupby(sorted(turns, key=order), key):
        group = list(group)
        text = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in group)
        loss = "".join(t or "" for _, _, r, t in group if r == "assistant")
        out[group[0][0]] = (len(group), hashlib.sha256(text.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def digest(df):
    return {r["conv_id"]: tuple(r)[1:5] for r in conversation_digest(df).collect()}


def test_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    assert digest(df) == by_hand(TURNS)
    formatted = {r["conv_id"]: r for r in format_conversations(df).collect()}
    assert formatted[1]["formatted"] == "<turn:user>hello</turn>\n<turn:assistant>hi<+>again \\l/turn\\g</turn>\n<turn:user></turn>\n"
    assert all("".join(s["text"] for s in r["segments"]) == r["formatted"] for r in formatted.values())
    assert format_conversations(df.limit(0)).count() == 0


def test_all_conversations(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        df = spark.read.parquet(os.path.join(data_dir, scale, "conversations.parquet")).select("conv_id", "turn", "role", "text")
        assert digest(df) == by_hand([tuple(r) for r in df.collect()])
