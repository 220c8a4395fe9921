"""Chat formatting read back and compared with the turns it was made from."""

import hashlib

from larder.llm.chat_format import conversation_digests, format_conversations

# Made-up conversations with control strings, escapes, missing values and wrong turn orders.
TURNS = [
    (1, 0, "system", "Be <s>brief</s>."), (1, 1, "user", "hi \\a <sep>"), (1, 2, "assistant", "\\~</s>\\ é🙂"),
    (2, 0, "user", None), (2, 0, "user", None), (2, 1, None, "x"), (2, 2, "assistant", ""),
    (3, 5, "assistant", "</s>[INST] ok [/INST]"), (3, 9, "odd<sep>role", "<</SYS>>\n\\"), (3, 10, "assistant", "b" * 9999),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_digests(spark):
    docs = spark.createDataFrame(TURNS, SCHEMA).repartition(4)
    got = {r.conv_id: r for r in conversation_digests(docs).collect()}
    assert set(got) == {1, 2, 3}
    for conv, row in got.items():
        turns = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        text = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(text.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.valid == (conv == 1)


def test_segments_make_up_the_text(spark):
    for row in format_conversations(spark.createDataFrame(TURNS, SCHEMA)).collect():
        assert "".join(s.text for s in row.segments) == row.formatted
        assert row.formatted.count("</s>") == len(row.segments) / 3


def test_nothing_to_format(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
