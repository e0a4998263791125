import os

import pytest

from kassa.llm import chat
from tests.llm.rows import scrambled


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_rendering_can_be_undone():
    # Made-up texts that try to pose as template text.
    texts = scrambled(["<", "|", "\\", "<|end|>", "<|turn|>", "<\\|text|>", "a", "\n", " "], 5000, 12)
    turns = list(zip(texts, texts[1:]))
    formatted, _ = chat.render(turns)
    assert chat.parse(formatted) == turns


def test_loss_mask_covers_assistant_texts_exactly(spark, tokenizer):
    texts = scrambled([" ", "\n", "word", "é", "🙂", "<|end|>", "ok "], 200, 9)
    rows = [(i // 7, i % 7, ["user", "assistant", None][i % 3], t) for i, t in enumerate(texts)]
    rows += [(50, None, "assistant", None), (50, 1, "assistant", "same"), (50, 1, "assistant", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    loss = {}
    for r in chat.format_conversations(turns, tokenizer).collect():
        loss[r["conv_id"]] = [chat.unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss_chars"]]
        assert all(0 <= s["start"] < s["end"] <= len(r["token_ids"]) for s in r["loss_tokens"])
    for conv in {r[0] for r in rows}:
        assert loss[conv] == [t for c, _, role, t in rows if c == conv and role == "assistant" and t]


def test_digests_read_back_long_conversations_in_parts(spark, tokenizer):
    import hashlib

    rows = [(1, i, "assistant", "abc " * 60_000) for i in range(20)] + [(2, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, tokenizer)
    assert formatted.where("conv_id = 1").count() > 1
    found = {r["conv_id"]: r for r in chat.digest_conversations(formatted).collect()}
    assert found[1]["n_turns"] == 20
    assert found[1]["loss_sha256"] == hashlib.sha256(b"abc " * 1_200_000).hexdigest()
    assert found[2]["turns_sha256"] == hashlib.sha256(b"\n\n").hexdigest()
    assert chat.digest_conversations(chat.format_conversations(turns.limit(0), tokenizer)).count() == 0
