import os
from collections import defaultdict

import numpy as np
import pytest

from kassa.llm.packing import SumOfSquares, load_encoding, pack_sequences
from tests.llm.rows import documents, scrambled


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    theirs, ours = Tokenizer.from_file(tokenizer), load_encoding(tokenizer)
    for text in scrambled(["a", "b ", " ", "\n", "\t", "'s", "<|endoftext|>", "1", "é", "  ", "漢字", "🙂"], 3000):
        assert theirs.encode(text, add_special_tokens=False).ids == list(ours.encode(text, allowed_special="all"))


def test_every_token_lies_in_one_sequence(spark, tokenizer):
    texts = [None, "", "x", *scrambled(["word ", "é", "other, "], 300, 80), "long text " * 20_000]
    rows = pack_sequences(documents(spark, texts), tokenizer, size=64).collect()
    encoding = load_encoding(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["token_ids"], "<u4")
        assert len(ids) == r["length"]
        pieces[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.concatenate([p for _, p in sorted(pieces[i], key=lambda p: p[0])])
        assert ids.tolist() == [*encoding.encode(text or "", allowed_special="all"), 0]
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0  # no sequence needs padding


def test_placement_minimises_the_sum_of_squares():
    rng, levels = np.random.default_rng(3), SumOfSquares(12)
    for length in rng.integers(1, 12, 2000):
        before = levels.count.copy()
        choices = []
        for h in [0, *np.flatnonzero(before[1:12 - length + 1]) + 1]:
            n = before.copy()
            n[h] -= h > 0
            n[h + length] += h + length < 12
            choices.append((n ** 2).sum())
        levels.place((0, 0, b"", 0), int(length))
        assert (levels.count ** 2).sum() == min(choices)
        assert [len(s) for s in levels.open] == levels.count.tolist()


def test_empty_table(spark, tokenizer):
    assert pack_sequences(documents(spark, ["x"]).limit(0), tokenizer).count() == 0
