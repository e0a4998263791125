import math
from collections import Counter

import pytest

from kassa.llm.scoring import held_out, score_texts
from tests.llm.rows import by_id, documents, scrambled


def tokens(text) -> list[str]:
    return [*(text or "").split(), ""]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_traversal_gives_the_smoothed_probabilities(spark, order):
    texts = [None, "", "never seen", *scrambled(["a ", "b ", "c ", "é ", "d\n", "rare "], 150, 20)]
    counts = Counter()
    for i, text in enumerate(texts):
        if not held_out(i):
            t = tokens(text)
            counts.update(tuple(t[j:j + n]) for n in range(1, 4) for j in range(len(t) - n + 1))
    total = sum(c for g, c in counts.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in counts)

    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[gram] + 7 * chance(gram[1:])) / (counts[gram[:-1]] + 7)

    found = by_id(score_texts(documents(spark, texts), order, prior=7.0))
    for i, text in enumerate(texts):
        t, r = tokens(text), found[i]
        assert (r["n_tokens"], r["train_tokens"], r["held_out"]) == (len(t), total, held_out(i))
        assert r["n_known"] == sum(counts[(w,)] > 0 for w in t)
        assert r["base_score"] == pytest.approx(sum(math.log10(chance((w,))) for w in t))
        wanted = sum(math.log10(chance(tuple(t[max(0, j - order + 1):j + 1]))) for j in range(len(t)))
        assert r["score"] == pytest.approx(wanted), text


def test_empty_table(spark):
    assert score_texts(documents(spark, ["x"]).limit(0)).count() == 0
