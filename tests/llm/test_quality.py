import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from kassa.llm import quality
from tests.llm.rows import by_id, documents, scrambled

WORD = r"[^\x20\x09-\x0D]+"


def expected(text) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(grams)
    repeated = {j for i, g in enumerate(grams) if counts[g] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measures(spark):
    texts = [None, "", " \n", "a", "a b", *scrambled(["a ", "b ", "é ", "c\n", "#", "\t", "|"], 400, 40),
             "one two three four " * 20_000]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = by_id(quality.judge_quality(documents(spark, texts), labels, ["doc_id"]))
    for i, text in enumerate(texts):
        q, wanted = found[i]["quality"], expected(text)
        assert tuple(q[m] for m in quality.MEASURES) == wanted, repr(text)
        assert q["base_failed"] == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])
        assert q["kept"] == (not q["base_failed"])


def test_exact_binomial_bound(spark):
    for n, risk, error in [(0, .1, .05), (20, .1, .05), (200, .05, .01), (900, .01, .001), (3000, .02, .0001)]:
        chance, most = 0.0, -1
        for k in range(n + 1):
            chance += comb(n, k) * risk ** k * (1 - risk) ** (n - k)
            if chance > error:
                break
            most = k
        got = spark.range(1).select(quality.most_allowed(F.lit(n), risk, F.lit(error))).first()[0]
        assert got == most, n


def test_cutoffs_spare_good_documents(spark):
    rows = [("a", 0.1 if i % 500 else 1.1, True) for i in range(3000)] + [("a", 1.6, False)] * 300
    rows += [("few", 0.1, True)] * 30 + [("few", 9.0, False)] * 30
    rows += [("mixed", 2.0, i % 2 == 0) for i in range(4000)]
    scored = spark.createDataFrame(rows, "stratum string, score double, good boolean")
    found = {r["stratum"]: r["cutoff"] for r in quality.safe_cutoffs(scored).collect()}
    assert found == {"a": 1.5}


def test_poor_documents_go(spark):
    good = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(1500)]
    poor = ["# " + t.replace(" ", " ## ") for t in good[:100]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + poor)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1600)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    kept = quality.drop_poor_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == list(range(1500))
    assert quality.drop_poor_documents(docs.limit(0), labels).count() == 0
