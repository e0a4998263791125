import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from kassa.llm import simhash
from tests.llm.rows import by_id, documents, scrambled


def expected_bits(text) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_roots(prints: list[int], most: int) -> dict[int, int]:
    root = {p: p for p in prints}
    for p in sorted(root):  # flood from the smallest
        if root[p] == p:
            todo = [p]
            while todo:
                x = todo.pop()
                for y in root:
                    if root[y] == y and y != p and bin(x ^ y).count("1") <= most:
                        root[y] = p
                        todo.append(y)
    return root


def test_fingerprints():
    for text in [None, "", " \n", "One", "one two", *scrambled(["A ", "b\t", "é ", "C", " "], 300)]:
        assert simhash.fingerprint(text) % 2**64 == expected_bits(text)


def test_links_reach_all_close_fingerprints(spark):
    rng = random.Random(1)
    prints = {0}
    for _ in range(40):  # clouds of fingerprints around random centres
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(25)}
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "bits long")
    roots = expected_roots(sorted(prints), 3)
    groups = {}
    for p in prints:
        groups.setdefault(roots[p], set()).add(int(np.uint64(p).view(np.int64)))
    wanted = sorted(sorted(g) for g in groups.values())
    labels = {r["node"]: r["root"] for r in simhash.connected_components(simhash.close_links(table, 3)).collect()}
    found = {}
    for p in signed:
        found.setdefault(labels.get(p, p), set()).add(p)
    assert sorted(sorted(g) for g in found.values()) == wanted


def test_a_crowded_key_is_split_further(spark):
    """More fingerprints than fit in one group share 32 bits."""
    rng = np.random.default_rng(2)
    low = np.unique(rng.integers(0, 1 << 32, 6000))
    near = np.concatenate([low, low[:50] ^ 5])
    table = spark.createDataFrame([(int(x),) for x in np.unique(near)], "bits long")
    roots = {r["node"]: r["root"] for r in simhash.connected_components(simhash.close_links(table)).collect()}
    assert all(roots.get(x, x) == roots.get(x ^ 5, x ^ 5) for x in low[:50].tolist())


def test_groups_and_survivors(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [None, "", base, base, base + " more", "other words here", "x " * 100_000]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 5"))
    groups = by_id(simhash.near_duplicate_groups(docs))
    assert [groups[i]["component_id"] for i in range(7)] == [0, 0, 2, 2, 2, 5, 6]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 5, 6]
    assert simhash.drop_near_duplicates(docs.where(F.lit(False))).count() == 0
