import hashlib

from pyspark.sql import functions as F

from kassa.llm.manifest import build_manifest
from tests.llm.rows import DOCUMENTS

COLUMNS = ["doc_id", "lang", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def told(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row: tuple) -> str:
    return sha(*map(told, row))


def expected(rows: list) -> dict:
    """Leaf, siblings, subroot and root of each row, built run by run."""
    paths = {i: [] for i in range(len(rows))}

    def top(nodes: list) -> tuple:
        while len(nodes) > 1:
            above = []
            for i in range(0, len(nodes), 8):
                run = nodes[i:i + 8]
                for j, (_, members) in enumerate(run):
                    beside = "".join(n for n, _ in run[:j]), "".join(n for n, _ in run[j + 1:])
                    for m in members:
                        paths[m].append(beside)
                above.append((sha(*[n for n, _ in run]), [m for _, ms in run for m in ms]))
            nodes = above
        return nodes[0]

    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
    langs = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots = [top([(leaf(rows[i]), [i]) for i in order if rows[i][1] == g]) for g in langs]
    subroot = {g: s[0] for g, s in zip(langs, subroots)}
    root = top(subroots)[0]
    return {i: (leaf(r), paths[i], subroot[r[1]], root) for i, r in enumerate(rows)}


def table(spark, rows: list):
    """Documents with the given id, language and text, and clashing columns."""
    full = [(i, t, g, None, None, "x", "y") for i, g, t in rows]
    return spark.createDataFrame(full, DOCUMENTS).withColumnsRenamed({"spans": "path", "row": "tree"}).repartition(3)


def test_same_trees_as_hashing_run_by_run(spark):
    """One group of more than a block, lone leaves, many groups, null keys."""
    rows = [(i, "en", f"text {i}") for i in range(600)]
    rows += [(1000 + i, f"{chr(97 + i)}é", "") for i in range(11)]
    rows += [(2000, None, None), (2001, None, "x" * 100_000), (2002, "one", None), (None, "en", None)]
    want = expected(rows)
    found = build_manifest(table(spark, rows), COLUMNS).collect()
    assert {r["doc_id"]: (r["leaf"], [tuple(s) for s in r["path"]], r["subroot"], r["root"]) for r in found} == {
        rows[i][0]: w for i, w in want.items()}


def test_a_changed_row_is_found(spark):
    rows = [(i, "en" if i % 3 else None, f"Text {i}") for i in range(40)]
    docs = table(spark, rows).withColumn(
        "copy", F.when(F.col("doc_id") == 7, "text 7").when(F.col("doc_id") != 9, F.col("text")))
    found = build_manifest(docs, COLUMNS, received={"text": "copy"}).collect()
    assert {r["doc_id"] for r in found if not r["verified"]} == {7, 9}
    assert all(r["folded_root"] == r["root"] for r in found if r["verified"])


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, None, None), (None, None, None)]
    docs = table(spark, rows)
    found = build_manifest(docs, COLUMNS, received={"text": "text"})
    assert found.where("verified").count() == 5
    assert found.select("root").distinct().first()[0] == expected(rows)[0][3]
    assert build_manifest(docs.where(F.lit(False)), COLUMNS).count() == 0
