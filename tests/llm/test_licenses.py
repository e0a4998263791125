from kassa.llm.licenses import _blocks, find_licenses
from tests.llm.rows import by_id, documents, scrambled


def test_phrases_and_notices(spark):
    texts = [None, "", "CC-BY, cc by; All rights\nreserved.", "the MIT released it, license or not",
             "x " * 50_000 + "Released under the\nMIT license. " + "y " * 50_000,
             "released under the GNU General Public License"]
    found = by_id(find_licenses(documents(spark, texts)))
    assert [len(found[i]["phrases"]) for i in range(6)] == [0, 0, 3, 0, 0, 1]
    assert [tuple(p) for p in found[2]["phrases"]] == [("cc-by", 0), ("cc-by", 2), ("reserved", 4)]
    notice, = found[4]["notices"]
    assert (notice["label"], notice["start"], notice["end"], notice["containment"]) == ("mit", 50_000, 50_005, 1.0)
    assert not found[5]["notices"]
    assert find_licenses(documents(spark, ["x"]).limit(0)).count() == 0


def test_notices_hold_the_license_name(spark):
    texts = ["Licensed under the GNU General Public License, Version 2.0",
             "Licensed under the Apache License, Version 2.0",
             "Released under the BSD License",
             "This Source Code Form is subject to the terms of the Eclipse Public License, v. 2.0",
             "This program is free software: you can redistribute it and/or modify it under the terms of "
             "the Mozilla Public License",
             "Released under the GNU license, " + "x " * 20 + "parts are released under the MIT license"]
    found = by_id(find_licenses(documents(spark, texts)))
    assert [[n["label"] for n in found[i]["notices"]] for i in range(6)] == [[], ["apache-2.0"], [], [], [], ["mit"]]


def test_licenses_of_one_family_keep_apart(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the "
           "GNU {}General Public License as published")
    texts = {cc.format(""): "cc-by", cc.format("-NonCommercial"): "cc-by-nc", cc.format("-ShareAlike"): "cc-by-sa",
             cc.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa", cc.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
             cc.format("-NoDerivatives"): "cc-by-nd", gnu.format("program", ""): "gpl",
             gnu.format("library", "Lesser "): "lgpl", gnu.format("program", "Affero "): "agpl"}
    found = by_id(find_licenses(documents(spark, [*texts, *texts])))
    assert [[n["label"] for n in found[i]["notices"]] for i in range(2 * len(texts))] == [[t] for t in texts.values()] * 2


def test_filters_lose_no_block(spark):
    """Compare with counting shared words in every block of every text."""
    template = "a b c d e f"
    texts = scrambled(["a ", "b ", "c ", "d ", "e ", "f ", "g ", "h "], 300, 30)
    found = by_id(find_licenses(documents(spark, texts), [("t", template)], {}, 0.8))
    for i, text in enumerate(texts):
        words = text.split()
        best = max((len({*words[j:j + 9]} & {*template.split()}) for j in range(len(words))), default=0)
        assert bool(found[i]["notices"]) == (best >= 5), text
        if best >= 5:
            assert max(n["containment"] for n in found[i]["notices"]) == best / 6


def test_blocks_stay_apart():
    places = [(0, b"a"), (1, b"b"), (50, b"a"), (51, b"b"), (52, b"c")]
    assert _blocks(places, 2, 5) == [(0, 2, 2), (50, 53, 3)]
