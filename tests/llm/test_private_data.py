import re

from pyspark.sql import functions as F

from kassa.llm.private_data import Finder, find_private_data, mask_private_data, passes_luhn
from tests.llm.rows import by_id, documents, scrambled

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in text.split(".")),
            "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": 9 <= len(digits) <= 15}[kind]


def expected(text: str) -> list:
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_same_spans_as_trying_every_character():
    pieces = ["a", "@", ".", "b.c", "-", " ", "+", "1", "22", "256", "4111111111111111", "(", ")", "é", "\n",
              "1.2.3.4", "+49 30 1234567", "x@y.z", "%", "0"]
    finder = Finder()
    for text in scrambled(pieces, 20_000):
        base = [s for s in finder.spans(text) if s[0] in PATTERNS]
        assert base == expected(text), repr(text)


def test_spans_found_by_cues():
    text = ("Account number: 12345678, IBAN DE89370400440532013000, https://joe:pass1@host/x, "
            "12 Long Oak Street and a street of 5 shops")
    found = {k: text[a:z] for k, a, z in Finder().spans(text)}
    assert found["account"] == "12345678"
    assert found["iban"] == "DE89370400440532013000"
    assert found["login"] == "joe:pass1"
    assert found["address"] == "12 Long Oak Street"
    assert not Finder().spans("IBAN DE89370400440532013001, the main street was long")


def test_grouped_numbers_and_usual_street_types():
    """All numbers and addresses are made up or published examples."""
    finder = Finder()
    for text, kind, item in [
            ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "iban", "DE89 3704 0044 0532 0130 00"),
            ("IBAN: CH93 0076 2011 6238 5295 7 UBS", "iban", "CH93 0076 2011 6238 5295 7"),
            ("IBAN GB82WEST12345698765432 GBP", "iban", "GB82WEST12345698765432"),
            ("account number 1234 5678 9012 is closed", "account", "1234 5678 9012"),
            ("SSN 123 45 6789.", "account", "123 45 6789"),
            ("account number 12345678 - 3 items", "account", "12345678"),
            ("lives at 12 Main St.", "address", "12 Main St"),
            ("5 Oak Drive, Springfield", "address", "5 Oak Drive"),
            ("7 Old Court Road", "address", "7 Old Court Road"),
            ("at 9 Elm Ave and 10 Elm Ave", "address", "9 Elm Ave")]:
        assert item in [text[a:z] for k, a, z in finder.spans(text) if k == kind], text
    assert not finder.spans("In 1999 Microsoft court cases began, and 12 Main Stores opened")


def test_nulls_long_and_repeated_texts(spark):
    long = "word " * 100_000 + "me@example.com"
    docs = documents(spark, [None, "", "x", long, long, "9" * 50_000])
    found = by_id(find_private_data(docs))
    assert [len(found[i]["private_spans"]) for i in range(6)] == [0, 0, 0, 1, 1, 0]
    masked = by_id(mask_private_data(docs))
    assert masked[0]["text"] is None and masked[1]["text"] == ""
    assert masked[3]["text"] == "word " * 100_000 + "[EMAIL]"
    assert mask_private_data(docs).columns == docs.columns
    assert find_private_data(docs.where(F.lit(False))).count() == 0
