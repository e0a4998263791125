"""Finding and masking personal data.

An Aho-Corasick automaton finds anchors in one pass: at-signs, plus signs,
digits, URL schemes and the cue words that announce an account number or a
street address.  A small deterministic parser per anchor then expands it to
the whole item and validates it, so no expression is tried at every character
of the text.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.texts import per_text

#: Kinds of personal data, in the order in which they are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "account", "login", "address"]

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words that announce an account number within the next few characters.
ACCOUNT_CUES = ["account number", "account no", "account #", "acct", "routing number",
                "passport no", "passport number", "social security number", "ssn"]
ACCOUNT = re.compile(r"[\x20:.#=]{1,4}([0-9](?:-|\x20?[0-9]){4,18}\x20?[0-9])(?![0-9A-Za-z])")
IBAN_CUES = ["iban"]
#: An international account number with the upper-case words that may follow it.
IBAN = re.compile(r"[\x20:.#=]{1,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")
GROUP_END = re.compile(r"(?<=[0-9A-Z])(?![0-9A-Za-z])")
#: Characters of an international account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}
SCHEMES = ["://"]
LOGIN = re.compile(r"[^\s/@:]{1,64}:[^\s/@]{1,128}(?=@)")
#: Street types; a house number and capitalised names stand before them.
STREET_CUES = [" street", " avenue", " boulevard", " road", " lane", " highway", " parkway",
               " st", " ave", " av", " blvd", " rd", " ln", " hwy", " pkwy", " dr", " ct", " pl",
               " sq", " ter", " cir", " cres"]
#: Street types that are everyday words as well, so they must be capitalised.
STREET_NAME_CUES = [" drive", " court", " way", " place", " square", " terrace", " circle", " close",
                    " crescent", " trail", " alley", " row", " loop"]
STREET_BEFORE = re.compile(r"(?<![0-9A-Za-z])[0-9]{1,5}(?:\x20[A-Z][a-z]{1,20}){1,3}$")
STREET_REACH = 80
DIGITS = frozenset("0123456789")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def valid_iban(text: str) -> bool:
    """The remainder rule of international account numbers."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _iban_end(text: str, start: int, end: int) -> int | None:
    """Where the account number at ``start`` ends: of the group ends up to
    ``end`` with a valid number, the one of its country's length, or else the
    last."""
    ends = [e for e in range(start + 15, end + 1) if GROUP_END.match(text, e) and valid_iban(text[start:e])]
    usual = IBAN_LENGTHS.get(text[start:start + 2])
    return max(ends, key=lambda e: (len(text[start:e].replace(" ", "")) == usual, e), default=None)


def _is_byte(number: str) -> bool:
    """Whether a number, leading zeros aside, is at most 255."""
    digits = number.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(map(_is_byte, found.split(".")))
    digits = "".join(c for c in found if c in DIGITS)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


class Finder:
    """Anchors of every kind and the parsers that expand them."""

    def __init__(self):
        anchors = ahocorasick.Automaton()
        for kind, cues in (("@", ["@"]), ("+", ["+"]), ("0", sorted(DIGITS)), (":", SCHEMES),
                           ("account", ACCOUNT_CUES), ("iban", IBAN_CUES), ("street", STREET_CUES),
                           ("Street", STREET_NAME_CUES)):
            for cue in cues:
                anchors.add_word(cue, (kind, len(cue)))
        anchors.make_automaton()
        self.anchors = anchors

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """All personal data as (kind, start, end) in code points, by kind and
        start.  Spans of one kind do not overlap."""
        if not text:
            return []
        found: list[tuple[str, int, int]] = []
        after = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
        addresses: dict[int, int] = {}  # the last end of each, as in 5 Old Court Road

        def take(kind: str, start: int, end: int, valid: bool = True) -> None:
            after[kind] = end
            if valid:
                found.append((kind, start, end))

        lowered = text if text.isascii() and text.islower() else _ascii_lower(text)
        for last, (kind, length) in self.anchors.iter(lowered):
            at = last - length + 1
            if kind == "0":
                for k, pattern in (("ip", IP), ("card", CARD)):
                    # inside a run of digits, the attempt at its start has decided
                    if at >= after[k] and (at == after[k] or text[at - 1] not in DIGITS):
                        if m := pattern.match(text, at):
                            take(k, *m.span(), _valid(k, m[0]))
            elif kind == "+":
                if at >= after["phone"] and (m := PHONE.match(text, at)):
                    take("phone", *m.span(), _valid("phone", m[0]))
            elif kind == "@":
                start = at
                while start > after["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < at and (m := EMAIL.match(text, start)):
                    take("email", *m.span())
            elif kind == ":":
                if last + 1 >= after["login"] and (m := LOGIN.match(text, last + 1)):
                    take("login", *m.span())
            elif kind == "account":
                if last + 1 >= after[kind] and (m := ACCOUNT.match(text, last + 1)):
                    take(kind, *m.span(1))
            elif kind == "iban":
                if last + 1 >= after[kind] and (m := IBAN.match(text, last + 1)):
                    if end := _iban_end(text, *m.span(1)):
                        take(kind, m.start(1), end)
            elif text[last + 1:last + 2].isalnum() or (kind == "Street" and text[at + 1].islower()):
                continue  # a longer word, or an everyday one
            else:
                low = max(0, at - STREET_REACH)
                if m := STREET_BEFORE.search(text[low:at]):
                    addresses[low + m.start()] = last + 1
        found += [("address", start, end) for start, end in addresses.items()]
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


_LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _ascii_lower(text: str) -> str:
    """Lower-case A-Z only, so that positions stay the same."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each stretch of personal data replaced by the kind of its
    first, longest span."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _find():
    finder = Finder()
    return lambda text: (finder.spans(text),)


def _mask():
    finder = Finder()
    return lambda text: (mask(text, spans) if (spans := finder.spans(text)) else text,)


def find_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``private_spans``: kind, start and end (code points, end
    exclusive) of each piece of personal data, by kind and start.

    A null or empty text has none; an input column of that name is replaced.
    """
    find = per_text("spans array<struct<kind: string, start: long, end: long>>", _find)
    return docs.withColumn("private_spans", find(F.col("text"))["spans"])


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by placeholders such as ``[EMAIL]``;
    other texts, null ones included, stay as they are."""
    return docs.withColumn("text", per_text("text string", _mask)(F.col("text"))["text"])
