"""Personal data in texts: mail and network addresses, card, phone and account
numbers, and credentials.

One Aho-Corasick automaton finds the anchors of all kinds in a single walk: at
signs, plus signs, digits, URL schemes and words that announce an identifier.
A small parser for each kind then looks around its anchor for where the data
begins and ends, and validates it. Parsers never look at a stretch of text
twice, so the work grows with the text alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order of the result: plain patterns first, then what only its
#: surroundings give away.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: User and host of a URL that names a user.
LOGIN = re.compile(r"[^\s/?#@]++@[A-Za-z0-9.-]++")
#: What may stand between a cue and its identifier, and the identifier.
ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?|code))?\s{0,3}[:=#]?\s{0,3}([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})", re.I)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
SECRET = re.compile(r"\s{0,3}[:=]\s{0,3}[\"']?([^\s\"']{8,512})")

ACCOUNT_CUES = ("account", "acct", "iban", "passport", "social security")
SECRET_CUES = ("password", "passwd", "token", "secret", "api key", "api_key", "apikey")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = "0246813579"
    total = sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def iban_fits(code: str) -> bool:
    """Whether an international bank account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


class TextScan:
    """The spans of one text. done has, for each kind of parser, the offset up
    to which it has read; matches of one kind never overlap."""

    def __init__(self, text: str):
        self.text = text
        self.done = dict.fromkeys(("email", "ip", "card", "phone"), 0)

    def at_sign(self, start: int, end: int) -> Iterator[Span]:
        """Mail addresses: the longest local part before the sign, after the
        last address, and a domain of two labels or more behind it."""
        first, text = start, self.text
        while first > self.done["email"] and text[first - 1] in LOCAL:
            first -= 1
        if first < start and (domain := DOMAIN.match(text, end)):
            self.done["email"] = domain.end()
            yield "email", first, domain.end()
        else:
            self.done["email"] = max(self.done["email"], start)

    def digit(self, start: int, end: int) -> Iterator[Span]:
        """Network addresses are every four numbers of a dotted chain; card
        numbers are chains of digits with single spaces or hyphens."""
        if start >= self.done["ip"]:
            chain = DOTTED.match(self.text, start)
            self.done["ip"] = chain.end()
            if chain.group().count(".") >= 3:
                yield from self._addresses(start, chain.group().split("."))
        if start >= self.done["card"]:
            chain = CARD.match(self.text, start)
            self.done["card"] = chain.end()
            if chain.end() - start >= 13:
                digits = NOT_DIGIT.sub("", chain.group())
                if 13 <= len(digits) <= 19 and luhn(digits):
                    yield "card", start, chain.end()

    def _addresses(self, start: int, numbers: list[str]) -> Iterator[Span]:
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in four):
                yield "ip", start, end
            start = end + 1

    def plus(self, start: int, end: int) -> Iterator[Span]:
        """Phone numbers with a country code."""
        if found := PHONE.match(self.text, start):
            if 9 <= len(NOT_DIGIT.sub("", found.group())) <= 15:
                yield "phone", start, found.end()

    def scheme(self, start: int, end: int) -> Iterator[Span]:
        """User names, with or without a password, and hosts in URLs."""
        if found := LOGIN.match(self.text, end):
            yield "login", end, found.end()

    def _announced(self, start: int) -> bool:
        return start == 0 or not self.text[start - 1].isalnum()

    def account(self, start: int, end: int) -> Iterator[Span]:
        """Bank account numbers with right check digits, and other identifiers
        with six digits or more, behind a word that announces them."""
        if not self._announced(start) or not (found := ACCOUNT.match(self.text, end)):
            return
        first = found.start(1)
        if bank := IBAN.match(self.text, first):
            code = bank.group().replace(" ", "")
            for size in range(len(code), 14, -1):
                if iban_fits(code[:size]):
                    yield "account", first, first + _length(bank.group(), size)
                    return
        token = re.match(r"[A-Za-z0-9-]+", found.group(1)).group()
        if sum(map(str.isdigit, token)) >= 6:
            yield "account", first, first + len(token)

    def secret(self, start: int, end: int) -> Iterator[Span]:
        """Values of eight characters or more, letters and digits, that are
        assigned to a password, token or key."""
        if self._announced(start) and (found := SECRET.match(self.text, end)):
            value = found.group(1)
            if any(map(str.isdigit, value)) and any(map(str.isalpha, value)):
                yield "secret", *found.span(1)


def _length(text: str, letters: int) -> int:
    """Length of the start of text that holds so many characters but spaces."""
    at = 0
    while letters:
        letters -= text[at] != " "
        at += 1
    return at


Parser = Callable[[TextScan, int, int], Iterator[Span]]


def anchors() -> dict[str, Parser]:
    """Anchor -> its parser. Cues are found in lower case, in capitals and
    with a capital first letter."""
    found: dict[str, Parser] = {"@": TextScan.at_sign, "+": TextScan.plus, "://": TextScan.scheme}
    found |= dict.fromkeys("0123456789", TextScan.digit)
    for cues, parser in ((ACCOUNT_CUES, TextScan.account), (SECRET_CUES, TextScan.secret)):
        found |= {spelled: parser for cue in cues for spelled in (cue, cue.upper(), cue.capitalize())}
    return found


class Scanner:
    def __init__(self):
        self.automaton = ahocorasick.Automaton()
        for anchor, parser in anchors().items():
            self.automaton.add_word(anchor, (len(anchor), parser))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """(kind, start, end) in code points, end exclusive, ordered by kind as
        in KINDS, then start."""
        scan, found = TextScan(text), []
        for last, (size, parser) in self.automaton.iter(text):
            found.extend(parser(scan, last + 1 - size, last + 1))
        return sorted(set(found), key=lambda span: (KINDS.index(span[0]), span[1:]))


_scanner: Scanner | None = None


def _shared_scanner() -> Scanner:
    """This worker's automaton."""
    global _scanner
    _scanner = _scanner or Scanner()
    return _scanner


SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def personal_spans(text: Column) -> Column:
    """array<struct<kind, start, end>>: the personal data in a text column, by
    kind as in KINDS, then start; offsets are in code points, end exclusive.
    Null and empty texts have none."""

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def found(texts: pa.Array) -> pa.Array:
        scanner = _shared_scanner()
        rows = [scanner.spans(value.as_py() or "") for value in texts]
        return pa.array([[dict(zip(SPAN.names, s)) for s in row] for row in rows], pa.list_(SPAN))

    return found(text)
