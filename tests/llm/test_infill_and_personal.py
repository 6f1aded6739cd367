"""Fill-in-the-middle and personal data against plain versions that follow
their definitions. All texts and personal data are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctuality.llm import infill, personal
from tests.llm.reference import documents, made_up_texts

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def word_ends(text: str) -> list[int]:
    return [0] + [m.end() for m in WORD.finditer(text)]


@pytest.mark.parametrize("density", [0, 0.001, 0.3, 0.999, 1])
def test_containers_select_every_offset(density):
    rng = np.random.default_rng(3)
    flags = rng.random(infill.SPAN) < density
    want = np.flatnonzero(flags)
    kind = infill.container(flags)
    if len(want):
        some = rng.integers(0, len(want), 300)
        assert [kind.select(int(n)) for n in some] == want[some].tolist()


def test_all_container_kinds_are_used():
    size = infill.SPAN
    flags = [np.arange(size) % step == 0 for step in (1, 2, 1000)]
    assert [type(infill.container(f)) for f in flags] == [infill.Runs, infill.Bitmap, infill.Listed]


def test_boundaries_of_long_and_odd_texts():
    rng = random.Random(5)
    texts = [t or "" for t in made_up_texts()]
    texts += ["".join(rng.choices("ab é\n\U0001f600", k=n)) for n in (65534, 65535, 65536, 65537, 140_000)]
    texts += [" " * 65536, "x" * 65535 + " ", "x" * 65536 + " y", " a", "a "]
    for text in texts:
        want, got = word_ends(text), infill.BoundarySet(text)
        assert len(got) == len(want)
        for n in {0, len(want) - 1, *(rng.randrange(len(want)) for _ in range(50))}:
            assert got.select(n) == want[n]
        letters = infill.BoundarySet(text, by_word=False)
        assert len(letters) == len(text) + 1 and letters.select(len(text)) == len(text)


def infilled(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    ends = word_ends(text)
    low, high = sorted((h1 % len(ends), h2 % len(ends)))
    a, b = ends[low], ends[high]
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(m in text for m in infill.MARKERS) or h3 % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    if h4 % 100 < 80:
        return len(ends) - 1, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_follow_the_definition_and_come_back(spark):
    texts = made_up_texts() * 4 + ["a <M> marker", "<P", "S> a < b <", "<S", "P> <<P"] * 8
    docs = documents(spark, texts)
    # Columns with names that the operator uses itself, and repeated rows.
    docs = docs.withColumns({"id": F.lit("x"), "form": F.lit(1), "cut": F.lit(2), "digest": F.lit(3)})
    found = infill.fill_in_middle(docs.union(docs.limit(3)))
    back = infill.restored(F.col("output"), F.col("form")).alias("back")
    got = found.select("*", back).collect()
    assert len(got) == len(texts) + 3
    for row in got:
        text = texts[row["doc_id"] - 1] or ""
        assert tuple(row)[1:-1] == infilled(row["doc_id"], text)
        assert row["back"] == text
    assert {r["form"] for r in got} == {"plain", "spm", "psm"}


def test_infill_without_rows_or_ids(spark):
    empty = documents(spark, [])
    assert infill.fill_in_middle(empty).collect() == []
    nameless = documents(spark, ["one two"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert infill.fill_in_middle(nameless).first()["n"] == 2


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checked(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d, 10)) for d in twice) % 10 == 0
    return True


def base_spans(text: str) -> list[tuple]:
    return [
        (kind, m.start(), m.end())
        for kind, pattern in BASE.items()
        for m in re.finditer(pattern, text)
        if checked(kind, m.group())
    ]


def odd_strings(n: int) -> list[str]:
    """Random strings of the characters and pieces that patterns turn on."""
    rng = random.Random(11)
    pieces = [*"0123456789", ".", "..", "@", "@", "-", " ", "  ", "+", "(", ")", "_", "é", "a", "Zz"]
    pieces += ["4111 1111-1111 1111", "1.2.3.4", "256.1.1.1", "000001.2.3.004", "+1 (555) 010-9999", "x@y.z"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(n)]


def test_base_spans_equal_the_patterns():
    scanner = personal.Scanner()
    kinds = set()
    for text in odd_strings(30_000):
        got = [s for s in scanner.spans(text) if s[0] in personal.BASE_KINDS]
        assert got == base_spans(text), text
        kinds |= {s[0] for s in got}
    assert kinds == set(BASE)


def test_announced_identifiers():
    scanner = personal.Scanner()
    cases = {
        "IBAN: GB82 WEST 1234 5698 7654 32 thanks": ("account", "GB82 WEST 1234 5698 7654 32"),
        "Account number 00123456, closed": ("account", "00123456"),
        'token = "made0up0value" and more': ("secret", "made0up0value"),
        "see https://someone:word@host.example/path": ("login", "someone:word@host.example"),
    }
    for text, (kind, value) in cases.items():
        assert [(k, text[a:b]) for k, a, b in scanner.spans(text) if k == kind] == [(kind, value)]
    for clean in ("On account of the weather", "A token of thanks: roses", "https://host.example/a", "token: flowers"):
        assert scanner.spans(clean) == []


def test_scan_time_grows_with_the_text_alone():
    scanner = personal.Scanner()
    for piece in ("1", "1.", "a@", "+1 ", "1 1-", "a.b@c", "://a", "token=", "iban a", "%"):
        scanner.spans(piece * 100_000)


def test_personal_spans_of_a_table(spark):
    texts = [None, "", "x@y.z", "x@y.z", "é 10.0.0.1", "none"]
    docs = documents(spark, texts).withColumns({"spans": F.lit(1), "kind": F.lit("a")})
    found = docs.select("doc_id", personal.personal_spans(F.col("text")).alias("found")).orderBy("doc_id")
    got = [[tuple(s) for s in r["found"]] for r in found.collect()]
    assert got == [[], [], [("email", 0, 5)], [("email", 0, 5)], [("ip", 2, 10)], []]
    assert docs.limit(0).select(personal.personal_spans(F.col("text"))).collect() == []
