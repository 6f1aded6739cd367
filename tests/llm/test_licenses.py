"""Licence phrases against a plain search, and licence texts with made-up
changes."""

from __future__ import annotations

import random

from punctuality.llm.license_texts import PHRASES, TEXTS
from punctuality.llm.licenses import TemplateIndex, split_words


def test_phrases_equal_a_plain_search():
    rng = random.Random(1)
    index = TemplateIndex({b"license": 50, b"by": 90}, 100)
    pieces = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "x", "MIT License", "CC-BY"]
    for _ in range(3000):
        text = rng.choice([" ", "-", ", "]).join(rng.choices(pieces, k=rng.randint(0, 30)))
        words = split_words(text.encode())
        want = sorted(
            (at, label)
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.encode().split()
        )
        assert [(p["start"], p["label"]) for p in index.scan(text.encode())["phrases"]] == want


def test_changed_licence_texts_are_found():
    index = TemplateIndex({}, 10)
    for label, key, text in TEXTS:
        words = text.split()
        inserted = words[: len(words) // 2] + ["inserted"] + words[len(words) // 2 :]
        for changed in (words, inserted):
            found = index.scan(" ".join(["made", "up", *changed, "more"]).encode())["notices"]
            assert (2, label) in {(n["start"], n["label"]) for n in found}, (label, found)
        assert label not in {n["label"] for n in index.scan(key.encode())["notices"]} or len(words) < 12
    assert index.scan(b"the software is free and the license fee is due")["notices"] == []


def test_repeated_rare_words_cost_little():
    index = TemplateIndex({}, 10)
    assert index.scan(b"sublicense noninfringement license mit " * 50_000)["notices"] == []
    assert len(index.scan(b"Released under the MIT License. " * 5000)["notices"]) == 5000
