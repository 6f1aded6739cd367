"""Code lengths of words in several invented languages, against a plain
version, and a word memory that is smaller than the vocabulary."""

from __future__ import annotations

import random

import pytest

from punctuality.llm.language import LanguageModel, WordCosts
from tests.llm.reference import code_length


def made_up_words(rng: random.Random, letters: str, n: int) -> dict[bytes, int]:
    return {"".join(rng.choices(letters, k=rng.randint(1, 7))).encode(): rng.randint(1, 9) for _ in range(n)}


def test_costs_equal_the_plain_code_length():
    rng = random.Random(6)
    words = {"x": made_up_words(rng, "abcé", 60), "y": made_up_words(rng, "cdef", 40), "z": {b"a": 1}}
    model = LanguageModel(words)
    asked = [*made_up_words(rng, "abcdefgéß", 200), b"a", b"zzzzzzzzz"]
    for word, bits in zip(asked, model.costs(asked)):
        want = [code_length(words[lang], model.order, word) for lang in model.languages]
        assert bits.tolist() == pytest.approx(want)


def test_full_word_memory_changes_no_total():
    rng = random.Random(8)
    model = LanguageModel({"x": made_up_words(rng, "abc", 30), "y": made_up_words(rng, "bcd", 30)})
    texts = [b" ".join(made_up_words(rng, "abcd", 50)) for _ in range(20)]
    large, small = WordCosts(model), WordCosts(model, limit=10)
    want = [(bits.tolist(), size) for bits, size in large.totals(texts)]
    for text, total in zip(texts, want):
        [(bits, size)] = small.totals([text])
        assert (pytest.approx(bits.tolist()), size) == total
    assert len(small) <= 10 + 50
