"""Plain-Python versions of the corpus operators, and made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import log2

import xxhash

WHITE = " \t\n\x0b\f\r"
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def lower_ascii(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts() -> list[str | None]:
    """Invented texts with copies, near copies, shared lines, odd white
    space, an empty, a null, a very long and a wordless one."""
    rng = random.Random(7)
    letters = "etaoinshrdlu"
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(2, 8)))
    texts: list[str | None] = [" ".join(word() for _ in range(n)) for n in (1, 3, 4, 60, 200, 200)]
    long = " ".join(word() for _ in range(300))
    shared = "This line stands in very many documents"
    texts += [long, long, long.upper(), long + " " + word(), word() + " " + long]
    texts += [f"{word()} {word()}\n  {shared}\t\n{word()}" for _ in range(4)]
    texts += [None, "", "   ", "\n\n", "été ñandú  İstanbul\nſ", "a" * 5000, (long + "\n") * 30]
    return texts


def documents(spark, texts, first_id: int = 1):
    rows = [
        (first_id + k, t, "en", ("b", "a", None)[k % 3], len(t or "")) for k, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def simhash(text: str | None, size: int) -> int:
    found = words(lower_ascii(text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes: dict[int, int], distance: int) -> dict[int, int]:
    """Key -> smallest key that links of at most distance bits reach."""
    group = {k: k for k in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def without_shared_lines(texts: dict[int, str], min_chars: int, min_documents: int) -> dict[int, str]:
    key = lambda line: lower_ascii(line.strip(WHITE))
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    shared = {k: max(d) for k, d in holders.items() if len(k) >= min_chars and len(d) >= min_documents}
    return {
        doc: "\n".join(x for x in text.split("\n") if shared.get(key(x), doc) == doc)
        for doc, text in texts.items()
    }


def code_length(words: dict[bytes, int], order: int, word: bytes) -> float:
    """Bits of a word and its end by prediction by partial matching, learned
    from counted words: escapes weigh as many counts as a context has
    followers, and a byte unknown to every context costs eight bits more."""
    followers: dict[bytes, Counter] = defaultdict(Counter)
    for known, n in words.items():
        data = b" " + known + b" "
        for i in range(1, len(data)):
            for start in range(max(0, i - order), i + 1):
                followers[data[start:i]][data[i]] += n
    data, bits = b" " + word + b" ", 0.0
    for i in range(1, len(data)):
        for start in range(max(0, i - order), i + 1):
            seen = followers.get(data[start:i], Counter())
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits += log2(total / seen[data[i]])
                break
            bits += log2(total / len(seen)) if seen else 0.0
        else:
            bits += 8
    return bits
