"""License scans by a positional index of rare words.

Licence texts, one-line notices and phrases that name a licence are indexed by
their rarest words, rarity being measured over the whole corpus. Where a
document's words occur at the distances that a template has them, it may start;
a place counts if the key phrase stands there and most words agree in order, so
a few inserted, missing or changed words do no harm.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.license_texts import NOTICES, PHRASES, TEXTS

#: ASCII letters in lower case and digits stay, as do all other alphabets.
WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


#: Words by which a text is indexed, and the share that must agree.
RARE_WORDS = 5
AGREEMENT = 0.8
#: By how much inserted or missing words may shift the rest of a text: this
#: share of its words, and a few in short ones.
DRIFT = 0.05
LEAST_DRIFT = 2


@dataclass(frozen=True)
class Template:
    """What is looked for. A phrase must stand there word for word; a text must
    have its key phrase and most of its words in their order."""

    label: str
    key: tuple[bytes, ...]
    words: tuple[bytes, ...]
    is_phrase: bool = False

    @property
    def drift(self) -> int:
        return 0 if self.is_phrase else max(LEAST_DRIFT, int(DRIFT * len(self.words)))


def templates() -> list[Template]:
    cut = lambda text: tuple(split_words(text.encode()))
    phrases = [Template(label, cut(text), cut(text), True) for text, label in PHRASES.items()]
    return phrases + [Template(label, cut(key), cut(text)) for label, key, text in (*TEXTS, *NOTICES)]


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[dict[bytes, int], int]:
    """In how many rows each word of the notices occurs, and the number of
    rows. The result is as small as the notices' vocabulary."""
    vocabulary = frozenset(w for t in templates() for w in t.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = Counter(), 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(vocabulary.intersection(split_words(text or b"")))
            rows += batch.num_rows
        found[b""] = rows
        columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word binary, n long")
    totals = {bytes(w): n for w, n in counted.groupBy("word").agg(F.sum("n")).collect()}
    return totals, totals.pop(b"", 0)


class TemplateIndex:
    """Postings (template, place) of each template's rarest words."""

    def __init__(self, frequencies: dict[bytes, int], rows: int):
        self.templates = templates()
        rarity = lambda w: log((rows + 1) / (frequencies.get(w, 0) + 1))
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for k, template in enumerate(self.templates):
            rarest = sorted(set(template.words), key=lambda w: (-rarity(w), w))
            # Wherever a phrase stands, there is its rarest word.
            rarest = rarest[: 1 if template.is_phrase else RARE_WORDS]
            places = [at for at, w in enumerate(template.words) if w in rarest]
            for at in places:
                self.postings[template.words[at]].append((k, at))
            self.needed.append(1 if template.is_phrase else (len(places) + 1) // 2)

    def scan(self, text: bytes | None) -> dict:
        """n_words, the places where phrases stand, and the licence texts found,
        each with its place, label and share of agreeing words."""
        words = split_words(text or b"")
        votes: dict[int, Counter] = defaultdict(Counter)
        postings = self.postings
        for at, word in enumerate(words):
            if word in postings:
                for k, place in postings[word]:
                    if at >= place:
                        votes[k][at - place] += 1
        phrases, found = [], []
        for k, starts in votes.items():
            template = self.templates[k]
            for start, share in self._matches(template, self.needed[k], starts, words):
                if template.is_phrase:
                    phrases.append({"start": start, "label": template.label})
                else:
                    found.append({"start": start, "label": template.label, "share": share})
        order = lambda x: (x["start"], x["label"])
        return {"n_words": len(words), "phrases": sorted(phrases, key=order), "notices": sorted(found, key=order)}

    @staticmethod
    def _matches(template: Template, needed: int, starts: Counter, words: list[bytes]) -> Iterator[tuple[int, float]]:
        """Verified places of a template, among those that its rare words vote
        for. Votes for places no further apart than the drift count together, and
        a text that was found isn't looked for again before half its length."""
        size, drift, after = len(template.words), template.drift, -1
        ordered = sorted(starts)
        last, total = 0, 0
        for i, start in enumerate(ordered):
            while last < len(ordered) and ordered[last] <= start + drift:
                total += starts[ordered[last]]
                last += 1
            if total >= needed and start > after:
                share = _agreement(template, words[start : start + size + drift])
                if share >= AGREEMENT:
                    yield start, share
                    after = start if template.is_phrase else start + size // 2
            total -= starts[start]


def _agreement(template: Template, words: list[bytes]) -> float:
    """Share of the template's words found in order, or 0 if its key phrase is
    missing."""
    key, size = list(template.key), len(template.key)
    if template.is_phrase:
        return float(words == key)
    if not any(words[i] == key[0] and words[i : i + size] == key for i in range(len(words) - size + 1)):
        return 0.0
    blocks = SequenceMatcher(None, template.words, words, autojunk=False).get_matching_blocks()
    return sum(block.size for block in blocks) / len(template.words)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_words, phrases, notices) for every row of docs: where
    licence phrases stand (start, label) and which licence notices were found
    (start, label, share of agreeing words). Places are word numbers from 0.

    Null and empty texts have no words. Repeated rows are returned as often
    as they occur; other columns are ignored.
    """
    index = TemplateIndex(*document_frequencies(docs, text_col))
    kind = pa.struct(
        {
            "n_words": pa.int64(),
            "phrases": pa.list_(pa.struct({"start": pa.int64(), "label": pa.string()})),
            "notices": pa.list_(
                pa.struct({"start": pa.int64(), "label": pa.string(), "share": pa.float64()})
            ),
        }
    )

    @F.arrow_udf(
        "struct<n_words: long, phrases: array<struct<start: long, label: string>>,"
        " notices: array<struct<start: long, label: string, share: double>>>"
    )
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array(map(index.scan, texts.cast(pa.binary()).to_pylist()), kind)

    return docs.select(F.col(id_col), scanned(F.col(text_col)).alias("found")).select(id_col, "found.*")
