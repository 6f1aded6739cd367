"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of variable order holds how often
each byte followed. The statistics are frozen after training, and a text is
given to the language whose tree codes it in the fewest bits: a byte costs
-log2 of its share after the longest known context, and a byte new to a
context costs an escape to the next shorter one. Contexts start anew with
each word, so a word's cost is worked out once and remembered.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest context in bytes.
ORDER = 4
#: Expected number of training documents per language, chosen by a hash of
#: their text and id; a bound on the model's size, not on what is predicted.
TRAINING_DOCUMENTS = 300
#: Words whose cost a worker remembers.
CACHE_WORDS = 400_000
#: Bytes of text whose new words are costed together.
GROUP_BYTES = 4 << 20
ASCII_LETTER = re.compile(rb"[A-Za-z]")
#: ASCII letters in lower case, other ASCII as a space, the rest as it is.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
UNKNOWN = "und"


def training_words(docs: DataFrame, lang_col: str, text_col: str, id_col: str, per_language: int) -> DataFrame:
    """(lang, word, n) over a sample of per_language documents, as expected,
    of each language. Rows without language or text are left out."""
    known = docs.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")
    ).where("lang is not null and text is not null")
    # One row per language.
    share = known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("text", "id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    sample = known.join(F.broadcast(share), "lang").where(drawn).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            langs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            for lang, text in zip(langs, texts):
                found.update((lang, word) for word in text.translate(LETTERS).split())
            rows = [(lang, word, n) for (lang, word), n in found.items()]
            if rows:
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    counted = sample.mapInArrow(count, "lang string, word binary, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _positions(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of the words, and the space that ends each word: the
    byte with up to order bytes before it as one number, the byte itself
    lowest; how many bytes of context its word offers, the space before the
    word included; and where each word starts."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    packed = data[1:].astype(np.int64)
    for back in range(1, min(order + 1, len(data))):
        packed[back - 1 :] |= data[: len(data) - back].astype(np.int64) << (8 * back)
    at = np.arange(len(data))
    space = np.maximum.accumulate(np.where(data == 32, at, 0))
    depth = np.minimum(at[1:] - space[:-1], order)
    return packed, depth, np.flatnonzero(data[:-1] == 32)


def _last(packed: np.ndarray, size: int) -> np.ndarray:
    """The last size bytes of packed numbers."""
    return packed & ((1 << 8 * size) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted in sorted keys, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """Contexts of one length: bits of each byte known after one of them, and
    the bits that leaving a context costs, in every language."""

    followers: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


class LanguageModel:
    """The frozen context trees of several languages in shared tables.

    A byte costs -log2 of its share after the longest context that knows it.
    A context that doesn't know it is left for the next shorter one at the
    cost of an escape, which weighs as many counts as the context has
    followers; a byte that no context knows costs eight bits more. Where one
    language knows a byte after a context, the others' costs of falling back
    are worked out in advance.
    """

    def __init__(self, words: dict[str, dict[bytes, int]], order: int = ORDER):
        self.languages, self.order = sorted(words), order
        counted = []
        for lang in self.languages:
            packed, depth, starts = _positions(list(words[lang]), order)
            lengths = np.diff(starts, append=len(packed))
            counted.append((packed, depth, np.repeat(np.fromiter(words[lang].values(), np.float64), lengths)))
        self.levels: list[Level] = []
        for length in range(order + 1 if counted else 0):
            self.levels.append(self._level(length, counted))

    def _level(self, length: int, counted: list[tuple]) -> Level:
        """The contexts of this length, given those one shorter. counted has
        each language's packed bytes, depths and weights."""
        deep = [(_last(packed[depth >= length], length + 1), n[depth >= length]) for packed, depth, n in counted]
        followers = np.unique(np.concatenate([keys for keys, _ in deep]))
        seen = [np.bincount(np.searchsorted(followers, keys), n, len(followers)) for keys, n in deep]
        seen = np.stack(seen, axis=1)
        contexts, first, context = np.unique(followers >> 8, return_index=True, return_inverse=True)
        kinds = np.add.reduceat((seen > 0).astype(np.float64), first, axis=0)
        total = np.maximum(np.add.reduceat(seen, first, axis=0) + kinds, 1)
        escapes = np.log2(total / np.maximum(kinds, 1))
        below = 8.0
        if length:
            shorter = self.levels[-1]
            below = shorter.bits[_find(shorter.followers, _last(followers, length))[0]]
        known = np.log2(total[context] / np.where(seen > 0, seen, 1))
        return Level(followers, np.where(seen > 0, known, escapes[context] + below), contexts, escapes)

    def costs(self, words: list[bytes]) -> np.ndarray:
        """Bits of each word and its end, in each language."""
        packed, depth, starts = _positions(words, self.order)
        bits = np.zeros((len(packed), len(self.languages)))
        open_ = np.arange(len(packed))
        for length in range(self.order, -1, -1):
            level = self.levels[length]
            offered = depth[open_] >= length
            now = open_[offered]
            at, known = _find(level.followers, _last(packed[now], length + 1))
            bits[now[known]] += level.bits[at[known]]
            left = now[~known]
            at, known = _find(level.contexts, _last(packed[left] >> 8, length))
            bits[left[known]] += level.escapes[at[known]]
            open_ = np.concatenate([left, open_[~offered]])
        bits[open_] += 8.0
        return np.add.reduceat(bits, starts, axis=0)


def fit(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    id_col: str = "doc_id",
    per_language: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Learn from the languages and texts of docs. The words of the sample
    come to the driver; their number is bounded by per_language."""
    words: dict[str, dict[bytes, int]] = defaultdict(dict)
    for lang, word, n in training_words(docs, lang_col, text_col, id_col, per_language).collect():
        words[lang][bytes(word)] = n
    return LanguageModel(words)


class WordCosts(dict):
    """Word -> row of a table with its cost in each language.

    The new words of a group of texts are costed together. Once the table is
    full, words that it doesn't know are forgotten after their group.
    """

    def __init__(self, model: LanguageModel, limit: int = CACHE_WORDS):
        super().__init__()
        self.model, self.limit = model, limit
        self.table = np.zeros((0, len(model.languages)), np.float32)
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        self.new.append(word)
        return row

    def totals(self, texts: list[bytes]) -> list[tuple[np.ndarray, int]]:
        """Bits of each text in each language, and its bytes that count."""
        found = [[np.zeros(len(self.model.languages)), 0] for _ in texts]
        for group in _groups(texts):
            rows = [(k, np.fromiter(map(self.__getitem__, words), np.int64, len(words))) for k, words in group]
            if self.new:
                self.table = np.concatenate([self.table, self.model.costs(self.new).astype(np.float32)])
            for (k, at), (_, words) in zip(rows, group):
                found[k][0] += self.table[at].sum(axis=0, dtype=np.float64)
                found[k][1] += sum(map(len, words)) + len(words)
            if len(self) > self.limit:
                for word in self.new:
                    del self[word]
                self.table = self.table[: len(self)]
            self.new = []
        return [(bits, size) for bits, size in found]


def _groups(texts: list[bytes]) -> Iterator[list[tuple[int, list[bytes]]]]:
    """(number of the text, words) for parts of texts, in groups of about
    GROUP_BYTES; longer texts are cut between words."""
    group, size = [], 0
    for k, text in enumerate(texts):
        letters, start = text.translate(LETTERS), 0
        while start < len(letters):
            end = letters.find(b" ", start + GROUP_BYTES - size)
            end = len(letters) if end < 0 else end
            group.append((k, letters[start:end].split()))
            size, start = size + end - start, end
            if size >= GROUP_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


_worker_costs: dict[int, WordCosts] = {}


def _costs(shared) -> WordCosts:
    """This worker's word costs for a broadcast model."""
    if id(shared.value) not in _worker_costs:
        _worker_costs.clear()
        _worker_costs[id(shared.value)] = WordCosts(shared.value)
    return _worker_costs[id(shared.value)]


def predict(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """struct<lang, score, bits_per_byte> for a text column of docs.

    lang is "und" with score 0 if the text is null or has no letter, or if
    nothing was learned. score is the share of the best language when each
    is weighed by 2 to the power of minus its bits. bits_per_byte tells how
    well the best language fits; it is null for "und".
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, bits_per_byte: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        costs = _costs(shared)
        languages = costs.model.languages
        data = [value or b"" for value in texts.cast(pa.binary()).to_pylist()] if languages else []
        known = [k for k, text in enumerate(data) if has_letter(text)]
        rows: list[tuple] = [(UNKNOWN, 0.0, None)] * len(texts)
        for k, (bits, size) in zip(known, costs.totals([data[k] for k in known])):
            best = int(bits.argmin())
            share = float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
            rows[k] = languages[best], share, float(bits[best] / size)
        kinds = (pa.string(), pa.float64(), pa.float64())
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "bits_per_byte"])

    return predicted(text)
