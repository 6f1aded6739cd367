"""Each stage of the corpus pipeline on made-up documents, and whole runs on
empty and on repeated ones."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.reference import DOCS, words


def prose(rng: random.Random, syllables: str, n: int) -> str:
    """Invented words of one language's syllables."""
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


LANGUAGES = {"x": "ka to mi ru ne so", "y": "sch pfl ung eit ber zw"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    found = []
    for k in range(120):
        lang = "xy"[k % 2]
        found.append((k, prose(rng, LANGUAGES[lang], 80), lang, "abc"[k % 3], None))
    return found


def table(spark, rows):
    return spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.char_length("text").cast("long"))


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_language_stage_keeps_texts_in_a_known_language(spark, rows):
    odd = [(900, None, "x", "a", None), (901, "", None, "a", None), (902, "12 34 !!", "x", "a", None)]
    odd += [(903, "".join(map(chr, range(0x4E00, 0x4E90))), None, "a", None)]
    unlabelled = (904, rows[0][1][:200], None, None, None)
    docs = table(spark, [*rows, *odd, unlabelled])
    found = pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert ids(found) == [*range(len(rows)), 904]


def test_line_stage_leaves_one_copy_of_a_shared_line(spark, rows):
    shared = "The same made-up line in many documents"
    docs = table(spark, [(k, f"{shared}\n{text}" if k < 5 else text, *rest) for k, text, *rest in rows])
    found = {r["doc_id"]: r for r in pipeline.own_lines(spark, docs, "").collect()}
    assert len(found) == len(rows)
    for k, text, lang, source, _ in rows:
        want = f"{shared}\n{text}" if k == 4 else text
        assert (found[k]["text"], found[k]["lang"], found[k]["source"]) == (want, lang, source)
        assert found[k]["n_chars"] == len(want)


def test_duplicate_stage_keeps_the_first_of_each_group(spark, rows):
    copies = [(200 + k, rows[k % 3][1].upper(), "x", "a", None) for k in range(9)]
    docs = table(spark, [*rows, *copies])
    assert ids(pipeline.one_of_near_duplicates(spark, docs, "")) == [r[0] for r in rows]


def test_mixing_stage_returns_each_sources_target(spark, rows):
    docs = table(spark, rows)
    found = pipeline.weighted_sources(spark, docs, "")
    assert found.columns == docs.columns
    taken: dict = dict.fromkeys("abc", 0)
    texts = {r[0]: r[1] for r in rows}
    for r in found.collect():
        taken[r["source"]] += len(words(r["text"]))
        assert set(words(r["text"])) <= set(words(texts[r["doc_id"]]))
    total = sum(len(words(t)) for t in texts.values())
    # The sources are of equal size, and none reaches three times its own.
    for source, weight in zip("abc", (5, 2, 1)):
        assert abs(taken[source] - total * weight / 8) <= 1


@pytest.mark.parametrize("repeats", [0, 2])
def test_whole_runs_on_empty_and_repeated_documents(spark, rows, tmp_path, repeats):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = table(spark, rows[:40] * repeats)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = pipeline.run(spark, str(tmp_path)).collect()
    assert bool(found) == bool(repeats)
    assert all(r["n_tokens"] > 0 for r in found)
    assert {r["doc_id"] for r in found} <= set(range(40))
