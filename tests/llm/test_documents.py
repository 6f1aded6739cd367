"""The document operators equal plain-Python versions on small made-up
tables with nulls, empty and long texts, copies and clashing columns."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from punctuality.llm import chunks, components, language, licenses, lines, mixing, simhash
from tests.llm import reference


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(reference.made_up_texts(), 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return reference.documents(spark, texts.values()).withColumnRenamed("n_chars", "fingerprint")


def test_near_duplicates_equal_all_pairs(docs, texts):
    codes = {k: reference.simhash(t, 4) for k, t in texts.items()}
    want = reference.components(codes, 4)
    got = simhash.near_duplicates(docs, 4, 4).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == codes
    assert {r["doc_id"]: r["component_id"] for r in got} == want


@pytest.mark.parametrize("group_limit", [1 << 20, 3])
@pytest.mark.parametrize("distance", [0, 1, 4])
def test_trie_links_connect_what_close_pairs_connect(spark, distance, group_limit):
    """Clouds of codes around a few centres, also dealt out by two blocks."""
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = {rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 6))) for _ in range(150)}
    codes = dict(enumerate((c % 2**64 for c in sorted(codes)), 1))
    table = spark.createDataFrame(
        [(c - 2**64 if c >> 63 else c, k) for k, c in codes.items()], "fingerprint long, id long"
    )
    found = components.connected_components(simhash.trie_links(table, distance, group_limit))
    got = {k: k for k in codes} | {r["node"]: r["component"] for r in found.collect()}
    assert got == reference.components(codes, distance)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(1, 60)]
    star = [(100, k) for k in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {k: 1 for k in range(1, 61)} | {k: 100 for k in range(100, 160)}


def test_shared_lines_are_dropped_but_once(docs, texts):
    filled = {k: t or "" for k, t in texts.items()}
    got = {r["doc_id"]: r for r in lines.drop_shared_lines(docs).collect()}
    want = reference.without_shared_lines(filled, 20, 3)
    assert {k: r["kept"] for k, r in got.items()} == want
    assert {k: r["n_lines"] for k, r in got.items()} == {k: t.count("\n") + 1 for k, t in filled.items()}


def test_a_line_that_most_documents_share_is_joined_in_several_tasks(spark):
    # Made-up documents: a third of all lines are the same one.
    docs = spark.range(30_000).selectExpr(
        "id as doc_id", "concat('A line that every document has\\n', sha2(string(id), 256), '\\n', sha2(string(-id), 256)) as text"
    )
    low = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in low}
    for name, value in low.items():
        spark.conf.set(name, value)
    try:
        found = lines.drop_shared_lines(docs.repartition(16))
        assert sum(r["n_dropped"] for r in found.collect()) == 29_999
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan


def test_edited_copies_stay_close_and_equal_texts_agree(docs, texts):
    ordered = [t or "" for t in texts.values()]
    got = chunks.edit_fingerprints(docs).orderBy("doc_id").collect()
    for row, text, after in zip(got, ordered, ordered[1:] + ordered[:1], strict=True):
        moved = len(text) // 4
        assert row["edited"] == text[: len(text) - moved] + after[:moved]
        own, other = (chunks.from_text(row[c]) for c in ("fingerprint", "edited_fingerprint"))
        assert sum(own.values()) == len(text.encode())
        assert row["near_edited"] == pytest.approx(chunks.containment(own, other))
    prints = {}
    for row, text in zip(got, ordered):
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
    assert got[4]["near_edited"] > 0.6 > got[4]["near_next"]


def test_chunks_equal_a_byte_by_byte_walk():
    """The gear hash doubles and adds a number per byte; its top bits cut."""
    for text in filter(None, reference.made_up_texts()):
        want: dict[int, int] = {}
        value, chunk = 0, b""
        for byte in text.encode():
            value = (2 * value + int(chunks.GEAR[byte])) % 2**32
            chunk += bytes([byte])
            mask = chunks.STRICT if len(chunk) < chunks.NORMAL_CHUNK else chunks.LOOSE
            cut = len(chunk) >= chunks.MIN_CHUNK and value & int(mask) == 0
            if cut or len(chunk) == chunks.MAX_CHUNK:
                key = xxhash.xxh64_intdigest(chunk)
                want[key] = want.get(key, 0) + len(chunk)
                chunk = b""
        if chunk:
            key = xxhash.xxh64_intdigest(chunk)
            want[key] = want.get(key, 0) + len(chunk)
        assert chunks.chunk_set(text) == want


def test_chunks_survive_an_insertion():
    text = reference.made_up_texts()[5]
    assert chunks.containment(chunks.chunk_set(text), chunks.chunk_set("inserted " + text)) > 0.85


def test_licenses_in_invented_files(spark):
    texts = [
        "some code\nReleased under the MIT License.\nmore",
        "Licensed under the Apache License, Version 2.0 (the License)",
        "MIT-License, cc by mit license",
        "the gnu general public licence, apache-licensed",
        None,
        "",
    ]
    got = licenses.scan_licenses(reference.documents(spark, texts)).orderBy("doc_id").collect()
    assert [[(p["start"], p["label"]) for p in r["phrases"]] for r in got] == [
        [(5, "mit")], [(3, "apache")], [(0, "mit"), (2, "cc-by"), (4, "mit")], [], [], [],
    ]
    assert [[n["label"] for n in r["notices"]] for r in got] == [["mit"], ["apache-2.0"], [], [], [], []]


def test_languages_of_held_out_texts(spark):
    """Two invented languages with different syllables."""
    rng = random.Random(1)
    speak = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    kinds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ei", "ung", "ver"]}
    rows = [(k, speak(kinds[lang], 20), lang) for k in range(40) for lang in kinds]
    model = language.fit(spark.createDataFrame([*rows, (1, None, "xx"), (2, "ka", None)], "doc_id long, text string, lang string"))
    new = [(speak(kinds[lang], 3), lang) for _ in range(20) for lang in kinds]
    new += [(None, "und"), ("", "und"), ("12 !?", "und")]
    table = spark.createDataFrame(new, "text string, want string")
    found = table.select("want", language.predict(table, model, table["text"]).alias("p")).collect()
    assert [r["p"]["lang"] for r in found] == [r["want"] for r in found]
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def _targets(sizes, weights):
    """Shares by weight, again and again without the sources that are full."""
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = sum(weights[s] for s in sizes if s not in full)
        found = {s: 3.0 * sizes[s] if s in full else rest * weights[s] / share for s in sizes}
        above = {s for s in found if s not in full and found[s] > 3 * sizes[s]}
        if not above:
            return found
        full |= above


def test_mix_meets_its_targets_and_never_repeats_too_often(spark):
    rng = random.Random(3)
    sources = ["a"] * 3 + ["b"] * 40 + ["c"] * 40 + [None] * 2 + ["d"]
    rows = [(k, " ".join(["w"] * rng.randint(0, 900)), s) for k, s in enumerate(sources)]
    table = spark.createDataFrame([*rows, (99, None, "b")], "doc_id long, text string, source string")
    known, pieces = mixing.mix_sources(table, [5, 2, 1])
    size, source = {}, {}
    for k, text, s in [*rows, (99, None, "b")]:
        size[k], source[k] = len(reference.words(text)), s
    totals = {s: sum(size[k] for k in size if source[k] == s) for s in set(sources)}
    want = _targets(totals, {"a": 5, "b": 2, "c": 1, "d": 5, None: 2})
    rows = known.collect()
    assert {r["doc_id"]: r["size"] for r in rows} == size
    assert all(r["target"] == pytest.approx(want[source[r["doc_id"]]]) for r in rows)
    ids = {r["key"]: r["doc_id"] for r in rows}
    taken = dict.fromkeys(size, 0)
    spans = pieces.collect()
    for r in spans:
        taken[ids[r["key"]]] += r["n_words"]
    assert all(taken[k] <= 3 * size[k] for k in size)
    for s in totals:
        assert abs(sum(taken[k] for k in size if source[k] == s) - want[s]) <= 1
    slots = {r["slot"] for r in spans}
    assert slots == set(range(len(slots)))
    again = mixing.mix_sources(table.repartition(5), [5, 2, 1])[1].collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, spans))


def test_permutation_hits_every_place_once(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 97, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(5)).alias("p"))
        found = np.array([r["p"] for r in got.collect()])
        assert sorted(found) == list(range(n))
        assert n < 97 or (found != np.arange(n)).mean() > 0.9
