"""Every corpus query on empty tables, and on tables with nulls, repeated rows
and columns whose names the operators use themselves. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from punctuality.llm import queries
from tests.llm.reference import documents, made_up_texts

QUERIES = [
    queries.near_duplicate_documents,
    queries.documents_without_shared_lines,
    queries.document_fingerprints,
    queries.encoded_documents,
    queries.document_licenses,
    queries.document_languages,
    queries.mixed_sources,
    queries.judged_pages,
    queries.token_file_index,
    queries.nearest_embeddings,
    queries.clustered_embeddings,
    queries.personal_data,
    queries.infilled_documents,
]
NEEDS_TOKENIZER = (queries.encoded_documents, queries.token_file_index)
CLASHING = (
    "bits block bucket copies cut digest dim doc epoch file fingerprint form found group hash host id ids key kept "
    "label line lines n n_words part path pivot place position rank rule score shard size slot spans start stream "
    "taken target tokens vector verdict words"
).split()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Folders by kind: the same odd rows twice, once with more columns, and
    empty tables."""
    docs = documents(spark, made_up_texts())
    nameless = docs.where("doc_id = 5").withColumns({"doc_id": F.lit(None).cast("long"), "lang": F.lit(None)})
    docs = docs.union(docs.where("doc_id in (4, 7)")).union(nameless)
    addresses = [None, "", "no scheme", "http://a.org/fr/x", "http://a.net/", "https://b.com/y?z", "https://b.com/y?z"]
    pages = spark.createDataFrame([*enumerate(addresses), (None, "x://y"), (3, addresses[3])], "page_id long, url string")
    vectors = [(k, [float((k * j) % 7 - 3) for j in range(64)]) for k in range(60)]
    vectors += [vectors[0], vectors[9], (60, None), (61, [None] * 64), (62, []), (None, vectors[1][1])]
    embeddings = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    root = tmp_path_factory.mktemp("odd")
    for name, table in {"documents": docs, "pages": pages, "embeddings": embeddings}.items():
        more = table.withColumns({c: F.lit("1") for c in CLASHING})
        for kind, rows in {"plain": table, "clashing": more, "empty": table.limit(0)}.items():
            rows.coalesce(1).write.parquet(f"{root}/{kind}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_odd_tables(spark, folders, query):
    if query in NEEDS_TOKENIZER and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    plain, clashing, empty = (query(spark, f"{folders}/{kind}") for kind in ("plain", "clashing", "empty"))
    rows = sorted(map(repr, plain.collect()))
    assert rows and sorted(map(repr, clashing.collect())) == rows
    assert empty.columns == plain.columns and empty.collect() == []
