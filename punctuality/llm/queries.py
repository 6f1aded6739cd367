"""The operators applied to a folder of tables.

Each function takes a SparkSession and the folder that holds documents,
pages or embeddings as <folder>/<table>.parquet, and returns a DataFrame.
Tokenizer files are read from the folder in TOKENIZER_DIR unless another is
given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm import (
    bpe,
    chunks,
    clusters,
    infill,
    language,
    licenses,
    lines,
    mixing,
    personal,
    simhash,
    token_files,
    urls,
    vectors,
)
from punctuality.session import new_work_folder
from punctuality.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SOURCE_WEIGHTS = [5, 2, 1]
BPE_RANKS = "byte_bpe_50k.tiktoken"
BPE_DEFINITION = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
URL_RULES = [
    urls.Rule("net", "/", urls.BLOCK),
    urls.Rule("example.net", "/en/", urls.ALLOW),
    urls.Rule("example.com", "/de/", urls.BLOCK),
    urls.Rule("org", "/fr/", urls.ALLOW),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash and the smallest doc_id among its near
    duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many lines it has, how many are dropped because other
    documents have them too, and a digest of the rest."""
    found = lines.drop_shared_lines(read(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk fingerprints of every document and of an edited copy, and how
    much of its text the copy and the next document share."""
    found = chunks.edit_fingerprints(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Per document its number of tokens and digests of its token ids and of
    the bytes that they decode to."""
    ranks = tokenizer_file(BPE_RANKS, tokenizer_folder)
    return token_digests(bpe.encode_documents(read(spark, folder, "documents"), ranks))


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Digests of encoded documents, followed by the columns in more."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document. score is the share of
    words that agree with the best notice, or 0.5 for a phrase alone."""
    found = licenses.scan_licenses(read(spark, folder, "documents"))
    starts = F.transform("phrases", lambda x: x["start"])
    named = F.transform("phrases", lambda x: x["label"])
    granted = F.transform("notices", lambda x: x["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.array_max(F.transform("notices", lambda x: x["share"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, granted)).alias("labels"),
        F.coalesce(best, F.when(F.size("phrases") > 0, 0.5), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language. A quarter of the documents, by a
    checksum of their id, is held out from training."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    held_out = F.coalesce(held_out, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.predict(docs, model, F.col("text")).alias("p")
    )
    return found.select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.bits_per_byte"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size in words, its source's size and target, and how
    many of its words the mix takes."""
    known, pieces = mixing.mix_sources(read(spark, folder, "documents"), SOURCE_WEIGHTS)
    taken = pieces.groupBy("key").agg(F.expr("sum(n_words) div max(copies)").alias("taken"))
    return known.join(taken, "key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return urls.filter_urls(read(spark, folder, "pages"), URL_RULES)


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Writes the documents' token ids to files in the shared folder and
    returns where each document stands in them, with a checksum of its ids."""
    path = new_work_folder(spark, "tokens")
    definition = tokenizer_file(BPE_DEFINITION, tokenizer_folder)
    token_files.write_token_files(
        read(spark, folder, "documents"), path, definition, END_OF_DOCUMENT
    )
    stored = token_files.read_token_files(spark, path)
    checked = stored.select(
        "doc_id",
        "file",
        "file_start",
        F.size("ids").cast("long").alias("n_tokens"),
        token_files.checksum(F.col("ids")).alias("ids_crc32"),
    )
    return token_files.with_starts(checked, stored).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest inner
    product."""
    return vectors.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and squared distance from its centroid, the
    distances summed over its cluster and over all, and a digest of the
    centroid."""
    assigned, found = clusters.cluster_vectors(read(spark, folder, "embeddings"))
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    total = found.agg(clusters.long_sum("inertia").alias("inertia"))
    # One row per cluster.
    known = found.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        total.scalar().alias("inertia"),
        F.sha2(numbers, 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, as kind:start:end in code
    points, and how much of it has a pattern of its own."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", personal.personal_spans(F.col("text")).alias("spans"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal.BASE_KINDS),
        F.sha2(listed(of_kind(*personal.BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, where it was
    cut, and digests of the rearranged text and of the text restored from it."""
    found = infill.fill_in_middle(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
