"""From raw documents to token ids, in five stages.

A stage takes what the one before it kept, as a table with the columns of
documents (doc_id, text, lang, source, n_chars), and returns such a table;
the last one returns tokens. Between stages the table is written to the
shared folder, so a lost executor costs the running stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm import bpe, language, lines, mixing, simhash
from punctuality.llm.queries import (
    BPE_RANKS,
    MAX_DISTANCE,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    read,
    token_digests,
    tokenizer_file,
)
from punctuality.session import new_work_folder

#: A text that every language's model codes no better than raw bytes is in
#: none of them.
RAW_BITS = 8.0


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that docs are labelled with. Texts
    that are null, have no letter or fit no language go."""
    model = language.fit(docs)
    found = docs.select(
        F.struct(*docs.columns).alias("doc"), language.predict(docs, model, F.col("text")).alias("found")
    )
    fits = (F.col("found.lang") != language.UNKNOWN) & (F.col("found.bits_per_byte") < RAW_BITS)
    return found.where(fits).select("doc.*")


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share; one of
    them keeps each line."""
    kept = lines.drop_shared_lines(docs, carried=("lang", "source"))
    return kept.select(
        "doc_id",
        F.col("kept").alias("text"),
        "carried.lang",
        "carried.source",
        F.char_length("kept").cast("long").alias("n_chars"),
    )


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near
    duplicates. Rows that share a doc_id stay or go together."""
    found = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("first_id")
    )
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mix of the documents' sources by weight. A document that is used
    more than once has a row for each time; one that is used in part has the
    words taken."""
    _, pieces = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    mixed = mixing.mixed_documents(docs, pieces)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text
    that they decode to."""
    encoded = bpe.encode_documents(docs, tokenizer_file(BPE_RANKS))
    return token_digests(encoded, "ids")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", own_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("source mixing", weighted_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, folder, "documents")
    work = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
