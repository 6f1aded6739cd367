"""Token ids equal those of the public libraries, and decode to the text."""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from punctuality.llm import bpe, token_files
from tests.llm import reference

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    "it's we'll 'tis x'sabc '' 's", "a \n\n b\t c ", "\x1cab\x1c! \x85x", "12 345.67 ½", "日本語 です。",
    "a\u00a0b\u2003 c", "!?. x'", " \n x", "don't' s", "<|endoftext|> x", "é ñandú... ¿qué?",
]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_encoding_equals_tiktoken_and_decodes(spark, folder):
    import tiktoken

    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = reference.made_up_texts() + ODD
    got = bpe.encode_documents(reference.documents(spark, texts), path).orderBy("doc_id").collect()
    token = {i: t for t, i in ranks.items()}
    for row, text in zip(got, texts, strict=True):
        data = (text or "").encode()
        assert row["ids"] == library.encode_ordinary(text or "")
        assert row["decoded"] == data
        assert all(data[at:].startswith(token[i]) for at, i in zip(row["offsets"], row["ids"], strict=True))


def test_long_slices_merge_alike(folder):
    ranks = bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ("aaaaabaaab" * 30, "thenerationing" * 20, "=" * 333):
        assert bpe.merge(text.encode(), ranks) == bpe.merge_long(text.encode(), ranks)


@pytest.mark.parametrize("encoding", ["delta", "dictionary"])
def test_token_files_hold_the_library_ids_in_order(spark, folder, scratch, encoding):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = reference.made_up_texts() + ODD
    docs = reference.documents(spark, texts).repartition(3)
    token_files.write_token_files(docs, f"{scratch}/tokens", path, 2, encoding)
    stored = token_files.read_token_files(spark, f"{scratch}/tokens")
    checked = stored.withColumn("crc", token_files.checksum(F.col("ids")))
    got = token_files.with_starts(checked, stored).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    files = sorted(f for f in os.listdir(f"{scratch}/tokens") if f.endswith(".parquet"))
    parts = [pq.ParquetFile(f"{scratch}/tokens/{f}") for f in files]
    column = parts[0].metadata.row_group(0).column(3)
    assert column.has_offset_index and column.has_column_index
    assert ("DELTA_BINARY_PACKED" in column.encodings) == (encoding == "delta")
    ids = [i for p in parts for i in p.read(["doc_id"])["doc_id"].to_pylist()]
    assert ids == sorted(ids)


def test_texts_cut_together_get_the_ids_of_each_alone(folder, monkeypatch):
    # Made-up texts whose ends would join with the next one's start.
    texts = ["", "it's  ", " a\t ", "日本 \U0001f600x'", "s", "  ", "", "<|endoftext|>\x00", "é" * 90]
    definition = token_files.read_text(f"{folder}/byte_bpe_50k.json")
    pieces = token_files.Pieces(definition)
    alone = [pieces.whole(text) for text in texts]
    assert pieces.separable
    for size in (1, 7, 1 << 20):
        monkeypatch.setattr(token_files, "GROUP_CHARS", size)
        assert pieces.encode(texts) == alone


def test_tokenizers_used_in_turn_keep_their_ids(spark, folder, scratch):
    from tokenizers import Tokenizer

    docs = reference.documents(spark, ["some words", "another text"])
    for turn, name in enumerate(["byte_bpe_50k.json", "word_bpe_49k.json"] * 3):
        path, out = os.path.join(folder, name), f"{scratch}/{turn}"
        library = Tokenizer.from_file(path)
        token_files.write_token_files(docs, out, path, 2)
        for row in token_files.read_token_files(spark, out).join(docs, "doc_id").collect():
            assert row["ids"] == [*library.encode(row["text"], add_special_tokens=False).ids, 2]
