"""Mixing the sources of a corpus to target weights.

Each source is one stream of words: its documents, back to back, cut into
blocks of a fixed length. The mix is a row of output slots, dealt out over
shards; each slot draws a source, and the draws of a shard follow the
multinomial distribution of the target shares, given that the totals come
out as targeted. A source's slots walk through a pseudorandom permutation
of its blocks, once around before any block repeats, and slots and blocks
are joined by the block's index. Only sizes are exchanged between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a block, and slots in an output shard.
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
#: A source takes each of its words this often at most.
MAX_REPEATS = 3
#: Parts into which each source's documents are dealt to add up sizes.
BUCKETS = 1024
#: Rounds of the permutation, and slots per row before they are spread out.
ROUNDS = 16
RUN = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """(source, source_size, target) for sizes (source, source_size).

    Sources in code point order, null last, take the weights in turn and
    share the total size by weight. Where that exceeds MAX_REPEATS times a
    source's size, the target stops there and the rest is shared anew, until
    none is above. Sorting by the size at which a source stops gives the
    level at which that ends without repeating it. The window holds one row
    per source.
    """
    turn = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("rank", F.expr("row_number() over (order by source nulls last) - 1"))
    capped = ranked.select(
        "source",
        "source_size",
        F.get(turn, (F.col("rank") % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * MAX_REPEATS).alias("cap"),
    )
    order = "over (order by cap / weight, source nulls last rows between"
    levels = capped.selectExpr(
        "*",
        "sum(source_size) over () as total",
        f"coalesce(sum(cap) {order} unbounded preceding and 1 preceding), 0) as below",
        f"sum(weight) {order} current row and unbounded following) as weights",
    ).withColumn("level", F.col("total").cast("double") - F.col("below"))
    levels = levels.withColumn("level", F.col("level") / F.col("weights"))
    # The level rises while sources are full and falls after, so it peaks
    # where none of the rest is above its cap.
    levels = levels.withColumn("share", F.max("level").over(Window.partitionBy()))
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("cap").cast("double"), F.col("share") * F.col("weight")).alias("target"),
    )


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, chosen by key. In each
    round a hash decides whether index and its mirror image around a secret
    point change places, so no two indexes ever meet."""

    def swap(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        changes = F.xxhash64(turn, F.greatest(at, mirror), *key).bitwiseAND(F.lit(1)) == 1
        return F.when(changes, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the mix.

    The first table has a row per row of docs: key (identifies the row's
    content), id_col, size, source_size, target. The second has a row per
    piece of a document in the mix: shard, slot, key, epoch (how often the
    source was used up before), copies (rows with that key), first_word,
    n_words. Every source contributes its target to within a word. The same documents and seed give the same
    mix, however they are partitioned.

    Null texts and texts of white space have size 0 and no pieces; a null
    source is a source. Repeated rows share a key, and what is taken of it is
    theirs in equal parts. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"),
        F.xxhash64(id_col, source_col, text_col).alias("key"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights)
    known = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).select(
        "key", F.col("id").alias(id_col), "size", "source_size", "target"
    )
    blocks = _blocks(rows, block_words)
    slots = _slots(targets, block_words, seed)
    # Both sides grow with the documents, which the few sources at the start of
    # slots hide from size estimates; merging keeps them from being broadcast.
    pieces = slots.hint("merge").join(blocks, ["stream", "block"]).where(F.col("from_word") < F.col("take"))
    return known, pieces.select(
        "shard",
        "slot",
        "key",
        "epoch",
        "copies",
        "first_word",
        F.least(F.col("words"), F.col("take") - F.col("from_word")).alias("n_words"),
    )


def mixed_documents(
    docs: DataFrame,
    pieces: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix as documents with the columns of docs: one row per document
    and epoch that takes of it, with the words taken and the white space
    after them. A document taken whole keeps its text as it is."""
    taken = pieces.groupBy("key", "epoch").agg(
        F.sum("n_words").alias("taken"),
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("spans"),
    )
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(id_col, source_col, text_col).alias("key"))
    text = F.col("doc")[text_col]
    words = F.regexp_extract_all(text, F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    # The one-element array binds the words to a name, so they are cut once.
    cut = F.element_at(
        F.transform(
            F.array(F.struct(words.alias("words"), F.col("spans").alias("spans"))),
            lambda s: F.array_join(
                F.transform(
                    s["spans"],
                    lambda x: F.array_join(
                        F.slice(s["words"], (x["first_word"] + 1).cast("int"), x["n_words"].cast("int")), ""
                    ),
                ),
                "",
            ),
        ),
        1,
    )
    whole = F.col("taken") >= count_words(text)
    return keyed.join(taken, "key").select(
        *(
            F.when(whole, text).otherwise(cut).alias(c) if c == text_col else F.col("doc")[c].alias(c)
            for c in docs.columns
        )
    )


def _stream(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _blocks(rows: DataFrame, block_words: int) -> DataFrame:
    """Each document's share in the blocks of its source: stream, block, key,
    copies, from_word (in the block), first_word (in the document), words.

    A source's documents are ordered by bucket, a hash, and key. Sizes are
    added up within buckets and over buckets, so no task holds a source.
    """
    sized = rows.where("size > 0").select(
        _stream(F.col("source")).alias("stream"),
        F.pmod("key", F.lit(BUCKETS)).alias("bucket"),
        "key",
        "size",
    )
    buckets = sized.groupBy("stream", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = "rows between unbounded preceding and current row)"
    buckets = buckets.selectExpr(
        "stream",
        "bucket",
        f"sum(bucket_size) over (partition by stream order by bucket {before} - bucket_size"
        " as bucket_start",
    )
    within = sized.selectExpr(
        "*",
        f"sum(size) over (partition by stream, bucket order by key {before} - size as start",
        "count(*) over (partition by stream, bucket, key) as copies",
    )
    placed = within.join(buckets, ["stream", "bucket"]).withColumn(
        "start", F.col("start") + F.col("bucket_start")
    )
    length = F.lit(block_words)
    spread = placed.select(
        "stream",
        "key",
        "copies",
        "start",
        "size",
        F.explode(
            F.sequence(
                F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
            )
        ).alias("block"),
    )
    first = F.greatest(F.col("start"), F.col("block") * length)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length)
    return spread.select(
        "stream",
        "block",
        "key",
        "copies",
        (first - F.col("block") * length).alias("from_word"),
        (first - F.col("start")).alias("first_word"),
        (last - first).alias("words"),
    )


def _slots(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Output slots: shard, slot, stream, epoch, block, take (words used).

    A source that is used up q times has q epochs with all its blocks; the
    last epoch takes blocks until the target is reached and cuts the last.
    The short block at the end of a stream comes last in its epoch.
    """
    counted = (
        targets.where("source_size > 0")
        .withColumn("words", F.least(F.round("target").cast("long"), F.col("source_size") * MAX_REPEATS))
        .selectExpr(
            "source",
            "source_size",
            f"source_size div {block_words} as full",
            f"(source_size + {block_words - 1}) div {block_words} as blocks",
            "words div source_size as epochs",
            "words % source_size as rest",
        )
        .withColumn("own", F.expr(f"epochs * blocks + (rest + {block_words - 1}) div {block_words}"))
    )
    offsets = counted.selectExpr(
        "*",
        "sum(own) over (order by source nulls last rows between unbounded preceding and current row)"
        " - own as offset",
        "sum(own) over () as slots",
    ).where("own > 0")
    runs = offsets.withColumn("run", F.explode(F.expr(f"sequence(0, (own - 1) div {RUN})")))
    runs = runs.repartition("source", "run")
    drawn = runs.withColumn(
        "draw",
        F.explode(F.expr(f"sequence(run * {RUN}, least(own, (run + 1) * {RUN}) - 1)")),
    ).withColumns({"epoch": F.expr("draw div blocks"), "nth": F.expr("draw % blocks")})
    stream = _stream(F.col("source"))
    place = permuted(F.col("offset") + F.col("draw"), F.col("slots"), F.lit(seed))
    block = F.when(
        F.col("nth") < F.col("full"),
        permuted(F.col("nth"), F.greatest("full", F.lit(1)), stream, F.col("epoch"), F.lit(seed)),
    ).otherwise(F.col("nth"))
    left = F.when(F.col("epoch") < F.col("epochs"), F.lit(block_words)).otherwise(
        F.col("rest") - F.col("nth") * block_words
    )
    return drawn.select(
        place.alias("slot"),
        stream.alias("stream"),
        "epoch",
        block.alias("block"),
        F.least(left, F.lit(block_words)).alias("take"),
    ).withColumn("shard", F.expr(f"slot div {SHARD_SLOTS}"))
