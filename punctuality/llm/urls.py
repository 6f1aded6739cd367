"""URL filters: rules by host and path, and a character language model for
the URLs that no rule decides.

URLs that rules allow and URLs that rules block train one smoothed Markov
model each. A model predicts a character from up to four before it; counts
of longer contexts are blended with shorter ones by how many different
characters have followed (Witten-Bell). A URL is judged by the difference of
its log-likelihoods per character against a threshold that separates
held-out URLs of both kinds best.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.lines import lower_ascii
from punctuality.session import shared_folder

#: Characters in the longest n-gram, and of the alphabet assumed unseen.
LENGTH = 5
ALPHABET = 256
#: One in so many decided URLs calibrates the threshold instead of training.
HELD_OUT = 5
#: Steps of the calibrated threshold per bit.
STEPS = 100
#: Scores are summed as whole millionths of a bit, so order can't matter.
UNIT = 1_000_000
START, END = "\x02", "\x03"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """verdict for a host with its subdomains where the path starts so."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first :// up to a slash, question mark or hash, in
    lower case, and then up to a question mark or hash. Both are empty for
    null and for text without ://."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return lower_ascii(host), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """struct<name, verdict> of the longest rule that fits, else null. Meant
    for lists of up to some hundred rules."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def filter_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(id_col, host, path, rule, verdict, score) for every row of pages.

    rule is the longest fitting rule's name or null; verdict is that rule's,
    else the language model's. score is the model's difference in bits per
    character above the threshold (positive: allow). Where rules decide no
    URL of one kind there is nothing to compare, all scores are 0 and
    undecided URLs are allowed. Null URLs have an empty host and path.
    Repeated rows are returned as often as they occur; other columns are
    ignored.
    """
    shared_folder(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    judged = (
        pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("address", F.concat("host", "path"))
    )
    addresses = judged.groupBy("address").agg(
        *(
            F.count_if(F.col("rule.verdict") == verdict).alias(verdict)
            for verdict in (ALLOW, BLOCK)
        )
    )
    addresses = addresses.withColumns(
        {
            "held_out": F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0,
            "k1": F.xxhash64("address"),
            "k2": F.xxhash64(F.lit(1), "address"),
        }
    ).checkpoint()
    scores = _scores(addresses).checkpoint()
    threshold = _threshold(scores)
    score = F.col("score") - threshold
    keyed = judged.withColumns({"k1": F.xxhash64("address"), "k2": F.xxhash64(F.lit(1), "address")})
    return keyed.join(scores.select("k1", "k2", "score"), ["k1", "k2"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce(
            F.col("rule.verdict"), F.when(score < 0, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
        ).alias("verdict"),
        score.alias("score"),
    )


def _scores(addresses: DataFrame) -> DataFrame:
    """(k1, k2, allow, block, held_out, score): bits per character by which
    the model of allowed URLs codes an address better."""
    padding = F.array(*[F.lit(START)] * (LENGTH - 1))
    chars = F.concat(padding, F.split("address", ""), F.array(F.lit(END)))
    # The one-element array binds the characters to a name, so they are cut once.
    grams = F.flatten(
        F.transform(
            F.array(chars),
            lambda c: F.transform(
                F.sequence(F.lit(0), F.size(c) - LENGTH),
                lambda i: F.concat(*(F.get(c, i + k) for k in range(LENGTH))),
            ),
        )
    )
    trains = F.when(F.col("held_out"), 0).otherwise(1)
    # Addresses are short, so few partitions hold them; their n-grams need more.
    parts = int(addresses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = addresses.repartition(parts, "k1").select(
        "k1",
        "k2",
        *((F.col(v) * trains).alias(v) for v in (ALLOW, BLOCK)),
        F.explode(grams).alias("gram"),
    )
    counts = spread.groupBy("gram").agg(*(F.sum(v).alias(v) for v in (ALLOW, BLOCK))).checkpoint()
    bits = gram_bits(counts)
    sums = (
        spread.select("k1", "k2", "gram")
        .join(bits, "gram")
        .groupBy("k1", "k2")
        .agg((F.sum("bits") / F.count("*") / UNIT).alias("score"))
    )
    return addresses.select("k1", "k2", ALLOW, BLOCK, "held_out").join(sums, ["k1", "k2"])


def gram_bits(counts: DataFrame) -> DataFrame:
    """(gram, bits) for counts (gram, allow, block) of n-grams of equal
    length: by how many bits the first model codes the last character better
    after the others, in millionths."""
    levels = [counts]
    for _ in range(LENGTH - 1):
        shorter = levels[-1].select(F.expr("substr(gram, 2)").alias("gram"), ALLOW, BLOCK)
        levels.append(shorter.groupBy("gram").agg(*(F.sum(v).alias(v) for v in (ALLOW, BLOCK))))
    likely = None
    for size, level in enumerate(reversed(levels), 1):
        level = level.withColumns(
            {"context": F.expr(f"left(gram, {size - 1})"), "suffix": F.expr("substr(gram, 2)")}
        )
        contexts = level.groupBy("context").agg(
            *(F.sum(v).alias(f"{v}_total") for v in (ALLOW, BLOCK)),
            *(F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in (ALLOW, BLOCK)),
        )
        known = level.join(contexts, "context")
        if likely is None:
            known = known.withColumns({f"{v}_below": F.lit(1 / ALPHABET) for v in (ALLOW, BLOCK)})
        else:
            known = known.join(likely, "suffix")
        likely = known.select(F.col("gram").alias("suffix"), *(_blended(v) for v in (ALLOW, BLOCK)))
    ratio = F.log2(F.col(f"{ALLOW}_below") / F.col(f"{BLOCK}_below"))
    return likely.select(F.col("suffix").alias("gram"), F.round(ratio * UNIT).cast("long").alias("bits"))


def _blended(verdict: str) -> Column:
    count, total, kinds, below = (
        F.col(verdict + end) for end in ("", "_total", "_kinds", "_below")
    )
    blended = (count + kinds * below) / (total + kinds)
    return F.when(total > 0, blended).otherwise(below).alias(f"{verdict}_below")


def _threshold(scores: DataFrame) -> float:
    """The score that splits held-out allowed and blocked URLs with the
    smallest sum of both error rates, in the middle between the scores on
    either side; 0 where either kind is missing. The window holds one row per
    step of the score."""
    decided = scores.where(F.col("held_out") & (F.col(ALLOW) + F.col(BLOCK) > 0))
    held = decided.groupBy(F.floor(F.col("score") * STEPS).alias("step"))
    steps = held.agg(F.sum(ALLOW).alias("good"), F.sum(BLOCK).alias("bad"))
    errors = steps.selectExpr(
        "step",
        "coalesce(lead(step) over (order by step), step + 1) as next",
        "sum(good) over (order by step) / sum(good) over ()"
        " - sum(bad) over (order by step) / sum(bad) over () as error",
        "sum(good) over () > 0 and sum(bad) over () > 0 as known",
    )
    best = errors.where("known").orderBy("error", F.abs("step"), "step").first()
    return (best["step"] + 1 + best["next"]) / 2 / STEPS if best and best["error"] < 0 else 0.0
