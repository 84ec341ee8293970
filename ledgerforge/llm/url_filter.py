"""URL filter: allow and block rules first, then character models of accepted and rejected URLs.

URLs that a rule decides train two variable-order Markov models. A character's probability after its
last ``ORDER`` characters is blended with that after fewer, weighted by how often the longer context
was seen. An undecided URL is blocked if its log-likelihood difference between the two models, divided
by its length, is under a threshold. The threshold is calibrated on ruled URLs that no model has seen.

Everything is DataFrame expressions, joins and aggregates; counts come from all URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.llm.storage import read_table, stored

#: (verdict, host and path prefix) of the rules that apply when none are given.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
ORDER = 4
BLEND = 2.0
ALPHABET = 256.0
CALIBRATION_SHARE = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path, and all that follows ``://``; empty for null or without ``://``."""
    begin = F.locate("://", url.cast("string"))
    rest = F.when(begin > 0, F.substr(url, begin + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), rest


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda one: (len(one[1]), one[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(addresses: DataFrame) -> DataFrame:
    """Every character of every address with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\n" * ORDER), "address")
    return addresses.withColumn("padded", padded).select(
        "*", F.explode(F.sequence(F.lit(1), F.length("address"))).alias("place")).where("length(address) > 0").select(
        "address", "verdict", "unseen", F.substr("padded", F.col("place"), F.lit(ORDER + 1)).alias("gram"))


def gram_scores(grams: DataFrame) -> DataFrame:
    """``gram`` and ``gain``: log-probability as accepted minus that as rejected, for all grams."""
    learn = ~F.col("unseen")
    full = stored(grams.groupBy("gram").agg(
        F.sum((learn & F.col("verdict").eqNullSafe("allow")).cast("long")).alias("allow"),
        F.sum((learn & F.col("verdict").eqNullSafe("block")).cast("long")).alias("block")), "url-gram-counts")
    scores = None
    for size in range(1, ORDER + 2):
        level = full.groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(
            F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = Window.partitionBy(F.left("gram", F.lit(size - 1)))
        level = level.select("gram", "allow", "block", F.sum("allow").over(context).alias("all_allow"),
                             F.sum("block").over(context).alias("all_block"),
                             F.right("gram", F.lit(size - 1)).alias("shorter"))
        if scores is None:
            level = level.withColumns({"low_allow": F.lit(1 / ALPHABET), "low_block": F.lit(1 / ALPHABET)})
        else:
            level = level.join(scores.select(F.col("gram").alias("shorter"), F.col("p_allow").alias("low_allow"),
                                             F.col("p_block").alias("low_block")), "shorter")
        scores = level.select("gram", *[
            ((F.col(kind) + BLEND * F.col(f"low_{kind}")) / (F.col(f"all_{kind}") + BLEND)).alias(f"p_{kind}")
            for kind in ("allow", "block")])
    return scores.select("gram", (F.log("p_allow") - F.log("p_block")).alias("gain"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best parts allowed from blocked addresses among the unseen ones; 0 without any.

    It lies halfway between the two scores next to the best cut.

    Scores are counted in steps of 0.01 between -20 and 20, so the search has a fixed size.
    """
    bins = scored.where(F.col("unseen") & F.col("verdict").isNotNull()).groupBy(
        F.greatest(F.lit(-2000), F.least(F.lit(2000), F.floor(F.col("score") * 100))).alias("bin")).agg(
        F.sum((F.col("verdict") == "allow").cast("long")).alias("allow"),
        F.sum((F.col("verdict") == "block").cast("long")).alias("block"))
    upward, everything = Window.orderBy("bin"), Window.partitionBy()
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(upward), F.col("bin"))) / 200
    below = bins.select("bin", middle.alias("middle"), (F.sum("allow").over(upward) - F.col("allow")).alias("lost"),
                        (F.sum("block").over(upward) - F.col("block")).alias("caught"),
                        F.sum("allow").over(everything).alias("allowed"), F.sum("block").over(everything).alias("blocked"))
    right = F.col("caught") / F.col("blocked") - F.col("lost") / F.col("allowed")
    best = below.where("allowed > 0 AND blocked > 0").orderBy(right.desc(), "bin").select("middle").first()
    return best.middle if best else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score, threshold`` for every row of ``pages`` (``page_id, url``).

    Equal addresses are scored once. An address without characters has score 0. ``rule`` is null
    where the models decided.
    """
    host, path, address = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"),
                          F.translate(address, UPPER, LOWER).alias("address"))
    parted = parted.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    addresses = stored(parted.groupBy("address").agg(F.min("ruled.verdict").alias("verdict")).withColumn(
        "unseen", F.pmod(F.xxhash64("address"), F.lit(CALIBRATION_SHARE)) == 0), "url-addresses")
    grams = _grams(addresses)
    gains = stored(gram_scores(grams), "url-gram-scores")
    scored = grams.select("address", "gram").join(gains, "gram").groupBy("address").agg(F.avg("gain").alias("score"))
    scored = stored(addresses.join(scored, "address", "left").withColumn(
        "score", F.coalesce("score", F.lit(0.0))), "url-scores")
    threshold = calibrated_threshold(scored)
    return parted.join(scored.select("address", "score"), "address").select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
        "score", F.lit(threshold).alias("threshold"))


def url_verdicts_report(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
