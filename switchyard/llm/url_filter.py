"""Allow and block lists for URLs: a blocked Bloom filter first, then an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BLOCKS = 1 << 22
ENTRIES_PER_BLOCK = 4


def url_host(url: str) -> Column:
    """What follows the first :// up to /, ?, # or the end, with A-Z in lower case ('' if none)."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ?, # or the end ('' if none)."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _place(key: str, blocks: int) -> tuple[str, str]:
    """SQL for a key's block in the filter and the four bits that it sets there."""
    bits = " | ".join(f"shiftleft(1L, cast((xxhash64({key}, 1) >> {6 * n}) & 63 as int))" for n in range(4))
    return f"pmod(xxhash64({key}), {blocks}L)", f"({bits})"


def judge_urls(urls: DataFrame, listed: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each URL.

    listed has columns rule (a host and the start of a path, like `example.com/en/`) and
    verdict. A rule fits its host and all subdomains where the path starts with the rule's; the
    longest rule that fits wins, and 'block' wins between equal ones. URLs without a rule get
    the default verdict.

    A URL's possible rules are spelled out for the label counts and path lengths that occur in
    the list and looked up in a blocked Bloom filter: one 64-bit word for every four rules, up to
    32 MB for 16 million rules; longer lists fill the same words further. Only keys that pass are joined with the list, which removes
    the false positives. Null URLs and those without :// have an empty host and path and no
    rule. Repeated rows stay; existing columns of the added names are replaced.
    """
    rules = listed.where("rule like '%/%'").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    shapes = rules.select(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("chars"),
    ).distinct()
    size = rules.count()
    blocks = max(1, min(MOST_BLOCKS, -(-size // ENTRIES_PER_BLOCK)))
    block, bits = _place("rule", blocks)
    words = rules.groupBy(F.expr(block).alias("id")).agg(F.bit_or(F.expr(bits)).alias("word"))
    every = urls.sparkSession.range(blocks).join(words, "id", "left")
    filled = every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))).alias("w"))

    rows = urls.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    names = [c for c in rows.columns]
    block, bits = _place("k", blocks)
    rows = rows.select(
        F.monotonically_increasing_id().alias("__row"),
        F.struct(*names).alias("__url"),
        "host",
        "path",
        F.size(F.split("host", r"\.")).alias("labels"),
        shapes.agg(F.collect_list(F.struct("labels", "chars"))).scalar().alias("shapes"),
        filled.select("w.word").scalar().alias("words"),
    )
    keys = """transform(filter(shapes, s -> s.labels <= labels and s.chars <= length(path)),
                        s -> concat(substring_index(host, '.', -s.labels), substring(path, 1, s.chars)))"""
    possible = rows.select("__row", "__url", F.expr(f"filter({keys}, k -> words[{block}] & {bits} = {bits})").alias("keys"))
    hits = possible.select("__row", "__url", F.explode_outer("keys").alias("rule")).join(rules, "rule", "left")
    fitting = F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "verdict"))
    return (
        hits.groupBy("__row")
        .agg(F.first("__url").alias("__url"), F.max(fitting).alias("best"))
        .select("__url.*", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
