"""URL rules looked up in Bloom filter cascades: exact answers without a join.

A Bloom filter never misses a listed key but also accepts some others. If all
keys that will ever be asked for are known, those false positives can be
listed in a second filter, its own false positives in a third, and so on until
none are left. The first level that rejects a key then tells exactly whether it
is listed. Here the keys are the parts of URLs that a rule may name, collected
from the whole corpus. A filter takes a few bits per listed key or false
positive, and travels with the query as one value.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import stored
from patronage.sources.tables import read_table


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


class BloomFilter(NamedTuple):
    words: Column  # array of 64-bit words
    bits: int
    hashes: int

    def _word_and_bit(self, key: Column, seed: int) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(self.bits))
        return F.shiftright(at, 6).cast("int"), (at % 64).cast("int")

    def contains(self, key: Column) -> Column:
        tests = [F.getbit(F.get(self.words, word), bit) == 1 for word, bit in map(lambda s: self._word_and_bit(key, s), range(self.hashes))]
        return reduce(lambda a, b: a & b, tests)


def build_bloom_filter(keys: DataFrame, count: int, error: float) -> BloomFilter:
    """A filter of the ``count`` rows of ``keys`` (``key``) that accepts a share ``error`` of other keys.

    Its size, ``1.44 log2(1 / error)`` bits for each key, is what reaches the driver.
    """
    hashes = max(1, round(-math.log2(error)))
    empty = BloomFilter(F.array(), 64 * math.ceil(max(1, count) * -math.log2(error) * 1.4427 / 64), hashes)
    places = [F.struct(word.alias("word"), bit.alias("bit")) for word, bit in (empty._word_and_bit(F.col("key"), s) for s in range(hashes))]
    set_words = (
        keys.select(F.explode(F.array(*places)).alias("at"))
        .groupBy("at.word")
        .agg(F.bit_or(F.expr("shiftleft(1L, at.bit)")).alias("value"))
        .collect()
    )
    words = [0] * (empty.bits // 64)
    for row in set_words:
        words[row["word"]] = row["value"]
    # One text that Spark folds into an array constant, however long.
    return empty._replace(words=F.split(F.lit(" ".join(map(str, words))), " ").cast("array<bigint>"))


class FilterCascade(NamedTuple):
    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key the cascade was built with."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            listed = F.when(self.levels[depth].contains(key), listed).otherwise(F.lit(depth % 2 == 1))
        return listed


def build_cascade(listed: DataFrame, universe: DataFrame, error: float = 0.001) -> FilterCascade:
    """A cascade that tells the keys ``listed`` from all others of ``universe`` (both ``key``)."""
    levels: list[BloomFilter] = []
    inside, outside = listed.distinct(), universe
    count = inside.count()
    while count:
        levels.append(build_bloom_filter(inside, count, error))
        accepted = outside.where(levels[-1].contains(F.col("key"))).distinct()
        if len(levels) == 1:
            accepted = accepted.join(listed, "key", "left_anti")
        # The filter accepted these wrongly, so they are few; they are what the next level lists.
        outside, inside = inside, stored(accepted, "false-positives")
        count = inside.count()
    return FilterCascade(levels)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty when it has no ``://`` or is NULL."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Every host and path prefix that could be one of ``rules``, the longest first.

    Only numbers of host labels and path lengths that some rule has are tried.
    Of equally long keys the one with the longer host comes first.
    """
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules}, reverse=True)
    labels = F.split(host, r"\.")
    keys = []
    for depth, length in shapes:
        suffix = F.array_join(F.slice(labels, -depth, depth), ".")
        fits = (F.size(labels) >= depth) & (F.length(path) >= length) & (host != "")
        key = F.concat(suffix, F.substring(path, 1, length))
        keys.append(F.when(fits, F.struct(F.length(key).alias("length"), F.length(suffix).alias("host"), key.alias("key"))))
    if not keys:
        return F.array().cast("array<string>")
    return F.transform(F.sort_array(F.array_compact(F.array(*keys)), asc=False), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply ``rules`` to every ``url`` of ``pages``: ``page_id, host, path, rule, verdict``.

    A rule holds for its host and all subdomains where the path starts with the
    rule's; the longest wins. URLs without a rule, NULL and malformed ones
    among them, are allowed and have a NULL rule. Other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), rules))
    universe = keys.select(F.explode("keys").alias("key"))
    blocks, allows = (
        build_cascade(spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == v], "key string"), universe)
        for v in ("block", "allow")
    )
    rule = F.get(F.filter("keys", lambda k: blocks.contains(k) | allows.contains(k)), F.lit(0))
    judged = keys.withColumn("rule", rule)
    # The filters are exact for keys of the universe only, and NULL is none.
    verdict = F.when(F.col("rule").isNotNull() & blocks.contains(F.col("rule")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rules allow or block the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"), RULES)


#: The same result by plain comparison with the four rules.
PAGE_URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), urls AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), judged AS (
  SELECT *, CASE
    WHEN ('.' || host) LIKE '%.example.net' AND starts_with(path, '/en/') THEN 'example.net/en/'
    WHEN ('.' || host) LIKE '%.example.com' AND starts_with(path, '/de/') THEN 'example.com/de/'
    WHEN ('.' || host) LIKE '%.org' AND starts_with(path, '/fr/') THEN 'org/fr/'
    WHEN ('.' || host) LIKE '%.net' AND starts_with(path, '/') THEN 'net/'
  END AS rule
  FROM urls
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""
