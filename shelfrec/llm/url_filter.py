"""Filter web addresses against listed hosts and paths.

A rule names a host and the beginning of a path, and allows or blocks that
host with all its subdomains. Most addresses match no rule of a large list,
so every key that could match is first tested against a blocked Bloom filter
of the listed keys: one 256-bit block per key, eight bits in it. Only keys
that pass are joined with the exact rules, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 4
BITS_PER_RULE = 16
#: The filter never takes more than this many blocks (32 MB); a longer list
#: only lets more false positives through to the exact join.
MAX_BLOCKS = 1 << 20

RULES_SCHEMA = "host string, path string, verdict string"
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bit(key: Column, word: int, half: int) -> Column:
    """Position (0-63) of one of a key's two bits in a word of its block."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), 12 * word + 6 * half).bitwiseAND(F.lit(63)).cast("int")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_words(keys: DataFrame, blocks: int) -> Column:
    """The filter of column ``key`` as one array of 64-bit words, by block, as a scalar subquery."""
    masks = [
        F.expr(f"bit_or(shiftleft(1L, b{2 * w}) | shiftleft(1L, b{2 * w + 1}))").alias(f"w{w}")
        for w in range(BLOCK_WORDS)
    ]
    bits = [_bit(F.col("key"), w, half).alias(f"b{2 * w + half}") for w in range(BLOCK_WORDS) for half in (0, 1)]
    filled = keys.select(_block(F.col("key"), blocks).alias("block"), *bits).groupBy("block").agg(*masks)
    by_block = F.map_from_entries(
        F.collect_list(F.struct("block", F.array(*[f"w{w}" for w in range(BLOCK_WORDS)])))
    ).alias("m")
    empty = F.array(*[F.lit(0).cast("long")] * BLOCK_WORDS)
    words = F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.coalesce(F.element_at("m", b), empty))
    )
    return filled.agg(by_block).select(words.alias("words")).scalar()


def _may_contain(words: Column, key: Column, blocks: int) -> Column:
    first = _block(key, blocks) * BLOCK_WORDS
    tests = [
        F.getbit(F.get(words, first + w), _bit(key, w, half)) == 1 for w in range(BLOCK_WORDS) for half in (0, 1)
    ]
    passed = tests[0]
    for t in tests[1:]:
        passed = passed & t
    return passed


def filter_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row's address by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains when the address's path starts
    with the rule's. Among fitting rules the longest host and path together
    wins, then the longer host, then ``block``. Adds ``host``, ``path``,
    ``rule`` (host and path of the winner, else NULL) and ``verdict`` (the
    winner's, else ``default``); the first two replace columns of that name.

    A NULL address, or one without ``://``, has an empty host and path and
    gets ``default``. Rules with a NULL in any column are ignored. Repeated
    addresses are each judged; an empty table gives an empty result.
    """
    listed = (
        rules.select("host", "path", "verdict")
        .dropna()
        .select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "path", "verdict")
    )
    n_rules, lengths = listed.agg(F.count("*"), F.collect_set(F.length("path"))).first()
    blocks = max(1, min(MAX_BLOCKS, -(-n_rules * BITS_PER_RULE // 256)))
    parsed = urls.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))})

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))),
    )
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    # The verdict depends on host and path alone, so each distinct pair is looked up once.
    passed = (
        parsed.select(F.col("_host").alias("host"), F.col("_path").alias("path"))
        .distinct()
        .select("host", "path", F.explode(F.array_distinct(keys)).alias("key"))
        .withColumn("words", bloom_words(listed, blocks))
        .where(_may_contain(F.col("words"), F.col("key"), blocks))
        .select(F.col("host").alias("_host"), F.col("path").alias("_path"), "key")
    )
    exact = listed.select("key", "host_length", "verdict")
    winners = (
        passed.join(exact, "key")
        .groupBy("_host", "_path")
        .agg(F.max(F.struct(F.length("key").alias("n"), "host_length", "verdict", "key")).alias("_rule"))
    )
    kept = [F.col(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return parsed.join(winners, ["_host", "_path"], "left").select(
        *kept,
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule.key").alias("rule"),
        F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every crawled page's address by the site rules."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, RULES_SCHEMA)
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
