"""URL filtering against a list of canonical URLs.

A listed URL is a host and a path, such as ``example.net/en/``. It covers the
host and its subdomains, and the paths that start with its path; the longest
listed URL that covers a page decides. Every page URL has a few candidate keys
(the host's last labels joined to a prefix of the path, in the shapes that
occur in the list). A blocked Bloom filter of the list drops almost all keys that
are not listed without moving a row; an exact hash join removes the false
positives among the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.text import ascii_lower, read_table

#: Language sections of the example domains: (host, path, verdict).
SECTION_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
_LANES = 4  # 64-bit words of a block; each key sets one bit in every word
_SEED = 71
_KEYS_PER_BLOCK = 16  # about one key in 300 that is not listed then passes
MAX_BLOCKS = 2**18  # 8 MB, what every task may hold


def url_host(url: Column) -> Column:
    """After the first ``://`` up to / ? # or the end, A-Z in lower case; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """After the host up to ? # or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bit(key: Column, lane: int) -> Column:
    """The bit that a key sets in word ``lane`` of its block."""
    place = F.shiftright(F.xxhash64(key, F.lit(_SEED)), 6 * lane).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with ``words``, the blocked Bloom filter of the column ``key``: ``blocks`` blocks of 256 bits."""
    spark = keys.sparkSession
    set_bits = keys.select(
        F.inline(
            F.array(
                *[
                    F.struct((_block(F.col("key"), blocks) * _LANES + lane).alias("at"), _bit(F.col("key"), lane).alias("bits"))
                    for lane in range(_LANES)
                ]
            )
        )
    )
    empty = spark.range(blocks * _LANES).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("bits"))
    words = set_bits.unionByName(empty).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.sort_array(F.collect_list(F.struct("at", "bits")))["bits"].alias("words"))


def blocks_for(keys: int) -> int:
    """Blocks that keep false positives rare; beyond ``MAX_BLOCKS`` more of them reach the exact join."""
    return min(MAX_BLOCKS, max(1, -(-keys // _KEYS_PER_BLOCK)))


def may_hold(words: Column, key: Column, blocks: int) -> Column:
    """False only for keys that are certainly not in the filter."""
    found = F.lit(True)
    for lane in range(_LANES):
        bit = _bit(key, lane)
        found = found & (F.get(words, _block(key, blocks) * _LANES + lane).bitwiseAND(bit) == bit)
    return found


def filter_urls(pages: DataFrame, listed: DataFrame, default: str = "allow", blocks: int | None = None) -> DataFrame:
    """Adds host, path, rule and verdict to every row of ``pages`` (page_id, url).

    ``listed`` has host, path and verdict; entries with a null are ignored, and
    of entries that repeat a host and path the smallest verdict counts. ``rule``
    is the longest listed URL that covers the page (the longer host on a tie), or
    null; such pages get the ``default`` verdict. Null URLs and those without
    ``://`` have an empty host and path. Only page_id and url are read. The filter
    has ``blocks`` blocks, by default as many as the length of the list asks for.
    """
    rules = (
        listed.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.min("verdict").alias("rule_verdict"))
        .withColumn("key", F.concat("rule_host", "rule_path"))
    )
    # Distinct shapes of listed URLs: number of host labels and length of the path.
    shapes = rules.agg(
        F.collect_set(
            F.struct(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars"))
        ).alias("shapes")
    ).scalar()
    blocks = blocks or blocks_for(rules.count())
    words = bloom_filter(rules, blocks).scalar()
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    key = F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("shape.labels")),
        F.substring(F.col("path"), F.lit(1), F.col("shape.chars")),
    )
    hits = (
        urls.withColumn("shapes", shapes)
        .select("page_id", "host", "path", F.explode("shapes").alias("shape"))
        # A page cannot lie below a longer path or a host with more labels.
        .where((F.col("shape.chars") <= F.length("path")) & (F.col("shape.labels") <= F.size(F.split("host", r"\."))))
        .select("page_id", "host", "path", key.alias("key"))
        .where(may_hold(words, F.col("key"), blocks))
    )
    best = (
        hits.join(rules, "key")
        .groupBy("page_id", "host", "path")
        .agg(F.max(F.struct(F.length("key"), F.length("rule_host"), "key", "rule_verdict")).alias("best"))
        .select(F.struct("page_id", "host", "path").alias("page"), "best.key", "best.rule_verdict")
    )
    return (
        urls.withColumn("page", F.struct("page_id", "host", "path"))
        .join(best, "page", "left")
        .select(
            "page_id", "host", "path", F.col("key").alias("rule"),
            F.coalesce("rule_verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks every page by the section rules of its domain."""
    listed = spark.createDataFrame(list(SECTION_RULES), "host string, path string, verdict string")
    return filter_urls(read_table(spark, tables_dir, "pages"), listed)
