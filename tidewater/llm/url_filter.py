"""URL filtering: policy rules by host and path, then a block list of canonical URLs.

The list may be long. A blocked Bloom filter of it, of bounded size, is broadcast and rules out
nearly all URLs where they are read; only the possible hits are shuffled to an exact join with the
list, which removes the false ones. Everything is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.work_tables import stored

#: A filter block has four 64-bit words; a URL sets two bits in each.
BLOCK_WORDS = 4
BITS_PER_URL = 16
#: The broadcast filter has at most this many blocks of 40 bytes (about 40 MB); a longer list only lets more URLs through to the exact join.
MAX_BLOCKS = 1 << 20

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, closing slash, fragment and tracking parameters; null without a host."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_[a-z]+|ref)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/$", ""))
    return F.when(url_host(url) != "", F.when(query != "", F.concat_ws("?", page, query)).otherwise(page))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, else null.

    ``rules`` is a short policy list of (host, path, verdict): a rule fits its host and all
    subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _masks(url: Column) -> list[Column]:
    bits = F.xxhash64(url, F.lit("bits"))
    one = F.lit(1).cast("long")

    def bit(n: int) -> Column:
        place = F.shiftrightunsigned(bits, 6 * n).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", one, place)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(BLOCK_WORDS)]


def listed_filter(listed: DataFrame, url: str = "listed_url") -> tuple[DataFrame, int]:
    """Blocked Bloom filter of a table of distinct URLs: a row of four words for each used block, and the number of blocks."""
    blocks = min(MAX_BLOCKS, 1 + listed.count() * BITS_PER_URL // (64 * BLOCK_WORDS))
    masks = _masks(F.col(url))
    words = listed.select(_block(F.col(url), blocks).alias("block"), *(m.alias(f"m{i}") for i, m in enumerate(masks)))
    return words.groupBy("block").agg(*(F.bit_or(f"m{i}").alias(f"w{i}") for i in range(BLOCK_WORDS))), blocks


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]], url: str = "url",
               keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """A verdict for every row: that of the longest fitting rule, else ``block`` if its canonical URL is listed, else ``allow``.

    ``listed`` has one column of URLs, which may repeat, be null or lack a host; those count for
    nothing. Returns the ``keep`` columns with ``host``, ``path``, ``rule`` and ``verdict``. A null URL
    or one without ``://`` has an empty host and path and is allowed. Repeated rows stay.
    """
    urls = listed.select(canonical_url(F.col(listed.columns[0])).alias("listed_url")).where("listed_url is not null")
    urls = stored(urls.distinct(), "listed-urls")
    words, blocks = listed_filter(urls)
    link, host, path = F.col("_url"), F.col("host"), F.col("path")
    split = pages.select(*keep, F.col(url).alias("_url")).withColumns({"host": url_host(link), "path": url_path(link)})
    ruled = split.withColumn("_rule", rule_for(host, path, rules))
    ruled = ruled.withColumn("_page", F.when(F.col("_rule").isNull(), canonical_url(link)))
    probed = ruled.withColumn("block", _block(F.col("_page"), blocks)).join(F.broadcast(words), "block", "left")
    inside = F.lit(True)
    for i, mask in enumerate(_masks(F.col("_page"))):
        inside = inside & (F.col(f"w{i}").bitwiseAND(mask) == mask)
    possible = F.coalesce(F.col("_page").isNotNull() & inside, F.lit(False))
    out = [*keep, "host", "path", F.col("_rule.rule").alias("rule")]
    ruled_out = probed.where(~possible).select(*out, F.coalesce("_rule.verdict", F.lit("allow")).alias("verdict"))
    checked = (probed.where(possible).join(urls, F.col("_page") == F.col("listed_url"), "left")
               .select(*out, F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow").alias("verdict")))
    return ruled_out.unionByName(checked)
