"""Judge web addresses by host rules and by a list of unwanted addresses.

Rules name a host and a path and hold for all its subdomains; the longest one
that fits decides. Where none fits, the address is blocked if its canonical
form is on the list. The list may be long, so a blocked Bloom filter of bounded
size goes to every worker first: each listed address sets four bits of one
64-bit word. What it lets pass is certainly not listed; only the possible hits
meet the list itself in a hash join, which removes the filter's mistakes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.words import free_name, read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that tell where a visitor came from, not what the page is.
TRACKING = r"(?i)^(utm_\w*|ref|fbclid|gclid)(=|$)"
#: (host, path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words in host names that spam sites are known by.
SPAM_HOSTS = r"spam|pills|casino|xxx|warez"
BITS_PER_URL = 16
MAX_WORDS = 1 << 20  # of 64 bits: 8 MB at most, whatever the length of the list


def host(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, ``www.``, closing
    slash, fragment or tracking parameters, other parameters in order.
    Null for what is not an address."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    text = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(host(url) != "", text)


def best_rule(url_host: Column, url_path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fit = ((url_host == name) | url_host.endswith("." + name)) & url_path.startswith(start)
        fits = F.when(fit, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def bloom_filter(listed: DataFrame, url: str) -> np.ndarray:
    """64-bit words of the filter over the column ``url``; their number is a power of two."""
    want = listed.count() * BITS_PER_URL // 64
    words = min(MAX_WORDS, 1 << max(0, want.bit_length()))
    hashed = F.xxhash64(url)
    bits = F.lit(0).cast("long")
    for k in range(4):
        place = F.shiftrightunsigned(hashed, 40 + 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    rows = (listed.groupBy(hashed.bitwiseAND(F.lit(words - 1)).alias("word"))
                  .agg(F.bit_or(bits).alias("bits")).collect())  # MAX_WORDS rows at most
    table = np.zeros(words, dtype=np.int64)
    for r in rows:
        table[r["word"]] = r["bits"]
    return table


def may_be_listed(url: Column, table: np.ndarray) -> Column:
    """False for addresses that are certainly not in the filter; null stays null."""

    @F.pandas_udf(T.BooleanType())
    def test(hashes: pd.Series) -> pd.Series:
        h = hashes.to_numpy().astype(np.int64)
        word, found = table[h & (len(table) - 1)], np.ones(len(h), dtype=bool)
        for k in range(4):
            found &= (word >> ((h >> (40 + 6 * k)) & 63) & 1).astype(bool)
        return pd.Series(found)

    return F.when(url.isNotNull(), test(F.xxhash64(url)))


def judge_urls(pages: DataFrame, unwanted: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``unwanted`` holds addresses in a column ``url``, in any form; repeats and
    nulls do no harm. Null addresses and text without ``://`` are allowed.
    """
    rule, canonical, listed, maybe = free_name(pages, "best", "canonical", "listed", "maybe")
    banned = (unwanted.select(canonical_url(F.col("url")).alias(listed)).where(F.col(listed).isNotNull())
                      .distinct())
    table = bloom_filter(banned, listed)
    df = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url)), canonical: canonical_url(F.col(url))})
    df = df.withColumn(rule, best_rule(F.col("host"), F.col("path"), rules))
    df = df.withColumn(maybe, F.col(rule).isNull() & F.coalesce(may_be_listed(F.col(canonical), table), F.lit(False)))
    hits = df.where(maybe).join(banned, F.col(canonical) == F.col(listed), "left")
    rest = df.where(~F.col(maybe)).withColumn(listed, F.lit(None).cast("string"))
    verdict = F.coalesce(F.col(rule)["verdict"], F.when(F.col(listed).isNotNull(), "block").otherwise("allow"))
    return (hits.unionByName(rest).withColumns({"rule": F.col(rule)["rule"], "verdict": verdict})
                .drop(rule, canonical, listed, maybe))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's address; unwanted are the addresses on hosts with spam names."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    unwanted = pages.where(host(F.col("url")).rlike(SPAM_HOSTS)).select("url")
    return judge_urls(pages, unwanted).select("page_id", "host", "path", "rule", "verdict")
