"""Decide which web addresses to keep, by site rules and a weighted vocabulary.

Site rules come first: a rule names a host (with all its subdomains) and a path
prefix, and the longest fitting rule decides.  Other addresses are searched as a
whole, with what follows ``?`` or ``#``, for the terms of a vocabulary with an Aho-Corasick automaton.  A term counts only
where no letter or digit touches it.  One strict term, or ``SOFT_LIMIT``
different soft terms, blocks the address.

A null address, or one without ``://``, has an empty host and path and fits no rule.
Terms are still looked for in the latter; a null one holds none and is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that alone show adult, gambling or spam sites.
STRICT_TERMS = ("casino", "porn", "porno", "xxx", "viagra", "cialis", "sexcam", "escort", "jackpot",
                "spam", "warez", "keygen", "hentai", "camgirls", "blackjack", "roulette")
# Terms that harmless sites use too, but rarely together.
SOFT_TERMS = ("adult", "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "credit", "dating",
              "deal", "discount", "free", "loan", "loans", "lottery", "nude", "pharmacy", "pills", "poker",
              "prize", "replica", "sex", "slots", "track", "tracker", "traffic", "win", "winner", "x")
SOFT_LIMIT = 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case and path, both empty where ``://`` is missing."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()),
            F.regexp_extract(url, pattern, 2))


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the ``host/path`` rules that fits, else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def automaton(strict=STRICT_TERMS, soft=SOFT_TERMS) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def count_terms(address: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """Numbers of different strict and soft terms that stand alone in ``address``."""
    hits = set()
    for end, (term, strict) in terms.iter(address):
        before, after = end - len(term), end + 1
        if (before < 0 or not address[before].isalnum()) and \
                (after == len(address) or not address[after].isalnum()):
            hits.add((term, strict))
    strict_hits = sum(strict for _, strict in hits)
    return strict_hits, len(hits) - strict_hits


def _count_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    terms = automaton()
    for addresses in batches:
        yield pd.DataFrame([count_terms(a, terms) for a in addresses], columns=["strict", "soft"], dtype="int32")


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, deciding rule, verdict and the terms found."""
    host, path = host_and_path(F.col(url_col))
    counted = F.pandas_udf(_count_terms, "strict int, soft int")
    judged = (pages.select(F.col(id_col), host.alias("host"), path.alias("path"),
                           F.lower(F.coalesce(url_col, F.lit(""))).alias("address"))
              .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), allow + block))
              .withColumn("terms", counted("address")))
    by_terms = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= SOFT_LIMIT)
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(block)).otherwise(by_terms)
    return judged.select(id_col, "host", "path", "rule",
                         F.when(blocked, "block").otherwise("allow").alias("verdict"),
                         F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"))
