"""Exact set-similarity join on word shingles, and the groups that its links form.

Two texts link when their sets of distinct five-word shingles have a Jaccard
similarity of at least 75 %.  All links between different sets are honoured,
though not all are listed: the result is each text's connected component.

Rare shingles come first in a fixed order of all shingles.  Similar sets then
share a shingle within the first quarter or so of their own, so only these
prefixes are indexed, by shingle, and only light entries move.  An entry's position
and set size bound the overlap that it can still reach, which rules out most pairs
of a list.

Links found for one set spare its near copies the same comparisons.  Each set is
first compared with one other only, the head of most of its lists, which joins
groups of thousands of near copies.  A list whose sets are all in one component by
then has nothing left to ask.  In the others, sets are compared with the list's
smallest one, and last with each other, always across components only.

The order comes from frequencies counted within input partitions.  It affects
the speed alone: any order that all texts share gives the same links.

A text with fewer than five words is one shingle.  A null text or one without
words has no shingle and links with nothing.  Rows repeated under one id are
one document.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.llm.scratch import write_table
from dropwise.llm.shingles import batches_of_words, hash_filter, in_filter, ngram_hashes
from dropwise.operators.components import connected_components

WORDS = 5
MIN_PERCENT = 75
# Shingles in more texts than this go last in the order, up to so many of them.
FREQUENT = 16
MAX_FREQUENT = 200_000
# Shingles that a task counts together.
COUNTED = 4_000_000
# Index entries that a task gathers before it sends them.
SEND_ENTRIES = 500_000


def _sets(pdf: pd.DataFrame, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text."""
    for i, own in enumerate(batches_of_words(pdf["text"].tolist())):
        yield i, np.unique(ngram_hashes(own, words))


def _set_id(shingles: np.ndarray) -> int:
    """Equal for equal sets; never 0, which stands for the empty set."""
    if not len(shingles):
        return 0
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) or 1


def _parities(shingles: np.ndarray) -> np.ndarray:
    """One bit per shingle or more, set where an odd number of shingles fall, as 64-bit integers."""
    bits = 1 << max(6, int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _differing(x: Column, y: Column) -> Column:
    """Bits in which parities differ: at most the number of shingles that only one set has."""
    def folded(own: Column, other: Column) -> Column:
        half = F.size(own) / 2
        return F.when(F.size(own) > F.size(other), F.zip_with(
            F.slice(own, F.lit(1), half.cast("int")), F.slice(own, (half + 1).cast("int"), half.cast("int")),
            lambda p, q: p.bitwiseXOR(q))).otherwise(own)

    return F.aggregate(F.zip_with(folded(x, y), folded(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                       F.lit(0), lambda total, n: total + n)


def _summaries(words: int):
    """Size, identity and parities of each text's set, and the shingles that recur within the partition."""
    def recurring(seen: list[np.ndarray]) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate(seen), return_counts=True)
        again = counts > 1
        return pd.DataFrame({"doc": pd.array([None] * again.sum(), "Int64"), "set_id": values[again].view(np.int64),
                             "n": counts[again], "shingle": True, "parities": None})

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, count = [], 0
        for pdf in batches:
            ids, sizes, seen = [], [], []
            for _, shingles in _sets(pdf, words):
                ids.append(_set_id(shingles))
                sizes.append(len(shingles))
                seen.append(shingles)
            yield pd.DataFrame({"doc": pdf["id"].array, "set_id": ids, "n": sizes, "shingle": False,
                                "parities": pd.Series([_parities(s) for s in seen], dtype=object)})
            waiting += seen
            count += sum(sizes)
            if count >= COUNTED:
                yield recurring(waiting)
                waiting, count = [], 0
        if waiting:
            yield recurring(waiting)
    return summarize


def _index(words: int, frequent):
    """Prefix entries of each distinct set: ``left`` shingles of its ``n`` come after this one."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def gathered() -> pd.DataFrame:
            lengths = [len(p) for p in prefixes]
            n = np.repeat(np.array(sizes, np.int32), lengths)
            position = np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])
            return pd.DataFrame({"shingle": np.concatenate(prefixes).view(np.int64),
                                 "set_id": np.repeat(np.array(ids, np.int64), lengths), "n": n, "left": n - position - 1})

        prefixes, ids, sizes, count, sent = [], [], [], 0, set()
        for pdf in batches:
            for _, shingles in _sets(pdf, words):
                set_id, n = _set_id(shingles), len(shingles)
                if n and set_id not in sent:
                    sent.add(set_id)
                    late = in_filter(frequent.value, shingles)
                    ordered = np.concatenate([shingles[~late], shingles[late]]) if late.any() else shingles
                    prefixes.append(ordered[:n + MIN_PERCENT * -n // 100 + 1].copy())
                    ids.append(set_id)
                    sizes.append(n)
                    count += len(prefixes[-1])
                if count >= SEND_ENTRIES:
                    yield gathered()
                    prefixes, ids, sizes, count, sent = [], [], [], 0, set()
        if prefixes:
            yield gathered()
    return index


def _may_link(x: str, y: str) -> Column:
    """Whether sets that share the shingle of both entries, and none before it, can overlap enough."""
    return ((100 + MIN_PERCENT) * (1 + F.least(f"{x}.left", f"{y}.left"))
            >= MIN_PERCENT * (F.col(f"{x}.n") + F.col(f"{y}.n")))


def _shared_lists(index: DataFrame) -> DataFrame:
    """Entries of the shingles that several sets have, with the list's ``head``, its smallest set.

    Heads are found before the shuffle, and entries meet them in a join, so that a
    shingle of very many sets is dealt over many tasks.
    """
    heads = write_table(index.groupBy("shingle").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last"))
                        .where("head < last").select("shingle", "head"), "heads")
    # Stored first: a step that needs whole lists in one place would keep Spark from splitting them.
    entries = write_table(index.join(heads, "shingle"), "shared")
    return write_table(entries.distinct(), "lists")


def _open_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists whose sets are not yet all in one component, with each entry's ``component``."""
    entries = write_table(lists.join(groups, F.col("set_id") == F.col("node"), "left")
                          .select(*lists.columns, F.coalesce("component", "set_id").alias("component")), "entries")
    mixed = write_table(entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low < high").select("shingle"), "mixed")
    return write_table(entries.join(mixed, "shingle", "left_semi"), "open")


def _verified(pairs: DataFrame, texts: DataFrame, holders: DataFrame, words: int) -> DataFrame:
    """The pairs of sets that are similar enough.

    ``holders`` has one document and the parities of each set.  Parities rule out
    most pairs of sets that merely share a passage; only the sets of the others are
    sent and compared.  A fixed-size filter of their documents picks them.
    """
    first, second = (holders.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"),
                                    F.col("parities").alias(f"parities_{c}")) for c in "ab")
    differing = _differing(F.col("parities_a"), F.col("parities_b"))
    pairs = write_table(
        pairs.distinct().join(first, "a").join(second, "b")
        .where((100 + MIN_PERCENT) * differing <= (100 - MIN_PERCENT) * (F.col("n_a") + F.col("n_b")))
        .select("a", "b"), "pairs")
    asked = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id")
    asked = hash_filter(holders.join(asked, "set_id", "left_semi").select(F.xxhash64("doc").alias("doc")))
    shared = texts.sparkSession.sparkContext.broadcast(asked)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[in_filter(shared.value, pdf["hashed"].to_numpy(np.int64).view(np.uint64))]
            found = [shingles for _, shingles in _sets(pdf, words)]
            yield pd.DataFrame({"set_id": [_set_id(s) for s in found],
                                "shingles": pd.Series([s.view(np.int64) for s in found], dtype=object)})

    whole = write_table(texts.withColumn("hashed", F.xxhash64("id"))
                        .mapInPandas(sets, "set_id long, shingles array<long>"), "sets")
    common = F.size(F.array_intersect("x", "y"))
    return write_table(pairs.join(whole.toDF("b", "y"), "b").join(whole.toDF("a", "x"), "a")
                       .where(100 * common >= MIN_PERCENT * (F.size("x") + F.size("y") - common))
                       .select("a", "b"), "links")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = WORDS) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    summaries = write_table(texts.mapInPandas(_summaries(words), "doc long, set_id long, n int, shingle boolean, "
                                              "parities array<long>"), "summaries")
    sets = summaries.where("not shingle").select("doc", "set_id", "n")
    holders = write_table(summaries.where("not shingle and n > 0").select("set_id", "doc", "n", "parities")
                          .dropDuplicates(["set_id"]), "holders")
    frequent = (summaries.where("shingle").groupBy("set_id").agg(F.sum("n").alias("n")).where(F.col("n") > FREQUENT)
                .orderBy(F.desc("n"), "set_id").limit(MAX_FREQUENT).select("set_id"))
    frequent = spark.sparkContext.broadcast(hash_filter(frequent))

    lists = _shared_lists(write_table(texts.mapInPandas(
        _index(words, frequent), "shingle long, set_id long, n int, left int"), "index"))
    # Each set first meets one head only, that of most of its lists.
    shared = lists.where("set_id <> head").groupBy("set_id", "head").agg(F.count(F.lit(1)).alias("lists"))
    nearest = (shared.groupBy(F.col("set_id").alias("b")).agg(F.min(F.struct(-F.col("lists"), "head")).alias("best"))
               .select(F.col("best.head").alias("a"), "b"))
    links = _verified(nearest, texts, holders, words)
    groups = write_table(connected_components(links), "groups")

    # Then the heads of its lists that are still in other components.
    open_ = _open_lists(lists, groups)
    x, y = open_.where("set_id = head").alias("x"), open_.where("set_id <> head").alias("y")
    # Stored before repeated pairs are removed, for the same reason as the lists.
    pairs = write_table(x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & _may_link("x", "y")
                               & (F.col("x.component") != F.col("y.component")))
                        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")), "head_pairs")
    links = links.union(_verified(pairs, texts, holders, words))
    groups = write_table(connected_components(links), "groups")

    # Last, the other sets of lists that still span components.
    open_ = _open_lists(open_.drop("component"), groups).where("set_id <> head")
    x, y = open_.alias("x"), open_.alias("y")
    more = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
                  & _may_link("x", "y"))
    more = _verified(more.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")), texts, holders, words)
    groups = write_table(connected_components(links.union(more)), "groups")

    # Equal sets are one node; a component is named after its smallest document.
    named = sets.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "doc", "n", F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("component"))
    named = write_table(named, "named")
    first = write_table(named.where("n > 0").groupBy("component").agg(
        F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("size")).where("size > 1"), "first")
    return named.join(first, "component", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("first_doc", "doc").alias("component_id"))
