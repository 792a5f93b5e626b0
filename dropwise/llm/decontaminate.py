"""Find benchmark items that leaked into training documents, edited copies included.

1. Each item's word n-grams are seeds.  A fixed-size filter of all seeds decides
   within each task which n-grams of the documents can match at all, and only
   those are joined with the seeds.
2. Seeds that are common in the documents say little.  Those found more than
   ``COMMON`` times as often as their item's median seed are left out; at least
   half of an item's seeds always remain, however often the item leaked.
3. The other matches place an item in a document.  Smith-Waterman alignment of
   the item's words with that passage scores how much of the item is there.

A null or empty item matches nothing, and neither does a null or empty document.
An item shorter than a seed is one seed.  Rows repeated under one id count as one.
Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.scratch import write_table
from dropwise.llm.shingles import batches_of_words, hash_filter, in_filter, ngram_hashes

SEED_WORDS = 3
COMMON = 10
# Alignment score of a word that differs, is missing or is added; an equal word scores 1.
EDIT = -0.5
MIN_SIMILARITY = 0.6
# Passages aligned together; bounds the memory of one step.
MAX_ALIGNED = 1_000


def similarity(items: np.ndarray, item_sizes: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item and passage, per word of the item.

    Rows are padded with values that occur in no other row: items with -1, passages with -2.
    """
    columns = np.arange(passages.shape[1]) * -EDIT
    scores = np.zeros(passages.shape)
    best = np.zeros(len(items))
    for i in range(items.shape[1]):
        step = np.where(passages == items[:, i:i + 1], 1, EDIT)
        step[:, 1:] += scores[:, :-1]
        step = np.maximum(np.maximum(step, scores + EDIT), 0)
        # Words added to the passage: a running maximum in place of a loop over columns.
        scores = np.maximum.accumulate(step + columns, axis=1) - columns
        best = np.where(i < item_sizes, np.maximum(best, scores.max(axis=1)), best)
    return best / np.maximum(item_sizes, 1)


def _texts(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return table.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def _short(words: np.ndarray) -> np.ndarray:
    """Word hashes as non-negative integers of 31 bits, which is enough to compare them."""
    return (words >> np.uint64(33)).astype(np.int32)


def _item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for item, words in zip(pdf["id"], batches_of_words(pdf["text"].tolist())):
            seeds = ngram_hashes(words, SEED_WORDS).view(np.int64)
            yield pd.DataFrame({"item": item, "at": np.arange(len(seeds)), "seed": seeds, "item_words": len(words)})


def _words(wanted):
    """Words of the documents whose hashed id is in the filter."""
    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if wanted:
                pdf = pdf[in_filter(wanted.value, pdf["hashed"].to_numpy(np.int64).view(np.uint64))]
            found = [_short(w) for w in batches_of_words(pdf["text"].tolist())]
            yield pd.DataFrame({"id": pdf["id"].array, "words": pd.Series(found, dtype=object)})
    return words


def _align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def padded(rows: pd.Series, fill: int) -> np.ndarray:
        out = np.full((len(rows), max(map(len, rows))), fill, np.int32)
        for i, row in enumerate(rows):
            out[i, :len(row)] = row
        return out

    for pdf in batches:
        # Items of like length waste no steps on each other.
        pdf = pdf.iloc[np.argsort(pdf["item_words"].to_numpy(), kind="stable")]
        for a in range(0, len(pdf), MAX_ALIGNED):
            part = pdf.iloc[a:a + MAX_ALIGNED]
            scores = similarity(padded(part["words"], -1), part["item_words"].to_numpy(), padded(part["passage"], -2))
            found = scores >= MIN_SIMILARITY
            yield pd.DataFrame({"doc": part["doc"].array[found], "item": part["item"].array[found],
                                "similarity": scores[found]})


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item that it holds: both ids and the ``similarity``."""
    spark = docs.sparkSession
    texts, items = _texts(docs, id_col, text_col), _texts(benchmark, item_col, item_text_col)
    id_type, item_type = (t.schema["id"].dataType.simpleString() for t in (texts, items))
    seeds = write_table(items.mapInPandas(
        _item_seeds, f"item {item_type}, at int, seed long, item_words int"), "seeds")
    known = spark.sparkContext.broadcast(hash_filter(seeds.select("seed")))

    # Items shorter than a seed are sought as a whole.
    short = seeds.where(F.col("item_words") < SEED_WORDS).select("item_words").distinct().collect()
    sizes = [SEED_WORDS, *(r["item_words"] for r in short)]

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for doc, words in zip(pdf["id"], batches_of_words(pdf["text"].tolist())):
                for n in sizes:
                    grams = ngram_hashes(words, n) if len(words) >= n else words[:0]
                    found = np.flatnonzero(in_filter(known.value, grams))
                    if len(found):
                        yield pd.DataFrame({"doc": doc, "place": found, "seed": grams[found].view(np.int64)})

    matches = write_table(texts.mapInPandas(hits, f"doc {id_type}, place int, seed long")
                          .join(seeds.select("seed").distinct(), "seed", "left_semi"), "matches")
    counts = matches.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    counted = write_table(seeds.join(counts, "seed"), "counted")
    medians = counted.groupBy("item").agg(F.percentile_approx("n", 0.5).alias("median"))
    rare = write_table(counted.join(medians, "item").where(F.col("n") <= COMMON * F.col("median"))
                       .select("seed", "item", "at", "item_words"), "rare")

    # Matches that place an item at about the same word ask for one alignment.
    slack = F.col("item_words") / 4 + 2
    start = (F.floor((F.col("place") - F.col("at")) / slack) * slack).cast("int")
    passages = write_table(matches.join(rare, "seed").select("doc", "item", "item_words", start.alias("start"))
                           .distinct(), "passages")
    asked = passages.select(F.xxhash64("doc").alias("hashed")).distinct()
    wanted = spark.sparkContext.broadcast(hash_filter(asked))
    words = texts.withColumn("hashed", F.xxhash64("id")).mapInPandas(_words(wanted), f"id {id_type}, words array<int>")
    first = F.greatest(F.lit(0), F.col("start") - slack.cast("int"))
    length = F.col("start") + F.col("item_words") + 2 * slack.cast("int") + 1 - first
    cut = (passages.join(words, F.col("doc") == F.col("id"))
           .select("doc", "item", "item_words", F.slice("words", first + 1, F.greatest(length, F.lit(1))).alias("passage")))
    item_words = items.mapInPandas(_words(None), f"id {item_type}, words array<int>")
    aligned = (cut.where(F.size("passage") > 0).join(item_words, F.col("item") == F.col("id")).drop("id")
               .mapInPandas(_align, f"doc {id_type}, item {item_type}, similarity double"))
    return aligned.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col)).agg(
        F.max("similarity").alias("similarity"))
