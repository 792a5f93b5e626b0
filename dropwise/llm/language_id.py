"""Language identification with multinomial naive Bayes over character n-grams.

Texts are reduced to lower-case letters and single spaces; each window of
``NGRAM`` characters is hashed to one of ``BUCKETS`` features.  Counts per
language give smoothed log probabilities, a matrix of at most
``BUCKETS * MAX_LANGUAGES`` floats that is broadcast.  Batches of texts are
scored as one long code-point array, whole texts included.

A null text or one without any letter is ``und`` with score 0, as is every text
when nothing was learned.  Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM = 3
BUCKETS = 1 << 16
MAX_LANGUAGES = 256
# The classifier is fitted on a hash sample of about this many labelled texts.
MAX_TRAINING_DOCS = 50_000
# Characters that are scored at once; bounds the memory of one step.
CHUNK_CHARS = 1_000_000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to lower-case letter; everything else becomes a space."""
    table = np.full(0x110000, 32, np.uint32)
    for cp in range(0x110000):
        c = chr(cp)
        if c.isalpha():
            table[cp] = ord(c.lower()[0])
    return table


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in one array, and the number of each text's n-grams."""
    padded = " " + "  ".join(texts) + " "
    chars = _letters()[np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)]
    # A window counts unless two spaces stand side by side in it, so runs of
    # other characters act as one space and no window spans two texts.
    space = chars == 32
    double = space[:-1] & space[1:]
    n = len(chars) - NGRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    bad = np.zeros(n, bool)
    key = np.zeros(n, np.uint32)
    for i in range(NGRAM):
        if i < NGRAM - 1:
            bad |= double[i:i + n]
        key = key * np.uint32(0x01000193) ^ chars[i:i + n]
    key *= np.uint32(0x9E3779B1)
    good = ~bad
    ends = np.cumsum([len(t) + 2 for t in texts])
    counted = np.concatenate([[0], np.cumsum(good)])
    upto = counted[np.minimum(ends, n)]
    return (key[good] >> np.uint32(16)).astype(np.int64), np.diff(upto, prepend=0)


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``CHUNK_CHARS`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 2
        if size >= CHUNK_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for pdf in batches:
        for lang, texts in pdf.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            texts = texts.tolist()
            for a, b in _chunks(texts):
                total += np.bincount(ngram_features(texts[a:b])[0], minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_docs: int = MAX_TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (buckets by languages)."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    n = labelled.select(lang_col).dropna().count()
    if n > max_docs:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * max_docs / n))
    counts = (rows.mapInPandas(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    counts = counts.toPandas()
    langs = sorted(counts["lang"].unique())
    if len(langs) > MAX_LANGUAGES:
        raise ValueError(f"{len(langs)} languages; at most {MAX_LANGUAGES} can be told apart")
    matrix = np.zeros((BUCKETS, len(langs)), np.float32)
    if langs:
        matrix[counts["bucket"], np.searchsorted(langs, counts["lang"])] = counts["n"]
        matrix = np.log((matrix + 0.5) / (matrix.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)
    return langs, matrix


def score(texts: list[str | None], langs: list[str], matrix: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Best language and its posterior probability for each text."""
    full = [t or "" for t in texts]
    best = np.full(len(full), -1)
    probability = np.zeros(len(full))
    for a, b in _chunks(full) if langs else ():
        features, sizes = ngram_features(full[a:b])
        some = np.flatnonzero(sizes)
        if not len(some):
            continue
        starts = (np.cumsum(sizes) - sizes)[some]
        totals = np.add.reduceat(matrix[features], starts, axis=0, dtype=np.float64)
        totals -= totals.max(axis=1, keepdims=True)
        best[a + some] = totals.argmax(axis=1)
        probability[a + some] = 1 / np.exp(totals).sum(axis=1)
    return [langs[i] if i >= 0 else UNDETERMINED for i in best], probability


def predicted_language(spark: SparkSession, model: tuple[list[str], np.ndarray], text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct."""
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = score(texts.tolist(), *shared.value)
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(predict, "lang_pred string, score double")(F.coalesce(text, F.lit("")))


def identify_language(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``."""
    found = docs.select(F.col(id_col), predicted_language(docs.sparkSession, model, F.col(text_col)).alias("found"))
    return found.select(id_col, "found.lang_pred", "found.score")
